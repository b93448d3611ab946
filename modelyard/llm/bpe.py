"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Texts are cut into words by the split pattern of byte-level BPE.  The words that a
task has not met yet are merged together: their symbols lie in one flat array, each
round finds every pair's rank by binary search over the sorted pair keys, and every
word merges its lowest-ranked pair.  Afterwards a word costs one look-up.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.blocks import ranges, text_blocks, word_hashes
from modelyard.session import read_table

#: Words that a task remembers; past this number it starts anew, which costs time but changes nothing.
REMEMBERED = 500_000
NO_RANK = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and back."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks, ids and bytes of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                         if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in ``data[start:end]``, all merged together round by round, and each word's first."""
        symbols = self.byte_ids[data[ranges(starts, ends - starts)]]
        owner = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
        ranks = self._ranks(symbols, np.append(symbols[1:], -1), np.append(owner[1:] == owner[:-1], False))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            active = lowest != NO_RANK
            if not active.all():  # words without a pair to merge are finished
                done.append((owner[~active], symbols[~active]))
                symbols, owner, ranks, lowest = symbols[active], owner[active], ranks[active], lowest[active]
                if not len(symbols):
                    break
            chosen = ranks == lowest
            if (chosen[1:] & chosen[:-1]).any():  # in a run such as "aaaa", every second pair from its left end
                places = np.arange(len(chosen))
                run = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), places, 0))
                chosen &= (places - run) % 2 == 0
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged[ranks[left]]
            keep = np.ones(len(symbols), bool)
            keep[left + 1] = False
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            left -= np.arange(len(left))  # where the merged symbols are now; only pairs with them have new ranks
            changed = np.concatenate([left, left[left > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = self._ranks(symbols[changed], symbols[after],
                                         (owner[changed] == owner[after]) & (after > changed))
        owner = np.concatenate([np.zeros(0, np.int64), *(d[0] for d in done)])
        symbols = np.concatenate([np.zeros(0, np.int64), *(d[1] for d in done)])
        counts = np.bincount(owner, minlength=len(starts))
        return symbols[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(counts)])

    def _ranks(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs, by binary search over the sorted pair keys."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & together, self.ranks[at], np.int32(NO_RANK))

    def decode(self, ids) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def _letter_classes() -> np.ndarray:
    """0 for white space, 1 for letters, 2 for numbers and 3 for the rest, by code point."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, 3, np.uint8)
    for number, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}")):
        classes[np.frombuffer("".join(regex.findall(f"{pattern}+", everything)).encode("utf-32-le"), np.uint32)] = number
    return classes


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    return _letter_classes()


def split_words(data: np.ndarray, cuts: np.ndarray, special: np.ndarray | None = None,
                classes: np.ndarray | None = None) -> np.ndarray:
    """Where words begin in UTF-8 bytes, as the split pattern of byte-level BPE places them.

    A word is a run of letters, of numbers or of other signs, with the one blank before
    it; ``'s``, ``'t``, ``'re``, ``'ve``, ``'m``, ``'ll`` and ``'d`` are words of their
    own; of longer white space, all but the last character is one word.  No word crosses
    one of the byte positions ``cuts``.  Bytes with ``special`` set are one word per cut.
    ``classes`` gives the kinds of characters, by default those of :func:`letter_classes`.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = (letter_classes() if classes is None else classes)[chars]
    if special is not None:
        classes[special[places]] = 4
    n = len(chars)
    cut = np.zeros(n + 3, bool)
    cut[np.searchsorted(places, cuts)] = True
    cut[0] = cut[n] = True
    start = cut[:n].copy()
    start[1:] |= classes[1:] != classes[:-1]
    # The last white space before a word stands alone or, if it is a blank, begins the word.
    last = np.flatnonzero((classes[:-1] == 0) & (classes[1:] != 0) & ~cut[1:n])
    start[last] = True
    start[last + 1] = chars[last] != 32
    # Short forms after an apostrophe that begins a word.
    quote = np.flatnonzero(start & (chars == 39))
    follow = np.concatenate([chars, np.zeros(3, np.uint32)])
    one, two = follow[quote + 1], follow[quote + 2]
    short = np.isin(one, [*map(ord, "stmd")]) & ~cut[quote + 1]
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) \
        & ~cut[quote + 1] & ~cut[quote + 2]
    start = np.append(start, [False] * 3)
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return places[np.flatnonzero(start[:n])]


class Encoder:
    """Encodes blocks of texts; the ids of words met before are looked up by the words' hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        special = [text.encode() for text in self.vocabulary.special]
        self.ids = np.array([*self.vocabulary.special.values()], np.int64)
        self.first = np.arange(len(special) + 1)
        data, ends = np.frombuffer(b"".join(special), np.uint8), np.cumsum([0, *map(len, special)])
        hashes = word_hashes(data, ends[:-1], ends[1:])
        self.places = np.argsort(hashes)
        self.hashes = hashes[self.places]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.places[at], self.hashes[at] == hashes

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block, and per text the first of them."""
        cuts, special, raw = [offsets], None, None
        for text in map(str.encode, self.vocabulary.special):
            raw = data.tobytes() if raw is None else raw
            at = raw.find(text)
            while at >= 0:
                end = at + len(text)
                if not ((offsets > at) & (offsets < end)).any():
                    special = np.zeros(len(data), bool) if special is None else special
                    special[at: end] = True
                    cuts.append(np.array([at, end]))
                at = raw.find(text, end)
        starts = split_words(data, np.concatenate(cuts), special)
        ends = np.append(starts[1:], len(data))
        hashes, example, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        place, known = self._find(hashes)
        if not known.all():
            new = example[~known]
            ids, first = self.vocabulary.encode_words(data, starts[new], ends[new])
            self.places = np.concatenate([self.places, len(self.first) - 1 + np.arange(len(new))])
            self.first = np.concatenate([self.first, first[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
            self.hashes = np.concatenate([self.hashes, hashes[~known]])
            order = np.argsort(self.hashes, kind="stable")
            self.hashes, self.places = self.hashes[order], self.places[order]
            place, _ = self._find(hashes)
        word = place[which]
        counts = self.first[word + 1] - self.first[word]
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(self.first[word], counts)], before[np.searchsorted(starts, offsets)]


class Pieces:
    """A byte string for each number, put together for whole arrays of numbers at once."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([*map(len, pieces)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All pieces in order, and where the group of numbers that begins at each of ``first`` begins."""
        lengths = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.data[ranges(self.starts[numbers], lengths)].tobytes(), ends[first]


def encode(docs: DataFrame, tokenizer: str, column: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``column`` added as an array.

    ``tokenizer`` is the content of a byte-level BPE file.  Null and empty texts give
    an empty array.  All other columns stay; one already named ``output`` is replaced.
    """
    rest = docs.drop(output)
    schema = rest.withColumn(output, F.lit(None).cast("array<int>")).schema
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encoder = Encoder(_vocabulary(shared.value))
        for rows, data, offsets in text_blocks(batches, column):
            ids, first = encoder(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, output])

    return rest.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer: str, column: str = "token_ids", output: str = "text") -> DataFrame:
    """``tokens`` with the text of the ids in ``column`` added.

    A null or empty array gives an empty text; bytes that are no UTF-8 become
    replacement characters.  A column already named ``output`` is replaced.
    """
    rest = tokens if column == output else tokens.drop(output)
    kept = [c for c in rest.columns if c != output]
    schema = rest.select(*kept).withColumn(output, F.lit(None).cast("string")).schema
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            texts = [vocabulary.decode(ids or []) for ids in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(texts, pa.string())],
                                             [*kept, output])

    return rest.mapInArrow(run, schema)


def fingerprint(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the text decoded from them.

    Ids are written in decimal and joined by commas.  Digests are taken in the task,
    so neither ids nor decoded texts are stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        encoder = Encoder(vocabulary)
        size = max(vocabulary.bytes_of, default=-1) + 1
        decimals = Pieces([b"%d," % i for i in range(size)])
        tokens = Pieces([vocabulary.bytes_of.get(i, b"") for i in range(size)])
        for rows, data, offsets in text_blocks(batches):
            ids, first = encoder(data, offsets)
            written, at = decimals.join(ids, first)
            decoded, of = tokens.join(ids, first)
            n = range(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                 pa.array([hashlib.sha256(written[at[i]: max(at[i], at[i + 1] - 1)]).hexdigest() for i in n], pa.string()),
                 pa.array([hashlib.sha256(decoded[of[i]: of[i + 1]].decode("utf-8", "replace").encode()).hexdigest()
                           for i in n], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def load_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the 50k byte-level file of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every document."""
    return fingerprint(read_table(spark, data_dir, "documents"), load_tokenizer())
