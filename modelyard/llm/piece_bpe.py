"""Byte-level BPE through a sentencepiece model written directly from a rank file.

A rank file lists byte strings with their merge ranks and nothing else.  Each byte is
mapped to one printable letter, each string becomes a piece with its negative rank as
score, and the pieces are serialised as a BPE model with identity normalisation.
Texts are cut by the split pattern first, and each distinct word of a block is
encoded once; ids are decoded by mapping the letters back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.blocks import ranges, text_blocks, word_hashes
from modelyard.llm.bpe import Pieces, split_words
from modelyard.session import read_table

#: The letter of byte ``b`` is the character ``FIRST_LETTER + b``: 256 letters without white space among them.
FIRST_LETTER = 0x100
UNKNOWN = "<unk>"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The byte strings of a rank file (base64, a blank, the rank; one to a line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, content.splitlines()))}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def letters(token: bytes) -> str:
    """A byte string as mapped letters."""
    return "".join(chr(FIRST_LETTER + b) for b in token)


def serialise(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks.

    Numbers without a string become unused pieces; the unknown piece, which sentencepiece
    asks for, takes the first id after the last rank and never occurs, as every byte is a piece.
    """
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the rank file lacks the single bytes {missing}")
    strings = {rank: token for token, rank in ranks.items()}
    last = max(strings)
    normal, unknown, unused = 1, 2, 5  # kinds of pieces
    pieces = []
    for rank in range(last + 1):
        name, kind = (letters(strings[rank]), normal) if rank in strings else (f"<unused {rank}>", unused)
        pieces.append(_field(1, name.encode()) + _field(2, -float(rank)) + _field(3, kind))
    pieces.append(_field(1, UNKNOWN.encode()) + _field(2, 0.0) + _field(3, unknown))
    bpe = 2
    trainer = _field(3, bpe) + _field(4, last + 2) + _field(40, last + 1) + _field(45, UNKNOWN.encode())
    for absent in (41, 42, 43):  # no pieces for begin, end and padding
        trainer += _field(absent, (1 << 64) - 1)
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, identity)


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """0 for white space, 1 for letters, 2 for numbers and 3 for the rest, by code point.

    Asked of tiktoken's own pattern engine, since letters differ between Unicode versions.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, 3, np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for number, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = bytes(matcher.encode_ordinary(everything)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = number
    return classes


class Codec:
    """Encodes blocks of texts and decodes ids with a serialised model."""

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialise(read_ranks(content)))
        size = self.processor.get_piece_size() - 1
        names = [self.processor.id_to_piece(i) if not self.processor.is_unused(i) else "" for i in range(size)]
        self.tokens = Pieces([bytes(ord(c) - FIRST_LETTER for c in name) for name in names])
        # A word that is in the vocabulary is one token, even where its merges lead elsewhere.
        merged = self.processor.encode(names, num_threads=1)
        self.whole = {name: [i] for i, (name, ids) in enumerate(zip(names, merged)) if name and ids != [i]}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and per text the first of them."""
        starts = split_words(data, offsets, classes=letter_classes())
        ends = np.append(starts[1:], len(data))
        _, example, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        mapped = (data.astype("<u4") + np.uint32(FIRST_LETTER)).tobytes().decode("utf-32-le")
        words = [mapped[s:e] for s, e in zip(starts[example].tolist(), ends[example].tolist())]
        found = self.processor.encode(words, num_threads=1)
        if self.whole:
            found = [self.whole.get(word, ids) for word, ids in zip(words, found)]
        lengths = np.array([*map(len, found)], np.int64)
        flat = np.array([i for ids in found for i in ids], np.int64)
        counts = lengths[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        return flat[ranges((np.cumsum(lengths) - lengths)[which], counts)], before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids, and where those of the group that begins at each of ``first`` begin."""
        return self.tokens.join(ids, first)


@lru_cache(maxsize=1)
def _codec(content: bytes) -> Codec:
    return Codec(content)


def encode(docs: DataFrame, ranks: bytes, column: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``column`` added as an array; ``ranks`` is the content of a rank file.

    Null and empty texts give an empty array, and strings of special tokens are ordinary
    text.  Texts are encoded whole, however long.  Repeated rows and all other columns
    stay; one already named ``output`` is replaced.
    """
    rest = docs.drop(output)
    schema = rest.withColumn(output, F.lit(None).cast("array<int>")).schema
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = _codec(shared.value)
        for rows, data, offsets in text_blocks(batches, column):
            ids, first = codec.encode(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, output])

    return rest.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: bytes, column: str = "token_ids", output: str = "content") -> DataFrame:
    """``tokens`` with the bytes that the ids in ``column`` stand for.

    Bytes, since a part of a token sequence need not be whole characters.  A null or empty
    array gives no bytes; an unknown id fails.  A column already named ``output`` is replaced.
    """
    rest = tokens if column == output else tokens.drop(output)
    kept = [c for c in rest.columns if c != output]
    schema = rest.select(*kept).withColumn(output, F.lit(None).cast("binary")).schema
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            lists = [np.array(ids or [], np.int64) for ids in batch.column(column).to_pylist()]
            first = np.cumsum([0, *map(len, lists)])
            data, at = codec.decode(np.concatenate([np.zeros(0, np.int64), *lists]), first)
            texts = [data[a:b] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(texts, pa.binary())], [*kept, output])

    return rest.mapInArrow(run, schema)


def fingerprint(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the bytes decoded from them.

    Ids are written in decimal and joined by one space.  Digests are taken in the task, so
    neither ids nor decoded texts are stored.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches):
        codec = _codec(shared.value)
        decimals = Pieces([b"%d " % i for i in range(len(codec.tokens.lengths))])
        for rows, data, offsets in text_blocks(batches):
            ids, first = codec.encode(data, offsets)
            written, at = decimals.join(ids, first)
            decoded, of = codec.decode(ids, first)
            numbers = [hashlib.sha256(written[a: max(a, b - 1)]).hexdigest() for a, b in zip(at, at[1:])]
            texts = [hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(of, of[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                                              pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def load_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50k byte-level file of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes for every document."""
    return fingerprint(read_table(spark, data_dir, "documents"), load_ranks())
