"""Benchmark decontamination with a positional inverted index.

Each task indexes its own documents: for every benchmark term it keeps the sorted
list of positions (the index is sharded by document, as in distributed search).
Each phrase starts from its rarest term in the shard and is intersected with the
lists of its other terms, adjusted by their offsets in the phrase.  The benchmark
is the query set.  It is sent to the tasks in parts of bounded size, and each part
is matched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.blocks import (byte_class, covered, lower_ascii, ranges, text_blocks, window_starts, word_hashes,
                                  word_spans)
from modelyard.session import read_table

#: Letters, digits and all non-ASCII characters; upper-case letters are lowered first.
WORD_BYTES = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Bytes of benchmark text that are sent to the tasks at a time.
PART_BYTES = 16 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    return word_hashes(data, starts, ends), first


class PhraseSet:
    """The distinct phrases of some benchmark items as term numbers, with the items that hold each."""

    def __init__(self, items: list[str], texts: list[str], window: int):
        self.items = items
        hashes, first = [], [0]
        for _, data, offsets in text_blocks([pa.record_batch({"text": pa.array(texts, pa.string())})]):
            h, at = _words(data, offsets)
            hashes.append(h)
            first += (at[1:] + first[-1]).tolist()
        self.terms, ids = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        first = np.array(first)
        lengths = np.diff(first)
        self.groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(np.minimum(lengths, window)):
            if length == 0:
                continue
            short = np.flatnonzero((lengths == length) if length < window else (lengths >= window))
            counts = lengths[short] - length + 1
            starts = ranges(first[short], counts)
            grams = ids[starts[:, None] + np.arange(length)]
            phrases, which = np.unique(grams, axis=0, return_inverse=True)
            which = which.reshape(-1)
            owner = np.repeat(short, counts)
            order = np.lexsort((owner, which))
            bounds = np.searchsorted(which[order], np.arange(len(phrases) + 1))
            self.groups.append((phrases, owner[order], bounds))


def match(phrases: np.ndarray, postings: np.ndarray, bounds: np.ndarray, n_words: int,
          slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start word) of every occurrence, from the positions of each term.

    ``postings[bounds[t]:bounds[t + 1]]`` are the sorted positions of term ``t``.  A
    term counts as in place when it stands at most ``slop`` words from its offset.
    """
    counts = np.diff(bounds)[phrases]
    alive = np.flatnonzero((counts > 0).all(axis=1))  # a missing term ends a phrase here
    order = np.argsort(counts[alive], axis=1, kind="stable")
    rarest = order[:, 0]
    term = phrases[alive, rarest]
    sizes = bounds[term + 1] - bounds[term]
    phrase = np.repeat(np.arange(len(alive)), sizes)
    start = postings[ranges(bounds[term], sizes)] - np.repeat(rarest, sizes)
    good = (start >= 0) & (start + phrases.shape[1] <= n_words) if slop == 0 else start > -phrases.shape[1]
    phrase, start = phrase[good], start[good]
    if slop == 0:
        keys = None
        term_at = np.full(n_words, -1, np.int64)
        term_at[postings] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    else:
        keys = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (2 * n_words + 4 * slop + 99) + postings
    for step in range(1, phrases.shape[1]):
        offset = order[phrase, step]
        wanted = phrases[alive[phrase], offset]
        if keys is None:
            good = term_at[start + offset] == wanted  # is this place in the term's list?
        else:
            low = wanted * (2 * n_words + 4 * slop + 99) + np.maximum(start + offset - slop, 0)
            at = np.minimum(np.searchsorted(keys, low), len(keys) - 1)
            good = (keys[at] >= low) & (keys[at] <= wanted * (2 * n_words + 4 * slop + 99) + start + offset + slop)
        phrase, start = phrase[good], start[good]
    return alive[phrase], start


def _search(phrase_set: PhraseSet, data: np.ndarray, offsets: np.ndarray, slop: int):
    """First word of each text, and (text, item, start word, end word) of all matches in a block."""
    hashes, first = _words(data, offsets)
    n = len(hashes)
    terms = phrase_set.terms
    if not n or not len(terms):
        return first, *[np.zeros(0, np.int64)] * 4
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    postings = np.flatnonzero(terms[at] == hashes)
    ids = at[postings]
    postings = postings[np.argsort(ids, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(terms)))])
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for phrases, owners, of_phrase in phrase_set.groups:
        phrase, start = match(phrases, postings, bounds, n, slop)
        low, high = np.maximum(start - slop, 0), np.minimum(start + phrases.shape[1] + slop, n)
        if slop:  # a near match is cut to the text that holds its middle
            text = text_of[np.clip(start + phrases.shape[1] // 2, 0, n - 1)]
            low, high = np.maximum(low, first[text]), np.minimum(high, first[text + 1])
        else:
            text = text_of[start]
            inside = text == text_of[high - 1]
            phrase, low, high, text = phrase[inside], low[inside], high[inside], text[inside]
        sizes = of_phrase[phrase + 1] - of_phrase[phrase]
        found.append((np.repeat(text, sizes), owners[ranges(of_phrase[phrase], sizes)], np.repeat(low, sizes),
                      np.repeat(high, sizes)))
    return first, *map(np.concatenate, zip(*found, strict=True))


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def benchmark_parts(benchmark: DataFrame, limit: int = PART_BYTES) -> Iterator[tuple[list[str], list[str]]]:
    """Item ids and texts in parts of about ``limit`` bytes, fetched one after another."""
    items, texts, size = [], [], 0
    rows = benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= limit:
            yield items, texts
            items, texts, size = [], [], 0
    if items:
        yield items, texts


#: Columns that a search adds.
FOUND = {"word_count": "long", "hit_words": "long", "hit_spans": "array<struct<start:int,end:int>>",
         "hit_items": "array<string>"}


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0,
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """Where the phrases of benchmark items occur in documents.

    A phrase is ``window`` consecutive words of an item, or all words of a shorter one.
    With ``slop`` above 0, each word may stand so many words from its place (proximity
    match), and the surroundings count as hit.  Columns of ``docs`` stay; added are
    ``hit_words`` (how many words lie in matches), ``word_count``, ``hit_spans`` (start
    and end word of each run of hit words) and ``hit_items`` (sorted distinct item ids).
    Null and empty texts have no words.  Repeated rows are each searched.  Items with
    null text are passed over; a null item id is written as an empty string.
    """
    added = FOUND
    rest = docs.drop(*added)
    schema = rest.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    context = docs.sparkSession.sparkContext
    found = None
    parts = list_or_empty(benchmark_parts(benchmark, part_bytes))
    for items, texts in parts:
        shared = context.broadcast(PhraseSet(items, texts, window))

        def run(batches, shared=shared, again=found is not None):
            phrase_set = shared.value
            names = np.array(phrase_set.items, object)
            for rows, data, offsets in text_blocks(batches):
                first, text, owner, low, high = _search(phrase_set, data, offsets, slop)
                flags = covered(low, high, int(first[-1]))
                earlier = rows.select(list(added)).to_pylist() if again else None
                pairs = np.unique(np.stack([text, owner], axis=1), axis=0) if len(text) else np.zeros((0, 2), np.int64)
                at = np.searchsorted(pairs[:, 0], np.arange(rows.num_rows + 1))
                out = []
                for i in range(rows.num_rows):
                    own = flags[first[i]: first[i + 1]]
                    hit = {*names[pairs[at[i]: at[i + 1], 1]]}
                    if again:  # join what earlier parts of the benchmark have found
                        hit |= {*earlier[i]["hit_items"]}
                        for s in earlier[i]["hit_spans"]:
                            own[s["start"]: s["end"]] = True
                    spans = [{"start": s, "end": e} for s, e in zip(*_spans(own), strict=True)] if hit else []
                    out.append((len(own), int(own.sum()), spans, sorted(hit)))
                columns = list(zip(*out, strict=True))
                kept = rows.drop_columns(list(added)) if again else rows
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.list_(span)), pa.array(columns[3], pa.list_(pa.string()))],
                    [*kept.schema.names, *added])

        found = (rest if found is None else found).mapInArrow(run, schema)
    return found


def list_or_empty(parts: Iterator[tuple[list[str], list[str]]]) -> Iterator[tuple[list[str], list[str]]]:
    """The parts, or one empty part if there is none, so that documents are still counted."""
    some = False
    for part in parts:
        some = True
        yield part
    if not some:
        yield [], []


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, share: float = 0.0) -> DataFrame:
    """Documents of which at most ``share`` of the words lie in benchmark phrases, with their own columns.

    Columns named like those of a search keep their values.  Documents without words stay, and so do repeated rows.
    """
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in FOUND}
    found = find_phrases(docs.withColumnsRenamed(own), benchmark, window)
    clean = found.where((F.col("hit_words") == 0) | (F.col("hit_words") <= share * F.col("word_count")))
    return clean.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words inside benchmark phrases of ten words, and a digest of the items they belong to."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = find_phrases(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("word_count").alias("n_words"), F.col("hit_words").alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("hit_words") > 0).alias("contaminated"))
