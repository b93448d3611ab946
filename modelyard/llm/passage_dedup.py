"""Removing word passages that occur earlier in the corpus, found by difference-cover anchors.

Positions whose remainder lies in a difference cover carry an anchor, a hash of a few
words.  Whatever two positions a common passage has, some shift brings both to covered
positions, so the two share an aligned anchor.  Passages around repeated anchors are
then extended to full windows, of which only the first occurrence stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.anchors import PLACES, first_in_block, flags_at, keep_texts, repeated, with_text_key
from modelyard.llm.blocks import covered, per_text, span_hashes, text_blocks, window_starts, word_hashes, word_spans
from modelyard.session import job_store, read_table

#: Difference covers by period: every remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
#: Words of a passage, and the period of the cover; an anchor has ``WINDOW - PERIOD + 1`` words.
WINDOW, PERIOD = 20, 13

JUDGED = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string, places array<int>, ref long, tie long"


def _judged(rows, n_words, n_removed, digests, texts, places) -> pa.RecordBatch:
    return pa.record_batch([rows.column("doc_id"), pa.array(n_words, pa.int64()),
                            pa.array(n_removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string()),
                            pa.array(places, pa.list_(pa.int32())), rows.column("ref"), rows.column("tie")],
                           ["doc_id", "n_words", "n_removed", "kept_sha256", "text", "places", "ref", "tie"])


def _kept(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, gone: np.ndarray) -> list[bytes]:
    """For each text its remaining words joined by blanks."""
    raw = data.tobytes()
    return [b" ".join([raw[starts[w]: ends[w]] for w in np.flatnonzero(~gone[a:b]) + a])
            for a, b in zip(first[:-1], first[1:])]


def judge(docs: DataFrame, window: int = WINDOW, period: int = PERIOD) -> DataFrame:
    """One row per document with its words, how many of them are repeated, and what remains.

    A word is removed if a window of ``window`` words around it also begins earlier: in a
    document with a smaller id, or before it in the same document.  Windows are judged on
    the input.  Returned are ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and,
    where something was removed, the remaining words in ``kept_text``.  Null and empty
    texts have no words.  Repeated rows (same id and text) count as one document and get
    the same result; a null id counts as smaller than all others.
    """
    cover, width = COVERS[period], window - period + 1
    if width < 1:
        raise ValueError("the window must be at least as long as the period")
    store = job_store(docs.sparkSession, "passage_dedup")
    keyed = with_text_key(docs)

    def find_anchors(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            text = np.repeat(np.arange(rows.num_rows), np.diff(first))
            at = window_starts(first, width)
            place = at - first[text[at]]
            chosen = np.isin(place % period, cover) & (np.diff(first)[text[at]] >= window)
            at, place = at[chosen], place[chosen]
            yield first_in_block(span_hashes(hashes, at, at + width), rows.column("ref").to_numpy()[text[at]], place)

    found = repeated(keyed.mapInArrow(find_anchors, PLACES))

    def settle(batches):  # texts without repeated anchors are done; the others go on
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            texts, places = rows.column("text").to_pylist(), rows.column("places").to_pylist()
            kept = _kept(data, starts, ends, first, np.zeros(len(starts), bool))
            yield _judged(rows, np.diff(first), np.zeros(rows.num_rows, int),
                          [None if p else hashlib.sha256(k).hexdigest() for p, k in zip(places, kept)],
                          [t if p else None for p, t in zip(places, texts)], places)

    # Texts that share an id are told apart by a tie number; most ids have one text, and 0 is small to send.
    alone = keyed.groupBy("ref").agg((F.min("text_key") == F.max("text_key")).alias("alone"))
    tie = F.when(F.col("alone"), 0).otherwise(F.col("text_key")).alias("tie")
    settled = keep_texts(keyed.join(found.join(alone, "ref"), "ref", "left").select("doc_id", "text", "places", "ref", tie)
                         .mapInArrow(settle, JUDGED), f"{store}/settled")
    open_texts = settled.where("text IS NOT NULL")

    def extend(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            text = np.repeat(np.arange(rows.num_rows), np.diff(first))
            anchors = np.concatenate([[0], np.cumsum(flags_at(rows, "places", first))])
            at = window_starts(first, window)
            at = at[anchors[at + period] > anchors[at]]
            refs, ties = rows.column("ref").to_numpy(), rows.column("tie").to_numpy()
            # The order of the corpus: by id, for equal ids by tie number; repeated rows are one document.
            order = np.lexsort((ties, refs))
            new = np.append(True, (np.diff(refs[order]) != 0) | (np.diff(ties[order]) != 0))
            rank = np.empty(rows.num_rows, np.int64)
            rank[order] = np.cumsum(new)
            single = np.zeros(rows.num_rows, bool)
            single[order[new]] = True
            at = at[single[text[at]]]
            place = at - first[text[at]]
            batch = first_in_block(span_hashes(hashes, at, at + window), refs[text[at]], place, rank[text[at]] << 32 | place)
            yield pa.record_batch([*batch.columns, pa.array(ties[text[at]])], [*batch.schema.names, "tie"])

    own = F.struct("ref", "tie", "place")
    windows = open_texts.select("text", "places", "ref", "tie").mapInArrow(extend, PLACES + ", tie long")
    later = (windows.withColumn("first", F.min(own).over(Window.partitionBy("key"))).where(F.col("known") | (own > F.col("first")))
             .groupBy("ref", "tie").agg(F.collect_set("place").alias("windows")))

    def remove(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            at = np.flatnonzero(flags_at(rows, "windows", first))
            gone = covered(at, at + window, len(starts))
            kept, removed = _kept(data, starts, ends, first, gone), per_text(gone, first)
            yield _judged(rows, np.diff(first), removed, [hashlib.sha256(k).hexdigest() for k in kept],
                          [k.decode() if n else None for k, n in zip(kept, removed)], [None] * rows.num_rows)

    removed = open_texts.drop("places").join(later, ["ref", "tie"], "left").select(
        "doc_id", "text", "windows", "ref", "tie").mapInArrow(remove, JUDGED)
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256", F.col("text").alias("kept_text")]
    return settled.where("text IS NULL").select(*columns).unionByName(removed.select(*columns))


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many words belong to passages of twenty words seen earlier, and a digest of the rest."""
    return judge(read_table(spark, data_dir, "documents")).drop("kept_text")
