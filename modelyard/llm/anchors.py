"""Finding anchors that occur more than once, and bringing them back to their texts.

An anchor is a hash of a short stretch of text.  A block of texts keeps only the first
occurrence of each anchor for the shuffle: an anchor that the block holds twice is
known to be repeated, so a stretch shared by very many documents costs one row a block.
"""

from __future__ import annotations

import gc
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.blocks import mix

#: Stands for a null id.
NO_ID = -(1 << 63)
PLACES = "key long, known boolean, ref long, place int"


def with_text_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty), ``ref`` (the id, with a number for null) and ``text_key``.

    Only repeated rows share a ``text_key``; rows that share an id share a ``ref``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "*", F.coalesce("doc_id", F.lit(NO_ID)).alias("ref"), F.xxhash64("doc_id", "text").alias("text_key"))


def first_in_block(hashes: np.ndarray, refs: np.ndarray, places: np.ndarray,
                   rank: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of :data:`PLACES` for the anchors of a block.

    The first occurrence (by ``rank`` if given) carries the anchor's hash; later ones get
    a key of their own, as they are ``known`` to be repeated.
    """
    order = np.argsort(hashes, kind="stable") if rank is None else np.lexsort((rank, hashes))
    ordered = hashes[order]
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = ordered[1:] == ordered[:-1]
    known = again.copy()
    if rank is None:
        known[order[:-1]] |= ordered[1:] == ordered[:-1]
    keys = np.where(again, mix(mix(refs.view(np.uint64)) + places.astype(np.uint64)), hashes)
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(known), pa.array(refs),
                            pa.array(places.astype(np.int32))], ["key", "known", "ref", "place"])


def repeated(places: DataFrame, kept: str | Column = "place") -> DataFrame:
    """(ref, places) of all anchors that occur twice or more; ``kept`` is what is collected of each."""
    everywhere = F.count(F.lit(1)).over(Window.partitionBy("key"))
    found = places.withColumn("n", everywhere).where("known OR n > 1")
    return found.groupBy("ref").agg(F.collect_set(kept).alias("places"))


def flags_at(rows: pa.RecordBatch, column: str, first: np.ndarray) -> np.ndarray:
    """True at each listed place of each text, as one array over the block.

    Null lists count as empty; places past the end of a text, from another one with its id, are passed over.
    """
    lists = rows.column(column).to_pylist()
    flags = np.zeros(int(first[-1]), bool)
    for start, end, places in zip(first, first[1:], lists):
        if places:
            places = start + np.array(places, np.int64)
            flags[places[places < end]] = True
    return flags


def keep_texts(texts: DataFrame, path: str) -> DataFrame:
    """Writes texts for the steps to come, compressed well, and reads them back.

    The driver's garbage is collected then: only that frees the disk that the shuffles
    of finished steps hold, and the next steps need it.  Right after a step its plan is
    still in use by listeners, hence the second time.
    """
    texts.write.option("compression", "zstd").parquet(path)
    spark = texts.sparkSession
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
    return spark.read.parquet(path)
