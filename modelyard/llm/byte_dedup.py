"""Removing byte strings that repeat anywhere in the corpus, with suffix arrays of shards.

Each window of ``length`` bytes chooses one anchor inside it by content alone, so equal
windows choose equal anchors.  Stretches of text around anchors that occur twice or more
are dealt to shards by anchor: whatever a window equals lies in its own shard.  A shard
sorts their suffixes by induced sorting, and the permuted common prefixes tell which
windows begin elsewhere too.  Equal stretches are sent once, with their number.  Most share
little more than their anchor, so only windows whose middle part occurs twice are sorted.

An anchor near the edge of a widespread passage has as many different stretches as there
are texts with the passage.  Such stretches are cut into runs of windows, which are dealt
out by hashes of their bytes: equal runs still meet, and no task gets them all.  Only a run
that shares its middle with others, but is not equal to one, is taken apart into windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.anchors import PLACES, first_in_block, flags_at, keep_texts, repeated, with_text_key
from modelyard.llm.blocks import BYTE_VALUES, covered, mix, per_text, ranges, span_hashes, text_blocks
from modelyard.llm.suffixes import repeated_starts
from modelyard.session import job_store, read_table

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 400, 32
#: Bytes that a shard sorts at a time; it may pass this by the stretches of one anchor.
SHARD_BYTES = 4 << 20
#: Runs into which the windows around an anchor are cut; those of a run share all but a few of their bytes.
RUNS = 12
#: Bytes of different stretches from which an anchor is taken apart, and how many of them at a time.
ANCHOR_BYTES, STRETCHES = 256 << 10, 2000
#: No UTF-8 text holds this byte.
SEPARATOR = 0xFF

PLACE_BITS = np.uint64(28)
SPANS = "content long, spans array<struct<first:int,count:int>>"
JUDGED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string, text_key long, places array<int>"


def window_anchors(data: np.ndarray, offsets: np.ndarray, length: int, width: int):
    """Runs of successive windows with one anchor: first window, number of windows, anchor place and hash, text."""
    n, span = len(data), length - width + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at = np.arange(n - width + 1)
    hashes = span_hashes(BYTE_VALUES[data], at, at + width)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    values = hashes & ~low | at.astype(np.uint64) & low  # the leftmost of equal hashes
    # The least value of each ``span`` successive ones, from running minima to both sides inside pieces of that length.
    pieces = -(-len(values) // span) * span
    padded = np.full(pieces, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(-1, span)
    right = np.minimum.accumulate(padded, axis=1).reshape(-1)
    left = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    least = np.minimum(left[starts], right[starts + span - 1])
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))) if len(starts) else starts
    place = (least[new] & low).astype(np.int64)
    base = starts[new] >> int(PLACE_BITS) << int(PLACE_BITS)  # places in very long texts are cut to their low bits
    place = np.where(base + place < starts[new], base + place + (1 << int(PLACE_BITS)), base + place)
    return starts[new], np.diff(np.append(new, len(starts))), place, hashes[place], text[new]


def _stretches(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int, width: int):
    """The runs of windows around repeated anchors, with a hash of the bytes that each run covers."""
    first, count, place, anchor, text = window_anchors(data, offsets, length, width)
    chosen = flags_at(rows, "places", offsets)[place]
    first, count, place, anchor, text = first[chosen], count[chosen], place[chosen], anchor[chosen], text[chosen]
    content = span_hashes(BYTE_VALUES[data], first, first + count + length - 1)
    return first, count, place, anchor, text, content ^ (anchor >> np.uint64(1))


def _runs(flags: np.ndarray) -> list[dict]:
    """The runs of true flags."""
    steps = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "count": int(b - a)} for a, b in zip(steps[::2], steps[1::2])]


def _span_rows(contents: list[int], spans: list[list[dict]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32())]))
    return pa.record_batch([pa.array(contents, pa.int64()), pa.array(spans, kind)], ["content", "spans"])


def _cut_runs(begins: np.ndarray, windows: np.ndarray, at: np.ndarray, length: int):
    """Runs of windows that begin about equally far before the anchor, for stretches one after another.

    For each distance: the stretches with such windows, the first of these and the one after
    the last, and where the part that all such windows share begins and ends.  ``at`` is the
    anchor's place in each stretch.  Equal windows have it at the same place, so they lie in
    runs of one distance with equal shared parts.
    """
    bounds = np.unique(np.linspace(0, length, RUNS + 1).astype(np.int64))
    for near, far in zip(bounds, bounds[1:] - 1):  # bytes from a window's begin to the anchor
        low, high = np.maximum(at - far, 0), np.minimum(at - near + 1, windows)
        own = np.flatnonzero(low < high)
        anchor = begins[own] + at[own]
        yield own, low[own], high[own], anchor - near, anchor - far + length


def _may_repeat(data: np.ndarray, ends: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For stretches one after another in ``data``: the first window that may be repeated, and the one after the last."""
    begins = np.append(0, ends[:-1])
    windows = ends - begins - length + 1
    first, last = windows.copy(), np.zeros(len(ends), np.int64)
    values = BYTE_VALUES[data]
    for own, low, high, start, end in _cut_runs(begins, windows, at, length):
        _, which, times = np.unique(span_hashes(values, start, end), return_inverse=True, return_counts=True)
        again = times[which] > 1
        own = own[again]
        first[own], last[own] = np.minimum(first[own], low[again]), np.maximum(last[own], high[again])
    return first, last


def _repeated_in_shard(stretches: list[tuple], length: int) -> pa.RecordBatch:
    """Spans of repeated windows for each of some stretches (content, copies, bytes, anchor's place)."""
    sizes = np.array([len(s[2]) for s in stretches])
    data = np.frombuffer(b"".join(s[2] for s in stretches), np.uint8)
    first, last = _may_repeat(data, np.cumsum(sizes), np.array([s[3] for s in stretches]), length)
    spans = [[{"first": 0, "count": int(size) - length + 1}] if s[1] > 1 else [] for s, size in zip(stretches, sizes)]
    chosen = np.flatnonzero(first < last)
    pieces = [np.frombuffer(stretches[i][2], np.uint8)[first[i]: last[i] + length - 1] for i in chosen]
    if pieces:
        text = np.full(sum(len(p) + 1 for p in pieces), SEPARATOR, np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        starts = ends - [len(p) for p in pieces]
        for start, piece in zip(starts, pieces):
            text[start: start + len(piece)] = piece
        found = repeated_starts(text, length)
        for i, start, end in zip(chosen, starts, ends):
            if not spans[i]:
                spans[i] = [{"first": int(first[i]) + run["first"], "count": run["count"]}
                            for run in _runs(found[start: end - length + 1])]
    return _span_rows([s[0] for s in stretches], spans)


def _stretch_blocks(batches, length: int):
    """Rows, byte values, begins, numbers of windows and anchors' places for a bounded number of stretches at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, STRETCHES):
            rows = batch.slice(first, STRETCHES)
            pieces = rows.column("bytes").to_pylist()
            ends = np.cumsum([len(p) for p in pieces])
            begins = np.append(0, ends[:-1])
            values = BYTE_VALUES[np.frombuffer(b"".join(pieces), np.uint8)]
            yield rows, values, begins, ends - begins - length + 1, rows.column("at").to_numpy().astype(np.int64)


def _repeated_windows(stretches: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows for stretches (content, copies, bytes, at) of any number, in rows of :data:`SPANS`.

    First whole runs of windows are compared, and the parts that their windows share.  One of
    several equal runs stands for all of them when single windows are compared.
    """

    def compare_runs(batches):
        for rows, values, begins, windows, at in _stretch_blocks(batches, length):
            refs, found = rows.column("content").to_numpy(), []
            for number, (own, low, high, start, end) in enumerate(_cut_runs(begins, windows, at, length)):
                whole = span_hashes(values, begins[own] + low, begins[own] + high + length - 1)
                found.append((span_hashes(values, start, end), refs[own], np.full(len(own), 2 * number)))
                found.append((~whole, refs[own], np.full(len(own), 2 * number + 1)))
            hashes, refs, places = (np.concatenate(x) for x in zip(*found))
            runs = first_in_block(hashes, refs, places)
            later = runs.column("key").to_numpy() != hashes.view(np.int64)
            yield pa.record_batch([*runs.columns, pa.array(later)], [*runs.schema.names, "later"])

    def take_apart(batches):
        for rows, values, begins, windows, at in _stretch_blocks(batches, length):
            refs = rows.column("content").to_numpy()
            times = np.zeros((len(refs), 2 * RUNS), np.int8)  # 0: occurs once, 1: repeated, 2: repeated and stands for the others
            for row, runs in zip(times, rows.column("runs").to_pylist()):
                for run in runs:
                    row[run["place"]] = 1 + run["leads"]
            alone, equal = [], []
            for number, (own, low, high, _, _) in enumerate(_cut_runs(begins, windows, at, length)):
                shared, whole = times[own, 2 * number], times[own, 2 * number + 1]
                for chosen, out in (((shared > 0) & (whole != 1), alone), (whole > 0, equal)):
                    out.append((own[chosen], low[chosen], (high - low)[chosen]))
            own, first, count = (np.concatenate(x) for x in zip(*alone))
            starts = ranges(begins[own] + first, count)
            own = np.repeat(own, count)
            single = first_in_block(span_hashes(values, starts, starts + length), refs[own], starts - begins[own])
            yield pa.record_batch([*single.columns, pa.array(np.ones(len(own), np.int32))], [*single.schema.names, "count"])
            own, first, count = (np.concatenate(x) for x in zip(*equal))
            keys = mix(mix(refs[own].view(np.uint64)) + first.astype(np.uint64))
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.ones(len(own), bool)), pa.array(refs[own]),
                                   pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                                  [*single.schema.names, "count"])

    def join_up(batches):
        for batch in batches:
            spans = []
            for found in batch.column("places").to_pylist():
                first = np.array([f["place"] for f in found])
                last = first + [f["count"] for f in found]
                spans.append(_runs(covered(first, last, last.max())))
            yield _span_rows(batch.column("ref").to_pylist(), spans)

    whole = F.struct(F.lit(0).alias("first"), (F.octet_length("bytes") - length + 1).alias("count"))
    copied = stretches.where("copies > 1").select("content", F.array(whole).alias("spans"))
    pieces, same = stretches.select("content", "bytes", "at"), Window.partitionBy("key")
    leads = ~F.col("later") & (F.min("ref").over(same) == F.col("ref"))
    runs = repeated(pieces.mapInArrow(compare_runs, f"{PLACES}, later boolean").withColumn("leads", leads),
                    F.struct("place", "leads")).withColumnRenamed("places", "runs")
    windows = pieces.join(runs, pieces["content"] == runs["ref"]).select("content", "bytes", "at", "runs").mapInArrow(
        take_apart, f"{PLACES}, count int")
    return repeated(windows, F.struct("place", "count")).mapInArrow(join_up, SPANS).unionByName(copied)


def judge(docs: DataFrame, length: int = LENGTH, width: int = ANCHOR) -> DataFrame:
    """One row per document with the bytes that repeated strings cover, and what remains.

    Every byte inside a string of ``length`` bytes that also begins anywhere else, in the
    same or another document, is removed.  Returned are ``doc_id``, ``text_key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and, where
    something was removed, ``kept_text``, which leaves out characters that were
    cut in the middle.  Null texts are empty.  Repeated rows are documents of
    their own and so repeat each other.
    """
    store = job_store(docs.sparkSession, "byte_dedup")
    keyed = with_text_key(docs)

    def find_anchors(batches):
        for rows, data, offsets in text_blocks(batches):
            _, _, place, anchor, text = window_anchors(data, offsets, length, width)
            new = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else place
            yield first_in_block(anchor[new], rows.column("ref").to_numpy()[text[new]], place[new] - offsets[text[new]])

    found = repeated(keyed.mapInArrow(find_anchors, PLACES))

    def settle(batches):  # texts without repeated anchors are done; the others go on
        for batch in batches:
            texts, places = batch.column("text").to_pylist(), batch.column("places").to_pylist()
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([0] * len(texts), pa.int64()), pa.array([0] * len(texts), pa.int64()),
                 pa.array([None if p else hashlib.sha256(t.encode()).hexdigest() for t, p in zip(texts, places)], pa.string()),
                 pa.array([t if p else None for t, p in zip(texts, places)], pa.string()), batch.column("text_key"),
                 pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "text_key", "places"])

    settled = keep_texts(keyed.join(found, "ref", "left").select("doc_id", "text", "text_key", "places")
                          .mapInArrow(settle, JUDGED), f"{store}/settled")
    open_texts = settled.where("text IS NOT NULL").select("doc_id", "text_key", "text", "places")

    def cut_out(batches):
        for rows, data, offsets in text_blocks(batches):
            first, count, place, anchor, _, content = _stretches(rows, data, offsets, length, width)
            content, example, copies = np.unique(content, return_index=True, return_counts=True)
            raw = data.tobytes()
            pieces = [raw[first[i]: first[i] + count[i] + length - 1] for i in example]
            yield pa.record_batch([pa.array(content.view(np.int64)), pa.array(anchor[example].view(np.int64)),
                                   pa.array(copies, pa.int64()), pa.array(pieces, pa.binary()),
                                   pa.array((place - first)[example].astype(np.int32))],
                                  ["content", "anchor", "copies", "bytes", "at"])

    def sort_shards(batches):
        waiting, size, last = [], 0, None
        for batch in batches:
            for content, anchor, copies, piece, at in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and anchor != last:
                    yield _repeated_in_shard(waiting, length)
                    waiting, size = [], 0
                waiting.append((content, copies, piece, at))
                size, last = size + len(piece), anchor
        if waiting:
            yield _repeated_in_shard(waiting, length)

    stretches = keep_texts(open_texts.mapInArrow(cut_out, "content long, anchor long, copies long, bytes binary, at int")
                           .groupBy("content", "anchor").agg(F.sum("copies").alias("copies"), F.first("bytes").alias("bytes"),
                                                    F.first("at").alias("at")),
                           f"{store}/stretches")
    widespread = F.broadcast(stretches.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size"))
                             .where(F.col("size") > ANCHOR_BYTES).select("anchor"))
    spans = (stretches.join(widespread, "anchor", "left_anti").select("content", "anchor", "copies", "bytes", "at")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_shards, SPANS).where(F.size("spans") > 0)
             .unionByName(_repeated_windows(stretches.join(widespread, "anchor", "left_semi"), length)))

    def locate(batches):
        for rows, data, offsets in text_blocks(batches):
            first, _, _, _, text, content = _stretches(rows, data, offsets, length, width)
            yield pa.record_batch([pa.array(content.view(np.int64)), pa.array(rows.column("text_key").to_numpy()[text]),
                                   pa.array((first - offsets[text]).astype(np.int32))], ["content", "text_key", "place"])

    gone = (open_texts.mapInArrow(locate, "content long, text_key long, place int")
            .join(spans, "content").select("text_key", F.explode("spans").alias("s"), "place")
            .groupBy("text_key").agg(F.collect_set(F.struct((F.col("place") + F.col("s.first")).alias("first"), "s.count"))
                                     .alias("gone")))

    def remove(batches):
        for rows, data, offsets in text_blocks(batches):
            lists = rows.column("gone").to_pylist()
            starts = np.array([o + s["first"] for o, spans in zip(offsets, lists) for s in spans or ()], np.int64)
            counts = np.array([s["count"] for spans in lists for s in spans or ()], np.int64)
            flags = covered(starts, starts + counts + length - 1, len(data))
            begins = flags & ~np.append(False, flags[:-1])
            edge = offsets[:-1][np.diff(offsets) > 0]
            begins[edge] = flags[edge]
            kept = [data[a:b][~flags[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            removed = per_text(flags, offsets)
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(per_text(begins, offsets)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                 pa.array([k.decode("utf-8", "ignore") if n else None for k, n in zip(kept, removed)], pa.string()),
                 rows.column("text_key"), pa.nulls(rows.num_rows, pa.list_(pa.int32()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "text_key", "places"])

    removed = open_texts.drop("places").join(gone, "text_key", "left").select("doc_id", "text_key", "text", "gone").mapInArrow(
        remove, JUDGED)
    columns = ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("text").alias("kept_text")]
    return settled.where("text IS NULL").select(*columns).unionByName(removed.select(*columns))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; ``n_chars``, if there, follows.

    All rows and columns stay, also where nothing of the text is left.
    """
    changed = judge(docs, length).where("n_removed > 0").groupBy(F.col("text_key").alias("__key")).agg(
        F.first("kept_text").alias("__kept"))
    key = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    both = docs.withColumn("__key", key).join(changed, "__key", "left")
    text = F.coalesce("__kept", "text")
    new = {"text": text} | ({"n_chars": F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(
        F.length("__kept")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return both.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def dedup_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the bytes inside strings of 400 bytes that repeat, and a digest of the rest."""
    return judge(read_table(spark, data_dir, "documents")).drop("kept_text", "text_key")
