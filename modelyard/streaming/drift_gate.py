"""Gates and drift verdicts for listing batches while their rows stream in.

Rows of a batch may arrive hours late.  A streaming aggregation keeps the distinct records
of every open batch as state and gives them out when the watermark, which follows the run
times in the batch ids, has passed the batch: then all of its rows are in.  Closed
batches are judged as in :mod:`modelyard.plans.listing_gate`, one step for each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.ingest import stored
from modelyard.plans.listing_gate import decisions, judge
from modelyard.plans.listings import batch_hour
from modelyard.streaming.sources import marker_row, run_until_drained

#: A batch lands within the hour of its run time; its last rows may come six hours after that.
LATEST_ROWS = "7 hours"
#: The status of a row without a record, which only says that time has gone on.
MARKER = "marker"


def closed_batches(raw: DataFrame, delay: str = LATEST_ROWS) -> DataFrame:
    """The distinct records of each batch, once it is ``delay`` older than the newest batch seen.

    Later rows are not taken in any more; Spark counts them as ``numRowsDroppedByWatermark``.
    """
    # markers must reach the watermark, so rows are told apart by status only afterwards
    return (raw.withColumn("hour", batch_hour()).withWatermark("hour", delay)
            .groupBy("hour", "batch_id", "status", "payload")
            .agg(F.min("raw_id").alias("raw_id"), F.count(F.lit(1)).alias("copies"), F.min("load_timestamp").alias("loaded_at")))


def start(raw: DataFrame, store: str, checkpoint: str, delay: str = LATEST_ROWS):
    """Judges all batches that close while the available rows are read."""

    def each(batch: DataFrame, epoch: int) -> None:
        records = batch.filter(F.col("status") == "loaded").drop("status", "hour").persist()
        if not records.isEmpty():
            judge(records, ["hour", "batch_id"], store, epoch)
        records.unpersist()

    return run_until_drained(closed_batches(raw, delay).writeStream.outputMode("append").foreachBatch(each), checkpoint)


def current(spark: SparkSession, store: str) -> DataFrame | None:
    """The decisions on all batches judged so far."""
    found = stored(spark, f"{store}/verdicts")
    return None if found is None else decisions(found)


def mark_time(like: DataFrame, at: datetime) -> DataFrame:
    """A row for the landing folder that closes batches older than ``at``, for hours in which nothing lands."""
    return marker_row(like.sparkSession, like.schema, batch_id=F.lit(f"{MARKER}__{at.astimezone(timezone.utc).isoformat()}"),
                      status=F.lit(MARKER), load_timestamp=F.lit(at))


def in_order(raw: DataFrame, slices: int) -> Iterator[DataFrame]:
    """A table in slices as they were loaded, oldest first, and at last a marker that closes all batches.

    Each slice must be read before the next one lands, as rows of one slice may lie in any of its files.
    """
    loaded = F.unix_micros("load_timestamp")
    cuts = F.percentile_approx(loaded, [i / slices for i in range(1, slices)], 10_000) if slices > 1 else F.array()
    times, last = raw.agg(cuts, F.max(batch_hour())).first()
    times = [None, *sorted(set(times or [])), None]
    for low, high in zip(times, times[1:]):
        part = raw if low is None else raw.filter(loaded > low)
        yield part if high is None else part.filter(loaded <= high)
    if last is not None:
        yield mark_time(raw, last.astimezone(timezone.utc) + timedelta(days=1))
