"""Streaming landing and cleaning of the readmission extract.

Each micro-batch is wrapped as raw rows (its epoch is the batch id) and cleaned;
a record enters the clean table only when its hash is not stored yet.  The raw
partition of an epoch is overwritten on replay and clean inserts skip stored
hashes, so replaying an epoch after a crash changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators import ingest
from modelyard.plans.readmission_layers import RECORD_COLUMNS, clean_records
from modelyard.streaming.sources import run_until_drained


def land_and_clean(batch: DataFrame, epoch: int, raw_path: str, clean_path: str) -> int:
    """Write the micro-batch's raw rows (replacing its epoch) and insert its new clean records.

    The source is read again for the clean records: a large batch that is kept would be written to disk.
    """
    raw = batch.select("line_no", F.lit(epoch).cast("long").alias("batch_id"), F.lit("loaded").alias("status"),
                       F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("load_timestamp"),
                       ingest.pack_json(RECORD_COLUMNS).alias("payload"),
                       ingest.record_hash(RECORD_COLUMNS).alias("row_hash"))
    ingest.replace_partitions(raw, raw_path, ["batch_id"])
    return ingest.insert_if_absent(clean_records(batch), clean_path, "row_hash", "line_no", unique=True)


def start(stream: DataFrame, raw_path: str, clean_path: str, checkpoint: str):
    def each(batch: DataFrame, epoch: int) -> None:
        land_and_clean(batch, epoch, raw_path, clean_path)

    return run_until_drained(stream.writeStream.foreachBatch(each), checkpoint)
