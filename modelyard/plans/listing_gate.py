"""Gates and drift verdicts for landed listing batches, against a stored history.

A batch passes when every required field is a key of some record and at most a fifth of its
raw records lack a price.  Passed batches are tested for drift against all that passed before
them and then join the history, which is kept as counts of values: reading it never
touches earlier rows.  The history is a table of steps; each step holds the counts of its own
batches, every sixteenth those of everything so far.  A step that is run again replaces
what it wrote and looks only at earlier steps, so no batch is tested against itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators import batch_drift
from modelyard.operators.ingest import replace_partitions, stored
from modelyard.plans.listings import (MAX_NULL_SHARE, NUMERIC_FIELDS, TEXT_FIELDS, batch_hour, clean_records, price_missing,
                                      raw_listings, require_columns_table)
from modelyard.session import job_store, materialize

MERGE_EVERY = 16
FAILED = "failed"


def distinct_records(raw: DataFrame) -> DataFrame:
    """(batch_id, payload, raw_id, copies, loaded_at): rows of a batch with one payload are one record."""
    return raw.groupBy("batch_id", "payload").agg(
        F.min("raw_id").alias("raw_id"), F.count(F.lit(1)).alias("copies"), F.min("load_timestamp").alias("loaded_at"))


def gate(records: DataFrame) -> DataFrame:
    """(batch_id, loaded_at, reason) for each batch of distinct records; ``reason`` is null where it passes."""
    missing = require_columns_table(records).select("batch_id", "missing")
    t = records.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        (F.sum(F.when(price_missing(), F.col("copies")).otherwise(0)) / F.sum("copies")).alias("share"))
    reason = (F.when(F.size("missing") > 0, F.concat(F.lit("missing fields: "), F.array_join("missing", ", ")))
              .when(F.col("share") > MAX_NULL_SHARE, "too many records without a price"))
    return t.join(missing, "batch_id").select("batch_id", "loaded_at", reason.alias("reason"))


def history(spark: SparkSession, path: str, step: int) -> DataFrame | None:
    """Counts of all values that passed before a step: those of the latest merged step and of the steps since."""
    table = stored(spark, path)
    if table is None:
        return None
    earlier = table.filter(F.col("step") < step)
    merged = earlier.filter(F.col("merged")).agg(F.max("step")).first()[0]
    parts = earlier.filter(~F.col("merged")) if merged is None else earlier.filter(
        (F.col("step") == merged) & F.col("merged") | (F.col("step") > merged) & ~F.col("merged"))
    return batch_drift.merge_counts(parts)


def judge(records: DataFrame, order: list[str | Column], store: str, step: int = 0) -> DataFrame:
    """One row for each batch of ``records``, after these were added to the history in ``store``.

    Columns: batch_id, position (among the passed batches of this step, null if it failed),
    reason (of failing), new_values (text values that no earlier passed batch had; none for the very
    first) and drift, both null where the batch failed.  ``order`` sorts the batches; it may name
    batch_id, loaded_at and hour.
    """
    spark = records.sparkSession
    gates = gate(records).withColumn("hour", batch_hour())
    # one row for each batch, so a single task may order them
    place = F.row_number().over(Window.partitionBy(F.isnull("reason")).orderBy(*order)) - 1
    gates = materialize(gates.withColumn("idx", F.when(F.isnull("reason"), place).cast("long")), f"{store}/gates/step={step}")
    passed = gates.filter(F.isnull("reason")).select("batch_id", "idx")
    rows = clean_records(records).join(passed, "batch_id")
    counts = materialize(batch_drift.count_values(rows, NUMERIC_FIELDS, TEXT_FIELDS), f"{store}/counts/step={step}")

    known = history(spark, f"{store}/history", step)
    prices = F.sum(F.when(F.col("column_name") == "price", F.col("n")).otherwise(0)).alias("rows")  # every clean row has one
    sizes = passed.select("idx").join(counts.groupBy("idx").agg(prices), "idx", "left").fillna(0, ["rows"])
    new = batch_drift.merge_counts(counts).withColumn("merged", F.lit(False))
    if known is not None:
        known = materialize(known, f"{store}/known/step={step}")
        before = F.lit(batch_drift.EARLIER).cast("long").alias("idx")
        sizes = sizes.unionByName(known.groupBy(before).agg(prices))
        counts = counts.unionByName(known.select("*", before))
    if step % MERGE_EVERY == MERGE_EVERY - 1:
        everything = new.drop("merged") if known is None else new.drop("merged").unionByName(known)
        new = new.unionByName(batch_drift.merge_counts(everything).withColumn("merged", F.lit(True)))
    drift = (batch_drift.evaluate(counts, sizes, NUMERIC_FIELDS, TEXT_FIELDS)
             .groupBy("idx").agg(F.first("dataset_drift").alias("drift")))
    first = counts.filter(F.isnull("x")).groupBy("column_name", "value").agg(F.min("idx").alias("idx"))
    first = first.filter(F.col("idx") > (0 if known is None else batch_drift.EARLIER)).groupBy("idx").agg(
        F.count(F.lit(1)).alias("new_values"))
    result = materialize(
        gates.join(drift, "idx", "left").join(first, "idx", "left").select(
            "batch_id", F.col("idx").alias("position"), "reason",
            F.when(F.isnull("reason"), F.coalesce("new_values", F.lit(0))).alias("new_values"), "drift"),
        f"{store}/verdicts/step={step}")
    replace_partitions(new.withColumn("step", F.lit(step)), f"{store}/history", ["step"])
    return result


def decisions(verdicts: DataFrame) -> DataFrame:
    """Verdicts as the table that says what to do with each batch: 'train', 'skip' or 'failed'."""
    passed = F.isnull("reason")
    return verdicts.select("batch_id", passed.alias("passed_gates"), "new_values", "drift",
                           F.when(passed, batch_drift.decision(F.col("drift"))).otherwise(FAILED).alias("decision"))


def gate_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions on all landed batches at once, in the order of their run times."""
    store = job_store(spark, "gate_landed_batches")
    records = materialize(distinct_records(raw_listings(spark, data_dir)), f"{store}/records")
    return decisions(judge(records, ["hour", "batch_id"], store))
