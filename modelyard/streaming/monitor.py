"""Live monitoring of the prediction log over five-minute windows.

Windows are tumbling and aligned to the hour.  The watermark bounds the state: rows up to
that much older than the newest one are counted, and requests repeated by retried writes
are dropped.  A window is given out once, when the watermark has passed it.  Each
micro-batch writes its closed windows as a partition of its own, which a replay replaces.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.streaming.sources import marker_row, run_until_drained

READMISSION_MODEL = "diabetes-readmission-model"


def windowed(log: DataFrame, watermark: str = "3 hours", window: str = "5 minutes") -> DataFrame:
    deduped = log.withWatermark("inference_timestamp", watermark).dropDuplicatesWithinWatermark(["request_id"])
    positive = ((F.col("model_name") == READMISSION_MODEL) & (F.col("status") == "success")
                & (F.col("prediction") == 1))
    return (deduped.groupBy(F.window("inference_timestamp", window).alias("w"), "model_name")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "error").alias("errors"),
                 F.avg("response_time_ms").alias("mean_latency_ms"), F.count_if(positive).alias("positive_predictions"))
            .select(F.col("w.start").alias("window_start"), "model_name", "requests", "errors", "mean_latency_ms",
                    "positive_predictions"))


def start(log: DataFrame, path: str, checkpoint: str, watermark: str = "3 hours"):
    def each(batch: DataFrame, epoch: int) -> None:
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").partitionBy("epoch").parquet(path)

    agg = windowed(log, watermark)
    return run_until_drained(agg.writeStream.outputMode("append").foreachBatch(each), checkpoint)


def closed(table: DataFrame) -> DataFrame:
    """All windows that have closed."""
    return table.drop("epoch")


def mark_end(spark: SparkSession, schema: StructType, last: datetime) -> DataFrame:
    """A row a day after the last request; the windows before it close, and its own stays open."""
    return marker_row(spark, schema, request_id=F.lit("marker"), inference_timestamp=F.lit(last + timedelta(days=1)))
