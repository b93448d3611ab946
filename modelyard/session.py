"""Session and storage helpers shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job expects; the cluster may override partition counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "modelyard",
                  extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and Arrow transfer switched on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def bounded_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Hands rows to Python in batches of about ``size`` bytes while the block runs.

    Every task of an executor and its Python worker hold a batch several times over, which
    adds up with long texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs keep their tables in that shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_store(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables one run of a job keeps (raw, clean, registry, models)."""
    return f"{checkpoint_root(spark)}/modelyard/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back, cutting the lineage.

    Used where a later step must not recompute a non-trivial plan (or where a table
    is both read and replaced); the folder lives in the shared store, so a lost
    executor does not lose it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
