"""Table and file sinks, and read-or-seed of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by=None) -> None:
    """Write a Parquet table.

    ``append`` adds rows (creating the table if absent); ``replace`` drops the table
    and recreates it with ``df``'s schema; ``truncate`` keeps the stored schema and
    reloads the rows, cast to it.
    """
    spark = df.sparkSession
    if mode == "truncate" and table_exists(spark, path):
        schema = spark.read.parquet(path).schema
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        spark_mode = "overwrite"
    elif mode in ("replace", "truncate"):
        spark_mode = "overwrite"
    elif mode == "append":
        spark_mode = "append"
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.mode(spark_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_seed(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Read a stored table; when it is missing or empty, store ``source`` there first."""
    if table_exists(spark, path) and not spark.read.parquet(path).isEmpty():
        return spark.read.parquet(path)
    source.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header line; fields quoted only when they need it."""
    (df.write.mode("overwrite").option("header", "true").option("quoteAll", "false")
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def csv_field(c) -> "F.Column":
    """One CSV field as written: quoted (inner quotes doubled) when it holds a comma,
    a quote or a line break; NULL as an empty field."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(s.rlike('[,"\r\n]'), quoted).otherwise(s), F.lit(""))


def append_lines(lines: DataFrame, path: str) -> None:
    """Append a one-column frame of text lines to a folder of text files."""
    lines.write.mode("append").text(path)
