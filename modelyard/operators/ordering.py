"""Global row positions and running sums without a single-partition window.

A window with no ``PARTITION BY`` sorts every row in one task.  Instead rows are
bucketed by a value that is monotone in the ordering, each bucket is counted,
the (small) table of bucket totals is prefix-summed, and a window runs inside
each bucket only.  Bucket counts are bounded by ``buckets`` per group, so the
offset table stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60  # seeded_key() yields 60-bit non-negative integers
#: Whole records that one task is to sort.
ROWS_PER_TASK = 500_000


def seeded_key(seed: int | str, *cols) -> Column:
    """Reproducible pseudo-random 60-bit key of the given columns.

    ``conv(substr(md5(seed|cols), 1, 15), 16, 10)``: the same seed and values give the
    same key on any run, partitioning or engine that has MD5.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) if isinstance(c, str)
                                  else F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(key: Column, buckets_log2: int = 12) -> Column:
    """Top bits of a ``seeded_key``: uniform buckets that preserve key order."""
    return F.shiftright(key, HASH_BITS - buckets_log2)


def _as_long(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return F.unix_date(c)
    return c.cast("double")


def range_bucket(df: DataFrame, col: str, buckets: int = 1024) -> Column:
    """Equal-width buckets over the observed range of a numeric or time column.

    Runs one global min/max aggregate (a one-row summary) to fix the width.
    """
    dtype = dict(df.dtypes)[col]
    v = _as_long(F.col(col), dtype)
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    if lo is None:
        return F.lit(0).cast("long")
    width = max((float(hi) - float(lo)) / buckets, 1e-300)
    return F.least(F.floor((v - F.lit(float(lo))) / F.lit(width)), F.lit(buckets - 1)).cast("long")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over so many tasks that each can sort its rows in memory."""
    needed = -(-df.count() // ROWS_PER_TASK)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(needed, *keys)


def add_position(df: DataFrame, order_cols: Sequence, name: str = "pos", by: Sequence[str] = (),
                 bucket: Column | None = None, buckets: int = 1024, bounded_groups: bool = False,
                 wide: bool = False) -> DataFrame:
    """Add the 0-based position of each row in ``order_cols`` order, per ``by`` group.

    ``bucket`` must be non-decreasing in the ordering; by default it is a range
    bucket of the first ordering column.  Ties in ``order_cols`` are broken
    arbitrarily, so callers pass a unique ordering when positions must be stable.
    ``bounded_groups`` says the ``by`` groups are few (classes, columns), which
    bounds the offset table and lets it be broadcast.  ``wide`` rows are counted first and
    sorted in more tasks as they grow in number.
    """
    by = list(by)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if bucket is None:
        first = order_cols[0]
        bucket = range_bucket(df, first, buckets)
    t = df.withColumn("_bkt", bucket)
    counts = t.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if bounded_groups or not by:
        offsets = F.broadcast(offsets)
    t = t.join(offsets, on=[*by, "_bkt"], how="inner")
    if wide:
        t = spread(t, *by, "_bkt")
    inner = Window.partitionBy(*by, "_bkt").orderBy(*order_exprs)
    return t.withColumn(name, (F.col("_off") + F.row_number().over(inner) - 1).cast("long")).drop("_bkt", "_off")


def add_running_sums(df: DataFrame, value_cols: Sequence[str], order_col: str, by: Sequence[str] = (),
                     buckets: int = 1024, suffix: str = "_cum", bounded_groups: bool = True) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order per ``by`` group.

    ``order_col`` must be unique within a group (callers aggregate per value first).
    """
    by = list(by)
    bucket = range_bucket(df, order_col, buckets)
    t = df.withColumn("_bkt", bucket)
    totals = t.groupBy(*by, "_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bkt", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                           for c in value_cols])
    if bounded_groups or not by:
        offsets = F.broadcast(offsets)
    t = t.join(offsets, on=[*by, "_bkt"], how="inner")
    inner = Window.partitionBy(*by, "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for c in value_cols:
        t = t.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(inner))
    return t.drop("_bkt", *[f"_o_{c}" for c in value_cols])
