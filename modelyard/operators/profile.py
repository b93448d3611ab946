"""Profiling aggregates: overview, missing values, numeric summaries, counts,
cardinality, histograms, target rates and correlations.

Each profile is one aggregate pass (with partial aggregation before the shuffle)
followed by an unpivot of a small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _unpivot_row(df: DataFrame, fields: dict[str, Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per key: ``fields[key]`` gives the values."""
    structs = [F.struct(F.lit(k).alias(names[0]), *[v.alias(n) for v, n in zip(vals, names[1:])])
               for k, vals in fields.items()]
    return df.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, columns, columns per type and per role (numeric or categorical)."""
    fields = df.schema.fields
    ints = [f.name for f in fields if isinstance(f.dataType, INTEGER_TYPES)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    numeric_role = [c for c in ints if c not in set(id_cols)]
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(fields)).alias("columns"),
        F.lit(len(ints)).alias("integer_columns"),
        F.lit(len(strings)).alias("string_columns"),
        F.lit(len(numeric_role)).alias("numeric_role"),
        F.lit(len(strings)).alias("categorical_role"))


def null_profile(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Missing values per column (NULL or an exact token in a text column), highest first."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, T.StringType) and tokens:
            miss = miss | F.col(f.name).isin(list(tokens))
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*exprs)
    long = _unpivot_row(wide, {f.name: [F.col(f.name).cast("long"), F.col("_rows")] for f in fields},
                        ["column_name", "nulls", "_rows"])
    long = long.filter(F.col("nulls") > 0)
    rank = F.row_number().over(Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc()))
    return long.select("column_name", "nulls", (F.col("nulls") / F.col("_rows")).alias("share"),
                       rank.cast("int").alias("rank"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles are exact (``percentile`` keeps a count per distinct value, which is
    small for the integer codes and counts profiled here).
    """
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                  F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
                  F.max(x).alias(f"{c}__max")]
    wide = df.agg(*exprs)
    fields = {c: [F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__std"), F.col(f"{c}__min"),
                  F.col(f"{c}__q")[0], F.col(f"{c}__q")[1], F.col(f"{c}__q")[2], F.col(f"{c}__max")]
              for c in cols}
    out = _unpivot_row(wide, fields, ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    return out.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))


def value_counts(df: DataFrame, col: str, value_name: str = "value") -> DataFrame:
    """Count and share per stored value, NULL included, most frequent first."""
    counts = df.groupBy(F.col(col).alias(value_name)).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(value_name).asc_nulls_last()))
    return counts.select(value_name, "count", (F.col("count") / total).alias("share"), rank.cast("int").alias("rank"))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None, tokens: Sequence[str] = (), top: int = 20) -> DataFrame:
    """Distinct non-missing values per text column, the ``top`` columns with most."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    exprs = []
    for c in cols:
        v = F.col(c)
        if tokens:
            v = F.when(~v.isin(list(tokens)), v)
        exprs.append(F.count_distinct(v).alias(c))
    wide = df.agg(*exprs)
    long = _unpivot_row(wide, {c: [F.col(c).cast("long")] for c in cols}, ["column_name", "distinct_values"])
    rank = F.row_number().over(Window.orderBy(F.col("distinct_values").desc(), F.col("column_name").asc()))
    return long.select("column_name", "distinct_values", rank.cast("int").alias("rank")).filter(F.col("rank") <= top)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin is closed; empty bins kept."""
    spark = df.sparkSession
    stats = df.agg(*[e for c in cols for e in (F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                                                F.max(F.col(c).cast("double")).alias(f"{c}__hi"))])
    bounds = _unpivot_row(stats, {c: [F.col(f"{c}__lo"), F.col(f"{c}__hi")] for c in cols},
                          ["column_name", "lo", "hi"]).filter(F.col("lo").isNotNull())
    bounds = bounds.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   F.col(c).cast("double").alias("x")) for c in cols])))
    values = values.filter(F.col("x").isNotNull())
    # bounds has one row per profiled column: a bounded broadcast
    binned = values.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out


def target_rate(df: DataFrame, target: str, by_cols: Sequence[str], tokens: Sequence[str] = ()) -> DataFrame:
    """Mean of a 0/1 target per value of each ``by`` column; NULL and tokens form no group."""
    long = df.select(F.col(target).alias("_y"),
                     F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                        for c in by_cols])))
    long = long.filter(F.col("value").isNotNull())
    if tokens:
        long = long.filter(~F.col("value").isin(list(tokens)))
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("rate"))
            .orderBy("column_name", "rate", "value"))


def _pair_r(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL when undefined."""
    both = a.isNotNull() & b.isNotNull()
    a2 = F.when(both, a)
    b2 = F.when(both, b)
    return F.try_divide(F.covar_samp(a2, b2), F.stddev_samp(a2) * F.stddev_samp(b2))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, pairwise-complete, NULL when undefined."""
    exprs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        exprs.append(_pair_r(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}"))
    wide = df.agg(*exprs)
    fields = {}
    entries = []
    for a, b in pairs:
        r = F.col(f"{a}__{b}")
        r = F.when(F.isnan(r), None).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    del fields
    return wide.select(F.inline(F.array(*entries)))


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Signed correlation of each column with the target, strongest first, NULLs last."""
    y = F.col(target).cast("double")
    wide = df.agg(*[_pair_r(F.col(c).cast("double"), y).alias(c) for c in cols])
    long = _unpivot_row(wide, {c: [F.when(~F.isnan(F.col(c)), F.col(c))] for c in cols}, ["column_name", "r"])
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column_name").asc()))
    return long.select("column_name", "r", rank.cast("int").alias("rank"))


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a sort of everything)."""
    return df.orderBy(*order_by).limit(n)
