"""Drift of ordered batches, each against all rows that came before it.

History is kept as counts per column and distinct value, which simply add up, so a new
batch never reads earlier rows again.  One call tests any number of batches: those of
a whole table, or the next ones against stored counts.

Each batch and column gets one test, chosen by the size of the history and the number of
distinct values: chi-square or Jensen-Shannon on categories, Kolmogorov-Smirnov or Wasserstein
on numbers.  Categories need only the running counts of values that the batch holds.  For
numbers, the values are cut into ranges of similar size; each range follows all
batches in order and gives its part of the distance, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.stats import chi2_sf, ks_pvalue, normal_two_sided
from modelyard.operators.drift import DISTANCE_THRESHOLD, P_THRESHOLD

#: The place in the order of everything that came before the first batch of a call.
EARLIER = -1
SMALL_HISTORY = 1000
MIN_HISTORY = 100
MAX_DISCRETE_VALUES = 5
DATASET_DRIFT_SHARE = 0.5
#: Distinct values and batches that one task follows.
COUNTS_PER_TASK = 100_000
COUNTS_SCHEMA = "column_name STRING, value STRING, x DOUBLE, n BIGINT"


def count_values(rows: DataFrame, numeric: Sequence[str], text: Sequence[str], by: Sequence[str] = ("idx",)) -> DataFrame:
    """(by..., column_name, value, x, n): how often each value occurs; ``x`` is null for text.  Nulls are left out."""
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                       (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("x"))
              for c in [*numeric, *text]]
    long = rows.select(*by, F.inline(F.array(*fields))).filter(F.col("value").isNotNull())
    return long.groupBy(*by, "column_name", "value", "x").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Counts of several batches as one history."""
    return counts.groupBy("column_name", "value", "x").agg(F.sum("n").alias("n"))


def _chosen_tests(counts: DataFrame, batches: DataFrame, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Per batch and column: its values ``m``, those before it ``h``, and the test to use.

    Windows run over one row for each batch of a column.
    """
    order = Window.partitionBy("column_name").orderBy("idx")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    own = counts.groupBy("column_name", "idx").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.col("x")).alias("s"), F.sum(F.col("n") * F.col("x") ** 2).alias("s2"),
        F.min(F.struct("x", "value")).alias("least"))
    new = (counts.groupBy("column_name", "value").agg(F.min("idx").alias("idx"))
           .groupBy("column_name", "idx").agg(F.count(F.lit(1)).alias("new")))
    grid = batches.withColumn("column_name", F.explode(F.array(*map(F.lit, columns))))
    grid = grid.join(own, ["column_name", "idx"], "left").join(new, ["column_name", "idx"], "left").fillna(0, ["m", "new"])
    kinds = F.sum("new").over(upto)
    h = F.coalesce(F.sum("m").over(before), F.lit(0))
    mean = F.try_divide(F.sum("s").over(before), h)
    t = grid.select("idx", "column_name", "m", h.alias("h"), kinds.alias("kinds"), F.min("least").over(upto).alias("least"),
                    F.sqrt(F.greatest(F.try_divide(F.sum("s2").over(before), h) - mean ** 2, F.lit(0.0))).alias("deviation"),
                    F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("history_rows"))
    discrete = ~F.col("column_name").isin(list(numeric)) | (F.col("kinds") <= MAX_DISCRETE_VALUES)
    small = F.col("history_rows") <= SMALL_HISTORY
    test = (F.when(F.col("history_rows") < MIN_HISTORY, "forced").when(discrete & small, "chisquare")
            .when(discrete, "jensen_shannon").when(small, "ks").otherwise("wasserstein"))
    return t.filter(F.col("idx") > EARLIER).withColumn("test", test)


def _categories(counts: DataFrame, tests: DataFrame) -> DataFrame:
    """Chi-square and Jensen-Shannon, from the running count of each value that a batch holds."""
    before = Window.partitionBy("column_name", "value").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("k", F.coalesce(F.sum("n").over(before), F.lit(0)))
    t = known.join(tests.filter(F.col("test").isin("chisquare", "jensen_shannon") & (F.col("h") > 0)), ["column_name", "idx"])
    p, q = F.col("k") / F.col("h"), F.col("n") / F.col("m")
    mid = (p + q) / 2
    expected = p * F.col("m")
    pooled = (F.col("k") + F.col("n")) / (F.col("h") + F.col("m"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("h") + 1 / F.col("m")))
    z = F.when(error > 0, (p - q) / error).otherwise(F.lit(0.0))
    first = F.col("value") == F.col("least.value")
    t = t.groupBy("column_name", "idx").agg(
        F.first("test").alias("test"), F.first("kinds").alias("kinds"), F.first("m").alias("m"), F.sum(p).alias("p_in"),
        F.sum(F.when(p > 0, p * F.log(p / mid)).otherwise(0.0) + q * F.log(q / mid)).alias("divergence"),
        F.sum(F.when(p > 0, (F.col("n") - expected) ** 2 / expected).otherwise(0.0)).alias("squares"),
        F.count_if(F.col("k") == 0).alias("unseen"),
        # of two categories the second one's statistic is that of the first with the other sign
        F.coalesce(F.max(F.when(first, z)), -F.max(z)).alias("z"))
    # values that the batch lacks add their whole expectation, or their share times log 2
    lacking = F.greatest(1 - F.col("p_in"), F.lit(0.0))
    shannon = F.sqrt(F.greatest((F.col("divergence") + F.log(F.lit(2.0)) * lacking) / 2, F.lit(0.0)))
    chi = F.when(F.col("kinds") <= 2, F.col("z")).otherwise(F.col("squares") + F.col("m") * lacking)
    p_value = (F.when(F.col("unseen") > 0, F.lit(0.0)).when(F.col("kinds") <= 2, normal_two_sided(F.col("statistic")))
               .otherwise(chi2_sf(F.col("statistic"), (F.col("kinds") - 1).cast("double"))))
    t = t.withColumn("statistic", F.when(F.col("test") == "chisquare", chi).otherwise(shannon))
    return t.select("column_name", "idx", "statistic",
                    F.when(F.col("test") == "chisquare", p_value < P_THRESHOLD)
                    .otherwise(F.col("statistic") >= DISTANCE_THRESHOLD).alias("drifted"))


def _follow(values: pd.DataFrame, tested: pd.DataFrame) -> pd.DataFrame:
    """One range of values: its part of the distances between each tested batch and the history before it.

    ``values`` are counts (idx, x, n); ``tested`` gives per batch the sizes ``m`` and ``h`` of both
    sides and how many of each lie below this range, which spans ``low`` to ``high``.
    """
    tested = tested.sort_values("idx")
    values = values.sort_values("idx")
    grid, at = np.unique(values["x"].to_numpy(), return_inverse=True)
    idx, n = values["idx"].to_numpy(), values["n"].to_numpy()
    edges = np.concatenate([[tested["low"].iat[0]], grid, [tested["high"].iat[0]]])
    with np.errstate(invalid="ignore"):
        widths = np.diff(edges)
    widths[~np.isfinite(widths)] = 0  # beyond the outermost values both shares are 0 or 1
    before = np.zeros(len(grid) + 1)
    done, out = 0, []
    for b, h, m, h_below, m_below in tested[["idx", "h", "m", "h_below", "m_below"]].itertuples(index=False):
        start, end = np.searchsorted(idx, [b, b + 1])
        if start > done:
            before += np.cumsum(np.bincount(at[done:start] + 1, n[done:start], len(grid) + 1))
        own = np.cumsum(np.bincount(at[start:end] + 1, n[start:end], len(grid) + 1))
        done = start
        gap = np.abs((h_below + before) / h - (m_below + own) / m)
        out.append((b, float(gap @ widths), float(gap.max())))
    return pd.DataFrame(out, columns=["idx", "area", "gap"])


def _numbers(counts: DataFrame, tests: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov and Wasserstein, added up over ranges of values."""
    counts = counts.filter(F.col("x").isNotNull()).select("column_name", "idx", "x", "n")
    tests = tests.filter(F.col("test").isin("ks", "wasserstein") & (F.col("h") > 0) & (F.col("m") > 0))
    size = {r["column_name"]: r["n"] for r in counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = max(1, -(-max(size.values(), default=0) // COUNTS_PER_TASK))
    shares = [i / parts for i in range(1, parts)]
    cuts = counts.groupBy("column_name").agg(F.array_distinct(F.percentile_approx("x", shares, 10_000)).alias("cuts")) \
        if shares else counts.select("column_name").distinct().withColumn("cuts", F.array().cast("array<double>"))
    # one row for each column, with as many cuts as there are ranges
    cuts = F.broadcast(cuts)
    part = F.size(F.filter("cuts", lambda c: c <= F.col("x")))
    values = counts.join(cuts, "column_name").select("column_name", part.alias("part"), "idx", "x", "n")

    # How much of either side lies below each range; one row for each batch and range.
    sizes = values.groupBy("column_name", "part", "idx").agg(F.sum("n").alias("own"))
    every = sizes.select("column_name", "idx").unionByName(tests.select("column_name", "idx")).distinct().join(cuts, "column_name")
    grid = every.select("column_name", "idx", F.posexplode(F.concat(F.array(F.lit(float("-inf"))), "cuts")).alias("part", "low"),
                        F.concat("cuts", F.array(F.lit(float("inf")))).alias("highs"))
    grid = grid.select("column_name", "idx", "part", "low", F.get("highs", F.col("part")).alias("high"))
    grid = grid.join(sizes, ["column_name", "part", "idx"], "left").fillna(0, ["own"])
    earlier = Window.partitionBy("column_name", "part").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy("column_name", "idx").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("known", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    grid = grid.select("*", F.coalesce(F.sum("known").over(below), F.lit(0)).alias("h_below"),
                       F.coalesce(F.sum("own").over(below), F.lit(0)).alias("m_below"))
    tested = grid.join(tests.select("column_name", "idx", "h", "m"), ["column_name", "idx"]).select(
        F.col("column_name").alias("tested_column"), F.col("part").alias("tested_part"), F.col("idx").alias("idx"),
        "h", "m", "h_below", "m_below", "low", "high")

    def run(key, left, right):
        found = _follow(left, right) if len(right) else pd.DataFrame(columns=["idx", "area", "gap"])
        return found.assign(column_name=key[0])[["column_name", "idx", "area", "gap"]]

    found = (values.groupBy("column_name", "part").cogroup(tested.groupBy("tested_column", "tested_part"))
             .applyInPandas(run, "column_name STRING, idx BIGINT, area DOUBLE, gap DOUBLE")
             .groupBy("column_name", "idx").agg(F.sum("area").alias("area"), F.max("gap").alias("gap")))
    t = found.join(tests, ["column_name", "idx"])
    ks = F.col("test") == "ks"
    p_value = ks_pvalue(F.col("gap"), F.col("h") * F.col("m") / (F.col("h") + F.col("m")))
    t = t.withColumn("statistic", F.when(ks, F.col("gap")).otherwise(F.col("area") / F.greatest("deviation", F.lit(0.001))))
    return t.select("column_name", "idx", "statistic",
                    F.when(ks, p_value < P_THRESHOLD).otherwise(F.col("statistic") >= DISTANCE_THRESHOLD).alias("drifted"))


def evaluate(counts: DataFrame, batches: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Per batch and column its test, statistic and verdict, and per batch whether the data set drifted.

    ``counts`` is as from :func:`count_values`, ``batches`` has ``idx`` and ``rows``.  Stored history
    goes in as one more batch with the place ``EARLIER``, which gets no result.  With fewer than
    ``MIN_HISTORY`` earlier rows the test is 'forced' and the data set counts as drifted.  A column
    without values on one side does not drift.  Both inputs are read several times, so
    callers pass stored tables.
    """
    columns = [*numeric, *text]
    tests = _chosen_tests(counts, batches, columns, numeric).checkpoint()  # small, and read by every test
    found = _categories(counts, tests).unionByName(_numbers(counts, tests))
    forced = F.col("test") == "forced"
    t = tests.join(found, ["column_name", "idx"], "left").select(
        "idx", "column_name", "test", F.when(~forced, F.col("statistic")).alias("statistic"),
        F.when(~forced, F.coalesce("drifted", F.lit(False))).alias("drifted"))
    whole = Window.partitionBy("idx")
    share = F.avg(F.col("drifted").cast("double")).over(whole)
    return t.withColumn("dataset_drift", F.max(forced).over(whole) | F.coalesce(share >= DATASET_DRIFT_SHARE, F.lit(False)))


def decision(drift: Column) -> Column:
    return F.when(drift, "train").otherwise("skip")
