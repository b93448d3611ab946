"""Two-sample drift tests between a reference and a current set, per key.

Inputs are long tables ``(key..., side, value)`` with ``side`` in ('ref', 'cur'),
so one pass tests every column (or every batch and column) at once.  Rows are
first reduced to counts per distinct value; running sums over values use the
bucketed helper, so no window holds a whole column.

* ``ks``: largest gap between the empirical distribution functions, asymptotic p-value.
* ``chisquare``: Pearson chi-square of current counts against reference shares, or a
  two-proportion z-test when there are at most two categories.
* ``wasserstein``: area between the distribution functions over the reference
  population deviation (floored at 0.001).
* ``jensen_shannon``: square root of the Jensen-Shannon divergence of the shares, natural log.

A key with no values on one side has not drifted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.stats import chi2_sf, ks_pvalue, normal_two_sided
from modelyard.operators.ordering import add_position, add_running_sums

REF, CUR = "ref", "cur"
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1


def value_counts(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reference and current counts per key and distinct value, plus each side's total."""
    keys = list(keys)
    counts = long.groupBy(*keys, "value").agg(F.count_if(F.col("side") == REF).alias("n_ref"),
                                              F.count_if(F.col("side") == CUR).alias("n_cur"))
    totals = counts.groupBy(*keys).agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"))
    return counts.join(totals, keys)


def _cdfs(long: DataFrame, keys: Sequence[str], bounded: bool) -> DataFrame:
    c = value_counts(long, keys)
    c = add_running_sums(c, ["n_ref", "n_cur"], "value", by=keys, bounded_groups=bounded)
    return (c.withColumn("F_ref", F.try_divide("n_ref_cum", "tot_ref"))
            .withColumn("F_cur", F.try_divide("n_cur_cum", "tot_cur")))


def ks(long: DataFrame, keys: Sequence[str], bounded: bool = True) -> DataFrame:
    keys = list(keys)
    c = _cdfs(long, keys, bounded)
    t = c.groupBy(*keys).agg(F.max(F.abs(F.col("F_ref") - F.col("F_cur"))).alias("statistic"),
                             F.first("tot_ref").alias("n"), F.first("tot_cur").alias("m"))
    ne = F.try_divide(F.col("n") * F.col("m"), F.col("n") + F.col("m"))
    t = t.withColumn("p_value", ks_pvalue(F.col("statistic"), ne))
    return t.withColumn("drifted", F.coalesce(F.col("p_value") < P_THRESHOLD, F.lit(False))).drop("n", "m")


def wasserstein(long: DataFrame, keys: Sequence[str], bounded: bool = True) -> DataFrame:
    keys = list(keys)
    c = _cdfs(long, keys, bounded)
    c = add_position(c, ["value"], name="_i", by=keys, bounded_groups=bounded).persist()
    nxt = c.select(*keys, (F.col("_i") - 1).alias("_i"), F.col("value").alias("_next"))
    seg = c.join(nxt, [*keys, "_i"], "left")
    area = F.abs(F.col("F_ref") - F.col("F_cur")) * (F.col("_next") - F.col("value"))
    t = seg.groupBy(*keys).agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("_area"))
    sd = long.filter(F.col("side") == REF).groupBy(*keys).agg(F.stddev_pop("value").alias("_sd"))
    t = t.join(sd, keys, "left")
    stat = F.col("_area") / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(0.001))
    drifted = F.coalesce(F.col("statistic") >= DISTANCE_THRESHOLD, F.lit(False))
    return t.select(*keys, stat.alias("statistic")).withColumn("drifted", drifted)


def chisquare(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    c = value_counts(long, keys)
    expected = F.try_divide(F.col("n_ref") * F.col("tot_cur"), F.col("tot_ref"))
    k = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_kinds"),
        F.min(F.struct("value", "n_ref", "n_cur")).alias("_first"),
        F.first("tot_ref").alias("tot_ref"), F.first("tot_cur").alias("tot_cur"),
        F.sum(F.when(F.col("n_ref") > 0, F.try_divide((F.col("n_cur") - expected) ** 2, expected))).alias("_chi"),
        F.count_if((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).alias("_unseen"))
    p1 = F.try_divide(F.col("_first.n_ref"), F.col("tot_ref"))
    p2 = F.try_divide(F.col("_first.n_cur"), F.col("tot_cur"))
    pooled = (F.col("_first.n_ref") + F.col("_first.n_cur")) / (F.col("tot_ref") + F.col("tot_cur"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("tot_ref")) + F.try_divide(F.lit(1), F.col("tot_cur"))))
    z = F.when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    small = F.col("_kinds") <= 2
    stat = F.when(small, z).otherwise(F.col("_chi"))
    t = k.withColumn("statistic", stat)
    filled = (F.col("tot_ref") > 0) & (F.col("tot_cur") > 0)
    p = (F.when(~filled, F.lit(None))
         .when(F.col("_unseen") > 0, F.lit(0.0))  # a category that the reference lacks
         .when(small, normal_two_sided(F.col("statistic")))
         .otherwise(chi2_sf(F.col("statistic"), (F.col("_kinds") - 1).cast("double"))))
    t = t.withColumn("p_value", p)
    return t.select(*keys, "statistic", "p_value", F.coalesce(F.col("p_value") < P_THRESHOLD, F.lit(False)).alias("drifted"))


def jensen_shannon(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    c = value_counts(long, keys)
    p = F.try_divide("n_ref", "tot_ref")
    q = F.try_divide("n_cur", "tot_cur")
    m = (p + q) / 2

    def term(x):
        return F.when(m.isNotNull(), F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0)))

    t = c.groupBy(*keys).agg(F.sum(term(p) + term(q)).alias("_kl2"))
    stat = F.sqrt(F.greatest(F.col("_kl2") / 2, F.lit(0.0)))
    drifted = F.coalesce(F.col("statistic") >= DISTANCE_THRESHOLD, F.lit(False))
    return t.select(*keys, stat.alias("statistic")).withColumn("drifted", drifted)
