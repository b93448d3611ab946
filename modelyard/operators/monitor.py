"""Monitoring aggregates over a prediction log: totals, per-window rates, latency
and quantiles from cumulative buckets, and resource counters.

Rates are exact counts per window divided by the window length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bounds (seconds) of the cumulative latency buckets; the last is +Inf.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the aligned tumbling window of ``seconds`` containing ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts.cast("timestamp")) / seconds) * seconds)


def request_totals(log: DataFrame, by: Sequence[str]) -> DataFrame:
    return log.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"),
                                F.count_if(F.col("status") == "success").alias("successes"),
                                F.count_if(F.col("status") == "error").alias("failures"))


def bucket_counts(latency_s: Column) -> list[Column]:
    """Cumulative count of requests at or under each finite bound."""
    return [F.count_if(latency_s <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(LATENCY_BUCKETS)]


def bucket_quantile(q: float, n: Column) -> Column:
    """Quantile from cumulative bucket counts, interpolating linearly inside the bucket.

    A rank in the +Inf bucket returns the highest finite bound.
    """
    rank = F.lit(q) * n
    expr = None
    prev_bound, prev_count = 0.0, F.lit(0)
    for i, b in enumerate(LATENCY_BUCKETS):
        cum = F.col(f"_le{i}")
        value = F.lit(prev_bound) + F.lit(b - prev_bound) * (rank - prev_count) / (cum - prev_count)
        expr = F.when(cum >= rank, value) if expr is None else expr.when(cum >= rank, value)
        prev_bound, prev_count = b, cum
    return expr.otherwise(F.lit(LATENCY_BUCKETS[-1]))


def latency_quantiles(log: DataFrame, ts: str, latency_ms: str, seconds: int,
                      qs: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    lat = F.col(latency_ms) / 1000.0
    w = log.groupBy(window_start(F.col(ts), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), *bucket_counts(lat))
    names = {0.5: "p50_s", 0.95: "p95_s", 0.99: "p99_s"}
    return w.select("window_start", "requests", *[bucket_quantile(q, F.col("requests")).alias(names.get(q, f"p{q}"))
                                                  for q in qs])


def counter_increases(samples: DataFrame, series: Sequence[str], ts: str, value: str,
                      chunk_seconds: int = 86400) -> DataFrame:
    """Increase of a counter between consecutive samples of each series; a drop is a reset.

    Samples are windowed per (series, day) so a busy series is spread over many
    tasks; the sample before each day's first comes from the previous day's last
    sample, found on a small per-(series, day) table.
    """
    series = list(series)
    t = samples.withColumn("_chunk", F.floor(F.unix_seconds(F.col(ts)) / chunk_seconds))
    last = (t.groupBy(*series, "_chunk")
            .agg(F.max_by(F.struct(F.col(ts).alias("_pts"), F.col(value).alias("_pv")), F.col(ts)).alias("_last")))
    prev_last = last.select(*series, "_chunk",
                            F.lag("_last").over(Window.partitionBy(*series).orderBy("_chunk")).alias("_prev_chunk_last"))
    t = t.join(prev_last, [*series, "_chunk"], "left")
    w = Window.partitionBy(*series, "_chunk").orderBy(ts)
    prev = F.coalesce(F.lag(F.col(value)).over(w), F.col("_prev_chunk_last._pv"))
    t = t.withColumn("_prev", prev)
    inc = F.when(F.col("_prev").isNull(), None).when(F.col(value) >= F.col("_prev"), F.col(value) - F.col("_prev")) \
        .otherwise(F.col(value))
    return t.withColumn("increase", inc).drop("_chunk", "_prev_chunk_last", "_prev")


def start_of_run(events: DataFrame, ts: str, gap: str, name: str = "started_at") -> DataFrame:
    """Adds the time at which each event's run began; a run goes on while events follow within ``gap``.

    Events are ordered within hours only.  What an hour needs from those before it, the last event and the
    last beginning, comes from a table with one row per hour.
    """
    inside = Window.partitionBy("_hour").orderBy(ts)
    t = events.withColumn("_hour", F.date_trunc("hour", ts))
    hours = t.groupBy("_hour").agg(F.max(ts).alias("_last"))
    hours = hours.select("_hour", F.lag("_last").over(Window.orderBy("_hour")).alias("_last"))
    before = F.coalesce(F.lag(ts).over(inside), "_last")
    opens = before.isNull() | (F.col(ts) > before + F.expr(f"INTERVAL {gap}"))
    t = t.join(hours, "_hour").withColumn("_opened", F.when(opens, F.col(ts))).drop("_last")
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = t.groupBy("_hour").agg(F.max("_opened").alias("_top")).select("_hour", F.max("_top").over(earlier).alias("_top"))
    so_far = F.max("_opened").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))  # with events at the same time
    return t.join(carried, "_hour").withColumn(name, F.coalesce(so_far, "_top")).drop("_hour", "_opened", "_top")
