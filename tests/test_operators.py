"""Operators without reference SQL, checked against brute-force versions on small
rows built here (ties, nulls and repeated keys included)."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import drift, ordering
from modelyard.operators.ordering import add_position, add_running_sums


def _long(spark, ref, cur, key="a"):
    rows = [(key, drift.REF, float(v)) for v in ref] + [(key, drift.CUR, float(v)) for v in cur]
    return spark.createDataFrame(rows, "k STRING, side STRING, value DOUBLE")


def _ecdf(sample, x):
    return np.searchsorted(np.sort(sample), x, side="right") / len(sample)


def test_add_position_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g STRING, id INT, v INT")
    got = {(r.g, r.id): r.pos for r in add_position(df, ["v", "id"], by=["g"], bounded_groups=True).collect()}
    for g in "xyz":
        ordered = sorted((v, i) for gg, i, v in rows if gg == g)
        for pos, (_, i) in enumerate(ordered):
            assert got[(g, i)] == pos


def test_running_sums_match_cumulative_sum(spark):
    rows = [(g, i, float(i % 7)) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g STRING, i INT, v DOUBLE")
    out = add_running_sums(df, ["v"], "i", by=["g"]).collect()
    got = {(r.g, r.i): r.v_cum for r in out}
    for g in ("a", "b"):
        total = 0.0
        for i in range(300):
            total += float(i % 7)
            assert got[(g, i)] == pytest.approx(total)


def test_ks_statistic_is_largest_cdf_gap(spark):
    rnd = np.random.default_rng(3)
    ref = rnd.normal(0, 1, 300).round(1)
    cur = rnd.normal(0.3, 1, 200).round(1)
    row = drift.ks(_long(spark, ref, cur), ["k"]).collect()[0]
    grid = np.union1d(ref, cur)
    expected = np.max(np.abs(_ecdf(ref, grid) - _ecdf(cur, grid)))
    assert row.statistic == pytest.approx(expected)
    assert row.drifted == (row.p_value < 0.05)


def test_wasserstein_is_area_between_cdfs_over_reference_deviation(spark):
    rnd = np.random.default_rng(5)
    ref = rnd.integers(0, 40, 250).astype(float)
    cur = rnd.integers(5, 45, 150).astype(float)
    row = drift.wasserstein(_long(spark, ref, cur), ["k"]).collect()[0]
    grid = np.union1d(ref, cur)
    gaps = np.abs(_ecdf(ref, grid[:-1]) - _ecdf(cur, grid[:-1])) * np.diff(grid)
    expected = gaps.sum() / max(ref.std(), 0.001)
    assert row.statistic == pytest.approx(expected)


def test_jensen_shannon_and_chisquare_on_categories(spark):
    ref = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    cur = ["a"] * 20 + ["b"] * 20 + ["c"] * 40 + ["d"] * 5
    rows = [("k", drift.REF, v) for v in ref] + [("k", drift.CUR, v) for v in cur]
    df = spark.createDataFrame(rows, "k STRING, side STRING, value STRING")
    cats = sorted(set(ref) | set(cur))
    p = np.array([ref.count(c) / len(ref) for c in cats])
    q = np.array([cur.count(c) / len(cur) for c in cats])
    m = (p + q) / 2

    def kl(a, b):
        return sum(x * math.log(x / y) for x, y in zip(a, b) if x > 0)

    js = drift.jensen_shannon(df, ["k"]).collect()[0]
    assert js.statistic == pytest.approx(math.sqrt((kl(p, m) + kl(q, m)) / 2))
    chi = drift.chisquare(df, ["k"]).collect()[0]
    # a category absent from the reference makes the current set drift outright
    assert chi.p_value == 0.0 and chi.drifted


def test_positions_of_wide_rows_are_found_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    placed = add_position(spark.range(200).selectExpr("199 - id AS id"), ["id"], wide=True)
    assert placed.rdd.getNumPartitions() == 20
    assert all(r.id == r.pos for r in placed.collect())
