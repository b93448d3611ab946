"""Drift tests where a side is empty or a category is new, and ingest of a slice that holds nothing new."""

import math

from pyspark.sql import functions as F

from modelyard.functions.stats import ks_pvalue_value
from modelyard.operators import drift
from modelyard.sources.landing import audit


def test_tiny_gaps_in_large_samples_are_no_drift():
    assert ks_pvalue_value(2e-7, 2.5e6) == 1.0
    assert math.isclose(ks_pvalue_value(0.1, 100.0), 0.26999967167735456, rel_tol=1e-9)
    assert math.isclose(ks_pvalue_value(0.0999, 100.0), ks_pvalue_value(0.1001, 100.0), rel_tol=0.02)


def test_an_empty_side_has_not_drifted(spark):
    numbers = spark.createDataFrame([("a", "ref", 1.0), ("a", "ref", 2.0), ("b", "cur", 1.0)], "k string, side string, value double")
    words = numbers.withColumn("value", F.col("value").cast("string"))
    for test, rows in ((drift.ks, numbers), (drift.wasserstein, numbers), (drift.chisquare, words), (drift.jensen_shannon, words)):
        assert [r.drifted for r in test(rows, ["k"]).collect()] == [False, False]


def test_a_new_category_is_drift_also_among_two(spark):
    rows = spark.createDataFrame([("a", "ref", "x")] * 9 + [("a", "cur", "x")] * 9 + [("a", "cur", "y")],
                                 "k string, side string, value string")
    assert drift.chisquare(rows, ["k"]).first().p_value == 0.0


def test_files_in_other_encodings_get_a_verdict(spark):
    content = ("a,b\n" + "ñ,1\n" * 400).encode("latin-1")
    files = spark.createDataFrame([("f.csv", len(content), bytearray(content))], "path string, length long, content binary")
    assert audit(files).first().verdict == "ok"
