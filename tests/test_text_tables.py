"""Landed files against Python's csv module, and number and label columns against plain loops."""

import csv
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.operators import text_columns
from modelyard.plans import text_tables
from modelyard.sources import landing

from .conftest import data_root


def test_records_equal_the_csv_module():
    rng = random.Random(4)
    for _ in range(2000):  # made-up records with everything that needs quotes
        rows = [["".join(rng.choice(['a', '"', ",", "\n", "\r\n", " ", "é"]) for _ in range(rng.randrange(4)))
                 for _ in range(rng.randrange(1, 5))] for _ in range(rng.randrange(5))]
        out = io.StringIO()
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        text = out.getvalue()
        if rng.random() < 0.3:
            text = text.removesuffix("\n").removesuffix("\r")
        wanted = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        assert list(landing.split_records(text)) == [(r, True) for r in wanted]
    assert list(landing.split_records('a,b\n\n\r\n1,"open\n2,3')) == [(["a", "b"], True), (["1", "open\n2,3"], False)]


def test_files_load_once_and_broken_records_are_set_aside(spark, tmp_path):
    filler = b"9,filler " + b"x" * 200 + b"\n"
    good = b"\xef\xbb\xbf b ,a,other\r\n" + filler * 10 + b'2,"one, ""two""\nthree",x\r\n\r\n,?,x\n1\n'
    files = [("good", good), ("long", b"a,b\n" + filler * 10 + b"1,2,3\n4,5\n6,\"open\n7,8\n"),
             ("latin", b"a,b\n" + b"\xe9,1\n" * 400), ("small", b"a,b\n1,2\n"), ("html", b"<HTML>" * 300)]
    table = spark.createDataFrame([(p, len(c), c) for p, c in files], "path string, length long, content binary")
    for _ in range(2):
        found = landing.load_files(table, ["a", "b", "c"], str(tmp_path)).collect()
    rows = {(r.path, r.record_no): (r.a, r.b, r.c) for r in found}
    assert len(rows) == len(found) == 3 + 10 + 10 + 1
    assert rows["good", 11] == ('one, "two"\nthree', "2", None)
    assert rows["good", 12] == ("?", None, None) and rows["good", 13] == (None, "1", None)
    assert rows["long", 12] == ("4", "5", None)
    aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r.path, r.record_no or 0, r.reason) for r in aside) == [
        ("latin", 0, "not valid UTF-8"), ("long", 11, "more fields than the header"), ("long", 13, "a quote is never closed")]


def test_number_columns_equal_a_plain_loop(spark):
    values = {"num": ["1", " 2.5\t", None, "", "NaN", "-.5e3", "+7."], "bad": ["1", "4,250", "n/a", "n/a", "4,250", "NA", "."],
              "none": [None, "nan", "", " ", None, None, None], "one": ["1", "2", "3", "4", "5", "6", "1d"]}
    rows = spark.createDataFrame(list(zip(*values.values())), ", ".join(f"{c} string" for c in values))
    inferred = text_columns.infer_numeric(rows, list(values))
    found = {r.column_name: tuple(r)[1:] for r in inferred.collect()}
    for name, column in values.items():
        known = [v.strip() for v in column if v is not None and v.strip().lower() not in ("", "nan")]
        bad = Counter(v for v in known if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v))
        blocker = min(bad, key=lambda v: (-bad[v], v), default=None)
        assert found[name] == (len(known), sum(bad.values()), not bad, blocker)
    converted = text_columns.convert_numeric(rows, inferred)
    assert dict(converted.dtypes) == {"num": "double", "bad": "string", "none": "double", "one": "string"}
    assert [r.num for r in converted.collect()] == [1.0, 2.5, None, None, None, -500.0, 7.0]
    assert all(r.numeric for r in text_columns.infer_numeric(rows.limit(0), ["num", "bad"]).collect())


@pytest.mark.parametrize("labels, codes", [
    (["Yes", "No", " Yes "], {"Yes": 1, "No": 0}),
    ([None, "x"], {None: 1, "x": 0}),
    (["NO", "<30", ">30 ", None], {"NO": 0, "<30": 1, ">30": 0, None: 0}),
    (["b", "a", None, "None", "b", "c"], {"b": 0, "a": 1, None: 2, "None": 3, "c": 4}),
    ([], {}),
])
def test_label_codes(spark, labels, codes):
    rows = spark.createDataFrame([(i, v) for i, v in reversed(list(enumerate(labels)))], "n long, label string").repartition(3)
    found = text_columns.class_codes(rows, "label", "n")
    assert {r.value: r.code for r in found.collect()} == codes
    assert found.count() == len(codes)
    coded = text_columns.with_codes(rows, "label", found).collect()
    assert len(coded) == len(labels)
    assert all(r.code == codes[r.label and r.label.strip()] for r in coded)


def test_registered_label_and_number_jobs(spark):
    data_dir = str(data_root() / "sf0.001")
    codes = {(r.column_name, r.value): r.code for r in text_tables.normalize_target(spark, data_dir).collect()}
    assert codes["readmitted", "<30"] == 1 and codes["readmitted", "NO"] == 0 and len([k for k in codes if k[0] == "species"]) >= 3
    numeric = {(r.table_name, r.column_name): r.numeric for r in text_tables.infer_numeric(spark, data_dir).collect()}
    assert len(numeric) == 13 + 8 and not numeric["cover", "soil_type"] and not numeric["penguins", "species"]


def test_rows_of_one_class_are_not_brought_together(spark):
    rows = spark.range(100).select("id", F.lit("NO").alias("label"))
    codes = spark.createDataFrame([("NO", 1)], "value STRING, code INT")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = text_columns.with_codes(rows, "label", codes)
        assert coded.filter("code = 1").count() == 100
        assert "Exchange hashpartitioning" not in coded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
