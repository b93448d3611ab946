"""Drift verdicts against a plain computation, and streamed gates against those of a whole table."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from modelyard.operators import batch_drift
from modelyard.plans import listing_gate
from modelyard.session import job_store, materialize


def share_below(values, x):
    return sum(v <= x for v in values) / len(values)


def plain_verdict(past, now, n_past, text):
    """(test, statistic) of one column, straight from the definitions."""
    if n_past < 100:
        return "forced", None
    past, now = [v for v in past if v is not None], [v for v in now if v is not None]
    kinds = sorted(set(past) | set(now))
    small, discrete = n_past <= 1000, text or len(kinds) <= 5
    test = ("chisquare" if small else "jensen_shannon") if discrete else "ks" if small else "wasserstein"
    if not past or not now:
        return test, None
    old, new = Counter(past), Counter(now)
    if test == "ks":
        return test, max(abs(share_below(past, x) - share_below(now, x)) for x in kinds)
    if test == "wasserstein":
        area = sum(abs(share_below(past, a) - share_below(now, a)) * (b - a) for a, b in zip(kinds, kinds[1:]))
        mean = sum(past) / len(past)
        return test, area / max(math.sqrt(sum((v - mean) ** 2 for v in past) / len(past)), 0.001)
    p, q = ({k: c[k] / sum(c.values()) for k in kinds} for c in (old, new))
    if test == "jensen_shannon":
        terms = [x[k] * math.log(2 * x[k] / (p[k] + q[k])) for x in (p, q) for k in kinds if x[k]]
        return test, math.sqrt(max(sum(terms), 0) / 2)
    if len(kinds) <= 2:
        pooled = (old[kinds[0]] + new[kinds[0]]) / (len(past) + len(now))
        error = math.sqrt(pooled * (1 - pooled) * (1 / len(past) + 1 / len(now)))
        return test, (p[kinds[0]] - q[kinds[0]]) / error if error else 0.0
    return test, sum((new[k] - p[k] * len(now)) ** 2 / (p[k] * len(now)) for k in kinds if old[k])


@pytest.mark.parametrize("per_task", [100_000, 40])
def test_statistics_equal_their_definitions(spark, monkeypatch, per_task):
    monkeypatch.setattr(batch_drift, "COUNTS_PER_TASK", per_task)
    rng = random.Random(1)
    rows = []
    for idx in range(16):
        for _ in range(rng.choice([3, 60, 150])):
            rows.append((idx, rng.choice([None, float(round(rng.gauss(idx, 5))), rng.random()]), float(rng.randrange(2 + idx // 8)),
                         rng.choice("ab" if idx < 9 else "abcd"), rng.choice(["x", "y", None]) if idx != 7 else None))
    schema = "idx long, wide double, narrow double, many string, few string"
    store = job_store(spark, "test_batch_drift")
    counts = materialize(batch_drift.count_values(spark.createDataFrame(rows, schema), ["wide", "narrow"], ["many", "few"]),
                         f"{store}/counts")
    sizes = spark.createDataFrame(sorted(Counter(r[0] for r in rows).items()), "idx long, rows long")
    found = {(r.idx, r.column_name): r for r in batch_drift.evaluate(counts, sizes, ["wide", "narrow"], ["many", "few"]).collect()}
    assert len(found) == 16 * 4
    for (idx, name), row in found.items():
        at = ["wide", "narrow", "many", "few"].index(name) + 1
        past, now = [r[at] for r in rows if r[0] < idx], [r[at] for r in rows if r[0] == idx]
        test, statistic = plain_verdict(past, now, len(past), at > 2)
        assert row.test == test
        assert row.statistic == (None if statistic is None else pytest.approx(statistic, rel=1e-9, abs=1e-9)), (idx, name)
    # stored counts of the first ten batches stand for their rows
    first = batch_drift.merge_counts(counts.filter("idx < 10")).withColumn("idx", F.lit(batch_drift.EARLIER).cast("long"))
    split = counts.filter("idx >= 10").unionByName(first)
    sizes = sizes.groupBy(F.when(F.col("idx") < 10, batch_drift.EARLIER).otherwise(F.col("idx")).cast("long").alias("idx")).agg(
        F.sum("rows").alias("rows"))
    later = batch_drift.evaluate(split, sizes, ["wide", "narrow"], ["many", "few"]).collect()
    assert len(later) == 6 * 4
    for row in later:
        same = found[row.idx, row.column_name]
        assert (row.test, row.drifted, row.dataset_drift) == (same.test, same.drifted, same.dataset_drift)
        assert row.statistic == pytest.approx(same.statistic, rel=1e-9, abs=1e-9)


START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def landed(spark, hours=30):
    """Made-up hourly listings: one batch lacks a field, one most prices, and some rows come six hours late."""
    rng = random.Random(2)
    rows = []
    for hour in range(hours):
        run = START + timedelta(hours=hour)
        for i in range(12):
            record = {"bed": rng.randrange(1, 5), "bath": 1, "acre_lot": round(rng.random(), 2), "house_size": rng.randrange(900, 3000),
                      "status": "for_sale", "city": rng.choice(["Ponce", "Adjuntas"] + [f"Town {hour}"] * (hour % 10 == 3)),
                      "state": "Puerto Rico", "price": rng.randrange(50, 900) * 1000 if hour != 14 or i < 5 else None}
            if hour == 12:
                del record["acre_lot"]
            late = timedelta(hours=6) if i == 11 and hour % 3 == 0 else timedelta()
            times = 2 if i == 4 else 1  # a retried append
            for again in range(times):
                rows.append((len(rows), f"scheduled__{run.isoformat()}", "f.json", run + late + timedelta(minutes=i + again),
                             "loaded", json.dumps(record)))
    rows.append((len(rows), "scheduled__2026-01-01T05:00:00+00:00", "f.json", START + timedelta(hours=5), "error", "{}"))
    schema = "raw_id long, batch_id string, source_file string, load_timestamp timestamp, status string, payload string"
    return spark.createDataFrame(rows, schema)


def test_a_step_can_run_again_and_history_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing_gate, "MERGE_EVERY", 2)
    records = materialize(listing_gate.distinct_records(landed(spark).filter("status = 'loaded'")), str(tmp_path / "records"))
    whole = listing_gate.judge(records, ["hour", "batch_id"], str(tmp_path / "whole"))
    expected = {r.batch_id: (r.reason, r.new_values, r.drift) for r in whole.collect()}
    found = {}
    for step, (low, high) in enumerate([(0, 12), (12, 16), (16, 30)]):
        ids = [f"scheduled__{(START + timedelta(hours=h)).isoformat()}" for h in range(low, high)]
        for _ in range(2 if step == 1 else 1):  # as after a crash
            part = listing_gate.judge(records.filter(F.col("batch_id").isin(ids)), ["hour", "batch_id"], str(tmp_path / "steps"), step)
        found |= {r.batch_id: (r.reason, r.new_values, r.drift) for r in part.collect()}
    assert found == expected
    assert expected["scheduled__2026-01-01T12:00:00+00:00"][0] == "missing fields: acre_lot"
    total = listing_gate.history(spark, f"{tmp_path}/steps/history", 9).filter("column_name = 'price'").agg(F.sum("n")).first()[0]
    assert total == listing_gate.history(spark, f"{tmp_path}/whole/history", 9).filter("column_name = 'price'").agg(F.sum("n")).first()[0]
