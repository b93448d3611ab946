"""Runs of events that follow each other closely, across hours and gaps of exactly the allowed length."""

from datetime import datetime, timedelta

from modelyard.operators import monitor


def test_start_of_run(spark):
    base = datetime(2026, 1, 5, 9, 58)
    minutes = [0, 0, 4, 9, 14.01, 60 * 5, 60 * 5 + 5, 60 * 5 + 9]  # from 09:58; 4 to 9 spans exactly five minutes
    starts = [0, 0, 0, 0, 14.01, 60 * 5, 60 * 5, 60 * 5]
    times = [base + timedelta(minutes=m) for m in minutes]
    events = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, ts timestamp")
    found = {r.id: r.began for r in monitor.start_of_run(events, "ts", "5 MINUTES", "began").collect()}
    assert found == {i: base + timedelta(minutes=m) for i, m in enumerate(starts)}
    assert monitor.start_of_run(events.where("id < 0"), "ts", "5 MINUTES").count() == 0
