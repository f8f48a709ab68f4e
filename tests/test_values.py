"""Single values at the edges of each rule, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pacewise.plans.tracks import period_filter


def test_period_bounds_are_utc_wherever_the_job_is_started(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        starts = ["2024-01-09 23:59:59", "2024-01-10 00:00:00", "2024-01-11 00:00:00", "2024-01-11 00:00:01"]
        rows = spark.createDataFrame([(s,) for s in starts], "s string").select("s", F.col("s").cast("timestamp").alias("start_time"))
        day = dt.date(2024, 1, 10)
        assert [r.s for r in rows.where(period_filter(day, day)).collect()] == starts[1:3]
    finally:
        monkeypatch.undo()
        time.tzset()
