"""Best efforts and training form on small built histories, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pacewise.operators.points import valid_points
from pacewise.operators.records import best_efforts
from pacewise.operators.training import athlete_form
from pacewise.schemas import TRACK_SAMPLES

NOON = dt.datetime(2024, 3, 1, 12)
DEGREE_M = 6_371_000.0 * 3.141592653589793 / 180


def _run(name, marks, athlete=5):
    """A recording due north; ``marks`` are (metres from the start, seconds from noon)."""
    return [
        (name, athlete, i, m / DEGREE_M, 0.0, None, NOON + dt.timedelta(seconds=s), None, None)
        for i, (m, s) in enumerate(marks)
    ]


def _efforts(spark, rows, distance=100.0):
    points = valid_points(spark.createDataFrame(rows, TRACK_SAMPLES))
    return [
        (r.athlete_id, r.seconds, r.source_file, (r.started_at - NOON).total_seconds())
        for r in best_efforts(points, [distance]).orderBy("athlete_id").collect()
    ]


def test_fastest_stretch_lies_inside_a_recording(spark):
    slow_fast_slow = [(0, 0), (60, 30), (121, 45), (182, 60), (240, 100)]
    assert _efforts(spark, _run("5/a.gpx", slow_fast_slow)) == [(5, 30.0, "5/a.gpx", 30.0)]
    assert _efforts(spark, _run("5/a.gpx", slow_fast_slow) * 2) == [(5, 30.0, "5/a.gpx", 30.0)]
    assert _efforts(spark, _run("5/a.gpx", slow_fast_slow), 241.0) == []


def test_jumps_cover_no_distance_and_time_does_not_run_backwards(spark):
    jump = [(0, 0), (5000, 1), (5060, 21), (5121, 41)]
    assert _efforts(spark, _run("5/a.gpx", jump)) == [(5, 40.0, "5/a.gpx", 1.0)]
    clock_reset = [(0, 100), (60, 120), (61, 20), (121, 40)]  # the third step back in time covers nothing
    assert _efforts(spark, _run("5/a.gpx", clock_reset)) == [(5, 40.0, "5/a.gpx", 100.0)]


def test_ties_go_to_the_smaller_name_then_the_earlier_start(spark):
    even = [(0, 0), (101, 20), (202, 40)]
    rows = _run("5/b.gpx", even) + _run("5/a.gpx", even) + _run("6/a.gpx", even, athlete=6)
    assert _efforts(spark, rows) == [(5, 20.0, "5/a.gpx", 0.0), (6, 20.0, "6/a.gpx", 0.0)]


def test_form_fades_day_by_day(spark):
    acts = [  # athlete, start, minutes in the lowest zone
        (1, NOON, 84.0), (2, NOON, 42.0), (2, NOON + dt.timedelta(hours=1), 42.0), (2, NOON + dt.timedelta(days=2), 0.0),
        (3, dt.datetime(1980, 1, 6), 84.0), (3, NOON, 84.0),
    ]
    clean = spark.createDataFrame([(a, s, m * 60, 1) for a, s, m in acts], "athlete_id long, start_time timestamp, duration_s double, hr_zone int")
    got = {(r.athlete_id, r.day): (r.load, r.fitness, r.fatigue, r.form) for r in athlete_form(clean).collect()}
    day = NOON.date()
    assert len(got) == 5
    for athlete in (1, 2, 3):  # a clock that once stood at 1980 leaves no trace after 44 years
        assert got[athlete, day] == pytest.approx((84.0, 2.0, 12.0, -10.0))
    faded = 2 * (41 / 42) ** 2, 12 * (6 / 7) ** 2
    assert got[2, day + dt.timedelta(days=2)] == pytest.approx((0.0, *faded, faded[0] - faded[1]))
