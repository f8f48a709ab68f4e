"""Tasks that order the points of recordings stay small, however many points there are."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pacewise.operators import points
from pacewise.plans import reports, tracks, weather
from pacewise.schemas import INPUT_TABLES, TRACK_SAMPLES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with 60 made-up points of three recordings; its other tables are empty."""
    data = tmp_path_factory.mktemp("points")
    at = dt.datetime(2024, 5, 1, 7)
    rows = [
        (f"1/{r}.gpx", 1, i, 48.0 + i / 1000, 2.0, 100.0 + i, at + dt.timedelta(days=r, seconds=10 * i), 140, None)
        for r in range(3) for i in range(20)
    ]
    for name, schema in INPUT_TABLES.items():
        table = spark.createDataFrame(rows if name == "track_samples" else [], schema)
        table.write.parquet(f"{data}/{name}.parquet")
    return str(data)


JOBS = [
    tracks.instant_speed,
    tracks.activity_summary,
    tracks.athlete_global_totals,
    tracks.activity_iso_week,
    tracks.activity_pace_speed,
    tracks.filter_period,
    tracks.global_totals,
    tracks.totals_labels,
    tracks.weather_keys,
    tracks.activity_track,
    tracks.kilometre_splits,
    reports.activity_labels,
    reports.personal_records,
    reports.period_sport_stats,
    reports.sport_duration_share,
    reports.sport_stats,
    reports.weekly_distance,
    reports.athlete_personal_records,
    weather.missing_weather_days,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_more_points_make_more_tasks(spark, folder, monkeypatch, capsys, job):
    monkeypatch.setattr(points, "TASK_POINTS", 2)
    job(spark, folder).explain()
    assert re.search(r"hashpartitioning\(source_file#\d+, 30\)", capsys.readouterr().out)


def test_repeated_points_count_once_and_are_numbered(spark):
    at = dt.datetime(2024, 5, 1, 7)
    seqs = [3, 1, None, 3, 0, 1, None, 7]
    rows = [("1/a.gpx", 1, s, None if s == 1 else 48.0, 2.0, None, at, None, None) for s in seqs]
    got = points.valid_points(spark.createDataFrame(rows, TRACK_SAMPLES))
    assert sorted((r.valid_seq, r.point_seq) for r in got.collect()) == [(0, None), (1, 0), (2, 3), (3, 7)]
