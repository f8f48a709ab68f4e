"""Re-uploaded recordings are found by content, whatever their names."""

from __future__ import annotations

import datetime as dt

from pacewise.operators.duplicates import duplicate_recordings
from pacewise.operators.points import distinct_valid_points
from pacewise.schemas import TRACK_SAMPLES

T = dt.datetime(2024, 5, 1, 6, 0, 0)


def _points(name, athlete, rows):
    return [
        (name, athlete, seq, lat, 2.0, ele, T + dt.timedelta(seconds=seq), hr, None)
        for seq, lat, ele, hr in rows
    ]


def test_copies_are_grouped_and_near_copies_are_not(spark):
    base = [(0, 48.0, 100.0, 120), (1, 48.001, None, 121), (2, 48.002, 101.0, None)]
    rows = (
        _points("7/run.gpx", 7, base)
        + _points("7/run (1).gpx", 7, base)
        + _points("1000/shared.fit", 1000, base)
        # A repeated row and a point without time change nothing.
        + _points("7/run (1).gpx", 7, base[:1])
        + [("7/run (1).gpx", 7, 3, 48.0, 2.0, None, None, None, None)]
        # NULLs in other places: elevation and heart rate swapped between points 1 and 2.
        + _points("7/swapped.gpx", 7, [base[0], (1, 48.001, 101.0, None), (2, 48.002, None, 121)])
        # One extra point.
        + _points("7/longer.gpx", 7, [*base, (3, 48.003, 102.0, 122)])
        # Two single-point recordings with the same point.
        + _points("8/a.gpx", 8, [(0, 45.0, None, None)])
        + _points("9/b.gpx", 9, [(0, 45.0, None, None)])
    )
    samples = spark.createDataFrame(rows, TRACK_SAMPLES)
    day = dt.datetime(2024, 5, 1, 9)
    uploads = spark.createDataFrame(
        [
            ("7/run.gpx", day),
            ("7/run (1).gpx", day + dt.timedelta(days=30)),
            ("7/run (1).gpx", day + dt.timedelta(days=30)),
            ("1000/shared.fit", day + dt.timedelta(hours=2)),
            ("9/b.gpx", day),
        ],
        "source_file string, uploaded_at timestamp",
    )
    got = sorted(tuple(r) for r in duplicate_recordings(distinct_valid_points(samples), uploads).collect())
    assert got == [
        ("1000/shared.fit", 1000, 3, day + dt.timedelta(hours=2), "7/run.gpx", 3, True),
        ("7/run (1).gpx", 7, 3, day + dt.timedelta(days=30), "7/run.gpx", 3, True),
        ("7/run.gpx", 7, 3, day, "7/run.gpx", 3, False),
        # A recording without an upload time comes after any with one.
        ("8/a.gpx", 8, 1, None, "9/b.gpx", 2, True),
        ("9/b.gpx", 9, 1, day, "9/b.gpx", 2, False),
    ]
