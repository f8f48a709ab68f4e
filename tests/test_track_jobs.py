"""Track-level jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pacewise.plans import tracks
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("valid_points", ["source_file", "valid_seq"]),
    ("cumulative_distance", ["source_file", "point_seq"]),
    ("kilometre_splits", ["source_file", "km"]),
    ("recording_quality", ["source_file"]),
    ("point_step_distance", ["source_file", "point_seq"]),
    ("activity_summary", ["source_file"]),
    ("heart_rate_stats", ["source_file"]),
    ("activity_pace_speed", ["source_file"]),
    ("activity_hr_zone", ["source_file"]),
    ("activity_iso_week", ["source_file"]),
    ("weather_keys", ["source_file"]),
    ("global_totals", None),
    ("totals_labels", None),
    ("route_heatmap", ["lat_e3", "lon_e3"]),
    ("athlete_global_totals", ["athlete_id"]),
    ("filter_period", ["source_file"]),
    ("mean_elevation", ["source_file"]),
    ("elevation_gain", ["source_file"]),
    ("channel_availability", ["source_file"]),
    ("instant_speed", ["source_file", "point_seq"]),
    ("performance_curves", ["source_file", "point_seq"]),
    ("activity_track", ["source_file", "time_rank"]),
    ("heart_rate_samples", ["source_file", "point_seq"]),
    ("sample_bpm_band", ["source_file", "point_seq"]),
    ("hr_histogram", ["bin_lo"]),
    ("athlete_hr_histogram", ["athlete_id", "bin_lo"]),
    ("downsample_points", ["source_file", "point_seq"]),
    ("duplicate_recordings", ["source_file"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_track_job_matches_sql(spark, duck, name, key):
    job = getattr(tracks, name)
    sql = getattr(tracks, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).df(), key)


def test_downsample_within_recording_keeps_each_start(spark, duck):
    got = tracks.downsample_points(spark, data_dir(), step=5, within_recording=True)
    want = duck.execute(
        f"WITH {tracks.VALID_POINTS_CTE} SELECT source_file, point_seq, lat, lon FROM v WHERE valid_seq % 5 = 0"
    ).df()
    assert_same_rows(got, want, ["source_file", "point_seq"])
