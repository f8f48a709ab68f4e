"""Report jobs over clean activities against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pacewise.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("enrich_activities", ["source_file"]),
    ("attach_weather", ["source_file"]),
    ("weekly_kpis", ["year", "week", "sport_type"]),
    ("monthly_kpis", ["year", "month", "sport_type"]),
    ("athlete_weekly_kpis", ["athlete_id", "year", "week", "sport_type"]),
    ("weekly_distance", ["week_label", "sport_type"]),
    ("sport_stats", ["sport_type"]),
    ("sport_duration_share", ["sport_type"]),
    ("period_sport_stats", ["sport_type"]),
    ("trimp_scores", ["source_file"]),
    ("weekly_trimp", ["week_label"]),
    ("trimp_load_bands", ["week_label"]),
    ("athlete_training_load", ["athlete_id", "week_label"]),
    ("personal_records", ["record"]),
    ("athlete_personal_records", ["athlete_id", "record"]),
    ("activity_feed", ["source_file"]),
    ("activity_labels", ["source_file"]),
    ("activity_detail", ["source_file"]),
    ("activity_page_text", ["source_file"]),
    ("athlete_best_efforts", ["athlete_id", "distance_m"]),
    ("athlete_form", ["athlete_id", "day"]),
    ("metric_pairs", ["source_file"]),
    ("weather_conditions", ["source_file"]),
    ("weather_alerts", ["source_file"]),
    ("weather_effect_on_pace", ["sport_type", "condition"]),
    ("compare_activities", ["slot", "point_seq"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_report_job_matches_sql(spark, duck, name, key):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).df(), key)
