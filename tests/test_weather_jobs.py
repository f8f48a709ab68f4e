"""Weather jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pacewise.plans import daily, weather
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("read_weather_cache", ["cache_key"]),
    ("weather_hourly_rows", None),
    ("weather_cache_upsert", ["lat_e2", "lon_e2", "hour"]),
    ("missing_weather_days", ["lat_e2", "lon_e2", "day"]),
    ("backfill_weather", ["source_file"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_weather_job_matches_sql(spark, duck, name, key):
    job = getattr(weather, name)
    sql = getattr(weather, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).df(), key)


def merged(tables, cache, responses):
    if daily.add_weather(tables, daily.Arrivals(cache=cache, responses=responses)):
        tables.finish()
    return sorted(daily.hourly(tables.read("weather")).collect())
