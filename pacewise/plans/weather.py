"""Weather jobs: read the cache, flatten responses, merge them, list gaps, backfill."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.functions.weather import WEATHER_MEASURES
from pacewise.operators import weather as ops
from pacewise.operators.activities import summarize
from pacewise.operators.points import valid_points
from pacewise.plans.enrich import without_weather
from pacewise.plans import daily
from pacewise.plans.inputs import Inputs
from pacewise.plans.recordings import new_store
from pacewise.plans.tables import RunTables
from pacewise.plans.reports import CLEAN_CTE, WEATHER_CACHE_CTE
from pacewise.plans.tracks import VALID_POINTS_CTE
from pacewise.session import shared_dir
from pacewise.sources.weather import weather_hourly_rows as flatten_responses


def read_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed JSON cache as a typed hourly table, one row per distinct key."""
    return Inputs(spark, data_dir).cache_rows()


def weather_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hourly responses flattened to one row per position and hour."""
    rows = flatten_responses(Inputs(spark, data_dir).table("weather_responses"))
    return rows.select("lat_e2", "lon_e2", "hour", "requested_at", *WEATHER_MEASURES)


def weather_cache_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge fetched responses into the stored hourly weather, which starts from the keyed cache.

    Only hours that are new or were fetched again later are written, so merging the same responses again writes nothing.
    Scheduled runs pass the same ``store_root`` each time. Returns the merged cache, one row per cell and hour.
    """
    inputs = Inputs(spark, data_dir)
    root = store_root or f"{shared_dir(spark)}/weather-upsert-{uuid.uuid4().hex[:12]}"
    tables = RunTables(spark, root, {"weather": daily.TABLES["weather"]})
    if daily.add_weather(tables, daily.Arrivals(cache=inputs.table("weather_cache"), responses=inputs.table("weather_responses"))):
        tables.finish()
    return daily.hourly(tables.read("weather"))


def missing_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cell, day) pairs of activity starts whose day is not cached at 00:00: the fetch list."""
    inputs = Inputs(spark, data_dir)
    starts = summarize(valid_points(inputs.samples()))
    return ops.missing_weather_days(starts, inputs.cache_rows())


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill start weather into a clean table stored without it; ``updated`` marks changes.

    The clean table (every weather measure NULL) is stored first; the backfill
    then rewrites it. The weather join runs once: its result is written and
    the new clean table is a projection of that.
    """
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "backfill")
    clean = store.stage("clean", without_weather(inputs.activities()))
    store.commit()
    backfilled = store.stage("_backfilled", ops.backfill_weather(clean, inputs.weather()))
    store.stage("clean", backfilled.drop("updated"))
    store.commit()
    return backfilled.select("source_file", *WEATHER_MEASURES, "updated")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the input tables).

READ_WEATHER_CACHE_SQL = f"""WITH {WEATHER_CACHE_CTE}
SELECT cache_key, lat_e2, lon_e2, hour, temperature_c, wind_speed_kmh, precipitation_mm, humidity_pct, weather_code
FROM wrows"""

RESPONSE_ROWS_CTE = """
resp AS (
  SELECT lat, lon, requested_at, hourly, unnest(range(len(hourly.time))) AS i FROM weather_responses
),
fetched AS (
  SELECT CAST(CAST(printf('%.2f', lat) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lat_e2,
         CAST(CAST(printf('%.2f', lon) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lon_e2,
         strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') AS hour,
         timezone('UTC', requested_at) AS requested_at,
         hourly.temperature_2m[i + 1] AS temperature_c,
         hourly.windspeed_10m[i + 1] AS wind_speed_kmh,
         hourly.precipitation[i + 1] AS precipitation_mm,
         hourly.relativehumidity_2m[i + 1] AS humidity_pct,
         CAST(trunc(hourly.weathercode[i + 1]) AS INTEGER) AS weather_code
  FROM resp
)"""

WEATHER_HOURLY_ROWS_SQL = f"""WITH {RESPONSE_ROWS_CTE}
SELECT lat_e2, lon_e2, hour, requested_at, temperature_c, wind_speed_kmh, precipitation_mm, humidity_pct, weather_code
FROM fetched"""

WEATHER_CACHE_UPSERT_SQL = f"""WITH {WEATHER_CACHE_CTE}, {RESPONSE_ROWS_CTE},
newest AS (
  SELECT DISTINCT ON (lat_e2, lon_e2, hour) lat_e2, lon_e2, hour, temperature_c, wind_speed_kmh,
         precipitation_mm, humidity_pct, weather_code
  FROM fetched ORDER BY lat_e2, lon_e2, hour, requested_at DESC
)
SELECT * FROM hourly h WHERE NOT EXISTS (
  SELECT 1 FROM newest n WHERE n.lat_e2 = h.lat_e2 AND n.lon_e2 = h.lon_e2 AND n.hour = h.hour)
UNION ALL
SELECT * FROM newest"""

MISSING_WEATHER_DAYS_SQL = f"""WITH {VALID_POINTS_CTE}, {WEATHER_CACHE_CTE},
d AS (
  SELECT CAST(CAST(printf('%.2f', start_lat) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lat_e2,
         CAST(CAST(printf('%.2f', start_lon) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lon_e2,
         CAST(start_time AS DATE) AS day
  FROM summary
),
cached AS (SELECT DISTINCT lat_e2, lon_e2, CAST(hour AS DATE) AS day FROM wrows WHERE hour(hour) = 0)
SELECT lat_e2, lon_e2, day, CAST(count(*) AS BIGINT) AS activities
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM cached c WHERE c.lat_e2 = d.lat_e2 AND c.lon_e2 = d.lon_e2 AND c.day = d.day)
GROUP BY lat_e2, lon_e2, day"""

BACKFILL_WEATHER_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file,
  CASE WHEN temperature_c IS NOT NULL THEN temperature_c END AS temperature_c,
  CASE WHEN temperature_c IS NOT NULL THEN wind_speed_kmh END AS wind_speed_kmh,
  CASE WHEN temperature_c IS NOT NULL THEN precipitation_mm END AS precipitation_mm,
  CASE WHEN temperature_c IS NOT NULL THEN humidity_pct END AS humidity_pct,
  CASE WHEN temperature_c IS NOT NULL THEN weather_code END AS weather_code,
  temperature_c IS NOT NULL AS updated
FROM clean"""
