"""Weather joins: attach start weather, backfill it, merge fetched hours, list gaps.

The hourly weather table grows with cells x hours, so no join here forces a
broadcast; adaptive execution picks a broadcast only when a side is measured
small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.weather import WEATHER_MEASURES, cell_e2

CELL_HOUR = ["lat_e2", "lon_e2", "hour"]


def hourly_weather(cache_rows: DataFrame) -> DataFrame:
    """One row per (cell, hour) of typed cache rows.

    Two cache keys can name the same cell (``0.0`` and ``-0.0``); the greatest
    key wins so that a lookup never returns two rows.
    """
    measures = F.struct(*WEATHER_MEASURES)
    return cache_rows.groupBy(*CELL_HOUR).agg(
        F.max_by(measures, "cache_key").alias("_w")
    ).select(*CELL_HOUR, *[F.col(f"_w.{m}").alias(m) for m in WEATHER_MEASURES])


def with_weather_cell(starts: DataFrame, lat="start_lat", lon="start_lon", ts="start_time") -> DataFrame:
    """Adds the cache cell (hundredths of a degree, rounded as the cache does) and UTC hour."""
    return starts.withColumns(
        {
            "lat_e2": cell_e2(lat),
            "lon_e2": cell_e2(lon),
            "hour": F.date_trunc("hour", F.col(ts)),
        }
    )


def attach_weather(starts: DataFrame, weather: DataFrame) -> DataFrame:
    """Left equi-join of each start's cell and hour to hourly weather (exact match only)."""
    keyed = with_weather_cell(starts)
    return keyed.join(weather.select(*CELL_HOUR, *WEATHER_MEASURES), CELL_HOUR, "left")


def backfill_weather(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Fill start weather where the stored temperature is missing.

    A row without temperature whose lookup finds an entry with a temperature
    takes all five measures of the entry, NULL ones included; every other row
    is unchanged. Adds ``updated``.
    """
    fresh = weather.select(*CELL_HOUR, *[F.col(m).alias(f"_new_{m}") for m in WEATHER_MEASURES])
    keyed = with_weather_cell(clean)
    joined = keyed.join(fresh, CELL_HOUR, "left")
    flagged = joined.withColumn(
        "updated", F.col("temperature_c").isNull() & F.col("_new_temperature_c").isNotNull()
    )
    take = F.col("updated")
    replaced = {m: F.when(take, F.col(f"_new_{m}")).otherwise(F.col(m)) for m in WEATHER_MEASURES}
    out = flagged.withColumns(replaced)
    return out.drop(*CELL_HOUR, *[f"_new_{m}" for m in WEATHER_MEASURES])


def upsert_weather(old: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge fetched hourly rows into the cache; the newest fetch wins per (cell, hour).

    ``old`` has one row per (cell, hour); ``fetched`` carries ``requested_at``.
    New values replace old ones in full, NULL measures included.
    """
    measures = F.struct(*WEATHER_MEASURES)
    newest = fetched.groupBy(*CELL_HOUR).agg(
        F.max_by(measures, "requested_at").alias("_w")
    ).select(*CELL_HOUR, *[F.col(f"_w.{m}").alias(m) for m in WEATHER_MEASURES])
    kept = old.select(*CELL_HOUR, *WEATHER_MEASURES).join(newest.select(*CELL_HOUR), CELL_HOUR, "left_anti")
    return kept.unionByName(newest)


def missing_weather_days(starts: DataFrame, cache_rows: DataFrame) -> DataFrame:
    """Distinct (cell, UTC day) of activity starts whose 00:00 hour is not cached.

    This is the fetch request list: a day counts as cached only through its
    midnight entry. Counts the activities starting in each missing cell-day.
    """
    days = with_weather_cell(starts).select(
        "lat_e2", "lon_e2", F.to_date("start_time").alias("day")
    )
    wanted = days.groupBy("lat_e2", "lon_e2", "day").agg(F.count(F.lit(1)).alias("activities"))
    cached = cache_rows.filter(F.hour("hour") == 0).select(
        "lat_e2", "lon_e2", F.to_date("hour").alias("day")
    )
    return wanted.join(cached, ["lat_e2", "lon_e2", "day"], "left_anti")
