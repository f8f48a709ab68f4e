"""Weather inputs: the keyed JSON cache and raw hourly API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewise.functions.weather import cell_e2

# Fields of one cache entry. The code is read as a double because producers
# write it as 1 or 1.0; it is cast to int afterwards.
ENTRY_SCHEMA = (
    "temperature_c double, wind_speed_kmh double, precipitation_mm double, "
    "humidity_pct double, weather_code double"
)

# Hour text of cache keys and responses, e.g. 2024-06-01T07:00 (UTC).
HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"

# Response array -> measure column.
RESPONSE_MEASURES = (
    ("temperature_2m", "temperature_c"),
    ("windspeed_10m", "wind_speed_kmh"),
    ("precipitation", "precipitation_mm"),
    ("relativehumidity_2m", "humidity_pct"),
    ("weathercode", "weather_code"),
)


def _hundredths(text: Column) -> Column:
    return (text.try_cast("decimal(9,2)") * 100).cast("int")


def _hour(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(HOUR_FORMAT))


def read_weather_cache(cache: DataFrame) -> DataFrame:
    """Typed hourly rows of the keyed cache, one per distinct ``cache_key``.

    The key LAT_LON_YYYY-MM-DDTHH:00 gives the cell in hundredths of a degree
    (``-0.0`` is 0) and the UTC hour; the JSON entry gives the five measures,
    an absent or null field reading as NULL.
    """
    parts = F.split(F.col("cache_key"), "_")
    entry = F.from_json(F.col("entry"), ENTRY_SCHEMA)
    return (
        cache.dropDuplicates(["cache_key"])
        .select(
            "cache_key",
            _hundredths(parts.getItem(0)).alias("lat_e2"),
            _hundredths(parts.getItem(1)).alias("lon_e2"),
            _hour(parts.getItem(2)).alias("hour"),
            entry.alias("e"),
        )
        .select(
            "cache_key",
            "lat_e2",
            "lon_e2",
            "hour",
            F.col("e.temperature_c").alias("temperature_c"),
            F.col("e.wind_speed_kmh").alias("wind_speed_kmh"),
            F.col("e.precipitation_mm").alias("precipitation_mm"),
            F.col("e.humidity_pct").alias("humidity_pct"),
            F.col("e.weather_code").cast("int").alias("weather_code"),
        )
    )


def weather_hourly_rows(responses: DataFrame) -> DataFrame:
    """One row per response and entry of ``hourly.time``.

    Measures are taken from the parallel arrays at the same position; an array
    that is NULL or shorter than ``time`` gives NULL there (``get`` never
    fails), so no hour is lost. The position is rounded to the cache cell.
    """
    exploded = responses.select(
        "lat",
        "lon",
        "requested_at",
        "hourly",
        F.posexplode("hourly.time").alias("_pos", "_time"),
    )
    measures = []
    for array_name, measure in RESPONSE_MEASURES:
        value = F.get(F.col(f"hourly.{array_name}"), F.col("_pos"))
        if measure == "weather_code":
            value = value.cast("int")
        measures.append(value.alias(measure))
    return exploded.select(
        cell_e2("lat").alias("lat_e2"),
        cell_e2("lon").alias("lon_e2"),
        _hour(F.col("_time")).alias("hour"),
        "requested_at",
        *measures,
    )
