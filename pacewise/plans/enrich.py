"""Build clean activity rows: metrics, heart-rate statistics, zone and start weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.paths import file_stem
from pacewise.functions.metrics import hr_zone, pace_min_per_km, speed_kmh
from pacewise.functions.weather import WEATHER_MEASURES
from pacewise.operators.activities import summarize
from pacewise.operators.points import valid_points
from pacewise.operators.weather import attach_weather

MEASURE_TYPES = {m: ("int" if m == "weather_code" else "double") for m in WEATHER_MEASURES}

CLEAN_COLUMNS = (
    "source_file",
    "athlete_id",
    "name",
    "sport_type",
    "start_time",
    "duration_s",
    "total_distance_m",
    "start_lat",
    "start_lon",
    "point_count",
    "pace_min_per_km",
    "speed_kmh",
    "avg_heart_rate",
    "max_heart_rate",
    "hr_zone",
    *WEATHER_MEASURES,
)


def header_fields(headers: DataFrame) -> DataFrame:
    """One header per recording: repeated header rows are copies of each other."""
    return headers.dropDuplicates(["source_file"]).select(
        "source_file", F.col("name").alias("_h_name"), F.col("sport_type").alias("_h_sport")
    )


def activity_rows(
    samples: DataFrame, headers: DataFrame, elevation: bool = False, clustered: bool = False
) -> DataFrame:
    """Activity metrics and header fields per recording with a valid point.

    Name falls back to the file stem when missing or empty; a missing sport
    (or no header) becomes 'Unknown'. Pace, speed and zone are derived from
    the summary; weather is not attached.
    """
    acts = summarize(valid_points(samples, clustered), elevation=elevation)
    joined = acts.join(header_fields(headers), "source_file", "left")
    return joined.withColumns(
        {
            "name": F.coalesce(F.nullif(F.col("_h_name"), F.lit("")), file_stem()),
            "sport_type": F.coalesce(F.col("_h_sport"), F.lit("Unknown")),
            "pace_min_per_km": pace_min_per_km("total_distance_m", "duration_s"),
            "speed_kmh": speed_kmh("total_distance_m", "duration_s"),
            "hr_zone": hr_zone("avg_heart_rate"),
        }
    ).drop("_h_name", "_h_sport")


def without_weather(activities: DataFrame) -> DataFrame:
    """Clean rows with every weather measure NULL."""
    return activities.withColumns(
        {m: F.lit(None).cast(t) for m, t in MEASURE_TYPES.items()}
    ).select(*CLEAN_COLUMNS)


def clean_activities(
    samples: DataFrame, headers: DataFrame, weather: DataFrame | None
) -> DataFrame:
    """Clean activity table: one row per recording with a valid point.

    ``weather`` is hourly weather with one row per (cell, hour); None leaves
    the measures NULL.
    """
    acts = activity_rows(samples, headers)
    if weather is None:
        return without_weather(acts)
    return attach_weather(acts, weather).select(*CLEAN_COLUMNS)
