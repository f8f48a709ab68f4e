"""Input tables of a data folder, read lazily with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacewise.operators.weather import hourly_weather
from pacewise.plans.enrich import activity_rows, clean_activities
from pacewise.session import use_utc
from pacewise.sources.tables import read_table
from pacewise.sources.weather import read_weather_cache


class Inputs:
    """Accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def samples(self) -> DataFrame:
        return self.table("track_samples")

    def headers(self) -> DataFrame:
        return self.table("activity_headers")

    def cache_rows(self) -> DataFrame:
        return read_weather_cache(self.table("weather_cache"))

    def weather(self) -> DataFrame:
        return hourly_weather(self.cache_rows())

    def activities(self, elevation: bool = False) -> DataFrame:
        """Activity rows with header fields, pace, speed and zone; no weather."""
        return activity_rows(self.samples(), self.headers(), elevation=elevation)

    def clean(self, weather: bool = True) -> DataFrame:
        """The clean activity table (start weather attached unless ``weather`` is False)."""
        return clean_activities(self.samples(), self.headers(), self.weather() if weather else None)
