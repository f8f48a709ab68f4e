"""Distances of a recording that is split over several tasks, and stored activity pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from pacewise.operators.points import cumulative_distance_in_ranges, valid_points, with_cumulative_distance
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_one_recording_with_most_points(spark):
    """Made-up walks in small random steps: one recording of 20,000 points among small ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        samples = spark.range(20_600).selectExpr(
            "if(id < 20000, '1/long.gpx', concat('1/', id % 60, '.gpx')) AS source_file", "1L AS athlete_id",
            "cast(id AS int) AS point_seq", "if(id % 97 = 0, null, 45 + sin(id) / 1000) AS lat", "7 + id / 100000D AS lon",
            "null AS elevation", "timestamp_seconds(1700000000 + id) AS recorded_at", "null AS heart_rate", "null AS cadence",
        )
        samples = samples.unionByName(samples.limit(50))
        got = cumulative_distance_in_ranges(samples)
        tasks = got.where("source_file = '1/long.gpx'").select(F.spark_partition_id()).distinct().count()
        assert tasks > 3
        assert_same_rows(got, with_cumulative_distance(valid_points(samples)).select(*got.columns).toPandas(), ["source_file", "point_seq"])
        assert cumulative_distance_in_ranges(samples.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
