"""Per-recording aggregates over valid points.

All functions group by ``source_file``; fed from ``points.valid_points`` they
reuse its partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.operators.points import KEY, time_order, with_steps


def _seconds(ts) -> F.Column:
    return F.unix_micros(ts) / F.lit(1e6)


def summarize(points: DataFrame, elevation: bool = False, measured: bool = False) -> DataFrame:
    """Start, duration, distance, point count and heart-rate statistics per recording.

    ``points`` are valid points (``valid_points``). Start time and position
    come from the first point in file order; duration is the last time minus
    the first (0 for one point, negative when time runs backwards); distance
    is the sum of file-order steps. Heart-rate mean and maximum are per sample
    over non-NULL values (zeros count), NULL when there is none. With
    ``elevation`` it also returns ``gain_m`` and ``mean_elevation_m`` from the
    same pass (as ``elevation_gain`` and ``mean_elevation``). Points that are
    ``measured`` already carry ``cumulative_distance_m``, so that no window
    has to order them again.
    """
    stepped = points if measured else with_steps(points)
    distance = F.max_by("cumulative_distance_m", "point_seq") if measured else F.sum("step_m")
    extra = []
    if elevation:
        stepped = stepped.withColumn("_rise", _rise())
        extra = [
            F.sum("_rise").alias("_gain"),
            F.count("elevation").alias("_n_elev"),
            F.avg("elevation").alias("mean_elevation_m"),
        ]
    first = F.min_by(F.struct("recorded_at", "lat", "lon"), "point_seq")
    agg = stepped.groupBy(KEY).agg(
        F.min("athlete_id").alias("athlete_id"),
        first.alias("_first"),
        F.max_by("recorded_at", "point_seq").alias("_last_time"),
        distance.alias("total_distance_m"),
        F.count(F.lit(1)).alias("point_count"),
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.max("heart_rate").cast("double").alias("max_heart_rate"),
        F.count("heart_rate").alias("hr_samples"),
        *extra,
    )
    if elevation:
        agg = agg.withColumn("gain_m", _gain(F.col("_gain"), F.col("_n_elev"), MIN_GAIN_M))
    return agg.select(
        KEY,
        "athlete_id",
        F.col("_first.recorded_at").alias("start_time"),
        F.col("_first.lat").alias("start_lat"),
        F.col("_first.lon").alias("start_lon"),
        (_seconds(F.col("_last_time")) - _seconds(F.col("_first.recorded_at"))).alias("duration_s"),
        "total_distance_m",
        "point_count",
        "avg_heart_rate",
        "max_heart_rate",
        "hr_samples",
        *(["gain_m", "mean_elevation_m"] if elevation else []),
    )


def mean_elevation(points: DataFrame) -> DataFrame:
    """Mean non-NULL elevation per recording, NULL when there is none."""
    return points.groupBy(KEY).agg(F.avg("elevation").alias("mean_elevation_m"))


# A climb of this many metres or less is reported as no climb (NULL).
MIN_GAIN_M = 1.0


def elevation_gain(points: DataFrame, min_gain_m: float = MIN_GAIN_M) -> DataFrame:
    """Sum of positive elevation steps in time order, skipping NULL elevations.

    NULL when fewer than two points have an elevation or the sum is at most
    ``min_gain_m``. One row per recording.
    """
    stepped = points.withColumn("_rise", _rise())
    agg = stepped.groupBy(KEY).agg(
        F.sum("_rise").alias("_gain"), F.count("elevation").alias("_n")
    )
    return agg.select(KEY, _gain(F.col("_gain"), F.col("_n"), min_gain_m).alias("gain_m"))


def _rise() -> F.Column:
    """Rise from the previous non-NULL elevation in time order, never negative."""
    before = time_order().rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("elevation", ignorenulls=True).over(before)
    return F.greatest(F.col("elevation") - prev, F.lit(0.0))


def _gain(total: F.Column, samples: F.Column, min_gain_m: float) -> F.Column:
    return F.when((samples >= 2) & (total > min_gain_m), total).cast("double")


def route_geometry(points: DataFrame) -> DataFrame:
    """Map centre, start and finish in time order, and the time-ordered route line."""
    order = F.struct("recorded_at", "point_seq")
    pos = F.struct("lat", "lon")
    route = F.sort_array(F.collect_list(F.struct("recorded_at", "point_seq", "lat", "lon")))
    agg = points.groupBy(KEY).agg(
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
        F.min_by(pos, order).alias("_start"),
        F.max_by(pos, order).alias("_finish"),
        route.alias("_route"),
    )
    return agg.select(
        KEY,
        "center_lat",
        "center_lon",
        F.col("_start.lat").alias("start_lat"),
        F.col("_start.lon").alias("start_lon"),
        F.col("_finish.lat").alias("finish_lat"),
        F.col("_finish.lon").alias("finish_lon"),
        F.transform("_route", lambda p: F.struct(p.lat.alias("lat"), p.lon.alias("lon"))).alias("route"),
    )


def channel_availability(points: DataFrame) -> DataFrame:
    """Whether a recording has any elevation and any heart rate (0 counts as present)."""
    return points.groupBy(KEY).agg(
        F.bool_or(F.col("elevation").isNotNull()).alias("has_elevation"),
        F.bool_or(F.col("heart_rate").isNotNull()).alias("has_heart_rate"),
    )
