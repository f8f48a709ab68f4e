"""How recordings were paced, and how far their points can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.geo import haversine_m
from pacewise.operators.points import KEY, MAX_SPEED_KMH, file_order, is_valid_point

KM = 1000.0


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / 1e6


def kilometre_splits(points: DataFrame) -> DataFrame:
    """``km``, ``distance_m``, ``seconds`` and ``avg_heart_rate`` of every kilometre of every recording.

    ``points`` are valid points with their cumulative distance. A kilometre ends between two points, at a time in
    proportion to the distance between them; a jump over several kilometres ends them all. What is left after the last
    full kilometre is a row of its own.
    """
    here, now = F.col("cumulative_distance_m"), _seconds(F.col("recorded_at"))
    timed = points.withColumn("_s", now).withColumns(
        {
            "_d0": F.coalesce(F.lag(here).over(file_order()), F.lit(0.0)),
            "_s0": F.lag("_s").over(file_order()),
            "_last": F.lead("point_seq").over(file_order()).isNull(),
        }
    )
    full, before = F.floor(here / KM), F.floor(F.col("_d0") / KM)
    ended = F.when(full > before, F.sequence(before + 1, full)).otherwise(F.array().cast("array<bigint>"))
    rest = F.when(F.col("_last") & (here > full * KM), F.array(full + 1)).otherwise(F.array().cast("array<bigint>"))
    share = (F.col("km") * KM - F.col("_d0")) / (here - F.col("_d0"))
    is_full = F.col("km") * KM <= here
    ends = timed.withColumn("km", F.explode(F.concat(ended, rest))).select(
        KEY,
        F.col("km").cast("int").alias("km"),
        F.when(is_full, F.lit(KM)).otherwise(here - (F.col("km") - 1) * KM).alias("distance_m"),
        F.when(is_full, F.col("_s0") + share * (F.col("_s") - F.col("_s0"))).otherwise(F.col("_s")).alias("_end"),
    )
    rates = timed.groupBy(KEY, (full + 1).cast("int").alias("km")).agg(
        F.avg("heart_rate").alias("avg_heart_rate")
    )
    starts = timed.where(F.col("_s0").isNull()).select(KEY, F.col("_s").alias("_start"))
    by_km = Window.partitionBy(KEY).orderBy("km")
    split = ends.join(starts, KEY).join(rates, [KEY, "km"], "left")
    seconds = F.col("_end") - F.coalesce(F.lag("_end").over(by_km), F.col("_start"))
    return split.select(KEY, "km", "distance_m", seconds.alias("seconds"), "avg_heart_rate")


def recording_quality(samples: DataFrame, headers: DataFrame) -> DataFrame:
    """Repeated rows, missing values, clock faults and GPS jumps of every recording, and whether it has a header.

    A jump is a step between valid points that would need more than the highest plausible speed.
    """
    columns = ["lat", "lon", "recorded_at", "heart_rate"]
    points = samples.groupBy(KEY, "point_seq").agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct(*columns)).alias("p"))
    points = points.select(KEY, "point_seq", "rows", "p.*").withColumn("valid", is_valid_point())
    among = Window.partitionBy(KEY, "valid").orderBy("point_seq")
    stepped = points.withColumns({f"_{c}": F.when(F.col("valid"), F.lag(c).over(among)) for c in columns[:3]})
    stepped = stepped.withColumns(
        {
            "seconds": _seconds(F.col("recorded_at")) - _seconds(F.col("_recorded_at")),
            "step_m": haversine_m("_lat", "_lon", F.col("lat"), F.col("lon")),
        }
    )
    speed = F.col("step_m") / F.greatest("seconds", F.lit(1.0)) * 3.6
    jump = (F.col("seconds") >= 0) & (speed > MAX_SPEED_KMH)
    quality = stepped.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
        F.count_if(F.col("recorded_at").isNull()).alias("no_time"),
        F.count_if(F.col("heart_rate").isNull()).alias("no_heart_rate"),
        F.count_if(F.col("seconds") < 0).alias("clock_back"),
        F.greatest(F.coalesce(F.max("seconds"), F.lit(0.0)), F.lit(0.0)).alias("longest_gap_s"),
        F.count_if(jump).alias("jumps"),
        F.coalesce(F.sum(F.when(jump, F.col("step_m"))), F.lit(0.0)).alias("jump_m"),
    )
    known = headers.select(KEY).distinct().withColumn("has_header", F.lit(True))
    return quality.join(known, KEY, "left").fillna(False, ["has_header"])
