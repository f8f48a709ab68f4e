"""Personal records: fastest whole activity per distance band, fastest stretch inside any activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.operators.points import KEY, MAX_SPEED_KMH, file_order, with_steps

# Record bands: label, inclusive minimum and maximum distance in metres.
RECORD_BANDS = (
    ("5 km", 4500.0, 5500.0),
    ("10 km", 9000.0, 11000.0),
    ("Semi-marathon", 19000.0, 22500.0),
    ("Marathon", 40000.0, 44000.0),
)

# Sports (lower-cased) whose activities can hold a running record.
RECORD_SPORTS = ("running", "trail running")


def personal_records(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowest pace per record band, ties to the smaller ``source_file``.

    The bands do not overlap, so each activity falls into at most one band:
    a single aggregate keeps, per band, the minimum of (pace, source_file)
    through conditional ``min_by``. Four rows per group with any activity (or four rows in all
    when ``by`` is empty), NULL activity columns for an empty band.
    """
    eligible = F.lower("sport_type").isin(*RECORD_SPORTS) & F.col("pace_min_per_km").isNotNull()
    dist = F.col("total_distance_m")
    record = F.struct(
        "source_file",
        "pace_min_per_km",
        (dist / 1000.0).alias("distance_km"),
        "start_time",
    )
    best = []
    for k, (_, lo, hi) in enumerate(RECORD_BANDS):
        inside = eligible & dist.between(lo, hi)
        order = F.when(inside, F.struct("pace_min_per_km", "source_file"))
        best.append(F.min_by(F.when(inside, record), order).alias(f"_r{k}"))
    if by:
        agg = clean.groupBy(*by).agg(*best)
    else:
        agg = clean.agg(*best)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("record"),
                F.lit(lo).alias("min_m"),
                F.lit(hi).alias("max_m"),
                F.col(f"_r{k}").alias("best"),
            )
            for k, (label, lo, hi) in enumerate(RECORD_BANDS)
        ]
    )
    return agg.select(*by, F.inline(rows)).select(
        *by,
        "record",
        "min_m",
        "max_m",
        F.col("best.source_file").alias("source_file"),
        F.col("best.pace_min_per_km").alias("pace_min_per_km"),
        F.col("best.distance_km").alias("distance_km"),
        F.col("best.start_time").alias("start_time"),
    )


# Distances of the best efforts, in metres: 1, 5 and 10 km, half marathon, marathon.
EFFORT_DISTANCES_M = (1000.0, 5000.0, 10000.0, 21097.5, 42195.0)


def best_efforts(points: DataFrame, distances_m: Sequence[float] = EFFORT_DISTANCES_M) -> DataFrame:
    """Each athlete's shortest time over each distance, on any stretch of any recording.

    ``points`` are valid points (``valid_points``). A step back in time takes no time, and a step faster than
    ``MAX_SPEED_KMH`` covers no distance, so GPS jumps set no records. Pauses count. Ties go to the smaller
    ``source_file``, then to the earlier start. Distances that an athlete never covers have no row.

    Time never falls along a recording, so the best stretch from a point ends at the earliest time at which the distance
    is covered. That is a running minimum over the points in order of falling distance, with one sort for all distances.
    """
    micros = F.unix_micros("recorded_at")
    spent = F.greatest(F.coalesce(micros - F.lag(micros).over(file_order()), F.lit(0)), F.lit(0))
    steps = with_steps(points).withColumn("_us", spent)
    real = F.col("step_m") * 3.6e6 <= F.lit(MAX_SPEED_KMH) * F.col("_us")
    so_far = file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    along = steps.withColumns(
        {"_m": F.sum(F.when(real, F.col("step_m")).otherwise(0.0)).over(so_far), "_t": F.sum("_us").over(so_far)}
    )
    covered = {
        f"_end{k}": F.expr(
            f"min(_t) OVER (PARTITION BY {KEY} ORDER BY _m DESC"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {float(d)!r}D PRECEDING)"
        )
        for k, d in enumerate(distances_m)
    }
    best = [
        F.min(F.when(F.col(end).isNotNull(), F.struct((F.col(end) - F.col("_t")).alias("us"), "recorded_at"))).alias(end)
        for end in covered
    ]
    per_recording = along.withColumns(covered).groupBy(KEY).agg(F.min("athlete_id").alias("athlete_id"), *best)
    efforts = F.array(
        *[F.struct(F.lit(float(d)).alias("distance_m"), F.col(end).alias("e")) for d, end in zip(distances_m, covered)]
    )
    rows = per_recording.select("athlete_id", KEY, F.inline(efforts)).filter("e IS NOT NULL")
    fastest = rows.groupBy("athlete_id", "distance_m").agg(F.min(F.struct("e.us", KEY, "e.recorded_at")).alias("b"))
    return fastest.select(
        "athlete_id", "distance_m", (F.col("b.us") / 1e6).alias("seconds"), f"b.{KEY}", F.col("b.recorded_at").alias("started_at")
    )
