"""Track-point operators: validity, file-order distance, time-order speed.

Every operator here keeps the points of one recording together: the input is
hash-partitioned once by ``source_file`` (in ``valid_points``) and all later
windows and per-recording aggregates reuse that partitioning, so a whole chain
costs a single shuffle of the points. A recording is one device file (at most
tens of thousands of points), so a per-recording window is a bounded unit of
work, and the window operator spills to disk if it ever is not.

Two orders coexist, as in the source data: *file order* (``point_seq``) for
distance and duration, *time order* (``recorded_at`` then ``point_seq``) for
speed curves, climb and routes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.geo import haversine_m
from pacewise.session import shared_dir

KEY = "source_file"
# Points that one task orders at a time, about.
TASK_POINTS = 250_000


def file_order():
    """Points of one recording in file order."""
    return Window.partitionBy(KEY).orderBy("point_seq")


def time_order():
    """Points of one recording in time order, ties by file order."""
    return Window.partitionBy(KEY).orderBy("recorded_at", "point_seq")


POINT_COLUMNS = (
    "source_file",
    "athlete_id",
    "point_seq",
    "lat",
    "lon",
    "elevation",
    "recorded_at",
    "heart_rate",
    "cadence",
)


def is_valid_point() -> Column:
    """A usable point has a position and a time."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("recorded_at").isNotNull()


def distinct_valid_points(samples: DataFrame) -> DataFrame:
    """Valid points with repeated rows removed, without any ordering work.

    Cheapest form for consumers that only count or aggregate globally: the
    de-duplication is a partial (map-side) plus final aggregate.
    """
    return samples.filter(is_valid_point()).dropDuplicates([KEY, "point_seq"])


def by_recording(points: DataFrame, rows: int | None = None) -> DataFrame:
    """Points hash-partitioned by ``source_file``, in more partitions the more points there are.

    A task orders its points in memory, so it gets about ``TASK_POINTS`` at most, whatever the table's size. ``rows`` is
    the number of points if it is known; else they are counted, which Parquet files answer from their footers.
    """
    spark = points.sparkSession
    rows = points.count() if rows is None else rows
    tasks = math.ceil(rows / TASK_POINTS)
    if tasks <= min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return points.repartition(KEY)  # few enough for Spark to choose
    return points.repartition(tasks, KEY)


def valid_points(samples: DataFrame, clustered: bool = False, rows: int | None = None) -> DataFrame:
    """Valid points, repeated rows once, numbered ``valid_seq`` from 0 in file order.

    Rows are hash-partitioned by ``source_file`` first (see ``by_recording``,
    also for ``rows``), so that every per-recording window and aggregate
    downstream shares this one exchange. ``clustered`` samples come from a table
    stored in buckets by ``source_file`` and need none. Repeated rows lie side
    by side in file order, so the sort that numbers the points also finds them.
    """
    placed = samples if clustered else by_recording(samples, rows)
    numbered = placed.filter(is_valid_point()).withColumns(
        {
            "valid_seq": (F.dense_rank().over(file_order()) - 1).cast("int"),
            "_row": F.row_number().over(file_order()),
            "_before": F.lag("point_seq").over(file_order()),
        }
    )
    first = (F.col("_row") == 1) | ~F.col("_before").eqNullSafe(F.col("point_seq"))
    return numbered.filter(first).drop("_row", "_before")


def with_steps(points: DataFrame) -> DataFrame:
    """Adds ``step_m``: great-circle distance from the previous valid point in file order.

    The previous position is taken once per point as its own columns; the
    formula refers to it several times and would otherwise repeat the window
    lookup for each reference.
    """
    prev = points.withColumns(
        {"_prev_lat": F.lag("lat").over(file_order()), "_prev_lon": F.lag("lon").over(file_order())}
    )
    step = F.coalesce(haversine_m("_prev_lat", "_prev_lon", F.col("lat"), F.col("lon")), F.lit(0.0))
    return prev.withColumn("step_m", step).drop("_prev_lat", "_prev_lon")


def points_per_cell(points: DataFrame, per_degree: int = 1000) -> DataFrame:
    """Points, recordings and athletes per map cell of ``1 / per_degree`` degrees; points off the map are left out.

    A cell's recordings are counted after each recording was reduced to one row per cell.
    """
    on_map = [F.abs(c) < float("inf") for c in ("lat", "lon")]  # NaN is above infinity
    cells = points.filter(on_map[0] & on_map[1]).groupBy(
        F.floor(F.col("lat") * float(per_degree)).alias("lat_e3"),
        F.floor(F.col("lon") * float(per_degree)).alias("lon_e3"),
        "source_file",
        "athlete_id",
    )
    return cells.agg(F.count(F.lit(1)).alias("n")).groupBy("lat_e3", "lon_e3").agg(
        F.sum("n").alias("points"),
        F.count_distinct("source_file").alias("activities"),
        F.count_distinct("athlete_id").alias("athletes"),
    )


def with_cumulative_distance(points: DataFrame) -> DataFrame:
    """Adds ``step_m`` and ``cumulative_distance_m`` (0 at the first valid point)."""
    running = file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_steps(points).withColumn(
        "cumulative_distance_m", F.sum("step_m").over(running)
    )


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


# Plausible range of a point-to-point speed, km/h.
MAX_SPEED_KMH = 80.0
# Smallest time step used for a speed, seconds (ties in time would divide by 0).
MIN_STEP_S = 0.1


def with_instant_speed(points: DataFrame, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Adds ``speed_kmh`` along time order from the file-order cumulative distance.

    d = change of cumulative distance from the previous point in time order,
    t = seconds between them, at least 0.1; the first point uses d = 0, t = 1.
    The speed d / t * 3.6 is clamped to [0, max_kmh].
    """
    prev = points.withColumns(
        {
            "_prev_cum": F.lag("cumulative_distance_m").over(time_order()),
            "_prev_time": F.lag("recorded_at").over(time_order()),
        }
    )
    prev_time = F.col("_prev_time")
    d = F.coalesce(F.col("cumulative_distance_m") - F.col("_prev_cum"), F.lit(0.0))
    t = F.when(prev_time.isNull(), F.lit(1.0)).otherwise(
        F.greatest(_seconds_between(F.col("recorded_at"), prev_time), F.lit(MIN_STEP_S))
    )
    speed = F.least(F.greatest(d / t * 3.6, F.lit(0.0)), F.lit(float(max_kmh)))
    return prev.withColumn("speed_kmh", speed).drop("_prev_cum", "_prev_time")


def with_elapsed_minutes(points: DataFrame) -> DataFrame:
    """Adds ``elapsed_min`` since the earliest point of the recording."""
    start = F.min("recorded_at").over(Window.partitionBy(KEY))
    return points.withColumn("elapsed_min", _seconds_between(F.col("recorded_at"), start) / 60.0)


def with_time_rank(points: DataFrame) -> DataFrame:
    """Adds ``time_rank``: position of the point in time order, from 0."""
    return points.withColumn("time_rank", (F.row_number().over(time_order()) - 1).cast("int"))


def only_recordings(points: DataFrame, source_files: Iterable[str] | None) -> DataFrame:
    """Restrict to the given recordings (pushed down to the scan); None keeps all."""
    if source_files is None:
        return points
    return points.filter(F.col(KEY).isin(list(source_files)))


def cumulative_distance_in_ranges(samples: DataFrame) -> DataFrame:
    """What ``with_cumulative_distance(valid_points(samples))`` returns, for recordings of any size.

    Points are sorted into ranges over recording and file order, so a long recording takes part in several tasks. Each
    range is summed on its own. What a range needs from those before it, the last point and the sums of a recording that
    goes on, is one row at most, as only its first recording can have begun earlier.
    """
    shared_dir(samples.sparkSession)
    unique = samples.filter(is_valid_point()).dropDuplicates([KEY, "point_seq"])
    ranged = unique.repartitionByRange(KEY, "point_seq").withColumn("_range", F.spark_partition_id()).checkpoint()
    following = Window.orderBy("_range")  # over one row per range
    last = F.max_by(F.struct(KEY, "lat", "lon"), F.struct(KEY, "point_seq"))
    ends = ranged.groupBy("_range").agg(last.alias("_end")).withColumn("_end", F.lag("_end").over(following))
    here = Window.partitionBy("_range", KEY).orderBy("point_seq")
    continued = F.when(F.col(f"_end.{KEY}") == F.col(KEY), F.col("_end"))
    before = ranged.withColumn("_before", F.lag(F.struct("lat", "lon")).over(here)).join(F.broadcast(ends), "_range").withColumns(
        {f"_prev_{c}": F.coalesce(F.col(f"_before.{c}"), continued[c]) for c in ("lat", "lon")}
    )
    step = F.coalesce(haversine_m("_prev_lat", "_prev_lon", F.col("lat"), F.col("lon")), F.lit(0.0))
    stepped = before.withColumn("step_m", step)
    earlier = Window.partitionBy(KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = stepped.groupBy("_range", KEY).agg(F.sum("step_m").alias("_m"), F.count(F.lit(1)).alias("_n"))
    carried = sums.select("_range", KEY, F.sum("_m").over(earlier).alias("_m"), F.sum("_n").over(earlier).alias("_n"))
    carried = F.broadcast(carried.where("_n is not null"))
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stepped.withColumns({"_own_m": F.sum("step_m").over(so_far), "_own_n": F.row_number().over(here)})
    return local.join(carried, ["_range", KEY], "left").select(
        *samples.columns,
        (F.col("_own_n") + F.coalesce("_n", F.lit(0)) - 1).cast("int").alias("valid_seq"),
        "step_m",
        (F.col("_own_m") + F.coalesce("_m", F.lit(0.0))).alias("cumulative_distance_m"),
    )
