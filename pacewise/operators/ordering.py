"""Positions in a global order without funnelling rows into one partition.

A window with no PARTITION BY moves every row to a single task. Here the rows
are range-partitioned on the order key (Spark samples the key to choose the
bounds), each range is numbered by a window partitioned by range, and a
range's offset is the total weight of the ranges before it: one number per
range, so the offsets table is as small as the range count and is broadcast.
The range-partitioned rows are checkpointed to the shared folder first, so
sizes and numbering read the same ranges even if an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.session import shared_dir

# Rows per range aimed for; a range is one window task.
TARGET_RANGE_ROWS = 2_000_000


def _range_count(df: DataFrame, total: int) -> int:
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(max(parallelism, math.ceil(total / TARGET_RANGE_ROWS)), max(total, 1)))


def global_prefix_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: Column | str | None = None,
    name: str = "position",
) -> DataFrame:
    """Adds ``name``: the total ``weight`` of all rows before this one in ``order``.

    With no weight every row weighs 1, so the result is the 0-based row
    position. ``order`` must be a total order of non-NULL ascending keys;
    express a descending key by negating it.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    keyed = df.withColumns({**{f"_k{i}": c for i, c in enumerate(cols)}, "_w": w.cast("long")})
    keys = [f"_k{i}" for i in range(len(cols))]
    total = keyed.count()
    if total == 0:
        return df.withColumn(name, F.lit(None).cast("long"))
    shared_dir(spark)  # makes sure the checkpoint folder is set
    ranged = (
        keyed.repartitionByRange(_range_count(df, total), *keys)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    sizes = sorted(ranged.groupBy("_range").agg(F.sum("_w").alias("_n")).collect())
    offsets, running = [], 0
    for r, n in sizes:
        offsets.append((r, running))
        running += n or 0
    table = spark.createDataFrame(offsets, "_range int, _offset long")
    before = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("_w").over(before), F.lit(0).cast("long"))
    placed = ranged.join(F.broadcast(table), "_range").withColumn(name, F.col("_offset") + local)
    return placed.drop(*keys, "_w", "_range", "_offset")
