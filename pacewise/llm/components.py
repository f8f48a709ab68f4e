"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.session import shared_dir

SPREAD = 8


def _lower(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    ends = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    return edges.select(*ends).where("u <> v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest node it knows.

    The edges of a node are spread over `SPREAD` join keys, so the centre of a large star is no task of its own.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    least = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m")).withColumn("part", parts)
    spread = edges.withColumn("part", F.pmod(F.hash("u"), F.lit(SPREAD)))
    return _lower(spread.join(least, ["v", "part"], "left").select("u", F.coalesce("m", "v").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    tied = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _lower(tied.union(least.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component` (smallest id reachable) of every node of `edges` (`u`, `v`) but the smallest ones.

    Alternates large-star and small-star steps until every node points straight at the smallest one; each step is a
    join with one row per node, and no step gathers a component in one place.
    """
    shared_dir(edges.sparkSession)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    edges, before = _lower(edges).checkpoint(), None
    while (now := edges.select(state).first()[0]) != before and now[0]:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
