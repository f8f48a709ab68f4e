"""Period KPIs and sport statistics over clean activities.

All roll-ups are hash aggregates with a map-side partial step, so a hot
group key (one club account holding a large share of all activities) is
combined inside each task before the shuffle and never lands whole in one
task. Optional ``by`` keys (such as ``athlete_id``) turn the one-person view
into a fleet-wide one without changing the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.calendar import iso_week, iso_year

# Grain -> (year expression, period expression, period column name).
GRAINS = {
    "week": (iso_year, iso_week, "week"),
    "month": (lambda ts: F.year(ts).cast("int"), lambda ts: F.month(ts).cast("int"), "month"),
}


def kpi_sport(sport) -> F.Column:
    """NULL or empty sport is grouped as 'unknown'; other values are kept as written."""
    s = F.col(sport) if isinstance(sport, str) else sport
    return F.when(s.isNull() | (s == ""), F.lit("unknown")).otherwise(s)


def _measures(with_temperature: bool) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("activity_count"),
        F.sum(F.coalesce("total_distance_m", F.lit(0.0))).alias("total_distance_m"),
        F.sum(F.coalesce("duration_s", F.lit(0.0))).alias("total_duration_s"),
        F.avg("pace_min_per_km").alias("avg_pace_min_per_km"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        *([F.avg("temperature_c").alias("avg_temperature_c")] if with_temperature else []),
    ]


def period_kpis(
    clean: DataFrame,
    grain: str = "week",
    by: Sequence[str] = (),
    with_temperature: bool = True,
) -> DataFrame:
    """KPIs per period (ISO week or calendar month) and sport.

    Rows without a start time are dropped. Counts; sums with NULL as 0;
    unweighted means of non-NULL pace, speed and temperature (NULL if none).
    """
    year_of, period_of, period_name = GRAINS[grain]
    ts = F.col("start_time")
    keyed = clean.filter(ts.isNotNull()).select(
        *by,
        year_of(ts).alias("year"),
        period_of(ts).alias(period_name),
        kpi_sport("sport_type").alias("sport_type"),
        "total_distance_m",
        "duration_s",
        "pace_min_per_km",
        "speed_kmh",
        *(["temperature_c"] if with_temperature else []),
    )
    return keyed.groupBy(*by, "year", period_name, "sport_type").agg(*_measures(with_temperature))


def all_period_kpis(clean: DataFrame) -> DataFrame:
    """Weekly and monthly KPIs from one pass over the clean activities: ``grain``, ``year``, ``period``, ``sport_type``, KPIs."""
    ts = F.col("start_time")
    keys = {f"_{grain}_{part}": of(ts) for grain, ofs in GRAINS.items() for part, of in zip(("year", "period"), ofs)}
    keyed = clean.filter(ts.isNotNull()).withColumns({**keys, "sport_type": kpi_sport("sport_type")})
    sets = [[f"_{grain}_year", f"_{grain}_period", "sport_type"] for grain in GRAINS]
    totals = keyed.groupingSets([[F.col(c) for c in s] for s in sets], *keys, "sport_type").agg(*_measures(True))
    return totals.select(
        F.when(F.col("_week_year").isNotNull(), F.lit("week")).otherwise(F.lit("month")).alias("grain"),
        F.coalesce(*[f"_{g}_year" for g in GRAINS]).alias("year"),
        F.coalesce(*[f"_{g}_period" for g in GRAINS]).alias("period"),
        *[c for c in totals.columns if c not in keys],
    )


def global_totals(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total km, activity count, total duration.

    Without ``by`` one row, with zeros on empty input; with ``by`` (such as
    ``athlete_id``) one row per group, a partial aggregate per task first.
    """
    measures = [
        F.coalesce(F.sum(F.col("total_distance_m") / 1000.0), F.lit(0.0)).alias("total_km"),
        F.count(F.lit(1)).alias("activity_count"),
        F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("total_duration_s"),
    ]
    if by:
        return activities.groupBy(*by).agg(*measures)
    return activities.agg(*measures)


def sport_totals(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sport as stored (case-sensitive; NULL sport dropped): count, km and hours."""
    return (
        activities.filter(F.col("sport_type").isNotNull())
        .groupBy(*by, "sport_type")
        .agg(
            F.count(F.lit(1)).alias("activity_count"),
            F.coalesce(F.sum(F.col("total_distance_m") / 1000.0), F.lit(0.0)).alias("total_km"),
            F.coalesce(F.sum(F.col("duration_s") / 3600.0), F.lit(0.0)).alias("total_hours"),
        )
    )


def sport_stats(activities: DataFrame) -> DataFrame:
    """Sport totals ranked by hours, largest first, ties by sport name.

    The ranking window runs over the per-sport aggregate, one row per sport.
    """
    totals = sport_totals(activities)
    rank = F.row_number().over(Window.orderBy(F.desc("total_hours"), F.asc("sport_type")))
    return totals.withColumn("rank", rank.cast("int"))


def sport_duration_share(activities: DataFrame) -> DataFrame:
    """Hours per sport, the grand total on every row and the percentage of it.

    The total is a window over the per-sport aggregate (one row per sport).
    """
    totals = sport_totals(activities).select("sport_type", F.col("total_hours").alias("hours"))
    total = F.sum("hours").over(Window.partitionBy())
    return totals.withColumn("total_hours", total).withColumn(
        "pct", F.when(F.col("total_hours") != 0, F.lit(100.0) * F.col("hours") / F.col("total_hours"))
    )
