"""Training load (zone-weighted minutes) and heart-rate time histograms."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.calendar import iso_week, iso_year, week_label
from pacewise.functions.metrics import BPM_BAND_LIMITS, bpm_band, trimp_weight

# Weekly load bands relative to the peak week: below 0.4 x peak is low,
# below 0.7 x peak is medium, else high.
LOW_LOAD_RATIO = 0.4
MEDIUM_LOAD_RATIO = 0.7

# Heart-rate histogram: 25 bins of 5 bpm from 80; the last bin also holds 205.
HR_BIN_LOW = 80
HR_BIN_WIDTH = 5
HR_BINS = 25
HR_BIN_HIGH = HR_BIN_LOW + HR_BIN_WIDTH * HR_BINS  # 205, inclusive


def trimp_scores(clean: DataFrame) -> DataFrame:
    """Adds ``score``: minutes times the weight of the heart-rate zone (1 when NULL)."""
    return clean.withColumn("score", F.col("duration_s") / 60.0 * trimp_weight("hr_zone"))


def weekly_trimp(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Training load per ISO week over all sports (activities with start and duration)."""
    scored = trimp_scores(
        clean.filter(F.col("start_time").isNotNull() & F.col("duration_s").isNotNull())
    )
    labelled = scored.withColumn(
        "week_label", week_label(iso_year("start_time"), iso_week("start_time"))
    )
    return labelled.groupBy(*by, "week_label").agg(
        F.sum("score").alias("trimp"), F.count(F.lit(1)).alias("activities")
    )


# Time constants of the running load averages, in days.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7

FORM = "athlete_id long, day_no int, load double, fitness double, fatigue double"


def _decayed_loads(days: pd.DataFrame) -> pd.DataFrame:
    """Running averages of one athlete's daily loads."""
    days = days.sort_values("day_no")
    gaps = days["day_no"].diff().fillna(0)
    for name, span in (("fitness", FITNESS_DAYS), ("fatigue", FATIGUE_DAYS)):
        level, levels = 0.0, []
        for gap, load in zip(gaps, days["load"]):
            level = level * (1 - 1 / span) ** gap + load / span
            levels.append(level)
        days[name] = levels
    return days


def athlete_form(clean: DataFrame) -> DataFrame:
    """Fitness, fatigue and form (their difference) of each athlete on every day with an activity.

    Both are averages of the daily training load that fade by 1/42 and 1/7 a day, days without training included. Each
    value builds on the one before it, which no window function expresses without overflow over long histories, so an
    athlete's days are run through in order. They are one row per calendar day, however many activities there are.
    """
    scored = trimp_scores(clean.filter(F.col("start_time").isNotNull() & F.col("duration_s").isNotNull()))
    daily = scored.groupBy("athlete_id", F.unix_date(F.to_date("start_time")).alias("day_no")).agg(F.sum("score").alias("load"))
    levels = daily.groupBy("athlete_id").applyInPandas(_decayed_loads, FORM)
    return levels.select(
        "athlete_id",
        F.date_from_unix_date("day_no").alias("day"),
        "load",
        "fitness",
        "fatigue",
        (F.col("fitness") - F.col("fatigue")).alias("form"),
    )


def load_bands(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bands each week's load against the peak week (of each ``by`` group).

    A peak of 0 counts as 1. The window holds one row per week of a group,
    which the calendar bounds.
    """
    peak = F.max("trimp").over(Window.partitionBy(*by))
    peak = F.when(peak == 0, F.lit(1.0)).otherwise(peak)
    band = (
        F.when(F.col("trimp") < LOW_LOAD_RATIO * peak, F.lit("low"))
        .when(F.col("trimp") < MEDIUM_LOAD_RATIO * peak, F.lit("medium"))
        .otherwise(F.lit("high"))
    )
    return weekly.withColumn("band", band)


def hr_histogram(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Samples and minutes per 5 bpm bin over 80-205 bpm, with the band of each bin.

    ``samples`` carries a ``heart_rate`` column (NULLs allowed). One aggregate
    pass counts all 25 bins as conditional counts, so there is no join and a
    hot group is combined map-side. All 25 rows appear for a group that has
    any heart rate at all, empty bins with 0; a group without any has none.
    """
    hr = F.col("heart_rate")
    in_range = (hr >= HR_BIN_LOW) & (hr <= HR_BIN_HIGH)
    bin_of = F.least(F.floor((hr - HR_BIN_LOW) / HR_BIN_WIDTH), F.lit(HR_BINS - 1))
    binned = samples.select(*by, hr, F.when(in_range, bin_of).alias("_bin"))
    counts = [F.count_if(F.col("_bin") == k).alias(f"_b{k}") for k in range(HR_BINS)]
    agg = binned.groupBy(*by).agg(F.count(hr).alias("_any"), *counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(HR_BIN_LOW + HR_BIN_WIDTH * k).alias("bin_lo"),
                F.lit(HR_BIN_LOW + HR_BIN_WIDTH * (k + 1)).alias("bin_hi"),
                F.col(f"_b{k}").alias("samples"),
            )
            for k in range(HR_BINS)
        ]
    )
    exploded = agg.filter(F.col("_any") > 0).select(*by, F.inline(rows))
    midpoint = F.col("bin_lo") + F.lit(HR_BIN_WIDTH / 2.0)
    return exploded.select(
        *by,
        "bin_lo",
        "bin_hi",
        "samples",
        (F.col("samples") / 60.0).alias("minutes"),
        bpm_band(midpoint).alias("band"),
    )


__all__ = [
    "BPM_BAND_LIMITS",
    "athlete_form",
    "hr_histogram",
    "load_bands",
    "trimp_scores",
    "weekly_trimp",
]
