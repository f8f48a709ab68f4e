"""Activity metrics: pace, speed, heart-rate zones and training-load weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions._cols import ColumnOrName, col

# Fixed maximum heart rate against which the mean heart rate is zoned.
DEFAULT_MAX_HR = 190.0

# Upper bounds (exclusive) of zones 1-4 as a fraction of the maximum heart rate;
# anything at or above the last bound is zone 5.
HR_ZONE_RATIOS = (0.6, 0.7, 0.8, 0.9)

# Upper bounds (exclusive) in bpm of colour bands 1-4 for single samples;
# anything at or above the last bound is band 5.
BPM_BAND_LIMITS = (115, 135, 155, 170)

# Training-load weight of an activity's minutes by heart-rate zone 1-5.
TRIMP_ZONE_WEIGHTS = {1: 1.0, 2: 1.5, 3: 2.0, 4: 3.0, 5: 4.5}


def pace_min_per_km(distance_m: ColumnOrName, duration_s: ColumnOrName) -> Column:
    """Minutes per kilometre; NULL unless distance and duration are both > 0."""
    m, s = col(distance_m), col(duration_s)
    return F.when((m > 0) & (s > 0), (s / 60.0) / (m / 1000.0))


def speed_kmh(distance_m: ColumnOrName, duration_s: ColumnOrName) -> Column:
    """Kilometres per hour; NULL unless distance and duration are both > 0."""
    m, s = col(distance_m), col(duration_s)
    return F.when((m > 0) & (s > 0), (m / 1000.0) / (s / 3600.0))


def _banded(value: Column, limits) -> Column:
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for band, limit in enumerate(limits, start=1):
        expr = expr.when(value < limit, F.lit(band))
    return expr.otherwise(F.lit(len(limits) + 1))


def hr_zone(avg_hr: ColumnOrName, max_hr: float = DEFAULT_MAX_HR) -> Column:
    """Zone 1-5 of a mean heart rate relative to a fixed maximum; NULL stays NULL."""
    return _banded(col(avg_hr) / F.lit(float(max_hr)), HR_ZONE_RATIOS)


def bpm_band(heart_rate: ColumnOrName) -> Column:
    """Colour band 1-5 of a heart-rate sample on the fixed bpm scale."""
    return _banded(col(heart_rate), BPM_BAND_LIMITS)


def trimp_weight(zone: ColumnOrName) -> Column:
    """Training-load weight of a zone; 1 for a NULL or unknown zone."""
    z = col(zone)
    expr = None
    for k, w in TRIMP_ZONE_WEIGHTS.items():
        expr = (F.when if expr is None else expr.when)(z == k, F.lit(w))
    return expr.otherwise(F.lit(1.0))
