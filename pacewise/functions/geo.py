"""Great-circle distance and FIT position units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions._cols import ColumnOrName, col

# Mean Earth radius in metres used for every track distance.
EARTH_RADIUS_M = 6_371_000.0

# FIT positions are signed 32-bit "semicircles": 2^31 semicircles = 180 degrees.
SEMICIRCLES_PER_180_DEGREES = 2.0**31


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2), capped at 1 so
    that rounding near antipodes cannot produce sqrt of a negative number;
    d = 2R atan2(sqrt(a), sqrt(1 - a)). NULL in, NULL out.
    """
    phi1, phi2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = F.radians(col(lat2) - col(lat1))
    dlam = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)  # least() would turn NULL into 1
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def semicircles_to_degrees(value: ColumnOrName) -> Column:
    """FIT semicircles (a long) to degrees; NULL stays NULL."""
    return col(value).cast("double") * F.lit(180.0 / SEMICIRCLES_PER_180_DEGREES)
