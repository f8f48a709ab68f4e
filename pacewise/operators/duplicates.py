"""Recordings uploaded more than once: same valid points under another name.

Re-uploads are common (a file sent again as ``x (1).gpx``, or by a club
account and its member), and each copy would otherwise count as an activity
of its own. Two recordings are copies when their valid points are the same
rows: same ``point_seq``, position, time, elevation and sensors.

Each recording gets a content fingerprint: its point count and two sums of
per-point hashes (64-bit and 32-bit hashes of every point column plus a
mask of which nullable columns are empty). Sums do not depend on row order,
so the fingerprint is a plain aggregate with a map-side partial step and
needs no sort of the points. Recordings are then grouped by fingerprint,
one row per recording; the earliest upload of each group is its original
(ties, and recordings without an upload time, by ``source_file``). A very large group (one content uploaded thousands of
times) only makes one join key hot; adaptive execution splits such a skewed
join partition. Two different recordings sharing a fingerprint would need
a simultaneous collision of both hash sums and of the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewise.operators.points import KEY

# Point columns that identify a point's content.
CONTENT = ("point_seq", "lat", "lon", "elevation", "recorded_at", "heart_rate", "cadence")
# Columns that may be NULL in a valid point; a mask of them keeps (NULL, 5) apart from (5, NULL).
NULLABLE = ("elevation", "heart_rate", "cadence")
FINGERPRINT = ["point_count", "_h64", "_h32"]


def _null_mask() -> Column:
    mask = F.lit(0)
    for bit, c in enumerate(NULLABLE):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << bit)).otherwise(F.lit(0))
    return mask


def fingerprints(points: DataFrame) -> DataFrame:
    """One row per recording: ``source_file``, ``athlete_id``, ``point_count`` and the content hashes.

    ``points`` are valid points with repeated rows once (``distinct_valid_points``).
    """
    cols = [*CONTENT, _null_mask()]
    return points.groupBy(KEY).agg(
        F.min("athlete_id").alias("athlete_id"),
        F.count(F.lit(1)).alias("point_count"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("_h64"),
        F.sum(F.hash(*cols).cast("long")).alias("_h32"),
    )


def duplicate_recordings(points: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Recordings whose valid points equal those of at least one other recording.

    ``uploads`` gives ``uploaded_at`` per ``source_file`` (repeated rows
    allowed; the earliest counts). Returns ``source_file``, ``athlete_id``,
    ``point_count``, ``uploaded_at``, ``canonical_file`` (the original of the
    group), ``copies`` (recordings with that content) and ``is_copy`` (not
    the original).
    """
    prints = fingerprints(points)
    if uploads is None:
        prints = prints.withColumn("uploaded_at", F.lit(None).cast("timestamp"))
    else:
        first_upload = uploads.groupBy(KEY).agg(F.min("uploaded_at").alias("uploaded_at"))
        prints = prints.join(first_upload, KEY, "left")
    order = F.struct(F.col("uploaded_at").isNull(), F.col("uploaded_at"), F.col(KEY))
    groups = (
        prints.groupBy(*FINGERPRINT)
        .agg(F.min_by(KEY, order).alias("canonical_file"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return prints.join(groups, FINGERPRINT).select(
        KEY,
        "athlete_id",
        "point_count",
        "uploaded_at",
        "canonical_file",
        "copies",
        (F.col(KEY) != F.col("canonical_file")).alias("is_copy"),
    )
