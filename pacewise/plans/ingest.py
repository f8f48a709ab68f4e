"""Ingest recordings into the raw layer: activities, track points and rejects.

Flow for GPX files: list -> decode each file once (one task per file, native
XML reader) -> stage the decoded per-file rows -> explode accepted points,
keep valid ones, add file-order cumulative distance -> write the track points
table -> summarise points per recording -> write activities. FIT files arrive as
decoded messages and follow the same path from points on. Each stage reads
the previous one back from storage, so no input is decoded twice and a lost
executor only repeats the current stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.operators.activities import summarize
from pacewise.operators.points import valid_points, with_cumulative_distance
from pacewise.plans.store import SnapshotStore
from pacewise.schemas import ACTIVITIES, REJECTS, TRACK_POINTS
from pacewise.sources import fit as fit_source
from pacewise.sources import fit_files as fit_files_source
from pacewise.sources import recordings as rec

ACTIVITY_COLUMNS = [c.split(" ")[0] for c in ACTIVITIES.split(", ")]
POINT_COLUMNS = [c.split(" ")[0] for c in TRACK_POINTS.split(", ")]


def activity_id(source_file: str = "source_file") -> F.Column:
    """Stable 64-bit id of a recording, derived from its relative path alone."""
    return F.xxhash64(F.col(source_file))


@dataclass
class RawTables:
    """The three raw-layer outputs of an ingest."""

    activities: DataFrame
    points: DataFrame
    rejects: DataFrame


def decoded_gpx(listed: DataFrame) -> DataFrame:
    """Per-file decode of the listed GPX files with reject status and metadata."""
    return described_gpx(rec.spread(listed.filter(rec.file_format() == "gpx")))


def described_gpx(files: DataFrame) -> DataFrame:
    """As ``decoded_gpx``, for GPX files alone, in the partitions that they come in."""
    decoded = rec.decode_gpx(files)
    return decoded.select(
        "source_file",
        rec.gpx_status(decoded).alias("reason"),
        rec.gpx_name().alias("name"),
        rec.gpx_sport().alias("sport_type"),
        "points",
    )


def fit_messages_of(listed: DataFrame, messages: DataFrame | None = None) -> DataFrame | None:
    """Messages of the listed .fit and .fit.gz files, decoded on the executors.

    ``messages`` are FIT messages decoded elsewhere; a file present there is
    not decoded again. Returns None when nothing is left to decode, so the
    common all-GPX upload starts no Python worker.
    """
    fit_files = listed.filter(rec.file_format() == "fit")
    if messages is not None:
        fit_files = fit_files.join(messages.select("source_file").distinct(), "source_file", "left_anti")
    if fit_files.select("source_file").isEmpty():
        return None
    return fit_files_source.decode_fit_files(rec.spread(fit_files))


def with_decoded(messages: DataFrame | None, decoded: DataFrame) -> DataFrame:
    """``messages`` plus newly decoded ones."""
    return decoded if messages is None else messages.unionByName(decoded)


def fit_file_status(messages: DataFrame) -> DataFrame:
    """Reject reason of each FIT file with messages: 'no_valid_points' without a complete record, else NULL."""
    record = F.col("msg_type") == "record"
    valid = record & F.col("timestamp").isNotNull() & F.col("position_lat").isNotNull() & F.col("position_long").isNotNull()
    flags = messages.groupBy("source_file").agg(F.bool_or(F.coalesce(valid, F.lit(False))).alias("_valid"))
    return flags.select("source_file", F.when(~F.col("_valid"), F.lit("no_valid_points")).alias("reason"))


def reject_reasons(listed: DataFrame, decoded: DataFrame, fit_decoded: DataFrame | None = None) -> DataFrame:
    """One row per listed file that yields no activity, with its first failing reason.

    ``fit_decoded`` holds the messages of the FIT files that were decoded;
    listed FIT files without any are rejected with 'no_decoder', and decoded
    ones without a usable record with 'no_valid_points'.
    """
    fmt = rec.file_format()
    unsupported = listed.filter(fmt == "unsupported").select("source_file", F.lit("unsupported").alias("reason"))
    fit_files = listed.filter(fmt == "fit").select("source_file")
    if fit_decoded is not None:
        status = fit_file_status(fit_decoded).withColumn("_decoded", F.lit(True))
        fit = fit_files.join(status, "source_file", "left").select(
            "source_file",
            F.when(F.col("_decoded").isNull(), F.lit("no_decoder")).otherwise(F.col("reason")).alias("reason"),
        ).filter(F.col("reason").isNotNull())
    else:
        fit = fit_files.select("source_file", F.lit("no_decoder").alias("reason"))
    gpx = decoded.filter(F.col("reason").isNotNull()).select("source_file", "reason")
    return unsupported.unionByName(fit).unionByName(gpx)


def _points_table(samples: DataFrame, rows: int | None = None) -> DataFrame:
    cum = with_cumulative_distance(valid_points(samples, rows=rows))
    return cum.withColumn("activity_id", activity_id()).select(*POINT_COLUMNS)


def _activities_table(points: DataFrame, meta: DataFrame, fmt: str) -> DataFrame:
    acts = summarize(points, measured=True).join(meta.select("source_file", "name", "sport_type"), "source_file")
    return acts.withColumns(
        {
            "activity_id": activity_id(),
            "format": F.lit(fmt),
            "start_month": F.date_format("start_time", "yyyy-MM"),
        }
    ).select(*ACTIVITY_COLUMNS)


def gpx_samples(decoded: DataFrame) -> DataFrame:
    """Points of accepted GPX files in the shape of track samples."""
    accepted = decoded.filter(F.col("reason").isNull())
    return rec.as_track_samples(rec.gpx_point_rows(accepted))


def fit_samples(messages: DataFrame) -> DataFrame:
    """Complete FIT records in the shape of track samples."""
    return fit_source.as_track_samples(fit_source.record_points(messages))


def append_gpx(store: SnapshotStore, files: DataFrame) -> None:
    """Add GPX files that the store doesn't have yet to its tables; the caller commits.

    The number of jobs doesn't depend on what is stored. A small batch of
    activities is one file or a few; ``pipeline.compact_tables`` puts them into
    their months.
    """
    decoded = store.temporary("_decoded_gpx", described_gpx(files))
    n_files, n_points = decoded.agg(F.count("*"), F.sum(F.size("points"))).first()
    if not n_files:
        return
    points = store.append("track_points", _points_table(gpx_samples(decoded), n_points or 0))
    store.append("activities", _activities_table(points, decoded, "gpx"))
    store.append("rejects", decoded.filter(F.col("reason").isNotNull()).select("source_file", "reason"))


def ingest(store: SnapshotStore, listed: DataFrame | None, messages: DataFrame | None = None) -> RawTables:
    """Rebuild the raw tables of ``store`` from listed files and decoded FIT messages, and commit.

    ``listed`` comes from ``sources.recordings.list_recordings`` (GPX files
    and reject reasons); ``messages`` are decoded FIT messages. A recording
    present on both sides is taken from its GPX file.
    """
    spark = store.spark
    parts_acts = []
    rejects = spark.createDataFrame([], REJECTS)
    gpx_files = None
    # Points are written once, straight into the track_points table: the
    # first part replaces it, later parts add folders.
    put_points = store.stage
    if listed is not None:
        fit_decoded = fit_messages_of(listed, messages)
        if fit_decoded is not None:
            messages = with_decoded(messages, store.temporary("_fit_messages", fit_decoded))
        decoded = store.temporary("_decoded_gpx", decoded_gpx(listed))
        gpx_files = decoded.filter(F.col("reason").isNull()).select("source_file")
        rejects = reject_reasons(listed, decoded, fit_decoded=messages)
        gpx_pts = put_points("track_points", _points_table(gpx_samples(decoded)))
        put_points = store.append
        parts_acts.append(_activities_table(gpx_pts, decoded, "gpx"))
    if messages is not None:
        fit_msgs = messages
        if gpx_files is not None:
            fit_msgs = fit_msgs.join(gpx_files, "source_file", "left_anti")
        fit_pts = put_points("track_points", _points_table(fit_samples(fit_msgs)))
        put_points = store.append
        parts_acts.append(_activities_table(fit_pts, fit_source.file_metadata(fit_msgs), "fit"))
    if listed is None and messages is None:
        put_points("track_points", spark.createDataFrame([], TRACK_POINTS))
    new_acts = _union(spark, parts_acts, ACTIVITIES)
    store.stage("activities", new_acts, partition_by=["start_month"])
    store.stage("rejects", rejects)
    store.commit()
    return RawTables(
        activities=store.read("activities", ACTIVITIES),
        points=store.read("track_points", TRACK_POINTS),
        rejects=store.read("rejects", REJECTS),
    )


def _union(spark, frames: list[DataFrame], schema: str) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for f in frames:
        out = out.unionByName(f.select(*[c.split(" ")[0] for c in schema.split(", ")]))
    return out
