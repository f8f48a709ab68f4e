"""Recording jobs (``(spark, data_dir)`` each): decoding, rejects, ingest runs, pruning.

Jobs that must write tables do so in a fresh store under the shared folder
named by ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.plans.ingest import RawTables, decoded_gpx, fit_messages_of, ingest, reject_reasons
from pacewise.plans.inputs import Inputs
from pacewise.plans.store import SnapshotStore
from pacewise.session import shared_dir
from pacewise.sources import fit as fit_source
from pacewise.sources import fit_files as fit_files_source
from pacewise.sources import recordings as rec


def new_store(spark: SparkSession, purpose: str) -> SnapshotStore:
    """An empty store of its own under the shared folder."""
    return SnapshotStore(spark, f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}")


def listed_files(inputs: Inputs, root: str = rec.UPLOAD_ROOT) -> DataFrame:
    """Listed recording files of the upload listing below ``root``."""
    return rec.list_recordings(inputs.table("recording_files"), root)


def _listed_gpx(inputs: Inputs) -> DataFrame:
    return listed_files(inputs).filter(rec.file_format() == "gpx")


def _decoded_gpx(inputs: Inputs) -> DataFrame:
    """Decoded GPX files, stored before anything filters them: a filter on the result would decode each file again."""
    shared_dir(inputs.spark)
    return rec.decode_gpx(rec.spread(_listed_gpx(inputs))).checkpoint()


def gpx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trkpt of the well-formed listed GPX files, in document order, with sensors."""
    return rec.gpx_point_rows(_decoded_gpx(Inputs(spark, data_dir)).filter("well_formed"))


def gpx_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate and cadence of each GPX point, whatever the extension layout."""
    return gpx_points(spark, data_dir).select("source_file", "point_seq", "heart_rate", "cadence")


def gpx_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity name, sport and track count of each well-formed listed GPX file."""
    return rec.gpx_metadata(_decoded_gpx(Inputs(spark, data_dir)).filter("well_formed"))


def recording_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files that yield no activity, with the first reason that applies."""
    inputs = Inputs(spark, data_dir)
    shared_dir(spark)
    listed = listed_files(inputs)
    return reject_reasons(listed, decoded_gpx(listed).checkpoint(), fit_messages_of(listed))


def fit_file_messages(files: DataFrame, root: str = rec.UPLOAD_ROOT) -> DataFrame:
    """Messages of every listed .fit and .fit.gz file of an upload listing, one row per message.

    The bytes are decoded on the executors, one file per call, after the
    listing is spread over the cluster; undecodable files give no rows.
    """
    listed = rec.list_recordings(files, root)
    return fit_files_source.decode_fit_files(rec.spread(listed.filter(rec.file_format() == "fit")))


def fit_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages of the FIT files in the upload listing of ``data_dir``."""
    return fit_file_messages(Inputs(spark, data_dir).table("recording_files"))


def fit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIT record messages with time and position as track points in degrees."""
    return fit_source.record_points(Inputs(spark, data_dir).table("fit_messages"))


def fit_positions_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIT record positions converted from semicircles to degrees."""
    return fit_source.positions_degrees(Inputs(spark, data_dir).table("fit_messages"))


def fit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sport and name of each FIT file from its header messages."""
    return fit_source.file_metadata(Inputs(spark, data_dir).table("fit_messages"))


SUMMARY_COLUMNS = [
    "source_file", "name", "sport_type", "start_time", "duration_s",
    "total_distance_m", "start_lat", "start_lon", "point_count",
]


def ingest_gpx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed GPX files; returns the stored activities table."""
    inputs = Inputs(spark, data_dir)
    raw = ingest(new_store(spark, "ingest-gpx"), _listed_gpx(inputs))
    return raw.activities.select(*SUMMARY_COLUMNS)


def ingest_fit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest decoded FIT messages; returns the stored activities table."""
    raw = ingest(new_store(spark, "ingest-fit"), None, Inputs(spark, data_dir).table("fit_messages"))
    return raw.activities.select(*SUMMARY_COLUMNS)


def ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ingest of GPX files and decoded FIT files into one pair of raw tables."""
    inputs = Inputs(spark, data_dir)
    raw = ingest(new_store(spark, "ingest"), listed_files(inputs), inputs.table("fit_messages"))
    return raw.activities.select(
        "activity_id", "source_file", "format", "name", "sport_type", "start_time",
        "duration_s", "total_distance_m", "point_count",
    )


def ingest_upload_folder(
    spark: SparkSession, upload_dir: str, store_root: str, messages: DataFrame | None = None
) -> RawTables:
    """Ingest the recordings below ``upload_dir`` (``ATHLETE/NAME`` files) into the store at ``store_root``.

    The raw tables of the store are rebuilt from the folder (and from FIT
    ``messages`` decoded elsewhere, if given) and switched in one commit.
    """
    files = rec.read_upload_folder(spark, upload_dir)
    listed = rec.list_recordings(files, rec.folder_uri(upload_dir))
    return ingest(SnapshotStore(spark, store_root), listed, messages)


def stored_source_files(headers: DataFrame) -> DataFrame:
    """Distinct relative paths already stored."""
    return headers.select("source_file").distinct()


def unseen(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed files whose relative path is not stored (exact match), before any decoding."""
    return listed.join(stored, "source_file", "left_anti")


def new_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed recording files not yet stored, so only they are decoded."""
    inputs = Inputs(spark, data_dir)
    fresh = unseen(listed_files(inputs).select("path", "source_file"), stored_source_files(inputs.headers()))
    return fresh.select("path", "source_file")


def orphan_clean_rows(clean_keys: DataFrame, raw_keys: DataFrame) -> DataFrame:
    """Clean ``source_file`` values that have no raw activity."""
    return clean_keys.select("source_file").distinct().join(raw_keys, "source_file", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the input tables). Tests compare the jobs above
# with these plain statements. The upload root is the one the listing uses.

UPLOAD_ROOT = "file:/data/recordings/"

# Semicircles to degrees: x * 180 / 2^31.
_DEGREES = "CAST({c} AS DOUBLE) * (CAST(180 AS DOUBLE) / CAST(2147483648 AS DOUBLE))"

FIT_POSITIONS_DEGREES_SQL = f"""
SELECT source_file, msg_seq, {_DEGREES.format(c="position_lat")} AS lat_deg,
       {_DEGREES.format(c="position_long")} AS lon_deg
FROM fit_messages WHERE msg_type = 'record'"""

FIT_POINTS_SQL = f"""
SELECT source_file,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY msg_seq) - 1 AS INTEGER) AS point_seq,
       msg_seq, {_DEGREES.format(c="position_lat")} AS lat, {_DEGREES.format(c="position_long")} AS lon,
       altitude AS elevation, timezone('UTC', timestamp) AS time, heart_rate, cadence
FROM fit_messages
WHERE msg_type = 'record' AND timestamp IS NOT NULL AND position_lat IS NOT NULL AND position_long IS NOT NULL"""

_FIT_FIRST = """SELECT source_file, arg_min({col}, msg_seq) AS v FROM fit_messages
  WHERE msg_type = '{kind}' AND {col} IS NOT NULL {extra} GROUP BY source_file"""

FIT_METADATA_CTE = f"""
files AS (SELECT DISTINCT source_file FROM fit_messages),
sp AS ({_FIT_FIRST.format(col="sport", kind="sport", extra="AND sport <> ''")}),
ss AS ({_FIT_FIRST.format(col="sport", kind="session", extra="AND sport <> ''")}),
fc AS ({_FIT_FIRST.format(col="time_created", kind="file_id", extra="")}),
st AS ({_FIT_FIRST.format(col="start_time", kind="session", extra="")}),
meta AS (
  SELECT f.source_file, coalesce(sp.v, ss.v, 'Unknown') AS sport_type,
         coalesce(strftime(timezone('UTC', fc.v), '%Y-%m-%d %H:%M:%S'),
                  strftime(timezone('UTC', st.v), '%Y-%m-%d %H:%M:%S'),
                  regexp_replace(regexp_extract(f.source_file, '([^/]*)$', 1), '^(.+)\\.[^.]*$', '\\1')) AS name
  FROM files f LEFT JOIN sp USING (source_file) LEFT JOIN ss USING (source_file)
       LEFT JOIN fc USING (source_file) LEFT JOIN st USING (source_file)
)"""

FIT_METADATA_SQL = f"""WITH {FIT_METADATA_CTE}
SELECT source_file, sport_type, name FROM meta"""

INGEST_FIT_FILES_SQL = f"""WITH {FIT_METADATA_CTE},
p AS ({FIT_POINTS_SQL}),
pl AS (
  SELECT *, lag(lat) OVER (PARTITION BY source_file ORDER BY point_seq) AS plat,
            lag(lon) OVER (PARTITION BY source_file ORDER BY point_seq) AS plon
  FROM p
),
pa AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS a
  FROM pl
),
steps AS (
  SELECT *, CASE WHEN plat IS NULL THEN 0.0
                 ELSE 2 * 6371000.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) END AS step_m
  FROM pa
)
SELECT s.source_file, m.name, m.sport_type, arg_min(time, point_seq) AS start_time,
       (epoch_us(arg_max(time, point_seq)) - epoch_us(arg_min(time, point_seq))) / 1e6 AS duration_s,
       sum(step_m) AS total_distance_m, arg_min(lat, point_seq) AS start_lat, arg_min(lon, point_seq) AS start_lon,
       CAST(count(*) AS BIGINT) AS point_count
FROM steps s JOIN meta m USING (source_file)
GROUP BY s.source_file, m.name, m.sport_type"""

LISTED_FILES_CTE = f"""
rel AS (SELECT path, substr(path, {len(UPLOAD_ROOT) + 1}) AS source_file FROM recording_files
        WHERE starts_with(path, '{UPLOAD_ROOT}')),
listed AS (
  SELECT path, source_file FROM rel
  WHERE regexp_matches(source_file, '^[^/]+/[^/]+$')
    AND (ends_with(source_file, '.gpx') OR ends_with(source_file, '.fit') OR ends_with(source_file, '.gz'))
)"""

NEW_RECORDINGS_SQL = f"""WITH {LISTED_FILES_CTE}
SELECT path, source_file FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM activity_headers h WHERE h.source_file = l.source_file)"""

