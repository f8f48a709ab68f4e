"""Uploaded recording files: listing, GPX decoding and reject reasons.

A listing is a binary-file DataFrame (``path``, ``modification_time``,
``length``, ``content``), as ``spark.read.format("binaryFile")`` returns it.
Each file is one row, decoded in one task by Spark's native XML reader
(``from_xml``); all per-file checks are array expressions on that row, so
decoding needs no shuffle. Only accepted points are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.functions.paths import athlete_of, file_stem

# Where uploads lie unless a caller names another root: ROOT/ATHLETE/NAME.
UPLOAD_ROOT = "file:/data/recordings"

# Suffixes (case-sensitive) of files the ingest looks at.
GPX_SUFFIX = ".gpx"
FIT_SUFFIXES = (".fit", ".fit.gz")
GZIP_SUFFIX = ".gz"

# Reject reasons, in the order in which they are checked.
REJECT_REASONS = (
    "unsupported",
    "no_decoder",
    "unparsable",
    "no_points",
    "first_point_without_time",
    "no_valid_points",
)

# Sensor tags are read as text and kept when they hold an integer.
_SENSORS = "hr string, heartrate string, cad string, cadence string"

# GPX 1.1 subset read from each document. Namespaces are ignored, so the
# TrackPointExtension tags match under any prefix.
GPX_SCHEMA = f"""metadata struct<name: string>,
trk array<struct<type: string, trkseg: array<struct<trkpt: array<struct<
  _lat: string, _lon: string, ele: string, time: string,
  extensions: struct<{_SENSORS}, TrackPointExtension: struct<{_SENSORS}>>>>>>>>,
_corrupt_record string"""

GPX_OPTIONS = {
    "ignoreNamespace": "true",
    # Names and sport types are kept verbatim, surrounding spaces included.
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def folder_uri(folder: str) -> str:
    """The path prefix Spark's file sources report for files below ``folder``."""
    folder = folder.rstrip("/")
    if folder.startswith(("file:", "/")):  # reported with one slash, however many are given
        return "file:/" + folder.removeprefix("file:").lstrip("/")
    return folder if "://" in folder else "file:" + folder


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below an upload folder as a listing (path, modification_time, length, content).

    Spark's binary-file source lists the folder in parallel; the bytes are
    read only when ``content`` is used, so listing-only steps (new-file
    detection) never load them. Names starting with ``_`` or ``.`` are
    skipped by the source.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.withColumnRenamed("modificationTime", "modification_time")


def relative_path(root: str) -> Column:
    """``ATHLETE/NAME`` of a path under ``root``; NULL outside it."""
    prefix = root.rstrip("/") + "/"
    p = F.col("path")
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))


def list_recordings(files: DataFrame, root: str = UPLOAD_ROOT) -> DataFrame:
    """Files directly in an athlete folder whose name ends in .gpx, .fit or .gz.

    Adds ``source_file`` (``ATHLETE/NAME``). Sub-folders such as ``archive/``
    and other names (``.GPX``, ``.txt``) are not listed.
    """
    rel = relative_path(root)
    listed = files.withColumn("source_file", rel).filter(
        F.col("source_file").rlike(r"^[^/]+/[^/]+$")
        & (F.col("source_file").endswith(GPX_SUFFIX) | F.col("source_file").endswith(".fit") | F.col("source_file").endswith(GZIP_SUFFIX))
    )
    return listed


def spread(files: DataFrame) -> DataFrame:
    """Files spread over at least as many partitions as the cluster runs tasks at once.

    Decoding costs far more than moving the bytes, so a listing that arrives
    in fewer partitions (a few large input splits) is hash-partitioned by
    ``source_file``, which is unique per file. A listing that is already
    split finer is left as it is, without a shuffle.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= parallelism:
        return files
    return files.repartition(parallelism, "source_file")


def file_format(source_file: str | Column = "source_file") -> Column:
    """'gpx', 'fit' or 'unsupported' (a .gz that is not .fit.gz) by suffix."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return (
        F.when(c.endswith(GPX_SUFFIX), F.lit("gpx"))
        .when(c.endswith(".fit") | c.endswith(".fit.gz"), F.lit("fit"))
        .otherwise(F.lit("unsupported"))
    )


def _int_text(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def _sensor(ext: Column, *tags: str) -> Column:
    inner = [_int_text(ext["TrackPointExtension"][t]) for t in tags]
    direct = [_int_text(ext[t]) for t in tags]
    return F.coalesce(*inner, *direct)


def _ends_with_root(text: Column) -> Column:
    """Whether only white space, comments and instructions follow the root element.

    The XML reader stops at the root's closing tag and would accept anything after it.
    """
    visible = F.regexp_replace(text, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    close = r"</(?:[\w.-]+:)?gpx\s*>"
    return ~visible.rlike(close) | visible.rlike(rf"(?s)\A(?>.*?{close})(?:\s++|<\?.*?\?>)*+\z")


def decode_gpx(files: DataFrame) -> DataFrame:
    """Decode listed GPX files into one row per file.

    Returns ``source_file``, ``well_formed``, ``doc_name``, ``first_type``,
    ``track_count`` and ``points``: every trkpt of every track and segment in
    document order, as (lat, lon, elevation, time, heart_rate, cadence) with
    times converted to UTC. Content that is empty, not valid UTF-8 or not
    well-formed XML gives ``well_formed`` false.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    doc = F.from_xml(text, GPX_SCHEMA, GPX_OPTIONS)
    whole = F.coalesce(_ends_with_root(text), F.lit(False))
    parsed = files.select("source_file", whole.alias("_whole"), doc.alias("g"))
    tracks = F.coalesce(F.col("g.trk"), F.array())
    raw_points = F.flatten(
        F.transform(
            tracks,
            lambda t: F.flatten(
                F.transform(F.coalesce(t["trkseg"], F.array()), lambda s: F.coalesce(s["trkpt"], F.array()))
            ),
        )
    )
    points = F.transform(
        raw_points,
        lambda p: F.struct(
            p["_lat"].try_cast("double").alias("lat"),
            p["_lon"].try_cast("double").alias("lon"),
            p["ele"].try_cast("double").alias("elevation"),
            p["time"].try_cast("timestamp").alias("time"),
            _sensor(p["extensions"], "hr", "heartrate").alias("heart_rate"),
            _sensor(p["extensions"], "cad", "cadence").alias("cadence"),
        ),
    )
    well_formed = F.col("_whole") & F.col("g").isNotNull() & F.col("g._corrupt_record").isNull()
    return parsed.select(
        "source_file",
        well_formed.alias("well_formed"),
        F.col("g.metadata.name").alias("doc_name"),
        F.col("g.trk")[0]["type"].alias("first_type"),
        F.when(F.col("g.trk").isNull(), F.lit(0)).otherwise(F.size("g.trk")).cast("int").alias("track_count"),
        points.alias("points"),
    )


def gpx_status(decoded: DataFrame) -> Column:
    """Reject reason of a decoded GPX file, NULL when it yields an activity."""
    pts = F.col("points")
    valid = F.exists(pts, lambda p: p["lat"].isNotNull() & p["lon"].isNotNull() & p["time"].isNotNull())
    return (
        F.when(~F.col("well_formed"), F.lit("unparsable"))
        .when(F.size(pts) == 0, F.lit("no_points"))
        .when(pts[0]["time"].isNull(), F.lit("first_point_without_time"))
        .when(~valid, F.lit("no_valid_points"))
    )


def gpx_point_rows(decoded: DataFrame) -> DataFrame:
    """One row per point of each decoded file, ``point_seq`` in document order."""
    rows = decoded.select("source_file", F.posexplode("points").alias("point_seq", "p"))
    return rows.select(
        "source_file",
        F.col("point_seq").cast("int").alias("point_seq"),
        "p.lat",
        "p.lon",
        "p.elevation",
        "p.time",
        "p.heart_rate",
        "p.cadence",
    )


def as_track_samples(points: DataFrame) -> DataFrame:
    """GPX point rows in the shape of track samples (athlete from the folder name)."""
    return points.select(
        "source_file",
        athlete_of().alias("athlete_id"),
        "point_seq",
        "lat",
        "lon",
        "elevation",
        F.col("time").alias("recorded_at"),
        "heart_rate",
        "cadence",
    )


def gpx_name() -> Column:
    """Document name, else the file stem."""
    return F.coalesce(F.nullif(F.col("doc_name"), F.lit("")), file_stem())


def gpx_sport() -> Column:
    """Type of the first track, else 'Unknown'."""
    return F.coalesce(F.nullif(F.col("first_type"), F.lit("")), F.lit("Unknown"))


def gpx_metadata(decoded: DataFrame) -> DataFrame:
    """Name (document name, else file stem), sport (first track type, else 'Unknown'), track count."""
    return decoded.select(
        "source_file", gpx_name().alias("name"), gpx_sport().alias("sport_type"), "track_count"
    )
