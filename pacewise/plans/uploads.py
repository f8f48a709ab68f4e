"""Stored activities kept in step with the upload folder, one scheduled run after another.

Each run is a daily run (``plans.daily``) over the files that it found, recorded with the time it was due; a run handled
before is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.plans import daily
from pacewise.plans.ingest import decoded_gpx, fit_messages_of, reject_reasons
from pacewise.plans.inputs import Inputs
from pacewise.plans.tables import RunTables
from pacewise.session import shared_dir
from pacewise.sources.recordings import UPLOAD_ROOT, list_recordings


def sync_runs(tables: RunTables, scans: DataFrame, root: str = UPLOAD_ROOT) -> None:
    """Handle the runs of ``scans`` that the tables have not seen, oldest first; each sees only its own files.

    A run loads new uploads and removes activities whose base name no listed file has, so moving a file to another folder
    removes nothing. Activities that stay are left as loaded, whatever became of their file.
    """
    due = scans.select("run_at").distinct().join(tables.times().withColumnRenamed("at", "run_at"), "run_at", "left_anti")
    for (micros,) in due.select(F.unix_micros("run_at").alias("us")).orderBy("us").collect():  # one row per run
        at = F.timestamp_micros(F.lit(micros))
        listed = list_recordings(scans.where(F.col("run_at") == at), root)
        daily.daily_run(tables, daily.Arrivals(listed=listed), [listed], at=at)


def loads(tables: RunTables) -> DataFrame:
    """``source_file``, ``loaded_at`` and ``digest`` of the bytes it was loaded from, for every stored activity."""
    stored = daily.recordings(tables).where("start_month is not null")
    return stored.select("source_file", "loaded_at", "digest")


def _synced(spark: SparkSession, scans: DataFrame, store_root: str | None) -> RunTables:
    tables = RunTables(spark, store_root or f"{shared_dir(spark)}/upload-sync-{uuid.uuid4().hex[:12]}", daily.TABLES)
    sync_runs(tables, scans)
    return tables


def _last_listing(scans: DataFrame) -> DataFrame:
    return list_recordings(scans.join(scans.agg(F.max("run_at").alias("run_at")), "run_at", "left_semi"))


def nightly_upload_sync(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Activities stored after the last scheduled run over the upload folder, with the run that loaded each.

    Scheduled runs pass the same ``store_root`` each time; only runs not handled before are then worked through.
    """
    tables = _synced(spark, Inputs(spark, data_dir).table("upload_scans"), store_root)
    return daily.clean_activities(tables).join(loads(tables), "source_file").select(
        "source_file", "loaded_at", "start_time", "duration_s", "total_distance_m", "point_count"
    )


def kpi_changes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The KPI rows that each scheduled run touched, with their values after it, so that reports refresh only those."""
    tables = _synced(spark, Inputs(spark, data_dir).table("upload_scans"), store_root)
    return tables.read("kpis").where("added + removed > 0").join(tables.times(), "run").select(
        F.col("at").alias("run_at"), *daily.KPI_KEY, "added", "removed", "activity_count", "total_distance_m", "total_duration_s"
    )


def changed_since_load(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Stored activities whose listed file has other bytes now, with the reason if these would be rejected."""
    shared_dir(listed.sparkSession)
    # Few files change, but finding them reads the bytes of all, so that is done once.
    now = listed.join(stored, "source_file").where(F.sha2("content", 256) != F.col("digest")).checkpoint()
    changed = now.drop("loaded_at", "digest")
    reasons = reject_reasons(changed, decoded_gpx(changed).checkpoint(), fit_messages_of(changed))
    return now.join(reasons, "source_file", "left").select(
        "source_file", "loaded_at", F.col("modification_time").alias("changed_at"), "reason"
    )


def changed_uploads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stored activities whose upload was edited or damaged after loading, as the last scheduled run found it."""
    scans = Inputs(spark, data_dir).table("upload_scans")
    return changed_since_load(loads(_synced(spark, scans, store_root)), _last_listing(scans))


def reload_changed(tables: RunTables, listed: DataFrame, source_files: list[str] | None = None) -> DataFrame:
    """Load edited uploads again, all or the chosen ones; damaged ones keep their stored activity.

    Activity, points, and KPI rows change in one run. Returns the new activities with when and what was stored before.
    """
    changed = changed_since_load(loads(tables), listed).where("reason is null")
    if source_files is not None:
        changed = changed.where(F.col("source_file").isin(source_files))
    before = daily.clean_activities(tables).join(changed, "source_file").select(
        "source_file", F.col("loaded_at").alias("previous_loaded_at"),
        F.col("total_distance_m").alias("previous_distance_m"), F.col("point_count").alias("previous_point_count"),
    ).checkpoint()
    if not before.isEmpty():
        again = before.select("source_file")
        edited = listed.join(again, "source_file", "left_semi")
        daily.daily_run(tables, daily.Arrivals(listed=edited), again=again, at=F.current_timestamp())
    return daily.clean_activities(tables).join(before, "source_file").select(
        "source_file", "start_time", "duration_s", "total_distance_m", "point_count",
        "previous_loaded_at", "previous_distance_m", "previous_point_count",
    )


def reload_changed_uploads(
    spark: SparkSession, data_dir: str, store_root: str | None = None, source_files: list[str] | None = None
) -> DataFrame:
    """Make stored activities, points and KPIs follow the files as the last scheduled run found them."""
    scans = Inputs(spark, data_dir).table("upload_scans")
    return reload_changed(_synced(spark, scans, store_root), _last_listing(scans), source_files)


def expire_versions(tables: RunTables, keep: int = 1) -> tuple[int, list[str]]:
    """Keep the newest ``keep`` versions of the stored tables; returns how many are left, and folders still to delete.

    Each run that changed the activities left a version. See ``RunTables.rebase`` for what is deleted.
    """
    if keep < 1:
        raise ValueError("the newest version always stays")
    runs = sorted(r.run for r in tables.read("clean").select("run").distinct().collect())  # one number per run
    if len(runs) <= keep:
        return len(runs), []
    as_of = runs[-keep]
    present = {
        "points": daily.stored_points(tables, as_of),
        "recordings": daily.recordings(tables, as_of),
        "clean": daily.clean_activities(tables, as_of=as_of),
        "kpis": daily.kpis(tables, as_of),
        "weather": tables.read("weather", as_of=as_of),
        "reports": tables.read("reports", as_of=as_of),
    }
    return keep, tables.rebase(as_of, present)


def expire_table_versions(spark: SparkSession, data_dir: str, keep: int = 1, store_root: str | None = None) -> DataFrame:
    """Maintenance after the scheduled runs: keep the newest ``keep`` versions of each table, delete older ones.

    Returns the versions left and the current rows of activities and points.
    """
    tables = _synced(spark, Inputs(spark, data_dir).table("upload_scans"), store_root)
    left, _ = expire_versions(tables, keep)
    activities = daily.clean_activities(tables)
    return activities.agg(F.count("*").alias("a"), F.coalesce(F.sum("point_count"), F.lit(0)).alias("p")).select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(left).alias("versions_left"), F.col(c).alias("row_count"))
            for name, c in (("activities", "a"), ("track_points", "p"))
        ]))
    )
