"""Rejected uploads over successive scheduled runs: when a file started to fail, and when it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacewise.plans.ingest import decoded_gpx, fit_messages_of, reject_reasons
from pacewise.plans.inputs import Inputs
from pacewise.plans.recordings import new_store
from pacewise.plans.store import SnapshotStore
from pacewise.session import shared_dir
from pacewise.sources.recordings import UPLOAD_ROOT, list_recordings

RUN_REJECTS = "run_at timestamp, source_file string, reason string"
CHECKED_RUNS = "run_at timestamp"


def rejects_of_runs(scans: DataFrame, root: str = UPLOAD_ROOT) -> DataFrame:
    """``run_at``, ``source_file`` and ``reason`` of every listed file that its run would reject, stored or not.

    All runs are decoded in one pass: the run is put before the file name while the files are checked.
    """
    shared_dir(scans.sparkSession)
    run = F.unix_micros("run_at").cast("string")
    listed = list_recordings(scans, root).withColumn("source_file", F.concat(run, F.lit("|"), "source_file"))
    found = reject_reasons(listed, decoded_gpx(listed).checkpoint(), fit_messages_of(listed))
    return found.select(
        F.timestamp_micros(F.substring_index("source_file", "|", 1).cast("long")).alias("run_at"),
        F.expr("substring(source_file, instr(source_file, '|') + 1)").alias("source_file"),
        "reason",
    )


def record_rejects(store: SnapshotStore, scans: DataFrame, root: str = UPLOAD_ROOT) -> None:
    """Add the rejects of the runs that the store does not have yet; without such runs nothing is written."""
    checked = store.read("checked_runs", CHECKED_RUNS)
    fresh = scans.select("run_at").distinct().join(checked, "run_at", "left_anti")
    if fresh.isEmpty():
        return
    runs = store.append("checked_runs", fresh)
    store.append("run_rejects", rejects_of_runs(scans.join(runs, "run_at", "left_semi"), root))
    store.commit()


def history(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Each reject with the first run of its unbroken series and the run that ended the series, if one did."""
    # One row per scheduled run: small enough for a single ordered window.
    following = F.lead("run_at").over(Window.orderBy("run_at"))
    numbered = runs.select("run_at", F.row_number().over(Window.orderBy("run_at")).alias("_no"), following.alias("_next"))
    by_file = Window.partitionBy("source_file")
    series = rejects.join(numbered, "run_at").withColumn(
        "_series", F.col("_no") - F.row_number().over(by_file.orderBy("_no"))
    )
    whole = Window.partitionBy("source_file", "_series")
    return series.select(
        "run_at",
        "source_file",
        "reason",
        F.min("run_at").over(whole).alias("failing_since"),
        F.max_by("_next", "_no").over(whole).alias("cleared_at"),
    )


def rejects_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Reject reasons of every scheduled run over the upload folder.

    Scheduled runs pass the same ``store_root`` each time; runs already checked are then not decoded again.
    """
    store = SnapshotStore(spark, store_root) if store_root else new_store(spark, "rejects-history")
    record_rejects(store, Inputs(spark, data_dir).table("upload_scans"))
    return history(store.read("run_rejects", RUN_REJECTS), store.read("checked_runs", CHECKED_RUNS))
