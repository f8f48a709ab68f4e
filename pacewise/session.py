"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (ISO weeks, months, hours of the weather cache) is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own, so that
    tests and single-machine runs work out of the box.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint or None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} must name a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="pacewise-")
    spark.conf.set(CHECKPOINT_DIR_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session configured as the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("pacewise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
