"""KPI tables and upkeep of versioned stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacewise.operators.kpis import all_period_kpis
from pacewise.plans.store import SnapshotStore
from pacewise.schemas import ACTIVITIES, ACTIVITIES_CLEAN, KPIS, REJECTS, TRACK_POINTS

# Tables that grow by an appended folder per run, with the columns they are partitioned by.
GROWING = {
    "activities": (ACTIVITIES, ["start_month"]),
    "track_points": (TRACK_POINTS, None),
    "clean": (ACTIVITIES_CLEAN, None),
    "rejects": (REJECTS, None),
    "run_rejects": ("run_at timestamp, source_file string, reason string", None),
    "checked_runs": ("run_at timestamp", None),
}


def refresh_kpis(store: SnapshotStore) -> None:
    """Rebuild the weekly and monthly KPI rows in full, in one pass over the clean table."""
    rows = all_period_kpis(store.read("clean", ACTIVITIES_CLEAN))
    store.stage("kpis", rows.select(*[c.split(" ")[0] for c in KPIS.split(", ")]))


def kpi_rows(store: SnapshotStore) -> DataFrame:
    """Weekly and monthly KPI rows of the store, with their grain."""
    return store.read("kpis", KPIS)


def compact_tables(store: SnapshotStore) -> int:
    """Maintenance: rewrite each growing table held in several folders as one; returns the store's version.

    Run it at times of low load. No other job rewrites a table for the number of its folders.
    """
    for name, (schema, partition_by) in GROWING.items():
        store.compact(name, schema, 1, partition_by)
    return store.commit()
