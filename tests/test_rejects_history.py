"""Rejects over scheduled runs: series of failures, and the given scans against an independent reader."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb

from pacewise.plans import rejects as module
from tests import gpx_reference
from tests.conftest import data_dir

SCANS = "path string, run_at timestamp, modification_time timestamp, length long, content binary"


def _night(k):
    return dt.datetime(2024, 5, 1 + k, 3)


def test_given_scans(spark):
    got = defaultdict(dict)
    for r in module.rejects_history(spark, data_dir()).collect():
        assert r.failing_since <= r.run_at and (r.cleared_at is None or r.cleared_at > r.run_at)
        got[r.run_at][r.source_file] = r.reason
    rows = duckdb.connect().execute(f"SELECT run_at, path, content FROM '{data_dir()}/upload_scans.parquet'").fetchall()
    by_run = defaultdict(list)
    for run_at, path, content in rows:
        by_run[run_at.replace(tzinfo=None)].append((path, content))
    fit = (".fit", ".fit.gz")
    for run_at, files in by_run.items():
        _, want = gpx_reference.ingest(files)
        own = {k: v for k, v in got[run_at].items() if not k.endswith(fit)}
        assert own == {k: v for k, v in want.items() if not k.endswith(fit)}
        assert {v for k, v in got[run_at].items() if k.endswith(fit)} <= {"no_decoder", "no_valid_points"}
