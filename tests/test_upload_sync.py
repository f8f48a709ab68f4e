"""Stored activities over successive scheduled runs, and the upkeep of table versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pacewise.plans import uploads
from pacewise.schemas import UPLOAD_SCANS
from pacewise.sources.recordings import list_recordings
from tests import gpx_reference
from tests.conftest import data_dir
from tests.test_gpx_ingest import  ROOT


def _night(k):
    return dt.datetime(2024, 5, 1 + k, 3)


def _scans(spark, nights):
    rows = [
        (f"{ROOT}/{name}", _night(k), _night(k) - dt.timedelta(hours=1), len(body), body)
        for name, bodies in nights.items() for k, body in enumerate(bodies) if body is not None
    ]
    return spark.createDataFrame(rows, UPLOAD_SCANS)


def _loads(tables):
    return {r.source_file: r.loaded_at for r in uploads.loads(tables).collect()}


def _counting_reads(spark, listed):
    """``listed`` with an accumulator that counts each time the bytes of a file are read."""
    reads = spark.sparkContext.accumulator(0)

    def content(body):
        reads.add(1)
        return body

    return listed.withColumn("content", F.udf(content, "binary").asNondeterministic()("content")), reads


def test_given_scans_match_a_plain_replay(spark):
    rows = duckdb.connect().execute(f"SELECT run_at, path, content FROM '{data_dir()}/upload_scans.parquet'").fetchall()
    runs = defaultdict(list)
    for run_at, path, content in rows:
        runs[run_at.replace(tzinfo=None)].append((path, content))
    stored = {}
    for run_at in sorted(runs):
        good, bad = gpx_reference.ingest(runs[run_at])
        names = {f.rsplit("/", 1)[1] for f in [*good, *bad]}
        stored = {f: a for f, a in stored.items() if f.rsplit("/", 1)[1] in names}
        stored = {f: (run_at, a) for f, a in good.items()} | stored
    got = {r.source_file: r for r in uploads.nightly_upload_sync(spark, data_dir()).collect()}
    assert {f for f in got if f.endswith(".gpx")} == set(stored)
    for f, (run_at, want) in stored.items():
        r = got[f]
        assert (r.loaded_at, r.start_time, r.point_count) == (run_at, want["start_time"], want["point_count"])
        assert (r.duration_s, r.total_distance_m) == pytest.approx((want["duration_s"], want["total_distance_m"]))


def test_expiry_job_counts_rows_of_the_newest_version(spark, tmp_path):
    root = f"{tmp_path}/store"
    got = {r.table_name: r for r in uploads.expire_table_versions(spark, data_dir(), keep=2, store_root=root).collect()}
    rows = uploads.nightly_upload_sync(spark, data_dir(), store_root=root)
    assert got["activities"].versions_left == got["track_points"].versions_left == 2
    assert got["activities"].row_count == rows.count()
    assert got["track_points"].row_count == rows.agg({"point_count": "sum"}).first()[0]
