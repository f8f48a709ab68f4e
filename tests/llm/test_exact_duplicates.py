"""Exact duplicates against grouping in plain Python and SQL."""

from __future__ import annotations

import hashlib
import re

import pytest

from pacewise.llm import exact_duplicates as module
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("fan_in", [2, module.FAN_IN])
def test_given_documents(spark, duck, monkeypatch, fan_in):
    monkeypatch.setattr(module, "FAN_IN", fan_in)
    duck.execute(f"CREATE OR REPLACE TEMP VIEW documents AS FROM '{data_dir()}/documents.parquet'")
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").repartition(7)
    assert_same_rows(module.exact_duplicates(docs), duck.execute(module.EXACT_DUPLICATES_SQL).df())


def test_odd_rows(spark):
    texts = ["Same", "sAME", None, "", "é", "É", " same", "x" * 3_000_000, "X" * 3_000_000, "Same"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(9, "Same", "extra"), (None, "same", "extra"), (None, "alone", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _keep string").repartition(5)
    got = module.exact_duplicates(docs).collect()
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(normal(t), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), sha) for i in ids]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(expected, key=key)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_one_text_in_many_runs(spark):
    docs = spark.range(0, 5000, 1, 80).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text")
    got = {r.doc_id: r for r in module.exact_duplicates(docs).collect()}
    assert len(got) == 5000
    assert all((r.keep_id, r.group_size) == ((4998, 1667) if i % 3 == 0 else (i, 1)) for i, r in got.items())


def test_empty_table(spark):
    assert module.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
