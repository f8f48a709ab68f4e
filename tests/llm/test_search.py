"""Top-k search against a full sort of all scores."""

from __future__ import annotations

import math

import pytest

from pacewise.llm import search as module
from tests.conftest import data_dir

KIND = "vec_id long, embedding array<float>"


def brute_force(vectors, queries, top=5):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(256 * x) for x in v]

    known = [(i, w) for i, v in vectors if i is not None and (w := whole(v)) is not None]
    out = []
    for q, v in queries:
        if (own := whole(v)) is not None:
            scores = [(-sum(a * b for a, b in zip(own, w)), i) for i, w in known if i != q and len(w) == len(own)]
            out += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block, bins", [(64, 16), (module.BLOCK, module.BINS)])
def test_given_vectors(spark, monkeypatch, block, bins):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "BINS", bins)
    got = module.nearest_vectors(spark, data_dir()).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir()}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, got)) == brute_force(rows, [r for r in rows if r[0] % 50 == 0])


def test_odd_vectors(spark):
    rows = [(i, [1.0, -0.5]) for i in range(1, 12)] + [
        (0, [1.0, 1.0]), (20, None), (21, [float("nan"), 1.0]), (22, [None, 1.0]), (23, [3.0]), (24, []), (25, [9.0, 9.0]),
        (None, [5.0, 5.0]), (3, [1.0, -0.5]), (26, [-0.001, float("inf")]), (27, [-0.001, 0.001]),
    ]
    vectors = spark.createDataFrame(rows, KIND)
    queries = [(0, [1.0, 1.0]), (23, [3.0]), (20, None), (27, [-0.001, 0.001]), (24, [])]
    got = module.top_scores(vectors, spark.createDataFrame(queries, KIND)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, queries)


def test_empty_table(spark):
    empty = spark.createDataFrame([], KIND)
    assert module.top_scores(empty, empty).collect() == []
