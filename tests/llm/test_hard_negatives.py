"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import math
import random

import pytest

from pacewise.llm import hard_negatives as module
from tests.conftest import data_dir

KIND = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, anchors):
    def usable(rows):
        return [
            (i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)
        ]

    out = []
    for a, q, label in usable(anchors):
        scored = [(-sum(x * y for x, y in zip(q, v)), i, l) for i, v, l in usable(vectors) if len(v) == len(q)]
        for p, i, _ in sorted(r for r in scored if r[2] == label and r[1] != a)[:5]:
            fits = sorted(r for r in scored if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p)[:3]
            out += [(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits)]
    return sorted(out)


def found(result):
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("block, batch", [(100, 10), (module.BLOCK, module.BATCH)])
def test_given_vectors(spark, monkeypatch, block, batch):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "BATCH", batch)
    rows = spark.read.parquet(f"{data_dir()}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    rows = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label in rows]
    assert found(module.mined_negatives(spark, data_dir())) == brute_force(rows, [r for r in rows if r[0] % 50 == 0])


def test_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, 1.0]) for _ in range(3)], rng.randrange(3)) for i in range(200)]
    rows += [
        (300, None, 1), (301, [float("nan"), 1.0, 1.0], 1), (302, [None, 1.0, 1.0], 1), (303, [1.0], 1), (304, [], 1),
        (305, [1.0, 1.0, 1.0], None), (None, [9.0, 9.0, 9.0], 1), (306, [-1.0, -1.0, -0.001], 2), (307, [2.0], 1), (308, [1.5], 0),
        (5, *rows[5][1:]),
    ]
    vectors = spark.createDataFrame(rows, KIND).withColumn("anchors", module.F.lit("extra")).repartition(4)
    anchors = [r for r in rows[:40] if r[0] != 5] + rows[200:210]
    assert found(module.hard_negatives(vectors, spark.createDataFrame(anchors, KIND))) == brute_force(rows, anchors)


def test_search_skips_cells():
    """Far apart groups of vectors: the bounds must end the search before it has seen them all."""
    rng = module.np.random.default_rng(1)
    centres = module.np.repeat(module.np.eye(8) * 4, 250, 0)
    values = module.pa.array((centres + rng.normal(0, 0.05, centres.shape)).tolist())
    ids = module.pa.array(range(len(centres)), module.pa.int64())
    batch = module.pa.RecordBatch.from_arrays([ids, ids, values], ["vec_id", "label", "embedding"])
    (stored,) = module._indexed([batch])
    block = module.Block(stored.to_pylist()[0])
    anchor = module.np.eye(8)[3] * 1024
    seen = []
    (best,) = block.best(anchor, lambda i, _: seen.append(len(i)) or i >= 0, module.np.array([[-module.np.inf, module.np.inf]]), 5)
    assert sum(seen) < len(centres) / 2
    assert best[1].tolist() == sorted((block.vectors @ anchor).tolist(), reverse=True)[:5]


def test_empty_table(spark):
    empty = spark.createDataFrame([], KIND)
    assert found(module.hard_negatives(empty, empty)) == []
