"""Toxicity: accuracy on labelled documents that training did not see, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pacewise.llm import toxicity as module
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    chain = module.fit(docs, labels.where(~unseen))
    found = module.classify(docs.where(unseen).join(labels.drop("toxic"), "doc_id"), chain)
    found = found.join(labels.select("doc_id", F.col("toxic").alias("truth")), "doc_id").select("truth", "toxic").toPandas()
    said, truth = found.toxic >= chain.threshold, found.truth == 1
    assert (said & truth).sum() / said.sum() > 0.95  # a few labels are wrong: toxic documents without any toxic word
    assert (said & truth).sum() / truth.sum() > 0.85


def test_odd_rows(spark):
    rows = [(i, "good day to you" if i % 3 else "you idiot, good day", 1) for i in range(60)]
    docs = spark.createDataFrame(rows + [(900, None, 2), (901, "", 3), (902, "12 !", 4), (902, "IDIOT!!", 5)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(0, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    chain = module.fit(docs, labels)
    found = sorted((r.doc_id, r.toxic >= chain.threshold) for r in module.classify(docs, chain).collect())
    assert found == sorted([(i, i % 3 == 0) for i in range(60)] + [(900, False), (901, False), (902, False), (902, True)])
    assert module.fit(docs, labels.limit(0)) is None
    assert module.classify(docs, None).where("toxic > 0").count() == 0
    assert module.classify(docs.limit(0), chain).collect() == []


def test_later_models_use_earlier_ones():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (2000, 6)).astype(float)
    first = x[:, 0]
    weights, _ = module.train(x, np.stack([first, first * x[:, 1]], 1))
    assert len(weights[1]) == len(weights[0]) + 1 and weights[1][-1] > 0.5


def test_kinds_split_toxic_rows_by_their_toxic_terms():
    rng = np.random.default_rng(1)
    toxic, kind = rng.random(900) < 0.3, rng.random(900) < 0.4
    x = rng.integers(0, 2, (900, 8))
    x[:, :2] = (toxic & kind)[:, None]
    x[:, 2:4] = (toxic & ~kind)[:, None]
    first, second = module.kinds(x, toxic).T.astype(bool)
    assert not (first & second).any() and ((first | second) == toxic).all()
    assert (first == (toxic & kind)).all() or (first == (toxic & ~kind)).all()
    assert module.kinds(np.ones((4, 0)), np.array([True, False, True, False])).tolist() == [[0, 1], [0, 0]] * 2
