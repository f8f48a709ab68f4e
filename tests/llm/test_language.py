"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pacewise.llm import language as module
from pacewise.llm.language import detect, document_languages, fit
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97, right


def test_odd_texts(spark):
    rows = [(i, t * 9, g, 7) for i in range(40) for t, g in (("the cat sat on it ", "en"), ("größe über straße ", "de"))]
    odd = [(900, None, None, 1), (901, "", "en", 2), (902, "12 - !!", "en", 3), (903, "über größe", None, 4), (None, "the cat", "en", 5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in detect(docs, fit(docs)).collect()}
    assert [found[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[900].score == 0
    none = docs.where("doc_id = 901")
    assert fit(none) is None and detect(none, None).first().lang_pred == "und"
    assert detect(docs.limit(0), None).collect() == []


def test_probabilities_equal_a_direct_convolution():
    rng = np.random.default_rng(2)
    classes = rng.integers(0, module.CLASSES, (3, module.WINDOW))
    filters = [rng.normal(size=(w, module.CLASSES, module.FILTERS)) for w in module.WIDTHS]
    out, bias = rng.normal(size=(len(filters) * module.FILTERS, 4)), rng.normal(size=4)
    for window, got in zip(classes, module.Network(list("abcd"), filters, out, bias).probabilities(classes)):
        one_hot = np.eye(module.CLASSES)[window]
        highest = [
            max((one_hot[at : at + len(f)] * f[:, :, k]).sum() for at in range(module.WINDOW - len(f) + 1))
            for f in filters for k in range(module.FILTERS)
        ]
        power = np.exp(np.maximum(highest, 0) @ out + bias)
        assert np.allclose(got, power / power.sum())


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(module, "SAMPLE_DOCS", 200)
    rows = [(i, "the cat sat on the mat " * 5, "en") for i in range(6000)]
    rows += [(i, "größe über straße müßig " * 5, "de") for i in range(6000, 6012)]
    network = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert network.languages == ["de", "en"]
    odd = spark.createDataFrame([(1, "über größe straße"), (2, "the mat sat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in detect(odd, network).collect()} == {1: "de", 2: "en"}
