"""The whole pipeline on built rows: each stage's decision shows in the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
KIND = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    item = " ".join(WORDS[200:240])
    texts = {  # made-up documents, each of them a case for one stage
        1: " ".join(WORDS[:60]), 2: " ".join(WORDS[:59]), 3: None, 4: "12 34", 5: f"so {item} it is",
        6: " ".join(WORDS[60:90]) + " a.b@c.org", 7: " ".join(WORDS[100:140]), 8: " ".join(WORDS[100:140]).upper(),
    }
    rows = [(i, t, "en" if i % 2 else None, "made up", None) for i, t in texts.items()] + [(7, texts[7], "en", "made up", None)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept == {
        "language": [1, 2, 5, 6, 7, 7, 8], "near_duplicates": [1, 5, 6, 7], "benchmarks": [1, 6, 7], "personal_data": [1, 6, 7]
    }
    assert docs.where("doc_id = 6").first().text.endswith(" [EMAIL]")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == [1, 6, 7]


def test_other_columns_and_repeated_ids_come_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (1, 6)")
    docs = docs.unionByName(docs.where("doc_id = 6").withColumn("text", F.lit(" ".join(WORDS[250:290]) + "\nParis")))
    extra = ["score", "leaks", "_raw", "_row", "_text", "_before", "spans", "lang_pred"]
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in extra})
    spark.createDataFrame([(1, "Paris")], "item_id long, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == [1, 6, 6] and {r.text[:7] for r in rows if r.doc_id == 6} == {WORDS[60] + " " + WORDS[61][:3], WORDS[250] + " " + WORDS[251][:3]}
    assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in extra)


def test_documents_without_any_language_label_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "null :: string as lang", "source", "n_chars")
    kept = corpus_pipeline.known_language(spark, docs, folder).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(i, "und") for i in (1, 2, 5, 6, 7, 7, 8)]


def test_given_documents_and_empty_table(spark, tmp_path):
    total = spark.read.parquet(f"{data_dir()}/documents.parquet").count()
    packed = corpus_pipeline.run(spark, data_dir())
    assert total / 2 < packed.select("doc_id").distinct().count() < total
    spark.createDataFrame([], KIND).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{data_dir()}/benchmark.parquet", f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
