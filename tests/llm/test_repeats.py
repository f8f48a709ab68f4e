"""Repeat removal against a dictionary of every window."""

from __future__ import annotations

import random
import re

import pytest

from pacewise.llm import repeats as module
from tests.conftest import data_dir


def brute_force(rows):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    seen, out = set(), {}
    for doc in sorted(words):
        own, removed = words[doc], set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                removed.update(range(i, i + 20))
            seen.add(window)
        kept = [w for i, w in enumerate(own) if i not in removed]
        out[doc] = (len(own), len(own) - len(kept), " ".join(kept))
    return out


def made_up_rows():
    """Invented texts that share passages of 15 to 60 words, some within one text, and one of a single word."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(4000)}"
    passages = [[word() for _ in range(rng.choice([15, 19, 20, 21, 35, 60]))] for _ in range(12)]
    rows = []
    for doc in rng.sample(range(1000), 150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)
        rows.append((doc, rng.choice([" ", "\n", " \t"]).join(words)))
    return rows + [(2000, "same " * 70), (2001, "same " * 19), (2002, None), (2003, ""), (2004, "a\x1fb " * 25)]


@pytest.mark.parametrize("batch", [2_000, module.BATCH_BYTES])
def test_equals_brute_force(spark, monkeypatch, batch):
    rows = made_up_rows()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40" if batch == 2_000 else "10000")
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as part", "1 as start")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in module.remove_repeats(docs.repartition(5)).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(rows)


def test_a_phrase_in_differing_contexts_does_not_fill_one_part(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    phrase = words(19)  # invented, as all words here
    rows = [(i, f"{words(15)} {phrase} {words(15)}") for i in range(400)]
    rows += [(1000 + i, text) for i, text in rows[:100]]
    monkeypatch.setattr(module, "PART_LEAVES", 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    parts = module.dealt_leaves(docs).where("paths is not null").groupBy("part").agg({"n": "sum"}).collect()
    assert max(r[1] for r in parts) < 400
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in module.remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_given_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in module.remove_repeats(docs).collect()}
    assert got == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (4, text), (4, text), (5, text + " end"), (None, None)]
    got = module.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 25, 0, text), (4, 25, 0, text), (4, 25, 0, text), (5, 26, 25, "end"), (None, 0, 0, "")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert module.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
