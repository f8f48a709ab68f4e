"""Near duplicates against all-pairs comparison of exact shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pacewise.llm import near_duplicates as module
from pacewise.llm.components import connected_components
from tests.conftest import data_dir


def brute_force(rows):
    """{doc_id: (set size, smallest linked id)} by comparing every two documents."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    best = {doc: doc for doc in sets}

    def root(x):
        while best[x] != x:
            x = best[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    low, high = sorted((root(a), root(b)))
                    best[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def made_up_rows():
    """Invented texts: edited copies in chains, exact copies, short and blank texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, doc = [], 0
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 6, 40, 120, 400]))
        for _ in range(rng.choice([1, 2, 6, 20])):
            rows.append((doc, rng.choice([" ", "\t", "\n "]).join(words)))
            doc += rng.choice([1, 7])
            words = [rng.choice(vocabulary) if rng.random() < 0.03 else w.upper() for w in words]
    rows += [(doc + 1, None), (doc + 2, ""), (doc + 3, " \n"), (doc + 4, "\x1f\x85 é"), (doc + 5, "\x1f\x85\té")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [300, module.BLOCK_SHINGLES])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as cluster")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in module.near_duplicates(docs).collect()}
    assert got == {doc: (n, low, low == doc) for doc, (n, low) in brute_force(rows).items()}


def test_links_join_what_comparing_every_pair_joins():
    rng = np.random.default_rng(3)
    sets = []
    for size in (8, 60, 60, 200, 200):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(40):
            new = rng.integers(0, 1 << 63, rng.integers(0, size // 3), dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[len(new) :], new])))
    side = rng.integers(0, 2, len(sets))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if module.similar(sets[i], sets[j])]

    def parts(links):
        part = np.arange(len(sets))
        for i, j in links:
            part[part == max(part[i], part[j])] = min(part[i], part[j])
        return part.tolist()

    assert parts(module.linked(sets)) == parts(pairs)
    assert parts(module.linked(sets, side)) == parts([(i, j) for i, j in pairs if side[i] != side[j]])
    assert [*module.linked(sets, np.zeros(len(sets)))] == []


def test_given_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in module.near_duplicates(docs).collect()}
    assert got == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (3, text), (3, text), (2, text), (None, None)]
    got = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 3, None, True), (3, 3, 2, False), (3, 3, 2, False), (2, 3, 2, True), (None, 0, None, True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert module.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 230)] + [(5, 5), (9, 7), (7, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 200 for i in range(201, 230)}, 9: 7}
