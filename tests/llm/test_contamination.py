"""Benchmark leaks: tiling against a direct search for longest common runs, and planted passages."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from pacewise.llm import contamination as module
from tests.conftest import data_dir


def brute_force(doc, item):
    """Coverage by repeatedly marking the longest common run of unmarked words."""
    free_doc, free_item = [True] * len(doc), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for b in range(len(item)):
            for a in range(len(doc)):
                n = 0
                while (
                    a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]
                    and free_doc[a + n] and free_item[b + n]
                ):
                    n += 1
                best = min(best, (-n, b, a))
        n, b, a = best
        if -n < module.SEED:
            return (len(item) - sum(free_item)) / len(item)
        free_doc[a : a - n] = free_item[b : b - n] = [False] * -n


def test_coverage_equals_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        item = rng.choices("abcdefgh", k=rng.randrange(6, 30))
        doc = []
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(item))
            doc += item[at : at + rng.randrange(14)] + rng.choices("abcdefgh", k=rng.randrange(4))
        found = module.Items([7], [" ".join(item)]).leaks(pa.array([" ".join(doc).upper(), None]))
        want = brute_force(doc, item)
        assert found == [[{"item_id": 7, "coverage": want, "n_words": len(item)}] if want >= module.COVERAGE else [], []]


def test_planted_and_odd_rows(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    swapped = " ".join(["x", *words[20:], "y, z", *words[:20], "end"])
    rows = [(1, item, "en"), (2, swapped, "en"), (3, " ".join(words[:12]), "en"), (4, None, None), (5, "", "de"), (5, f"a {item}! b", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage string")
    items = spark.createDataFrame([(10, item), (10, item), (11, "too short"), (12, None), (None, item), (13, "q r s t u v")], "item_id long, text string")
    for size in (module.PASS_BYTES, 60):
        monkeypatch.setattr(module, "PASS_BYTES", size)
        found = module.find_leaks(docs, items).select("doc_id", "leaks.item_id", "coverage").collect()
        assert sorted(map(tuple, found), key=str) == sorted(
            [(1, [10], "en"), (2, [10], "en"), (3, [], "en"), (4, [], None), (5, [], "de"), (5, [10], "de")], key=str
        )
    assert module.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert module.find_leaks(docs.limit(0), items).collect() == []


def test_short_items_and_scripts_without_spaces():
    items = {1: "Who was Ada?", 2: "42", 3: "水の沸点は何度ですか", 4: "น้ำเดือดที่กี่องศา", 5: "?!", 6: "中国的首都是哪里？", 7: "who was ada"}
    known = module.Items([*items], [*items.values()])
    texts = ["so:\nwho was “Ada”,\nwho was Ada", "so who was Ada", "who was\nAda", "who was", "Ada", "it is 42.", "It is:\n- 42.", "42", "421", "問題：水の沸点は、何度ですか。答え", "ก่อนน้ำเดือดที่กี่องศาหลัง", "请问中国的首都是哪里", "", None]
    found = [{(leak["item_id"], leak["coverage"]) for leak in leaks} for leaks in known.leaks(pa.array(texts))]
    assert found == [{(1, 1), (7, 1)}, *[set()] * 5, {(2, 1)}, {(2, 1)}, set(), {(3, 1)}, {(4, 1)}, {(6, 1)}, set(), set()]


def test_given_documents_with_whole_items_are_found(spark):
    plain = lambda t: " ".join(re.findall(r"[^\W_]+", (t or "").lower()))
    items = [plain(r.text) for r in spark.read.parquet(f"{data_dir()}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").collect()
    whole = {r.doc_id for r in docs if any(i in plain(r.text) for i in items)}
    found = {r.doc_id for r in module.contaminated_documents(spark, data_dir()).collect()}
    assert whole and whole <= found and len(found) < 2 * len(whole)
