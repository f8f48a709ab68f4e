"""Packing: every token has one place, sequences are gapless, and few of them are needed."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from pacewise.llm.packing import pack, pack_documents, plan_best_fit, sequence_tokens
from pacewise.llm.tokens import default_tokenizer


def check_layout(rows, capacity):
    """Rows (sequence_id, offset, length) fill each sequence from 0 without gaps, within the capacity."""
    by = defaultdict(list)
    for sequence, offset, length in rows:
        by[sequence].append((offset, length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_each_item_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 2048])
    counts = Counter(min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.choice([1, 30, 3000])))
    ranks, rows = defaultdict(list), []
    for length, rank, n, per, first, offset in plan_best_fit(dict(counts), capacity):
        for k in range(n):
            ranks[length].append(rank + k)
            rows.append((first + k // per, offset + k % per * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: [*range(c)] for n, c in counts.items()}
    used, least = check_layout(rows, capacity), -(-sum(n * c for n, c in counts.items()) // capacity)
    assert used <= least * 11 / 9 + 1
    rooms = []  # plain best fit, one item at a time: always into the fullest sequence that has room
    for length in sorted(counts.elements(), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    assert used == len(rooms)


def test_documents_keep_all_their_tokens(spark):
    library = Library.from_file(default_tokenizer())
    texts = ["", None, "one two three", "one two three", "long text here " * 40, "x" * 5, "mid size " * 9]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as length")
    placed = pack_documents(docs, default_tokenizer(), capacity=32)
    rows = placed.collect()
    check_layout([(r.sequence_id, r.offset, r.length) for r in rows], 32)
    for doc, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == [*range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 32 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    packed = {r.sequence_id: r.ids for r in sequence_tokens(docs, placed, default_tokenizer(), 32).collect()}
    for r in rows:
        part = np.array(packed[r.sequence_id][r.offset : r.offset + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32


def test_empty_and_impossible(spark):
    kind = "doc_id long, piece int, length long"
    assert pack(spark.createDataFrame([], kind)).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 9)], kind), capacity=8).collect()
