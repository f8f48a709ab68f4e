"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from pacewise.llm import prefix_trie as module
from tests.conftest import data_dir

KIND = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        kids = children[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[k][0] for k in kids) or 1
        saved = (len(members[node]) - 1) * words + sum(below[k][1] for k in kids)
        below[node] = leaves, saved
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((min(members[node]), len(node), parent, len(members[node]), len(kids), leaves, saved, sha))
    return sorted(out, key=lambda r: r[:2])


def found(conversations):
    return sorted((tuple(r) for r in module.prefix_trie(conversations).collect()), key=lambda r: r[:2])


def test_given_conversations(spark):
    conversations = spark.read.parquet(f"{data_dir()}/conversations.parquet")
    assert found(conversations) == brute_force(map(tuple, conversations.select("conv_id", "turn", "role", "text").collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_openings(spark, monkeypatch, seed):
    """Made-up chats of few different turns, so that they share openings, repeat, and end inside each other."""
    monkeypatch.setattr(module, "IDS", 7)
    rng = random.Random(seed)
    rows = [
        (c, t, rng.choice(["user", None]), rng.choice(["yes", "no  thanks", "", None]))
        for c in rng.sample(range(400), 250)
        for t in range(rng.choice([1, 1, 2, 3, 6]))
    ]
    rows += [(c, 0, "user", "same") for c in range(500, 700) if c % 20] + [(5, None, "user", "before all"), (None, 1, "user", "lost")]
    rng.shuffle(rows)
    assert found(spark.createDataFrame(rows, KIND).withColumn("depth", module.F.lit("extra"))) == brute_force(rows)


def test_one_conversation_holds_most_turns(spark):
    rows = [(7, t, "user", f"turn {t % 5}") for t in range(3000)] + [(c, t, "user", f"turn {t % 5}") for c in (0, 8) for t in range(9)]
    assert found(spark.createDataFrame(rows, KIND).repartition(5)) == brute_force(rows)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], KIND)) == []
