"""Remove passages that occur earlier in the corpus, word by word.

Every word starts a suffix of its text. In a suffix tree over all texts, two suffixes that share their first `WINDOW`
words meet in an inner node at least that deep, and all but the earliest suffix below such a node start a repeat. The
tree is built in parts that fit in memory:

* A suffix belongs to the part named by the rarest-looking `PREFIX` words within its window: those with the smallest
  hash. Neighbouring suffixes mostly name the same words, so they travel as one row.
* Leaves are counted first, and a part with too many is split by further bits of the path to the node at window depth.
  Equal windows have equal paths and stay together.
* The node at window depth is the hash of the path to it. Within a part, equal hashes are leaves below one node.
* Leaves that meet an earlier leaf within one batch of texts are settled there. A passage that a third of all texts
  share thus reaches its part once per batch, not once per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.words import Words, mix, slices

WINDOW = 20
PREFIX = 8
PATH_BYTES = 6
BATCH_BYTES = 1 << 23
#: Leaves are counted in so many groups of parts; the parts of a group with more than `PART_LEAVES` are split.
GROUP_BITS = 16
PART_LEAVES = 1 << 19
LEAVES = "part long, doc_id long, start long, n long, paths binary"
REPEATS = "doc_id long, start long, n long"


def _later(nodes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which leaves, given in reading order, lie below a node of an earlier one."""
    order = np.argsort(nodes, kind="stable")
    sorted_ = nodes[order]
    first = np.ones(len(order), bool)
    first[1:] = sorted_[1:] != sorted_[:-1]
    earliest = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[earliest]) | (start[order] != start[earliest])
    return out


def _stretches(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the stretches in which each array grows by 0, or the last one by 1."""
    change = np.ones(len(same[0]), bool)
    change[1:] = same[-1][1:] != same[-1][:-1] + 1
    for values in same[:-1]:
        change[1:] |= values[1:] != values[:-1]
    begin = np.flatnonzero(change)
    return begin, np.diff(np.append(begin, len(change)))


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(np.asarray(c).astype(np.int64, copy=False)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in schema.split(", ")])


def _paths(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each run of `lengths` path hashes, `PATH_BYTES` a hash."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PATH_BYTES])
    offsets = np.concatenate([[0], np.cumsum(lengths * PATH_BYTES)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    ).cast(pa.binary())


def _groups(parts: np.ndarray) -> np.ndarray:
    """The group that each part is counted in. Parts are smallest hashes, so their own high bits are uneven."""
    return (mix(parts) >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


def _leaves(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes to compare beyond this batch, and repeats that the batch itself shows (`paths` null).

    `bits` tells for each group by how many bits of the path its parts are split.
    """
    for batch in batches:
        for part in slices(batch.sort_by("doc_id"), size=BATCH_BYTES):
            words = Words(part.column("text"))
            n = np.maximum(np.diff(words.edge) - WINDOW + 1, 0)
            if not n.sum():
                continue
            row = np.repeat(np.arange(len(n)), n)
            start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            word = words.edge[row] + start
            doc = part.column("doc_id").to_numpy()[row]
            nodes = words.sequences(WINDOW)[word]
            prefix = words.sequences(PREFIX)
            best, at = prefix[word], word.copy()
            for k in range(1, WINDOW - PREFIX + 1):
                other = prefix[word + k]
                better = other < best
                best[better] = other[better]
                at[better] = word[better] + k
            later = _later(nodes, doc, start)

            first, n = _stretches(row[later], start[later])
            doc_, start_ = doc[later][first], start[later][first]
            spread = mix((doc_ * 31 + start_).astype(np.uint64)).view(np.int64)
            yield _batch([spread, doc_, start_, n, pa.nulls(len(n), pa.binary())], LEAVES)

            rest = ~later
            named, nodes = best[rest], nodes[rest]
            split = bits[_groups(named)].astype(np.uint64)
            deep = split > 0
            named[deep] = mix(named[deep] + mix(nodes[deep] >> (np.uint64(64) - split[deep])))
            first, n = _stretches(row[rest], at[rest], named, start[rest])
            yield _batch(
                [named[first].view(np.int64), doc[rest][first], start[rest][first], n, _paths(nodes, n)], LEAVES
            )


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many leaves each group of parts gets from these texts."""
    total = np.zeros(1 << GROUP_BITS, np.int64)
    for batch in _leaves(batches, np.zeros(1 << GROUP_BITS, np.uint8)):
        batch = batch.filter(batch.column("paths").is_valid())
        np.add.at(total, _groups(batch.column("part").to_numpy().view(np.uint64)), batch.column("n").to_numpy())
    group = np.flatnonzero(total)
    yield _batch([group, total[group]], "group long, n long")


def dealt_leaves(rows: DataFrame) -> DataFrame:
    """The leaves of `rows` (`doc_id`, `text`), in parts of about `PART_LEAVES` at most."""
    sizes = rows.mapInArrow(_sizes, "group long, n long").groupBy("group").agg(F.sum("n").alias("n"))
    bits = np.zeros(1 << GROUP_BITS, np.uint8)
    for group, n in sizes.where(F.col("n") > PART_LEAVES).collect():
        bits[group] = (-(-n // PART_LEAVES) - 1).bit_length()
    return rows.mapInArrow(partial(_leaves, bits=bits), LEAVES)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among leaves that come in the order of (`part`, `doc_id`, `start`)."""
    held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    last = None
    for batch in batches:
        settled = batch.filter(batch.column("paths").is_null())
        yield settled.select(["doc_id", "start", "n"])
        batch = batch.filter(batch.column("paths").is_valid())
        if not batch.num_rows:
            continue
        part, doc, start, n = (batch.column(c).to_numpy() for c in ("part", "doc_id", "start", "n"))
        raw = b"".join(batch.column("paths").to_pylist())
        nodes = np.zeros((int(n.sum()), 8), np.uint8)
        nodes[:, :PATH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, PATH_BYTES)
        row = np.repeat(np.arange(len(n)), n)
        start = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        doc, part = doc[row], part[row]
        nodes = mix(nodes.view("<u8").ravel() + mix(part.view(np.uint64)))
        if last != part[0]:
            held = [a[:0] for a in held]
        skip = len(held[0])
        nodes, doc, start = (np.concatenate(pair) for pair in zip(held, (nodes, doc, start)))
        later = _later(nodes, doc, start)
        ahead = ~later
        ahead[skip:] &= part == part[-1]
        ahead[:skip] &= last == part[-1]
        last, held = part[-1], [nodes[ahead], doc[ahead], start[ahead]]
        later[:skip] = False
        doc, start = doc[later], start[later]
        first, n = _stretches(doc, start)
        yield _batch([doc[first], start[first], n], REPEATS)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Stretches of `n` windows from word `start` of `doc_id` on whose words also start earlier in the corpus."""
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    leaves = dealt_leaves(rows).repartition("part").sortWithinPartitions("part", "doc_id", "start")
    return leaves.mapInArrow(_repeats, REPEATS)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_removed", "text"]
    for batch in batches:
        for part in slices(batch):
            rows = []
            for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats").to_pylist()):
                words = (text or "").encode().split()
                n_words = len(words)
                if repeats:
                    depth = np.zeros(n_words + 1, np.int64)
                    for r in repeats:
                        depth[r["start"]] += 1
                        depth[r["start"] + r["n"] + WINDOW - 1] -= 1
                    words = [*compress(words, (np.cumsum(depth) == 0).tolist())]
                rows.append((n_words, n_words - len(words), b" ".join(words).decode()))
            n_words, n_removed, kept = zip(*rows)
            arrays = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and the `text` that is left of each row of `docs` (`doc_id`, `text`).

    A word goes if a window of 20 consecutive words that covers it also starts earlier: in a document of smaller
    `doc_id`, or earlier in the same one. Windows are judged on the texts as given. The words left are joined by one
    space. A null text has no words; rows that repeat a document do not count as earlier; a row without `doc_id` is
    neither compared nor changed but for its white space.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    repeats = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _cleaned, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages seen earlier, and a digest of the text that is left."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
