"""Hard negatives: vectors of another label that come close to an anchor, but not too close.

Vectors are stored in blocks, each with an inverted multi-index: one codebook for the first half of the components and
one for the second, learned from a sample of the block. Every vector of the block lies in the cell of its two nearest
centres. For an anchor, a centre's product with the anchor's half plus the anchor's length times the centre's radius bounds
what any vector there can add, so cells are visited from the highest sum of two bounds down. A search ends when the next
cell can't hold anything better: results are exact, and the index only decides how much is read.

Every block of anchors meets every block of vectors twice: first for the positives, whose scores set the windows, then for
the negatives in these windows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacewise.session import shared_dir

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of the positive's score, in percent.
LOWEST, HIGHEST = 50, 95
SCALE = 256
ANCHOR_SHARE = 50
#: Vectors of a block, centres of a codebook, and vectors of a block that a codebook is learned from.
BLOCK, CENTRES, SAMPLE = 8192, 16, 2048
#: Anchors that travel together.
ANCHORS = 256
#: So many vectors are scored at once, in whole cells.
BATCH = 512
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = float(1 << 53)
STORED = "size int, ids binary, labels binary, vectors binary, cells binary, centres binary, radii binary"


def _whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, whole-number components) of the usable vectors of a column of float lists, for each length."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)  # a null component reads as NaN
    begin = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        found = values[begin[places, None] + np.arange(size)]
        usable = np.isfinite(found).all(1)
        found = np.floor(found[usable] * SCALE)
        if (found**2).sum(1).max(initial=0) >= EXACT:
            raise ValueError("components are too large for exact scores")
        yield places[usable], found


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres (k-means on an even sample), the nearest centre of each row, and each centre's radius."""
    sample = half[:: math.ceil(len(half) / SAMPLE)]
    centres = sample[:: math.ceil(len(sample) / CENTRES)].copy()

    def nearest(rows: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)

    for _ in range(8):
        own = nearest(sample)
        for k in np.unique(own):
            centres[k] = sample[own == k].mean(0)
    own, radii = nearest(half), np.zeros(len(centres))
    np.maximum.at(radii, own, np.sqrt(((half - centres[own]) ** 2).sum(1)))
    return centres, own, radii


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to `BLOCK` vectors of one length, sorted by cell."""

    def block(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, labels, vectors = (np.concatenate(c) for c in zip(*rows))
        half = vectors.shape[1] // 2
        (c1, own1, r1), (c2, own2, r2) = _codebook(vectors[:, :half]), _codebook(vectors[:, half:])
        cell = own1 * len(c2) + own2
        order = np.lexsort((ids, cell))
        cells = np.searchsorted(cell[order], np.arange(len(c1) * len(c2) + 1))
        arrays = (
            ids[order], labels[order], vectors[order].astype(np.int32), cells, np.concatenate([c1.ravel(), c2.ravel()]),
            np.concatenate([r1, r2]),
        )
        packed = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
        return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *packed], names)

    names = [c.split()[0] for c in STORED.split(", ")]
    waiting: dict[int, list] = {}
    for batch in batches:
        ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
        for places, vectors in _whole_vectors(batch.column("embedding")):
            for at in range(0, len(places), BLOCK):
                part = places[at : at + BLOCK]
                rows = waiting.setdefault(vectors.shape[1], [])
                if sum(len(r[0]) for r in rows) + len(part) > BLOCK:
                    yield block(rows)
                    rows.clear()
                rows.append((ids[part], labels[part], vectors[at : at + BLOCK]))
    for rows in waiting.values():
        if rows:
            yield block(rows)


class Block:
    """A stored block of vectors."""

    def __init__(self, row: dict) -> None:
        size, half = row["size"], row["size"] // 2
        self.size, self.half = size, half
        self.ids, self.labels, self.cells = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "cells"))
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, size).astype(np.float64)
        centres, self.radii = np.frombuffer(row["centres"]), np.frombuffer(row["radii"])
        # Both codebooks are learned from samples of the same size, so they have the same number of centres.
        n = len(self.radii) // 2
        self.centres = centres[: n * half].reshape(n, half), centres[n * half :].reshape(n, size - half)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, begin, end) of all filled cells, from the highest bound on a score with `anchor` down."""
        n, halves = len(self.radii) // 2, (anchor[: self.half], anchor[self.half :])
        bounds = [
            c @ q + math.sqrt(q @ q) * r for c, q, r in zip(self.centres, halves, (self.radii[:n], self.radii[n:]))
        ]
        orders = [np.argsort(-b).tolist() for b in bounds]
        first, second = ([b[k] for k in o] for b, o in zip((b.tolist() for b in bounds), orders))
        cells = self.cells.tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = orders[0][i] * n + orders[1][j]
            if cells[cell] < cells[cell + 1]:
                yield 1 - bound, cells[cell], cells[cell + 1]  # 1 is more than what rounding can take off a bound
            if j + 1 < n:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < n:
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def best(
        self, anchor: np.ndarray, usable: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: np.ndarray, top: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the `top` best usable vectors in each window (lowest and highest score allowed)."""
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        least = windows[:, 0].copy()  # a vector below its window's least score can't change the result
        pending: list[tuple[int, int]] = []

        def score() -> None:
            at = np.concatenate([np.arange(a, b) for a, b in pending])
            pending.clear()
            ids, scores = self.ids[at], self.vectors[at] @ anchor
            good = usable(ids, self.labels[at]) & (scores >= least.min())
            ids, scores = ids[good], scores[good]
            for w in range(len(windows)) if len(ids) else ():
                fits = (scores >= least[w]) & (scores <= windows[w, 1])
                if fits.any():
                    own_ids, own = (np.concatenate(x) for x in zip(found[w], (ids[fits], scores[fits])))
                    order = np.lexsort((own_ids, -own))[:top]
                    found[w] = own_ids[order], own[order]
                    if len(order) == top:
                        least[w] = own[order[-1]]

        n = 0
        for bound, a, b in self.visit(anchor):
            if bound < least.min():
                break
            pending.append((a, b))
            n += b - a
            if n >= BATCH:
                score()
                n = 0
        if pending:
            score()
        return found


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(names))], names)


def _searched(names: list[str], search: Callable[[Block, dict, np.ndarray], Iterator[tuple]]):
    """Applies `search` to every anchor of a row's `anchors` and the row's block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = Block(row.drop_columns(["anchors"]).to_pylist()[0])
                anchors = pa.RecordBatch.from_struct_array(row.column("anchors").flatten())
                known = anchors.drop_columns(["embedding"]).to_pylist()
                out: list[tuple] = []
                for places, vectors in _whole_vectors(anchors.column("embedding")):
                    if vectors.shape[1] == block.size:
                        for place, vector in zip(places.tolist(), vectors):
                            out += search(block, known[place], vector)
                yield _table(out, names)

    return run


def _positives(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
    def usable(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (labels == anchor["label"]) & (ids != anchor["vec_id"])

    for ids, scores in block.best(vector, usable, np.array([[-np.inf, np.inf]]), POSITIVES):
        yield from ((anchor["vec_id"], i, s) for i, s in zip(ids.tolist(), scores.astype(np.int64).tolist()))


def _negatives(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
    scores = sorted({p for p in anchor["positives"] if p >= 0})  # below zero, no score fits between the shares
    if scores:
        windows = np.array([[-(-LOWEST * p // 100), HIGHEST * p // 100] for p in scores], np.float64)
        found = block.best(vector, lambda _, labels: labels != anchor["label"], windows, NEGATIVES)
        for p, (ids, own) in zip(scores, found):
            yield from ((anchor["vec_id"], p, i, s) for i, s in zip(ids.tolist(), own.astype(np.int64).tolist()))


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score`, `negative_score`.

    Both tables have `vec_id`, `embedding` and `label`. An anchor's positives are the five best other `vectors` of its label;
    for each, the three best of another label that score 50 to 95 percent of the positive's score are returned. Scores
    are inner products, each component x read as floor(256 x); ties go to the smaller `vec_id`.

    Rows take no part if their id, label, vector or any component is null, or a component is not finite, nor do vectors
    of another length than the anchor's, or of none. A repeated row takes a rank of its own; of repeated anchors, the one
    with the smallest label and vector counts. Other columns play no part.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"]
    complete = "vec_id is not null and label is not null and embedding is not null"
    blocks = vectors.where(complete).select(columns).mapInArrow(_indexed, STORED).checkpoint()
    anchors = anchors.where(complete).select(columns).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own"))
    anchors = anchors.select("vec_id", "own.*").checkpoint()
    n_groups = max(1, math.ceil(anchors.count() / ANCHORS))

    def against_all(known: DataFrame, search: Callable, names: list[str]) -> DataFrame:
        grouped = known.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).alias("group"))
        packed = grouped.agg(F.collect_list(F.struct(*known.columns)).alias("anchors")).drop("group")
        return packed.crossJoin(blocks).mapInArrow(_searched(names, search), ", ".join(f"{n} long" for n in names))

    def first(rows: DataFrame, key: list[str], vec_id: str, score: str, top: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(score), vec_id))
        return rows.withColumn("rank", rank).where(F.col("rank") <= top)

    near = against_all(anchors, _positives, ["anchor_id", "positive_id", "positive_score"])
    positives = first(near, ["anchor_id"], "positive_id", "positive_score", POSITIVES).drop("rank").checkpoint()
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))
    names = ["anchor_id", "positive_score", "negative_id", "negative_score"]
    far = against_all(anchors.join(scores, "vec_id"), _negatives, names)
    negatives = first(far, ["anchor_id", "positive_score"], "negative_id", "negative_score", NEGATIVES)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh vector's label moves on by one, as label noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % ANCHOR_SHARE == 0))
