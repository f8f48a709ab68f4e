"""Exact top-k search by inner product, without sorting or gathering the scores.

Queries and candidates are packed into blocks, and every query block meets every candidate block once per pass. A pass
counts scores per query and bin; the summed histogram tells which bin holds the query's k-th highest score, and the
next pass counts within that bin in finer steps. Once the k-th score is exact, a last pass returns the vectors that
reach it. A block only reports what can matter: its own k highest counts and, of tied vectors, the k smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacewise.session import shared_dir

TOP = 5
SCALE = 256
QUERY_SHARE = 50
BLOCK = 2048
#: A pass splits the open range of scores into this many bins.
BINS = 1024
#: Below this bound on a score, sums of products of whole numbers are exact in double precision.
EXACT = float(1 << 53)


def _vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Usable rows of a column of float lists: their places, lengths, and whole-number components, zero-padded."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), np.maximum(sizes, 0))
    ok = sizes >= 0
    ok[row[~np.isfinite(values)]] = False  # a null component reads as NaN
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    begin = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
    with np.errstate(invalid="ignore"):
        out[row, np.arange(len(values)) - begin[row]] = np.floor(values * SCALE)
    places = np.flatnonzero(ok)
    return places, sizes[places], out[places]


def _blocks(vectors: DataFrame, prefix: str, carried: str = "") -> DataFrame:
    """Vectors packed into blocks: binary columns with their ids, lengths, components and the `carried` long."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                places, sizes, values = _vectors(part.column("embedding"))
                if len(places):
                    ids = part.column("vec_id").to_numpy()[places]
                    more = part.column(carried).to_numpy()[places] if carried else ids
                    arrays = [pa.array([a.tobytes()], pa.binary()) for a in (ids, sizes, values, more)]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    names = [f"{prefix}_{c}" for c in ("ids", "sizes", "values", "more")]
    return vectors.mapInArrow(packed, ", ".join(f"{n} binary" for n in names))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, their carried longs, candidate ids, scores) of each pair of blocks; NaN where there is no score."""
    for batch in batches:
        for row in batch.to_pylist():
            q_ids, q_sizes, more, c_ids, c_sizes = (
                np.frombuffer(row[c], np.int64) for c in ("q_ids", "q_sizes", "q_more", "c_ids", "c_sizes")
            )
            q, c = (np.frombuffer(row[f"{s}_values"]).reshape(len(ids), -1) for s, ids in (("q", q_ids), ("c", c_ids)))
            width = min(q.shape[1], c.shape[1])
            scores = q[:, :width] @ c[:, :width].T
            scores[(q_sizes[:, None] != c_sizes) | (q_ids[:, None] == c_ids)] = np.nan
            yield q_ids, more, c_ids, scores


def _counter(width: int, top: int):
    """Counts of scores per query and bin of `width`, from the query's lower bound on; highest bins only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, low, _, scores in _scored(batches):
            out = []
            for i in range(len(ids)):
                own = scores[i][scores[i] >= low[i]]
                if len(own) > top:
                    own = own[own >= np.partition(own, len(own) - top)[len(own) - top]]
                bins, n = np.unique((own.astype(np.int64) - low[i]) // width, return_counts=True)
                out += zip([int(ids[i])] * len(n), (low[i] + bins * width).tolist(), n.tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], ["vec_id", "low", "n"]
            )

    return count


def _selector(top: int):
    """Vectors that reach their query's bound, and of those tied in one block no more than can rank."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, low, c_ids, scores in _scored(batches):
            out = []
            for i in range(len(ids)):
                at = np.flatnonzero(scores[i] >= low[i])
                at = at[np.lexsort((c_ids[at], -scores[i][at]))[:top]]
                out += zip([int(ids[i])] * len(at), c_ids[at].tolist(), scores[i][at].astype(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], ["query_id", "vec_id", "score"]
            )

    return select


def top_scores(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: the `top` best of `vectors` for each of `queries`.

    Both tables have `vec_id` and `embedding`; each component x counts as floor(256 x), and ties go to the smaller
    `vec_id`. A query has fewer rows if there are fewer candidates. Its own `vec_id` is none, nor is a vector of
    another length. Vectors without id, null ones, and those with a null or non-finite component take no part. A
    repeated row takes a rank of its own; of repeated queries, the smallest vector counts.
    """
    shared_dir(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    queries = queries.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _vectors(batch.column("embedding"))[2]
            norm = float(np.sqrt((values**2).sum(1)).max(initial=0))
            yield pa.RecordBatch.from_arrays([pa.array([norm])], ["norm"])

    norm = vectors.union(queries).select("embedding").mapInArrow(longest, "norm double").agg(F.max("norm")).first()[0]
    bound = math.ceil((norm or 0) ** 2) + 1  # no inner product lies beyond the product of the lengths
    if bound >= EXACT:
        raise ValueError("components are too large for exact scores")
    candidates = _blocks(vectors, "c")
    n_blocks = max(1, math.ceil(queries.count() / BLOCK))

    def against_all(lows: DataFrame) -> DataFrame:
        known = queries.join(lows, "vec_id").repartition(n_blocks)
        return _blocks(known, "q", "low").crossJoin(candidates)

    best = Window.partitionBy("vec_id").orderBy(F.desc("low"))
    lows, width = queries.select("vec_id", F.lit(-bound).cast("long").alias("low")), 2 * bound + 1
    while width > 1:
        width = math.ceil(width / BINS)
        counts = against_all(lows).mapInArrow(_counter(width, top), "vec_id long, low long, n long")
        counts = counts.groupBy("vec_id", "low").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(best.rowsBetween(Window.unboundedPreceding, -1))
        reached = counts.withColumn("above", above).where(f"above is null or above < {top}")
        lows = reached.groupBy("vec_id").agg(F.min("low").alias("low")).checkpoint()
    found = against_all(lows).mapInArrow(_selector(top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_scores(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))
