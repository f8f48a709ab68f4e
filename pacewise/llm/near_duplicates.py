"""Near-duplicate documents: groups linked by a Jaccard similarity of word shingles of 0.75 or more.

1. Documents with equal shingle sets count as one from the start.
2. MinHash bands give buckets, and buckets that share a document join into a cluster. Documents of different clusters
   share no band; at the threshold that befalls one pair in 400,000.
3. Within a cluster, pairs are compared in batches of 64 hashes, of which two bits each are read. A pair is dropped as
   soon as the posterior probability that it reaches the threshold falls below `MISS`; survivors are compared by their
   whole hashes, then verified on their full sets. Documents that a verified chain of links already joins need no
   further comparison.
4. The verified links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.components import connected_components
from pacewise.llm.words import Words, mix, runs, slices
from pacewise.session import shared_dir

SHINGLE = 5
THRESHOLD = (75, 100)
BANDS, ROWS = 48, 5
MISS = 1e-9
#: Shingles that one block of a cluster holds; larger clusters are compared block by block.
BLOCK_SHINGLES = 2_000_000
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one non-empty set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 8192):
        np.minimum(out, np.multiply.outer(_FACTORS, high[at : at + 8192]).min(1), out=out)
    return out


def _bands(sign: np.ndarray) -> np.ndarray:
    """One bucket key for each band."""
    rows = sign.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key + rows[:, k])
    return key.view(np.int64)


def least_matches(n: int, chance: float = 0, miss: float = MISS) -> int:
    """Equal hashes among n that keep a pair: with fewer, it reaches the threshold with probability below `miss`.

    Hashes of different shingles are equal by `chance`, so a pair of similarity s has equal ones at a rate of
    s + (1 - s) * chance. From a uniform prior over these rates, m equal hashes of n leave a Beta(m + 1, n - m + 1)
    distribution above `chance`, whose upper tails are binomial sums.
    """

    def tails(p: float) -> Iterator[float]:
        return accumulate(comb(n + 1, i) * p**i * (1 - p) ** (n + 1 - i) for i in range(n + 2))

    least = THRESHOLD[0] / THRESHOLD[1]
    above = zip(tails(least + (1 - least) * chance), tails(chance))
    return next(m for m, (near, every) in enumerate(above) if near >= miss * every)


def sketch(signs: np.ndarray) -> np.ndarray:
    """Two bits of each hash, for quick comparison: (batch of 64 hashes, bit, set) words."""
    bits = (signs * np.uint32(0x9E3779B1)) >> np.uint32(30)
    bits = np.pad(np.stack([bits & 1, bits >> 1]).astype(np.uint8), ((0, 0), (0, 0), (0, -signs.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=2).view(np.uint64).transpose(2, 0, 1))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted distinct sets reach the threshold."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * THRESHOLD[1] >= (len(a) + len(b) - both) * THRESHOLD[0]


_HASHES = BANDS * ROWS
#: Equal hashes that keep a pair after each batch of the sketch, and by all whole hashes.
_SKETCH_LEAST = [least_matches(min(n, _HASHES), 1 / 4) for n in range(64, _HASHES + 64, 64)]
_LEAST = least_matches(_HASHES)


def linked(sets: list[np.ndarray], side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Verified links that join all sets which links join; with `side`, links between its two values only."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    signs = np.array([signature(s) for s in sets])
    words, group = sketch(signs), np.arange(len(sets))
    first_side = None if side is None else side[order] == side.min()
    left, right = (order, order) if side is None else (order[first_side], order[~first_side])
    others, sizes = words[:, :, right], np.array([len(sets[j]) for j in right])
    for at, i in enumerate(left.tolist()):
        size = len(sets[i])
        first = at + 1 if side is None else np.searchsorted(sizes, -(-size * THRESHOLD[0] // THRESHOLD[1]))
        stop = np.searchsorted(sizes, size * THRESHOLD[1] // THRESHOLD[0], "right")
        rest, unequal = slice(first, stop), 0
        for k, least in enumerate(_SKETCH_LEAST):
            differ = (others[k, 0, rest] ^ words[k, 0, i]) | (others[k, 1, rest] ^ words[k, 1, i])
            unequal = unequal + np.bitwise_count(differ).astype(np.int16)
            keep = np.flatnonzero(unequal <= min(64 * k + 64, _HASHES) - least)
            rest, unequal = keep + first if k == 0 else rest[keep], unequal[keep]
        rest = right[rest]
        rest = rest[group[rest] != group[i]]
        equal = (signs[rest] == signs[i]).sum(1)
        for j in rest[np.argsort(-equal, kind="stable")][: np.count_nonzero(equal >= _LEAST)].tolist():
            if group[j] != group[i] and similar(sets[i], sets[j]):
                group[group == group[j]] = group[i]
                yield i, j


def _sets(docs: DataFrame, carried: list[str], made: str, make) -> DataFrame:
    """Rows with the `carried` long columns and what `make` derives from each text's shingle set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = make(list(Words(part.column("text"), lower=True).shingle_sets(SHINGLE)))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, carried), *columns.values()], [*carried, *columns]
                )

    return docs.select(*carried, F.col("text").cast("string")).mapInArrow(
        rows, ", ".join([f"{c} long" for c in carried] + [made])
    )


def _fingerprints(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    return {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "sum": pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
        "mixed": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
        "bands": pa.array([_bands(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
    }


def _whole(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    return {"shingles": pa.array([s.tobytes() for s in sets], pa.binary())}


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for task in runs(batches, ["cluster", "low", "high"]):
        ids = task.column("doc_id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in task.column("shingles").to_pylist()]
        low, high = task.column("low")[0].as_py(), task.column("high")[0].as_py()
        pairs = [*linked(sets, None if low == high else task.column("block").to_numpy())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["u", "v"]
        )


def verified_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (`u`, `v`) that join all documents of a cluster (`doc_id`, `n_shingles`, `cluster`) which links join.

    A cluster is dealt into blocks by a hash of the id, and every two blocks meet in one task. So a task's memory
    follows the block size, and it returns fewer links than it has documents.
    """
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")
    )
    members = clusters.join(sizes, "cluster").select(
        "doc_id", "cluster", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    )
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    sets = _sets(texts, ["doc_id", "cluster", "blocks", "block"], "shingles binary", _whole)
    tasks = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "cluster", "block", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    keys = ["cluster", "low", "high"]
    return tasks.repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(_links, "u long, v long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """`n_shingles`, `component_id` and `kept` of each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest `doc_id` that links reach, the row's own included; `kept` marks that document.
    Texts are compared by their distinct five-word shingles, A-Z in lower case. A shorter text is one shingle. Null,
    empty and blank texts have none and link with nothing. Repeated rows stay and share their result; a row without
    `doc_id` has no `component_id` and is kept. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    kinds = "n_shingles long, sum long, mixed long, bands array<long>"
    prints = _sets(docs, ["doc_id"], kinds, _fingerprints).checkpoint()
    same = ["n_shingles", "sum", "mixed"]
    texts = prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))

    first = prints.join(texts.select("first", *same), same).where("doc_id = first")
    banded = first.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last")).where("v < last")
    edges = banded.join(shared, "bucket").where("doc_id <> v").select(F.col("doc_id").alias("u"), "v")
    clusters = connected_components(edges)
    clusters = clusters.union(clusters.select("component", "component")).distinct().toDF("doc_id", "cluster")
    sizes = first.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))

    groups = connected_components(verified_links(docs, clusters.join(sizes, "doc_id")))
    texts = texts.join(groups, texts["first"] == groups["id"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return prints.join(texts, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
