"""Prefix trie of conversations: which openings many conversations share, and what storing each only once saves.

Every node of the trie is a distinct sequence of first turns. Identical conversations collapse into one sequence with a
weight; an anti-join drops the sequences that only begin another one, which leaves the leaves; and the nodes are the
weighted prefixes of all sequences. Turns travel as hashes: a prefix is named by the xor of the hashes of its turns, each
mixed with its place, so that running totals give all prefixes of a conversation without gathering its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacewise.session import shared_dir

#: A rebuilt conversation opens with up to three turns of the first conversation of its block of twenty.
BLOCK, OPENINGS = 20, 4
#: So many ids are written as one string before the list of a node's ids is hashed.
IDS = 1000
NODE = ["depth", "a", "b"]
NODE_DDL = "depth long, a long, b long"


def running(rows: DataFrame, key: str, order: list[str], sums: dict[str, str], xors: dict[str, str]) -> DataFrame:
    """Adds running totals within `key`: each new name in `sums` and `xors` totals the long column that it maps to.

    A key may have any number of rows. They are sorted into ranges, totalled within each range, and continued from the
    ranges before. Only the first key of a range can have begun earlier, so at most one row a range is carried over.
    """
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    makers = {n: (F.sum, c) for n, c in sums.items()} | {n: (F.bit_xor, c) for n, c in xors.items()}
    so_far = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_range", key).agg(F.lit(1).alias("_one"), *[f(c).alias(f"_{n}") for n, (f, c) in makers.items()])
    carried = parts.withColumns(
        {"_one": F.max("_one").over(earlier), **{f"_{n}": f(f"_{n}").over(earlier) for n, (f, _) in makers.items()}}
    ).where("_one is not null")
    local = ranged.withColumns({n: f(c).over(so_far) for n, (f, c) in makers.items()})
    both = local.join(F.broadcast(carried), ["_range", key], "left").fillna(0, [f"_{n}" for n in makers])
    added = {n: F.col(n) + F.col(f"_{n}") for n in sums} | {n: F.col(n).bitwiseXOR(F.col(f"_{n}")) for n in xors}
    return both.withColumns(added).select(*rows.columns, *makers)


def rebuilt(conversations: DataFrame) -> DataFrame:
    """`conv_id`, `depth` (from 1), `words`, `a`, `b`: the turns of all rebuilt conversations; turns are two hashes.

    Conversation c opens with the first h turns of the first conversation of its block, with h = crc32(c) % 4, and goes
    on with its own turns after its first h. One row with depth 0 stands for each conversation itself.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.lit(1).cast("long").alias("one"),
    )
    turns = running(hashed, "conv_id", ["turn", "a", "b"], {"at": "one"}, {}).checkpoint()
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    known = sizes.select(
        "conv_id",
        (F.col("conv_id") - F.col("conv_id") % BLOCK).alias("first_id"),
        (F.crc32(F.col("conv_id").cast("string")) % OPENINGS).alias("h"),
    )
    firsts = sizes.where(f"conv_id % {BLOCK} = 0").select(F.col("conv_id").alias("first_id"), F.col("size").alias("given"))
    known = known.join(firsts, "first_id", "left").withColumn("given", F.least("h", F.coalesce("given", F.lit(0))))
    openings = turns.where(f"conv_id % {BLOCK} = 0 and at < {OPENINGS}").withColumnRenamed("conv_id", "first_id")
    columns = ["conv_id", "depth", "words", "a", "b"]
    return (
        known.join(openings, "first_id").where("at <= h").withColumn("depth", F.col("at")).select(columns)
        .union(turns.join(known, "conv_id").where("at > h").withColumn("depth", F.expr("at - h + given")).select(columns))
        .union(known.selectExpr("conv_id", "0L AS depth", "0L AS words", "0L AS a", "0L AS b"))
    )


def _id_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as strings of up to `IDS` comma-joined ids, with the first id of each."""
    for batch in batches:
        out = []
        for node, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[:3]):
            ids = [r[3] for r in rows]
            out += [(*node, ids[i], ",".join(map(str, ids[i : i + IDS]))) for i in range(0, len(ids), IDS)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*NODE, "conv_id", "ids"])


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's strings of ids, which arrive in order; no list is ever held as a whole."""

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    node, state = None, hashlib.sha256()
    for batch in batches:
        for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if own == node:
                state.update(b",")
            else:
                if node:
                    yield row()
                node, state = own, hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield row()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations (see `rebuilt`), the textless root included.

    `conv_id` (smallest conversation that starts with the node), `depth`, `parent_conv_id`, `n_convs`, `n_children`,
    `n_leaves` (childless nodes below, or the node itself), `saved_tokens` (words that needn't be stored again for the
    conversations that share the node and all below it) and `ends_sha256` (hash of the ids that end at the node).

    Turns are ordered by `turn`, null first; of turns with the same number the order is fixed but arbitrary, and repeated
    rows are turns of their own. Null roles and texts count as empty, rows without `conv_id` not at all. Without
    conversations there is no node. Other columns play no part.
    """
    shared_dir(conversations.sparkSession)
    mixed = rebuilt(conversations).withColumns(
        {c: F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", c)) for c in ("a", "b")}
    )
    own = mixed.withColumnsRenamed({"a": "turn_a", "b": "turn_b"})
    prefixes = running(own, "conv_id", ["depth"], {}, {"a": "turn_a", "b": "turn_b"}).withColumns(
        {"up_a": F.col("a").bitwiseXOR(F.col("turn_a")), "up_b": F.col("b").bitwiseXOR(F.col("turn_b"))}
    ).drop("turn_a", "turn_b").checkpoint()

    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*").checkpoint()
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    continued = prefixes.where("depth > 0").selectExpr("depth - 1 AS depth", "up_a AS a", "up_b AS b").distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weights = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left").fillna(0, ["leaf"])
    paths = prefixes.join(weights, "conv_id").checkpoint()

    nodes = paths.groupBy(*NODE, "up_a", "up_b", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")
    ).checkpoint()
    # A node's smallest conversation stands for it, so that each node below another is counted on one path only.
    spared = nodes.select("conv_id", "depth", (F.col("words") * (F.col("n_convs") - 1)).alias("spared"))
    counted = paths.select("conv_id", *NODE, (-F.col("depth")).alias("height")).join(spared, ["conv_id", "depth"], "left")
    below = running(counted.fillna(0, ["spared"]), "conv_id", ["height"], {"saved_tokens": "spared"}, {})
    saved = below.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    parents = nodes.selectExpr("depth + 1 AS depth", "a AS up_a", "b AS up_b", "conv_id AS parent_conv_id")
    ordered = whole.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id")
    strings = ordered.mapInArrow(_id_strings, f"{NODE_DDL}, conv_id long, ids string")
    strings = strings.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    ends = strings.mapInArrow(_list_hashes, f"{NODE_DDL}, ends_sha256 string")
    return (
        nodes.join(parents, ["depth", "up_a", "up_b"], "left")
        .join(saved, NODE)
        .join(children.agg(F.count("*").alias("n_children")), NODE, "left")
        .join(ends, NODE, "left")
        .fillna(0, ["n_children"])
        .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
