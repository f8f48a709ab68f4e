"""Pack tokenized documents into training sequences of a fixed capacity with little waste.

Best-fit packing looks at lengths only, and documents of one length are interchangeable. So the packing is planned
over the histogram of lengths, which has at most `capacity` rows whatever the corpus size, and each document then
takes the planned slot with its rank among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.tokens import default_tokenizer, tokenizer
from pacewise.llm.words import slices
from pacewise.operators.ordering import global_prefix_sum
from pacewise.session import shared_dir

CAPACITY = 2048
END_ID = 0
PLAN = "length long, rank_from long, n long, per_sequence long, first_sequence long, first_offset long"


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for `counts[length]` items of each length, longest first, each into the fullest sequence with room.

    A row (see PLAN) places `n` items from rank `rank_from` on: `per_sequence` after one another in each of the
    consecutively numbered sequences. Equal sequences are kept as one group, so the work follows the number of
    different lengths and not the number of items.
    """
    plan, groups, rooms, made = [], defaultdict(list), [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                leave(capacity, made, n)
                made += n
                continue
            room = rooms[at]
            first, n = groups[room].pop()
            if not groups[room]:
                rooms.pop(at)
            per = min(room // length, left)
            used = min(n, left // per)
            plan.append((length, rank, used * per, per, first, capacity - room))
            leave(room, first + used, n - used)
            leave(room - per * length, first, used)
            rank += used * per
            left -= used * per
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces of 1 to `capacity` tokens (`doc_id`, `piece`, `length`).

    (`doc_id`, `piece`) should be unique. An empty table stays empty. The same pieces give the same packing.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    before = [(n, sum(counts[m] for m in counts if m < n)) for n in counts]
    starts = spark.createDataFrame(before, "length long, shorter long")
    ranked = (
        global_prefix_sum(pieces, ["length", "doc_id", "piece"], name="position")
        .join(F.broadcast(starts), "length")
        .withColumn("rank", F.col("position") - F.col("shorter"))
    )
    slot = F.col("rank") - F.col("rank_from")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((slot >= 0) & (slot < F.col("n")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def _pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of the pieces of one document: all full but the first, which holds the remainder."""
    first = len(ids) % capacity or min(len(ids), capacity)
    for start, stop in zip([0, *range(first, len(ids), capacity)], range(first, len(ids) + 1, capacity)):
        yield start, ids[start:stop]


def _document_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    encode = tokenizer(path).ids
    for text in texts.to_pylist():
        yield np.append(encode(text or ""), END_ID).astype("<u4")


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document (`doc_id`, `text`): its token ids and an end id, cut only beyond `capacity`.

    `start` counts the document's ids before a piece; `ids_crc32` is a checksum of the piece's ids as little-endian
    unsigned 32-bit numbers. A null text is empty: one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [
                    (doc, k, start, len(ids), zlib.crc32(ids.tobytes()))
                    for doc, whole in zip(part.column("doc_id").to_pylist(), _document_ids(part.column("text"), path))
                    for k, (start, ids) in enumerate(_pieces(whole, capacity))
                ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequence_tokens(docs: DataFrame, placed: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: `sequence_id` and its token `ids`, at most `capacity` of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [
                    (doc, k, ids.tolist())
                    for doc, whole in zip(part.column("doc_id").to_pylist(), _document_ids(part.column("text"), path))
                    for k, (_, ids) in enumerate(_pieces(whole, capacity))
                ]
                kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "ids"]
                )

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, ids array<int>"
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        placed.join(ids, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.flatten(parts["ids"]).alias("ids"))
    )


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(token_pieces(docs, path, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
