"""Derive columns from whole texts in Arrow batches, and draw bounded samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewise.llm.words import slices


def add_columns(
    docs: DataFrame, added: str, make: Callable[[pa.RecordBatch], Sequence[pa.Array]], text: str = "text"
) -> DataFrame:
    """`docs` with the columns `added` (a DDL string) that `make` derives from batches; it replaces columns so named."""
    new = StructType.fromDDL(added)
    rest = docs.drop(*new.names)
    names = [*rest.columns, *new.names]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part)], names)

    return rest.mapInArrow(rows, StructType([*rest.schema.fields, *new.fields]))


def unused_name(rows: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `rows` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sample(docs: DataFrame, n: int, order: Column | None = None) -> DataFrame:
    """The rows of the `n` documents lowest in `order`, by default a hash of `doc_id`: an even, repeatable sample."""
    order = F.xxhash64("doc_id") if order is None else order
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(order).alias("order"))
    return docs.join(F.broadcast(ids.orderBy("order", "doc_id").limit(n).select("doc_id")), "doc_id")
