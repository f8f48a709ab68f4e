"""Exact duplicates by a tree merge of sorted digest runs, in built-in functions only.

Each input partition is one run: its documents reduced to digests, each with the document to keep and a count. In every
round, groups of `FAN_IN` runs meet, equal digests become one entry, and the result is one run, until a single run is
left. Spark merges by sorting: an entry carries a pair (`doc_id`, row), which its aggregates can only combine in sorted
order. Then the answer goes back down the same tree. So however many copies a text has, no task sees more of them than
one run holds, or one entry for each of `FAN_IN` runs.

Documents only count as equal if a SHA-256, a second hash of another kind and the length agree, at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.session import shared_dir

FAN_IN = 32
DIGEST = ["_sha", "_hash", "_bytes"]

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`: one row for each row of `docs`.

    Texts are equal if they are identical once A-Z are lower-cased; null counts as empty. Of equal texts the row with the
    largest `doc_id` is kept. A null `doc_id` ranks below all others; of repeated rows exactly one is kept. Columns other
    than `doc_id` and `text` play no part.
    """
    shared_dir(docs.sparkSession)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce("text", F.lit("")), upper, upper.lower())
    hashed = docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        F.unhex(F.sha2("_text", 256)).alias("_sha"),
        F.xxhash64("_text").alias("_hash"),
        F.octet_length("_text").alias("_bytes"),
        F.spark_partition_id().alias("_run"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = hashed.checkpoint()  # runs and row numbers must stay what they are
    runs = rows.groupBy("_run", *DIGEST).agg(
        F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count("*").alias("group_size")
    )
    levels = [runs.checkpoint()]
    n_runs = 1 + (rows.agg(F.max("_run")).first()[0] or 0)
    while n_runs > 1:
        merged = levels[-1].groupBy((F.col("_run") / FAN_IN).cast("int").alias("_run"), *DIGEST).agg(
            F.max("_keep").alias("_keep"), F.sum("group_size").alias("group_size")
        )
        levels.append(merged.checkpoint())
        n_runs = -(-n_runs // FAN_IN)
    found = levels.pop()
    while levels:
        below = levels.pop().select((F.col("_run") / FAN_IN).cast("int").alias("_up"), F.col("_run").alias("_own"), *DIGEST)
        found = below.join(found.withColumnRenamed("_run", "_up"), ["_up", *DIGEST]).drop("_up")
        found = found.withColumnRenamed("_own", "_run")
    return rows.join(found, ["_run", *DIGEST]).select(
        "doc_id",
        F.col("_keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
