"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is written before the next one reads it.
So a lost executor repeats a part of one stage, never the whole run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.contamination import SEED, find_leaks
from pacewise.llm.language import detect, fit
from pacewise.llm.near_duplicates import near_duplicates
from pacewise.llm.packing import pack_documents
from pacewise.llm.personal_data import fit as fit_personal_data
from pacewise.llm.personal_data import redact
from pacewise.llm.tokens import default_tokenizer
from pacewise.session import shared_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def keeps_columns(stage: Stage) -> Stage:
    """Columns beyond those of `documents` go through the stage under names that nothing in it can use, and come back."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = {c: f"carried column {i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        out = stage(spark, docs.withColumnsRenamed(names), data_dir)
        return out.withColumnsRenamed({new: old for old, new in names.items()})

    return run


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language at all: null texts and those without a letter go. A missing `lang` is filled in.

    If no document has a `lang` to learn from, it is filled in as `und`.
    """
    found = detect(docs.where(F.col("text").rlike(r"\p{L}")), fit(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@keeps_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest `doc_id`; repeated rows become one.

    Different texts under one `doc_id` all stay, unless that `doc_id` is a copy of another one.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    unnumbered = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.join(copies, "doc_id", "left_anti").withColumns({"_row": unnumbered, "_text": F.sha2("text", 256)})
    return kept.dropDuplicates(["doc_id", "_row", "_text"]).select(*docs.columns)


@keeps_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; a shorter one may fill a line by chance."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).where(~F.exists("leaks", lambda leak: leak["n_words"] >= SEED)).select(*docs.columns)


@keeps_columns
def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs, fit_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` of a data folder; stage results are written to the cluster's shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
