"""Read input and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacewise.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table (Parquet) of a data folder, read with its declared schema.

    A declared schema skips footer inference and keeps column types stable;
    Parquet column pruning and filter pushdown still apply.
    """
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
