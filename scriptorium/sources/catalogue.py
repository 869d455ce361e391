"""Catalogue tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan lazily."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several tables by name."""
    return {n: read_table(spark, data_dir, n) for n in names}
