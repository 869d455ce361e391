"""Intermediate results kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scriptorium.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared root and read it back.

    This cuts the lineage without tying the rows to one executor, and the
    planner then knows the size of the table from its files.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
