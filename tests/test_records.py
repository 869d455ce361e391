"""Nested record documents: pruned, one per record, and consistent with the flat jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from scriptorium.operators.documents import prune


def _empty_values(v, path="$"):
    if v is None:
        yield path
    elif isinstance(v, dict):
        if not v:
            yield path
        for k, x in v.items():
            yield from _empty_values(x, f"{path}.{k}")
    elif isinstance(v, list):
        if not v:
            yield path
        for i, x in enumerate(v):
            if x == "":
                yield f"{path}[{i}]"
            yield from _empty_values(x, f"{path}[{i}]")


def test_prune_is_idempotent_and_keeps_false_and_blank_fields(spark):
    # Made-up nested values with empties at every level.
    df = spark.createDataFrame(
        [({"a": None, "b": [], "c": [{"x": None}], "d": False, "e": "", "f": ["", "y", None]},)],
        "v struct<a:string,b:array<string>,c:array<struct<x:string>>,d:boolean,e:string,f:array<string>>",
    )
    t = df.schema["v"].dataType
    once = df.select(prune(F.col("v"), t).alias("v"))
    twice = once.select(prune(F.col("v"), t).alias("v"))
    got = json.loads(once.select(F.to_json("v")).first()[0])
    assert got == {"d": False, "e": "", "f": ["y"]}
    assert once.collect() == twice.collect()
