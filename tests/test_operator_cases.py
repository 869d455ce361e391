"""Small worked cases for the operators, one per rule, on made-up values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from scriptorium.functions.lists import split_nested
from scriptorium.functions.text import (
    strip_folio_zeros,
)
from scriptorium.operators.assets import number_within_groups
from scriptorium.operators.documents import pruned_json
from scriptorium.operators.nesting import zip_structs
from scriptorium.operators.tables import merge_outer, place_by_position
from scriptorium.plans.entries import quoted_items
from scriptorium.plans.pages import smallest_containing_path
from scriptorium.plans.references import sorted_slots


def _one(spark, expr, schema="x string", value=("",)):
    return spark.createDataFrame([value], schema).select(expr.alias("r")).first().r


def test_lists(spark):
    assert _one(spark, quoted_items("x"), value=('a, "b, c", ,d',)) == ["a", "b, c", "d"]
    assert _one(spark, split_nested("x"), value=("red#black|~|brown",)) == [["red", "black"], ["brown"]]
    got = _one(spark, zip_structs(F.array(F.lit("x"), F.lit("y")), {"label": F.array(F.lit("X"))}))
    assert [tuple(g) for g in got] == [("x", "X"), ("y", None)]


def test_pruning_keeps_false_and_empty_text(spark):
    df = spark.createDataFrame(
        [((None, [(None,), (None,)], False, ""),)], "v struct<a:string,b:array<struct<x:string>>,c:boolean,d:string>"
    )
    assert json.loads(df.select(pruned_json(df, "v")).first()[0]) == {"c": False, "d": ""}


def test_orderings(spark):
    ranks = _one(spark, sorted_slots(F.lit(3), F.array(F.lit(8), F.lit(4), F.lit(6)), {}))
    assert [r.pos for r in ranks] == [1, 2, 0]  # positions in rank order: 4, 6, 8
    items = F.array(F.lit("a"), F.lit("b"), F.lit("c"))
    by_seq = _one(spark, sorted_slots(F.lit(3), F.array(F.lit(10), F.lit(2), F.lit(2)), {"v": items}))
    assert [r.v for r in by_seq] == ["b", "c", "a"]
    by_override = _one(spark, sorted_slots(F.lit(3), F.array(F.lit(1), F.lit(3), F.lit(2)), {"v": items}))
    assert [r.v for r in by_override] == ["a", "c", "b"]
    placed = _one(spark, place_by_position(
        F.array(F.struct(F.lit("p").alias("id"), F.lit(None).cast("string").alias("label")),
                F.struct(F.lit("q").alias("id"), F.lit(None).cast("string").alias("label"))),
        F.array(F.lit(2), F.lit(1)),
    ))
    assert [(x.id, x.label) for x in placed] == [("q", "Item 1"), ("p", "Item 2")]


def test_pages_and_joins(spark):
    files = spark.createDataFrame([("f", "chart.tif"), ("f", "sld_b.tif"), ("f", "sld_a.tif")], "folder string, name string")
    got = number_within_groups(files, "folder", [~F.col("name").startswith("sld"), F.col("name")], "n")
    assert sorted((r.name, r.n) for r in got.collect()) == [("chart.tif", 3), ("sld_a.tif", 1), ("sld_b.tif", 2)]
    paths = spark.createDataFrame([("/m/11.tif",), ("/n/1.tif",)], "path string")
    wanted = spark.createDataFrame([("1.tif",)], "wanted string")
    assert smallest_containing_path(wanted, paths).first().path == "/m/11.tif"
    left = spark.createDataFrame([(None, "l0"), ("a", "l1")], "k string, v string")
    right = spark.createDataFrame([(None, "r0"), ("b", "r1")], "k string, v string")
    assert merge_outer(left, right, "k").count() == 3


def test_json_with_text_behind_it_is_not_valid(spark):
    from scriptorium.functions.text import parse_one_json

    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} trailing',), ("{}, {}",), ("",)], "t string")
    assert [r.ok for r in rows.select(parse_one_json("t").isNotNull().alias("ok")).collect()] == [True, False, False, False]


def test_an_open_date_range_has_no_end(spark):
    from pyspark.sql import functions as F

    from scriptorium.functions.text import iso_bounds

    before, after = iso_bounds(F.lit("0900/"))
    assert spark.range(1).select(before, after).first() == ("0900", None)
