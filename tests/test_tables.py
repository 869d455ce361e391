"""Generic table operators on made-up rows covering blanks, odd headers and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scriptorium.operators import tables as T


def test_conform_fill_and_drop(spark):
    df = spark.createDataFrame([("1", None, "x"), (" ", "b", "y"), (None, "c", "z")], "id string, a string, extra string")
    got = T.conform_columns(df, ["a", "id", "missing"], fill="")
    assert got.columns == ["a", "id", "missing"]
    assert got.first().missing == ""
    kept = T.drop_blank_keys(df, "id").collect()
    assert [(r.id, r.a) for r in kept] == [("1", "")]
    filled = T.fill_defaults(df, {"a": "none"}, {"kind": "Page"})
    assert [r.a for r in filled.orderBy("extra").collect()] == ["none", "b", "c"]
    assert {r.kind for r in filled.collect()} == {"Page"}
    assert T.rows_missing_value(df, "id").count() == 1


def test_union_and_merge(spark):
    a = spark.createDataFrame([("k1", "1"), (None, "2")], "k string, v string")
    b = spark.createDataFrame([("k1", "x"), (None, "y"), ("k3", "z")], "k string, v string")
    merged = sorted(T.merge_outer(a, b, "k").collect(), key=lambda r: (r.k or "", r.v_x or ""))
    assert [(r.k, r.v_x, r.v_y) for r in merged] == [(None, "2", "y"), ("k1", "1", "x"), ("k3", None, "z")]
    u = T.union_sheets([a.withColumn("only_a", F.lit("a")), b])
    assert u.count() == 5 and u.where(F.col("only_a").isNull()).count() == 3


def test_lookup_one_keeps_misses(spark):
    df = spark.createDataFrame([("r1", " b1 "), ("r2", "zz"), ("r3", None)], "record_id string, bib string")
    dim = spark.createDataFrame([("b1", "Citation")], "record_id string, citation string")
    got = {r.record_id: r.bib_citation for r in T.lookup_one(df, "bib", dim, prefix="bib_").collect()}
    assert got == {"r1": "Citation", "r2": None, "r3": None}


def test_place_by_position_names_blank_items(spark):
    df = spark.createDataFrame(
        [([("a",), ("",), ("c",)], [3, 1, 2])], "items array<struct<label:string>>, pos array<int>"
    )
    got = [x.label for x in df.select(T.place_by_position(F.col("items"), F.col("pos")).alias("x")).first().x]
    assert got == ["Item 1", "c", "a"]


def test_merge_embedded_json_cell_wins(spark):
    df = spark.createDataFrame([('{"mss": "from cell", "note": "n"}', ("own", "keep"))], "cell string, doc struct<mss:string,other:string>")
    schema = StructType([StructField("mss", StringType()), StructField("note", StringType())])
    got = T.merge_embedded_json(df, "cell", schema, "doc").first().doc
    assert (got.mss, got.other, got.note) == ("from cell", "keep", "n")


def test_display_fields(spark):
    df = spark.createDataFrame([("Abbey Arabic 2", "", " 7 ", "12.0"), ("Greek 1", "900", "", "0")],
                               "shelfmark string, date string, delivery string, image_count string")
    got = [tuple(r[-4:]) for r in T.format_display_fields(df, "Manuscript ", "Abbey").collect()]
    assert got == [("Manuscript Arabic 2", "n.d.", "delivery 7", "12"), ("Manuscript Greek 1", "900 CE", "", "")]


def test_zip_parallel_lists(spark):
    from scriptorium.operators.nesting import zip_longest, zip_structs

    df = spark.createDataFrame([(["a", "b"], ["x"], ["1", "2", "3"])], "ids array<string>, labels array<string>, n array<string>")
    r = df.select(
        zip_structs(F.col("ids"), {"label": F.col("labels")}).alias("z"),
        zip_longest({"id": F.col("ids"), "n": F.col("n")}).alias("w"),
    ).first()
    assert [tuple(x) for x in r.z] == [("a", "x"), ("b", None)]
    assert [tuple(x) for x in r.w] == [("a", "1"), ("b", "2"), (None, "3")]


def test_remove_listed_items_keeps_order_empties_and_null_keys(spark):
    from scriptorium.operators.arrays import remove_listed_items

    # Made-up documents: a null key, repeats, a document emptied by the removal, and an empty list.
    docs = spark.createDataFrame(
        [(None, ["a", "b", "a"]), ("f1", ["x", "b", "y"]), ("f2", ["b"]), ("f3", [])], "folder string, items array<string>"
    )
    listed = spark.createDataFrame([(" b ",), ("",), (None,)], "name string")
    got = {r.folder: (r.items, r.removed) for r in remove_listed_items(docs, "folder", "items", listed, "name").collect()}
    assert got == {None: (["a", "a"], 1), "f1": (["x", "y"], 1), "f2": ([], 1), "f3": ([], 0)}
