"""Works, search entries, missing images and sheets, on the test tables and on small rows made up here."""

from __future__ import annotations

import csv
import random
from pathlib import Path

from scriptorium.operators.groups import linked_groups
from scriptorium.plans import pages, works
from tests.oracle import assert_same_rows


def _tables(spark, folder: Path, **tables: tuple[str, list]) -> str:
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_works_by_manuscript(spark, data_dir):
    assert_same_rows(works.works_by_manuscript(spark, data_dir), data_dir, works.WORKS_BY_MANUSCRIPT_SQL)


def test_manuscripts_that_belong_together(spark, data_dir):
    assert_same_rows(works.group_dispersed_manuscripts(spark, data_dir), data_dir, works.GROUP_DISPERSED_MANUSCRIPTS_SQL)


def test_manuscripts_by_agent(spark, data_dir):
    assert_same_rows(works.manuscripts_by_agent(spark, data_dir), data_dir, works.MANUSCRIPTS_BY_AGENT_SQL)


def test_groups_follow_long_chains(spark):
    order = list(range(70))
    random.Random(1).shuffle(order)
    links = [(f"n{a:02}", f"n{b:02}") for a, b in zip(order, order[1:])] + [("x", "y"), ("y", "x"), ("z", "z"), (None, "x")]
    found = linked_groups(spark.createDataFrame(links, "one string, other string")).collect()
    assert {r.node: r.root for r in found} == {f"n{i:02}": "n00" for i in order} | {"x": "x", "y": "x"}


def test_missing_page_images(spark, data_dir):
    assert_same_rows(pages.missing_page_images(spark, data_dir), data_dir, pages.MISSING_PAGE_IMAGES_SQL)


def test_gaps_between_folio_images(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pages, "SIDES_PER_BLOCK", 2)
    names = ["sld_1_1_f_002r.tif", "sld_1_2_f_2r.tif", "sld_1_1_f_9v.tif", "sld_1_1_f_0r.tif", "sld_1_1_a_4r.tif", "x_1_1_f_5r.tif"]
    folder = _tables(spark, tmp_path, asset_files=("folder string, file_name string", [("a", n) for n in names]))
    found = sorted(tuple(r) for r in pages.missing_page_images(spark, folder).collect())
    assert found == [("a", "1r", "1v", 2, None), ("a", "2v", "9r", 14, "sld_1_2_f_2r.tif")]


def test_image_counts_by_hand(spark):
    ms = spark.createDataFrame(
        [("m1", " arabic 12", "2.0"), ("m2", "Arabic 13", "x"), ("m3", "Arabic 12", "3"), ("m4", "Greek 1", "1")],
        "record_id string, shelfmark string, image_count string",
    )
    deliveries = spark.createDataFrame([("arabic_0012 ",), ("arabic_0013",)], "folder_name string")
    counts = spark.createDataFrame([("arabic_0012", False, 2), ("arabic_0013", True, None)], "folder string, failed boolean, pages long")
    rows = sorted(tuple(r) for r in pages.compare_image_counts(ms, deliveries, counts).collect())
    assert rows == [
        ("m1", "arabic_0012", 2, 2, True), ("m2", "arabic_0013", None, 0, None), ("m3", "arabic_0012", 3, 2, False),
    ]


def test_prefix_needs_a_blank_behind_it(spark, tmp_path):
    lines = [(1, "f", "a.tif", 1, "Source: Arabic 12"), (1, "f", "a.tif", 2, "Title: Arabic 123 f. 1"), (2, "f", "b.tif", 1, "Title: Arabic 12  f. 2")]
    folder = _tables(spark, tmp_path, image_tags=("file_id long, folder string, file_name string, line_no int, line string", lines))
    assert {r.file_id: r.title for r in pages.strip_title_prefix(spark, folder).collect()} == {1: "Arabic 123 f. 1", 2: "f. 2"}


def test_page_sheets_hold_every_page(spark, small_dir):
    lines = pages.page_sheet_files(spark, small_dir)
    manifest = pages.build_page_manifest(spark, small_dir)
    wanted = sorted((f"{r.folder}.csv", r.item_sequence, r.title) for r in manifest.collect())
    assert sorted((r.sheet, r.item_sequence, r.title) for r in lines.collect()) == wanted


def test_search_entries(spark, data_dir):
    found = {r.record_id: r for r in works.manuscript_search_index(spark, data_dir).collect()}
    carried = works.works_by_manuscript(spark, data_dir).where("record_id is not null and pref_title is not null").collect()
    assert all(r.pref_title.strip() in found[r.record_id].work for r in carried if r.record_id in found and r.pref_title.strip())
    assert all(list(getattr(r, f)) == sorted(set(getattr(r, f)), key=str.encode) for r in found.values() for f in works.FACETS)
