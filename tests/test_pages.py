"""Page jobs against their equivalent SQL, plus the skew-safe numbering and file search."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scriptorium.operators.assets import number_within_groups
from scriptorium.plans import pages as P
from tests.oracle import assert_same_rows

CASES = [
    (P.route_folders, P.ROUTE_FOLDERS_SQL),
    (P.match_deliveries, P.MATCH_DELIVERIES_SQL),
    (P.pivot_image_tags, P.PIVOT_IMAGE_TAGS_SQL),
    (P.quarantine_folders, P.QUARANTINE_FOLDERS_SQL),
    (P.impute_folder_source, P.IMPUTE_FOLDER_SOURCE_SQL),
    (P.folders_with_blank_titles, P.FOLDERS_WITH_BLANK_TITLES_SQL),
    (P.board_coverage, P.BOARD_COVERAGE_SQL),
    (P.strip_title_prefix, P.STRIP_TITLE_PREFIX_SQL),
    (P.derive_page_titles, P.DERIVE_PAGE_TITLES_SQL),
    (P.classify_page_ranges, P.CLASSIFY_PAGE_RANGES_SQL),
    (P.rebase_paths, P.REBASE_PATHS_SQL),
    (P.exclude_color_targets, P.EXCLUDE_COLOR_TARGETS_SQL),
    (P.duplicate_file_listings, P.DUPLICATE_FILE_LISTINGS_SQL),
    (P.folders_changed_after_delivery, P.FOLDERS_CHANGED_AFTER_DELIVERY_SQL),
    (P.number_pages, P.NUMBER_PAGES_SQL),
    (P.skip_sample_shots, P.SKIP_SAMPLE_SHOTS_SQL),
    (P.build_page_manifest, P.BUILD_PAGE_MANIFEST_SQL),
    (P.page_manifest_errors, P.PAGE_MANIFEST_ERRORS_SQL),
    (P.delivery_summary, P.DELIVERY_SUMMARY_SQL),
    (P.duplicate_page_titles, P.DUPLICATE_PAGE_TITLES_SQL),
    (P.rebuild_changed_manifests, P.REBUILD_CHANGED_MANIFESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_numbering_spreads_a_hot_group(spark):
    # One made-up group holds most rows; numbering must stay gap-free and ordered.
    rows = [("hot", f"n{i:05d}") for i in range(3000)] + [("cold", f"c{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, name string").repartition(5)
    got = number_within_groups(df, "g", [F.col("name")], "seq").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.name, r.seq))
    for g, items in by_group.items():
        items.sort()
        assert [s for _, s in items] == list(range(1, len(items) + 1)), g


def test_containment_search_is_exact(spark):
    # Made-up names and paths: substrings inside segments, across a '/', short names, misses.
    paths = spark.createDataFrame(
        [("/m/x/a.tif",), ("/m/a/ba.tif",), ("/m/sld_001_f_1r.tif",), ("/m/q/Thumbs.db",), ("/m/qq/Thumbs.db",)],
        "path string",
    )
    wanted = spark.createDataFrame(
        [("a.tif",), ("sld_001_f_1r.tif",), ("Thumbs.db",), ("zzzzzzzzzz",), ("q",), ("x/a.tif",), ("m/q",)],
        "wanted string",
    )
    got = {(r.wanted, r.path) for r in P.smallest_containing_path(wanted, paths).collect()}
    all_paths = [r.path for r in paths.collect()]
    brute = set()
    for (w,) in [tuple(r) for r in wanted.collect()]:
        hits = [p for p in all_paths if w in p]
        if hits:
            brute.add((w, min(hits)))
    assert got == brute


def test_containment_search_at_every_length(spark):
    # Made-up names: every piece of a path's last part, and the same with a letter changed.
    names = ["sld_gr_001_f_12r.tif", "sld_gr_001_f_12v.tif", "aaaaaaaaaaaaaaaaaaaaaaaa", "\u0721\u072b\u071d\u071a\u0710 \U0001d11e codex.tif"]
    paths = [f"/m/{i}/{n}" for i, n in enumerate(names)]
    pieces = {n[i:j] for n in names for i in range(len(n)) for j in range(i + 1, len(n) + 1)}
    wanted = sorted(pieces | {p[:-1] + "#" for p in pieces} | {"#" + p for p in pieces})
    found = P.smallest_containing_path(
        spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(p,) for p in paths], "path string")
    )
    assert {tuple(r) for r in found.collect()} == {(w, min(p for p in paths if w in p)) for w in wanted if any(w in p for p in paths)}


def test_candidates_stay_few_as_paths_grow(spark):
    # Made-up file names; those wanted from outside are in no path.
    name = "concat('sld_', id % 1000, '_', sha1(string(id)), '_f_1r.tif')"
    wanted = spark.range(50).selectExpr(f"{name} AS wanted").union(spark.range(50).selectExpr("concat(md5(string(id)), '.tif')"))
    for n in (1_000, 10_000):
        found = P.candidates(wanted, spark.range(n).selectExpr(f"{name} AS path"), "path")
        assert found.count() == 50


def _shuffled_rows(df):
    """The rows that all shuffles of a query write."""
    def rows(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return rows(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return rows(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(rows(children.apply(i)) for i in range(children.size()))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return rows(execution.executedPlan())


def test_file_search_shuffles_few_rows_per_name(spark):
    # Made-up file names, and one short name.
    names = spark.range(3000).selectExpr("concat('sld_', substr(sha1(string(id)), 1, 16), '_1r.tif') AS wanted")
    paths = names.selectExpr("concat('/m/', wanted) AS path").union(spark.createDataFrame([("/m/Thumbs.db",)], "path string"))
    found = P.smallest_containing_path(names.union(spark.createDataFrame([("Thumbs.db",)], "wanted string")), paths)
    assert _shuffled_rows(found) < 20 * 3000
    assert found.count() == 3001


def test_file_search_with_null_and_repeated_rows(spark):
    # Made-up rows: names and paths that are null, empty or listed twice, and a file without tags.
    wanted = spark.createDataFrame([(None,), ("",), ("a.tif",), ("a.tif",), ("page_0001_f_1r.tif",), ("xpage_0001_f_1r.tif",)], "wanted string")
    assets = spark.createDataFrame(
        [(3, None), (2, "/m/b/a.tif"), (1, "/m/b/a.tif"), (1, "/m/b/a.tif"), (5, "/m/c/page_0001_f_1r.tif"), (4, "")], "file_id long, path string"
    )
    tags = spark.createDataFrame(
        [(1, "m", "a.tif", 1, "Title : old"), (1, "m", "a.tif", 2, " Title: new: one"), (1, "m", "a.tif", 3, "Subtitle: Title"), (2, "m", "a.tif", 1, "Title: no"), (5, "m", "p", 1, None)],
        "file_id long, folder string, file_name string, line_no int, line string",
    )
    got = sorted((tuple(r) for r in P.locate(wanted, assets, tags).collect()), key=str)
    hit = ("a.tif", True, "/m/b/a.tif", "new: one", "/m/b")
    assert got == sorted([
        (None, False, None, "File not found", "Folder not found"), ("", True, "", None, ""), hit, hit,
        ("page_0001_f_1r.tif", True, "/m/c/page_0001_f_1r.tif", None, "/m/c"),
        ("xpage_0001_f_1r.tif", False, "No match found for xpage_0001_f_1r.tif", "File not found", "Folder not found"),
    ], key=str)


def test_titles_are_derived_after_the_numbering(spark, small_dir, monkeypatch):
    number, given = P.number_within_groups, []

    def noted(files, *args):
        given.append(files)
        return number(files, *args)

    monkeypatch.setattr(P, "number_within_groups", noted)
    titles = {r.title for r in P.build_page_manifest(spark, small_dir).collect()}
    assert given[0].columns == ["folder", "route", "file_name", "title", "source"]
    derived = {t for t in titles if t.startswith("f. ")}
    assert derived and not derived & {r.title for r in given[0].collect()}


def test_the_inventory_is_searched_once_for_page_files(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("deliveries", "asset_files", "image_tags")]
    plan = P.page_counts(*tables)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan.*asset_files\.parquet", plan)) == 1


def test_numbered_pages_are_not_shuffled_again(spark, small_dir):
    plan = P.build_page_manifest(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_page_manifest_with_null_and_repeated_rows(spark):
    # Made-up rows: a file and a tag line listed twice, files and lines without ids, null lines, tags of other files.
    deliveries = spark.createDataFrame([("ara_1",), (" ara_1",), ("ara_2",), ("ara_3",), (None,)], "folder_name string")
    assets = spark.createDataFrame(
        [(i, f"/s/Masters/ara/{f}/{n}", n) for i, f, n in [
            (1, "ara_1", "sld_a_b_f_1r.tif"), (1, "ara_1", "sld_a_b_f_1r.tif"), (2, "ara_1", "cover.tif"), (3, "ara_2", "p1.tif"),
            (None, "ara_2", "p2.tif"), (4, "ara_4", "p3.tif"),
        ]] + [(5, None, None)],
        "file_id long, path string, file_name string",
    )
    lines = [(1, 1, "Title : Ar 1 1r"), (1, 2, "Source: Ar 1"), (1, 2, "Source: Ar 1"), (1, 3, None), (2, 1, "Title: old"), (2, 2, "Title: Cover"), (2, 3, "Source: Ar 1")]
    lines += [(3, 1, "Title: x"), (3, 2, "Source: y"), (None, 1, "Title: x"), (None, 2, "Source: y"), (4, 1, "Title: x"), (4, 2, "Source: y")]
    tags = spark.createDataFrame([(i, "f", "n", no, line) for i, no, line in lines], "file_id long, folder string, file_name string, line_no int, line string")
    pages, errors = P.page_manifest(deliveries, assets, tags)
    assert sorted(tuple(r) for r in pages.collect()) == [
        ("ara_1", "cover.tif", "ara/ara_1/cover.tif", 2, "Cover", "", "non-paged", "Ar 1"),
        ("ara_1", "sld_a_b_f_1r.tif", "ara/ara_1/sld_a_b_f_1r.tif", 1, "f. 1r", "Text", "", "Ar 1"),
    ]
    assert sorted(r.entry for r in errors.collect()) == ["ara_2", "ara_3"]


def test_page_files_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "run")
    got = {(r.folder, r.file_name): r.row_count for r in P.split_pages_by_folder(spark, small_dir, out).collect()}
    pages = P.build_page_manifest(spark, small_dir)
    want = {(r.folder, r.folder.split("/")[-1] + ".csv"): r["count"] for r in pages.groupBy("folder").count().collect()}
    assert got == want
    import csv

    first = sorted(want)[0]
    with open(f"{out}/pages/{first[1]}", newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert list(rows[0]) == ["folder", *P.PAGE_SHEET_HEADERS]
    assert [int(r["Item Sequence"]) for r in rows] == list(range(1, len(rows) + 1))
    assert {r["Object Type"] for r in rows} == {"Page"}
    with open(f"{out}/errors.csv", newline="", encoding="utf-8") as fh:
        assert next(csv.reader(fh)) == ["entry"]


def test_file_search_broadcasts_nothing(spark, small_dir):
    assets, tags = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("asset_files", "image_tags"))
    found = P.locate(assets.selectExpr("file_name AS wanted").distinct(), assets, tags)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_located_files_sheet(spark, small_dir, tmp_path):
    import csv

    assets = spark.read.parquet(f"{small_dir}/asset_files.parquet")
    tags = spark.read.parquet(f"{small_dir}/image_tags.parquet")
    # Made-up wanted names: one real file name and one that cannot match.
    name = assets.select("file_name").orderBy("file_name").first()[0]
    wanted = spark.createDataFrame([(name,), ("no-such-file.tif",)], "wanted string")
    path = P.write_located_files(P.locate(wanted, assets, tags), str(tmp_path / "located.csv"))
    rows = {r["wanted"]: r for r in csv.DictReader(open(path, newline="", encoding="utf-8"))}
    assert rows[name]["found"] == "true" and rows[name]["object_type"] == "page"
    assert rows["no-such-file.tif"]["file_path"] == "No match found for no-such-file.tif"
    assert rows["no-such-file.tif"]["title"] == "File not found" and rows["no-such-file.tif"]["source"] == "Folder not found"
