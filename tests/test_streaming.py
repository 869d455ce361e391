"""Streaming jobs: same result as the batch jobs, however the input arrives and restarts."""

from __future__ import annotations

import shutil
from collections import Counter

from pyspark.sql import functions as F

from scriptorium.plans import pages as P
from scriptorium.streaming import deliveries as D
from scriptorium.streaming import upserts as U
from tests.oracle import assert_same_rows


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_streamed_manifest_equals_batch_manifest(spark, small_dir, tmp_path):
    got = D.stream_delivery_manifests(spark, small_dir, str(tmp_path / "out"))
    assert _rows(got) == _rows(P.build_page_manifest(spark, small_dir))


def test_deliveries_arriving_in_steps_and_restarts(spark, odd_dir, tmp_path):
    deliveries = spark.read.parquet(f"{odd_dir}/deliveries.parquet")
    rows = deliveries.orderBy("delivered_at", "folder_name").collect()
    half = len(rows) // 2
    inbox = tmp_path / "inbox"
    # The second file repeats the first delivery: a folder delivered twice.
    spark.createDataFrame(rows[:half], deliveries.schema).coalesce(1).write.parquet(str(inbox / "a"))
    spark.createDataFrame(rows[half:] + rows[:1], deliveries.schema).coalesce(1).write.parquet(str(inbox / "b"))
    source = tmp_path / "source"
    source.mkdir()
    for part in (inbox / "a").glob("part-*.parquet"):
        shutil.copy(part, source / "a.parquet")
    assets = spark.read.parquet(f"{odd_dir}/asset_files.parquet")
    tags = spark.read.parquet(f"{odd_dir}/image_tags.parquet")
    out = str(tmp_path / "out")
    D.run_delivery_manifests(spark, str(source), assets, tags, out)
    first = _rows(D.manifest_pages(spark, out))
    for part in (inbox / "b").glob("part-*.parquet"):
        shutil.copy(part, source / "b.parquet")
    D.run_delivery_manifests(spark, str(source), assets, tags, out)
    D.run_delivery_manifests(spark, str(source), assets, tags, out)
    final = _rows(D.manifest_pages(spark, out))
    want = _rows(P.build_page_manifest(spark, odd_dir))
    assert final == want
    assert sum((first - final).values()) == 0
    errors = sorted(r.entry for r in D.manifest_errors(spark, out).collect())
    assert errors == sorted(r.entry for r in P.page_manifest_errors(spark, odd_dir).collect())


def test_a_repaired_folder_is_tried_again(spark, small_dir, tmp_path):
    deliveries = spark.read.parquet(f"{small_dir}/deliveries.parquet")
    assets, tags = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("asset_files", "image_tags"))
    want = P.build_page_manifest(spark, small_dir)
    folder = want.first().folder
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()

    def deliver(name, rows, files):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        for part in (tmp_path / name).glob("part-*.parquet"):
            shutil.copy(part, source / f"{name}.parquet")
        D.run_delivery_manifests(spark, str(source), files, tags, out)
        return {r.entry for r in D.manifest_errors(spark, out).collect()}

    # At first the folder's files are missing from the inventory.
    failed = deliver("first", deliveries, assets.where(F.col("folder") != folder))
    assert folder in failed and D.manifest_pages(spark, out).where(F.col("folder") == folder).count() == 0
    again = deliver("again", deliveries.where(F.trim("folder_name") == folder), assets)
    assert again == failed - {folder}
    assert _rows(D.manifest_pages(spark, out)) == _rows(want)


def test_upsert_equals_latest_row_per_ark(spark, data_dir, tmp_path):
    got = U.upsert_text_unit_records(spark, data_dir, str(tmp_path / "t"))
    assert_same_rows(got, data_dir, U.UPSERT_TEXT_UNIT_RECORDS_SQL)


def test_upsert_ignores_repeated_exports_and_restarts(spark, odd_dir, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    shutil.copy(f"{odd_dir}/text_units.parquet", exports / "one.parquet")
    target = str(tmp_path / "target")
    once = _rows(U.run_upserts(spark, str(exports), target, max_files=1))
    shutil.copy(f"{odd_dir}/text_units.parquet", exports / "again.parquet")
    assert _rows(U.run_upserts(spark, str(exports), target, max_files=1)) == once
    assert _rows(U.run_upserts(spark, str(exports), target, max_files=1)) == once
    aside = spark.read.parquet(f"{target}/set_aside")
    blank = spark.read.parquet(f"{odd_dir}/text_units.parquet").where(F.coalesce(F.trim("item_ark"), F.lit("")) == "")
    assert _rows(aside) == _rows(blank.distinct())


def test_upsert_applies_a_newer_export(spark, small_dir, tmp_path):
    # A made-up second export: every row modified a day later with a new label.
    exports = tmp_path / "exports"
    exports.mkdir()
    shutil.copy(f"{small_dir}/text_units.parquet", exports / "a.parquet")
    target = str(tmp_path / "target")
    U.run_upserts(spark, str(exports), target, max_files=1)
    newer = (
        spark.read.parquet(f"{small_dir}/text_units.parquet")
        .withColumn("last_modified", F.col("last_modified") + F.expr("INTERVAL 1 DAY"))
        .withColumn("label", F.concat(F.coalesce("label", F.lit("")), F.lit(" (revised)")))
    )
    newer.coalesce(1).write.parquet(str(tmp_path / "b"))
    for part in (tmp_path / "b").glob("part-*.parquet"):
        shutil.copy(part, exports / "b.parquet")
    got = U.run_upserts(spark, str(exports), target, max_files=1)
    both = spark.read.parquet(f"{small_dir}/text_units.parquet").unionByName(newer)
    assert _rows(got) == _rows(U.current_rows(both))
