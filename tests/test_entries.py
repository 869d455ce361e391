"""Entry jobs (one row per record and list slot) against their equivalent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scriptorium.plans import entries as E
from tests.oracle import assert_same_rows

RUN_TIME = "2000-01-01T00:00:00Z"

CASES = [
    (E.text_unit_languages, E.TEXT_UNIT_LANGUAGES_SQL),
    (E.associated_names, E.ASSOCIATED_NAMES_SQL),
    (E.associated_dates, E.ASSOCIATED_DATES_SQL),
    (E.layer_ink_entries, E.LAYER_INK_ENTRIES_SQL),
    (E.layer_layout_entries, E.LAYER_LAYOUT_ENTRIES_SQL),
    (E.layer_scripts, E.LAYER_SCRIPTS_SQL),
    (E.manuscript_locations, E.MANUSCRIPT_LOCATIONS_SQL),
    (E.image_manifest_entries, E.IMAGE_MANIFEST_ENTRIES_SQL),
    (E.image_provenance, E.IMAGE_PROVENANCE_SQL),
    (E.description_provenance, E.DESCRIPTION_PROVENANCE_SQL),
    (lambda s, d: E.change_log_entries(s, d, RUN_TIME), E.change_log_entries_sql(RUN_TIME)),
    (E.collation_links, E.COLLATION_LINKS_SQL),
    (E.typed_notes, E.TYPED_NOTES_SQL),
    (E.paracontent_entries, E.PARACONTENT_ENTRIES_SQL),
    (E.witness_contents, E.WITNESS_CONTENTS_SQL),
    (E.parse_flags, E.PARSE_FLAGS_SQL),
    (E.select_release, E.SELECT_RELEASE_SQL),
    (E.identifier_suffixes, E.IDENTIFIER_SUFFIXES_SQL),
    (E.normalize_whitespace_cells, E.NORMALIZE_WHITESPACE_SQL),
    (E.split_quoted_lists, E.SPLIT_QUOTED_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1].strip()[:0] + str(i) for i, c in enumerate(CASES)])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_quoted_lists_keep_quoted_runs(spark):
    # Made-up cells covering quotes, blanks and an all-blank cell.
    df = spark.createDataFrame(
        [("a", 'a, "b, c", ,d'), ("b", " , ,"), ("c", '"x"'), ("d", None)], "record_id string, feature_labels string"
    )
    got = {r.record_id: r.items for r in df.select("record_id", E.quoted_items("feature_labels").alias("items")).collect()}
    assert got["a"] == ["a", "b, c", "d"]
    assert got["b"] == []
    assert got["c"] == ["x"]


def test_whitespace_normalisation_is_idempotent(spark, small_dir):
    once = E.normalize_whitespace_cells(spark, small_dir)
    twice = once.select("record_id", *[E.normalize_whitespace(c).alias(c) for c in once.columns[1:]])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_iso_bounds_padding(spark):
    df = spark.createDataFrame([("901/1000",), ("85",), ("1004-03-01",), ("-50/-1",), (None,)], "iso string")
    before, after = E.iso_bounds(F.col("iso"))
    got = [tuple(r) for r in df.select(before, after).collect()]
    assert got == [("0901", "1000"), ("0085", None), ("1004-03-01", None), ("-0050", "-0001"), (None, None)]
