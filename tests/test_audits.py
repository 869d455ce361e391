"""Audit jobs against their equivalent SQL, and rule-by-rule checks on made-up rows."""

from __future__ import annotations

import pytest

from scriptorium.plans import audits as A
from tests.oracle import assert_same_rows

CASES = [
    (A.dangling_links, A.DANGLING_LINKS_SQL),
    (A.misaligned_lists, A.MISALIGNED_LISTS_SQL),
    (A.duplicate_arks, A.DUPLICATE_ARKS_SQL),
    (A.rows_missing_label, A.ROWS_MISSING_LABEL_SQL),
    (A.unknown_terms, A.UNKNOWN_TERMS_SQL),
    (A.bad_sequences, A.BAD_SEQUENCES_SQL),
    (A.validate_portal_records, A.VALIDATE_PORTAL_RECORDS_SQL),
    (A.catalogue_quality_summary, A.CATALOGUE_QUALITY_SUMMARY_SQL),
    (A.dangling_parent_arks, A.DANGLING_PARENT_ARKS_SQL),
    (A.unreciprocated_layer_links, A.UNRECIPROCATED_LAYER_LINKS_SQL),
    (A.vocabulary_issues, A.VOCABULARY_ISSUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_column_drift_is_empty_for_the_configured_columns(spark, data_dir):
    assert A.column_drift(spark, data_dir).count() == 0


def test_column_drift_reports_both_ways(spark, small_dir):
    expected = {"bibs": ("record_id", "uuid", " extra ")}
    got = {(r.column_name, r.kind) for r in A.column_drift(spark, small_dir, expected).collect()}
    assert ("extra", "missing") in got
    assert ("citation", "unexpected") in got
    assert ("uuid", "missing") not in got


def test_sequence_rules(spark):
    # Made-up manuscript rows exercising each ordering rule.
    rows = [
        ("r1", "a,b,c", "1,x,1", "2,1,3"),
        ("r2", "a,b", "", None),
        ("r3", "a,b", "1,2", "1,1"),
        ("r4", "", "", ""),
    ]
    df = spark.createDataFrame(rows, "record_id string, arks string, seq string, ovr string")
    got = sorted(
        (r.record_id, r.list_name, r.rule, r.detail)
        for r in A.sequence_breaches(df, "ms_objs", "seq", "arks", "ovr").collect()
    )
    assert got == [
        ("r1", "seq", "not_integer", "x"),
        ("r1", "seq", "repeated", "1"),
        ("r2", "seq", "missing", None),
        ("r3", "ovr", "not_permutation", None),
    ]


def test_validation_rules(spark):
    # Made-up JSON records: broken text, missing and unknown keys, a bad flag, a three-key term.
    rows = [
        ("a.json", "works", '{"ark": "x"'),
        ("b.json", "works", '{"ark": "x", "pref_title": "t", "genre": [{"id": "g", "label": "G", "extra": 1}]}'),
        ("c.json", "text_units", '{"ark": "x", "reconstruction": "yes", "label": "l", "locus": "", "lang": [], '
                                 '"work_wit": [], "desc_provenance": {}, "zzz": 1}'),
        ("d.json", "agents", '{"ark": "x", "type": {"id": "p", "label": "P"}, "pref_name": "n"}'),
        ("e.json", "agents", '{"ark": "x", "type": {"id": "p"}}'),
        ("f.json", "maps", '{"anything": 1}'),
    ]
    df = spark.createDataFrame(rows, "file_name string, record_kind string, body string")
    got = sorted((r.file_name, r.rule, r.detail) for r in A.validate(df).collect())
    assert got == [
        ("a.json", "parse", None),
        ("b.json", "term", "genre"),
        ("c.json", "type", "reconstruction"),
        ("c.json", "unknown", "zzz"),
        ("e.json", "required", "pref_name"),
        ("e.json", "term", "type"),
    ]


def test_summary_counts_match_the_audits(spark, small_dir):
    summary = {(r.table_name, r.rule): (r.findings, r.records) for r in A.catalogue_quality_summary(spark, small_dir).collect()}
    dangling = A.dangling_links(spark, small_dir)
    for r in dangling.groupBy("source_table").count().collect():
        assert summary[(r.source_table, "dangling")][0] == r["count"]
    dups = A.duplicate_arks(spark, small_dir)
    for r in dups.groupBy("table_name").count().collect():
        assert summary[(r.table_name, "duplicate_ark")][0] == r["count"]
