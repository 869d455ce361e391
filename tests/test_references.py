"""Reference jobs against their equivalent SQL, and the JSON cell parser on made-up cells."""

from __future__ import annotations

import pytest

from scriptorium.operators import vocabulary as V
from scriptorium.plans import references as R
from tests.oracle import assert_same_rows

CASES = [
    (R.text_unit_witnesses, R.TEXT_UNIT_WITNESSES_SQL),
    (R.layer_text_unit_refs, R.LAYER_TEXT_UNIT_REFS_SQL),
    (R.manuscript_layer_refs, R.MANUSCRIPT_LAYER_REFS_SQL),
    (R.rank_overtext_sequences, R.RANK_OVERTEXT_SEQUENCES_SQL),
    (R.resolve_bibliography, R.RESOLVE_BIBLIOGRAPHY_SQL),
    (R.layer_paracontents_colophons_first, R.LAYER_PARACONTENTS_COLOPHONS_FIRST_SQL),
    (R.resolve_term_labels, R.RESOLVE_TERM_LABELS_SQL),
    (R.witness_work_titles, R.WITNESS_WORK_TITLES_SQL),
    (R.witness_work_coverage, R.WITNESS_WORK_COVERAGE_SQL),
    (R.related_manuscripts, R.RELATED_MANUSCRIPTS_SQL),
    (R.work_creator_names, R.WORK_CREATOR_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_term_labels_keep_order_repeats_and_equal_rows(spark):
    terms = spark.createDataFrame(
        [("form", " b ", " Beta", 2), ("form", "b", "later", 3), ("form", "a", "Alpha", 1), ("other", "c", "C", 1)],
        "vocabulary string, term_id string, label string, position int",
    )
    cells = [("1", "b, a,,b"), ("1", "b, a,,b"), ("2", "c"), ("3", None)]
    rows = V.term_labels(spark.createDataFrame(cells, "id string, form_ids string"), terms, [("form_ids", "form", "form")])
    assert sorted((r.id, r.form) for r in rows.collect()) == [("1", "Beta|~|Alpha|~|Beta")] * 2 + [("2", ""), ("3", "")]


def test_related_manuscripts_cells(spark, tmp_path):
    # Made-up related-manuscript cells: valid, empty, truncated, wrong shape.
    rows = [
        ("a", '{"mss": [{"label": "L", "id": "i", "url": "u"}, {"label": "M"}]}'),
        ("b", '{"mss": []}'),
        ("c", '{"mss": [{"label": "L"'),
        ("d", '{"other": 1}'),
        ("e", "  "),
    ]
    df = spark.createDataFrame(rows, "record_id string, related_json string")
    path = str(tmp_path / "ms_objs.parquet")
    df.write.parquet(path)
    got = sorted(tuple(r) for r in R.related_manuscripts(spark, str(tmp_path)).collect())
    assert got == [
        ("a", 1, "L", "i", "u", True),
        ("a", 2, "M", None, None, True),
        ("c", 0, None, None, None, False),
        ("d", 0, None, None, None, False),
    ]
