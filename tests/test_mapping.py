"""Documents from field mappings, over small exports written here."""

from __future__ import annotations

import csv
import json

import pytest

from scriptorium.plans.mapping import LINKED_MAPPING, TEXT_UNIT_MAPPING, documents_from_exports, linked_documents, map_records, mapped_columns

UNITS = [
    {"record_id": "t1", "item_ark": "ark:/1 ", "label": "One", "language_ids": "gre, ,nan", "witness_ids": "w2,gone,w1 ,w2", "contents_notes": "a|~|b"},
    {"record_id": "t2", "item_ark": "<NA>", "label": " ", "witness_ids": "gone", "parent_arks": ","},
    {"record_id": "t3"},
]
WITNESSES = [{"record_id": "w1", "work_id": "ark:/w", "notes": "n1|~| "}, {"record_id": "w2", "locus": 'f. 1, "r"\nf. 2'}]
LISTS = {"language_ids": ",", "witness_ids": ",", "parent_arks": ",", "contents_notes": "|~|", "notes": "|~|"}


@pytest.fixture
def exports(tmp_path):
    for table, rows in (("text_units", UNITS), ("work_witnesses", WITNESSES)):
        columns = ["record_id", *mapped_columns(TEXT_UNIT_MAPPING[table])]
        for kind in ("csv", "dump"):
            (tmp_path / kind / table).mkdir(parents=True)
        with open(tmp_path / "csv" / table / "a.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(rows)
        cell = lambda c, v: v.split(LISTS[c]) if c in LISTS else [v] if c == "item_ark" else v
        dumped = [{"id": r["record_id"], "fields": {c: cell(c, v) for c, v in r.items() if c != "record_id"}} for r in rows]
        (tmp_path / "dump" / table / "a.json").write_text("\n".join(map(json.dumps, dumped)))
    return str(tmp_path)


def test_both_exports_give_the_same_documents(spark, exports):
    found = {(r.source, r.record_id): r.asDict(recursive=True) for r in documents_from_exports(spark, exports).collect()}
    first, second = {"work_id": "ark:/w", "locus": None, "note": ["n1", None]}, {"work_id": None, "locus": 'f. 1, "r"\nf. 2', "note": None}
    none = dict.fromkeys(TEXT_UNIT_MAPPING["text_units"])
    want = {
        "t1": none | {"ark": "ark:/1", "label": "One", "language_id": ["gre", None, None], "note": ["a", "b"], "work_wit": [second, first, second]},
        "t2": none | {"parent": [None, None], "work_wit": []},
        "t3": none,
    }
    assert found == {(s, i): {"source": s, "record_id": i} | fields for i, fields in want.items() for s in ("csv", "dump")}


def _sheets(spark, rows):
    made = {}
    for table, fields in LINKED_MAPPING.items():
        columns = ["record_id", *dict.fromkeys([*mapped_columns(fields), "sequence"])]
        made[table] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows.get(table, [])], ", ".join(f"{c} string" for c in columns))
    return made


def test_three_levels_of_links_with_inline_cells_where_there_are_none(spark):
    sheets = _sheets(spark, {
        "manuscripts": [{"record_id": "m1", "shelfmark": "A 1", "part_ids": "p1,p2,p3", "extent": "not used"}, {"record_id": "m2", "extent": "9 ff.", "support_ids": "x,y", "support_labels": "X"}, {"record_id": "m3", "part_ids": "gone"}],
        "parts": [{"record_id": "p1", "label": "last"}, {"record_id": "p2", "label": "two", "sequence": "10"}, {"record_id": "p3", "label": "one", "sequence": "9", "paracontent_ids": "c2,c1"}],
        "paracontents": [{"record_id": "c1", "type_id": "colophon"}, {"record_id": "c2", "locus": "f. 3"}],
        "text_units": [{"record_id": "t1", "label": "T", "witness_ids": "w2,w1"}],
        "work_witnesses": [
            {"record_id": "w1", "sequence": "1", "work_id": "k", "excerpt_ids": "e1,e2", "incipit": "not used", "contents_labels": "a|~||~|b"},
            {"record_id": "w2", "sequence": "2", "explicit": "The end", "content_ids": "n1", "contents_labels": "not used"},
        ],
        "excerpts": [{"record_id": "e1", "as_written": "second", "sequence": "2"}, {"record_id": "e2", "as_written": "first", "sequence": "1", "translation": "x|~|y"}],
        "contents": [{"record_id": "n1", "label": "Psalm"}],
    })
    found = {(r.kind, r.record_id): json.loads(r.document) for r in linked_documents(sheets).collect()}
    assert found == {
        ("manuscripts", "m1"): {"shelfmark": "A 1", "part": [{"label": "one", "para": [{"locus": "f. 3"}, {"type": {"id": "colophon"}}]}, {"label": "two"}, {"label": "last"}]},
        ("manuscripts", "m2"): {"part": [{"extent": "9 ff.", "support": [{"id": "x", "label": "X"}, {"id": "y"}]}]},
        ("manuscripts", "m3"): {},
        ("text_units", "t1"): {"label": "T", "work_wit": [
            {"work": {"id": "k"}, "excerpt": [{"as_written": "first", "translation": ["x", "y"]}, {"as_written": "second"}], "contents": [{"label": "a"}, {"label": "b"}]},
            {"excerpt": [{"type": {"id": "explicit", "label": "Explicit"}, "as_written": "The end"}], "contents": [{"label": "Psalm"}]},
        ]},
    }


def test_mappings_that_cannot_be_built(spark):
    sheet = {"a": spark.createDataFrame([("1", "1")], "record_id string, x string")}
    with pytest.raises(ValueError, match="lead back"):
        map_records(sheet, {"a": {"f": {"column": "x", "mode": "record+", "table": "a"}}}, "a")
    with pytest.raises(ValueError, match="unknown mode"):
        map_records(sheet, {"a": {"f": {"column": "x", "mode": "number"}}}, "a")
