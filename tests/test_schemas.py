"""Validation by JSON Schema on records written here."""

from __future__ import annotations

import json

import pytest

from scriptorium.plans.schemas import last_key_counts, validate_by_schema, validate_records_by_schema

ROWS = "file_name string, record_kind string, body string"
WORK = {"ark": "a", "pref_title": "t"}


def found(spark, bodies, schemas=None, kind="works"):
    rows = spark.createDataFrame([(str(i), kind, b if isinstance(b, str) or b is None else json.dumps(b)) for i, b in enumerate(bodies)], ROWS)
    breaches = validate_by_schema(rows, schemas) if schemas else validate_by_schema(rows)
    return sorted(((int(r.file_name), r.path, r.keyword, r.detail) for r in breaches.collect()), key=str)


def test_what_counts_as_json(spark):
    good = json.dumps(WORK)
    bodies = [good, f"  {good}\n", good + "]", good + "] junk", good + " {}", good[:-1], "", None, '{"ark": 1, "pref_title": "t", "ark": "a"}', good + ',"x"']
    assert found(spark, bodies) == [(i, None, "parse", None) for i in (2, 3, 4, 5, 6, 7, 9)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_breaches_name_their_place(spark):
    term = {"id": "x", "label": "y"}
    bodies = [
        {**WORK, "creator": [{"id": "c", "role": term}, {"id": 5, "role": {"id": "r", "more": 1}}, "no"]},
        {**WORK, "alt_title": ["a", None, 3], "colour": 1, "a/b": 2},
        {"ark": None, "genre": [term, {"id": "g", "label": "h", "uri": "u"}], "bib": [1, {"free": {}}]},
        [1],
    ]
    assert found(spark, bodies) == sorted([
        (0, "/creator/1/id", "type", None), (0, "/creator/1/role", "required", "label"), (0, "/creator/1/role", "additionalProperties", "more"),
        (0, "/creator/2", "type", None), (1, "/alt_title/1", "type", None), (1, "/alt_title/2", "type", None),
        (1, "", "additionalProperties", "colour"), (1, "", "additionalProperties", "a/b"),
        (2, "/ark", "type", None), (2, "", "required", "pref_title"), (2, "/genre/1", "additionalProperties", "uri"), (3, "", "type", None),
    ], key=str)
    assert found(spark, [{"anything": 1}, "{"], kind="maps") == [(1, None, "parse", None)]


def test_other_schemas(spark):
    schema = {
        "title": "A map", "type": ["object", "null"],
        "properties": {
            "size": {"enum": ["a", 2, None, {"w": 1, "h": 2}]}, "n": {"type": "integer"}, "x": {"type": "number"},
            "code": {"pattern": "^[a-z]+-\\d$"}, "tiles": {"items": {"$ref": "#/$defs/a~1b"}}, "v": {"const": True},
        },
        "additionalProperties": {"$ref": "#/$defs/a~1b"},
        "$defs": {"a/b": {"type": "object", "required": ["id"]}},
    }
    bodies = [
        "null", {"size": "a", "n": 2.0, "x": 1, "code": "ab-1", "tiles": [{"id": 1}], "v": True}, {"size": 2.0, "n": 2.5, "x": "1", "code": "ab1", "v": 1},
        {"size": {"h": 2, "w": 1}, "code": 7, "tiles": [{}, 3], "o~/p": {}, "q": {"id": 0}}, {"size": None}, {"size": "b"}, {"n": True},
    ]
    assert found(spark, bodies, {"works": schema}) == sorted([
        (2, "/n", "type", None), (2, "/x", "type", None), (2, "/code", "pattern", None), (2, "/v", "const", None),
        (3, "/tiles/0", "required", "id"), (3, "/tiles/1", "type", None), (3, "/o~0~1p", "required", "id"), (5, "/size", "enum", None), (6, "/n", "type", None),
    ], key=str)


@pytest.mark.parametrize("schema", [{"minimum": 3}, {"$ref": "#"}, {"$ref": "other.json"}])
def test_schemas_that_cannot_be_compiled(spark, schema):
    with pytest.raises(ValueError):
        found(spark, [{}], {"works": schema})


def test_the_setting_is_restored_after_an_error(spark):
    with pytest.raises(RuntimeError), last_key_counts(spark):
        raise RuntimeError
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_all_records(spark, data_dir):
    rows = validate_records_by_schema(spark, data_dir).collect()
    assert rows and {r.keyword for r in rows} <= {"parse", "required", "type", "additionalProperties"}
    assert all((r.detail is None) == (r.keyword in ("type", "parse")) for r in rows)
