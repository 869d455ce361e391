"""Validation of JSON records against JSON Schemas, in full depth.

A schema is compiled into one Spark expression over the parsed record, so all
records of a kind are judged in a single pass without leaving the JVM. The
keywords ``type``, ``properties``, ``required``, ``additionalProperties``,
``items``, ``enum``, ``const``, ``pattern`` and ``$ref`` within the schema are
understood; titles and other annotations are ignored, and any other keyword is
an error rather than a rule that silently never applies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import parse_one_json
from scriptorium.plans.audits import ALLOWED_KEYS, REQUIRED_KEYS
from scriptorium.session import new_output_dir
from scriptorium.sources.catalogue import read_table

ANNOTATIONS = {"$schema", "$id", "$defs", "definitions", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"}
BREACH = "array<struct<path: string, keyword: string, detail: string>>"

# --------------------------------------------------------------------------
# The catalogue's own schemas
# --------------------------------------------------------------------------

_TEXT = {"type": "string"}
_TERM = {"$ref": "#/$defs/term"}
_DATED = {"type": "object", "properties": {"value": _TEXT}, "required": ["value"]}
_TYPES: dict[str, dict] = {
    **dict.fromkeys(("ark", "pref_title", "pref_name", "label", "summary", "locus"), _TEXT),
    "reconstruction": {"type": "boolean"},
    **dict.fromkeys(("alt_title", "alt_name"), {"type": "array", "items": _TEXT}),
    **dict.fromkeys(("type", "gender"), _TERM),
    **dict.fromkeys(("genre", "lang", "features"), {"type": "array", "items": _TERM}),
    "creator": {"type": "array", "items": {"type": "object", "properties": {"id": _TEXT, "role": _TERM}, "required": ["id", "role"]}},
    "rel_con": {"type": "array", "items": {"type": "object", "properties": dict.fromkeys(("label", "uri", "source"), _TEXT)}},
    "work_wit": {"type": "array", "items": {"type": "object", "properties": {"work": {"type": "object"}}}},
    **dict.fromkeys(("birth", "death"), _DATED),
}


def record_schema(kind: str) -> dict:
    """The schema of one kind of authority or text-unit record."""
    return {
        "$schema": "https://json-schema.org/draft/2020-12/schema",
        "type": "object",
        "properties": {key: _TYPES.get(key, {}) for key in ALLOWED_KEYS[kind]},
        "required": list(REQUIRED_KEYS[kind]),
        "additionalProperties": False,
        "$defs": {"term": {"type": "object", "properties": {"id": _TEXT, "label": _TEXT}, "required": ["id", "label"], "additionalProperties": False}},
    }


RECORD_SCHEMAS = {kind: record_schema(kind) for kind in ALLOWED_KEYS}

# --------------------------------------------------------------------------
# Compiling a schema
# --------------------------------------------------------------------------


def _breach(path: Column, keyword: str, detail: Column | None = None) -> Column:
    detail = F.lit(None).cast("string") if detail is None else detail
    return F.struct(path.alias("path"), F.lit(keyword).alias("keyword"), detail.alias("detail"))


def _key_in(keys: list[str]):
    return lambda entry: entry["key"].isin(*keys)


def _has_type(value: Column, name: str) -> Column:
    """Whether a variant is of a JSON type. Numbers without a fraction are integers, however they are written."""
    found = F.schema_of_variant(value)
    number = found.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    if name == "integer":
        as_number = F.try_variant_get(value, "$", "double")
        return number & (as_number == F.floor(as_number))
    return {
        "string": found == "STRING", "boolean": found == "BOOLEAN", "null": found == "VOID", "number": number,
        "object": found.startswith("OBJECT"), "array": found.startswith("ARRAY"),
    }[name]


def _equals(value: Column, wanted: Any) -> Column:
    if isinstance(wanted, (int, float)) and not isinstance(wanted, bool):
        return _has_type(value, "number") & (F.try_variant_get(value, "$", "double") == float(wanted))
    return F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(wanted))))


def _each(values: Column, body) -> Column:
    """All breaches that ``body`` finds in the items of an array, which may be null."""
    return F.coalesce(F.flatten(F.transform(values, body)), F.array().cast(BREACH))


class _Compiler:
    def __init__(self, root: Mapping[str, Any]) -> None:
        self.root = root

    def follow(self, schema: Mapping[str, Any] | bool, seen: tuple[str, ...]) -> tuple[list[Mapping[str, Any]], tuple[str, ...]]:
        """A schema and those that it refers to, one after the other."""
        if schema is True:
            return [], seen
        if schema is False:
            raise ValueError("false is only understood as additionalProperties")
        found = [schema]
        if ref := schema.get("$ref"):
            if ref in seen:
                raise ValueError(f"{ref} refers to itself; such a schema has no greatest depth")
            if not ref.startswith("#"):
                raise ValueError(f"{ref} lies outside the schema")
            target: Any = self.root
            for part in ref[1:].split("/")[1:]:
                target = target[part.replace("~1", "/").replace("~0", "~")]
            more, seen = self.follow(target, (*seen, ref))
            found += more
        return found, seen

    def breaches(self, value: Column, path: Column, schema: Mapping[str, Any] | bool, seen: tuple[str, ...] = ()) -> Column:
        """All breaches of ``schema`` by a variant and what it holds."""
        parts, seen = self.follow(schema, seen)
        found = [b for part in parts for b in self._own(value, path, part, seen)]
        return F.concat(*found) if found else F.array().cast(BREACH)

    def _own(self, value: Column, path: Column, schema: Mapping[str, Any], seen: tuple[str, ...]) -> Iterator[Column]:
        known = {"$ref", "type", "enum", "const", "pattern", "properties", "required", "additionalProperties", "items"}
        if unknown := set(schema) - known - ANNOTATIONS:
            raise ValueError(f"keywords that are not understood: {sorted(unknown)}")

        def unless(holds: Column, keyword: str) -> Column:
            return F.when(~holds, F.array(_breach(path, keyword))).otherwise(F.array().cast(BREACH))

        if types := schema.get("type"):
            holds = [_has_type(value, t) for t in ([types] if isinstance(types, str) else types)]
            yield unless(F.array_contains(F.array(*holds), True), "type")
        if "enum" in schema:
            yield unless(F.array_contains(F.array(*[_equals(value, x) for x in schema["enum"]]), True), "enum")
        if "const" in schema:
            yield unless(_equals(value, schema["const"]), "const")
        if "pattern" in schema:
            text = F.when(_has_type(value, "string"), F.try_variant_get(value, "$", "string"))
            yield unless(F.coalesce(text.rlike(schema["pattern"]), F.lit(True)), "pattern")
        if "items" in schema:
            items = F.when(_has_type(value, "array"), F.try_variant_get(value, "$", "array<variant>"))
            yield _each(items, lambda x, i: self.breaches(x, F.concat(path, F.lit("/"), i.cast("string")), schema["items"], seen))
        if {"properties", "required", "additionalProperties"} & set(schema):
            members = F.when(_has_type(value, "object"), F.try_variant_get(value, "$", "map<string, variant>"))
            yield _each(F.array(members), lambda m: F.when(m.isNotNull(), self._members(m, path, schema, seen)).otherwise(F.array().cast(BREACH)))

    def _under(self, entries: Column, path: Column, rule: Mapping[str, Any] | bool, seen: tuple[str, ...]) -> Column:
        """Breaches of one rule by the values of several keys."""
        escaped = lambda key: F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        return _each(entries, lambda e: self.breaches(e["value"], F.concat(path, F.lit("/"), escaped(e["key"])), rule, seen))

    def _members(self, members: Column, path: Column, schema: Mapping[str, Any], seen: tuple[str, ...]) -> Column:
        properties, found = schema.get("properties", {}), [F.array().cast(BREACH)]
        if required := schema.get("required"):
            missing = F.array_except(F.array(*map(F.lit, required)), F.map_keys(members))
            found.append(F.transform(missing, lambda k: _breach(path, "required", k)))
        alike: dict[str, list[str]] = {}
        for key, rule in properties.items():
            alike.setdefault(json.dumps(rule), []).append(key)
        for rule, keys in alike.items():
            if rule not in ("{}", "true"):
                own = F.filter(F.map_entries(members), _key_in(keys))
                found.append(self._under(own, path, json.loads(rule), seen))
        rest = schema.get("additionalProperties", True)
        others = F.filter(F.map_entries(members), lambda e: ~e["key"].isin(*properties) if properties else F.lit(True))
        if rest is False:
            found.append(F.transform(others, lambda e: _breach(path, "additionalProperties", e["key"])))
        elif rest is not True and rest:
            found.append(self._under(others, path, rest, seen))
        return F.concat(*found)


def schema_breaches(value: Column, schema: Mapping[str, Any]) -> Column:
    """``array<struct<path, keyword, detail>>``: every breach of a JSON Schema by a variant column.

    ``path`` is the JSON Pointer of the value that breaks the rule. ``detail``
    names the key that an object lacks or must not have; other rules leave it null.
    """
    return _Compiler(schema).breaches(value, F.lit(""), schema)


# --------------------------------------------------------------------------
# The job
# --------------------------------------------------------------------------


@contextmanager
def last_key_counts(spark: SparkSession) -> Iterator[None]:
    """Read JSON objects that repeat a key, as long as the block runs; the last value counts."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def validate_by_schema(records: DataFrame, schemas: Mapping[str, Mapping[str, Any]] = RECORD_SCHEMAS) -> DataFrame:
    """One row per breach: ``file_name``, ``record_kind``, ``path``, ``keyword``, ``detail``.

    ``schemas`` has one JSON Schema per record kind; records of other kinds
    only have to be JSON. A body that is not gives the keyword ``parse``. The
    breaches are written to the session's shared folder, since the rule for
    repeated keys has to hold while records are read.
    """
    spark = records.sparkSession
    path = new_output_dir(spark, "schema-breaches")
    with last_key_counts(spark):
        value, found = F.col("v"), F.array().cast(BREACH)
        for kind, schema in schemas.items():
            found = F.when(F.col("record_kind") == kind, schema_breaches(value, schema)).otherwise(found)
        unread = F.array(_breach(F.lit(None).cast("string"), "parse"))
        parsed = records.select("file_name", "record_kind", parse_one_json("body").alias("v"))
        rows = parsed.select("file_name", "record_kind", F.explode(F.when(value.isNull(), unread).otherwise(found)).alias("b"))
        rows.select("file_name", "record_kind", "b.path", "b.keyword", "b.detail").write.parquet(path)
    return spark.read.parquet(path)


def validate_records_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where an authority or text-unit record breaks the schema of its kind."""
    return validate_by_schema(read_table(spark, data_dir, "portal_records"))
