"""Nested documents built from catalogue exports as a field mapping, given as data, directs.

A mapping names for each sheet the fields of its documents and where each
comes from. It is plain data that may be kept in a JSON file::

    {"text_units": {
        "label": {"column": "label"},
        "parent": {"column": "parent_arks", "mode": "text+", "delimiter": ","},
        "work_wit": {"column": "witness_ids", "mode": "record+", "delimiter": ",", "table": "work_witnesses"}},
     "work_witnesses": {"locus": {"column": "locus"}}}

A field is one of:

``column``
    a cell, by ``mode``: ``text`` is one value, of an array cell its first;
    ``text+`` is a list, split at ``delimiter`` unless the cell is an array;
    ``record+`` are the records of ``table`` that the list's ids name, mapped in
    turn. ``order`` may name a column of that table with their numbers (records
    without one come last), and ``inline`` a list to use where no record is found.
``fields``
    an object with fields of its own.
``rows``
    a list of objects made from parallel lists, as long as the first of them.
``each``
    a list of objects made from single cells; one whose cells are all blank is left out.
``value``
    a constant.

The links between sheets form a graph. Its sheets are built from the leaves
up, each with one projection for its cells and one grouping for all its links.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from scriptorium.functions.lists import as_int, strip
from scriptorium.operators.documents import assemble, pruned_json
from scriptorium.operators.tables import conform_columns
from scriptorium.plans.exports import KEY, MISSING
from scriptorium.sources.sheets import scan_csv_tree

Spec = Mapping[str, Any]

TEXT_UNIT_MAPPING: dict[str, dict[str, Spec]] = {
    "text_units": {
        "ark": {"column": "item_ark"},
        "label": {"column": "label"},
        "locus": {"column": "locus"},
        "language_id": {"column": "language_ids", "mode": "text+", "delimiter": ","},
        "parent": {"column": "parent_arks", "mode": "text+", "delimiter": ","},
        "note": {"column": "contents_notes", "mode": "text+", "delimiter": "|~|"},
        "work_wit": {"column": "witness_ids", "mode": "record+", "delimiter": ",", "table": "work_witnesses"},
    },
    "work_witnesses": {
        "work_id": {"column": "work_id"},
        "locus": {"column": "locus"},
        "note": {"column": "notes", "mode": "text+", "delimiter": "|~|"},
    },
}

# --------------------------------------------------------------------------
# Reading exports
# --------------------------------------------------------------------------


def mapped_columns(fields: Mapping[str, Spec]) -> list[str]:
    """The columns of a sheet that its fields read."""
    found: dict[str, None] = {}
    for spec in fields.values():
        if "column" in spec:
            found[spec["column"]] = None
        inner = [spec.get("fields"), spec.get("rows"), *spec.get("each", []), {"": spec["inline"]} if "inline" in spec else None]
        found |= dict.fromkeys(c for part in inner if part for c in mapped_columns(part))
    return list(found)


def _order_columns(mapping: Mapping[str, Mapping[str, Spec]], table: str) -> list[str]:
    return [s["order"] for fields in mapping.values() for s in fields.values() if s.get("table") == table and "order" in s]


def read_dump(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A record dump (``{id, fields}``, one per line) with every cell as an array; a plain value is its only item."""
    raw = spark.read.schema(f"id string, fields variant").json(path)

    def cell(name: str) -> Column:
        value = F.try_variant_get("fields", "$['" + name.replace("'", "\\'") + "']", "variant")
        text = F.try_variant_get(value, "$", "string")
        return F.coalesce(F.try_variant_get(value, "$", "array<string>"), F.when(text.isNotNull(), F.array(text)))

    return raw.select(F.col("id").alias(KEY), *[cell(c).alias(c) for c in columns])


def read_exports(spark: SparkSession, folder: str, kind: str, mapping: Mapping[str, Mapping[str, Spec]]) -> dict[str, DataFrame]:
    """The sheets that a mapping needs, from ``<folder>/<table>``, as CSV files (``csv``) or a record dump (``dump``)."""
    sheets = {}
    for table, fields in mapping.items():
        columns = [c for c in dict.fromkeys([*mapped_columns(fields), *_order_columns(mapping, table)]) if c != KEY]
        if kind == "dump":
            sheets[table] = read_dump(spark, f"{folder}/{table}", columns)
        else:
            sheets[table] = conform_columns(scan_csv_tree(spark, f"{folder}/{table}", "*"), [KEY, *columns])
    return sheets


# --------------------------------------------------------------------------
# Cells
# --------------------------------------------------------------------------


def _clean(c: Column) -> Column:
    """Trimmed text; null where it is blank or stands for a missing value."""
    text = strip(c)
    return F.when(~text.isin(*MISSING), text)


def _text(sheet: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    return _clean(F.get(c, 0) if isinstance(sheet.schema[column].dataType, ArrayType) else c)


def _items(sheet: DataFrame, column: str, delimiter: str) -> Column:
    """The list in a cell, null items in their place; a blank cell has none, nor has an array with one blank item."""
    c = F.col(f"`{column}`")
    if isinstance(sheet.schema[column].dataType, ArrayType):
        blank = (F.size(c) == 0) | ((F.size(c) == 1) & _clean(F.get(c, 0)).isNull())
        return F.when(c.isNotNull() & ~blank, F.transform(c, _clean))
    return F.when(_clean(c).isNotNull(), F.transform(F.split(c, r"\Q" + delimiter + r"\E", -1), _clean))


def _object(sheet: DataFrame, fields: Mapping[str, Spec]) -> Column:
    return F.struct(*[_cell(sheet, spec).alias(name) for name, spec in fields.items()])


def _cell(sheet: DataFrame, spec: Spec) -> Column:
    """The column expression of a field that needs no other sheet."""
    if "value" in spec:
        return F.lit(spec["value"])
    if "fields" in spec:
        return _object(sheet, spec["fields"])
    if "each" in spec:
        made = []
        for fields in spec["each"]:
            read = [_text(sheet, c).isNotNull() for c in mapped_columns(fields)]
            made.append(F.when(F.array_contains(F.array(*read), True), _object(sheet, fields)))
        return F.filter(F.array(*made), lambda x: x.isNotNull())
    if "rows" in spec:
        lists = {name: _items(sheet, s["column"], s.get("delimiter", ",")) for name, s in spec["rows"].items()}
        return F.transform(next(iter(lists.values())), lambda _, i: F.struct(*[F.get(x, i).alias(n) for n, x in lists.items()]))
    mode = spec.get("mode", "text")
    if mode not in ("text", "text+"):
        raise ValueError(f"unknown mode {mode!r} of column {spec['column']!r}")
    return _text(sheet, spec["column"]) if mode == "text" else _items(sheet, spec["column"], spec.get("delimiter", ","))


def _fitted(value: Column, have: DataType, want: DataType) -> Column:
    """``value`` with the fields of ``want``; what it lacks is null."""
    if isinstance(have, ArrayType) and isinstance(want, ArrayType):
        return F.transform(value, lambda x: _fitted(x, have.elementType, want.elementType))
    if isinstance(have, StructType) and isinstance(want, StructType):
        own = {f.name: f.dataType for f in have.fields}
        if extra := set(own) - set(want.fieldNames()):
            raise ValueError(f"inline entries have fields that linked ones lack: {sorted(extra)}")
        parts = [(_fitted(value[f.name], own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name) for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*parts))
    return value.cast(want)


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------


def map_records(sheets: Mapping[str, DataFrame], mapping: Mapping[str, Mapping[str, Spec]], root: str) -> DataFrame:
    """One row per record of the sheet ``root``: its ``record_id`` and the fields that ``mapping`` gives it.

    Rows without an id are left out. Links without a record are dropped, which
    may leave an empty list; a cell without links gives null. Order and
    repeats stay.
    """
    built: dict[str, DataFrame | None] = {}

    def build(table: str) -> DataFrame:
        if table in built:
            if built[table] is None:
                raise ValueError(f"records of {table} lead back to their own sheet")
            return built[table]
        built[table] = None
        sheet = sheets[table].where(_clean(F.col(KEY)).isNotNull())
        own, children = {}, {}
        for name, spec in mapping[table].items():
            if spec.get("mode") != "record+":
                own[name] = _cell(sheet, spec)
                continue
            linked = build(spec["table"])
            ids = _items(sheet, spec["column"], spec.get("delimiter", ","))
            own[f"__linked_{name}"] = ids.isNotNull()
            order = []
            if "order" in spec:
                number = as_int(_text(sheets[spec["table"]], spec["order"]))
                numbers = sheets[spec["table"]].select(strip(KEY).alias("__target"), number.isNull().alias("__last"), number.alias("__number"))
                order = [F.col("__last"), F.col("__number")]
            payload = linked.select(strip(KEY).alias("__target"), F.struct(*mapping[spec["table"]]).alias("payload"))
            links = sheet.select(KEY, F.posexplode(ids).alias("__pos", "__target")).join(payload, "__target")
            links = links.join(numbers, "__target") if order else links
            children[name] = links.select(KEY, F.struct(*order, "__pos").alias("k"), "payload")
            if "inline" in spec:
                own[f"__inline_{name}"] = _cell(sheet, spec["inline"])
        rows = assemble(sheet, own, children) if children else sheet.select(KEY, *[c.alias(n) for n, c in own.items()])

        def field(name: str) -> Column:
            if name not in children:
                return F.col(name)
            found = F.when(F.col(f"__linked_{name}"), F.col(name))
            if (inline := f"__inline_{name}") not in own:
                return found
            own_cells = _fitted(F.col(inline), rows.schema[inline].dataType, rows.schema[name].dataType)
            return F.when(F.size(name) > 0, F.col(name)).otherwise(own_cells)

        built[table] = rows.select(KEY, *[field(n).alias(n) for n in mapping[table]])
        return built[table]

    return build(root)


def as_documents(records: DataFrame) -> DataFrame:
    """(record_id, document): the fields of each record as JSON without empty values."""
    shaped = records.select(KEY, F.struct(*[c for c in records.columns if c != KEY]).alias("document"))
    return shaped.select(KEY, F.coalesce(pruned_json(shaped, "document"), F.lit("{}")).alias("document"))


def documents_from_exports(
    spark: SparkSession, folder: str, mapping: Mapping[str, Mapping[str, Spec]] = TEXT_UNIT_MAPPING, root: str = "text_units"
) -> DataFrame:
    """The records of both kinds of export, ``<folder>/csv`` and ``<folder>/dump``, with the ``source`` of each."""
    csv, dump = (
        map_records(read_exports(spark, f"{folder}/{kind}", kind, mapping), mapping, root).select(F.lit(kind).alias("source"), "*")
        for kind in ("csv", "dump")
    )
    return csv.unionByName(dump)


# --------------------------------------------------------------------------
# Parts, excerpts and contents
# --------------------------------------------------------------------------

#: Manuscripts with their parts, and text units with their witnesses, whose excerpts and contents may be records of their own.
LINKED_MAPPING: dict[str, dict[str, Spec]] = {
    "manuscripts": {
        "ark": {"column": "item_ark"},
        "shelfmark": {"column": "shelfmark"},
        "part": {
            "column": "part_ids", "mode": "record+", "table": "parts", "order": "sequence",
            "inline": {"each": [{
                "extent": {"column": "extent"},
                "support": {"rows": {"id": {"column": "support_ids"}, "label": {"column": "support_labels"}}},
            }]},
        },
    },
    "parts": {
        "label": {"column": "label"},
        "extent": {"column": "extent"},
        "support": {"rows": {"id": {"column": "support_ids"}, "label": {"column": "support_labels"}}},
        "para": {"column": "paracontent_ids", "mode": "record+", "table": "paracontents"},
    },
    "paracontents": {
        "type": {"fields": {"id": {"column": "type_id"}, "label": {"column": "type_label"}}},
        "locus": {"column": "locus"},
        "as_written": {"column": "as_written"},
    },
    "text_units": {
        "ark": {"column": "item_ark"},
        "label": {"column": "label"},
        "work_wit": {"column": "witness_ids", "mode": "record+", "table": "work_witnesses", "order": "sequence"},
    },
    "work_witnesses": {
        "work": {"fields": {"id": {"column": "work_id"}, "title": {"column": "work_title"}}},
        "locus": {"column": "locus"},
        "excerpt": {
            "column": "excerpt_ids", "mode": "record+", "table": "excerpts", "order": "sequence",
            "inline": {"each": [
                {"type": {"fields": {"id": {"value": kind}, "label": {"value": kind.title()}}}, "as_written": {"column": kind}}
                for kind in ("incipit", "explicit")
            ]},
        },
        "contents": {
            "column": "content_ids", "mode": "record+", "table": "contents", "order": "sequence",
            "inline": {"rows": {"label": {"column": "contents_labels", "delimiter": "|~|"}}},
        },
    },
    "excerpts": {
        "type": {"fields": {"id": {"column": "type_id"}, "label": {"column": "type_label"}}},
        "locus": {"column": "locus"},
        "as_written": {"column": "as_written"},
        "translation": {"column": "translation", "mode": "text+", "delimiter": "|~|"},
    },
    "contents": {"label": {"column": "label"}, "locus": {"column": "locus"}},
}


def linked_documents(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """(kind, record_id, document) of all manuscripts and text units.

    Parts, excerpts and contents come from their own sheets where a record
    links to them, in the order of their numbers, and from the record's own
    cells where it does not.
    """
    kinds = [as_documents(map_records(sheets, LINKED_MAPPING, root)).select(F.lit(root).alias("kind"), "*") for root in ("manuscripts", "text_units")]
    return kinds[0].union(kinds[1])
