"""Table-level operators for catalogue sheets: conform, fill, combine, look up.

These are the small, reusable steps around the jobs: conforming a sheet to an expected column list,
dropping rows without a key, filling default and constant values, unioning
sheets whose headers differ, resolving one link to fields of another sheet,
full outer merges with pandas-style suffixes, placing items at explicit
positions, merging a JSON cell into the row and formatting display fields.
Each is one ``select``, ``filter`` or ``join``; none collects data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scriptorium.functions.lists import blank_to_null, strip


def _q(name: str) -> Column:
    """A column by name, quoted so that dots and spaces in headers are taken literally."""
    return F.col(f"`{name}`")


# --------------------------------------------------------------------------
# Conforming and filling
# --------------------------------------------------------------------------


def conform_columns(df: DataFrame, expected: Sequence[str], fill: str | None = None) -> DataFrame:
    """Exactly the expected columns in order: missing ones added as ``fill`` (null by default), extras dropped."""
    present = set(df.columns)
    return df.select(*[
        _q(c) if c in present else F.lit(fill).cast("string").alias(c) for c in expected
    ])


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is neither null nor blank; null text cells elsewhere become ``""``."""
    kept = df.where(blank_to_null(_q(key)).isNotNull())
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != key]
    return kept.na.fill("", subset=text) if text else kept


def rows_missing_value(df: DataFrame, column: str) -> DataFrame:
    """Whole rows where a column is null; whitespace and empty text count as values."""
    return df.where(_q(column).isNull())


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = {}, constants: Mapping[str, str] = {}) -> DataFrame:
    """Blank cells of the ``defaults`` columns take their default; ``constants`` become constant columns."""
    cols = []
    for c in df.columns:
        if c in defaults:
            cols.append(F.coalesce(blank_to_null(_q(c)), F.lit(defaults[c])).alias(c))
        elif c not in constants:
            cols.append(_q(c))
    cols += [F.lit(v).alias(k) for k, v in constants.items()]
    return df.select(*cols)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union-all of frames with the same columns, aligned by name."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_sheets(sheets: Sequence[DataFrame]) -> DataFrame:
    """Union-all of sheets aligned by column name; a column absent from a sheet is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sheets)


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def lookup_one(
    df: DataFrame, column: str, dim: DataFrame, key: str = "record_id", fields: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Resolve one link column to fields of another sheet (all of them by default); misses give nulls.

    The link is trimmed before matching. A target key held by two rows would
    multiply rows, so keys are expected to be unique (the audits report
    duplicates).
    """
    wanted = fields if fields is not None else [c for c in dim.columns if c != key]
    right = dim.select(_q(key).alias("__k"), *[_q(c).alias(prefix + c) for c in wanted])
    left = df.withColumn("__link", strip(_q(column)))
    return left.join(right, left["__link"] == right["__k"], "left").drop("__link", "__k")


def merge_outer(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join on ``key``; null keys match each other; clashing columns get ``_x`` and ``_y``."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lcols = [_q(c).alias(f"{c}_x" if c in clash else c) for c in left.columns if c != key]
    rcols = [_q(c).alias(f"{c}_y" if c in clash else c) for c in right.columns if c != key]
    lf = left.select(_q(key).alias("__lk"), *lcols)
    rf = right.select(_q(key).alias("__rk"), *rcols)
    joined = lf.join(rf, lf["__lk"].eqNullSafe(rf["__rk"]), "full")
    rest = [_q(c) for c in joined.columns if c not in ("__lk", "__rk")]
    return joined.select(F.coalesce("__lk", "__rk").alias(key), *rest)


# --------------------------------------------------------------------------
# Arrays and JSON cells
# --------------------------------------------------------------------------


def place_by_position(items: Column, positions: Column, label: str = "label") -> Column:
    """Items reordered by explicit 1-based positions; a blank label becomes ``Item <position>``.

    ``items`` is an array of structs with a ``label`` field and ``positions``
    a parallel array of integers. Items without a position keep their order
    after the placed ones.
    """
    tagged = F.transform(items, lambda x, i: F.struct(
        F.get(positions, i).isNull().alias("m"), F.get(positions, i).alias("p"), i.alias("i"), x.alias("v")
    ))

    def relabel(t: Column) -> Column:
        blank = blank_to_null(t["v"][label]).isNull()
        named = F.concat(F.lit("Item "), F.coalesce(t["p"], t["i"] + 1).cast("string"))
        return t["v"].withField(label, F.when(blank, named).otherwise(t["v"][label]))

    return F.transform(F.array_sort(tagged), relabel)


def merge_embedded_json(df: DataFrame, column: str, schema: StructType, into: str) -> DataFrame:
    """Merge the keys of a JSON cell into a struct column of the row; the cell's values win.

    Only the keys named in ``schema`` are read; a cell that does not parse
    changes nothing.
    """
    parsed = F.from_json(_q(column), schema)
    merged = reduce(
        lambda acc, f: acc.withField(f.name, F.coalesce(parsed[f.name], acc[f.name])) if f.name in _fields(df, into)
        else acc.withField(f.name, parsed[f.name]),
        schema.fields,
        _q(into),
    )
    return df.withColumn(into, merged)


def _fields(df: DataFrame, struct_col: str) -> set[str]:
    dtype = df.schema[struct_col].dataType
    return {f.name for f in dtype.fields} if isinstance(dtype, StructType) else set()


# --------------------------------------------------------------------------
# Display fields of the ingest sheet
# --------------------------------------------------------------------------


def format_display_fields(
    df: DataFrame, title_prefix: str, site_word: str, shelfmark: str = "shelfmark", date: str = "date",
    delivery: str = "delivery", image_count: str = "image_count",
) -> DataFrame:
    """Display title, date, delivery and image count columns of the ingest sheet.

    Title is ``title_prefix`` plus the shelfmark without ``site_word``;
    a date gets `` CE`` or becomes ``n.d.`` when blank; the delivery reads
    ``delivery <n>``; the image count is an integer, blank when zero or not
    a number.
    """
    sm = strip(F.regexp_replace(_q(shelfmark), r"\b" + site_word + r"\b", ""))
    d = blank_to_null(_q(date))
    n = F.regexp_extract(strip(_q(image_count)), r"^\+?([0-9]+)(\.0*)?$", 1).try_cast("long")
    return df.select(
        "*",
        F.concat(F.lit(title_prefix), F.regexp_replace(sm, r"\s+", " ")).alias("display_title"),
        F.when(d.isNull(), F.lit("n.d.")).otherwise(F.concat(d, F.lit(" CE"))).alias("display_date"),
        F.when(blank_to_null(_q(delivery)).isNull(), F.lit("")).otherwise(
            F.concat(F.lit("delivery "), strip(_q(delivery)))).alias("display_delivery"),
        F.when(n > 0, n.cast("string")).otherwise(F.lit("")).alias("display_image_count"),
    )

