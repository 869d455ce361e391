"""Column expressions for multi-valued catalogue cells.

Catalogue sheets store lists as delimited text: comma lists, lists joined by
the separator ``|~|`` and two-level lists split on ``|~|`` and then ``#``.
Every helper here returns a native Catalyst expression (``split``,
``transform``, ``filter``, ``get``), so the work stays in the JVM and inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The list separator used by the catalogue sheets.
SEP = "|~|"

# Characters treated as whitespace when trimming cells: the same set as
# Python's str.isspace(), i.e. Unicode White_Space plus the separator
# controls U+001C-U+001F that spreadsheet exports leave behind.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a quoted SQL literal, for SQL written against the tables.
WHITESPACE_SQL = "'" + WHITESPACE + "'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    if isinstance(c, str):
        return F.expr(_strip_sql(_name(c)))
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when the cell is null or only whitespace."""
    if isinstance(c, str):
        return F.expr(_blank_sql(_name(c)))
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null and whitespace-only cells."""
    return blank_to_null(c).isNull()


def _pattern(delim: str) -> str:
    return r"\Q" + delim + r"\E"


def raw_split(c: Column | str, delim: str) -> Column:
    """Split on a literal delimiter keeping every slot; a blank cell is an empty list."""
    if isinstance(c, str) and _sql_delim(delim):
        return F.expr(_raw_split_sql(_name(c), delim))
    c = col_of(c)
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(
        F.split(c, _pattern(delim), -1)
    )


def split_items(c: Column | str, delim: str = ",") -> Column:
    """Split on a literal delimiter; items trimmed, empty items null.

    A null or blank cell gives an empty array, so positions stay aligned with
    the other parallel lists of the same record.
    """
    if isinstance(c, str) and _sql_delim(delim):
        return F.expr(_items_sql(_name(c), delim))
    return F.transform(raw_split(c, delim), lambda x: blank_to_null(x))


def split_kept(c: Column | str, delim: str = ",") -> Column:
    """Split, trim and drop blank items (order kept)."""
    if isinstance(c, str) and _sql_delim(delim):
        return F.expr(f"filter({_items_sql(_name(c), delim)}, _k_ -> _k_ IS NOT NULL)")
    return F.filter(split_items(c, delim), lambda x: x.isNotNull())


def split_nested(c: Column | str, outer: str = SEP, inner: str = "#") -> Column:
    """Two-level list: outer slots (null when empty), each an array of non-blank inner items.

    A slot whose inner items are all blank becomes null.
    """
    if isinstance(c, str) and _sql_delim(outer) and _sql_delim(inner):
        kept = f"filter(transform(split(_o_, '{_regex(inner)}', -1), _y_ -> {_blank_sql('_y_')}), _y_ -> _y_ IS NOT NULL)"
        return F.expr(
            f"transform({_raw_split_sql(_name(c), outer)}, _o_ -> CASE WHEN size({kept}) > 0 THEN {kept} END)"
        )

    def slot(x: Column) -> Column:
        inner_items = F.filter(
            F.transform(F.split(x, _pattern(inner), -1), lambda y: blank_to_null(y)),
            lambda y: y.isNotNull(),
        )
        return F.when(F.size(inner_items) > 0, inner_items)

    return F.transform(raw_split(c, outer), slot)


# The helpers above build one SQL expression when given a column name, so a
# cell rule costs a single call into the JVM instead of one per sub-expression.
# Characters that must be bracketed to be taken literally in a regular expression.
_REGEX_SPECIAL = set(".|?*+(){}$")
_WS_SQL = "'" + WHITESPACE + "'"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_delim(delim: str) -> bool:
    return not any(ch in delim for ch in "\\[]^'")


def _regex(delim: str) -> str:
    return "".join(f"[{ch}]" if ch in _REGEX_SPECIAL else ch for ch in delim)


def _strip_sql(x: str) -> str:
    return f"btrim({x}, {_WS_SQL})"


def _blank_sql(x: str) -> str:
    return f"nullif(btrim({x}, {_WS_SQL}), '')"


def _raw_split_sql(x: str, delim: str) -> str:
    return f"CASE WHEN {_blank_sql(x)} IS NULL THEN CAST(array() AS array<string>) ELSE split({x}, '{_regex(delim)}', -1) END"


def _items_sql(x: str, delim: str) -> str:
    return f"transform({_raw_split_sql(x, delim)}, _s_ -> {_blank_sql('_s_')})"


def kept_or_null(arr: Column) -> Column:
    """An array of non-null items, or null when nothing remains."""
    kept = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, kept)


def as_int(c: Column | str) -> Column:
    """Trimmed text read as an integer when it is an optionally signed run of digits."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def longest(*arrays: Column) -> Column:
    """Length of the longest of several arrays (nulls count as empty)."""
    return F.greatest(F.lit(0), *[F.coalesce(F.size(a), F.lit(0)) for a in arrays])



def index_range(n: Column) -> Column:
    """Array [0, 1, ..., n-1]; empty for n <= 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
