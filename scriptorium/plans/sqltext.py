"""Fragments for writing the jobs' equivalent SQL (DuckDB dialect).

Each job in this package may carry a SQL statement that states the same
result over the raw tables; the test suite runs it in DuckDB and compares.
These helpers spell the shared cell rules once: trimming with the
whitespace set of :data:`scriptorium.functions.lists.WHITESPACE`, literal
splitting that keeps empty slots, and blank-to-null items.
"""

from __future__ import annotations

from scriptorium.functions.lists import WHITESPACE_SQL

WS = WHITESPACE_SQL


def trimmed(x: str) -> str:
    return f"trim({x}, {WS})"


def item(x: str) -> str:
    """Trimmed text, null when empty."""
    return f"nullif(trim({x}, {WS}), '')"


def blank(x: str) -> str:
    return f"(coalesce(trim({x}, {WS}), '') = '')"


def split(x: str, d: str = ",") -> str:
    """All slots of a delimited cell; a blank cell has none."""
    return f"(CASE WHEN {blank(x)} THEN []::VARCHAR[] ELSE string_split({x}, '{d}') END)"


def items(x: str, d: str = ",") -> str:
    """Slots trimmed, empty slots null."""
    return f"list_transform({split(x, d)}, lambda s: {item('s')})"


def kept(x: str, d: str = ",") -> str:
    """Non-blank slots, trimmed, in order."""
    return f"list_filter({items(x, d)}, lambda s: s IS NOT NULL)"


def nested(x: str, outer: str = "|~|", inner: str = "#") -> str:
    """Two-level cell: per outer slot the non-blank inner items, null when none."""
    inner_items = f"list_filter(list_transform(string_split(o, '{inner}'), lambda y: {item('y')}), lambda y: y IS NOT NULL)"
    return (
        f"list_transform({split(x, outer)}, lambda o: "
        f"CASE WHEN len({inner_items}) > 0 THEN {inner_items} END)"
    )


def as_int(x: str) -> str:
    """Trimmed text read as an integer when it is an optionally signed run of digits."""
    return f"(CASE WHEN regexp_full_match({trimmed(x)}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed(x)} AS INTEGER) END)"
