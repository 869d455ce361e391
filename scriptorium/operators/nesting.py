"""Parallel lists to entries: zip cells aligned by position into structs or rows.

A catalogue record keeps one entry (a name, a date, an ink) spread over
several cells, each a list in the same order. These operators line the lists
up by position. They are narrow (``Generate`` and ``Project`` only), so they
never shuffle and scale with the number of records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.lists import index_range, longest


def explode_slots(
    df: DataFrame,
    keys: Sequence[str | Column],
    lists: Mapping[str, Column],
    count: Column | None = None,
    position: str = "position",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per record and slot, with the member of every list at that slot.

    ``count`` is the number of slots (default: the longest list). Slots are
    numbered from 1. With ``keep_empty`` a record without slots gives one row
    with position 0 and null members.
    """
    n = count if count is not None else longest(*lists.values())
    staged = df.select(
        *keys,
        *[c.alias(f"__l_{name}") for name, c in lists.items()],
        index_range(n).alias("__idx"),
    )
    key_names = [k if isinstance(k, str) else None for k in keys]
    key_cols = [F.col(k) if k is not None else None for k in key_names]
    if any(k is None for k in key_cols):
        raise ValueError("explode_slots keys must be column names")
    gen = F.explode_outer("__idx") if keep_empty else F.explode("__idx")
    rows = staged.select(*key_cols, *[F.col(f"__l_{n}") for n in lists], gen.alias("__i"))
    return rows.select(
        *key_cols,
        F.coalesce(F.col("__i") + 1, F.lit(0)).cast("int").alias(position),
        *[F.get(F.col(f"__l_{name}"), F.col("__i")).alias(name) for name in lists],
    )


def zip_structs(driver: Column, members: Mapping[str, Column], driver_name: str = "id") -> Column:
    """Array of structs, one per item of ``driver``, members taken by position."""
    return F.transform(
        driver,
        lambda x, i: F.struct(x.alias(driver_name), *[F.get(c, i).alias(n) for n, c in members.items()]),
    )


def zip_longest(members: Mapping[str, Column]) -> Column:
    """Array of structs with as many slots as the longest list; short lists give nulls."""
    n = longest(*members.values())
    return F.transform(
        index_range(n), lambda i: F.struct(*[F.get(c, i).alias(name) for name, c in members.items()])
    )
