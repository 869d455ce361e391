"""Operators on array columns that need rows from another table.

An anti join inside an array: the items of each document that appear in a
list of names are removed, order kept. The items are exploded with their
positions, anti-joined with the distinct names (a shuffle join that
adaptive execution turns into a broadcast when the list proves small), and
regrouped in position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.lists import strip


def remove_listed_items(docs: DataFrame, key: str, items: str, listed: DataFrame, name: str) -> DataFrame:
    """``(key, items, removed)``: each document's items without the listed names, in their order.

    Listed names are trimmed and blank names ignored; an empty list changes
    nothing. A document whose items all go keeps an empty array; ``removed``
    counts the dropped items (repeats included).
    """
    names = listed.select(strip(name).alias("__item")).where(F.col("__item") != "").distinct()
    exploded = docs.select(key, F.posexplode(items).alias("__pos", "__item"))
    kept = exploded.join(names, "__item", "left_anti")
    regrouped = kept.groupBy(F.col(key).alias("__k")).agg(
        F.array_sort(F.collect_list(F.struct("__pos", "__item"))).alias("__kept")
    )
    sizes = docs.select(key, F.size(items).alias("__n"))
    out = sizes.join(regrouped, sizes[key].eqNullSafe(regrouped["__k"]), "left")
    kept_items = F.coalesce(F.transform("__kept", lambda s: s["__item"]), F.array().cast("array<string>"))
    return out.select(
        key, kept_items.alias(items), (F.col("__n") - F.size(kept_items)).cast("int").alias("removed")
    )
