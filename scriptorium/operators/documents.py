"""Nested documents: attach ordered child lists to records and prune empty values.

A catalogue record becomes one nested document: its own cells shaped into
fields and terms, plus ordered lists of linked child records (citations,
paracontents, witnesses). :func:`assemble` builds all of a record's child
lists with one grouping: the record's own row and every resolved link row
are unioned and grouped by record id, each child kind collected and sorted
by its order key. So a document costs one shuffle however many link
columns it has, and a record's lists are bounded by its own cells.

:func:`prune` removes nulls, empty lists and empty objects recursively
(empty strings are dropped from lists but kept as values, ``false`` is
kept), driven by the column's type, so ``to_json`` writes no empty values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from scriptorium.functions.lists import raw_split, strip


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once: it is bound to a lambda variable.

    Referring to a column expression twice copies its whole tree; binding it
    through a one-element ``transform`` keeps nested pruning linear in size.
    """
    return F.get(F.transform(F.array(value), body), 0)


def prune(c: Column, dtype: DataType) -> Column:
    """The value with nulls, empty lists and empty objects removed at every level."""
    if isinstance(dtype, StructType):
        names = [f.name for f in dtype.fields]
        built = F.struct(*[prune(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return let(built, lambda b: F.when(reduce(lambda x, y: x | y, [b[n].isNotNull() for n in names]), b))
    if isinstance(dtype, ArrayType):
        inner = F.transform(c, lambda x: prune(x, dtype.elementType))
        if isinstance(dtype.elementType, StringType):
            kept = F.filter(inner, lambda x: x.isNotNull() & (x != ""))
        else:
            kept = F.filter(inner, lambda x: x.isNotNull())
        return let(kept, lambda k: F.when(F.size(k) > 0, k))
    return c


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def prune_sql(ref: str, dtype: DataType, depth: int = 0) -> str:
    """SQL text of :func:`prune` applied to the expression ``ref``.

    Generating the whole pruning expression as one SQL text lets Spark parse
    it in a single call, instead of building a deep expression tree through
    thousands of calls from Python.
    """
    v = f"p{depth}"
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"'{f.name}', {prune_sql(f'{ref}.{_quote(f.name)}', f.dataType, depth + 1)}" for f in dtype.fields
        )
        present = " OR ".join(f"{v}.{_quote(f.name)} IS NOT NULL" for f in dtype.fields)
        return f"get(transform(array(named_struct({fields})), {v} -> CASE WHEN {present} THEN {v} END), 0)"
    if isinstance(dtype, ArrayType):
        inner = prune_sql(v, dtype.elementType, depth + 1)
        keep = f"{v} IS NOT NULL" + (f" AND {v} <> ''" if isinstance(dtype.elementType, StringType) else "")
        kept = f"filter(transform({ref}, {v} -> {inner}), {v} -> {keep})"
        return f"get(transform(array({kept}), {v} -> CASE WHEN size({v}) > 0 THEN {v} END), 0)"
    return ref


def pruned_json(df: DataFrame, column: str) -> Column:
    """``to_json`` of a struct column after pruning; null fields are omitted."""
    return F.expr(f"to_json({prune_sql(_quote(column), df.schema[column].dataType)})")


def link_rows(parent: DataFrame, column: str, key: str = "record_id") -> DataFrame:
    """``(key, link_pos, target_id)`` for every non-blank item of a comma link list (positions count blanks)."""
    return (
        parent.select(key, F.posexplode(raw_split(column, ",")).alias("__p", "__raw"))
        .select(key, (F.col("__p") + 1).alias("link_pos"), strip("__raw").alias("target_id"))
        .where(F.col("target_id") != "")
    )


def resolve_links(
    parent: DataFrame, column: str, children: DataFrame, order: Sequence[Column] = (), key: str = "record_id"
) -> DataFrame:
    """Link items resolved to child payloads: ``(key, k, payload)``, dangling links dropped.

    ``children`` has ``child_id`` and ``payload`` plus any columns used in
    ``order``; ``k`` is the sort key (``order`` then link position).
    """
    links = link_rows(parent, column, key)
    joined = links.join(children, links["target_id"] == children["child_id"])
    return joined.select(key, F.struct(*order, F.col("link_pos")).alias("k"), "payload")


def assemble(
    parent: DataFrame,
    own: Mapping[str, Column],
    children: Mapping[str, DataFrame],
    key: str = "record_id",
) -> DataFrame:
    """Each parent row's own fields with one ordered payload list per child kind.

    ``own`` maps field names to expressions over the parent; each child
    frame has ``key``, a sort key ``k`` and a ``payload``. Returns
    ``key``, the own fields and one array column per child kind (empty when
    a record has no such children).
    """
    self_row = parent.select(F.col(key).alias("__id"), F.struct(*[c.alias(n) for n, c in own.items()]).alias("__self"))
    kinds = {n: df.select(F.struct("k", "payload").alias("v")).schema["v"].dataType for n, df in children.items()}
    self_type = self_row.schema["__self"].dataType

    def shaped(df: DataFrame, kind: str | None) -> DataFrame:
        cols = [F.col("__id") if kind is None else F.col(key).alias("__id")]
        cols.append(F.col("__self") if kind is None else F.lit(None).cast(self_type).alias("__self"))
        for n, t in kinds.items():
            cols.append(F.struct("k", "payload").alias(n) if n == kind else F.lit(None).cast(t).alias(n))
        return df.select(*cols)

    rows = reduce(lambda a, b: a.unionByName(b), [shaped(self_row, None)] + [shaped(df, n) for n, df in children.items()])
    grouped = rows.groupBy("__id").agg(
        F.any_value("__self", True).alias("__self"),
        *[F.array_sort(F.collect_list(n)).alias(n) for n in kinds],
    )
    return grouped.where(F.col("__self").isNotNull()).select(
        F.col("__id").alias(key),
        *[F.col(f"__self.{n}").alias(n) for n in own],
        *[F.transform(n, lambda v: v["payload"]).alias(n) for n in kinds],
    )
