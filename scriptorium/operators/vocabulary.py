"""Controlled vocabularies: term lookups and ordered vocabulary lists.

Lookups are plain joins; Spark broadcasts the term list when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.lists import SEP, blank_to_null, split_kept, strip


def term_lookup(terms: DataFrame, vocabulary: str) -> DataFrame:
    """``(term_id, label)`` of one vocabulary; a repeated id keeps its first position.

    Ids and labels are trimmed; blank ids are skipped.
    """
    rows = terms.where(F.col("vocabulary") == vocabulary).select(
        blank_to_null("term_id").alias("term_id"),
        blank_to_null("label").alias("label"),
        "position",
    ).where(F.col("term_id").isNotNull())
    first = rows.groupBy("term_id").agg(
        F.min_by(F.struct("label"), F.struct("position", "label")).getField("label").alias("label")
    )
    return first


def vocabulary_terms(terms: DataFrame) -> DataFrame:
    """All ``(vocabulary, term_id, label)`` pairs with non-blank ids, trimmed."""
    return terms.select(
        "vocabulary",
        blank_to_null("term_id").alias("term_id"),
        blank_to_null("label").alias("label"),
        "position",
    ).where(F.col("term_id").isNotNull())


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """One ordered ``[{id, label}]`` list per vocabulary; blank ids skipped, repeats kept.

    Ordered by position (then id and label, so the result does not depend on
    how the shuffle delivers rows). A vocabulary with only blank ids gets an
    empty list.
    """
    keyed = terms.select(
        "vocabulary",
        F.when(
            blank_to_null("term_id").isNotNull(),
            F.struct(
                F.col("position").alias("position"),
                blank_to_null("term_id").alias("id"),
                strip("label").alias("label"),
            ),
        ).alias("t"),
    )
    grouped = keyed.groupBy("vocabulary").agg(F.array_sort(F.collect_list("t")).alias("sorted"))
    items = F.transform("sorted", lambda t: F.struct(t["id"].alias("id"), t["label"].alias("label")))
    return grouped.select("vocabulary", items.alias("terms"), F.size(items).cast("int").alias("term_count"))


def first_labels(terms: DataFrame) -> DataFrame:
    """``(vocabulary, term_id, label)``: for an id listed twice, the row with the smallest position wins.

    Ids are trimmed and blank ids skipped; labels are trimmed (a blank label stays ``""``).
    """
    rows = terms.select(
        "vocabulary", blank_to_null("term_id").alias("term_id"), strip("label").alias("label"), "position"
    ).where(F.col("term_id").isNotNull())
    return rows.groupBy("vocabulary", "term_id").agg(
        F.min(F.struct("position", "label")).getField("label").alias("label")
    )


def term_labels(df: DataFrame, terms: DataFrame, columns: Sequence[tuple[str, str, str]], sep: str = SEP) -> DataFrame:
    """Add label columns for comma id lists: labels joined with ``sep`` in list order.

    ``columns`` holds ``(id column, vocabulary, output column)``. Ids are
    trimmed, blanks dropped; unknown ids are skipped; repeats are kept; an
    empty result is ``""``. All columns of ``df`` are kept. Each distinct cell
    is looked up once, and the text of its labels joined back by the cell.
    """
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(voc).alias("vocabulary"), F.col(c).alias("cell")) for c, voc, _ in columns])).alias("x")
    ).select("x.*").where("cell IS NOT NULL").distinct()
    ids = cells.select("vocabulary", "cell", F.posexplode(split_kept("cell")).alias("i", "term_id"))
    found = ids.join(first_labels(terms), ["vocabulary", "term_id"]).where("label IS NOT NULL")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("i", "label"))), lambda s: s["label"])
    texts = found.groupBy("vocabulary", "cell").agg(F.array_join(in_order, sep).alias("text"))
    out = df
    for c, voc, name in columns:
        own = texts.where(F.col("vocabulary") == voc).select(F.col("cell").alias(f"__{name}"), F.col("text").alias(name))
        out = out.join(own, F.col(c) == F.col(f"__{name}"), "left")
    return out.select(*df.columns, *[F.coalesce(name, F.lit("")).alias(name) for _, _, name in columns])
