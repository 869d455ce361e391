"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies, the
source's target over its size. The whole part is fixed; the fractions are
rounded together: two documents at a time exchange words of probability mass
until one of them holds a whole copy or none. Small documents can't settle a
much larger one that way, so the large ones are rounded first, and the others
share what is left of the source's target. The words taken from a source
therefore never drift from its target by more than about one small document,
unless the small ones together can't make up for a large one. The exchanges run inside bounded groups, whose one undecided document each
meets the others' on the next level of a reduction tree.

Only DataFrame functions are used. The random numbers are hashes of the rows,
so a second run takes the same documents however the input is split.

A null text has no words and is never taken. A null source is a source of its
own. Rows that agree in id, source and size count as copies of one document
and share its draw. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.quality import SPACES
from scriptorium.llm.steps import saved

#: Documents that one task decides together; a level of the tree leaves one of them undecided.
GROUP = 128
#: Documents above this multiple of their source's mean size are rounded before the others.
LARGE = 4


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``size``.

    Sources take ``weights`` in turn, in code-point order with null last, and
    divide ``share`` times all words. No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight. The sources that
    reach their limit are those with the smallest limit per weight, so one
    ordered pass over the per-source totals finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    limits = totals.withColumn("w", given).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    filled = limits.withColumns(
        {
            "total": share * F.sum("source_size").over(everything),
            "cut": F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
            "open": F.sum("w").over(after),
        }
    ).withColumn("full", F.col("cut") + F.col("limit") / F.col("w") * F.col("open") <= F.col("total"))
    level = (F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(~F.col("full"), F.col("w"))
    ).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("limit"), level * F.col("w")))
    return filled.select("source", "source_size", "n_docs", target.alias("target"))


def _uniform(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _settle(group: Column) -> Column:
    """Round the fractions ``p`` of a group, largest documents first.

    Returns ``done``, the documents with a whole ``p``, and ``open``, the one
    that is left with a fraction.
    """

    def pair(acc: Column, b: Column) -> Column:
        a = acc["open"]
        rise = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
        fall = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
        up = b["u"] * (rise + fall) < fall
        a_ends = F.when(up, (1 - a["p"]) * a["size"] <= b["p"] * b["size"]).otherwise(
            a["p"] * a["size"] <= (1 - b["p"]) * b["size"]
        )
        moved = F.when(up, rise).otherwise(-fall)
        ended = F.when(a_ends, a.withField("p", F.when(up, 1.0).otherwise(0.0))).otherwise(
            b.withField("p", F.when(up, 0.0).otherwise(1.0))
        )
        left = F.when(a_ends, b.withField("p", b["p"] - moved / b["size"])).otherwise(
            a.withField("p", a["p"] + moved / a["size"])
        )
        return F.struct(F.concat(acc["done"], F.array(ended)).alias("done"), left.alias("open"))

    ranked = F.sort_array(group, asc=False)
    return F.element_at(
        F.transform(
            F.array(ranked),
            lambda g: F.aggregate(
                F.slice(g, 2, F.greatest(F.size(g) - 1, F.lit(0))),
                F.struct(F.slice(g, 1, 0).alias("done"), F.element_at(g, 1).alias("open")),
                pair,
            ),
        ),
        1,
    )


def choose_copies(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Copies of each document, from rows of ``doc_id``, ``source`` and ``size``.

    Returns one row for each distinct (doc_id, source, size) with ``n_rows``,
    the rows that share it, ``copies`` that each of them gets and ``extra``,
    the number of them that get one more; with the columns of ``targets``.
    """
    size, rows = F.col("size"), F.col("n_rows")
    units = _beside(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    is_large = size * F.col("n_docs") > LARGE * F.col("source_size")
    units = saved(units.withColumn("rate", rate).withColumn("large", is_large).drop("n_docs"), "mix-units")
    large = _round(units.where("large"), seed, "large")
    taken = large.groupBy("source").agg(
        F.sum(size * (F.col("copies") * rows + F.col("extra"))).alias("large_taken"), F.sum(size * rows).alias("large_size")
    )
    left = (F.col("target") - F.col("large_taken")) / (F.col("source_size") - F.col("large_size"))
    within = F.least(F.greatest(left, F.floor("rate")), F.ceil("rate"))
    others = _beside(units.where("not large"), saved(taken, "mix-large-taken")).withColumn(
        "rate", F.when(F.col("source_size") > F.col("large_size"), within).otherwise(F.col("rate"))
    )
    rounded = _round(others.drop("large_taken", "large_size"), seed, "others")
    return large.unionByName(rounded).drop("rate", "large")


def _beside(units: DataFrame, facts: DataFrame) -> DataFrame:
    """``units`` with the facts about their source, null where there are none."""
    facts = facts.withColumnRenamed("source", "__source")
    return units.join(facts, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def _round(units: DataFrame, seed: int, name: str) -> DataFrame:
    """``units`` with ``copies`` and ``extra``, which add up to about ``rate`` times the words of each source."""
    counts = saved(units.groupBy("source").agg(F.count("*").alias("n")), f"mix-{name}-counts")
    units = (
        units.withColumn("copies", F.floor("rate"))
        .withColumn("mass", F.col("n_rows") * (F.col("rate") - F.floor("rate")))
        .withColumn("extra", F.floor("mass"))
        .withColumn("p", F.when(F.col("size") > 0, F.col("mass") - F.floor("mass")).otherwise(0.0))
        .drop("mass")
    )
    kept = [c for c in units.columns if c not in ("size", "p", "source")]
    settled = units.where("p = 0")
    item = F.struct("size", _uniform("doc_id", "size", F.lit(seed)).alias("u"), "p", *kept)
    undecided = _beside(units.where("p > 0"), counts).select("source", "n", item.alias("item"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    level = 0
    while True:
        groups = F.ceil(F.col("n") / GROUP)
        rank = F.pmod(F.xxhash64("item.doc_id", "item.size", F.lit(seed + 1 + level)), groups)
        level_rows = saved(
            undecided.groupBy("source", "n", rank.alias("group"))
            .agg(_settle(F.collect_list("item")).alias("result"))
            .select("source", groups.alias("n"), "result.done", "result.open"),
            f"mix-{name}-level{level}",
        )
        done = level_rows.select("source", F.explode("done").alias("item"))
        settled = settled.unionByName(_flat(done, units.columns))
        undecided = level_rows.select("source", "n", F.col("open").withField("u", _uniform("open.u", F.lit(level))).alias("item"))
        if largest <= GROUP:
            break
        largest, level = -(-largest // GROUP), level + 1
    drawn = F.when(F.col("item.u") < F.col("item.p"), 1.0).otherwise(0.0)
    last = undecided.withColumn("item", F.col("item").withField("p", drawn))
    whole = settled.unionByName(_flat(last, units.columns))
    return whole.withColumn("extra", F.col("extra") + F.col("p").cast("long")).drop("p")


def _flat(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("source") if c == "source" else F.col(f"item.{c}").alias(c) for c in columns])


def mix(docs: DataFrame, **options: object) -> DataFrame:
    """How many words the mix takes of every document.

    Returns a row for each row of ``docs`` with ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    chosen = choose_copies(sizes, saved(source_targets(sizes, **options), "mix-targets"))
    each = chosen.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
    copies = F.col("copies") + (F.col("row") <= F.col("extra")).cast("long")
    return each.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    The plan has a row for each document, so it is not broadcast.
    """
    keys = ["doc_id", "source", "size"]
    sized = docs.withColumn("__size", word_count(F.col("text")))
    sizes = saved(sized.select("doc_id", "source", F.col("__size").alias("size")), "mix-sizes")
    chosen = choose_copies(sizes, saved(source_targets(sizes, **options), "mix-targets"))
    plan = chosen.select(*[F.col(c).alias(f"__of_{c}") for c in (*keys, "copies", "extra")])
    own = {"doc_id": "doc_id", "source": "source", "size": "__size"}
    same = [F.col(own[k]).eqNullSafe(F.col(f"__of_{k}")) for k in keys]
    row = F.row_number().over(Window.partitionBy(*own.values()).orderBy(F.xxhash64("text")))
    copies = F.col("__of_copies") + (F.col("__row") <= F.col("__of_extra")).cast("long")
    return (
        sized.withColumn("__row", row)
        .join(plan.hint("merge"), same[0] & same[1] & same[2])
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select(*docs.columns)
    )
