"""Catalogue audits: every check returns one row per finding, never stops at the first.

The sheets are exported by hand and drift: links point at deleted records,
parallel lists lose an item, sequence numbers repeat or carry junk, labels
are typed outside their vocabulary, ARKs are reused. Each audit here scans
whole tables and reports findings as rows, so they can be counted, joined
and tracked over time (:func:`catalogue_quality_summary`).

Plans are scans plus ``posexplode`` (narrow), anti joins against target
keys (shuffle joins, or broadcast for the fixed-size term list), and
aggregations that combine map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import parse_one_json
from scriptorium.functions.lists import SEP, is_blank, raw_split, strip
from scriptorium.operators.assets import number_within_groups
from scriptorium.operators.tables import union_all
from scriptorium.operators.vocabulary import vocabulary_terms
from scriptorium.plans.sqltext import blank, item, split, trimmed
from scriptorium.sources.catalogue import read_table

# Columns of each catalogue sheet as the jobs of this package map them.
EXPECTED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "ms_objs": (
        "record_id", "item_ark", "shelfmark", "published", "delivery", "reconstruction", "type_id",
        "type_label", "state_id", "state_label", "summary", "extent", "weight", "dimensions", "foliation",
        "collation", "has_binding", "form_ids", "feature_ids", "feature_labels", "support_ids",
        "support_labels", "language_ids", "genre_ids", "overtext_arks", "overtext_labels", "overtext_locus",
        "overtext_sequence", "overtext_sequence_override", "other_layer_arks", "other_layer_type_ids",
        "other_layer_level", "other_layer_labels", "other_layer_sequence", "location_ids", "repository",
        "collection", "assoc_name_arks", "assoc_name_role_ids", "assoc_name_values", "assoc_name_as_written",
        "assoc_name_notes", "assoc_date_isos", "assoc_date_type_ids", "assoc_date_values", "paracontent_ids",
        "bib_ids", "related_json", "viscodex_urls", "iiif_manifest_urls", "iiif_thumbnail_urls",
        "image_count", "general_notes", "binding_notes", "condition_notes", "image_program_labels",
        "image_program_camera_operators", "image_program_imaging_dates", "image_rights",
        "desc_program_labels", "desc_program_statements", "metadata_rights", "message", "contributor",
        "added_by", "changed_at", "last_modified",
    ),
    "layers": (
        "record_id", "item_ark", "reconstruction", "state_id", "state_label", "label", "locus", "summary",
        "extent", "script_ids", "script_labels", "writing_system", "writing_note", "ink_locus", "ink_color",
        "ink_note", "layout_locus", "layout_columns", "layout_lines", "layout_dimensions", "text_unit_arks",
        "text_unit_labels", "text_unit_locus", "text_unit_sequence", "text_unit_sequence_override",
        "assoc_name_arks", "assoc_name_role_ids", "assoc_name_values", "assoc_name_as_written",
        "assoc_name_notes", "assoc_date_isos", "assoc_date_type_ids", "assoc_date_values", "paracontent_ids",
        "bib_ids", "feature_ids", "feature_labels", "parent_arks", "desc_program_labels",
        "desc_program_statements", "metadata_rights", "message", "contributor", "added_by", "changed_at",
        "last_modified",
    ),
    "text_units": (
        "record_id", "item_ark", "reconstruction", "label", "locus", "summary", "language_ids",
        "language_labels", "feature_ids", "feature_labels", "witness_ids", "paracontent_ids", "bib_ids",
        "contents_notes", "general_notes", "reconstructed_from", "parent_arks", "desc_program_labels",
        "desc_program_statements", "metadata_rights", "message", "contributor", "added_by", "changed_at",
        "last_modified",
    ),
    "work_witnesses": (
        "record_id", "sequence", "work_id", "work_title", "work_creators", "work_genre_ids",
        "work_genre_labels", "alt_title", "as_written", "locus", "bib_ids", "contents_labels", "notes",
    ),
    "paracontents": (
        "record_id", "type_id", "type_label", "subtype_ids", "subtype_labels", "locus", "label",
        "as_written", "language_ids", "language_labels", "script_ids", "script_labels", "translation",
        "assoc_name_arks", "assoc_name_role_ids", "assoc_name_values", "assoc_name_as_written",
        "assoc_name_notes", "notes",
    ),
    "bibs": (
        "record_id", "uuid", "short_code", "citation", "range", "type_id", "type_label", "url",
        "alt_shelfmark", "notes",
    ),
}

# Link columns: (source sheet, column, target sheet). Targets are keyed by record_id.
LINKS: tuple[tuple[str, str, str], ...] = (
    ("ms_objs", "paracontent_ids", "paracontents"),
    ("layers", "paracontent_ids", "paracontents"),
    ("text_units", "paracontent_ids", "paracontents"),
    ("ms_objs", "bib_ids", "bibs"),
    ("layers", "bib_ids", "bibs"),
    ("text_units", "bib_ids", "bibs"),
    ("work_witnesses", "bib_ids", "bibs"),
    ("text_units", "witness_ids", "work_witnesses"),
)

# Parallel-list groups: (sheets, [(column, delimiter), ...]); the first column drives.
LIST_GROUPS: tuple[tuple[tuple[str, ...], tuple[tuple[str, str], ...]], ...] = (
    (("text_units", "paracontents"), (("language_ids", ","), ("language_labels", ","))),
    (("ms_objs", "layers", "text_units"), (("feature_ids", ","), ("feature_labels", ","))),
    (("ms_objs",), (("support_ids", ","), ("support_labels", ","))),
    (("layers", "paracontents"), (("script_ids", ","), ("script_labels", ","))),
    (("ms_objs", "layers", "paracontents"), (
        ("assoc_name_arks", ","), ("assoc_name_role_ids", ","), ("assoc_name_values", SEP),
        ("assoc_name_as_written", SEP), ("assoc_name_notes", SEP),
    )),
    (("layers",), (("text_unit_arks", ","), ("text_unit_labels", SEP), ("text_unit_locus", SEP))),
)

# Term pairs: (sheet, id column, label column, vocabulary); label None marks a scalar pair.
TERM_LISTS: tuple[tuple[str, str, str, str, bool], ...] = (
    ("ms_objs", "feature_ids", "feature_labels", "feature", True),
    ("layers", "feature_ids", "feature_labels", "feature", True),
    ("text_units", "feature_ids", "feature_labels", "feature", True),
    ("ms_objs", "support_ids", "support_labels", "support", True),
    ("text_units", "language_ids", "language_labels", "language", True),
    ("paracontents", "language_ids", "language_labels", "language", True),
    ("layers", "script_ids", "script_labels", "script", True),
    ("paracontents", "script_ids", "script_labels", "script", True),
    ("ms_objs", "state_id", "state_label", "state", False),
    ("layers", "state_id", "state_label", "state", False),
)

# Sequence lists: (sheet, sequence column, item column, override column or None).
SEQUENCE_LISTS: tuple[tuple[str, str, str, str | None], ...] = (
    ("ms_objs", "overtext_sequence", "overtext_arks", "overtext_sequence_override"),
    ("ms_objs", "other_layer_sequence", "other_layer_arks", None),
    ("layers", "text_unit_sequence", "text_unit_arks", "text_unit_sequence_override"),
)



# --------------------------------------------------------------------------
# Columns
# --------------------------------------------------------------------------


def drift(headers: DataFrame, expected: DataFrame) -> DataFrame:
    """Missing and unexpected columns from ``(table_name, column_name)`` header and expectation rows."""
    h = headers.select("table_name", strip("column_name").alias("column_name")).distinct()
    e = expected.select("table_name", strip("column_name").alias("column_name")).distinct()
    missing = e.join(h, ["table_name", "column_name"], "left_anti").withColumn("kind", F.lit("missing"))
    unexpected = h.join(e, ["table_name", "column_name"], "left_anti").withColumn("kind", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def column_drift(
    spark: SparkSession, data_dir: str, expected: Mapping[str, Sequence[str]] = EXPECTED_COLUMNS
) -> DataFrame:
    """Per sheet, expected columns that are missing and present columns that are not expected."""
    headers = [
        (t, c) for t in expected for c in read_table(spark, data_dir, t).columns
    ]
    wanted = [(t, c) for t, cols in expected.items() for c in cols]
    schema = "table_name string, column_name string"
    return drift(spark.createDataFrame(headers, schema), spark.createDataFrame(wanted, schema))


# --------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------


def link_items(df: DataFrame, column: str) -> DataFrame:
    """``(record_id, position, target_id)`` for every non-blank item of a comma link list.

    Positions count blank items too, so they point into the cell as written.
    """
    return (
        df.select("record_id", F.posexplode(raw_split(column, ",")).alias("p", "raw"))
        .select("record_id", (F.col("p") + 1).cast("int").alias("position"), strip("raw").alias("target_id"))
        .where(F.col("target_id") != "")
    )


def _link_item_array(column: str, target: str) -> Column:
    """``[{link_column, target_table, position, target_id}]`` of one comma link cell, blanks dropped."""
    items = F.transform(raw_split(column, ","), lambda x, i: F.struct(
        F.lit(column).alias("link_column"), F.lit(target).alias("target_table"),
        (i + 1).cast("int").alias("position"), strip(x).alias("target_id"),
    ))
    return F.filter(items, lambda it: it["target_id"] != "")


def dangling(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Link items of ``df[column]`` whose id is no ``record_id`` of ``target``."""
    keys = target.select(F.col("record_id").alias("target_id")).distinct()
    return link_items(df, column).join(keys, "target_id", "left_anti")


def dangling_links(spark: SparkSession, data_dir: str, links: Sequence[tuple[str, str, str]] = LINKS) -> DataFrame:
    """Link ids in the catalogue sheets that point to no record of their target sheet.

    Each source sheet is scanned once for all its link columns, and all
    link items meet the union of target keys in a single anti join keyed by
    ``(target sheet, id)``.
    """
    by_source: dict[str, list[tuple[str, str]]] = {}
    for source, column, target in links:
        by_source.setdefault(source, []).append((column, target))
    items = union_all([
        read_table(spark, data_dir, source).select(
            F.lit(source).alias("source_table"), "record_id",
            F.explode(F.concat(*[_link_item_array(c, t) for c, t in cols])).alias("l"),
        ).select("source_table", "record_id", "l.link_column", "l.target_table", "l.position", "l.target_id")
        for source, cols in by_source.items()
    ])
    keys = union_all([
        read_table(spark, data_dir, t).select(F.lit(t).alias("target_table"), F.col("record_id").alias("target_id"))
        for t in sorted({t for _, _, t in links})
    ]).distinct()
    return items.join(keys, ["target_table", "target_id"], "left_anti").select(
        "source_table", "record_id", "link_column", "position", "target_id"
    )


# --------------------------------------------------------------------------
# Parallel lists
# --------------------------------------------------------------------------


def _misaligned_checks(columns: Sequence[tuple[str, str]]) -> Column:
    """Array of ``{column_name, driver_length, length}`` for member lists whose length differs."""
    (driver, d_delim), others = columns[0], columns[1:]
    n = F.size(raw_split(driver, d_delim)).cast("int")
    checks = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), n.alias("driver_length"),
            F.size(raw_split(c, d)).cast("int").alias("length"), is_blank(c).alias("blank"),
        )
        for c, d in others
    ])
    return F.filter(checks, lambda x: ~x["blank"] & (x["length"] != x["driver_length"]))


def misaligned(df: DataFrame, table: str, groups: Sequence[Sequence[tuple[str, str]]]) -> DataFrame:
    """Non-blank member lists whose length differs from their driving list's, for several groups at once."""
    return df.select(
        F.lit(table).alias("table_name"), "record_id",
        F.explode(F.concat(*[_misaligned_checks(g) for g in groups])).alias("c"),
    ).select("table_name", "record_id", "c.column_name", "c.driver_length", "c.length")


def misaligned_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel multi-valued cells whose item count disagrees with their driving list (one scan per sheet)."""
    by_table: dict[str, list] = {}
    for tables, cols in LIST_GROUPS:
        for t in tables:
            by_table.setdefault(t, []).append(cols)
    return union_all([misaligned(read_table(spark, data_dir, t), t, groups) for t, groups in by_table.items()])


# --------------------------------------------------------------------------
# Sequences
# --------------------------------------------------------------------------

_INT_TEXT = r"^[+-]?[0-9]+$"


def _sequence_breach_array(seq: str, items: str, override: str | None) -> Column:
    """Findings of one sequence list as ``[{list_name, rule, detail}]``."""

    def row(rule: str, detail: Column, name: str = seq) -> Column:
        return F.struct(F.lit(name).alias("list_name"), F.lit(rule).alias("rule"), detail.cast("string").alias("detail"))

    values = F.transform(raw_split(seq, ","), strip)
    n_items = F.size(raw_split(items, ","))
    missing = F.when((n_items > 0) & (F.size(values) < n_items), F.array(row("missing", F.lit(None)))).otherwise(F.array())
    not_int = F.transform(F.filter(values, lambda x: ~x.rlike(_INT_TEXT)), lambda x: row("not_integer", x))
    ints = F.transform(F.filter(values, lambda x: x.rlike(_INT_TEXT)), lambda x: x.try_cast("int"))
    repeated = F.transform(
        F.filter(F.array_distinct(ints), lambda v: F.size(F.filter(ints, lambda w: w == v)) > 1),
        lambda v: row("repeated", v),
    )
    found = [missing, not_int, repeated]
    if override:
        ovr = F.transform(raw_split(override, ","), strip)
        o_ints = F.array_sort(F.transform(F.filter(ovr, lambda x: x.rlike(_INT_TEXT)), lambda x: x.try_cast("int")))
        expected = F.when(n_items > 0, F.sequence(F.lit(1), n_items)).otherwise(F.array().cast("array<int>"))
        bad = (F.size(ovr) > 0) & ~(o_ints == expected)
        found.append(F.when(bad, F.array(row("not_permutation", F.lit(None), override))).otherwise(F.array()))
    return F.concat(*found)


def sequence_breaches(
    df: DataFrame, table: str, seq: str, items: str, override: str | None, more: Sequence[tuple[str, str, str | None]] = ()
) -> DataFrame:
    """Missing, non-integer and repeated sequence numbers, and override lists that are no permutation.

    ``more`` adds further ``(sequence, items, override)`` lists of the same
    sheet, all checked in one scan.
    """
    lists = [(seq, items, override), *more]
    return df.select(
        "record_id", F.explode(F.concat(*[_sequence_breach_array(a, b, c) for a, b, c in lists])).alias("b")
    ).select(F.lit(table).alias("table_name"), "record_id", "b.list_name", "b.rule", "b.detail")


def witness_breaches(text_units: DataFrame, witnesses: DataFrame) -> DataFrame:
    """Linked witnesses of each text unit whose sequence is blank or not an integer."""
    links = link_items(text_units, "witness_ids").select("record_id", F.col("target_id").alias("witness_id"))
    bad = witnesses.where(~strip("sequence").rlike(_INT_TEXT) | is_blank("sequence")).select(
        F.col("record_id").alias("witness_id")
    ).distinct()
    return links.join(bad, "witness_id").select(
        F.lit("text_units").alias("table_name"), "record_id", F.lit("witness_ids").alias("list_name"),
        F.lit("not_integer").alias("rule"), F.col("witness_id").alias("detail"),
    ).distinct()


def bad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the ordering assumptions in layer, text-unit and witness sequence lists."""
    by_table: dict[str, list] = {}
    for t, seq, items, override in SEQUENCE_LISTS:
        by_table.setdefault(t, []).append((seq, items, override))
    parts = [
        sequence_breaches(read_table(spark, data_dir, t), t, *lists[0], more=lists[1:])
        for t, lists in by_table.items()
    ]
    parts.append(witness_breaches(read_table(spark, data_dir, "text_units"), read_table(spark, data_dir, "work_witnesses")))
    return union_all(parts)


# --------------------------------------------------------------------------
# Vocabulary
# --------------------------------------------------------------------------


def _pair_array(ids: str, labels: str, vocabulary: str, is_list: bool) -> Column:
    """``[{vocabulary, position, term_id, label}]`` of one id/label pair of cells; blank ids skipped."""
    if is_list:
        id_list = F.transform(raw_split(ids, ","), strip)
        label_list = F.transform(raw_split(labels, ","), strip)
        pairs = F.transform(id_list, lambda x, i: F.struct(
            F.lit(vocabulary).alias("vocabulary"), (i + 1).cast("int").alias("position"), x.alias("term_id"),
            F.get(label_list, i).alias("label"),
        ))
    else:
        pairs = F.array(F.struct(
            F.lit(vocabulary).alias("vocabulary"), F.lit(1).alias("position"), strip(ids).alias("term_id"),
            strip(labels).alias("label"),
        ))
    return F.filter(pairs, lambda p: p["term_id"].isNotNull() & (p["term_id"] != ""))


def term_pairs(df: DataFrame, table: str, lists: Sequence[tuple[str, str, str, bool]]) -> DataFrame:
    """``(table_name, record_id, vocabulary, position, term_id, label)`` of several pair lists in one scan."""
    return df.select(
        F.lit(table).alias("table_name"), "record_id",
        F.explode(F.concat(*[_pair_array(*x) for x in lists])).alias("p"),
    ).select("table_name", "record_id", "p.vocabulary", "p.position", "p.term_id", "p.label")


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controlled terms whose id and label pair is not in its vocabulary.

    Each sheet is scanned once for all its pairs; the pairs meet the term
    list in one anti join.
    """
    vocab = vocabulary_terms(read_table(spark, data_dir, "terms")).select(
        "vocabulary", F.col("term_id").alias("v_id"), F.col("label").alias("v_label")
    ).distinct()
    by_table: dict[str, list] = {}
    for t, ids, labels, voc, is_list in TERM_LISTS:
        by_table.setdefault(t, []).append((ids, labels, voc, is_list))
    pairs = union_all([term_pairs(read_table(spark, data_dir, t), t, lists) for t, lists in by_table.items()])
    cond = (
        (pairs["vocabulary"] == vocab["vocabulary"])
        & (pairs["term_id"] == vocab["v_id"])
        & (F.coalesce(pairs["label"], F.lit("")) == F.coalesce(vocab["v_label"], F.lit("")))
    )
    return pairs.join(vocab, cond, "left_anti")


# --------------------------------------------------------------------------
# The record hierarchy
# --------------------------------------------------------------------------

# Parent ARK lists: (child sheet, parent sheet).
PARENTS = (("layers", "ms_objs"), ("text_units", "layers"))


def _ark_items(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``(record_id, <alias>_pos, <alias>)``: non-blank items of a comma ARK list, trimmed."""
    return (
        df.select("record_id", F.posexplode(raw_split(column, ",")).alias("p", "raw"))
        .select("record_id", (F.col("p") + 1).cast("int").alias("position"), strip("raw").alias(alias))
        .where(F.col(alias) != "")
    )


def dangling_parent_arks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent ARKs of layers and text units that are the ARK of no manuscript or layer."""
    parts = []
    for child, parent in PARENTS:
        items = _ark_items(read_table(spark, data_dir, child), "parent_arks", "parent_ark")
        arks = read_table(spark, data_dir, parent).select(strip("item_ark").alias("parent_ark")).distinct()
        parts.append(items.join(arks, "parent_ark", "left_anti").select(
            F.lit(child).alias("table_name"), "record_id", "position", "parent_ark"
        ))
    return union_all(parts)


def unreciprocated_layer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer and text-unit links stated on one side only.

    A layer lists text units by ARK and a text unit lists its parent layers
    by ARK. A pair named by the layer but not by the text unit gives
    ``side = 'layer'``; named by the text unit only, ``side = 'text_unit'``.
    Pairs are matched on trimmed ARKs; records without an ARK are matched by
    none.
    """
    layers = read_table(spark, data_dir, "layers")
    units = read_table(spark, data_dir, "text_units")
    layer_ark = layers.select(F.col("record_id").alias("layer_id"), strip("item_ark").alias("layer_ark"))
    unit_ark = units.select(F.col("record_id").alias("unit_id"), strip("item_ark").alias("unit_ark"))
    down = _ark_items(layers, "text_unit_arks", "unit_ark").select(F.col("record_id").alias("layer_id"), "unit_ark")
    down = down.join(layer_ark, "layer_id").select("layer_ark", "unit_ark").distinct()
    up = _ark_items(units, "parent_arks", "layer_ark").select(F.col("record_id").alias("unit_id"), "layer_ark")
    up = up.join(unit_ark, "unit_id").select("layer_ark", "unit_ark").distinct()
    only_down = down.join(up, ["layer_ark", "unit_ark"], "left_anti").withColumn("side", F.lit("layer"))
    only_up = up.join(down, ["layer_ark", "unit_ark"], "left_anti").withColumn("side", F.lit("text_unit"))
    return only_down.unionByName(only_up).where(
        F.col("layer_ark").isNotNull() & (F.col("layer_ark") != "") & F.col("unit_ark").isNotNull()
        & (F.col("unit_ark") != "")
    ).select("layer_ark", "unit_ark", "side")


def vocabulary_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the controlled vocabularies: blank ids, ids listed again later, untrimmed labels.

    Copies of a row (same vocabulary and position) count once. An id listed
    again is reported on every row after its first position, which is the
    row lookups use.
    """
    terms = read_table(spark, data_dir, "terms").dropDuplicates(["vocabulary", "position"])
    rows = terms.select("vocabulary", "position", strip("term_id").alias("term_id"), F.col("label"))
    first = rows.where(F.col("term_id") != "").groupBy("vocabulary", "term_id").agg(F.min("position").alias("first"))
    checked = rows.join(first, ["vocabulary", "term_id"], "left")
    issues = F.filter(F.array(
        F.when(F.coalesce(F.col("term_id"), F.lit("")) == "", F.lit("blank_id")),
        F.when(F.col("position") > F.col("first"), F.lit("repeated_id")),
        F.when(F.col("label") != strip("label"), F.lit("untrimmed_label")),
    ), lambda x: x.isNotNull())
    return checked.select("vocabulary", "position", "term_id", "label", F.explode(issues).alias("issue"))


# --------------------------------------------------------------------------
# Duplicates and blanks
# --------------------------------------------------------------------------


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of a column held by more than one row, with their row counts (null is a value)."""
    return (
        df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.col(column).alias("item_ark"), "row_count")
    )


def duplicate_arks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet, ARK values on more than one row, ranked by count."""
    dups = union_all([duplicate_values(read_table(spark, data_dir, t), t, "item_ark") for t in ("ms_objs", "layers", "text_units")])
    ranked = number_within_groups(
        dups, "table_name", [F.col("row_count").desc(), F.col("item_ark").asc_nulls_first()], "rank"
    )
    return ranked.select("table_name", "item_ark", "row_count", "rank")


def rows_missing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of layers, text units and paracontents whose label is null."""
    return union_all([
        read_table(spark, data_dir, t).where(F.col("label").isNull()).select(
            F.lit(t).alias("table_name"), "record_id", "label"
        )
        for t in ("layers", "text_units", "paracontents")
    ])


# --------------------------------------------------------------------------
# Summary
# --------------------------------------------------------------------------


def catalogue_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit findings counted per sheet and rule."""
    rows = union_all([
        dangling_links(spark, data_dir).select(
            F.col("source_table").alias("table_name"), F.lit("dangling").alias("rule"), "record_id",
            F.lit(1).cast("bigint").alias("weight"),
        ),
        misaligned_lists(spark, data_dir).select("table_name", F.lit("misaligned").alias("rule"), "record_id",
                                                  F.lit(1).cast("bigint").alias("weight")),
        bad_sequences(spark, data_dir).select("table_name", "rule", "record_id", F.lit(1).cast("bigint").alias("weight")),
        unknown_terms(spark, data_dir).select("table_name", F.lit("unknown_term").alias("rule"), "record_id",
                                               F.lit(1).cast("bigint").alias("weight")),
    ])
    summary = rows.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("record_id").alias("records")
    )
    dups = union_all([duplicate_values(read_table(spark, data_dir, t), t, "item_ark") for t in ("ms_objs", "layers", "text_units")])
    dup_summary = dups.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("row_count").cast("bigint").alias("records")
    ).select("table_name", F.lit("duplicate_ark").alias("rule"), "findings", "records")
    return summary.unionByName(dup_summary)


# --------------------------------------------------------------------------
# JSON records
# --------------------------------------------------------------------------

# Required and allowed top-level keys of each record kind.
REQUIRED_KEYS: Mapping[str, tuple[str, ...]] = {
    "works": ("ark", "pref_title"),
    "agents": ("ark", "type", "pref_name"),
    "places": ("ark", "type", "pref_name"),
    "text_units": ("ark", "reconstruction", "label", "locus", "lang", "work_wit", "desc_provenance"),
}
ALLOWED_KEYS: Mapping[str, tuple[str, ...]] = {
    "works": ("ark", "pref_title", "alt_title", "genre", "creator", "rel_con", "refno", "bib"),
    "agents": ("ark", "type", "pref_name", "alt_name", "gender", "birth", "death", "rel_con"),
    "places": ("ark", "type", "pref_name", "geojson"),
    "text_units": (
        "ark", "reconstruction", "label", "summary", "locus", "lang", "work_wit", "para", "features", "note",
        "bib", "desc_provenance", "cataloguer", "reconstructed_from", "parent",
    ),
}
# Keys holding one controlled term, and keys holding a list of them.
TERM_KEYS = ("type", "gender")
TERM_LIST_KEYS = ("genre", "lang")


def _kind_list(mapping: Mapping[str, Sequence[str]]) -> Column:
    """The key list of the row's record kind as an array column (empty for other kinds)."""
    expr = F.array().cast("array<string>")
    for kind, keys in mapping.items():
        expr = F.when(F.col("record_kind") == kind, F.array(*[F.lit(k) for k in keys])).otherwise(expr)
    return expr


def _is_term(v: Column) -> Column:
    """True for a JSON object whose keys are exactly ``id`` and ``label``; null when not an object."""
    keys = F.json_object_keys(F.to_json(v))
    return F.array_sort(keys) == F.array(F.lit("id"), F.lit("label"))


def validate(records: DataFrame) -> DataFrame:
    """Rule violations of raw JSON records: ``(file_name, record_kind, rule, detail)``."""
    parsed = records.select(
        "file_name", "record_kind", parse_one_json("body").alias("v"),
        F.json_object_keys("body").alias("keys"),
    )
    v = F.col("v")
    keys = F.coalesce(F.col("keys"), F.array().cast("array<string>"))

    def row(rule: str, detail: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), detail.cast("string").alias("detail"))

    required = F.transform(F.array_except(_kind_list(REQUIRED_KEYS), keys), lambda k: row("required", k))
    known_kind = F.col("record_kind").isin(list(ALLOWED_KEYS))
    unknown = F.when(known_kind, F.transform(
        F.filter(keys, lambda k: ~F.array_contains(_kind_list(ALLOWED_KEYS), k)), lambda k: row("unknown", k)
    )).otherwise(F.array())
    recon = F.variant_get(v, "$.reconstruction", "variant")
    type_bad = F.when(
        F.array_contains(keys, "reconstruction") & (F.coalesce(F.schema_of_variant(recon), F.lit("")) != "BOOLEAN"),
        F.array(row("type", F.lit("reconstruction"))),
    ).otherwise(F.array())
    term_rows = []
    for key in TERM_KEYS:
        one = F.try_variant_get(v, f"$.{key}", "variant")
        term_rows.append(
            F.when(F.array_contains(keys, key) & (_is_term(one) == F.lit(False)), F.array(row("term", F.lit(key))))
            .otherwise(F.array())
        )
    for key in TERM_LIST_KEYS:
        items = F.coalesce(F.try_variant_get(v, f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))
        term_rows.append(F.transform(F.filter(items, lambda x: _is_term(x) == F.lit(False)), lambda x: row("term", F.lit(key))))
    checks = F.when(
        v.isNull(), F.array(row("parse", F.lit(None)))
    ).otherwise(F.concat(required, unknown, type_bad, *term_rows))
    return parsed.select("file_name", "record_kind", F.explode(checks).alias("c")).select(
        "file_name", "record_kind", "c.rule", "c.detail"
    )


def validate_portal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule violation of every raw JSON record; valid records give no rows."""
    return validate(read_table(spark, data_dir, "portal_records"))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# --------------------------------------------------------------------------

DANGLING_LINKS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source_table, record_id, '{c}' AS link_column, i::INTEGER AS position, t AS target_id
FROM (SELECT record_id, i, {trimmed('l[i]')} AS t FROM
  (SELECT record_id, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT record_id, {split(c)} AS l FROM {s})))
WHERE t <> '' AND t NOT IN (SELECT record_id FROM {tgt})"""
    for s, c, tgt in LINKS
)

MISALIGNED_LISTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, record_id, '{c}' AS column_name, len({split(cols[0][0], cols[0][1])})::INTEGER AS driver_length,
  len({split(c, d)})::INTEGER AS length FROM {t}
WHERE NOT {blank(c)} AND len({split(c, d)}) <> len({split(cols[0][0], cols[0][1])})"""
    for tables, cols in LIST_GROUPS for t in tables for c, d in cols[1:]
)

DUPLICATE_ARKS_SQL = " UNION ALL ".join(
    f"""SELECT table_name, item_ark, row_count,
  row_number() OVER (PARTITION BY table_name ORDER BY row_count DESC, item_ark ASC NULLS FIRST)::INTEGER AS rank
FROM (SELECT '{t}' AS table_name, item_ark, count(*) AS row_count FROM {t} GROUP BY item_ark HAVING count(*) > 1)"""
    for t in ("ms_objs", "layers", "text_units")
)

ROWS_MISSING_LABEL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, record_id, label FROM {t} WHERE label IS NULL" for t in ("layers", "text_units", "paracontents")
)


def _pairs_sql(t: str, ids: str, labels: str, voc: str, is_list: bool) -> str:
    if is_list:
        return f"""SELECT '{t}' AS table_name, record_id, '{voc}' AS vocabulary, i::INTEGER AS position,
  {trimmed('ids[i]')} AS term_id, {trimmed('labels[i]')} AS label
FROM (SELECT record_id, ids, labels, unnest(generate_series(1, len(ids))) AS i
      FROM (SELECT record_id, {split(ids)} AS ids, {split(labels)} AS labels FROM {t}))"""
    return f"""SELECT '{t}' AS table_name, record_id, '{voc}' AS vocabulary, 1 AS position,
  {trimmed(ids)} AS term_id, {trimmed(labels)} AS label FROM {t}"""


UNKNOWN_TERMS_SQL = f"""
WITH vocab AS (SELECT DISTINCT vocabulary, {item('term_id')} AS v_id, {item('label')} AS v_label
               FROM terms WHERE {item('term_id')} IS NOT NULL),
pairs AS ({" UNION ALL ".join(_pairs_sql(*x) for x in TERM_LISTS)})
SELECT p.* FROM pairs p WHERE coalesce(p.term_id, '') <> ''
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v.vocabulary = p.vocabulary AND v.v_id = p.term_id
                  AND v.v_label IS NOT DISTINCT FROM p.label)
"""


def _seq_values_sql(table: str, seq: str, items: str) -> str:
    return (f"SELECT '{table}' AS t, record_id, '{seq}' AS list_name, "
            f"list_transform({split(seq)}, lambda x: {trimmed('x')}) AS v, len({split(items)}) AS n FROM {table}")


_INT_SQL = "regexp_full_match(x, '[+-]?[0-9]+')"


def _bad_sequences_sql() -> str:
    vals = " UNION ALL ".join(_seq_values_sql(t, seq, items) for t, seq, items, _ in SEQUENCE_LISTS)
    overrides = " UNION ALL ".join(
        f"SELECT '{t}' AS t, record_id, '{o}' AS list_name, list_transform({split(o)}, lambda x: {trimmed('x')}) AS v, "
        f"len({split(items)}) AS n FROM {t}"
        for t, _, items, o in SEQUENCE_LISTS if o
    )
    return f"""
WITH vals AS ({vals}),
flat AS (SELECT t, record_id, list_name, unnest(v) AS x FROM vals),
ovr AS ({overrides}),
tu AS (SELECT record_id, {trimmed('l[i]')} AS wid FROM
  (SELECT record_id, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT record_id, {split('witness_ids')} AS l FROM text_units))
  WHERE {trimmed('l[i]')} <> '')
SELECT t AS table_name, record_id, list_name, 'missing' AS rule, NULL AS detail FROM vals WHERE n > 0 AND len(v) < n
UNION ALL
SELECT t, record_id, list_name, 'not_integer', x FROM flat WHERE NOT {_INT_SQL}
UNION ALL
SELECT t, record_id, list_name, 'repeated', CAST(i AS VARCHAR) FROM
  (SELECT t, record_id, list_name, TRY_CAST(x AS INTEGER) AS i FROM flat WHERE {_INT_SQL})
  WHERE i IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT t, record_id, list_name, 'not_permutation', NULL FROM ovr
  WHERE len(v) > 0 AND list_sort(list_transform(list_filter(v, lambda x: {_INT_SQL}), lambda x: TRY_CAST(x AS INTEGER)))
        IS DISTINCT FROM (CASE WHEN n > 0 THEN generate_series(1, n) ELSE [] END)
UNION ALL
SELECT DISTINCT 'text_units', tu.record_id, 'witness_ids', 'not_integer', tu.wid FROM tu JOIN work_witnesses w
  ON w.record_id = tu.wid WHERE NOT regexp_full_match(coalesce({trimmed('w.sequence')}, ''), '[+-]?[0-9]+')
"""


BAD_SEQUENCES_SQL = _bad_sequences_sql()


def _list_sql(mapping: Mapping[str, Sequence[str]]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN [{', '.join(repr(x) for x in v)}]" for k, v in mapping.items())
    return f"(CASE record_kind {cases} ELSE []::VARCHAR[] END)"


_TERM_OK = "list_sort(json_keys({j})) = ['id', 'label']"

VALIDATE_PORTAL_RECORDS_SQL = f"""
WITH r AS (SELECT file_name, record_kind, body, json_valid(body) AS ok FROM portal_records),
k AS (SELECT file_name, record_kind, jb AS body,
        CASE WHEN json_type(jb) = 'OBJECT' THEN json_keys(jb) ELSE []::VARCHAR[] END AS keys
      FROM (SELECT *, CASE WHEN ok THEN body ELSE '{{}}' END AS jb FROM r) WHERE ok)
SELECT file_name, record_kind, 'parse' AS rule, NULL AS detail FROM r WHERE NOT ok
UNION ALL
SELECT file_name, record_kind, 'required', q FROM (SELECT *, unnest({_list_sql(REQUIRED_KEYS)}) AS q FROM k)
  WHERE NOT list_contains(keys, q)
UNION ALL
SELECT file_name, record_kind, 'unknown', key FROM (SELECT *, unnest(keys) AS key FROM k)
  WHERE record_kind IN ({", ".join(repr(x) for x in ALLOWED_KEYS)}) AND NOT list_contains({_list_sql(ALLOWED_KEYS)}, key)
UNION ALL
SELECT file_name, record_kind, 'type', 'reconstruction' FROM k
  WHERE list_contains(keys, 'reconstruction') AND json_type(body, '$.reconstruction') <> 'BOOLEAN'
UNION ALL
{" UNION ALL ".join(
    f"SELECT file_name, record_kind, 'term', '{key}' FROM k WHERE list_contains(keys, '{key}') "
    f"AND json_type(body, '$.{key}') = 'OBJECT' AND NOT {_TERM_OK.format(j=f'json_extract(body, {chr(39)}$.{key}{chr(39)})')}"
    for key in TERM_KEYS)}
UNION ALL
{" UNION ALL ".join(
    f"SELECT file_name, record_kind, 'term', '{key}' FROM (SELECT *, unnest(CASE WHEN json_type(body, '$.{key}') = 'ARRAY' "
    f"THEN json_extract(body, '$.{key}[*]') ELSE [] END) AS e FROM k) WHERE json_type(e) = 'OBJECT' "
    f"AND NOT {_TERM_OK.format(j='e')}"
    for key in TERM_LIST_KEYS)}
"""

CATALOGUE_QUALITY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT source_table AS table_name, 'dangling' AS rule, record_id FROM ({DANGLING_LINKS_SQL})
  UNION ALL SELECT table_name, 'misaligned', record_id FROM ({MISALIGNED_LISTS_SQL})
  UNION ALL SELECT table_name, rule, record_id FROM ({BAD_SEQUENCES_SQL})
  UNION ALL SELECT table_name, 'unknown_term', record_id FROM ({UNKNOWN_TERMS_SQL}))
SELECT table_name, rule, count(*) AS findings, count(DISTINCT record_id) AS records FROM f GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_ark', count(*), sum(row_count)::BIGINT FROM ({DUPLICATE_ARKS_SQL}) GROUP BY table_name
"""


DANGLING_PARENT_ARKS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS table_name, record_id, i::INTEGER AS position, a AS parent_ark
FROM (SELECT record_id, i, {trimmed('l[i]')} AS a FROM
  (SELECT record_id, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT record_id, {split('parent_arks')} AS l FROM {c})))
WHERE a <> '' AND a NOT IN (SELECT {trimmed('item_ark')} FROM {p} WHERE item_ark IS NOT NULL)"""
    for c, p in PARENTS
)


def _pairs_of(table: str, column: str, self_col: str, other_col: str) -> str:
    return f"""SELECT DISTINCT {trimmed('t.item_ark')} AS {self_col}, {trimmed('l[i]')} AS {other_col} FROM
  (SELECT item_ark, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT item_ark, {split(column)} AS l FROM {table})) t
  WHERE {trimmed('l[i]')} <> ''"""


UNRECIPROCATED_LAYER_LINKS_SQL = f"""
WITH down AS ({_pairs_of('layers', 'text_unit_arks', 'layer_ark', 'unit_ark')}),
up AS ({_pairs_of('text_units', 'parent_arks', 'unit_ark', 'layer_ark')}),
d AS (SELECT layer_ark, unit_ark FROM down), u AS (SELECT layer_ark, unit_ark FROM up)
SELECT layer_ark, unit_ark, 'layer' AS side FROM (SELECT * FROM d EXCEPT SELECT * FROM u)
  WHERE coalesce(layer_ark, '') <> '' AND coalesce(unit_ark, '') <> ''
UNION ALL
SELECT layer_ark, unit_ark, 'text_unit' FROM (SELECT * FROM u EXCEPT SELECT * FROM d)
  WHERE coalesce(layer_ark, '') <> '' AND coalesce(unit_ark, '') <> ''
"""


VOCABULARY_ISSUES_SQL = f"""
WITH t AS (SELECT vocabulary, position, {trimmed('term_id')} AS term_id, label FROM
  (SELECT *, row_number() OVER (PARTITION BY vocabulary, position) AS rn FROM terms) WHERE rn = 1),
f AS (SELECT vocabulary, term_id, min(position) AS first FROM t WHERE term_id <> '' GROUP BY ALL)
SELECT t.vocabulary, t.position, t.term_id, t.label, 'blank_id' AS issue FROM t WHERE coalesce(t.term_id, '') = ''
UNION ALL
SELECT t.vocabulary, t.position, t.term_id, t.label, 'repeated_id' FROM t JOIN f USING (vocabulary, term_id)
  WHERE t.position > f.first
UNION ALL
SELECT vocabulary, position, term_id, label, 'untrimmed_label' FROM t WHERE label <> {trimmed('label')}
"""
