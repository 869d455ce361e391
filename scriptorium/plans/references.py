"""Reference jobs: resolve and order the links between catalogue records.

A record links to others through id lists in its cells (witnesses,
bibliography, paracontents) or through ARK lists with parallel sequence
numbers (layers of a manuscript, text units of a layer). These jobs resolve
the links against their target sheets and put them in the catalogue's
order, keeping repeats and list positions so nothing is lost.

Ordering inside one cell's list needs no shuffle: the list is zipped with
its sort keys and sorted with ``array_sort`` in place. Resolving ids against
another sheet is a join keyed by record id, followed by a per-record
ordering keyed by the source record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import parse_one_json
from scriptorium.functions.lists import SEP, as_int, blank_to_null, raw_split, split_items, split_kept, strip
from scriptorium.operators.tables import union_all
from scriptorium.operators.vocabulary import term_labels
from scriptorium.plans.audits import link_items
from scriptorium.plans.sqltext import as_int as as_int_sql, blank, item, items, kept, split, trimmed
from scriptorium.sources.catalogue import read_table



def sorted_slots(n: Column, key: Column, members: dict[str, Column]) -> Column:
    """Slots ``0..n-1`` with their members, sorted by an integer key; missing keys last, ties by slot.

    ``key`` is an array of integers (or nulls) aligned with the slots. The
    result is an array of structs ``(missing, k, pos, <members>)``.
    """
    slots = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    tagged = F.transform(
        slots,
        lambda i: F.struct(
            F.get(key, i).isNull().alias("missing"),
            F.get(key, i).alias("k"),
            i.alias("pos"),
            *[F.get(c, i).alias(name) for name, c in members.items()],
        ),
    )
    return F.array_sort(tagged)


def _int_list(c: str) -> Column:
    return F.transform(raw_split(c, ","), lambda x: as_int(x))


# --------------------------------------------------------------------------
# Ordered references inside one record
# --------------------------------------------------------------------------


def layer_text_unit_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer's text-unit references in sequence order, or in override order when one is given."""
    layers = read_table(spark, data_dir, "layers")
    arks = split_items("text_unit_arks")
    keys = F.when(F.size(raw_split("text_unit_sequence_override", ",")) > 0, _int_list("text_unit_sequence_override")).otherwise(
        _int_list("text_unit_sequence")
    )
    ordered = sorted_slots(
        F.size(arks), keys,
        {"id": arks, "label": split_items("text_unit_labels", SEP), "locus": split_items("text_unit_locus", SEP)},
    )
    return layers.select("record_id", F.posexplode(ordered).alias("p", "r")).select(
        "record_id", (F.col("p") + 1).cast("int").alias("position"), "r.id", "r.label", "r.locus"
    )


def manuscript_layer_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manuscript's layer references: overtext layers first, then manuscript-level others."""
    ms = read_table(spark, data_dir, "ms_objs")
    o_arks = split_items("overtext_arks")
    o_keys = F.when(F.size(raw_split("overtext_sequence_override", ",")) > 0, _int_list("overtext_sequence_override")).otherwise(
        _int_list("overtext_sequence")
    )
    over = sorted_slots(
        F.size(o_arks), o_keys,
        {"id": o_arks, "label": split_items("overtext_labels", SEP), "locus": split_items("overtext_locus", SEP)},
    )
    over = F.transform(over, lambda r: F.struct(
        r["id"].alias("id"), r["label"].alias("label"), F.lit("overtext").alias("type_id"), r["locus"].alias("locus")
    ))
    x_arks = split_items("other_layer_arks")
    levels = split_items("other_layer_level")
    others = sorted_slots(
        F.size(x_arks), _int_list("other_layer_sequence"),
        {"id": x_arks, "label": split_items("other_layer_labels", SEP),
         "type_id": split_items("other_layer_type_ids"), "level": levels},
    )
    others = F.transform(F.filter(others, lambda r: r["level"].eqNullSafe("ms")), lambda r: F.struct(
        r["id"].alias("id"), r["label"].alias("label"), r["type_id"].alias("type_id"),
        F.lit(None).cast("string").alias("locus"),
    ))
    return ms.select("record_id", F.posexplode(F.concat(over, others)).alias("p", "r")).select(
        "record_id", (F.col("p") + 1).cast("int").alias("position"), "r.id", "r.label", "r.type_id", "r.locus"
    )


def rank_overtext_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapped overtext sequence numbers compressed to ranks 0..n-1 (non-integers last)."""
    ms = read_table(spark, data_dir, "ms_objs")
    values = F.transform(raw_split("overtext_sequence", ","), strip)
    ordered = sorted_slots(F.size(values), F.transform(values, as_int), {"value": values})
    return ms.select("record_id", F.posexplode(ordered).alias("rank", "r")).select(
        "record_id", (F.col("r.pos") + 1).cast("int").alias("position"), "r.value", F.col("rank").cast("int")
    )


# --------------------------------------------------------------------------
# References resolved against other sheets
# --------------------------------------------------------------------------


def _renumber(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """1-based ``position`` per record in the given order (one cell's links, so groups are small)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def text_unit_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text unit's witnesses in numeric sequence order (non-integers last, ties by link order)."""
    links = link_items(read_table(spark, data_dir, "text_units"), "witness_ids").select(
        "record_id", F.col("position").alias("link_pos"), F.col("target_id").alias("witness_id")
    )
    w = read_table(spark, data_dir, "work_witnesses").select(
        F.col("record_id").alias("witness_id"),
        as_int("sequence").alias("seq"),
        blank_to_null("work_id").alias("work_id"),
        blank_to_null("work_title").alias("title"),
        blank_to_null("locus").alias("locus"),
    )
    joined = links.join(w, "witness_id")
    ordered = _renumber(joined, ["record_id"], [F.col("seq").asc_nulls_last(), F.col("link_pos")])
    return ordered.select(
        "record_id", "position", "witness_id", "work_id",
        F.when(F.col("work_id").isNull(), F.col("title")).alias("work_title"), "locus",
    )


def _bib_fields(bibs: DataFrame) -> DataFrame:
    notes = split_kept("notes", "$")
    return bibs.select(
        F.col("record_id").alias("bib_id"),
        blank_to_null("uuid").alias("id"),
        *[blank_to_null(c).alias(c) for c in ("short_code", "citation", "range", "type_id", "type_label", "url", "alt_shelfmark")],
        F.when(F.size(notes) > 0, notes).alias("notes"),
    ).withColumn("url_missing", F.col("type_id").eqNullSafe("otherdigversion") & F.col("url").isNull())


BIB_COLUMNS = (
    "id", "short_code", "citation", "range", "type_id", "type_label", "url", "alt_shelfmark", "notes", "url_missing",
)


def resolve_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full citations of every record's bibliography links, in link order, dangling links dropped."""
    bibs = _bib_fields(read_table(spark, data_dir, "bibs"))
    links = union_all([
        link_items(read_table(spark, data_dir, t), "bib_ids").select(
            F.lit(t).alias("table_name"), "record_id", F.col("position").alias("link_pos"), F.col("target_id").alias("bib_id")
        )
        for t in ("ms_objs", "layers", "text_units", "work_witnesses")
    ])
    joined = links.join(bibs, "bib_id")
    ordered = _renumber(joined, ["table_name", "record_id"], [F.col("link_pos")])
    return ordered.select("table_name", "record_id", "position", *BIB_COLUMNS)


def layer_paracontents_colophons_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer's linked paracontents, colophons first, each group in link order."""
    links = link_items(read_table(spark, data_dir, "layers"), "paracontent_ids").select(
        "record_id", F.col("position").alias("link_pos"), F.col("target_id").alias("paracontent_id")
    )
    paras = read_table(spark, data_dir, "paracontents").select(
        F.col("record_id").alias("paracontent_id"),
        blank_to_null("type_id").alias("type_id"), blank_to_null("label").alias("label"), blank_to_null("locus").alias("locus"),
    )
    joined = links.join(paras, "paracontent_id")
    ordered = _renumber(joined, ["record_id"], [(~F.col("type_id").eqNullSafe("colophon")), F.col("link_pos")])
    return ordered.select("record_id", "position", "paracontent_id", "type_id", "label", "locus")


# Id-list columns of manuscripts, the vocabulary of each, and the output column.
LABEL_COLUMNS = (
    ("language_ids", "language", "language"),
    ("support_ids", "support", "support"),
    ("feature_ids", "feature", "features"),
    ("genre_ids", "genre", "genre"),
    ("form_ids", "form", "form"),
)


def resolve_term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary id lists of manuscripts replaced by ``|~|``-joined labels in list order."""
    ms = read_table(spark, data_dir, "ms_objs")
    terms = read_table(spark, data_dir, "terms")
    return term_labels(ms, terms, LABEL_COLUMNS).select("record_id", *[o for _, _, o in LABEL_COLUMNS])


# --------------------------------------------------------------------------
# Works in the JSON authority records
# --------------------------------------------------------------------------


def work_records(records: DataFrame) -> DataFrame:
    """``(ark, pref_title)`` of valid work records with a string ark; the smallest file name wins a shared ark."""
    v = parse_one_json("body")
    parsed = records.where(F.col("record_kind") == "works").select("file_name", v.alias("v"))
    ark = F.variant_get(F.col("v"), "$.ark", "variant")
    works = parsed.where(F.col("v").isNotNull() & (F.schema_of_variant(ark) == "STRING")).select(
        "file_name",
        F.variant_get(F.col("v"), "$.ark", "string").alias("ark"),
        F.try_variant_get(F.col("v"), "$.pref_title", "string").alias("pref_title"),
    )
    return works.groupBy("ark").agg(
        F.min(F.struct("file_name", "pref_title")).getField("pref_title").alias("pref_title")
    )


def authority_records(records: DataFrame, kind: str) -> DataFrame:
    """``(ark, v)``: valid records of one kind with a string ark, parsed; the smallest file name wins a shared ark."""
    parsed = records.where(F.col("record_kind") == kind).select("file_name", parse_one_json("body").alias("v"))
    ark = F.variant_get(F.col("v"), "$.ark", "variant")
    valid = parsed.where(F.col("v").isNotNull() & (F.schema_of_variant(ark) == "STRING")).select(
        "file_name", F.variant_get(F.col("v"), "$.ark", "string").alias("ark"), F.to_json("v").alias("body")
    )
    first = valid.groupBy("ark").agg(F.min(F.struct("file_name", "body")).getField("body").alias("body"))
    return first.select("ark", F.parse_json("body").alias("v"))


def work_creator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each work's creators in list order, resolved to the preferred name of their agent record."""
    records = read_table(spark, data_dir, "portal_records")
    works = authority_records(records, "works")
    agents = authority_records(records, "agents").select(
        F.col("ark").alias("creator_id"), F.try_variant_get("v", "$.pref_name", "string").alias("agent_name"),
        F.lit(True).alias("resolved"),
    )
    creators = F.coalesce(F.try_variant_get("v", "$.creator", "array<variant>"), F.array().cast("array<variant>"))
    rows = works.select(F.col("ark").alias("work_ark"), F.posexplode(creators).alias("p", "c")).select(
        "work_ark",
        (F.col("p") + 1).cast("int").alias("position"),
        F.try_variant_get("c", "$.id", "string").alias("creator_id"),
        F.try_variant_get("c", "$.role.id", "string").alias("role_id"),
        F.try_variant_get("c", "$.role.label", "string").alias("role_label"),
    )
    joined = rows.join(agents, "creator_id", "left")
    return joined.select(
        "work_ark", "position", "creator_id", "role_id", "role_label", "agent_name",
        F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved"),
    )


def witness_work_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each witness's work link resolved to the preferred title of the work record."""
    works = work_records(read_table(spark, data_dir, "portal_records")).withColumn("resolved", F.lit(True))
    w = read_table(spark, data_dir, "work_witnesses").select("record_id", blank_to_null("work_id").alias("work_id"))
    linked = w.where(F.col("work_id").isNotNull())
    joined = linked.join(works, linked["work_id"] == works["ark"], "left")
    return joined.select(
        "record_id", "work_id", F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved"), "pref_title"
    )


def witness_work_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Witnesses, linked works and resolved works per text unit, plus an overall row."""
    links = link_items(read_table(spark, data_dir, "text_units"), "witness_ids").select(
        "record_id", F.col("target_id").alias("witness_id")
    )
    w = read_table(spark, data_dir, "work_witnesses").select(
        F.col("record_id").alias("witness_id"), blank_to_null("work_id").alias("work_id")
    )
    works = work_records(read_table(spark, data_dir, "portal_records")).select(
        F.col("ark").alias("work_id"), F.lit(True).alias("resolves")
    )
    joined = links.join(w, "witness_id").join(works, "work_id", "left")
    return joined.rollup("record_id").agg(
        F.count(F.lit(1)).alias("witnesses"),
        F.count("work_id").alias("linked"),
        F.count(F.when(F.col("resolves"), 1)).alias("resolved"),
    )


def related_manuscripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of each manuscript's related-manuscripts JSON cell; unparsable cells give one invalid row."""
    ms = read_table(spark, data_dir, "ms_objs").where(blank_to_null("related_json").isNotNull())
    v = parse_one_json("related_json")
    mss = F.try_variant_get(v, "$.mss", "array<variant>")
    staged = ms.select("record_id", mss.alias("mss"))

    def field(e: Column, key: str) -> Column:
        return F.try_variant_get(e, f"$.{key}", "string").alias(key)

    entries = F.when(
        F.col("mss").isNull(),
        F.array(F.struct(F.lit(0).alias("position"), *[F.lit(None).cast("string").alias(k) for k in ("label", "id", "url")],
                         F.lit(False).alias("valid"))),
    ).otherwise(F.transform("mss", lambda e, i: F.struct(
        (i + 1).alias("position"), field(e, "label"), field(e, "id"), field(e, "url"), F.lit(True).alias("valid")
    )))
    return staged.select("record_id", F.explode(entries).alias("e")).select(
        "record_id", F.col("e.position").cast("int").alias("position"), "e.label", "e.id", "e.url", "e.valid"
    )


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# --------------------------------------------------------------------------


def _links_sql(table: str, column: str) -> str:
    return f"""SELECT record_id, i AS link_pos, {trimmed('l[i]')} AS target_id FROM
  (SELECT record_id, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT record_id, {split(column)} AS l FROM {table}))
  WHERE {trimmed('l[i]')} <> ''"""


TEXT_UNIT_WITNESSES_SQL = f"""
WITH links AS ({_links_sql('text_units', 'witness_ids')}),
w AS (SELECT record_id AS witness_id, {as_int_sql('sequence')} AS seq, {item('work_id')} AS work_id,
      {item('work_title')} AS title, {item('locus')} AS locus FROM work_witnesses)
SELECT l.record_id, row_number() OVER (PARTITION BY l.record_id ORDER BY w.seq ASC NULLS LAST, l.link_pos)::INTEGER AS position,
  w.witness_id, w.work_id, CASE WHEN w.work_id IS NULL THEN w.title END AS work_title, w.locus
FROM links l JOIN w ON w.witness_id = l.target_id
"""


def _ordered_refs_sql(table: str, arks: str, seq: str, override: str | None, extra: dict[str, str]) -> str:
    keysrc = f"CASE WHEN NOT {blank(override)} THEN {split(override)} ELSE {split(seq)} END" if override else split(seq)
    cols = ", ".join(f"{expr} AS {name}" for name, expr in extra.items())
    return f"""SELECT record_id, i, a[i] AS id, {as_int_sql('k[i]')} AS key, {", ".join(f"{n}[i] AS {n}" for n in extra)}
FROM (SELECT record_id, a, k, {", ".join(extra)}, unnest(generate_series(1, len(a))) AS i
      FROM (SELECT record_id, {items(arks)} AS a, {keysrc} AS k, {cols} FROM {table}))"""


LAYER_TEXT_UNIT_REFS_SQL = f"""
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY key ASC NULLS LAST, i)::INTEGER AS position, id, label, locus
FROM ({_ordered_refs_sql('layers', 'text_unit_arks', 'text_unit_sequence', 'text_unit_sequence_override',
                         {'label': items('text_unit_labels', '|~|'), 'locus': items('text_unit_locus', '|~|')})})
"""

MANUSCRIPT_LAYER_REFS_SQL = f"""
WITH o AS ({_ordered_refs_sql('ms_objs', 'overtext_arks', 'overtext_sequence', 'overtext_sequence_override',
                              {'label': items('overtext_labels', '|~|'), 'locus': items('overtext_locus', '|~|')})}),
x AS ({_ordered_refs_sql('ms_objs', 'other_layer_arks', 'other_layer_sequence', None,
                         {'label': items('other_layer_labels', '|~|'), 'type_id': items('other_layer_type_ids'),
                          'lvl': items('other_layer_level')})}),
u AS (SELECT record_id, 0 AS grp, key, i, id, label, 'overtext' AS type_id, locus FROM o
      UNION ALL SELECT record_id, 1, key, i, id, label, type_id, NULL FROM x WHERE lvl = 'ms')
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY grp, key ASC NULLS LAST, i)::INTEGER AS position,
  id, label, type_id, locus FROM u
"""

RANK_OVERTEXT_SEQUENCES_SQL = f"""
SELECT record_id, i::INTEGER AS position, v AS value,
  (row_number() OVER (PARTITION BY record_id ORDER BY {as_int_sql('v')} ASC NULLS LAST, i) - 1)::INTEGER AS rank
FROM (SELECT record_id, {trimmed('l[i]')} AS v, i FROM
  (SELECT record_id, l, unnest(generate_series(1, len(l))) AS i FROM (SELECT record_id, {split('overtext_sequence')} AS l FROM ms_objs)))
"""

_BIB_SQL = f"""SELECT record_id AS bib_id, {item('uuid')} AS id, {item('short_code')} AS short_code, {item('citation')} AS citation,
  {item('range')} AS range, {item('type_id')} AS type_id, {item('type_label')} AS type_label, {item('url')} AS url,
  {item('alt_shelfmark')} AS alt_shelfmark,
  CASE WHEN len({kept('notes', '$')}) > 0 THEN {kept('notes', '$')} END AS notes FROM bibs"""

RESOLVE_BIBLIOGRAPHY_SQL = f"""
WITH b AS ({_BIB_SQL}),
links AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, * FROM ({_links_sql(t, 'bib_ids')})" for t in ("ms_objs", "layers", "text_units", "work_witnesses"))})
SELECT l.table_name, l.record_id, row_number() OVER (PARTITION BY l.table_name, l.record_id ORDER BY l.link_pos)::INTEGER AS position,
  b.id, b.short_code, b.citation, b.range, b.type_id, b.type_label, b.url, b.alt_shelfmark, b.notes,
  coalesce(b.type_id = 'otherdigversion', false) AND b.url IS NULL AS url_missing
FROM links l JOIN b ON b.bib_id = l.target_id
"""

LAYER_PARACONTENTS_COLOPHONS_FIRST_SQL = f"""
WITH links AS ({_links_sql('layers', 'paracontent_ids')}),
p AS (SELECT record_id AS pid, {item('type_id')} AS type_id, {item('label')} AS label, {item('locus')} AS locus FROM paracontents)
SELECT l.record_id, row_number() OVER (PARTITION BY l.record_id ORDER BY coalesce(p.type_id = 'colophon', false) DESC, l.link_pos)::INTEGER AS position,
  p.pid AS paracontent_id, p.type_id, p.label, p.locus
FROM links l JOIN p ON p.pid = l.target_id
"""

RESOLVE_TERM_LABELS_SQL = f"""
WITH t AS (SELECT vocabulary, tid, label FROM (
  SELECT vocabulary, {item('term_id')} AS tid, {trimmed('label')} AS label,
    row_number() OVER (PARTITION BY vocabulary, {item('term_id')} ORDER BY position) AS rn
  FROM terms WHERE {item('term_id')} IS NOT NULL) WHERE rn = 1)
SELECT record_id, {", ".join(
    f"coalesce((SELECT string_agg(t.label, '|~|' ORDER BY u.i) FROM (SELECT unnest({kept(c)}) AS id, unnest(generate_series(1, len({kept(c)}))) AS i) u JOIN t ON t.vocabulary = '{voc}' AND t.tid = u.id AND t.label IS NOT NULL), '') AS {out}"
    for c, voc, out in LABEL_COLUMNS)}
FROM ms_objs
"""

_WORKS_SQL = """SELECT json_extract_string(body, '$.ark') AS ark,
  first(json_extract_string(body, '$.pref_title') ORDER BY file_name) AS pref_title
FROM portal_records WHERE record_kind = 'works' AND json_valid(body) AND json_type(body, '$.ark') = 'VARCHAR'
GROUP BY 1"""

WITNESS_WORK_TITLES_SQL = f"""
WITH works AS ({_WORKS_SQL})
SELECT w.record_id, {item('w.work_id')} AS work_id, k.ark IS NOT NULL AS resolved, k.pref_title
FROM work_witnesses w LEFT JOIN works k ON k.ark = {item('w.work_id')} WHERE {item('w.work_id')} IS NOT NULL
"""

WITNESS_WORK_COVERAGE_SQL = f"""
WITH works AS ({_WORKS_SQL}),
links AS ({_links_sql('text_units', 'witness_ids')}),
j AS (SELECT l.record_id, {item('w.work_id')} AS work_id, k.ark IS NOT NULL AS resolves
      FROM links l JOIN work_witnesses w ON w.record_id = l.target_id LEFT JOIN works k ON k.ark = {item('w.work_id')})
SELECT record_id, count(*) AS witnesses, count(work_id) AS linked, count(*) FILTER (WHERE resolves) AS resolved
FROM j GROUP BY ROLLUP (record_id)
"""

RELATED_MANUSCRIPTS_SQL = f"""
WITH c AS (SELECT record_id, related_json AS j,
             CASE WHEN json_valid(related_json) THEN coalesce(json_type(related_json, '$.mss') = 'ARRAY', false)
                  ELSE false END AS ok
           FROM ms_objs WHERE {item('related_json')} IS NOT NULL)
SELECT record_id, 0 AS position, NULL AS label, NULL AS id, NULL AS url, false AS valid FROM c WHERE NOT ok
UNION ALL
SELECT record_id, (i + 1)::INTEGER, json_extract_string(e, '$.label'), json_extract_string(e, '$.id'),
  json_extract_string(e, '$.url'), true
FROM (SELECT record_id, i, json_extract(j, '$.mss[' || i || ']') AS e FROM
  (SELECT record_id, j, unnest(range(json_array_length(j, '$.mss')::BIGINT)) AS i FROM c WHERE ok))
"""


def _authority_sql(kind: str) -> str:
    return f"""SELECT json_extract_string(body, '$.ark') AS ark, first(body ORDER BY file_name) AS body
  FROM portal_records WHERE record_kind = '{kind}' AND json_valid(body)
    AND CASE WHEN json_valid(body) THEN json_type(body, '$.ark') = 'VARCHAR' ELSE false END
  GROUP BY 1"""


WORK_CREATOR_NAMES_SQL = f"""
WITH w AS ({_authority_sql('works')}),
a AS (SELECT ark, json_extract_string(body, '$.pref_name') AS agent_name FROM ({_authority_sql('agents')})),
c AS (SELECT w.ark AS work_ark, i, json_extract(w.body, '$.creator[' || i || ']') AS e FROM w,
        unnest(range(CASE WHEN json_type(w.body, '$.creator') = 'ARRAY' THEN json_array_length(w.body, '$.creator')::BIGINT ELSE 0 END)) AS t(i))
SELECT c.work_ark, (c.i + 1)::INTEGER AS position, json_extract_string(c.e, '$.id') AS creator_id,
  json_extract_string(c.e, '$.role.id') AS role_id, json_extract_string(c.e, '$.role.label') AS role_label,
  a.agent_name, a.ark IS NOT NULL AS resolved
FROM c LEFT JOIN a ON a.ark = json_extract_string(c.e, '$.id')
"""
