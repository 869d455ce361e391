"""Works and the manuscripts that carry them, found along the catalogue's links.

A manuscript names its layers, a layer its text units, a text unit its
witnesses and a witness its work. :func:`_carried` follows these links once, as
joins between distinct pairs, so a layer that many manuscripts share never
multiplies the rows below it. The work index and the search entries build on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.lists import SEP, blank_to_null, split_kept, strip
from scriptorium.operators.groups import linked_groups
from scriptorium.operators.tables import union_all
from scriptorium.plans import entries
from scriptorium.plans.references import authority_records, related_manuscripts, resolve_term_labels, witness_work_titles, work_records
from scriptorium.plans.sqltext import kept, trimmed
from scriptorium.sources.catalogue import read_table


def _carried(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct pairs of a manuscript and the layers, text units and witnesses that it carries.

    The three tables hold ``record_id``, the manuscript's, and ``layer_id``,
    ``text_unit_id`` or, with the text unit between, ``witness_id``. ARKs and
    list items are trimmed; links without a target lead nowhere; all rows that
    share an ARK count.
    """
    ms, layers, units, witnesses = (read_table(spark, data_dir, t) for t in ("ms_objs", "layers", "text_units", "work_witnesses"))
    own = ms.select("record_id", F.explode(F.concat(split_kept("overtext_arks"), split_kept("other_layer_arks"))).alias("ark")).distinct()
    ms_layers = own.join(layers.select(F.col("record_id").alias("layer_id"), strip("item_ark").alias("ark")), "ark")
    ms_layers = ms_layers.select("record_id", "layer_id").distinct()
    below = layers.select(F.col("record_id").alias("layer_id"), F.explode(split_kept("text_unit_arks")).alias("ark")).distinct()
    layer_units = below.join(units.select(F.col("record_id").alias("text_unit_id"), strip("item_ark").alias("ark")), "ark")
    ms_units = ms_layers.join(layer_units, "layer_id").select("record_id", "text_unit_id").distinct()
    links = units.select(F.col("record_id").alias("text_unit_id"), F.explode(split_kept("witness_ids")).alias("witness_id")).distinct()
    known = links.join(witnesses.select(F.col("record_id").alias("witness_id")), "witness_id", "left_semi")
    return ms_layers, ms_units, ms_units.join(known, "text_unit_id").select("record_id", "text_unit_id", "witness_id")


def works_by_manuscript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work with the manuscripts that carry it, and the text units and witnesses between them.

    Works come from the authority records and from the witnesses' links. One
    that no manuscript carries has a row without a manuscript.
    """
    titles = work_records(read_table(spark, data_dir, "portal_records")).withColumnRenamed("ark", "work_id")
    linked = read_table(spark, data_dir, "work_witnesses").select(
        F.col("record_id").alias("witness_id"), blank_to_null("work_id").alias("work_id")
    ).where("work_id is not null")
    works = titles.where(blank_to_null("work_id").isNotNull()).select("work_id").union(linked.select("work_id")).distinct()
    _, _, ways = _carried(spark, data_dir)
    counts = ways.join(linked, "witness_id").groupBy("work_id", "record_id").agg(
        F.count_distinct("text_unit_id").alias("text_units"), F.count_distinct("witness_id").alias("witnesses")
    )
    shelfmarks = read_table(spark, data_dir, "ms_objs").select("record_id", "shelfmark")
    found = works.join(titles, "work_id", "left").join(counts.join(shelfmarks, "record_id"), "work_id", "left")
    return found.select("work_id", "pref_title", "record_id", "shelfmark", "text_units", "witnesses").fillna(0, ["text_units", "witnesses"])


#: List facets of a search entry.
FACETS = ("work", "language", "script", "genre", "feature", "support", "name")


def _facet(name: str, rows: DataFrame, key: str, value: Column | str) -> DataFrame:
    """(facet, key, value) with trimmed, non-blank values."""
    return rows.select(F.lit(name).alias("facet"), F.col(key).alias("id"), blank_to_null(value).alias("value")).where("value is not null")


def _labels(name: str, rows: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    return _facet(name, rows.select("record_id", F.explode(split_kept(column, delimiter)).alias("v")), "record_id", "v")


def manuscript_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search entry of every published manuscript, with facets from all that it carries.

    Each level gives (facet, id, value) rows, which the links bring to the
    manuscript; one aggregation collects the distinct values. The years span
    the dates of origin of the manuscript and its layers.
    """
    ms, layers, units, witnesses = (read_table(spark, data_dir, t) for t in ("ms_objs", "layers", "text_units", "work_witnesses"))
    ms_layers, ms_units, ms_witnesses = _carried(spark, data_dir)
    names = entries.associated_names(spark, data_dir)
    dates = entries.associated_dates(spark, data_dir).where("type_id = 'origin'")
    years = dates.select("table_name", "record_id", F.explode(F.array("not_before", "not_after")).alias("date"))
    years = years.withColumn("year", F.regexp_extract("date", r"^\s*([+-]?[0-9]+)", 1))

    def dated(table: str) -> list[DataFrame]:
        return [
            _facet("name", names.where(F.col("table_name") == table), "record_id", "value"),
            _facet("year", years.where(F.col("table_name") == table), "record_id", "year"),
        ]

    own = resolve_term_labels(spark, data_dir)
    titles = witness_work_titles(spark, data_dir).select("record_id", "pref_title")
    works = witnesses.select("record_id", "work_title").join(titles, "record_id", "left")
    of_ms = [
        *dated("ms_objs"), _labels("feature", ms, "feature_labels"), _labels("support", ms, "support_labels"),
        _labels("language", own, "language", SEP), _labels("genre", own, "genre", SEP),
    ]
    of_layers = [*dated("layers"), _labels("feature", layers, "feature_labels"), _facet("script", entries.layer_scripts(spark, data_dir), "record_id", "label")]
    of_units = [_labels("feature", units, "feature_labels"), _facet("language", entries.text_unit_languages(spark, data_dir), "record_id", "label")]
    of_witnesses = [
        _labels("genre", witnesses, "work_genre_labels"),
        _facet("work", works, "record_id", F.coalesce(blank_to_null("pref_title"), "work_title")),
    ]
    levels = [
        union_all(rows).join(links.select("record_id", F.col(key).alias("id")).distinct(), "id").select("record_id", "facet", "value")
        for rows, links, key in (
            (of_layers, ms_layers, "layer_id"), (of_units, ms_units, "text_unit_id"), (of_witnesses, ms_witnesses, "witness_id")
        )
    ]
    gathered = reduce(DataFrame.unionByName, levels, union_all(of_ms).select(F.col("id").alias("record_id"), "facet", "value"))
    year = F.when(F.col("facet") == "year", F.col("value").try_cast("int"))
    entry = gathered.groupBy("record_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("facet") == f, F.col("value")))).alias(f) for f in FACETS],
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
    )
    published = ms.where("published = 'true'").select("record_id", strip("shelfmark").alias("shelfmark"))
    none = F.array().cast("array<string>")
    return published.join(entry, "record_id", "left").select(
        "record_id", "shelfmark", *[F.coalesce(f, none).alias(f) for f in FACETS], "first_year", "last_year"
    )


# --------------------------------------------------------------------------
# Manuscripts that belong together, and the people connected with them
# --------------------------------------------------------------------------


def group_dispersed_manuscripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manuscript with the group that it belongs to, such as the scattered parts of one book.

    A manuscript names others in its related-manuscripts cell and in the
    sources of the reconstructed text units that it holds. Each named ARK is a
    node between the manuscripts that name it and those that bear it, so an ARK
    that many share is never multiplied out. The group's id is its smallest record id.
    """
    ms, units = read_table(spark, data_dir, "ms_objs"), read_table(spark, data_dir, "text_units")
    _, held, _ = _carried(spark, data_dir)
    related = related_manuscripts(spark, data_dir).where("valid").select("record_id", blank_to_null("id").alias("ark"))
    sources = units.select(F.col("record_id").alias("text_unit_id"), F.explode(split_kept("reconstructed_from")).alias("ark"))
    named = related.union(held.join(sources, "text_unit_id").select("record_id", "ark")).where("ark is not null").distinct()
    borne = ms.select("record_id", blank_to_null("item_ark").alias("ark")).join(named.select("ark").distinct(), "ark", "left_semi").select("record_id", "ark")
    known = named.join(borne.select("ark").distinct(), "ark", "left_semi").select("record_id", "ark")
    links = known.union(borne).select(F.concat(F.lit("record "), "record_id").alias("a"), F.concat(F.lit("ark "), "ark").alias("b"))
    groups = linked_groups(links).withColumnRenamed("node", "__node")
    rows = ms.select("record_id", "shelfmark").join(groups, F.concat(F.lit("record "), "record_id") == F.col("__node"), "left")
    rows = rows.select("record_id", "shelfmark", F.coalesce("root", "record_id").alias("root"))
    sizes = rows.groupBy("root").agg(F.min("record_id").alias("group_id"), F.count("*").alias("members"))
    return rows.join(sizes, "root").select("record_id", "shelfmark", "group_id", "members")


def manuscripts_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with the manuscripts connected with them, their role and where it is stated.

    Names stand in a manuscript itself, in its layers, in paracontents linked
    from any level, and among the creators of the works it carries. A person
    of no manuscript has one row without any.
    """
    ms, layers, units, witnesses = (read_table(spark, data_dir, t) for t in ("ms_objs", "layers", "text_units", "work_witnesses"))
    records = read_table(spark, data_dir, "portal_records")
    ms_layers, ms_units, ms_witnesses = _carried(spark, data_dir)
    names = entries.associated_names(spark, data_dir).select("table_name", "record_id", F.col("id").alias("agent_id"), "role_id").distinct()

    def of(table: str, links: DataFrame | None, source: str) -> DataFrame:
        """Names of a table's records, brought to the manuscripts that ``links`` (record_id, id) connect them with."""
        own = names.where(F.col("table_name") == table)
        if links is not None:
            own = own.withColumnRenamed("record_id", "id").join(links.toDF("record_id", "id").distinct(), "id")
        return own.select("agent_id", "record_id", "role_id", F.lit(source).alias("source"))

    def noted(rows: DataFrame, links: DataFrame | None) -> DataFrame:
        """Paracontents linked from ``rows``, by manuscript."""
        own = rows.select(F.col("record_id").alias("id"), F.explode(split_kept("paracontent_ids")).alias("target")).distinct()
        return own.join(links.toDF("record_id", "id"), "id").select("record_id", "target") if links is not None else own

    paracontents = noted(ms, None).union(noted(layers, ms_layers)).union(noted(units, ms_units))
    works = authority_records(records, "works")
    creator = F.explode(F.try_variant_get("v", "$.creator", "array<variant>"))
    member = lambda path: blank_to_null(F.try_variant_get("c", path, "string"))
    creators = works.select(strip("ark").alias("work_id"), creator.alias("c")).select("work_id", member("$.id").alias("agent_id"), member("$.role.id").alias("role_id")).distinct()
    linked = witnesses.select(F.col("record_id").alias("witness_id"), blank_to_null("work_id").alias("work_id"))
    carried = ms_witnesses.join(linked, "witness_id").select("record_id", "work_id").distinct()
    found = union_all([
        of("ms_objs", None, "manuscript"), of("layers", ms_layers, "layer"), of("paracontents", paracontents, "paracontent"),
        carried.join(creators, "work_id").select("agent_id", "record_id", "role_id", F.lit("work").alias("source")),
    ]).distinct()

    listed = authority_records(records, "agents").select(blank_to_null("ark").alias("agent_id"), F.struct("ark", F.try_variant_get("v", "$.pref_name", "string").alias("pref_name")).alias("named"))
    listed = listed.groupBy("agent_id").agg(F.min("named").getField("pref_name").alias("pref_name"))
    agents = listed.select("agent_id").union(names.select("agent_id")).union(creators.select("agent_id")).where("agent_id is not null").distinct()
    rows = found.join(ms.select("record_id", "shelfmark"), "record_id")
    return agents.join(listed, "agent_id", "left").join(rows, "agent_id", "left").select("agent_id", "pref_name", "record_id", "shelfmark", "role_id", "source")


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# --------------------------------------------------------------------------

WORKS_BY_MANUSCRIPT_SQL = f"""
WITH parsed AS (SELECT file_name, TRY_CAST(body AS JSON) AS j FROM portal_records WHERE record_kind = 'works' AND json_valid(body)),
records AS (SELECT j ->> '$.ark' AS ark, first(j ->> '$.pref_title' ORDER BY file_name) AS pref_title
            FROM parsed WHERE json_type(j, '$.ark') = 'VARCHAR' GROUP BY 1),
w AS (SELECT record_id AS wid, {trimmed('work_id')} AS work_id FROM work_witnesses WHERE {trimmed('work_id')} <> ''),
works AS (SELECT ark AS work_id FROM records WHERE {trimmed('ark')} <> '' UNION SELECT work_id FROM w),
m AS (SELECT record_id AS mid, shelfmark, unnest(list_concat({kept('overtext_arks')}, {kept('other_layer_arks')})) AS lark FROM ms_objs),
l AS (SELECT {trimmed('item_ark')} AS lark, unnest({kept('text_unit_arks')}) AS uark FROM layers),
u AS (SELECT record_id AS uid, {trimmed('item_ark')} AS uark, unnest({kept('witness_ids')}) AS wid FROM text_units),
ways AS (SELECT work_id, mid, shelfmark, count(DISTINCT uid) AS text_units, count(DISTINCT wid) AS witnesses
         FROM m JOIN l USING (lark) JOIN u USING (uark) JOIN w USING (wid) GROUP BY ALL)
SELECT work_id, pref_title, mid AS record_id, shelfmark, coalesce(text_units, 0) AS text_units, coalesce(witnesses, 0) AS witnesses
FROM works LEFT JOIN records ON ark = work_id LEFT JOIN ways USING (work_id)
"""

GROUP_DISPERSED_MANUSCRIPTS_SQL = f"""
WITH RECURSIVE m AS (SELECT record_id, {trimmed('item_ark')} AS ark FROM ms_objs WHERE {trimmed('item_ark')} <> ''),
cells AS (SELECT record_id, TRY_CAST(related_json AS JSON) AS j FROM ms_objs WHERE json_valid(related_json)),
l AS (SELECT {trimmed('item_ark')} AS lark, unnest({kept('text_unit_arks')}) AS uark FROM layers),
o AS (SELECT record_id, unnest(list_concat({kept('overtext_arks')}, {kept('other_layer_arks')})) AS lark FROM ms_objs),
u AS (SELECT {trimmed('item_ark')} AS uark, unnest({kept('reconstructed_from')}) AS ark FROM text_units),
named AS (SELECT record_id, {trimmed("e ->> '$.id'")} AS ark FROM
            (SELECT record_id, unnest(CASE WHEN json_type(j, '$.mss') = 'ARRAY' THEN json_extract(j, '$.mss[*]') ELSE [] END) AS e FROM cells)
          UNION SELECT record_id, u.ark FROM o JOIN l USING (lark) JOIN u USING (uark)),
e AS (SELECT named.record_id AS a, m.record_id AS b FROM named JOIN m USING (ark)),
links AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT record_id, record_id FROM ms_objs),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT record_id, shelfmark, min(b) AS group_id, count(*) AS members FROM ms_objs JOIN reached ON a = record_id GROUP BY record_id, shelfmark
"""

MANUSCRIPTS_BY_AGENT_SQL = f"""
WITH n AS (SELECT table_name AS t, record_id AS id, id AS agent_id, role_id FROM ({entries.ASSOCIATED_NAMES_SQL})),
parsed AS (SELECT file_name, record_kind, TRY_CAST(body AS JSON) AS j FROM portal_records WHERE json_valid(body)),
r AS (SELECT record_kind, j ->> '$.ark' AS ark, arg_min(j, file_name) AS j FROM parsed WHERE json_type(j, '$.ark') = 'VARCHAR' GROUP BY ALL),
a AS (SELECT {trimmed('ark')} AS agent_id, arg_min(j ->> '$.pref_name', ark) AS pref_name FROM r WHERE record_kind = 'agents' GROUP BY ALL),
c AS (SELECT work_id, nullif({trimmed("e ->> '$.id'")}, '') AS agent_id, nullif({trimmed("e ->> '$.role.id'")}, '') AS role_id FROM
        (SELECT {trimmed('ark')} AS work_id, unnest(json_extract(j, '$.creator[*]')) AS e FROM r WHERE record_kind = 'works')),
m AS (SELECT record_id AS mid, unnest(list_concat({kept('overtext_arks')}, {kept('other_layer_arks')})) AS lark FROM ms_objs),
ml AS (SELECT DISTINCT mid, record_id AS id, {kept('text_unit_arks')} AS units, {kept('paracontent_ids')} AS para FROM m JOIN layers ON {trimmed('item_ark')} = lark),
mu AS (SELECT DISTINCT mid, record_id AS id, {kept('witness_ids')} AS wits, {kept('paracontent_ids')} AS para
       FROM (SELECT mid, unnest(units) AS uark FROM ml) JOIN text_units ON {trimmed('item_ark')} = uark),
p AS (SELECT record_id AS mid, unnest({kept('paracontent_ids')}) AS id FROM ms_objs UNION SELECT mid, unnest(para) FROM ml UNION SELECT mid, unnest(para) FROM mu),
w AS (SELECT mid, {trimmed('work_id')} AS work_id FROM (SELECT mid, unnest(wits) AS wid FROM mu) JOIN work_witnesses ON record_id = wid),
f AS (SELECT agent_id, id AS mid, role_id, 'manuscript' AS source FROM n WHERE t = 'ms_objs'
      UNION SELECT agent_id, mid, role_id, 'layer' FROM n JOIN ml USING (id) WHERE t = 'layers'
      UNION SELECT agent_id, mid, role_id, 'paracontent' FROM n JOIN p USING (id) WHERE t = 'paracontents'
      UNION SELECT agent_id, mid, role_id, 'work' FROM c JOIN w USING (work_id)),
every AS (SELECT agent_id FROM a UNION SELECT agent_id FROM n UNION SELECT agent_id FROM c)
SELECT agent_id, pref_name, record_id, shelfmark, role_id, source
FROM every LEFT JOIN a USING (agent_id) LEFT JOIN (SELECT f.*, record_id, shelfmark FROM f JOIN ms_objs ON record_id = mid) USING (agent_id)
WHERE coalesce(agent_id, '') <> ''
"""
