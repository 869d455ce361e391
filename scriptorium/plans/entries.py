"""Entry jobs: one row per record and list position for the nested parts of records.

Each job reads catalogue sheets, splits the multi-valued cells and lines the
parallel lists up by position. They are the flat, testable form of the parts
of the nested documents built in :mod:`scriptorium.plans.records`; all are
narrow plans (scan, project, generate) except the vocabulary lookups, which
join a small, size-checked term table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.lists import (
    SEP,
    blank_to_null,
    kept_or_null,
    split_items,
    split_kept,
    split_nested,
    strip,
)
from scriptorium.functions.text import iso_bounds, normalize_whitespace
from scriptorium.operators.nesting import explode_slots
from scriptorium.operators.tables import union_all
from scriptorium.operators.vocabulary import term_lookup
from scriptorium.plans.sqltext import item, items, kept, nested, trimmed
from scriptorium.sources.catalogue import read_table

# Default rights statements; blank unless a deployment configures one.
DEFAULT_METADATA_RIGHTS = ""
DEFAULT_IMAGE_RIGHTS = ""

# Stamp given to change-log entries that carry none, unless the caller passes the run time.
DEFAULT_RUN_TIME = "1970-01-01T00:00:00Z"



def _tagged(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("table_name", F.lit(table))


def text_unit_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text unit's languages as (id, label) terms in list order."""
    tu = read_table(spark, data_dir, "text_units")
    ids = split_items("language_ids")
    return explode_slots(
        tu, ["record_id"], {"id": ids, "label": split_items("language_labels")}, count=F.size(ids)
    )


def name_entries(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Associated-name entries of one sheet; the role-id list sets the count."""
    role_ids = split_items("assoc_name_role_ids")
    rows = explode_slots(
        df,
        ["table_name", "record_id"],
        {
            "role_id": role_ids,
            "id": split_items("assoc_name_arks"),
            "value": split_items("assoc_name_values", SEP),
            "as_written": split_items("assoc_name_as_written", SEP),
            "note": split_nested("assoc_name_notes"),
        },
        count=F.size(role_ids),
    )
    return rows.join(roles, rows.role_id == roles.term_id, "left").select(
        "table_name", "record_id", "position", "id", "value", "as_written", "role_id",
        F.col("label").alias("role_label"), "note",
    )


def associated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associated names of manuscripts, layers and paracontents with their role labels."""
    roles = term_lookup(read_table(spark, data_dir, "terms"), "role")
    parts = [
        name_entries(_tagged(read_table(spark, data_dir, t), t), roles)
        for t in ("ms_objs", "layers", "paracontents")
    ]
    return union_all(parts)


def date_entries(df: DataFrame) -> DataFrame:
    """Dated associations of one sheet; ISO ranges split into padded bounds."""
    type_ids = split_items("assoc_date_type_ids")
    rows = explode_slots(
        df,
        ["table_name", "record_id"],
        {
            "type_id": type_ids,
            "iso": split_items("assoc_date_isos"),
            "value": split_items("assoc_date_values", SEP),
        },
        count=F.size(type_ids),
    )
    before, after = iso_bounds(F.col("iso"))
    return rows.select(
        "table_name", "record_id", "position", "type_id", "value", "iso",
        before.alias("not_before"), after.alias("not_after"),
    )


def associated_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated associations of manuscripts and layers."""
    return union_all([date_entries(_tagged(read_table(spark, data_dir, t), t)) for t in ("ms_objs", "layers")])


def layer_ink_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ink entries of layers: one per slot of the longest of locus, colour and note lists."""
    layers = read_table(spark, data_dir, "layers")
    return explode_slots(
        layers,
        ["record_id"],
        {
            "locus": split_items("ink_locus", SEP),
            "color": split_nested("ink_color"),
            "note": split_nested("ink_note"),
        },
        position="slot",
    )


def layer_layout_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout entries of layers: one per slot of the longest of the four lists."""
    layers = read_table(spark, data_dir, "layers")
    return explode_slots(
        layers,
        ["record_id"],
        {
            "locus": split_items("layout_locus", SEP),
            "columns": split_items("layout_columns", SEP),
            "lines": split_items("layout_lines", SEP),
            "dim": split_items("layout_dimensions", SEP),
        },
        position="slot",
    )


def layer_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inline writing entry of layers: scripts with writing system, plus locus and note."""
    layers = read_table(spark, data_dir, "layers").select(
        "record_id", "script_ids", "script_labels", "writing_system",
        strip("locus").alias("w_locus"),
        kept_or_null(split_items("writing_note", SEP)).alias("w_note"),
    )
    ids = split_items("script_ids")
    rows = explode_slots(
        layers,
        ["record_id", "w_locus", "w_note"],
        {"id": ids, "label": split_items("script_labels"), "writing_system": split_items("writing_system")},
        count=F.size(ids),
    )
    return rows.select(
        "record_id", "position", "id", "label", "writing_system",
        F.col("w_locus").alias("locus"), F.col("w_note").alias("note"),
    )


def manuscript_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding locations of manuscripts from parallel id, repository and collection lists."""
    ms = read_table(spark, data_dir, "ms_objs")
    ids = split_items("location_ids")
    return explode_slots(
        ms,
        ["record_id"],
        {"id": ids, "repository": split_items("repository"), "collection": split_items("collection")},
        count=F.size(ids),
    )


def image_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """IIIF manifest entries of manuscripts with their thumbnails."""
    ms = read_table(spark, data_dir, "ms_objs")
    manifests = split_items("iiif_manifest_urls", SEP)
    rows = explode_slots(
        ms,
        ["record_id"],
        {"manifest": manifests, "thumbnail": split_items("iiif_thumbnail_urls", SEP)},
        count=F.size(manifests),
    )
    return rows.withColumn("type_id", F.lit("main"))


def image_provenance(
    spark: SparkSession, data_dir: str, default_rights: str = DEFAULT_IMAGE_RIGHTS
) -> DataFrame:
    """Imaging programs of manuscripts with operators and dates, plus image rights."""
    ms = read_table(spark, data_dir, "ms_objs").select(
        "record_id", "image_program_labels", "image_program_imaging_dates",
        "image_program_camera_operators",
        F.coalesce(blank_to_null("image_rights"), F.lit(default_rights)).alias("rights"),
    )
    labels = split_items("image_program_labels", SEP)
    return explode_slots(
        ms,
        ["record_id", "rights"],
        {
            "label": labels,
            "imaging_date": split_items("image_program_imaging_dates", SEP),
            "camera_operator": split_nested("image_program_camera_operators"),
        },
        count=F.size(labels),
        keep_empty=True,
    ).select("record_id", "position", "label", "imaging_date", "camera_operator", "rights")


def provenance_entries(df: DataFrame, default_rights: str) -> DataFrame:
    staged = df.select(
        "table_name", "record_id", "desc_program_labels", "desc_program_statements",
        F.coalesce(blank_to_null("metadata_rights"), F.lit(default_rights)).alias("rights"),
    )
    labels = split_items("desc_program_labels", SEP)
    return explode_slots(
        staged,
        ["table_name", "record_id", "rights"],
        {"label": labels, "description": split_items("desc_program_statements", SEP)},
        count=F.size(labels),
        keep_empty=True,
    ).select("table_name", "record_id", "position", "label", "description", "rights")


def description_provenance(
    spark: SparkSession, data_dir: str, default_rights: str = DEFAULT_METADATA_RIGHTS
) -> DataFrame:
    """Description programs of manuscripts, layers and text units with metadata rights."""
    return union_all([
        provenance_entries(_tagged(read_table(spark, data_dir, t), t), default_rights)
        for t in ("ms_objs", "layers", "text_units")
    ])


def change_entries(df: DataFrame, run_time: str) -> DataFrame:
    rows = explode_slots(
        df,
        ["table_name", "record_id"],
        {
            "message": split_items("message", SEP),
            "contributor": split_items("contributor", SEP),
            "added_by": split_items("added_by", SEP),
            "changed_at": split_items("changed_at", SEP),
        },
    )
    return rows.select(
        "table_name", "record_id", "position", "message", "contributor", "added_by",
        F.coalesce("changed_at", F.lit(run_time)).alias("timestamp"),
    )


def change_log_entries(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Cataloguer change logs of manuscripts, layers and text units.

    A missing change stamp takes ``run_time`` (ISO-8601 text). Pass the
    time of the export run; the default is a fixed stamp so that reruns
    give identical output.
    """
    return union_all([
        change_entries(_tagged(read_table(spark, data_dir, t), t), run_time)
        for t in ("ms_objs", "layers", "text_units")
    ])


def collation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collation-viewer links of manuscripts, only where a URL exists."""
    ms = read_table(spark, data_dir, "ms_objs").select(
        "record_id", split_kept("viscodex_urls", SEP).alias("urls")
    )
    return ms.select("record_id", F.posexplode("urls").alias("p", "url")).select(
        "record_id", (F.col("p") + 1).cast("int").alias("position"), "url",
        F.lit("manuscript").alias("type_id"),
    )


# Note columns of manuscripts in mapping order: (column, type id, type label).
MANUSCRIPT_NOTES = (
    ("general_notes", "general", "General note"),
    ("binding_notes", "binding", "Binding note"),
    ("condition_notes", "condition", "Condition note"),
)


def _typed(tid: str, tlabel: str):
    return lambda v: F.struct(F.lit(tid).alias("type_id"), F.lit(tlabel).alias("type_label"), v.alias("value"))


def typed_note_list(mapping=MANUSCRIPT_NOTES) -> Column:
    """One array of (type_id, type_label, value) notes, mapping order then cell order."""
    return F.concat(*[F.transform(split_kept(col, SEP), _typed(tid, tlabel)) for col, tid, tlabel in mapping])


def typed_notes(spark: SparkSession, data_dir: str, mapping=MANUSCRIPT_NOTES) -> DataFrame:
    """The note columns of manuscripts as one typed note list, one row per note."""
    ms = read_table(spark, data_dir, "ms_objs").select("record_id", typed_note_list(mapping).alias("notes"))
    return ms.select("record_id", F.posexplode("notes").alias("p", "n")).select(
        "record_id", (F.col("p") + 1).cast("int").alias("position"),
        "n.type_id", "n.type_label", "n.value",
    )


def _terms(ids: str, labels: str) -> Column:
    id_list = split_items(ids)
    label_list = split_items(labels)
    return F.transform(id_list, lambda x, i: F.struct(x.alias("id"), F.get(label_list, i).alias("label")))


def paracontent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paracontent shaped into type, subtypes, languages, scripts, texts and notes."""
    p = read_table(spark, data_dir, "paracontents")
    return p.select(
        "record_id",
        blank_to_null("type_id").alias("type_id"),
        blank_to_null("type_label").alias("type_label"),
        _terms("subtype_ids", "subtype_labels").alias("subtype"),
        _terms("language_ids", "language_labels").alias("lang"),
        _terms("script_ids", "script_labels").alias("script"),
        blank_to_null("label").alias("label"),
        blank_to_null("locus").alias("locus"),
        blank_to_null("as_written").alias("as_written"),
        kept_or_null(split_items("translation", SEP)).alias("translation"),
        kept_or_null(split_items("notes", SEP)).alias("note"),
    )


def witness_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inline contents labels of witnesses in cell order, blanks dropped."""
    w = read_table(spark, data_dir, "work_witnesses").select(
        "record_id", split_kept("contents_labels", SEP).alias("labels")
    )
    return w.select("record_id", F.posexplode("labels").alias("p", "label")).select(
        "record_id", (F.col("p") + 1).cast("int").alias("position"), "label"
    )


def quoted_items(c: Column | str, delim: str = ",", quote: str = '"') -> Column:
    """Split a list where quoted runs are single verbatim items and blank items vanish.

    Splitting on the quote character leaves the quoted runs at odd positions;
    the even runs are split on the delimiter and trimmed.
    """
    runs = F.split(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), r"\Q" + quote + r"\E", -1)
    pieces = F.transform(
        runs,
        lambda run, i: F.when(
            i % 2 == 1, F.array(run)
        ).otherwise(F.filter(F.transform(F.split(run, r"\Q" + delim + r"\E", -1), strip), lambda x: x != "")),
    )
    return F.flatten(pieces)


def split_quoted_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text units' feature labels split with quoted runs kept whole."""
    tu = read_table(spark, data_dir, "text_units").where(F.col("feature_labels").isNotNull())
    return tu.select("record_id", quoted_items("feature_labels").alias("items"))


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false text flags of manuscripts as booleans; the binding flag stays null when blank."""
    ms = read_table(spark, data_dir, "ms_objs")
    return ms.select(
        "record_id",
        F.col("reconstruction").eqNullSafe(F.lit("true")).alias("reconstruction"),
        F.col("published").eqNullSafe(F.lit("true")).alias("published"),
        F.when(F.col("has_binding").isNull() | (F.col("has_binding") == ""), F.lit(None).cast("boolean"))
        .otherwise(F.col("has_binding") == "true")
        .alias("has_bind"),
    )


def exact_release(batch: str | None) -> Column:
    """Rows whose delivery equals ``batch`` as stored, or every published row when no batch is named."""
    if batch is None:
        return F.col("published").eqNullSafe(F.lit("true"))
    return F.col("delivery").eqNullSafe(F.lit(batch))


def select_release(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Manuscripts of one delivery, or all published manuscripts."""
    ms = read_table(spark, data_dir, "ms_objs")
    return ms.where(exact_release(batch)).select("record_id", "shelfmark", "delivery")


def identifier_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short names of the ARKs of manuscripts, layers and text units."""
    parts = []
    for t in ("ms_objs", "layers", "text_units"):
        df = read_table(spark, data_dir, t).select("record_id", blank_to_null("item_ark").alias("ark"))
        parts.append(
            df.where(F.col("ark").isNotNull()).select(
                F.lit(t).alias("table_name"), "record_id",
                F.get(F.split("ark", "/", -1), 2).alias("record_suffix"),
                F.substring_index("ark", "/", -1).alias("last_suffix"),
            )
        )
    return union_all(parts)


def normalize_whitespace_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text manuscript cells trimmed, with whitespace runs collapsed to one space."""
    ms = read_table(spark, data_dir, "ms_objs")
    cols = ("shelfmark", "summary", "binding_notes", "condition_notes")
    return ms.select("record_id", *[normalize_whitespace(c).alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) stating the same results over the raw tables.
# ---------------------------------------------------------------------------


def _slots(select: str, n: str, keep_empty: bool = False) -> str:
    """Rows of ``select`` repeated once per slot ``i`` in 1..n (0 once when n is 0 and kept)."""
    series = f"generate_series(1, {n})"
    if keep_empty:
        series = f"CASE WHEN {n} = 0 THEN [0] ELSE {series} END"
    return f"SELECT *, unnest({series}) AS i FROM ({select})"


def _at(lst: str) -> str:
    return f"(CASE WHEN i > 0 THEN {lst}[i] END)"


TEXT_UNIT_LANGUAGES_SQL = f"""
SELECT record_id, i::INTEGER AS position, ids[i] AS id, labels[i] AS label
FROM ({_slots(f"SELECT record_id, {items('language_ids')} AS ids, {items('language_labels')} AS labels FROM text_units", "len(ids)")})
"""

_NAMES_BASE = """SELECT '{t}' AS table_name, record_id,
  {role} AS roles, {arks} AS arks, {vals} AS vals, {aw} AS aw, {notes} AS notes FROM {t}"""

_ROLE_TERMS = f"""
SELECT term_id, label FROM (
  SELECT {item('term_id')} AS term_id, {item('label')} AS label,
         row_number() OVER (PARTITION BY {item('term_id')} ORDER BY position, {item('label')}) AS rn
  FROM terms WHERE vocabulary = 'role' AND {item('term_id')} IS NOT NULL) WHERE rn = 1
"""

ASSOCIATED_NAMES_SQL = "SELECT n.table_name, n.record_id, n.i::INTEGER AS position, n.arks[n.i] AS id, " \
    "n.vals[n.i] AS value, n.aw[n.i] AS as_written, n.roles[n.i] AS role_id, r.label AS role_label, " \
    "n.notes[n.i] AS note FROM (" + " UNION ALL ".join(
        _slots(_NAMES_BASE.format(
            t=t, role=items("assoc_name_role_ids"), arks=items("assoc_name_arks"),
            vals=items("assoc_name_values", "|~|"), aw=items("assoc_name_as_written", "|~|"),
            notes=nested("assoc_name_notes")), "len(roles)")
        for t in ("ms_objs", "layers", "paracontents")
    ) + f") n LEFT JOIN ({_ROLE_TERMS}) r ON r.term_id = n.roles[n.i]"


def _pad_sql(x: str) -> str:
    digits = f"(CASE WHEN starts_with({x}, '-') THEN substr({x}, 2) ELSE {x} END)"
    padded = f"(CASE WHEN length({digits}) < 4 THEN lpad({digits}, 4, '0') ELSE {digits} END)"
    return f"(CASE WHEN {x} IS NOT NULL THEN (CASE WHEN starts_with({x}, '-') THEN '-' ELSE '' END) || {padded} END)"


_ISO = "isos[i]"
_BEFORE = f"split_part({_ISO}, '/', 1)"
_AFTER = f"(CASE WHEN contains({_ISO}, '/') THEN substr({_ISO}, strpos({_ISO}, '/') + 1) END)"

ASSOCIATED_DATES_SQL = " UNION ALL ".join(
    f"""SELECT table_name, record_id, i::INTEGER AS position, types[i] AS type_id, vals[i] AS value,
  {_ISO} AS iso, {_pad_sql(_BEFORE)} AS not_before, {_pad_sql(_AFTER)} AS not_after
FROM ({_slots(f"SELECT '{t}' AS table_name, record_id, {items('assoc_date_type_ids')} AS types, "
              f"{items('assoc_date_isos')} AS isos, {items('assoc_date_values', '|~|')} AS vals FROM {t}",
              "len(types)")})"""
    for t in ("ms_objs", "layers")
)

LAYER_INK_ENTRIES_SQL = f"""
SELECT record_id, i::INTEGER AS slot, loc[i] AS locus, col[i] AS color, note[i] AS note
FROM ({_slots(f"SELECT record_id, {items('ink_locus', '|~|')} AS loc, {nested('ink_color')} AS col, "
              f"{nested('ink_note')} AS note FROM layers", "greatest(len(loc), len(col), len(note))")})
"""

LAYER_LAYOUT_ENTRIES_SQL = f"""
SELECT record_id, i::INTEGER AS slot, a[i] AS locus, b[i] AS columns, c[i] AS lines, d[i] AS dim
FROM ({_slots(f"SELECT record_id, {items('layout_locus', '|~|')} AS a, {items('layout_columns', '|~|')} AS b, "
              f"{items('layout_lines', '|~|')} AS c, {items('layout_dimensions', '|~|')} AS d FROM layers",
              "greatest(len(a), len(b), len(c), len(d))")})
"""

_NOTE_LIST = kept("writing_note", "|~|")

LAYER_SCRIPTS_SQL = f"""
SELECT record_id, i::INTEGER AS position, ids[i] AS id, labels[i] AS label, ws[i] AS writing_system,
  loc AS locus, CASE WHEN len(note) > 0 THEN note END AS note
FROM ({_slots(f"SELECT record_id, {items('script_ids')} AS ids, {items('script_labels')} AS labels, "
              f"{items('writing_system')} AS ws, {trimmed('locus')} AS loc, {_NOTE_LIST} AS note FROM layers",
              "len(ids)")})
"""

MANUSCRIPT_LOCATIONS_SQL = f"""
SELECT record_id, i::INTEGER AS position, ids[i] AS id, reps[i] AS repository, cols[i] AS collection
FROM ({_slots(f"SELECT record_id, {items('location_ids')} AS ids, {items('repository')} AS reps, "
              f"{items('collection')} AS cols FROM ms_objs", "len(ids)")})
"""

IMAGE_MANIFEST_ENTRIES_SQL = f"""
SELECT record_id, i::INTEGER AS position, m[i] AS manifest, t[i] AS thumbnail, 'main' AS type_id
FROM ({_slots(f"SELECT record_id, {items('iiif_manifest_urls', '|~|')} AS m, "
              f"{items('iiif_thumbnail_urls', '|~|')} AS t FROM ms_objs", "len(m)")})
"""


def image_provenance_sql(default_rights: str = DEFAULT_IMAGE_RIGHTS) -> str:
    return f"""
SELECT record_id, i::INTEGER AS position, {_at('l')} AS label, {_at('d')} AS imaging_date,
  {_at('o')} AS camera_operator, rights
FROM ({_slots(f"SELECT record_id, {items('image_program_labels', '|~|')} AS l, "
              f"{items('image_program_imaging_dates', '|~|')} AS d, {nested('image_program_camera_operators')} AS o, "
              f"coalesce({item('image_rights')}, '{default_rights}') AS rights FROM ms_objs", "len(l)", True)})
"""


IMAGE_PROVENANCE_SQL = image_provenance_sql()


def description_provenance_sql(default_rights: str = DEFAULT_METADATA_RIGHTS) -> str:
    return " UNION ALL ".join(
        f"""SELECT table_name, record_id, i::INTEGER AS position, {_at('l')} AS label, {_at('s')} AS description, rights
FROM ({_slots(f"SELECT '{t}' AS table_name, record_id, {items('desc_program_labels', '|~|')} AS l, "
              f"{items('desc_program_statements', '|~|')} AS s, "
              f"coalesce({item('metadata_rights')}, '{default_rights}') AS rights FROM {t}", "len(l)", True)})"""
        for t in ("ms_objs", "layers", "text_units")
    )


DESCRIPTION_PROVENANCE_SQL = description_provenance_sql()


def change_log_entries_sql(run_time: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT table_name, record_id, i::INTEGER AS position, m[i] AS message, c[i] AS contributor,
  a[i] AS added_by, coalesce(t[i], '{run_time}') AS timestamp
FROM ({_slots(f"SELECT '{t}' AS table_name, record_id, {items('message', '|~|')} AS m, "
              f"{items('contributor', '|~|')} AS c, {items('added_by', '|~|')} AS a, "
              f"{items('changed_at', '|~|')} AS t FROM {t}", "greatest(len(m), len(c), len(a), len(t))")})"""
        for t in ("ms_objs", "layers", "text_units")
    )


COLLATION_LINKS_SQL = f"""
SELECT record_id, i::INTEGER AS position, u[i] AS url, 'manuscript' AS type_id
FROM ({_slots(f"SELECT record_id, {kept('viscodex_urls', '|~|')} AS u FROM ms_objs", "len(u)")})
"""

TYPED_NOTES_SQL = f"""
SELECT record_id, i::INTEGER AS position, n[i].type_id AS type_id, n[i].type_label AS type_label, n[i].value AS value
FROM ({_slots("SELECT record_id, list_concat(" + ", ".join(
    f"list_transform({kept(c, '|~|')}, lambda v: {{'type_id': '{tid}', 'type_label': '{tl}', 'value': v}})"
    for c, tid, tl in MANUSCRIPT_NOTES) + ") AS n FROM ms_objs", "len(n)")})
"""


def _terms_sql(ids: str, labels: str) -> str:
    return (f"list_transform({items(ids)}, lambda x, j: {{'id': x, 'label': {items(labels)}[j]}})")


def _kept_or_null_sql(lst: str) -> str:
    return f"(CASE WHEN len({lst}) > 0 THEN {lst} END)"


PARACONTENT_ENTRIES_SQL = f"""
SELECT record_id, {item('type_id')} AS type_id, {item('type_label')} AS type_label,
  {_terms_sql('subtype_ids', 'subtype_labels')} AS subtype,
  {_terms_sql('language_ids', 'language_labels')} AS lang,
  {_terms_sql('script_ids', 'script_labels')} AS script,
  {item('label')} AS label, {item('locus')} AS locus, {item('as_written')} AS as_written,
  {_kept_or_null_sql(kept('translation', '|~|'))} AS translation,
  {_kept_or_null_sql(kept('notes', '|~|'))} AS note
FROM paracontents
"""

WITNESS_CONTENTS_SQL = f"""
SELECT record_id, i::INTEGER AS position, l[i] AS label
FROM ({_slots(f"SELECT record_id, {kept('contents_labels', '|~|')} AS l FROM work_witnesses", "len(l)")})
"""

PARSE_FLAGS_SQL = """
SELECT record_id, coalesce(reconstruction = 'true', false) AS reconstruction,
  coalesce(published = 'true', false) AS published,
  CASE WHEN has_binding IS NULL OR has_binding = '' THEN NULL ELSE has_binding = 'true' END AS has_bind
FROM ms_objs
"""

SELECT_RELEASE_SQL = "SELECT record_id, shelfmark, delivery FROM ms_objs WHERE published = 'true'"

IDENTIFIER_SUFFIXES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, record_id, string_split(a, '/')[3] AS record_suffix,
  string_split(a, '/')[-1] AS last_suffix
FROM (SELECT record_id, {item('item_ark')} AS a FROM {t}) WHERE a IS NOT NULL"""
    for t in ("ms_objs", "layers", "text_units")
)

_WS_RUN = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"


def _collapse_sql(c: str) -> str:
    return f"trim(regexp_replace({c}, '{_WS_RUN}', ' ', 'g'), ' ')"


NORMALIZE_WHITESPACE_SQL = "SELECT record_id, " + ", ".join(
    f"{_collapse_sql(c)} AS {c}" for c in ("shelfmark", "summary", "binding_notes", "condition_notes")
) + " FROM ms_objs"

SPLIT_QUOTED_LISTS_SQL = """
SELECT record_id, flatten(list_transform(string_split(feature_labels, '"'), lambda r, i:
  CASE WHEN i % 2 = 0 THEN [r] ELSE list_filter(list_transform(string_split(r, ','), lambda x: """ + trimmed("x") + """),
                                                  lambda x: x <> '') END)) AS items
FROM text_units WHERE feature_labels IS NOT NULL
"""
