"""Page jobs: from delivered image folders and tag dumps to numbered page sheets.

A delivery names the folders handed over for imaging. Each folder is routed
to its place in the image store by language and new-finds markers; its
master TIFFs are found in the file inventory; each file's Title and Source
tags come from the tag dump; and the folder becomes a page sheet with a
gap-free page sequence, a display title, a IIIF range, a viewing hint and the
folder's commonest source. A folder with no master files, or with a file that
lacks Title or Source, is rejected as a whole and listed in an error table.

The audits around it (blank titles, board coverage, duplicate listings,
folders changed after delivery) and the small reusable steps (routing,
numbering, title clean-up, path rebasing) are jobs of their own here.

Scale notes: the inventory and the tag dump are the large inputs and are
only scanned, filtered and aggregated by ``file_id`` or ``(folder, value)``;
per-folder facts are small tables joined back by folder, which adaptive
execution broadcasts once their measured size is known; page numbering
spreads a large folder over many tasks (:func:`number_within_groups`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.lists import strip
from scriptorium.functions.text import (
    NON_PAGED_TITLES,
    folder_to_shelfmark,
    name_token,
    page_range,
    route_of,
    strip_folio_zeros as folio_zeros,
)
from scriptorium.operators.assets import (
    PAGE_TAGS,
    commonest_value,
    kept_page_files,
    master_files,
    number_within_groups,
    pivot_tags,
    routed_folders,
    without_source,
)
from scriptorium.plans.sqltext import WS, trimmed
from scriptorium.session import new_output_dir, written
from scriptorium.sources.catalogue import read_table
from scriptorium.sources.sheets import scan_csv_tree
from scriptorium.sources.sinks import write_csv, write_entries, write_split_by_key

#: Folio sides that one window looks through for gaps.
SIDES_PER_BLOCK = 4096

PAGE_COLUMNS = (
    "folder", "file_name", "file_path", "item_sequence", "title", "iiif_range", "viewing_hint", "source",
)


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_tags(read_table(spark, data_dir, "image_tags"))


# --------------------------------------------------------------------------
# Routing and master files
# --------------------------------------------------------------------------


def route_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered folder with its storage route and route path (null when unroutable)."""
    folders = routed_folders(read_table(spark, data_dir, "deliveries"))
    return folders.select(
        "folder", "route",
        F.when(F.col("route").isNotNull(), F.concat_ws("/", "route", "folder")).alias("route_path"),
    )


def match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master files of delivered, routable folders, plus an error row per folder without any."""
    folders = routed_folders(read_table(spark, data_dir, "deliveries")).where(F.col("route").isNotNull())
    assets = read_table(spark, data_dir, "asset_files").select("file_id", "path", "folder")
    masters = master_files(folders, assets, same_folder=True).select("folder", "file_id", "path").distinct()
    files = masters.select("folder", F.lit("file").alias("status"), "file_id", "path")
    errors = folders.join(masters.select("folder").distinct(), "folder", "left_anti").select(
        "folder", F.lit("error").alias("status"),
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("string").alias("path"),
    )
    return files.unionByName(errors)


# --------------------------------------------------------------------------
# Tags
# --------------------------------------------------------------------------


def pivot_image_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tagged file with its title, source and description tags."""
    return _tags(spark, data_dir).select("file_id", "folder", "file_name", "title", "source", "description")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder of TIFF files: whether any lacks Title or Source, with counts."""
    files = (
        read_table(spark, data_dir, "asset_files")
        .where(F.col("file_name").endswith(".tif"))
        .select("file_id", "folder")
        .distinct()
    )
    tags = _tags(spark, data_dir).select("file_id", "title", "source")
    checked = files.join(tags, "file_id", "left").select(
        "folder", "file_id", (F.col("title").isNull() | F.col("source").isNull()).alias("bad")
    )
    # ``files`` holds each (file_id, folder) once, so plain counts are distinct counts.
    return checked.groupBy("folder").agg(
        F.bool_or("bad").alias("rejected"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("bad_files"),
        F.count(F.lit(1)).alias("files"),
    )


def quarantine_folders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Folders whose TIFFs all carry Title and Source pass; any miss rejects the folder.

    Writes the rejected ones to ``errors.csv`` under ``out_dir``, by default a fresh folder under the session's shared folder.
    """
    target = out_dir or new_output_dir(spark, "quarantine")
    checked = written(quarantine(spark, data_dir), f"{target}/rows")
    write_entries(rejected_entries(checked), f"{target}/errors.csv")
    return checked


def rejected_entries(quarantined: DataFrame) -> DataFrame:
    """The error table of rejected folders: one ``entry`` per folder."""
    return quarantined.where("rejected").select(F.col("folder").alias("entry"))


def impute_folder_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged file with its own source and its folder's commonest source."""
    tags = _tags(spark, data_dir).select("file_id", "folder", "source")
    common = commonest_value(tags, "folder", "source", "folder_source")
    return tags.join(common, "folder", "left").select(
        "file_id", "folder", "source", "folder_source"
    )


def folders_with_blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders where some tagged file has a blank or missing Title, with the count of such files."""
    tags = _tags(spark, data_dir).select("file_id", "folder", "title")
    blank = tags.where(F.col("title").isNull() | (strip("title") == ""))
    # The tag pivot has one row per file_id, so a plain count counts distinct files.
    return blank.groupBy("folder").agg(F.count(F.lit(1)).alias("blank_files"))


def board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: any title naming a front board, any naming a back board, and the last file's source."""
    tags = _tags(spark, data_dir)
    return tags.groupBy("folder").agg(
        F.coalesce(F.bool_or(F.col("title").contains("Front Board")), F.lit(False)).alias("has_front"),
        F.coalesce(F.bool_or(F.col("title").contains("Back Board")), F.lit(False)).alias("has_back"),
        F.max(F.struct("file_name", "file_id", "source")).getField("source").alias("last_source"),
    )


def strip_title_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles without the folder's first source value and the blanks after it at their start.

    A title that goes on without a blank keeps its start: ``Arabic 123`` does not begin with ``Arabic 12``.
    """
    tags = _tags(spark, data_dir)
    first = tags.groupBy("folder").agg(
        F.min(F.struct("file_name", "file_id", "source")).getField("source").alias("first_source")
    )
    titled = tags.where(F.col("title").isNotNull()).join(first, "folder", "left")
    fs = F.col("first_source")
    rest = F.substring(F.col("title"), F.length(fs) + 1, 1 << 30)
    prefixed = (fs != "") & F.col("title").startswith(fs) & rest.rlike(r"^[ \t]")
    return titled.select(
        "file_id", "folder", F.when(prefixed, F.ltrim(rest, F.lit(" \t"))).otherwise(F.col("title")).alias("title")
    )


def derive_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title and viewing hint of each titled image from its tags and file name."""
    tags = _tags(spark, data_dir).where(F.col("title").isNotNull())
    return tags.select("file_id", *_title_and_hint(F.col("file_name"), F.col("title"), F.col("source"), "sld_"))


def _title_and_hint(name: Column, title: Column, source: Column, slide_prefix: str) -> list[Column]:
    base = without_source(title, source)
    folio = name.startswith(slide_prefix) & (name_token(name, 4) == "f")
    hint = F.when(base.isin(*NON_PAGED_TITLES) | ~name.startswith("sld"), F.lit("non-paged")).otherwise(F.lit(""))
    return [
        F.when(folio, F.concat(F.lit("f. "), base)).otherwise(base).alias("title"),
        hint.alias("viewing_hint"),
    ]


def strip_folio_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page titles with leading zeros (and any other junk) removed after each ``f.``."""
    tags = _tags(spark, data_dir).where(F.col("title").isNotNull())
    return tags.select("file_id", folio_zeros(F.col("title")).alias("title"))


# --------------------------------------------------------------------------
# Inventory
# --------------------------------------------------------------------------


def classify_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """IIIF range of each slide image from the code in its file name."""
    files = read_table(spark, data_dir, "asset_files").where(F.col("file_name").startswith("sld_"))
    return files.select("folder", "file_name").distinct().select(
        "folder", "file_name", page_range(F.col("file_name")).alias("iiif_range")
    )


def rebase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inventory path cut back to its last ``Masters`` folder, with its parent folder."""
    paths = read_table(spark, data_dir, "asset_files").select("path").distinct()
    p = F.col("path")
    return paths.select(
        "path",
        F.when(p.contains("/Masters"), F.regexp_extract(p, r"^.*/(Masters.*)$", 1)).alias("relative_path"),
        F.when(p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).alias("parent"),
    )


def exclude_color_targets(spark: SparkSession, data_dir: str, token: str = "lcc") -> DataFrame:
    """Inventory rows of TIFF pages only: colour targets and other formats removed."""
    return kept_page_files(read_table(spark, data_dir, "asset_files"), token=token).select(
        "file_id", "path", "folder", "file_name", "size_bytes", "modified_at"
    )


def duplicate_file_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names listed more than once in a folder, with row and distinct path counts."""
    files = read_table(spark, data_dir, "asset_files")
    return (
        files.groupBy("folder", "file_name")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("path").alias("path_count"))
        .where(F.col("row_count") > 1)
    )


def folders_changed_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered folders with files modified after their latest delivery."""
    last = (
        read_table(spark, data_dir, "deliveries")
        .select(strip("folder_name").alias("folder"), "delivered_at")
        .groupBy("folder")
        .agg(F.max("delivered_at").alias("last_delivered"))
    )
    files = read_table(spark, data_dir, "asset_files").select("folder", "file_id", "modified_at")
    changed = files.join(last, "folder").where(F.col("modified_at") > F.col("last_delivered"))
    return changed.groupBy("folder", "last_delivered").agg(
        F.count_distinct("file_id").alias("changed_files"), F.max("modified_at").alias("last_change")
    )


def number_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free page sequence per folder: slide files first, other TIFFs after, each by name."""
    files = kept_page_files(read_table(spark, data_dir, "asset_files")).select("folder", "file_name").distinct()
    return number_within_groups(
        files, "folder", [~F.col("file_name").startswith("sld"), F.col("file_name")], "item_sequence"
    ).select("folder", "file_name", "item_sequence")


def skip_sample_shots(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Files of each folder after its first ``n`` by name (the sample shots)."""
    files = read_table(spark, data_dir, "asset_files").select("folder", "file_name").distinct()
    ranked = number_within_groups(files, "folder", [F.col("file_name")], "rank")
    return ranked.where(F.col("rank") > n).select("folder", "file_name", "rank")


def missing_page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of folio sides without an image, up to the last side that a folder has one of.

    Sides are numbered 1r, 1v, 2r and so on. The side before each one is found
    within blocks of sides, and across blocks from one row per block, so a
    folder with very many images is not ordered in one task.
    """
    code = F.regexp_extract("file_name", r"^sld_[^_]*_[^_]*_f_([0-9]{1,9}[rv])\.tif$", 1)
    files = kept_page_files(read_table(spark, data_dir, "asset_files")).select("folder", "file_name", code.alias("code"))
    folio = F.regexp_extract("code", "^([0-9]+)", 1).cast("long")
    side = 2 * folio - F.when(F.col("code").endswith("r"), 1).otherwise(0)
    sides = files.where("code != ''").select("folder", "file_name", side.alias("side")).where("side > 0")
    sides = sides.groupBy("folder", "side").agg(F.max("file_name").alias("file")).withColumn("block", F.floor(F.col("side") / SIDES_PER_BLOCK))
    last = F.struct("side", "file")
    blocks = sides.groupBy("folder", "block").agg(F.max(last).alias("last"))
    blocks = blocks.select(
        F.col("folder").alias("__f"), F.col("block").alias("__b"),
        F.lag("last").over(Window.partitionBy("folder").orderBy("block")).alias("before_block"),
    )
    within = sides.withColumn("before", F.lag(last).over(Window.partitionBy("folder", "block").orderBy("side")))
    joined = within.join(blocks, F.col("folder").eqNullSafe(F.col("__f")) & (F.col("block") == F.col("__b")))
    found = joined.withColumn("before", F.coalesce("before", "before_block")).withColumn("start", F.coalesce("before.side", F.lit(0)) + 1)

    def name(n: Column) -> Column:
        return F.concat(F.floor((n + 1) / 2).cast("string"), F.when(n % 2 == 1, "r").otherwise("v"))

    return found.where("start < side").select(
        "folder", name(F.col("start")).alias("first_missing"), name(F.col("side") - 1).alias("last_missing"),
        (F.col("side") - F.col("start")).alias("missing"), F.col("before.file").alias("previous_file"),
    )


# --------------------------------------------------------------------------
# The page manifest
# --------------------------------------------------------------------------


def _delivered_pages(deliveries: DataFrame, assets: DataFrame, image_tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routed folders, and their page files with the Title and Source tags.

    Only the tag lines of those keys are grouped.
    """
    folders = routed_folders(deliveries).where(F.col("route").isNotNull())
    # Only the columns the pages need, and only TIFF pages, go into the join and its de-duplication.
    pages_only = kept_page_files(assets.select("file_id", "path", "file_name"))
    files = master_files(folders, pages_only).select("folder", "route", "file_id", "file_name")
    wanted = F.col("line").contains("Title") | F.col("line").contains("Source")
    # Lines of other files are not looked for: grouping them costs less than a second search of the inventory.
    tags = pivot_tags(image_tags.where(wanted), [t for t in PAGE_TAGS if t[0] in ("Title", "Source")]).select("file_id", "title", "source")
    return folders, files.join(tags, "file_id", "left")


_INCOMPLETE = "title IS NULL OR source IS NULL"


def page_counts(deliveries: DataFrame, assets: DataFrame, image_tags: DataFrame) -> DataFrame:
    """(folder, failed, pages) for every routed folder, counted without ordering any page.

    A folder fails when it has no master files or one without a Title or
    Source tag; its pages are null then.
    """
    folders, tagged = _delivered_pages(deliveries, assets, image_tags)
    counts = tagged.groupBy("folder").agg(F.bool_or(F.expr(_INCOMPLETE)).alias("bad"), F.count("*").alias("n"))
    failed = F.coalesce("bad", F.lit(True))
    return folders.join(counts, "folder", "left").select("folder", failed.alias("failed"), F.when(~failed, F.col("n")).alias("pages"))


def _page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_counts(*[read_table(spark, data_dir, t) for t in ("deliveries", "asset_files", "image_tags")])


def page_manifest(
    deliveries: DataFrame, assets: DataFrame, image_tags: DataFrame, prefix: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Page rows of every delivered folder that passes, and the error rows of those that fail.

    Returns ``(pages, errors)``: ``pages`` has :data:`PAGE_COLUMNS`,
    ``errors`` one ``entry`` per failed folder (no master files, or a master
    TIFF without a Title or Source tag).
    """
    folders, tagged = _delivered_pages(deliveries, assets, image_tags)
    name = F.col("file_name")
    is_slide = name.startswith("sld")
    # Numbering is per folder, so rows of folders that fail later do not disturb the others.
    # It reads its input twice, so titles and paths are derived afterwards.
    files = tagged.select("folder", "route", "file_name", "title", "source")
    numbered = number_within_groups(files, "folder", [~is_slide, name], "item_sequence")
    # Per-folder facts from the checkpointed rows, in one small table: whether some file lacks
    # Title or Source, and the commonest source (counted by (folder, source), combined map-side).
    counts = numbered.groupBy("folder", "source").agg(
        F.count(F.lit(1)).alias("__n"), F.bool_or(F.expr(_INCOMPLETE)).alias("__bad")
    )
    facts = counts.groupBy("folder").agg(
        F.bool_or("__bad").alias("failed"),
        F.min(F.when(F.col("source").isNotNull(), F.struct((-F.col("__n")).alias("n"), F.col("source").alias("v"))))
        .getField("v").alias("folder_source"),
    )
    # They are used for pages and errors, and their known size spares a shuffle of all pages where they are few.
    facts = written(facts, new_output_dir(deliveries.sparkSession, "folder-facts"))
    empty = folders.select("folder").join(facts.select("folder"), "folder", "left_anti")
    failed = facts.where("failed").select("folder").unionByName(empty)
    # One row per folder; the join keeps passing folders.
    passing = facts.where(~F.col("failed")).select("folder", "folder_source")
    title, hint = _title_and_hint(name, F.col("title"), F.col("source"), "sld")
    pages = numbered.join(passing, "folder").select(
        "folder", "file_name",
        F.concat(F.lit(prefix), F.col("route"), F.lit("/"), F.col("folder"), F.lit("/"), name).alias("file_path"),
        "item_sequence", title,
        F.when(is_slide, page_range(name)).otherwise(F.lit("")).alias("iiif_range"),
        hint, F.col("folder_source").alias("source"),
    )
    return pages, failed.select(F.col("folder").alias("entry"))


def build_page_manifest(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """The numbered page sheet of every delivered folder that passes."""
    pages, _ = page_manifest(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "asset_files"),
        read_table(spark, data_dir, "image_tags"),
        prefix,
    )
    return pages


def rebuild_changed_manifests(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Page rows of the delivered folders whose files changed after their latest delivery.

    Only those folders' deliveries enter the manifest, so only their files
    are kept; pages are numbered per folder, so the rows equal those
    of a full manifest for the same folders.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    changed = folders_changed_after_delivery(spark, data_dir).select("folder")
    todo = deliveries.join(changed, strip("folder_name") == changed["folder"], "left_semi")
    pages, _ = page_manifest(todo, read_table(spark, data_dir, "asset_files"), read_table(spark, data_dir, "image_tags"), prefix)
    return pages


def page_manifest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error table of the page manifest: one ``entry`` per failed folder."""
    return _page_counts(spark, data_dir).where("failed").select(F.col("folder").alias("entry"))


# Column headers of the page sheet that ingest reads, in the order it expects them.
PAGE_SHEET_HEADERS = (
    "File Name", "Item Sequence", "Visibility", "Title", "IIIF Range", "viewingHint", "Parent ARK", "Item ARK",
    "Object Type", "Rights.statementLocal", "Source",
)


def page_sheet(pages: DataFrame, rights: str = "", visibility: str = "public") -> DataFrame:
    """The page sheet as written for ingest: the folder key, then the ingest headers in order.

    ``File Name`` is the page's storage path; ``Parent ARK`` and ``Item ARK``
    are left empty for ingest to assign; the object type is ``Page``.
    """
    values = (
        F.col("file_path"), F.col("item_sequence"), F.lit(visibility), F.col("title"), F.col("iiif_range"),
        F.col("viewing_hint"), F.lit(""), F.lit(""), F.lit("Page"), F.lit(rights), F.col("source"),
    )
    return pages.select("folder", *[v.alias(h) for v, h in zip(values, PAGE_SHEET_HEADERS)])


def write_page_manifest(
    pages: DataFrame, errors: DataFrame, folder: str, rights: str = "", visibility: str = "public"
) -> DataFrame:
    """Write one page-sheet CSV per folder under ``<folder>/pages`` and the error table ``<folder>/errors.csv``."""
    written = write_split_by_key(
        page_sheet(pages, rights, visibility), "folder", f"{folder.rstrip('/')}/pages", [F.col("`Item Sequence`")]
    )
    write_entries(errors, f"{folder.rstrip('/')}/errors.csv")
    return written


def split_pages_by_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the page sheet as one CSV per folder and report, per folder, its file and rows written.

    The files go to ``out_dir`` (by default a fresh folder under the
    session's shared folder). The row counts are read back from the
    written files, so they state what the files hold.
    """
    pages, errors = page_manifest(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "asset_files"),
        read_table(spark, data_dir, "image_tags"),
    )
    folder = out_dir or new_output_dir(spark, "pages")
    write_page_manifest(pages, errors, folder)
    sheet_schema = ", ".join(f"`{c}` string" for c in page_sheet(pages).columns)
    back = (
        spark.read.schema(sheet_schema).options(header="true", escape='"', multiLine="true")
        .csv(f"{folder.rstrip('/')}/pages/*.csv")
        .select("folder", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"))
    )
    return back.groupBy("folder", "file_name").agg(F.count(F.lit(1)).alias("row_count"))


#: Rights statement of page sheets.
PAGE_RIGHTS = (
    "Metadata: Unless otherwise indicated all metadata associated with this manuscript is copyright the authors and "
    "released under Creative Commons Attribution 4.0 International License."
)


def page_sheet_files(spark: SparkSession, data_dir: str, rights: str = PAGE_RIGHTS, out_dir: str | None = None) -> DataFrame:
    """Write the ingest page sheet of every folder and return the lines that the files hold.

    The files go to ``out_dir``, by default a fresh folder under the session's shared folder.
    """
    folder = out_dir or new_output_dir(spark, "page-sheets")
    pages = page_sheet(build_page_manifest(spark, data_dir), rights, "discovery")
    write_split_by_key(pages, "folder", folder, [F.col("`Item Sequence`")], keep_key=False)
    lines = scan_csv_tree(spark, folder)
    names = (
        "file_name", "item_sequence", "visibility", "title", "iiif_range", "viewing_hint", "parent_ark", "item_ark",
        "object_type", "rights", "source",
    )
    cells = [_cell(lines, h).cast("int" if n == "item_sequence" else "string").alias(n) for n, h in zip(names, PAGE_SHEET_HEADERS)]
    return lines.select(F.substring_index("source_file", "/", -1).alias("sheet"), *cells)


def _cell(lines: DataFrame, header: str) -> Column:
    """A column of a sheet as text, empty where the sheet lacks it."""
    return F.coalesce(F.col(f"`{header}`"), F.lit("")) if header in lines.columns else F.lit("")


def audit_page_sheets(lines: DataFrame) -> DataFrame:
    """One row per page sheet with its doubtful titles, board images, last source and missing columns.

    ``lines`` comes from :func:`scriptorium.sources.sheets.scan_csv_tree` with
    the columns ``source_file`` and ``source_columns``. Titles are counted
    before the sheet is grouped, so one very long sheet is spread over tasks.
    A sheet without lines gives no row.
    """
    present = F.col("source_columns")
    shaped = lines.select(
        F.substring_index("source_file", "/", -1).alias("sheet"), present.alias("present"), _cell(lines, "Title").alias("title"),
        F.struct(
            _cell(lines, "Item Sequence").try_cast("double").alias("at"), _cell(lines, "Source").alias("source"),
            _cell(lines, "Parent ARK").alias("parent_ark"),
        ).alias("line"),
    )
    titles = shaped.groupBy("sheet", "present", "title").agg(F.count("*").alias("n"), F.max("line").alias("line"))
    wanted = F.array_sort(F.array(*[F.lit(h) for h in PAGE_SHEET_HEADERS]))
    sheets = titles.groupBy("sheet", "present").agg(
        F.sum("n").alias("pages"),
        F.count_if(F.col("n") > 1).alias("duplicate_titles"),
        F.sum(F.when(strip("title") == "", F.col("n")).otherwise(0)).alias("blank_titles"),
        F.bool_or(F.col("title").contains("Front Board")).alias("front_board"),
        F.bool_or(F.col("title").contains("Back Board")).alias("back_board"),
        F.max("line").alias("line"),
    )
    return sheets.select(
        "sheet", "pages", "duplicate_titles", "blank_titles", "front_board", "back_board", "line.source", "line.parent_ark",
        F.array_except(wanted, "present").alias("missing_columns"),
    )


# --------------------------------------------------------------------------
# Reports over the manifest
# --------------------------------------------------------------------------


def duplicate_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page titles that occur more than once in a folder's page sheet, with their counts, ranked most frequent first.

    Titles are counted without ordering any page, blank ones included; only
    those that repeat are ranked.
    """
    _, tagged = _delivered_pages(*[read_table(spark, data_dir, t) for t in ("deliveries", "asset_files", "image_tags")])
    title, _ = _title_and_hint(F.col("file_name"), F.col("title"), F.col("source"), "sld")
    titles = (
        tagged.select("folder", title, F.expr(_INCOMPLETE).alias("bad"))
        .groupBy("folder", "title").agg(F.count("*").alias("row_count"), F.bool_or("bad").alias("bad"))
    )
    failed = titles.where("bad").select("folder").distinct()
    repeated = titles.where("row_count > 1").join(failed, "folder", "left_anti")
    ranked = number_within_groups(repeated, "folder", [-F.col("row_count"), F.col("title").asc_nulls_first()], "rank")
    return ranked.select("folder", "title", "row_count", "rank")


def summarise_deliveries(deliveries: DataFrame, counts: DataFrame) -> DataFrame:
    """Per delivery batch, from :func:`page_counts`: folders delivered, routed, failed and pages produced."""
    batches = deliveries.select(strip("delivery").alias("delivery"), strip("folder_name").alias("folder")).distinct()
    joined = batches.withColumn("routed", route_of(F.col("folder")).isNotNull()).join(counts, "folder", "left")
    return joined.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("folders"),
        F.count(F.when(F.col("routed"), 1)).alias("routed"),
        F.count(F.when(F.col("routed") & F.col("failed"), 1)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("routed"), F.col("pages"))), F.lit(0)).cast("bigint").alias("pages"),
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: folders delivered, routed, failed, and pages produced."""
    return summarise_deliveries(read_table(spark, data_dir, "deliveries"), _page_counts(spark, data_dir))


def compare_image_counts(manuscripts: DataFrame, deliveries: DataFrame, counts: DataFrame) -> DataFrame:
    """Recorded image count of each manuscript against the pages of its folder, from :func:`page_counts`.

    A manuscript matches a delivered folder when its trimmed shelfmark equals
    the folder's derived shelfmark ignoring case; several folders give
    several rows.
    """
    folders = deliveries.select(strip("folder_name").alias("folder")).distinct()
    folders = folders.select("folder", F.lower(folder_to_shelfmark(F.col("folder"))).alias("key"))
    ms = manuscripts.select(
        "record_id", F.lower(strip("shelfmark")).alias("key"), strip("image_count").alias("count_text")
    )
    whole = F.when(
        F.col("count_text").rlike(r"^[+-]?[0-9]+(\.0*)?$"),
        F.regexp_extract("count_text", r"^([+-]?[0-9]+)", 1).try_cast("int"),
    )
    matched = ms.join(folders, "key").join(counts, "folder", "left")
    return matched.select(
        "record_id", "folder", whole.alias("recorded"), F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages")
    ).withColumn("agrees", F.when(F.col("recorded").isNotNull(), F.col("recorded") == F.col("pages")))


def image_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded image count of each manuscript against the pages delivered for its folder."""
    ms, deliveries = read_table(spark, data_dir, "ms_objs"), read_table(spark, data_dir, "deliveries")
    return compare_image_counts(ms, deliveries, _page_counts(spark, data_dir))


# --------------------------------------------------------------------------
# Locating files by name
# --------------------------------------------------------------------------


#: Texts are indexed by some of their pieces: of so many neighbouring ones, that with the smallest hash.
WINDOW = 4
#: Names of this length or more are looked up by pieces of theirs, shorter ones as a whole.
INDEXED = 11
#: Pieces are told apart by so many remainders of their hashes before they are shuffled.
REMAINDERS = 1024


def _size(name: Column) -> Column:
    """The shortest length that is looked up like a name: its own, or :data:`INDEXED` doubled as often as it fits."""
    length = F.length(name)
    doubled = F.pow(F.lit(2), F.length(F.bin(F.floor(length / INDEXED))) - 1)
    return F.when(length < INDEXED, length).otherwise((INDEXED * doubled).cast("int"))


def _substrings(text: Column, size: Column) -> Column:
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(text, i, size))


def _anchors(text: Column, size: Column) -> Column:
    """The hashes by which names of a size (see :func:`_size`) are found in a text.

    They are those of all pieces of a short size. Of a longer size, pieces are
    just so long that each name holds :data:`WINDOW` neighbours, and the
    smallest hash among each such row counts. A text that contains a name has
    all anchors of that name, as it holds the same neighbours.
    """
    def smallest(hashes: Column) -> Column:
        rows = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
        least = F.transform(F.coalesce(rows, F.array().cast("array<int>")), lambda i: F.least(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.array_distinct(F.when(size < INDEXED, hashes).otherwise(least))

    # As the item of a list, the hashes are computed once and not for each row of neighbours.
    length = F.when(size < INDEXED, size).otherwise(size - WINDOW + 1)
    return F.transform(F.array(F.transform(_substrings(text, length), lambda g: F.xxhash64(g))), smallest)[0]


def _wanted_anchors(names: DataFrame, text: Column) -> Column:
    """The anchors of a text for the sizes that ``names`` have, without most of those that no name has.

    Where few names have a size, few remainders of hashes occur, and they
    rule out nearly all pieces. There are few sizes, so the list is short.
    """
    remainder = F.pmod("anchor", F.lit(REMAINDERS))
    found = names.groupBy("size").agg(F.collect_set(remainder).alias("remainders")).collect()

    def anchors(size: int, remainders: list[int]) -> Column:
        every = _anchors(text, F.lit(size))
        if len(remainders) == REMAINDERS:
            return every
        return F.filter(every, lambda a: F.pmod(a, F.lit(REMAINDERS)).isin(remainders))

    return F.flatten(F.array(F.array().cast("array<bigint>"), *[anchors(*row) for row in found]))


def candidates(wanted: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """``(wanted, path)``: for each name the paths of the texts with its rarest anchor.

    A name with an anchor that no text has lies in none of them, and gets no candidates.
    """
    names = wanted.where(F.length("wanted") > 0).select("wanted", _size(F.col("wanted")).alias("size"))
    names = names.select("wanted", "size", F.explode(_anchors(F.col("wanted"), F.col("size"))).alias("anchor"))
    index = texts.select("path", F.explode(_wanted_anchors(names, F.col(text))).alias("anchor"))
    known = index.groupBy("anchor").agg(F.count("path").alias("n"))
    rarest = names.join(known.hint("merge"), "anchor", "left").groupBy("wanted").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "anchor")).alias("rarest")
    )
    sought = rarest.where("rarest.n > 0").select("wanted", "rarest.anchor")
    # The names are held while texts pass by: a short name can lie in very many texts, but its anchor is its own.
    return index.join(sought.hint("merge"), "anchor").select("wanted", "path")


def containing(wanted: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """``(wanted, path)`` for every text that contains a wanted name, found without comparing all pairs.

    ``texts`` has a column ``path`` whose values contain those of the column
    ``text``. The candidates are confirmed with ``contains``, so each path
    does hold the name. Every step is an equi-join or an aggregation.
    """
    return candidates(wanted, texts, text).where(F.col("path").contains(F.col("wanted")))


def smallest_containing_path(wanted: DataFrame, paths: DataFrame) -> DataFrame:
    """``(wanted, path)``: the smallest path (binary order) containing each wanted name; misses absent.

    A name without ``/`` lies inside a path exactly when it lies inside one
    of the path's ``/``-separated segments, and paths share most segments
    (stores, routes, folders). So such names are matched against the
    distinct segments, each carrying its smallest path; names with ``/`` are
    matched against whole paths.
    """
    segs = paths.select("path", F.explode(F.array_distinct(F.split("path", "/", -1))).alias("seg")).where(
        F.col("seg") != ""
    )
    seg_min = segs.groupBy("seg").agg(F.min("path").alias("path"))
    plain = wanted.where(~F.col("wanted").contains("/"))
    by_seg = containing(plain, seg_min, "seg")
    slashed = wanted.where(F.col("wanted").contains("/"))
    if slashed.limit(1).count() > 0:
        by_seg = by_seg.unionByName(containing(slashed, paths.select("path"), "path"))
    # The empty name lies inside every path: its answer is the smallest path of all (one value).
    empty = wanted.where(F.col("wanted") == "")
    if empty.limit(1).count() > 0:
        smallest = paths.agg(F.min("path")).first()[0]
        if smallest is not None:
            by_seg = by_seg.unionByName(empty.select("wanted", F.lit(smallest).alias("path")))
    return by_seg.groupBy("wanted").agg(F.min("path").alias("path"))


def locate(wanted: DataFrame, assets: DataFrame, image_tags: DataFrame) -> DataFrame:
    """For each wanted name the smallest inventory path containing it, its title and folder, or a miss.

    ``wanted`` has one column ``wanted``. A path's title is the Title tag of
    the smallest file_id listed under that path. Names, paths and tags grow with
    the store, so they are joined by sorted merges and never broadcast.
    """
    paths = assets.select("path").distinct()
    hits = smallest_containing_path(wanted, paths)
    first_id = assets.groupBy("path").agg(F.min("file_id").alias("file_id"))
    # Only the lines that can hold a title are grouped.
    tags = pivot_tags(image_tags.where(F.col("line").contains("Title"))).select("file_id", "title")
    found = hits.join(first_id.hint("merge"), "path", "left").join(tags.hint("merge"), "file_id", "left")
    out = wanted.join(found.hint("merge"), "wanted", "left")
    hit = F.col("path").isNotNull()
    return out.select(
        "wanted",
        hit.alias("found"),
        F.when(hit, F.col("path")).otherwise(F.concat(F.lit("No match found for "), F.col("wanted"))).alias("file_path"),
        F.when(hit, F.col("title")).otherwise(F.lit("File not found")).alias("title"),
        F.when(hit, F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).otherwise(F.lit("Folder not found")).alias("source"),
    )


def located_sheet(located: DataFrame) -> DataFrame:
    """The located-files sheet as written: results plus the constant object type."""
    return located.select("*", F.lit("page").alias("object_type"))


def write_located_files(located: DataFrame, path: str) -> str:
    """Write the located-files sheet as one headed, fully quoted CSV, rows by wanted name."""
    return write_csv(located_sheet(located), path, [F.col("wanted")])


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# --------------------------------------------------------------------------

_TAG_KEYS = ", ".join(
    f"arg_max(value, line_no) FILTER (WHERE key = '{k}') AS {n}" for k, n in PAGE_TAGS
)

TAGS_CTE = f"""
tag_lines AS (
  SELECT file_id, line_no, trim(substr(line, 1, strpos(line, ':') - 1), {WS}) AS key,
         trim(substr(line, strpos(line, ':') + 1), {WS}) AS value
  FROM image_tags WHERE strpos(line, ':') > 0),
tag_values AS (SELECT file_id, {_TAG_KEYS} FROM tag_lines GROUP BY file_id),
tag_files AS (SELECT file_id, min(folder) AS folder, min(file_name) AS file_name FROM image_tags GROUP BY file_id),
tags AS (SELECT f.file_id, f.folder, f.file_name, v.title, v.source, v.description
         FROM tag_files f LEFT JOIN tag_values v USING (file_id))
"""

_ROUTE = """(CASE WHEN contains(folder, 'ara') THEN 'ara' WHEN contains(folder, 'syr') THEN 'syr'
  WHEN contains(folder, 'gre') THEN 'grk' END || CASE WHEN contains(folder, 'nf') THEN 'nf' ELSE '' END)"""

FOLDERS_CTE = f"""
folders AS (SELECT folder, {_ROUTE} AS route FROM (SELECT DISTINCT {trimmed('folder_name')} AS folder FROM deliveries))
"""

ROUTE_FOLDERS_SQL = f"WITH {FOLDERS_CTE} SELECT folder, route, route || '/' || folder AS route_path FROM folders"

MATCH_DELIVERIES_SQL = f"""
WITH {FOLDERS_CTE},
masters AS (SELECT DISTINCT f.folder, a.file_id, a.path FROM folders f JOIN asset_files a
  ON a.folder = f.folder AND contains(a.path, '/Masters/' || f.route || '/' || f.folder || '/')
  WHERE f.route IS NOT NULL)
SELECT folder, 'file' AS status, file_id, path FROM masters
UNION ALL
SELECT folder, 'error', NULL, NULL FROM folders WHERE route IS NOT NULL AND folder NOT IN (SELECT folder FROM masters)
"""

PIVOT_IMAGE_TAGS_SQL = f"WITH {TAGS_CTE} SELECT file_id, folder, file_name, title, source, description FROM tags"

QUARANTINE_FOLDERS_SQL = f"""
WITH {TAGS_CTE},
files AS (SELECT DISTINCT file_id, folder FROM asset_files WHERE ends_with(file_name, '.tif')),
checked AS (SELECT f.folder, f.file_id, (t.title IS NULL OR t.source IS NULL) AS bad
            FROM files f LEFT JOIN tags t USING (file_id))
SELECT folder, bool_or(bad) AS rejected, count(DISTINCT file_id) FILTER (WHERE bad) AS bad_files,
  count(DISTINCT file_id) AS files FROM checked GROUP BY folder
"""

IMPUTE_FOLDER_SOURCE_SQL = f"""
WITH {TAGS_CTE},
counts AS (SELECT folder, source, count(*) AS n FROM tags WHERE source IS NOT NULL GROUP BY ALL),
best AS (SELECT folder, arg_min(source, (-n, source)) AS folder_source FROM counts GROUP BY folder)
SELECT t.file_id, t.folder, t.source, b.folder_source FROM tags t LEFT JOIN best b USING (folder)
"""

FOLDERS_WITH_BLANK_TITLES_SQL = f"""
WITH {TAGS_CTE}
SELECT folder, count(DISTINCT file_id) AS blank_files FROM tags
WHERE title IS NULL OR trim(title, {WS}) = '' GROUP BY folder
"""

BOARD_COVERAGE_SQL = f"""
WITH {TAGS_CTE}
SELECT folder, coalesce(bool_or(contains(title, 'Front Board')), false) AS has_front,
  coalesce(bool_or(contains(title, 'Back Board')), false) AS has_back,
  first(source ORDER BY file_name DESC, file_id DESC) AS last_source
FROM tags GROUP BY folder
"""

MISSING_PAGE_IMAGES_SQL = r"""
WITH codes AS (SELECT folder, file_name, regexp_extract(file_name, '^sld_[^_]*_[^_]*_f_([0-9]{1,9})([rv])[.]tif$', ['n', 's']) AS c
               FROM asset_files WHERE NOT contains(lower(file_name), 'lcc')),
sides AS (SELECT folder, 2 * c.n::BIGINT - (c.s = 'r')::INT AS side, max(file_name) AS file FROM codes
          WHERE c.n <> '' AND c.n::BIGINT > 0 GROUP BY ALL),
gaps AS (SELECT folder, side, coalesce(lag(side) OVER w, 0) + 1 AS start, lag(file) OVER w AS previous_file
         FROM sides WINDOW w AS (PARTITION BY folder ORDER BY side))
SELECT folder, ((start + 1) // 2)::VARCHAR || CASE WHEN start % 2 = 1 THEN 'r' ELSE 'v' END AS first_missing,
  (side // 2)::VARCHAR || CASE WHEN side % 2 = 0 THEN 'r' ELSE 'v' END AS last_missing, side - start AS missing, previous_file
FROM gaps WHERE start < side
"""

STRIP_TITLE_PREFIX_SQL = f"""
WITH {TAGS_CTE},
firsts AS (SELECT folder, first(source ORDER BY file_name, file_id) AS fs FROM tags GROUP BY folder)
SELECT t.file_id, t.folder,
  CASE WHEN f.fs <> '' AND starts_with(t.title, f.fs) AND substr(t.title, length(f.fs) + 1, 1) IN (' ', chr(9))
       THEN ltrim(substr(t.title, length(f.fs) + 1), ' ' || chr(9)) ELSE t.title END AS title
FROM tags t LEFT JOIN firsts f USING (folder) WHERE t.title IS NOT NULL
"""


def _range_sql(name: str) -> str:
    code = f"split_part({name}, '_', 4)"
    stem = f"split_part(split_part({name}, '_', 5), '.', 1)"
    return f"""(CASE WHEN {code} IN ('a', 'b') THEN 'Front matter' WHEN {code} = 'f' THEN 'Text'
  WHEN {code} = 'y' THEN 'Back matter' WHEN {code} = 'z' AND {stem} = '1' THEN 'Back matter' ELSE '' END)"""


def _base_title_sql(title: str, source: str) -> str:
    return f"trim(CASE WHEN {source} IS NULL THEN {title} ELSE replace({title}, {source}, '') END, {WS})"


_NON_PAGED = ", ".join(f"'{t}'" for t in NON_PAGED_TITLES)

DERIVE_PAGE_TITLES_SQL = f"""
WITH {TAGS_CTE}
SELECT file_id,
  CASE WHEN starts_with(file_name, 'sld_') AND split_part(file_name, '_', 4) = 'f'
       THEN 'f. ' || {_base_title_sql('title', 'source')} ELSE {_base_title_sql('title', 'source')} END AS title,
  CASE WHEN {_base_title_sql('title', 'source')} IN ({_NON_PAGED}) OR NOT starts_with(file_name, 'sld')
       THEN 'non-paged' ELSE '' END AS viewing_hint
FROM tags WHERE title IS NOT NULL
"""

CLASSIFY_PAGE_RANGES_SQL = f"""
SELECT folder, file_name, {_range_sql('file_name')} AS iiif_range
FROM (SELECT DISTINCT folder, file_name FROM asset_files WHERE starts_with(file_name, 'sld_'))
"""

REBASE_PATHS_SQL = """
SELECT path, CASE WHEN contains(path, '/Masters') THEN regexp_extract(path, '^.*/(Masters.*)$', 1) END AS relative_path,
  CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent
FROM (SELECT DISTINCT path FROM asset_files)
"""

EXCLUDE_COLOR_TARGETS_SQL = """
SELECT file_id, path, folder, file_name, size_bytes, modified_at FROM asset_files
WHERE ends_with(file_name, '.tif') AND NOT contains(lower(file_name), 'lcc')
"""

DUPLICATE_FILE_LISTINGS_SQL = """
SELECT folder, file_name, count(*) AS row_count, count(DISTINCT path) AS path_count
FROM asset_files GROUP BY ALL HAVING count(*) > 1
"""

FOLDERS_CHANGED_AFTER_DELIVERY_SQL = f"""
WITH last AS (SELECT {trimmed('folder_name')} AS folder, max(delivered_at) AS last_delivered FROM deliveries GROUP BY 1)
SELECT l.folder, l.last_delivered, count(DISTINCT a.file_id) AS changed_files, max(a.modified_at) AS last_change
FROM last l JOIN asset_files a ON a.folder = l.folder AND a.modified_at > l.last_delivered
GROUP BY ALL
"""

NUMBER_PAGES_SQL = """
SELECT folder, file_name, row_number() OVER (PARTITION BY folder ORDER BY NOT starts_with(file_name, 'sld'), file_name)::INTEGER AS item_sequence
FROM (SELECT DISTINCT folder, file_name FROM asset_files
      WHERE ends_with(file_name, '.tif') AND NOT contains(lower(file_name), 'lcc'))
"""

SKIP_SAMPLE_SHOTS_SQL = """
SELECT folder, file_name, rank FROM (
  SELECT folder, file_name, row_number() OVER (PARTITION BY folder ORDER BY file_name)::INTEGER AS rank
  FROM (SELECT DISTINCT folder, file_name FROM asset_files)) WHERE rank > 4
"""


def page_manifest_ctes(prefix: str = "") -> str:
    return f"""{TAGS_CTE}, {FOLDERS_CTE},
files AS (SELECT DISTINCT f.folder, f.route, a.file_id, a.file_name FROM folders f JOIN asset_files a
  ON contains(a.path, '/Masters/' || f.route || '/' || f.folder || '/')
  WHERE f.route IS NOT NULL AND ends_with(a.file_name, '.tif') AND NOT contains(lower(a.file_name), 'lcc')),
tagged AS (SELECT f.*, t.title, t.source FROM files f LEFT JOIN tags t USING (file_id)),
failed AS (SELECT folder FROM tagged WHERE title IS NULL OR source IS NULL
           UNION SELECT folder FROM folders WHERE route IS NOT NULL AND folder NOT IN (SELECT folder FROM files)),
good AS (SELECT * FROM tagged WHERE folder NOT IN (SELECT folder FROM failed)),
common AS (SELECT folder, arg_min(source, (-n, source)) AS folder_source
           FROM (SELECT folder, source, count(*) AS n FROM good GROUP BY ALL) GROUP BY folder),
pages AS (
  SELECT g.folder, g.file_name, '{prefix}' || g.route || '/' || g.folder || '/' || g.file_name AS file_path,
    row_number() OVER (PARTITION BY g.folder ORDER BY NOT starts_with(g.file_name, 'sld'), g.file_name)::INTEGER AS item_sequence,
    CASE WHEN starts_with(g.file_name, 'sld') AND split_part(g.file_name, '_', 4) = 'f'
         THEN 'f. ' || {_base_title_sql('g.title', 'g.source')} ELSE {_base_title_sql('g.title', 'g.source')} END AS title,
    CASE WHEN starts_with(g.file_name, 'sld') THEN {_range_sql('g.file_name')} ELSE '' END AS iiif_range,
    CASE WHEN {_base_title_sql('g.title', 'g.source')} IN ({_NON_PAGED}) OR NOT starts_with(g.file_name, 'sld')
         THEN 'non-paged' ELSE '' END AS viewing_hint,
    c.folder_source AS source
  FROM good g JOIN common c USING (folder))"""


BUILD_PAGE_MANIFEST_SQL = f"WITH {page_manifest_ctes()} SELECT * FROM pages"

PAGE_MANIFEST_ERRORS_SQL = f"WITH {page_manifest_ctes()} SELECT DISTINCT folder AS entry FROM failed"

DELIVERY_SUMMARY_SQL = f"""
WITH {page_manifest_ctes()},
batches AS (SELECT DISTINCT {trimmed('delivery')} AS delivery, {trimmed('folder_name')} AS folder FROM deliveries),
per_folder AS (SELECT folder, count(*) AS n FROM pages GROUP BY folder)
SELECT b.delivery, count(*) AS folders,
  count(*) FILTER (WHERE r.route IS NOT NULL) AS routed,
  count(*) FILTER (WHERE r.route IS NOT NULL AND b.folder IN (SELECT folder FROM failed)) AS failed,
  coalesce(sum(p.n) FILTER (WHERE r.route IS NOT NULL), 0)::BIGINT AS pages
FROM batches b JOIN folders r USING (folder) LEFT JOIN per_folder p USING (folder)
GROUP BY b.delivery
"""

DUPLICATE_PAGE_TITLES_SQL = f"""
WITH {page_manifest_ctes()}
SELECT folder, title, row_count,
  row_number() OVER (PARTITION BY folder ORDER BY row_count DESC, title ASC NULLS FIRST)::INTEGER AS rank
FROM (SELECT folder, title, count(*) AS row_count FROM pages GROUP BY ALL HAVING count(*) > 1)
"""

REBUILD_CHANGED_MANIFESTS_SQL = f"""
WITH {page_manifest_ctes()}
SELECT * FROM pages WHERE folder IN (SELECT folder FROM ({FOLDERS_CHANGED_AFTER_DELIVERY_SQL}))
"""
