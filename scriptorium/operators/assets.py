"""Image-store operators: tag dumps, folder routing, master files and page order.

The image store holds one folder per manuscript and one TIFF per page; a
tag dump gives ``Key : value`` lines per file. These operators keep every
step a DataFrame plan:

* tag lines are pivoted with one hash aggregation keyed by ``file_id``
  (partial aggregation runs map-side, and a file has a handful of lines,
  so no key is hot even when one folder holds a large share of the store);
* per-folder facts (most common source, first or last file, flags) are
  aggregations too, never windows over a whole folder;
* the one true per-folder ordering, page numbering, goes through
  :func:`number_within_groups`, which splits a large folder over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.lists import col_of, strip
from scriptorium.functions.text import route_of
from scriptorium.session import new_output_dir, shared_root, written

# Tag keys read from the dump, and the column each becomes.
PAGE_TAGS = (("Title", "title"), ("Source", "source"), ("Image Description", "description"))


def tag_lines(image_tags: DataFrame) -> DataFrame:
    """Split tag lines at the first ``:`` into trimmed key and value; lines without ``:`` are dropped."""
    pos = F.instr("line", ":")
    return image_tags.where(pos > 0).select(
        "file_id",
        "folder",
        "file_name",
        "line_no",
        strip(F.substring(F.col("line"), F.lit(1), pos - 1)).alias("key"),
        strip(F.substring(F.col("line"), pos + 1, F.lit(1 << 30))).alias("value"),
    )


def pivot_tags(image_tags: DataFrame, tags: Sequence[tuple[str, str]] = PAGE_TAGS) -> DataFrame:
    """One row per file_id with the wanted tags as columns; the latest line of a repeated key wins.

    Every file_id of the dump gets a row, also when it has none of the wanted
    keys. It is one aggregation over one scan, keyed by ``file_id``:
    ``max(struct(line_no, value))`` picks the value of the largest line
    number of each key, and partial aggregation collapses a file's lines
    before the shuffle. A file has a handful of lines, so no key is hot.
    """
    pos = F.instr("line", ":")
    key = F.when(pos > 0, strip(F.substring(F.col("line"), F.lit(1), pos - 1)))
    value = strip(F.substring(F.col("line"), pos + 1, F.lit(1 << 30)))
    lines = image_tags.select("file_id", "folder", "file_name", "line_no", key.alias("key"), value.alias("value"))
    return lines.groupBy("file_id").agg(
        F.min("folder").alias("folder"),
        F.min("file_name").alias("file_name"),
        *[
            F.max(F.when(F.col("key") == k, F.struct("line_no", "value"))).getField("value").alias(name)
            for k, name in tags
        ],
    )


def routed_folders(deliveries: DataFrame) -> DataFrame:
    """Distinct trimmed delivered folder names with their storage route (null when unroutable)."""
    folders = deliveries.select(strip("folder_name").alias("folder")).distinct()
    return folders.select("folder", route_of(F.col("folder")).alias("route"))


def master_key(path: Column | str) -> Column:
    """Every ``route/folder`` pair that follows a ``/Masters/`` segment of a path.

    A file is a master of a routed folder exactly when its path contains
    ``/Masters/<route>/<folder>/``; turning that test into keys makes the
    match an equi-join instead of a nested loop over folders and files.
    """
    return F.regexp_extract_all(col_of(path), F.lit(r"/Masters/(?=([^/]+/[^/]+)/)"), 1)


def master_files(folders: DataFrame, assets: DataFrame, same_folder: bool = False) -> DataFrame:
    """Distinct asset rows under ``/Masters/<route>/<folder>/`` of each routed folder.

    ``folders`` has columns ``folder`` and ``route``; rows without a route
    are ignored. With ``same_folder`` the inventory's folder column must equal
    the folder too. The folder list is small: the planner broadcasts it when
    its estimated size is under the broadcast threshold (adaptive execution
    re-checks the measured size), and joins by shuffle otherwise.
    """
    routed = folders.where(F.col("route").isNotNull()).select(
        "folder", "route", F.concat_ws("/", "route", "folder").alias("__key")
    )
    keyed = assets.select("*", F.explode(master_key("path")).alias("__key"))
    joined = keyed.join(routed.alias("r"), "__key").drop("__key")
    joined = joined.select(
        F.col("r.folder").alias("__folder"), F.col("r.route").alias("route"),
        *[keyed[c] for c in assets.columns],
    )
    if same_folder:
        joined = joined.where(F.col("folder") == F.col("__folder"))
    return joined.drop("folder").withColumnRenamed("__folder", "folder").distinct()


def kept_page_files(df: DataFrame, name: str = "file_name", token: str = "lcc") -> DataFrame:
    """TIFF page files only: names ending ``.tif`` without the colour-target token in any case."""
    n = F.col(name)
    return df.where(n.endswith(".tif") & ~F.lower(n).contains(token.lower()))


def number_within_groups(
    df: DataFrame, group: str, order: Sequence[Column | str], name: str = "seq"
) -> DataFrame:
    """Gap-free 1-based numbering of the rows of each group in ``order``.

    ``order`` must be a total order within a group. A plain
    ``row_number().over(partitionBy(group))`` puts a whole group in one
    task, which fails when one folder holds a large share of all files.
    Here the rows are range-partitioned and sorted on ``(group, order)``, so
    a large group spreads over many tasks; each row takes its index within
    its partition, and a small table of per-(group, partition) counts
    (at most groups + partitions rows) gives each partition its offset.
    The ordered rows are checkpointed to the shared folder first, so both
    uses see the same partition layout even when tasks are retried.
    """
    order_cols = [col_of(o) for o in order]
    shared_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(F.col(group), *order_cols)
        .sortWithinPartitions(F.col(group), *order_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    spans = ordered.groupBy(group, "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col(group).alias("__g"), F.col("__part").alias("__p"), "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    # Once they are written, the planner knows their size, and need not shuffle all rows to join a few offsets.
    spans = written(spans, new_output_dir(df.sparkSession, "offsets"))
    # The group may be null, so it is matched null-safely.
    cond = ordered[group].eqNullSafe(spans["__g"]) & (ordered["__part"] == spans["__p"])
    numbered = ordered.join(spans, cond)
    seq = (F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1).cast("int")
    return numbered.withColumn(name, seq).drop("__mid", "__part", "__first", "__offset", "__g", "__p")


def commonest_value(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Per group, the most frequent non-null value; ties go to the smallest value.

    Counting by ``(group, value)`` is combined map-side, so a hot group costs
    no more than a cold one; the second aggregation sees one row per value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(group).agg(
        F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).getField("v").alias(name)
    )


def without_source(title: Column, source: Column) -> Column:
    """Title with every occurrence of the source removed, then trimmed."""
    return strip(F.when(source.isNull(), title).otherwise(F.replace(title, source, F.lit(""))))
