"""Readers for catalogue exports: headed CSV sheets, trees of CSVs, record dumps and JSON records.

Catalogue data arrives as spreadsheet exports (headed CSV, every cell text),
as dumps of a hosted table (``{id, fields}`` JSON records whose link fields
are arrays of record ids), and as folders of JSON documents. These readers
turn each into a DataFrame without type inference, so values such as
``007`` or ``NA`` stay as written.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scriptorium.session import new_output_dir, written
from scriptorium.sources.images import arrow_uri

_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

BOM = "\ufeff"


def _clean_header(name: str) -> str:
    return name.replace(BOM, "").strip()


def scan_keyed_csv(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """A headed CSV sheet as text columns: headers trimmed (byte-order mark removed), empty cells null.

    With ``key`` the key column comes first and rows without a key are kept
    (use :func:`scriptorium.operators.tables.drop_blank_keys` to drop them).
    """
    raw = spark.read.options(**_CSV_READ).csv(path)
    cols = [F.col(f"`{c}`").alias(_clean_header(c)) for c in raw.columns]
    df = raw.select(*cols)
    df = df.select(*[F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    if key is not None:
        df = df.select(f"`{key}`", *[f"`{c}`" for c in df.columns if c != key])
    return df


def _column_names(cells: list[str]) -> list[str]:
    """The names of a sheet's columns: blank ones are named by position, and so are later ones of the same name."""
    names, seen = [], set()
    for i, cell in enumerate(map(_clean_header, cells)):
        name = cell or f"_c{i}"
        names.append(f"{name}{i}" if name.lower() in seen else name)
        seen.add(names[-1].lower())
    return names


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The column names of each file; of its content, only the start is read."""
    for batch in batches:
        names = []
        for path in batch["path"]:
            filesystem, place = fs.FileSystem.from_uri(arrow_uri(path))
            with filesystem.open_input_stream(place) as stream:
                lines = csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline=""))
                names.append(_column_names(next(filter(None, lines), [])))
        yield pd.DataFrame({"source_file": batch["source_file"], "source_columns": names})


def scan_csv_tree(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every CSV under a folder tree, each row tagged with its ``source_file`` and ``source_columns``, that file's header.

    Files may have different headers. Tasks read the header of every file and
    write it to the session's shared folder. One scan then reads the cells of
    all files by position, and each cell gets the name that its own file's
    header has there, so a value never lands under another file's column. The
    driver holds the distinct column names, whatever the number of files.

    Names that differ only in case are one column. Columns that a file lacks
    are null, and cells beyond its header are left out, as are columns called
    ``source_file`` or ``source_columns``. Hidden files and names starting with
    ``_`` are skipped, as Spark's file sources do.
    """
    tree = {"recursiveFileLookup": "true", "pathGlobFilter": glob}
    files = spark.read.format("binaryFile").options(**tree).load(root).select("path", _file_path().alias("source_file"))
    headers = written(
        files.mapInPandas(_headers, "source_file string, source_columns array<string>"), new_output_dir(spark, "sheet-headers")
    )
    columns = (
        headers.select(F.posexplode("source_columns").alias("place", "name"))
        .groupBy(F.lower("name").alias("key")).agg(F.min(F.struct("place", "name")).alias("first"), F.max("place").alias("last"))
        .orderBy("first").collect()
    )
    named = [c for c in columns if c.key not in ("source_file", "source_columns")]
    if not named:
        return spark.createDataFrame([], headers.schema)
    width = max(c.last for c in columns) + 1
    # With a schema of its own, Spark skips each file's header and reads the cells by position.
    rows = spark.read.schema(", ".join(f"_c{i} string" for i in range(width))).options(**_CSV_READ, **tree).csv(root)
    cells = rows.select(_file_path().alias("source_file"), F.array(*rows.columns).alias("cells"))
    own = F.transform("source_columns", F.lower)
    places = F.transform(F.array(*[F.lit(c.key) for c in named]), lambda key: (F.array_position(own, key) - 1).cast("int"))
    found = cells.join(headers.withColumn("places", places), "source_file")

    def cell(i: int) -> Column:
        # A place below zero, for a column that the file lacks, gives null.
        return F.get("cells", F.get("places", i))

    return found.select(*[cell(i).alias(c.first.name) for i, c in enumerate(named)], "source_file", "source_columns")


def _file_path() -> Column:
    """The path of the file behind a row as it is written, not as a URI encodes it."""
    return F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))


def scan_record_dump(spark: SparkSession, path: str, fields: StructType, multiline: bool = False) -> DataFrame:
    """A hosted-table dump of ``{id, fields}`` JSON records as a keyed table; absent fields are null."""
    schema = StructType([StructField("id", StringType()), StructField("fields", fields)])
    raw = spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)
    return raw.select("id", "fields.*")


def scan_json_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``.json`` file under ``root``: ``file_name``, ``record_kind`` (its folder) and raw ``body``.

    The body stays text so that validation sees exactly what was written.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
        .select(_file_path().alias("path"), F.col("value").alias("body"))
    )
    parts = F.split(F.col("path"), "/")
    return raw.select(
        F.element_at(parts, -1).alias("file_name"), F.element_at(parts, -2).alias("record_kind"), "body"
    )
