"""Loading the catalogue from its exports into clean tables, one per sheet.

Sheets arrive as headed CSV files or as record dumps, often in several files
whose columns differ in order. Every cell stays text as it was written; cells
that only say that nothing is there become null. Rows without a key are set
aside, and the columns that a file lacks or has too many are reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.lists import strip
from scriptorium.operators.tables import conform_columns, union_all
from scriptorium.plans.audits import EXPECTED_COLUMNS
from scriptorium.session import new_output_dir
from scriptorium.sources.sheets import scan_csv_tree

KEY = "record_id"
#: What spreadsheet tools write for a missing value.
MISSING = ("", "nan", "<NA>")


def _cell(c: Column) -> Column:
    return F.when(~strip(c).isin(*MISSING), c)


def _dump(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A record dump as a sheet; columns that none of the records has are null."""
    raw = spark.read.schema("id string, fields map<string, string>").json(path)
    cells = [F.col("fields").getItem(c).alias(c) for c in columns if c != KEY]
    return raw.select(F.col("id").alias(KEY), *cells, F.map_keys("fields").alias("present"))


def load_exports(
    spark: SparkSession, folder: str, expected: Mapping[str, Sequence[str]] = EXPECTED_COLUMNS, out_dir: str | None = None
) -> DataFrame:
    """Load every sheet under ``folder`` and return its cells as (table_name, record_id, column_name, value).

    ``folder`` holds one folder per sheet: ``csv/<sheet>`` or ``dump/<sheet>``.
    Under ``out_dir`` (by default a fresh folder under the session's shared
    folder) the job writes ``<sheet>.parquet`` with the keyed rows,
    ``set_aside/<sheet>`` with the others and ``columns``, which lists missing
    and unexpected columns of each CSV file and unexpected fields of each dump.
    """
    target = out_dir or new_output_dir(spark, "catalogue-tables")
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    cells, reports = [], []
    for kind in ("csv", "dump"):
        path = spark._jvm.org.apache.hadoop.fs.Path(root, kind)
        for sheet in sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []:
            columns, place = expected[sheet], f"{folder}/{kind}/{sheet}"
            if kind == "csv":
                rows = scan_csv_tree(spark, place, "*")
                headers = rows.select(F.col("source_file").alias("file"), F.col("source_columns").alias("present")).distinct()
                missing = F.array_except(F.array(*[F.lit(c) for c in columns]), "present")
            else:
                rows = _dump(spark, place, columns)
                headers = rows.select(F.explode("present").alias("c")).distinct().select(F.lit(place).alias("file"), F.array("c").alias("present"))
                missing = F.array().cast("array<string>")
            unexpected = F.array_except("present", F.array(*[F.lit(c) for c in columns]))
            reports.append(headers.select(F.lit(sheet).alias("table_name"), "file", missing.alias("missing"), unexpected.alias("unexpected")))
            table = conform_columns(rows, columns).select(*[_cell(F.col(c)).alias(c) for c in columns])
            table.where(F.col(KEY).isNull()).write.parquet(f"{target}/set_aside/{sheet}")
            table.where(F.col(KEY).isNotNull()).write.parquet(f"{target}/{sheet}.parquet")
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns if c != KEY])
            keyed = spark.read.parquet(f"{target}/{sheet}.parquet")
            cells.append(keyed.select(F.lit(sheet).alias("table_name"), KEY, F.explode(pairs).alias("x")).select("table_name", KEY, "x.*"))
    union_all(reports).where("size(missing) > 0 or size(unexpected) > 0").write.parquet(f"{target}/columns")
    return union_all(cells).where("value is not null")
