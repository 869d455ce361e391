"""Streaming upsert: keep one current row per ARK as text-unit exports arrive.

Each export is a Parquet file of text-unit rows. Rows whose trimmed ARK is
blank cannot be keyed; they are set aside in their own table, deduplicated
in the query state and written by an append-only file sink, which records
the files it has committed and so writes each row once across restarts.

The other rows feed a streaming aggregation keyed by trimmed ARK: the
winner is the row with the latest ``last_modified`` (ties to the largest
``record_id``) and ``versions`` counts the distinct rows seen, as they were exported. The state
lives in the query's checkpoint, so feeding the same export again, or
restarting after a stop, changes nothing.

Each micro-batch emits only the ARKs whose aggregate changed (update output
mode) and writes them to a change log, one partition per batch id; a retried
batch overwrites its own partition. The current table is the log compacted
to the latest batch of every ARK; it is rewritten once per run, not once
per micro-batch, so the cost of a batch grows with its changes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.lists import strip
from scriptorium.plans.sqltext import trimmed
from scriptorium.session import new_output_dir
from scriptorium.streaming.deliveries import stream_table

TARGET_COLUMNS = ("item_ark", "record_id", "label", "last_modified", "versions")


def current_rows(rows: DataFrame) -> DataFrame:
    """Per trimmed ARK: the winning row and the number of distinct rows seen (works on streams too)."""
    keyed = rows.select(strip("item_ark").alias("item_ark"), "record_id", "label", "last_modified")
    grouped = keyed.where(F.col("item_ark") != "").groupBy("item_ark").agg(
        F.max_by(F.struct("record_id", "label", "last_modified"), F.struct("last_modified", "record_id")).alias("w"),
        F.collect_set(F.xxhash64("record_id", "label", "last_modified")).alias("seen"),
    )
    return grouped.select(
        "item_ark", "w.record_id", "w.label", "w.last_modified", F.size("seen").cast("int").alias("versions")
    )


def set_aside(rows: DataFrame) -> DataFrame:
    """Rows whose ARK is null or blank."""
    return rows.where(F.coalesce(strip("item_ark"), F.lit("")) == "")


def log_changes(target_dir: str):
    """The ``foreachBatch`` function: write one batch's changed ARKs to its own log partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{target_dir}/changes")
        )

    return write


def compact(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rewrite the current table from the change log: the latest logged row of every ARK."""
    changes = spark.read.parquet(f"{target_dir}/changes")
    latest = changes.groupBy("item_ark").agg(
        F.max_by(F.struct(*TARGET_COLUMNS[1:]), F.col("batch")).alias("r")
    ).select("item_ark", *[F.col(f"r.{c}").alias(c) for c in TARGET_COLUMNS[1:]])
    latest.write.mode("overwrite").parquet(f"{target_dir}/current")
    return spark.read.parquet(f"{target_dir}/current").select(*TARGET_COLUMNS)


def run_upserts(spark: SparkSession, exports_path: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Merge every export available now into the target, then stop; returns the current table."""
    exports = stream_table(spark, exports_path, max_files)
    merged = (
        current_rows(exports).writeStream.outputMode("update")
        .option("checkpointLocation", f"{target_dir}/checkpoint/changes")
        .foreachBatch(log_changes(target_dir))
        .trigger(availableNow=True)
        .start()
    )
    aside = (
        set_aside(exports).dropDuplicates().writeStream.format("parquet")
        .option("path", f"{target_dir}/set_aside")
        .option("checkpointLocation", f"{target_dir}/checkpoint/set_aside")
        .trigger(availableNow=True)
        .start()
    )
    merged.awaitTermination()
    aside.awaitTermination()
    return compact(spark, target_dir)


def upsert_text_unit_records(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream the text-unit table into the ARK-keyed target and return the current rows."""
    folder = target_dir or new_output_dir(spark, "text-unit-records")
    return run_upserts(spark, f"{data_dir.rstrip('/')}/text_units.parquet", folder)


# The final table stated over the whole text-unit table (DuckDB).
UPSERT_TEXT_UNIT_RECORDS_SQL = f"""
SELECT item_ark, w.r AS record_id, w.l AS label, w.m AS last_modified, versions FROM (
  SELECT {trimmed('item_ark')} AS item_ark,
    arg_max({{'r': record_id, 'l': label, 'm': last_modified}}, (last_modified, record_id)) AS w,
    count(DISTINCT (record_id, label, last_modified))::INTEGER AS versions
  FROM text_units WHERE coalesce({trimmed('item_ark')}, '') <> '' GROUP BY 1)
"""
