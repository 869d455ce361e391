"""Streaming page manifests: build each folder's page sheet as its delivery arrives.

Deliveries are read as a stream of Parquet files; the inventory and the tag
dump are static tables. A folder is processed when it is delivered, until it has passed
once: each micro-batch notes the folders that passed, and later ones leave
these out. One that failed is tried again with its next delivery, and its
error goes when it passes. The query's checkpoint keeps a restart from
repeating or losing deliveries. Each micro-batch builds the manifest of its new folders
with the batch job's code (:func:`scriptorium.plans.pages.page_manifest`)
and writes the pages partitioned by folder (one write per folder) and the
failed folders to an error table. Writes overwrite only their own
partitions, so a retried micro-batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.lists import strip
from scriptorium.plans.pages import PAGE_COLUMNS, page_manifest
from scriptorium.session import new_output_dir, path_exists
from scriptorium.sources.catalogue import read_table


ENTRIES = "entry string, batch long"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table stored as a folder of files or as one file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def manifest_writer(assets: DataFrame, image_tags: DataFrame, out_dir: str, prefix: str = ""):
    """The ``foreachBatch`` function: page rows and error rows of one batch of new folders."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folders = batch.select(strip("folder_name").alias("folder_name")).distinct()
        # What this very batch passed before a restart is done again, so that no folder stays half written.
        done = passed_folders(spark, out_dir).where(F.col("batch") < batch_id)
        todo = folders.join(done, folders["folder_name"] == done["entry"], "left_anti")
        pages, errors = page_manifest(todo, assets, image_tags, prefix)
        (
            pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("folder").parquet(f"{out_dir}/pages")
        )
        (
            errors.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/errors")
        )
        failed = spark.read.schema(ENTRIES).parquet(f"{out_dir}/errors").where(F.col("batch") == batch_id)
        fine = todo.select(F.col("folder_name").alias("entry")).join(failed, "entry", "left_anti")
        (
            fine.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/passed")
        )

    return write


def run_delivery_manifests(
    spark: SparkSession,
    deliveries_path: str,
    assets: DataFrame,
    image_tags: DataFrame,
    out_dir: str,
    prefix: str = "",
    max_files: int | None = None,
) -> None:
    """Process every delivery available now, then stop; state and progress live under ``out_dir``."""
    deliveries = stream_table(spark, deliveries_path, max_files)
    query = (
        deliveries.select("folder_name").writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(manifest_writer(assets, image_tags, out_dir, prefix))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def manifest_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The page rows written so far, in the columns of the batch manifest."""
    schema = ", ".join(
        f"{c} {'int' if c == 'item_sequence' else 'string'}" for c in PAGE_COLUMNS
    )
    # The schema is given so that folder names are read back as text, never inferred as numbers.
    if not path_exists(spark, f"{out_dir}/pages"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/pages").select(*PAGE_COLUMNS)


def _entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENTRIES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ENTRIES)


def passed_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The folders (column ``entry``) that needed no further try, with the micro-batch that settled each."""
    return _entries(spark, f"{out_dir}/passed")


def manifest_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """The folders (column ``entry``) that have failed and not passed since."""
    failed = _entries(spark, f"{out_dir}/errors").select("entry").distinct()
    return failed.join(passed_folders(spark, out_dir), "entry", "left_anti")


def stream_delivery_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the deliveries table through the page manifest and return every page row written."""
    folder = out_dir or new_output_dir(spark, "delivery-manifests")
    run_delivery_manifests(
        spark,
        f"{data_dir.rstrip('/')}/deliveries.parquet",
        read_table(spark, data_dir, "asset_files"),
        read_table(spark, data_dir, "image_tags"),
        folder,
    )
    return manifest_pages(spark, folder)
