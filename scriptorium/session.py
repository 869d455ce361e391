"""The folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, streaming state and written sheets.

    It is ``spark.checkpoint.dir`` when the session names one. Otherwise it
    is a ``scriptorium`` folder under ``spark.sql.warehouse.dir``, the
    location the cluster already shares for tables, and the session's
    checkpoint directory is pointed there.
    """
    root = _checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/scriptorium"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. Errors other than its absence are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back, so that all that follows uses the rows that were written."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
