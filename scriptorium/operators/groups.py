"""Groups of nodes that hang together through links, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import new_output_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; nodes share a root exactly when links connect them, however many.

    ``links`` has two columns of one ordered type; direction and repeats don't
    matter. Each round gives every node the least label around it, then the
    label of that label, so labels travel twice as far each time. Rounds are
    written to the session's shared folder, which keeps plans short.
    """
    spark, folder = links.sparkSession, new_output_dir(links.sparkSession, "groups")
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null and a != b")
    pairs.union(pairs.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    pairs = spark.read.parquet(f"{folder}/links")
    pairs.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct().write.parquet(f"{folder}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{step}")
        around = pairs.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearest = labels.join(around, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("least"))
        onward = labels.select(F.col("node").alias("least"), F.col("root").alias("further"))
        moved = nearest.join(onward, "least").select("node", F.least("least", "further").alias("root"), (F.col("root") != F.least("least", "further")).alias("changed"))
        step += 1
        moved.write.parquet(f"{folder}/{step}")
        if spark.read.parquet(f"{folder}/{step}").where("changed").isEmpty():
            return labels.select("node", "root")
