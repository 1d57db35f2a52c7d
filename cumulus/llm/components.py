"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the ``a, b`` rows of ``links``.

    A component is named by its smallest id.  Each round gives a node the
    smallest name among its neighbours and then the name of the node it was
    named after, so the number of rounds grows with the logarithm of the
    longest chain.  Rounds are written to the shared folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).write.parquet(f"{folder}/0")
    names = spark.read.parquet(f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = (
            both.join(names.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        hooked = names.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        further = names.select(F.col("id").alias("component"), F.col("component").alias("further"))
        hooked.join(further, "component").select("id", "old", F.least("component", "further").alias("component")).write.parquet(f"{folder}/{step}")
        done = spark.read.parquet(f"{folder}/{step}")
        names = done.select("id", "component")
        if done.where("old <> component").isEmpty():
            return names
