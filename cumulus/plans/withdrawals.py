"""Taking back delivered files that turned out to be wrong.

The latest-version table keeps one version of each report.  When a file is withdrawn,
its reports go back to the version that the table would hold had the file never come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import FEED_KEY, LATEST_COLUMNS, VERSION_ORDER
from cumulus.sources.writers import write_table


def miscounted_files(reconciliation: DataFrame) -> DataFrame:
    """The ``batch_id`` of each file that holds more or fewer rows than its sender stated."""
    return reconciliation.where("status = 'mismatch'").select("batch_id").distinct()


def restored_versions(stored: DataFrame, rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Every stored report from a withdrawn file, as ``old``, and the version to restore, as ``new``.

    ``rows`` are the valid rows of all files.  ``new`` is null if no other file has the
    report.  Both sides are dealt out by date and compared together, in one shuffle.
    """
    old = stored.join(withdrawn, "batch_id", "left_semi").select(*LATEST_COLUMNS, F.lit(True).alias("stored"))
    kept = rows.join(withdrawn, "batch_id", "left_anti").select(*LATEST_COLUMNS, F.lit(False).alias("stored"))

    def version(side: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(*VERSION_ORDER))).alias(side)

    sides = [version("old", F.col("stored")), version("new", ~F.col("stored"))]
    found = old.unionByName(kept).repartition("date").groupBy(*FEED_KEY).agg(*sides).where("old IS NOT NULL")

    def report(side: str) -> Column:
        fields = F.struct(*[F.col(name if name in FEED_KEY else f"{side}.{name}").alias(name) for name in LATEST_COLUMNS])
        return F.when(F.col(side).isNotNull(), fields).alias(side)

    return found.select(report("old"), report("new"))


def withdraw_files(stored: DataFrame, rows: DataFrame, withdrawn: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the table without the withdrawn files, and the list of changes; return both.

    The table goes to a new folder, ``out_dir/latest``, as a date may lose all its rows
    and an interrupted run must leave the old table whole.  Withdrawing the same files
    from the new table again changes nothing.
    """
    spark = stored.sparkSession
    # As a table, the list has a known size, so a short one is sent to every task and no rows are shuffled for it.
    write_table(withdrawn, f"{out_dir}/withdrawn")
    withdrawn = spark.read.schema(withdrawn.schema).parquet(f"{out_dir}/withdrawn")
    write_table(restored_versions(stored, rows, withdrawn), f"{out_dir}/versions")
    versions = spark.read.parquet(f"{out_dir}/versions")
    left = stored.join(withdrawn, "batch_id", "left_anti").select(*LATEST_COLUMNS)
    # The stored files hold one date each, so only the restored reports are dealt out by date.
    latest = left.unionByName(versions.where("new is not null").select("new.*").repartition("date"))
    write_table(latest, f"{out_dir}/latest", ["date"])
    changes = versions.select(
        "old.province",
        "old.country",
        "old.date",
        F.col("old.batch_id").alias("withdrawn_batch_id"),
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action"),
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side, name in (("old", "confirmed"), ("old", "deaths"), ("new", "batch_id"), ("new", "confirmed"), ("new", "deaths"))],
    )
    write_table(changes, f"{out_dir}/changes")
    return spark.read.schema(stored.select(*LATEST_COLUMNS).schema).parquet(f"{out_dir}/latest").select(*LATEST_COLUMNS), spark.read.parquet(f"{out_dir}/changes")
