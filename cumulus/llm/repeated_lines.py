"""Dropping lines that many documents repeat, with Spark expressions only.

Documents are counted in batches, newest first.  What has been counted lies in
levelled runs: tables of line hashes, bucketed and sorted, so that they are merged
without a shuffle.  A new batch leaves out the lines that a run already holds as
repeated (a merge anti-join) and adds the others as a run of its own; when a level
has enough runs, they are merged into one run of the next level.
"""

from __future__ import annotations

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.storage import run_folder

#: Characters that do not count at the ends of a line.
EDGE_SPACE = " \t\n\x0b\x0c\r"
#: Batches that the documents are counted in.
BATCHES = 4
#: Runs of one level that are merged into one of the next.
FAN_OUT = 2
#: A line is common if one batch holds over this part of all lines' documents, so there are fewer common lines.
COMMON_LINES = 10_000


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line without its outer white space, A to Z in lower case; null for short lines."""
    bare = F.btrim(line, F.lit(EDGE_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)
    lower = F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))
    return F.when(F.char_length(bare) >= min_chars, F.md5(lower))


class LineRuns:
    """Levelled runs of ``line, documents, newest, most`` in catalogue tables."""

    def __init__(self, spark: SparkSession, folder: str, needed: int, common: float):
        self.spark = spark
        self.folder = folder
        self.needed = needed
        self.common = common
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.tables.append(name)
        writer = rows.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    @staticmethod
    def merge(runs: list[DataFrame]) -> DataFrame:
        """One row a line from all of its partial counts."""
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
            F.sum("documents").alias("documents"), F.max("newest").alias("newest"), F.max("most").alias("most")
        )

    def add(self, counts: DataFrame) -> None:
        """Add a batch that is older than all before it: ``line, documents, newest``.

        A line known to be repeated needs no more counts, as its newest document
        is known too.  Only common lines are counted on, so that :meth:`repeated`
        can tell them apart.
        """
        fresh = counts.withColumn("most", F.col("documents"))
        for run in self.runs():
            known = run.where(F.col("documents") >= self.needed).select(F.col("line").alias("known"))
            fresh = fresh.join(known.hint("merge"), (F.col("line") == F.col("known")) & (F.col("documents") <= self.common), "left_anti")
        added = self._write(fresh)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(added)
            if len(self.levels[level]) < FAN_OUT:
                break
            added = self._write(self.merge([self.spark.table(name) for name in self.levels[level]]))
            self.levels[level] = []

    def repeated(self) -> DataFrame:
        """The repeated lines: ``line, newest, common``."""
        merged = self.merge(self.runs()).where(F.col("documents") >= self.needed)
        return merged.select("line", "newest", (F.col("most") > self.common).alias("common"))

    def drop(self) -> None:
        """Take the runs out of the catalogue."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def repeated_lines(hashes: DataFrame, bounds: list, needed: int, folder: str) -> DataFrame:
    """Count the hashed lines batch by batch and write the repeated ones to ``folder``."""
    spark = hashes.sparkSession
    documents = F.coalesce(F.sum(F.array_size("lines")), F.lit(0))
    runs = LineRuns(spark, f"{folder}/runs", needed, hashes.select(documents).first()[0] / COMMON_LINES)
    try:
        for batch in range(len(bounds) + 1):
            lines = hashes.where(F.col("batch") == batch).select("id", F.explode(F.array_distinct("lines")).alias("line"))
            runs.add(
                lines.where(F.col("line").isNotNull())
                .groupBy("line")
                .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("newest"))
            )
        runs.repeated().write.parquet(f"{folder}/repeated")
    finally:
        runs.drop()
    return spark.read.parquet(f"{folder}/repeated")


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep a line that ``min_documents`` or more documents hold only in the newest one.

    The newest document has the greatest id, a number.  Lines are compared without
    outer white space and the case of A to Z; shorter ones than ``min_chars`` all
    stay.  Returns ``id, n_lines, n_dropped, text``, the text being what is left.

    A null or empty text is one empty line.  Each row counts as a document of its
    own, and rows that repeat the greatest id all keep the line.  Rows without an
    id are older than all others.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated_lines")
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))

    # Documents of greater ids come in earlier batches.
    shares = [i / BATCHES for i in range(BATCHES - 1, 0, -1)]
    bounds = documents.select(F.percentile_approx(id_column, shares, 1000)).first()[0] or []
    batch = F.coalesce(sum((F.col("id") <= bound).cast("int") for bound in bounds), F.lit(len(bounds))) if bounds else F.lit(0)
    hashed = docs.select("id", "text_hash", F.transform("lines", lambda line: line_hash(line, min_chars)).alias("lines"), batch.alias("batch"))
    hashed.write.partitionBy("batch").parquet(f"{folder}/hashes")
    hashes = spark.read.schema(hashed.schema).parquet(f"{folder}/hashes")
    repeated = repeated_lines(hashes, bounds, min_documents, folder)

    # Common lines are few and stay out of the shuffle, where each would be one task's work.
    lines = hashes.select("id", "text_hash", F.posexplode("lines").alias("place", "line")).where(F.col("line").isNotNull())
    common = F.broadcast(repeated.where("common").drop("common"))
    others = lines.join(common, "line", "left_anti").join(repeated.where("NOT common").drop("common"), "line")
    dropped = lines.join(common, "line").unionByName(others).where(~F.col("id").eqNullSafe(F.col("newest")))
    places = dropped.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(F.collect_set("place").alias("places"))

    found = docs.join(places, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")), "left")
    every = F.sequence(F.lit(0), F.array_size("lines") - 1)
    kept = F.transform(F.array_except(every, "places"), lambda place: F.get("lines", place))
    return found.select(
        "id",
        F.array_size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("places").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
    )
