"""Read CSV files without declared types: each column's type follows from all of its values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.text import INTEGER_TEXT
from cumulus.sources.csv_folder import CSV_OPTIONS

#: A signed decimal number, with or without an exponent.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder of one layout as texts under its own headings; empty text is null."""
    texts = spark.read.options(**CSV_OPTIONS | {"header": True, "inferSchema": False, "enforceSchema": False}).csv(path)
    return texts.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in texts.columns])


def column_types(texts: DataFrame) -> DataFrame:
    """The type of each column and the number of its values, found in one pass.

    ``bigint`` if every value is a whole number of 64 bits, else ``double`` if every
    one is a decimal number, else ``string``.  A column without values is a ``string``.
    """
    counts = []
    for place, name in enumerate(texts.columns):
        column = F.col(f"`{name}`")
        whole = column.rlike(INTEGER_TEXT) & column.try_cast("bigint").isNotNull()
        tests = (column.isNotNull(), whole, column.rlike(NUMBER_TEXT))
        counts.append(F.struct(*[F.count_if(test).alias(key) for test, key in zip(tests, ("filled", "whole", "numbers"), strict=True)]).alias(f"c{place}"))
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("heading"), F.col(f"c{i}").alias("n")) for i, name in enumerate(texts.columns)]
    found = texts.agg(*counts).select(F.inline(F.array(*rows)))
    kind = (
        F.when(F.col("n.filled") == 0, "string")
        .when(F.col("n.whole") == F.col("n.filled"), "bigint")
        .when(F.col("n.numbers") == F.col("n.filled"), "double")
        .otherwise("string")
    )
    return found.select("position", "heading", kind.alias("type"), F.col("n.filled").alias("filled"))


def read_with_types(texts: DataFrame, types: DataFrame) -> DataFrame:
    """``texts`` with the types that :func:`column_types` found, one row a column."""
    kinds = {row["position"]: row["type"] for row in types.collect()}
    return texts.select(*[F.col(f"`{name}`").cast(kinds[i + 1]).alias(name) for i, name in enumerate(texts.columns)])


def describe_files(files: dict[str, DataFrame]) -> DataFrame:
    """The column types of several files, by the names given to them."""
    return reduce(DataFrame.unionByName, [column_types(texts).select(F.lit(name).alias("file"), "*") for name, texts in files.items()])
