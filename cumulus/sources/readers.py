"""Readers for the case feed, the file manifest, the population lookup and
the JSON chart records.  Every reader declares its schema; columns are
resolved by name, so extra input columns are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.functions.dates import parse_report_date
from cumulus.functions.numeric import to_long
from cumulus.sources.csv_folder import typed_rows
from cumulus.sources.csv_types import read_texts
from cumulus.sources.schemas import (
    CASE_COLUMNS,
    CASE_CSV_HEADERS,
    CASE_FEED_SCHEMA,
    FEED_BATCHES_SCHEMA,
    POPULATION_SCHEMA,
)


def read_case_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The whole case feed with its declared eleven-column schema.

    ``fmt='parquet'`` reads a table; ``fmt='csv'`` reads daily CSV files with
    the original headers (``Province/State``, ``Country/Region``, ...).
    """
    if fmt == "csv":
        return read_csv(spark, path, CASE_FEED_SCHEMA, renames=CASE_CSV_HEADERS)
    return spark.read.schema(CASE_FEED_SCHEMA).parquet(path)


def parsed_cases(feed: DataFrame) -> DataFrame:
    """The six used columns of a feed with the report date parsed."""
    return feed.select(
        "province",
        "country",
        parse_report_date("date").alias("date"),
        "confirmed",
        "deaths",
        "recovered",
    )


def read_cases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed's six used columns, report date parsed (null when invalid)."""
    return parsed_cases(read_case_feed(spark, path, fmt))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV with a header, resolving the declared columns by header name.

    All fields are read as text, optionally renamed from their headers, then
    cast to the declared types (counts go through double so ``12.0`` reads as
    12; text that is not a number reads as null).  Without a schema the
    columns stay text.  Extra columns are dropped; missing ones are null.
    Files read together must have one header: a file whose header differs
    fails the job, as its values would land in other columns.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    renames = renames or {}
    by_name = {renames.get(c, c): c for c in raw.columns}
    if schema is None:
        return raw.toDF(*[renames.get(c, c) for c in raw.columns])
    cols: list[Column] = []
    for field in schema.fields:
        source = by_name.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{source}`")
        type_name = field.dataType.simpleString()
        if type_name in ("bigint", "int"):
            c = to_long(c).cast(type_name)
        elif type_name != "string":
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_feed_batches(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of delivered files with its declared schema."""
    return spark.read.schema(FEED_BATCHES_SCHEMA).parquet(path)


def read_population_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The population lookup with all eleven columns declared."""
    if fmt == "csv":
        # The columns are known by their places, as their headings vary.
        texts = read_texts(spark, path)
        names = [f.name for f in POPULATION_SCHEMA.fields]
        return typed_rows(texts.toDF(*names, *texts.columns[len(names) :]), POPULATION_SCHEMA)
    return spark.read.schema(POPULATION_SCHEMA).parquet(path)


def unique_key(df: DataFrame, key: str, message: str | None = None) -> DataFrame:
    """``df`` unchanged, but evaluating it fails if ``key`` repeats.

    The check is a filter that keeps every row or raises an error, so it runs
    in the job that uses the table, whichever columns that job reads.
    """
    msg = message or f"repeated value in key column {key}"
    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    single = F.when(F.col("_n") > 1, F.raise_error(F.lit(msg)).cast("boolean")).otherwise(F.lit(True))
    return counted.filter(single).drop("_n")


def read_population(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The lookup's first two columns as ``country`` and ``population``.

    Fails when a country occurs more than once.
    """
    table = read_population_table(spark, path, fmt)
    first_two = table.select(*[F.col(f"`{c}`") for c in table.columns[:2]]).toDF("country", "population")
    return unique_key(first_two, "country", "population lookup repeats a country")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines records read with a declared schema; absent fields are null."""
    return spark.read.schema(schema).json(path)


__all__ = [
    "CASE_COLUMNS",
    "parsed_cases",
    "read_case_feed",
    "read_cases",
    "read_csv",
    "read_feed_batches",
    "read_json_records",
    "read_population",
    "read_population_table",
    "unique_key",
]
