"""Chart hand-off: daily totals over the whole feed (ships included),
exported as JSON Lines and read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.cleaning import active_count
from cumulus.operators.reshape import to_long_form
from cumulus.sources.readers import read_json_records
from cumulus.sources.schemas import DAILY_TOTALS_RECORD_SCHEMA, STATUS_RECORD_SCHEMA
from cumulus.sources.writers import write_json_records


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def feed_status_long(raw: DataFrame) -> DataFrame:
    """Recovered, deaths and active per date over every feed row, long form.

    Ships, repeats and null countries stay; rows with an invalid date form
    one group with a null date.  Active is derived before nulls count as 0.
    """
    daily = raw.groupBy("date").agg(
        F.sum(_zero("recovered")).alias("recovered"),
        F.sum(_zero("deaths")).alias("deaths"),
        F.sum(active_count()).alias("active"),
    )
    labels = {"recovered": "Recovered", "deaths": "Deaths", "active": "Active"}
    return to_long_form(daily, ["date"], labels, "status", "count")


def feed_daily_totals(raw: DataFrame) -> DataFrame:
    """Confirmed and deaths per date over every feed row (nulls count as 0)."""
    return raw.groupBy("date").agg(
        F.sum(_zero("confirmed")).alias("confirmed"), F.sum(_zero("deaths")).alias("deaths")
    )


def status_records(status_long: DataFrame) -> DataFrame:
    return status_long.select(F.col("date").alias("Date"), F.col("status").alias("Case"), F.col("count").alias("Count"))


def daily_total_records(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("date").alias("Date"), F.col("confirmed").alias("Confirmed"), F.col("deaths").alias("Deaths")
    )


def export_status(status_long: DataFrame, path: str) -> None:
    """Write the status table as JSON Lines with fields Date, Case, Count."""
    write_json_records(status_records(status_long), path)


def export_daily_totals(totals: DataFrame, path: str) -> None:
    """Write daily totals as JSON Lines with fields Date, Confirmed, Deaths."""
    write_json_records(daily_total_records(totals), path)


def read_status_records(spark: SparkSession, path: str) -> DataFrame:
    """Status records read back with the declared schema, as the chart side does."""
    records = read_json_records(spark, path, STATUS_RECORD_SCHEMA)
    return records.select(F.col("Date").alias("date"), F.col("Case").alias("status"), F.col("Count").alias("count"))


def read_daily_total_records(spark: SparkSession, path: str) -> DataFrame:
    records = read_json_records(spark, path, DAILY_TOTALS_RECORD_SCHEMA)
    return records.select(
        F.col("Date").alias("date"), F.col("Confirmed").alias("confirmed"), F.col("Deaths").alias("deaths")
    )
