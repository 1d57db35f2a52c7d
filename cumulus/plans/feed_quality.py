"""Audits of the delivered feed: date parsing, validation, versions,
lateness, repeats, gaps, coverage and the file manifest.

Each audit is a scan plus hash aggregates (with a map-side phase) or windows
over already-aggregated region series, so a hot key or a large group of
copies is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import _safe_date, parse_report_date, utc_date
from cumulus.functions.text import normalize_name, parse_decimal_text, parse_integer_text, parse_percent_text
from cumulus.operators.aggregation import sum_by
from cumulus.operators.timeseries import latest_date
from cumulus.sources.tables import FEED_KEY

# Minimum days between report date and arrival for a row to count as late.
LATE_AFTER_DAYS = 2


def parse_report_dates(feed: DataFrame) -> DataFrame:
    """Each distinct report-date text and its parsed date (null if invalid)."""
    texts = feed.select(F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_report_date("date_text").alias("date"))


def population_profile(population: DataFrame) -> DataFrame:
    """The population lookup with percentage and decimal text as numbers."""
    return population.select(
        "country",
        "population",
        parse_percent_text("yearly_change").alias("yearly_change_pct"),
        "net_change",
        "density",
        "land_area",
        "migrants",
        parse_decimal_text("fert_rate").alias("fert_rate"),
        parse_integer_text("med_age").alias("med_age"),
        parse_percent_text("urban_pop").alias("urban_pop_pct"),
        parse_percent_text("world_share").alias("world_share_pct"),
    )


# ------------------------------------------------------------ validation


def quarantine_reason(parsed_date: Column) -> Column:
    """First failed check of a feed row, or null when the row is accepted."""
    negative = (F.col("confirmed") < 0) | (F.col("deaths") < 0) | (F.col("recovered") < 0)
    return (
        F.when(F.col("country").isNull(), F.lit("null_country"))
        .when(parsed_date.isNull(), F.lit("bad_date"))
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative_count"))
    )


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with ``report_date`` (parsed) and ``reason`` (null = accepted)."""
    parsed = parse_report_date("date")
    return feed.select("*", parsed.alias("report_date"), quarantine_reason(parsed).alias("reason"))


def write_validated(classified: DataFrame, path: str, by_date: bool = True) -> tuple[str, str]:
    """Write accepted and quarantined rows in one pass over the feed.

    Rows land under ``outcome=accepted`` (partitioned by ``report_date``) or
    ``outcome=quarantined``; each row is written exactly once.  Without
    ``by_date``, ``report_date`` is a plain column and no row is shuffled.
    Returns the two table folders.
    """
    out = classified.select(
        "*",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("outcome"),
    )
    if by_date:
        out.hint("rebalance", "outcome", "report_date").write.mode("overwrite").partitionBy("outcome", "report_date").parquet(path)
    else:
        out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=accepted", f"{path}/outcome=quarantined"


# --------------------------------------------------------------- versions


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows with a country and a parseable date, date replaced by the parsed one."""
    parsed = feed.withColumn("date", parse_report_date("date"))
    return parsed.filter(F.col("country").isNotNull() & F.col("date").isNotNull())


def revision_changes(feed: DataFrame) -> DataFrame:
    """Region reports sent again with different counts: first and last values.

    Two aggregates: distinct versions per key first (collapsing repeats in
    the map-side phase), then per key.
    """
    rows = valid_feed_rows(feed)
    triple = ["confirmed", "deaths", "recovered"]
    per_version = rows.groupBy(*FEED_KEY, *triple).agg(
        F.min(F.struct("loaded_at", "batch_id")).alias("lo"),
        F.max(F.struct("loaded_at", "batch_id")).alias("hi"),
    )
    first = F.min(F.struct(F.col("lo.loaded_at"), F.col("lo.batch_id"), *triple)).alias("first")
    last = F.max(F.struct(F.col("hi.loaded_at"), F.col("hi.batch_id"), *triple)).alias("last")
    per_key = per_version.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("versions"), first, last)
    return per_key.filter(F.col("versions") >= 2).select(
        *FEED_KEY,
        "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.confirmed").alias("first_confirmed"),
        F.col("last.confirmed").alias("last_confirmed"),
        F.col("first.deaths").alias("first_deaths"),
        F.col("last.deaths").alias("last_deaths"),
    )


def duplicate_rows_audit(feed: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical values, with their count."""
    cols = feed.columns
    # Nearly all rows differ, so counting them before the shuffle would only fill
    # the memory of each task with a large part of the feed.
    return feed.repartition("country", "province", "date", "batch_id", "loaded_at").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def late_arrivals(feed: DataFrame, min_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows loaded two or more UTC calendar days after their report date."""
    rows = feed.select(
        "province", "country", parse_report_date("date").alias("date"), "batch_id", "loaded_at"
    ).filter(F.col("date").isNotNull())
    late = F.datediff(utc_date("loaded_at"), F.col("date"))
    return rows.select("*", late.alias("lateness_days")).filter(F.col("lateness_days") >= min_days)


# ------------------------------------------------------ region series audits


def region_dates(clean: DataFrame) -> DataFrame:
    """Distinct (country, province, date) of a cleaned feed."""
    return clean.select("country", "province", "date").distinct()


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Runs of calendar dates missing inside each region's reporting period."""
    w = Window.partitionBy("country", "province").orderBy("date")
    d = region_dates(clean)
    prev = F.lag("date").over(w)
    with_prev = d.select("country", "province", "date", prev.alias("prev"))
    gap = F.datediff("date", "prev")
    return with_prev.filter(gap > 1).select(
        "country",
        "province",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (gap - 1).cast("int").alias("gap_days"),
    )


def downward_corrections(province_daily: DataFrame) -> DataFrame:
    """Region reports whose cumulative confirmed fell below the previous report."""
    return province_daily.filter(F.col("new_confirmed") < 0).select(
        "country",
        "province",
        "date",
        "confirmed",
        (F.col("confirmed") - F.col("new_confirmed")).alias("previous_confirmed"),
        (-F.col("new_confirmed")).alias("drop"),
    )


def stale_regions(clean: DataFrame) -> DataFrame:
    """Regions whose last report is before the feed's greatest date."""
    L = latest_date(clean, "date")
    per_day = sum_by(clean, ["country", "province", "date"], ["confirmed"])
    last = per_day.groupBy("country", "province").agg(F.max(F.struct("date", "confirmed")).alias("last"))
    return last.filter(F.col("last.date") < L).select(
        "country",
        "province",
        F.col("last.date").alias("last_date"),
        F.datediff(L, F.col("last.date")).alias("days_silent"),
        F.col("last.confirmed").alias("last_confirmed"),
    )


def reporting_coverage(clean: DataFrame) -> DataFrame:
    """Per date: reporting regions, countries and rows."""
    per_region = clean.groupBy("date", "country", "province").agg(F.count(F.lit(1)).alias("n"))
    return per_region.groupBy("date").agg(
        F.count(F.lit(1)).alias("regions"),
        F.count_distinct("country").alias("countries"),
        F.sum("n").alias("rows"),
    )


def country_name_variants(feed: DataFrame) -> DataFrame:
    """Country spellings that differ only by case or edge white space."""
    spellings = feed.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    norm = spellings.select(normalize_name("country").alias("norm"), "country", "rows")
    n = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return norm.select("*", n.alias("_n")).filter(F.col("_n") >= 2).select("norm", "country", "rows")


# ------------------------------------------------------------- deliveries

# Kind of a delivered file from the end of its name.
LATE_SUFFIX = "_late.csv"
REVISION_SUFFIX = "_rev.csv"
DAILY_SUFFIX = ".csv"
# Report date at the start of a file name: MM-DD-YYYY.
FILE_DATE = r"^(\d{2})-(\d{2})-(\d{4})"


def file_kind(name: Column) -> Column:
    return (
        F.when(name.endswith(LATE_SUFFIX), F.lit("late"))
        .when(name.endswith(REVISION_SUFFIX), F.lit("revision"))
        .when(name.endswith(DAILY_SUFFIX), F.lit("daily"))
    )


def file_report_date(name: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(name, FILE_DATE, i).try_cast("int")

    return F.when(name.rlike(FILE_DATE), _safe_date(part(3), part(1), part(2)))


def publisher_timeliness(batches: DataFrame) -> DataFrame:
    """Per reporter: files by kind, first and last arrival, mean daily delay.

    The delay of a daily file is measured in hours from midnight UTC at the
    end of its report date to its arrival.
    """
    files = batches.distinct()
    kind = file_kind(F.col("file_name"))
    due = F.unix_date(F.date_add(file_report_date(F.col("file_name")), 1)).cast("long") * F.lit(86_400_000_000)
    delay_hours = (F.unix_micros("received_at") - due) / F.lit(3_600_000_000.0)
    daily = kind == "daily"
    return files.groupBy("publisher").agg(
        F.count_distinct("batch_id").alias("files"),
        F.count_distinct(F.when(daily, F.col("batch_id"))).alias("daily_files"),
        F.count_distinct(F.when(kind == "late", F.col("batch_id"))).alias("late_files"),
        F.count_distinct(F.when(kind == "revision", F.col("batch_id"))).alias("revision_files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.avg(F.when(daily, delay_hours)).alias("mean_daily_delay_hours"),
    )


def delivery_reconciliation(batches: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared versus received rows for every batch in the manifest or feed."""
    listed = batches.distinct().select("batch_id", "file_name", "publisher", "declared_rows", F.lit(True).alias("_listed"))
    received = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    both = listed.join(received, "batch_id", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0).cast("long"))
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == actual, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select("batch_id", "file_name", "publisher", "declared_rows", actual.alias("actual_rows"), status.alias("status"))


__all__ = [
    "classify_feed",
    "country_name_variants",
    "delivery_reconciliation",
    "downward_corrections",
    "duplicate_rows_audit",
    "late_arrivals",
    "parse_report_dates",
    "population_profile",
    "publisher_timeliness",
    "reporting_coverage",
    "reporting_gaps",
    "revision_changes",
    "stale_regions",
    "valid_feed_rows",
    "write_validated",
]
