"""Runnable jobs: one function per dataset, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``case_feed``,
``feed_batches`` and ``population`` (each ``<name>.parquet``).  Each job
reads what it needs with declared schemas and returns a lazy DataFrame; jobs
that export or merge tables write under the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cumulus.functions.dates import parse_report_date
from cumulus.plans import early_warning, exports, feed_quality, histories, outbreaks, reports
from cumulus.plans.name_matching import population_name_matches as name_matches
from cumulus.plans.questions import MONTHLY_LEADERS
from cumulus.plans.suite import build_report_suite, query_reports
from cumulus.sources.readers import (
    parsed_cases,
    read_case_feed,
    read_feed_batches,
    read_population,
    read_population_table,
)
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.storage import read_or_empty, run_folder
from cumulus.sources.writers import write_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return read_case_feed(spark, table_path(d, "case_feed"))


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return parsed_cases(_feed(spark, d))


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return reports.clean_cases(_raw(spark, d))


def _daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_daily(_clean(spark, d))


def _population(spark: SparkSession, d: str) -> DataFrame:
    return read_population(spark, table_path(d, "population"))


def _per_capita(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_per_capita(reports.country_snapshot(_daily(spark, d)), _population(spark, d))


def _scorecard(spark: SparkSession, d: str) -> DataFrame:
    return reports.scorecard(_daily(spark, d), _population(spark, d))


def _latest(spark: SparkSession, d: str) -> DataFrame:
    return reports.province_latest(_clean(spark, d))


# ------------------------------------------------------------ inputs


def read_cases(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d)


def parse_report_dates(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.parse_report_dates(_feed(spark, d))


def read_population_lookup(spark: SparkSession, d: str) -> DataFrame:
    return _population(spark, d)


def population_profile(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.population_profile(read_population_table(spark, table_path(d, "population")))


# ------------------------------------------------------------ reports


def clean_cases(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d)


def ship_cases(spark: SparkSession, d: str) -> DataFrame:
    return reports.ship_cases(_raw(spark, d))


def ship_latest(spark: SparkSession, d: str) -> DataFrame:
    return reports.ship_latest(reports.ship_cases(_raw(spark, d)))


def country_daily(spark: SparkSession, d: str) -> DataFrame:
    return _daily(spark, d)


def day_wise(spark: SparkSession, d: str) -> DataFrame:
    return reports.day_wise(_daily(spark, d))


def country_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_snapshot(_daily(spark, d))


def country_per_capita(spark: SparkSession, d: str) -> DataFrame:
    return _per_capita(spark, d)


def weekly_change(spark: SparkSession, d: str) -> DataFrame:
    return reports.weekly_change(_daily(spark, d))


def country_wise(spark: SparkSession, d: str) -> DataFrame:
    return _scorecard(spark, d)


def missing_population(spark: SparkSession, d: str) -> DataFrame:
    return reports.missing_population(_per_capita(spark, d), _clean(spark, d))


def cases_over_time(spark: SparkSession, d: str) -> DataFrame:
    return reports.cases_over_time(_clean(spark, d))


def latest_composition(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_composition(_clean(spark, d))


def leaderboards(spark: SparkSession, d: str) -> DataFrame:
    return reports.leaderboards(_scorecard(spark, d))


def deaths_vs_confirmed(spark: SparkSession, d: str) -> DataFrame:
    return reports.deaths_vs_confirmed(_scorecard(spark, d))


def country_series(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_series(_daily(spark, d))


def province_latest(spark: SparkSession, d: str) -> DataFrame:
    return _latest(spark, d)


def region_hierarchy(spark: SparkSession, d: str) -> DataFrame:
    return reports.region_hierarchy(_latest(spark, d))


def region_hierarchy_daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.region_hierarchy_daily(_clean(spark, d))


def top_regions_latest(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_regions_latest(_latest(spark, d))


def new_case_days(spark: SparkSession, d: str) -> DataFrame:
    return reports.new_case_days(_daily(spark, d))


def active_matrix(spark: SparkSession, d: str) -> DataFrame:
    return reports.active_matrix(_daily(spark, d))


def active_grid(spark: SparkSession, d: str) -> DataFrame:
    return reports.active_grid(_daily(spark, d))


def epidemic_span(spark: SparkSession, d: str) -> DataFrame:
    return reports.epidemic_span(_clean(spark, d))


def country_recovery_lag(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_recovery_lag(_clean(spark, d))


def region_rollup_by_who_region(spark: SparkSession, d: str) -> DataFrame:
    feed = _feed(spark, d)
    return reports.who_region_daily(feed.withColumn("date", parse_report_date("date")))


def country_increments(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_increments(_clean(spark, d))


def province_daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.province_daily(_clean(spark, d))


def country_rates_daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_rates_daily(_daily(spark, d))


def country_peak_day(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_peak_day(_daily(spark, d))


def weekly_change_daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.weekly_change_daily(_daily(spark, d))


def weekly_country_totals(spark: SparkSession, d: str) -> DataFrame:
    return reports.weekly_country_totals(_daily(spark, d))


def country_snapshot_asof(spark: SparkSession, d: str, on_or_before=None) -> DataFrame:
    return reports.country_snapshot_asof(_daily(spark, d), on_or_before)


def calendar_new_cases(spark: SparkSession, d: str) -> DataFrame:
    return reports.calendar_new_cases(_clean(spark, d))


def calendar_new_countries(spark: SparkSession, d: str) -> DataFrame:
    return reports.calendar_new_countries(_clean(spark, d))


def epidemic_comparison(spark: SparkSession, d: str) -> DataFrame:
    return reports.epidemic_comparison(spark, _latest(spark, d))


def epidemic_comparison_long(spark: SparkSession, d: str) -> DataFrame:
    return reports.epidemic_comparison_long(reports.epidemic_comparison(spark, _latest(spark, d)))


def feed_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.feed_summary(_clean(spark, d))


# ------------------------------------------------------------ outbreaks


def regional_hotspots(spark: SparkSession, d: str) -> DataFrame:
    return outbreaks.regional_hotspots(_feed(spark, d).withColumn("date", parse_report_date("date")))


def reporting_vintages(spark: SparkSession, d: str) -> DataFrame:
    return outbreaks.reporting_vintages(_feed(spark, d))


def country_curve_groups(spark: SparkSession, d: str) -> DataFrame:
    return outbreaks.country_curve_groups(_daily(spark, d))


def country_growth_curves(spark: SparkSession, d: str) -> DataFrame:
    return outbreaks.country_growth_curves(_daily(spark, d))


def country_incidence_7d(spark: SparkSession, d: str) -> DataFrame:
    return outbreaks.country_incidence(_daily(spark, d), _population(spark, d))


def repaired_case_history(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write each region's repaired daily history as a table and return it."""
    out_dir = out_dir or run_folder(spark, "repaired_case_history")
    write_table(histories.repaired_case_history(_feed(spark, d)), out_dir)
    return spark.read.parquet(out_dir)


def case_change_points(spark: SparkSession, d: str) -> DataFrame:
    return histories.case_change_points(repaired_case_history(spark, d))


def country_reproduction(spark: SparkSession, d: str) -> DataFrame:
    return early_warning.country_reproduction(repaired_case_history(spark, d))


def region_surge_warning(spark: SparkSession, d: str) -> DataFrame:
    return early_warning.region_surge_warning(repaired_case_history(spark, d))


def population_name_matches(spark: SparkSession, d: str) -> DataFrame:
    return name_matches(_clean(spark, d), _population(spark, d))


def sql_over_reports(spark: SparkSession, d: str, question: str = MONTHLY_LEADERS) -> DataFrame:
    """Answer a SELECT over the report datasets; by default, which country led each month."""
    return query_reports(spark, table_path(d, "case_feed"), table_path(d, "population"), question)


# ------------------------------------------------------------ feed audits


def _batches(spark: SparkSession, d: str) -> DataFrame:
    return read_feed_batches(spark, table_path(d, "feed_batches"))


def feed_quarantine(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed: accepted rows go to a table partitioned by report
    date, failed rows to a quarantine table; returns the quarantine table."""
    out_dir = out_dir or run_folder(spark, "feed_validation")
    _, quarantined = feed_quality.write_validated(feed_quality.classify_feed(_feed(spark, d)), out_dir)
    schema = StructType([*CASE_FEED_SCHEMA.fields, StructField("reason", StringType())])
    return read_or_empty(spark, quarantined, schema).select(
        "province", "country", "date", "confirmed", "deaths", "recovered", "batch_id", "loaded_at", "reason"
    )


def feed_upsert_latest(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Merge the feed into a latest-version table and return that table."""
    from cumulus.sources.tables import LatestVersionTable

    table = LatestVersionTable(spark, target or run_folder(spark, "feed_latest"))
    table.merge(feed_quality.valid_feed_rows(_feed(spark, d)))
    return table.read()


def delivery_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.delivery_reconciliation(_batches(spark, d), _feed(spark, d))


def withdraw_bad_deliveries(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Take miscounted files out of the latest-version table; return what changed."""
    from cumulus.plans.withdrawals import miscounted_files, withdraw_files

    rows = feed_quality.valid_feed_rows(_feed(spark, d))
    _, changes = withdraw_files(feed_upsert_latest(spark, d), rows, miscounted_files(delivery_reconciliation(spark, d)), out_dir or run_folder(spark, "withdrawals"))
    return changes


def publisher_timeliness(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.publisher_timeliness(_batches(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.late_arrivals(_feed(spark, d))


def revision_changes(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.revision_changes(_feed(spark, d))


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.reporting_gaps(_clean(spark, d))


def downward_corrections(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.downward_corrections(reports.province_daily(_clean(spark, d)))


def duplicate_rows_audit(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.duplicate_rows_audit(_feed(spark, d))


def stale_regions(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.stale_regions(_clean(spark, d))


def reporting_coverage(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.reporting_coverage(_clean(spark, d))


def country_name_variants(spark: SparkSession, d: str) -> DataFrame:
    return feed_quality.country_name_variants(_feed(spark, d))


# ------------------------------------------------------------ chart exports


def feed_status_long(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Status per date over the whole feed, exported as JSON Lines and read back."""
    out_dir = out_dir or run_folder(spark, "feed_status_long")
    exports.export_status(exports.feed_status_long(_raw(spark, d)), out_dir)
    return exports.read_status_records(spark, out_dir)


def feed_daily_totals(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals over the whole feed, exported as JSON Lines and read back."""
    out_dir = out_dir or run_folder(spark, "feed_daily_totals")
    exports.export_daily_totals(exports.feed_daily_totals(_raw(spark, d)), out_dir)
    return exports.read_daily_total_records(spark, out_dir)


def chart_records_roundtrip(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Export the status records, then read them back with the declared schema."""
    out_dir = out_dir or run_folder(spark, "chart_records")
    exports.export_status(exports.feed_status_long(_raw(spark, d)), out_dir)
    return exports.read_status_records(spark, out_dir)


# ------------------------------------------------------------ streams


def _stream(spark: SparkSession, d: str, outputs):
    from cumulus.streaming.feed_stream import FeedStreamTables, run_feed_stream

    root = run_folder(spark, "feed_stream")
    # As a glob, the path serves a table that is one file and one that is a folder.
    query = run_feed_stream(spark, f"{d.rstrip('/')}/case_feed.parque[t]", root, outputs)
    query.awaitTermination()
    return FeedStreamTables(spark, root)


def feed_upsert_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the feed into the latest-version table; return the table."""
    return _stream(spark, d, ("latest",)).read_latest()


def country_daily_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the feed and keep country daily totals current; return them."""
    return _stream(spark, d, ("latest", "country_daily")).read_country_daily()


def global_totals_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the feed and keep global daily totals current; return them."""
    return _stream(spark, d, ("latest", "global_totals")).read_global_totals()


def region_watch_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the feed and return the silences of its regions."""
    from cumulus.streaming.region_watch import read_silences, run_region_watch

    root = run_folder(spark, "region_watch")
    run_region_watch(spark, f"{d.rstrip('/')}/case_feed.parque[t]", root).awaitTermination()
    return read_silences(spark, root)


# ------------------------------------------------------------ sketches, forecast, suite


def approx_affected_regions(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_affected_regions(_clean(spark, d))


def approx_increase_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_increase_quantiles(reports.province_daily(_clean(spark, d)))


def new_case_forecast(spark: SparkSession, d: str) -> DataFrame:
    from cumulus.plans.forecast import new_case_forecast as forecast

    return forecast(_daily(spark, d))


def report_suite_build(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every report dataset; return their row counts."""
    out_dir = out_dir or run_folder(spark, "report_suite")
    return build_report_suite(spark, table_path(d, "case_feed"), table_path(d, "population"), out_dir)
