"""Every dataset equals its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cumulus import jobs
from cumulus.plans import feed_quality_sql as Q
from cumulus.plans import outbreaks_sql as O
from cumulus.plans import reports_sql as R
from tests.compare import assert_same

CASES = {
    "read_cases": (jobs.read_cases, R.READ_CASES),
    "parse_report_dates": (jobs.parse_report_dates, Q.PARSE_REPORT_DATES),
    "read_population": (jobs.read_population_lookup, R.READ_POPULATION),
    "population_profile": (jobs.population_profile, R.POPULATION_PROFILE),
    "clean_cases": (jobs.clean_cases, R.CLEAN_CASES),
    "ship_cases": (jobs.ship_cases, R.SHIP_CASES),
    "ship_latest": (jobs.ship_latest, R.SHIP_LATEST),
    "country_daily": (jobs.country_daily, R.COUNTRY_DAILY),
    "day_wise": (jobs.day_wise, R.DAY_WISE),
    "country_snapshot": (jobs.country_snapshot, R.COUNTRY_SNAPSHOT),
    "country_per_capita": (jobs.country_per_capita, R.COUNTRY_PER_CAPITA),
    "weekly_change": (jobs.weekly_change, R.WEEKLY_CHANGE),
    "country_wise": (jobs.country_wise, R.COUNTRY_WISE),
    "missing_population": (jobs.missing_population, R.MISSING_POPULATION),
    "cases_over_time": (jobs.cases_over_time, R.CASES_OVER_TIME),
    "latest_composition": (jobs.latest_composition, R.LATEST_COMPOSITION),
    "leaderboards": (jobs.leaderboards, R.LEADERBOARDS),
    "deaths_vs_confirmed": (jobs.deaths_vs_confirmed, R.DEATHS_VS_CONFIRMED),
    "country_series": (jobs.country_series, R.COUNTRY_SERIES),
    "province_latest": (jobs.province_latest, R.PROVINCE_LATEST),
    "region_hierarchy": (jobs.region_hierarchy, R.REGION_HIERARCHY),
    "region_hierarchy_daily": (jobs.region_hierarchy_daily, R.REGION_HIERARCHY_DAILY),
    "top_regions_latest": (jobs.top_regions_latest, R.TOP_REGIONS_LATEST),
    "new_case_days": (jobs.new_case_days, R.NEW_CASE_DAYS),
    "active_grid": (jobs.active_grid, R.ACTIVE_GRID),
    "epidemic_span": (jobs.epidemic_span, R.EPIDEMIC_SPAN),
    "country_recovery_lag": (jobs.country_recovery_lag, R.COUNTRY_RECOVERY_LAG),
    "country_increments": (jobs.country_increments, R.COUNTRY_INCREMENTS),
    "province_daily": (jobs.province_daily, R.PROVINCE_DAILY),
    "country_rates_daily": (jobs.country_rates_daily, R.COUNTRY_RATES_DAILY),
    "country_peak_day": (jobs.country_peak_day, R.COUNTRY_PEAK_DAY),
    "weekly_change_daily": (jobs.weekly_change_daily, R.WEEKLY_CHANGE_DAILY),
    "weekly_country_totals": (jobs.weekly_country_totals, R.WEEKLY_COUNTRY_TOTALS),
    "country_snapshot_asof": (jobs.country_snapshot_asof, R.COUNTRY_SNAPSHOT_ASOF),
    "calendar_new_cases": (jobs.calendar_new_cases, R.CALENDAR_NEW_CASES),
    "calendar_new_countries": (jobs.calendar_new_countries, R.CALENDAR_NEW_COUNTRIES),
    "epidemic_comparison": (jobs.epidemic_comparison, R.EPIDEMIC_COMPARISON),
    "epidemic_comparison_long": (jobs.epidemic_comparison_long, R.EPIDEMIC_COMPARISON_LONG),
    "feed_summary": (jobs.feed_summary, R.FEED_SUMMARY),
    "feed_quarantine": (jobs.feed_quarantine, Q.FEED_QUARANTINE),
    "feed_upsert_latest": (jobs.feed_upsert_latest, Q.FEED_UPSERT_LATEST),
    "delivery_reconciliation": (jobs.delivery_reconciliation, Q.DELIVERY_RECONCILIATION),
    "publisher_timeliness": (jobs.publisher_timeliness, Q.PUBLISHER_TIMELINESS),
    "late_arrivals": (jobs.late_arrivals, Q.LATE_ARRIVALS),
    "revision_changes": (jobs.revision_changes, Q.REVISION_CHANGES),
    "reporting_gaps": (jobs.reporting_gaps, Q.REPORTING_GAPS),
    "downward_corrections": (jobs.downward_corrections, Q.DOWNWARD_CORRECTIONS),
    "duplicate_rows_audit": (jobs.duplicate_rows_audit, Q.DUPLICATE_ROWS_AUDIT),
    "stale_regions": (jobs.stale_regions, Q.STALE_REGIONS),
    "reporting_coverage": (jobs.reporting_coverage, Q.REPORTING_COVERAGE),
    "country_name_variants": (jobs.country_name_variants, Q.COUNTRY_NAME_VARIANTS),
    "feed_status_long": (jobs.feed_status_long, Q.FEED_STATUS_LONG),
    "feed_daily_totals": (jobs.feed_daily_totals, Q.FEED_DAILY_TOTALS),
    "chart_records_roundtrip": (jobs.chart_records_roundtrip, Q.CHART_RECORDS_ROUNDTRIP),
    "feed_upsert_stream": (jobs.feed_upsert_stream, Q.FEED_UPSERT_LATEST),
    "country_daily_stream": (jobs.country_daily_stream, Q.COUNTRY_DAILY_FROM_LATEST),
    "global_totals_stream": (jobs.global_totals_stream, Q.GLOBAL_TOTALS_FROM_LATEST),
    "sql_over_reports": (jobs.sql_over_reports, O.MONTHLY_LEADERS),
    "regional_hotspots": (jobs.regional_hotspots, O.REGIONAL_HOTSPOTS),
    "reporting_vintages": (jobs.reporting_vintages, O.REPORTING_VINTAGES),
    "country_growth_curves": (jobs.country_growth_curves, O.COUNTRY_GROWTH_CURVES),
    "country_incidence_7d": (jobs.country_incidence_7d, O.COUNTRY_INCIDENCE),
    "region_watch_stream": (jobs.region_watch_stream, O.REGION_WATCH),
    "population_name_matches": (jobs.population_name_matches, R.POPULATION_NAME_MATCHES),
    "withdraw_bad_deliveries": (jobs.withdraw_bad_deliveries, Q.WITHDRAW_BAD_DELIVERIES),
    "report_suite_build": (jobs.report_suite_build, R.REPORT_SUITE_BUILD),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
