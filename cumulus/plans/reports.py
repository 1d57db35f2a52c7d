"""Report datasets over the case feed.

Each function maps DataFrames to a DataFrame.  The feed is scanned and
aggregated once per report; everything after the first aggregate works on
panels of one row per (country, date) or (region, date), whose size is set by
the number of regions and days rather than by the number of delivered rows.

Dependencies::

    raw ── clean_cases ── country_daily ── day_wise, country_snapshot, ...
        └─ ship_cases ── ship_latest
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cumulus.functions.dates import calendar_week, calendar_weekday, calendar_year
from cumulus.functions.numeric import log10_positive, rate
from cumulus.functions.text import matches_any
from cumulus.operators.aggregation import hierarchy_totals, sum_by
from cumulus.operators.cleaning import active_count, apply_overrides, replace_values
from cumulus.operators.lookup import enrich
from cumulus.operators.ranking import top_k, top_k_per_group
from cumulus.operators.reshape import to_long_form
from cumulus.operators.timeseries import (
    activity_span,
    as_of,
    increments,
    latest_date,
    latest_snapshot,
    period_change,
    value_days_before,
)
from cumulus.plans.rules import (
    COUNTRY_ALIASES,
    CURRENT_EPIDEMIC,
    EARLIER_EPIDEMICS,
    LEADERBOARD_METRICS,
    LOOKBACK_DAYS,
    MIN_CONFIRMED_FOR_WEEK_PCT,
    MIN_POPULATION_FOR_PER_CAPITA,
    POPULATION_OVERRIDES,
    SHIP_PATTERNS,
    TOP_K,
)

COUNTS = ["confirmed", "deaths", "recovered", "active"]
RATE_COLUMNS = ["deaths_per_100_cases", "recovered_per_100_cases", "deaths_per_100_recovered"]
CLEAN_COLUMNS = ["province", "country", "date", *COUNTS]


def is_ship() -> Column:
    """True for cruise-ship rows; never null."""
    return matches_any(SHIP_PATTERNS)


def rates(df: DataFrame) -> list[Column]:
    """The three per-100 rates of a row with confirmed, deaths and recovered."""
    return [
        rate("deaths", "confirmed").alias("deaths_per_100_cases"),
        rate("recovered", "confirmed").alias("recovered_per_100_cases"),
        rate("deaths", "recovered").alias("deaths_per_100_recovered"),
    ]


# ---------------------------------------------------------------- cleaning


def clean_cases(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Non-ship rows with a country and a date, cleaned.

    Active is derived before nulls are filled (a null count makes it 0), the
    China alias is applied to whole values, a null province becomes '' and
    null counts become 0.  Repeated rows all stay.  Columns listed in ``keep``
    stay as they are, after the others.
    """
    held = ~is_ship() & F.col("country").isNotNull() & F.col("date").isNotNull()
    return raw.filter(held).select(
        F.coalesce(F.col("province"), F.lit("")).alias("province"),
        replace_values(F.col("country"), COUNTRY_ALIASES).alias("country"),
        "date",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("confirmed", "deaths", "recovered")],
        active_count().alias("active"),
        *keep,
    )


def ship_cases(raw: DataFrame) -> DataFrame:
    """Cruise-ship rows, uncleaned, whatever their date or country."""
    return raw.filter(is_ship())


def ship_latest(ships: DataFrame) -> DataFrame:
    """Ship rows at the ships' own greatest report date."""
    return latest_snapshot(ships, "date")


# ---------------------------------------------------------- country panels


def country_daily(clean: DataFrame) -> DataFrame:
    """Country totals per date with increments since the previous present date.

    new_cases is clamped at 0; new_deaths and new_recovered keep their sign;
    each country's first date has increments 0.
    """
    totals = sum_by(clean, ["country", "date"], COUNTS)
    return increments(
        totals,
        ["country"],
        "date",
        ["confirmed", "deaths", "recovered"],
        names=["new_cases", "new_deaths", "new_recovered"],
        first=0,
        clamp=["confirmed"],
    )


def day_wise(daily: DataFrame) -> DataFrame:
    """Global totals per date, rates and the number of countries with cases."""
    g = daily.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.sum("new_cases").alias("new_cases"),
        F.count(F.when(F.col("confirmed") != 0, F.col("country"))).alias("n_countries"),
    )
    return g.select("date", *COUNTS, "new_cases", *rates(g), "n_countries")


def country_snapshot(daily: DataFrame, at: Column | None = None) -> DataFrame:
    """Each country's row at the table's greatest date (or ``at``), with rates."""
    snap = latest_snapshot(daily, "date") if at is None else daily.filter(F.col("date") == at)
    return snap.select("country", *COUNTS, "new_cases", *rates(snap))


def country_per_capita(snapshot: DataFrame, population: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The snapshot with population (lookup, then overrides) and cases per million.

    Columns listed in ``keep`` stay, after the others.
    """
    joined = enrich(snapshot, population.select("country", "population"), "country", "left")
    joined = apply_overrides(joined, POPULATION_OVERRIDES, "country", "population")
    return joined.select(
        "country",
        *COUNTS,
        "new_cases",
        *RATE_COLUMNS,
        "population",
        rate("confirmed", "population", per=1_000_000, digits=0, zero_over_zero=None).alias("cases_per_million"),
        *keep,
    )


def weekly_change(daily: DataFrame, days: int = LOOKBACK_DAYS, at: Column | None = None) -> DataFrame:
    """Change in confirmed between exactly L - days and L (the greatest date,
    or ``at``)."""
    pc = period_change(daily, ["country"], "date", "confirmed", days, at=at)
    change = F.col("confirmed_now") - F.col("confirmed_before")
    return pc.select(
        "country",
        F.col("confirmed_before").alias("confirmed_last_week"),
        change.alias("week_change"),
        rate(change, "confirmed_before", zero_over_zero=None).alias("week_pct_increase"),
    )


def country_wise(per_capita: DataFrame, weekly: DataFrame) -> DataFrame:
    """The full scorecard: countries present at both L and L - 7."""
    return per_capita.join(weekly, "country", "inner")


def scorecard(daily: DataFrame, population: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The full scorecard from one pass over the panel.

    Equals :func:`country_wise` of the snapshot and the weekly change.  Each
    country's last row carries its value of ``days`` days before; the rows at
    the greatest date of all countries stay.
    """
    before, present = value_days_before(["country"], "date", "confirmed", days)
    rows = daily.select("country", "date", *COUNTS, "new_cases", before.alias("confirmed_last_week"), present.alias("present"))
    last = rows.groupBy("country").agg(F.max_by(F.struct(*rows.columns[1:]), "date").alias("last")).select("country", "last.*")
    # One row a country is left, so a single window over all of them is small.
    latest = last.withColumn("latest", F.max("date").over(Window.partitionBy())).filter((F.col("date") == F.col("latest")) & F.col("present"))
    snapshot = latest.select("country", *COUNTS, "new_cases", *rates(latest), "confirmed_last_week")
    change = F.col("confirmed") - F.col("confirmed_last_week")
    return country_per_capita(snapshot, population, ["confirmed_last_week"]).select(
        "*", change.alias("week_change"), rate(change, "confirmed_last_week", zero_over_zero=None).alias("week_pct_increase")
    )


def missing_population(per_capita: DataFrame, clean: DataFrame) -> DataFrame:
    """Snapshot countries without a population, with their number of reports."""
    missing = per_capita.filter(F.col("population").isNull()).select("country")
    reports = clean.groupBy("country").agg(F.count(F.lit(1)).alias("reports"))
    return missing.join(reports, "country", "inner")


def country_rates_daily(daily: DataFrame) -> DataFrame:
    """The three rates for every country and date."""
    return daily.select("country", "date", *rates(daily))


def country_peak_day(daily: DataFrame) -> DataFrame:
    """Each country's greatest new_cases and the earliest date it occurred."""
    best = F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date"))).alias("best")
    return daily.groupBy("country").agg(best).select(
        "country", F.col("best.date").alias("peak_date"), (-F.col("best.neg")).alias("peak_new_cases")
    )


def weekly_change_daily(daily: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Seven-day change for every (country, date) that has a row 7 days earlier."""
    before, present = value_days_before(["country"], "date", "confirmed", days)
    w = daily.select("country", "date", "confirmed", before.alias("confirmed_last_week"), present.alias("_present"))
    change = F.col("confirmed") - F.col("confirmed_last_week")
    return w.filter("_present").select(
        "country",
        "date",
        "confirmed_last_week",
        change.alias("week_change"),
        rate(change, "confirmed_last_week", zero_over_zero=None).alias("week_pct_increase"),
    )


def weekly_country_totals(daily: DataFrame) -> DataFrame:
    """Per country and calendar week: new cases, end-of-week confirmed, days."""
    cells = daily.select(
        "country",
        calendar_year("date").alias("year"),
        calendar_week("date").alias("week"),
        "date",
        "confirmed",
        "new_cases",
    )
    g = cells.groupBy("country", "year", "week").agg(
        F.sum("new_cases").alias("new_cases_sum"),
        F.max(F.struct("date", "confirmed")).alias("last"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    return g.select(
        "country",
        "year",
        "week",
        "new_cases_sum",
        F.col("last.date").alias("last_date"),
        F.col("last.confirmed").alias("last_confirmed"),
        "days_reported",
    )


def country_snapshot_asof(daily: DataFrame, on_or_before=None) -> DataFrame:
    """Each country's latest row on or before a date (default: the greatest date)."""
    cutoff = latest_date(daily, "date") if on_or_before is None else on_or_before
    return as_of(daily, ["country"], "date", COUNTS, cutoff)


# ----------------------------------------------------------- scorecard views


def leaderboards(scorecard: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` countries for each scorecard metric, Infinity first.

    cases_per_million only counts countries above 1,000,000 people and
    week_pct_increase only those above 100 confirmed.
    """
    guards = {
        "cases_per_million": F.col("population") > MIN_POPULATION_FOR_PER_CAPITA,
        "week_pct_increase": F.col("confirmed") > MIN_CONFIRMED_FOR_WEEK_PCT,
    }
    cols = []
    for m in LEADERBOARD_METRICS:
        v = F.col(m).cast("double")
        if m in guards:
            v = F.when(guards[m], v)
        cols.append(v.alias(m))
    wide = scorecard.select("country", *cols)
    long = to_long_form(wide, ["country"], LEADERBOARD_METRICS, "metric", "value")
    ranked = top_k_per_group(long, "metric", "value", k, tiebreak=["country"])
    return ranked.select("metric", "rank", "country", "value")


def deaths_vs_confirmed(scorecard: DataFrame, k: int = TOP_K) -> DataFrame:
    """Countries with most deaths, with base-10 logs for a log-log scatter."""
    best = top_k(scorecard.select("country", "confirmed", "deaths"), "deaths", k, tiebreak=["country"])
    return best.select(
        "rank",
        "country",
        "confirmed",
        "deaths",
        log10_positive("confirmed").alias("log10_confirmed"),
        log10_positive("deaths").alias("log10_deaths"),
    )


# -------------------------------------------------------- long chart tables


def cases_over_time(clean: DataFrame) -> DataFrame:
    """Global recovered, deaths and active per date in long form."""
    daily = sum_by(clean, ["date"], ["recovered", "deaths", "active"])
    labels = {"recovered": "Recovered", "deaths": "Deaths", "active": "Active"}
    return to_long_form(daily, ["date"], labels, "status", "count")


def latest_composition(clean: DataFrame) -> DataFrame:
    """Global active, deaths and recovered at the greatest date, long form."""
    last = sum_by(latest_snapshot(clean, "date"), ["date"], ["active", "deaths", "recovered"])
    labels = {"active": "Active", "deaths": "Deaths", "recovered": "Recovered"}
    return to_long_form(last, ["date"], labels, "status", "count")


def country_series(daily: DataFrame) -> DataFrame:
    """Confirmed, deaths and new cases per country and date, long form."""
    labels = {"confirmed": "Confirmed", "deaths": "Deaths", "new_cases": "New cases"}
    return to_long_form(daily, ["country", "date"], labels, "metric", "value")


def new_case_days(daily: DataFrame) -> DataFrame:
    """Every (country, date) with new cases."""
    return daily.filter(F.col("new_cases") > 0).select("country", "date", "new_cases")


def active_grid(daily: DataFrame) -> DataFrame:
    """Active cases for every country on every date of the panel, in long form.

    Null where the country has no row that date.  Each country gets one array
    with all dates, whose length the calendar bounds.
    """
    dates = daily.select(F.array_sort(F.collect_set("date"))).scalar()
    reported = daily.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("date", "active"))).alias("reported"))
    cells = reported.select("country", "reported", F.explode(dates).alias("date"))
    return cells.select("country", "date", F.try_element_at("reported", F.col("date")).alias("active"))


def active_matrix(daily: DataFrame) -> DataFrame:
    """Active cases as one row a country: a map from every date of the panel to
    the value, null where the country has no row that date."""
    cells = F.array_sort(F.collect_list(F.struct("date", "active")))
    return active_grid(daily).groupBy("country").agg(F.map_from_entries(cells).alias("active_by_date"))


def country_recovery_lag(clean: DataFrame) -> DataFrame:
    """Per country with cases: days from the first case to the first reported recovery."""
    first = clean.groupBy("country").agg(
        F.min(F.when(F.col("confirmed") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("recovered") > 0, F.col("date"))).alias("first_recovery_date"),
    )
    lag = F.datediff("first_recovery_date", "first_case_date").cast("long")
    return first.filter(F.col("first_case_date").isNotNull()).withColumn("lag_days", lag)


def who_region_daily(feed: DataFrame) -> DataFrame:
    """Totals per regional grouping and date over the cleaned rows of a feed
    whose dates are parsed.  Rows without a grouping form a group of their own."""
    return sum_by(clean_cases(feed, keep=["who_region"]), ["who_region", "date"], COUNTS)


# ------------------------------------------------------- region hierarchy


def province_latest(clean: DataFrame) -> DataFrame:
    """Cleaned region rows at the greatest date."""
    return latest_snapshot(clean, "date")


def region_hierarchy(latest: DataFrame) -> DataFrame:
    """Province (level 0), country (1) and world (3) totals of one date."""
    return hierarchy_totals(latest, ["country", "province"], ["confirmed", "deaths"])


def region_hierarchy_daily(clean: DataFrame) -> DataFrame:
    """The three hierarchy levels for every date."""
    sets = [
        [F.col("date"), F.col("country"), F.col("province")],
        [F.col("date"), F.col("country")],
        [F.col("date")],
    ]
    g = clean.groupingSets(sets, "date", "country", "province").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.grouping_id().alias("_gid"),
    )
    # Bits of grouping_id(date, country, province): 1 province rolled up, 2 country.
    return g.select("date", F.col("_gid").cast("int").alias("level"), "country", "province", "confirmed", "deaths")


def top_regions_latest(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` regions with most confirmed at the greatest date."""
    regions = sum_by(latest, ["country", "province"], ["confirmed", "deaths"])
    return top_k(regions, "confirmed", k, tiebreak=["country", "province"]).select(
        "rank", "country", "province", "confirmed", "deaths"
    )


def province_daily(clean: DataFrame) -> DataFrame:
    """Region totals per date with unclamped increments (null on first date)."""
    # Brought together by region once, for the sums and for the increments.
    totals = sum_by(clean.repartition("country", "province"), ["country", "province", "date"], ["confirmed", "deaths"])
    return increments(
        totals, ["country", "province"], "date", ["confirmed", "deaths"], names=["new_confirmed", "new_deaths"]
    )


# ------------------------------------------------------- spans, calendars


def epidemic_span(clean: DataFrame) -> DataFrame:
    """From the first case to the day after the last increase, per country."""
    g = clean.groupBy("country", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.max("confirmed").alias("row_max")
    )
    g = increments(g, ["country"], "date", ["confirmed"], names=["increase"])
    return activity_span(g, ["country"], "date", F.col("row_max") > 0, F.col("increase") > 0)


def country_increments(clean: DataFrame) -> DataFrame:
    """Unclamped daily change in confirmed and deaths per country."""
    totals = sum_by(clean, ["country", "date"], ["confirmed", "deaths"])
    inc = increments(totals, ["country"], "date", ["confirmed", "deaths"])
    return inc.select("country", "date", "confirmed_delta", "deaths_delta")


def calendar_cells(df: DataFrame, date: str = "date") -> list[Column]:
    """(year, week, weekday) of a date for year calendars."""
    return [
        calendar_year(date).alias("year"),
        calendar_week(date).alias("week"),
        calendar_weekday(date).alias("weekday"),
    ]


def calendar_new_cases(clean: DataFrame) -> DataFrame:
    """Unclamped day-over-day change in global confirmed, as calendar cells.

    The change is taken over a series of one row per date, so the global
    window holds one row per day of the feed's span.
    """
    totals = sum_by(clean, ["date"], ["confirmed"])
    inc = increments(totals, [], "date", ["confirmed"], names=["value"])
    return inc.select("date", *calendar_cells(inc), "value")


def calendar_new_countries(clean: DataFrame) -> DataFrame:
    """Day-over-day change in the number of countries with cases."""
    n = (
        clean.filter(F.col("confirmed") != 0)
        .groupBy("date")
        .agg(F.count_distinct("country").alias("n"))
    )
    inc = increments(n, [], "date", ["n"], names=["value"])
    return inc.select("date", *calendar_cells(inc), "value")


# ------------------------------------------------------ epidemic comparison

EPIDEMIC_SCHEMA = StructType(
    [
        StructField("epidemic", StringType()),
        StructField("start_year", IntegerType()),
        StructField("end_year", IntegerType()),
        StructField("confirmed", LongType()),
        StructField("deaths", LongType()),
    ]
)


def epidemic_comparison(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Current totals (sums over the latest region rows) beside four earlier
    epidemics, with mortality per hundred cases."""
    name, start, end = CURRENT_EPIDEMIC
    current = latest.agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")).select(
        F.lit(name).alias("epidemic"),
        F.lit(start).alias("start_year"),
        F.lit(end).alias("end_year"),
        "confirmed",
        "deaths",
    )
    earlier = spark.createDataFrame(EARLIER_EPIDEMICS, EPIDEMIC_SCHEMA)
    both = current.unionByName(earlier)
    return both.select("*", rate("deaths", "confirmed", zero_over_zero=None).alias("mortality"))


def epidemic_comparison_long(comparison: DataFrame) -> DataFrame:
    """The comparison in long form, values as double, nulls kept."""
    return to_long_form(comparison, ["epidemic"], ["confirmed", "deaths", "mortality"], "metric", "value", "double")


def feed_summary(clean: DataFrame) -> DataFrame:
    """One-row overview: date range, countries, regions, rows, latest totals."""
    L = latest_date(clean, "date")
    regions = clean.groupBy("country", "province").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.sum(F.when(F.col("date") == L, F.col("confirmed"))).alias("conf"),
        F.sum(F.when(F.col("date") == L, F.col("deaths"))).alias("dead"),
    )
    return regions.agg(
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.count_distinct("country").alias("countries"),
        F.count(F.lit(1)).alias("regions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.sum("conf").alias("confirmed_latest"),
        F.sum("dead").alias("deaths_latest"),
    )


# ------------------------------------------------------------ sketches

INCREASE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_affected_regions(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date, an estimate of the regions with confirmed cases (HLL++)."""
    from cumulus.operators.sketches import approx_distinct_where

    region = F.struct("country", "province")
    return clean.groupBy("date").agg(
        approx_distinct_where(region, F.col("confirmed") > 0, rsd).alias("approx_regions")
    )


def approx_increase_quantiles(province_daily_df: DataFrame) -> DataFrame:
    """Approximate quantiles of region-level daily increases in confirmed."""
    from cumulus.operators.sketches import approx_quantiles

    return approx_quantiles(province_daily_df, "new_confirmed", INCREASE_QUANTILES)
