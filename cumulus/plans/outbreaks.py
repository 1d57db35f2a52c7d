"""Datasets on how outbreaks spread, grow and resemble each other, and on how their figures matured."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.functions.numeric import rate
from cumulus.operators.aggregation import sum_by
from cumulus.operators.cleaning import apply_overrides
from cumulus.operators.clustering import group_vectors
from cumulus.operators.lookup import enrich
from cumulus.operators.spatial import sums_within
from cumulus.operators.timeseries import increments, latest_date
from cumulus.plans.feed_quality import valid_feed_rows
from cumulus.plans.reports import clean_cases, is_ship
from cumulus.plans.rules import POPULATION_OVERRIDES
from cumulus.sources.storage import run_folder
from cumulus.sources.tables import VERSION_ORDER
from cumulus.sources.writers import write_table

NEAR_KM = 500.0
#: Confirmed cases above which a country's outbreak counts as begun.
OUTBREAK_CASES = 100
CURVE_GROUPS = 6


def known_position(column: str) -> Column:
    """The greatest value of a coordinate, null and NaN aside."""
    return F.max(F.when(~F.isnan(column), F.col(column))).alias(column)


def regional_hotspots(feed: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Each region's new cases of the last week and those of all regions within ``km``.

    ``feed`` has parsed dates and positions.  Regions without a position are left out.
    """
    clean = clean_cases(feed, keep=["lat", "lon"]).repartition("country", "province")
    daily = clean.groupBy("country", "province", "date").agg(F.sum("confirmed").alias("confirmed"), known_position("lat"), known_position("lon"))
    changed = increments(daily, ["country", "province"], "date", ["confirmed"], names=["new_confirmed"])
    week = F.col("date") > F.date_sub(latest_date(clean), 7)
    regions = changed.groupBy("country", "province").agg(
        F.coalesce(F.sum(F.when(week, F.col("new_confirmed"))), F.lit(0).cast("long")).alias("week_cases"), F.max("lat").alias("lat"), F.max("lon").alias("lon")
    )
    # Written once, as both the sums and the result need the regions.
    folder = run_folder(feed.sparkSession, "regional_hotspots")
    write_table(regions.dropna(subset=["lat", "lon"]), folder)
    regions = feed.sparkSession.read.parquet(folder)
    counted = regions.select("lat", "lon", F.lit(1).cast("long").alias("nearby_regions"), F.col("week_cases").alias("nearby_cases"))
    near = sums_within(counted, km, ["nearby_regions", "nearby_cases"])
    return regions.join(near, ["lat", "lon"]).select("country", "province", "week_cases", "nearby_regions", "nearby_cases")


def reporting_vintages(feed: DataFrame) -> DataFrame:
    """Global totals of each report date as they stood after each day that brought reports for it.

    Each day's latest version of a region's report adds its difference to the version
    before, and the differences are summed up over the days.  No day is counted anew.
    """
    rows = valid_feed_rows(feed).where(~is_ship())
    key = ["province", "country", "date"]
    version = F.max(F.struct(*VERSION_ORDER)).alias("version")
    versions = rows.groupBy(*key, utc_date("loaded_at").alias("known_on")).agg(version)
    versions = versions.select(*key, "known_on", *[F.coalesce(f"version.{c}", F.lit(0)).alias(c) for c in ("confirmed", "deaths")])
    changes = []
    before = Window.partitionBy(*key).orderBy("known_on")
    for column in ("confirmed", "deaths"):
        changes.append((F.col(column) - F.lag(column, 1, 0).over(before)).alias(column))
    daily = sum_by(versions.select("date", "known_on", *changes), ["date", "known_on"], ["confirmed", "deaths"])
    known = Window.partitionBy("date").orderBy("known_on")
    return daily.select(
        "date",
        "known_on",
        *[F.sum(column).over(known).alias(column) for column in ("confirmed", "deaths")],
        F.when(F.row_number().over(known) > 1, F.col("confirmed")).alias("confirmed_change"),
    )


def days_to_double(days: list[int], counts: list[int]) -> list[int | None]:
    """For each day, the days since the latest one before with a count above 0 of at most half.

    Only days after which all counts were higher can be that day, so those are kept,
    with rising counts, and searched by halves.
    """
    found: list[int | None] = []
    lows: list[int] = []
    low_days: list[int] = []
    for day, count in zip(days, counts, strict=True):
        at = bisect_right(lows, count // 2)
        found.append(day - low_days[at - 1] if at else None)
        if count > 0:
            while lows and lows[-1] >= count:
                lows.pop()
                low_days.pop()
            lows.append(count)
            low_days.append(day)
    return found


def country_growth_curves(daily: DataFrame, cases: int = OUTBREAK_CASES) -> DataFrame:
    """Each country's course from the first day with over ``cases`` confirmed, with its doubling time."""

    def curve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        begun = (rows["confirmed"] > cases).to_numpy()
        first = int(begun.argmax()) if begun.any() else len(rows)
        days = pd.to_datetime(rows["date"]).to_numpy().astype("datetime64[D]").astype(int)
        doubling = pd.Series(days_to_double(days.tolist(), rows["confirmed"].tolist()), dtype="Int32")
        rows = rows.assign(day=days - days[min(first, len(rows) - 1)], doubling_days=doubling)
        return rows.loc[first:, ["country", "date", "day", "confirmed", "deaths", "doubling_days"]]

    schema = "country string, date date, day int, confirmed long, deaths long, doubling_days int"
    return daily.select("country", "date", "confirmed", "deaths").groupBy("country").applyInPandas(curve, schema)


def country_incidence(daily: DataFrame, population: DataFrame, days: int = 7) -> DataFrame:
    """New cases of the last ``days`` calendar days per 100,000 people, for every country and date."""
    span = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    summed = daily.select("country", "date", F.sum("new_cases").over(span).alias("new_cases_7d"))
    joined = apply_overrides(enrich(summed, population, "country"), POPULATION_OVERRIDES, "country", "population")
    return joined.select("*", rate("new_cases_7d", "population", per=100_000, zero_over_zero=None).alias("incidence_7d"))


def country_curve_groups(daily: DataFrame, groups: int = CURVE_GROUPS) -> DataFrame:
    """Group countries by when their new cases fell, month by month, whatever their number.

    A curve holds each month's part of the country's new cases.  Returns the group and
    the distance from the group's mean curve; countries without new cases are absent.
    """
    months = daily.groupBy("country", F.trunc("date", "month").alias("month")).agg(F.sum("new_cases").alias("cases"))
    span = F.sequence(months.select(F.min("month")).scalar(), months.select(F.max("month")).scalar(), F.expr("interval 1 month"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias("by_month")
    totals = months.groupBy("country").agg(by_month, F.sum("cases").alias("total")).where("total > 0").withColumn("months", span)
    curve = F.transform("months", lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0)) / F.col("total"))
    grouped = group_vectors(totals.select("country", curve.alias("curve")), "country", "curve", groups)
    return grouped.select("country", F.col("group").alias("group_id"), "distance")
