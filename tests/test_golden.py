"""A small hand-made feed with known answers for the edge rules.

The counts and the feed itself are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cumulus import jobs

GOLDEN = [
    ("Hubei", "Mainland China", "3/1/20", 100, 2, 10),
    ("Hubei", "Mainland China", "3/2/20", 150, 5, 20),
    ("Hubei", "China", "3/8/20", 140, 3, 60),
    ("Hubei", "China", "3/9/20", 200, 6, 90),
    ("Beijing", "China", "3/1/20", 10, 0, 0),
    ("Beijing", "China", "3/2/20", 10, 0, None),
    ("Beijing", "China", "3/8/20", 15, 1, 5),
    ("Beijing", "China", "3/9/20", 20, 1, 10),
    (None, "US", "3/1/20", 0, 0, 0),
    (None, "US", "3/2/20", 0, 0, 0),
    (None, "US", "3/8/20", 300, 0, 0),
    (None, "US", "3/9/20", 800, 1, 0),
    (None, "Albania", "3/2/20", 5, 0, 0),
    (None, "Albania", "3/9/20", 5, 0, 5),
    (None, "Fiji", "3/2/20", 0, 0, 0),
    (None, "Fiji", "3/9/20", 0, 0, 0),
    (None, "Sao Tome and Principe", "3/2/20", 1, 0, 0),
    (None, "Sao Tome and Principe", "3/9/20", 4, 0, 1),
    (None, "Yemen", "3/8/20", 0, 0, 0),
    (None, "Yemen", "3/9/20", 7, 0, 0),
    ("Grand Princess", "US", "3/9/20", 21, 1, 0),
    ("Diamond Princess", "Canada", "3/2/20", 1, 0, 0),
    (None, "Diamond Princess", "3/2/20", 705, 6, 10),
    (None, "MS Zaandam", "3/9/20", 9, 2, 0),
]

POPULATION = [("China", 1439323776), ("Albania", 2877797), ("Fiji", 896445), ("Yemen", 29825964)]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("golden"))
    ts = dt.datetime(2020, 3, 10, 4, 0, 0)
    feed = [(p, c, None, None, t, a, b, r, "X", 1, ts) for p, c, t, a, b, r in GOLDEN]
    spark.createDataFrame(
        feed,
        "province string, country string, lat double, lon double, date string, confirmed long, deaths long, "
        "recovered long, who_region string, batch_id long, loaded_at timestamp",
    ).write.parquet(f"{d}/case_feed.parquet")
    pop = [(c, n, "0 %", 0, 0, 0, None, "N.A.", "N.A.", "N.A.", "0 %") for c, n in POPULATION]
    spark.createDataFrame(
        pop,
        "country string, population long, yearly_change string, net_change long, density long, land_area long, "
        "migrants long, fert_rate string, med_age string, urban_pop string, world_share string",
    ).write.parquet(f"{d}/population.parquet")
    return d


def test_clean_and_ship_split(spark, golden):
    assert jobs.clean_cases(spark, golden).count() == 20
    assert jobs.ship_cases(spark, golden).count() == 4
    assert {r.province or r.country for r in jobs.ship_latest(spark, golden).collect()} == {"Grand Princess", "MS Zaandam"}


def test_country_daily_china(spark, golden):
    rows = jobs.country_daily(spark, golden).filter("country = 'China'").orderBy("date").collect()
    got = [(r.confirmed, r.deaths, r.recovered, r.active, r.new_cases, r.new_deaths, r.new_recovered) for r in rows]
    assert got == [(110, 2, 10, 98, 0, 0, 0), (160, 5, 20, 125, 50, 3, 10), (155, 4, 65, 86, 0, -1, 45),
                   (220, 7, 100, 113, 65, 3, 35)]


def test_day_wise(spark, golden):
    rows = jobs.day_wise(spark, golden).orderBy("date").collect()
    assert [(r.confirmed, r.new_cases, r.n_countries) for r in rows] == [(110, 0, 1), (166, 50, 3), (455, 300, 2),
                                                                         (1036, 575, 5)]
    assert [r.deaths_per_100_cases for r in rows] == [1.82, 3.01, 0.88, 0.77]
    assert [r.deaths_per_100_recovered for r in rows] == [20.0, 25.0, 6.15, 7.55]


def test_scorecard(spark, golden):
    rows = {r.country: r for r in jobs.country_wise(spark, golden).collect()}
    assert sorted(rows) == ["Albania", "China", "Fiji", "Sao Tome and Principe", "US"]
    us = rows["US"]
    assert us.deaths_per_100_cases == 0.12 and math.isinf(us.deaths_per_100_recovered) and math.isinf(us.week_pct_increase)
    assert us.cases_per_million == 2.0 and rows["China"].week_pct_increase == 37.5
    assert rows["Fiji"].week_pct_increase is None and rows["Fiji"].deaths_per_100_cases == 0.0
    assert rows["Sao Tome and Principe"].population is None and rows["Sao Tome and Principe"].cases_per_million is None


def test_epidemic_span_pairs_by_country(spark, golden):
    got = {r.country: (r.start_date, r.finish_date, r.days) for r in jobs.epidemic_span(spark, golden).collect()}
    d = dt.date
    assert got == {
        "Yemen": (d(2020, 3, 9), d(2020, 3, 10), 1),
        "US": (d(2020, 3, 8), d(2020, 3, 10), 2),
        "Sao Tome and Principe": (d(2020, 3, 2), d(2020, 3, 10), 8),
        "China": (d(2020, 3, 1), d(2020, 3, 10), 9),
        "Albania": (d(2020, 3, 2), None, None),
    }


def test_calendars_and_whole_feed_totals(spark, golden):
    cases = {r.date.day: r.value for r in jobs.calendar_new_cases(spark, golden).collect()}
    countries = {r.date.day: r.value for r in jobs.calendar_new_countries(spark, golden).collect()}
    totals = {r.date.day: (r.confirmed, r.deaths) for r in jobs.feed_daily_totals(spark, golden).collect()}
    assert cases == {1: None, 2: 56, 8: 289, 9: 581}
    assert countries == {1: None, 2: 2, 8: -1, 9: 3}
    assert totals == {1: (110, 2), 2: (872, 11), 8: (455, 4), 9: (1066, 11)}
