"""Feeds stored as folders, interrupted merges, clean and empty feeds, CSV layouts, and hand-worked reports.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cumulus import jobs
from cumulus.plans import reports
from cumulus.plans.feed_quality import valid_feed_rows
from cumulus.sources.readers import read_cases, read_population
from cumulus.sources.schemas import CASE_FEED_SCHEMA, POPULATION_SCHEMA
from cumulus.sources.tables import LatestVersionTable

T = dt.datetime(2020, 3, 9, 6)


def row(country, date, confirmed, recovered=0, region="West", province=None, batch=1):
    return (province, country, None, None, date, confirmed, 0, recovered, region, batch, T + dt.timedelta(days=batch))


ROWS = [
    row("Fiji", "3/1/20", 0), row("Fiji", "3/2/20", 4), row("Fiji", "3/4/20", 9, recovered=2),
    row("Peru", "3/2/20", 5, recovered=1, region="South"), row("Peru", "3/4/20", 5, region=None), row("Chad", "3/4/20", 0),
]


def write_feed(spark, folder, rows, parts=1):
    frame = spark.createDataFrame(rows, CASE_FEED_SCHEMA)
    frame.repartition(parts).write.parquet(f"{folder}/case_feed.parquet")
    return folder


def test_streams_read_a_feed_stored_as_a_folder(spark, scratch):
    folder = write_feed(spark, scratch, ROWS, parts=3)
    assert jobs.feed_upsert_stream(spark, folder).count() == len(ROWS)
    daily = jobs.country_daily_stream(spark, folder)
    assert sorted(daily.collect()) == sorted(jobs.country_daily(spark, folder).select(*daily.columns).collect())
    assert jobs.global_totals_stream(spark, folder).count() == 3


def test_streams_survive_a_feed_of_ships_alone(spark, scratch):
    folder = write_feed(spark, scratch, [row("MS Zaandam", "3/2/20", 5)])
    assert jobs.country_daily_stream(spark, folder).count() == 0
    assert jobs.global_totals_stream(spark, folder).count() == 0


def test_an_interrupted_merge_loses_no_row(spark, scratch, monkeypatch):
    feed = lambda rows: valid_feed_rows(spark.createDataFrame(rows, CASE_FEED_SCHEMA))
    table = LatestVersionTable(spark, f"{scratch}/latest")
    table.merge(feed(ROWS))
    late = feed([row("Cuba", "3/4/20", 7, batch=2)])

    write = LatestVersionTable._write

    def broken(self, rows, path, mode):
        if path == self.path:  # the old date is gone and the new one isn't there yet
            write(self, rows.filter("country = 'Cuba'"), path, mode)
            raise OSError("lost")
        write(self, rows, path, mode)

    monkeypatch.setattr(LatestVersionTable, "_write", broken)
    with pytest.raises(OSError, match="lost"):
        table.merge(late)
    monkeypatch.undo()
    again = LatestVersionTable(spark, f"{scratch}/latest")
    again.merge(late)
    assert again.read().count() == len(ROWS) + 1
    assert spark.read.schema(table.schema).parquet(table.pending).count() == 0


def test_quarantine_and_accepted_rows_are_the_whole_feed(spark, scratch):
    bad = [row(None, "3/4/20", 1), row("Fiji", "junk", 1)]
    for name, rows in (("clean", ROWS), ("mixed", ROWS + bad), ("empty", [])):
        folder = write_feed(spark, f"{scratch}/{name}", rows)
        found = jobs.feed_quarantine(spark, folder, f"{folder}/out").count()
        assert found == (2 if name == "mixed" else 0)
        if rows:
            assert spark.read.parquet(f"{folder}/out/outcome=accepted").count() + found == len(rows)


def test_repeated_population_country_fails_every_read(spark, scratch):
    names = POPULATION_SCHEMA.fieldNames()
    for name, countries in (("once", ["Fiji", "Peru"]), ("twice", ["Fiji", "Fiji"])):
        rows = [(country, 10, *[None] * (len(names) - 2)) for country in countries]
        spark.createDataFrame(rows, POPULATION_SCHEMA).write.parquet(f"{scratch}/{name}")
    assert read_population(spark, f"{scratch}/once").count() == 2
    for use in (lambda x: x.count(), lambda x: x.select("population").collect()):
        with pytest.raises(Exception, match="repeats a country"):
            use(read_population(spark, f"{scratch}/twice"))


def test_csv_files_of_one_layout_read_and_mixed_layouts_fail(spark, scratch):
    text = "Province/State,Country/Region,Date,Confirmed,Deaths,Recovered\n,Fiji,3/9/20,12.0,1,\n"
    other = "Date,Confirmed,Deaths,Recovered,Country/Region,Province/State\n3/9/20,7,0,0,Peru,\n"
    for name, texts in (("same", [text, text]), ("mixed", [text, other])):
        for i, content in enumerate(texts):
            spark.createDataFrame([(content.rstrip("\n"),)], "value string").coalesce(1).write.text(f"{scratch}/{name}/{i}")
    first = read_cases(spark, f"{scratch}/same/*", fmt="csv").first()
    assert tuple(first) == (None, "Fiji", dt.date(2020, 3, 9), 12, 1, None)
    with pytest.raises(Exception, match="(?i)header"):
        read_cases(spark, f"{scratch}/mixed/*", fmt="csv").collect()


def test_grid_and_matrix_hold_every_country_and_date(spark, scratch):
    folder = write_feed(spark, f"{scratch}/some", ROWS)
    grid = {(r["country"], r["date"].day): r["active"] for r in jobs.active_grid(spark, folder).collect()}
    assert len(grid) == 9 and grid["Fiji", 4] == 7 and grid["Peru", 1] is None and grid["Chad", 4] == 0
    matrix = {r["country"]: r["active_by_date"] for r in jobs.active_matrix(spark, folder).collect()}
    assert {(country, day.day): n for country, days in matrix.items() for day, n in days.items()} == grid
    empty = write_feed(spark, f"{scratch}/none", [])
    assert jobs.active_grid(spark, empty).count() == jobs.active_matrix(spark, empty).count() == 0


def test_recovery_lag_and_region_totals(spark, scratch):
    folder = write_feed(spark, scratch, ROWS)
    lags = {r["country"]: r["lag_days"] for r in jobs.country_recovery_lag(spark, folder).collect()}
    assert lags == {"Fiji": 2, "Peru": 0}
    totals = {(r["who_region"], r["date"].day): (r["confirmed"], r["active"]) for r in jobs.region_rollup_by_who_region(spark, folder).collect()}
    assert totals == {("West", 1): (0, 0), ("West", 2): (4, 4), ("South", 2): (5, 4), ("West", 4): (9, 7), (None, 4): (5, 5)}


def test_snapshot_as_of_an_earlier_date(spark, scratch):
    folder = write_feed(spark, scratch, ROWS)
    found = {r["country"]: (r["as_of_date"].day, r["confirmed"]) for r in jobs.country_snapshot_asof(spark, folder, "2020-03-03").collect()}
    assert found == {"Fiji": (2, 4), "Peru": (2, 5)}


def test_scorecard_equals_snapshot_and_weekly_change_with_one_feed_scan(spark, sf001):
    daily = jobs.country_daily(spark, sf001)
    population = jobs.read_population_lookup(spark, sf001)
    apart = reports.country_wise(reports.country_per_capita(reports.country_snapshot(daily), population), reports.weekly_change(daily))
    found = jobs.country_wise(spark, sf001)
    assert found.columns == apart.columns and sorted(map(str, found.collect())) == sorted(map(str, apart.collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # the feed and the population lookup
