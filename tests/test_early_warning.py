"""Reproduction, surge warnings and withdrawn files against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from cumulus import jobs
from cumulus.operators.aggregation import latest_by
from cumulus.plans.early_warning import country_reproduction, region_surge_warning
from cumulus.plans.feed_quality import valid_feed_rows
from cumulus.plans.withdrawals import withdraw_files
from cumulus.sources.readers import read_case_feed
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.tables import FEED_KEY, LATEST_COLUMNS, VERSION_ORDER

LAST = dt.date(2021, 6, 30)
HISTORY = "country string, province string, date date, new_cases long"


def history(spark, regions: dict[tuple[str, str], list[int]]):
    """Daily new cases of each region up to the last day."""
    rows = [(*region, LAST - dt.timedelta(days=len(cases) - 1 - i), n) for region, cases in regions.items() for i, n in enumerate(cases)]
    return spark.createDataFrame(rows, HISTORY)


def test_reproduction_equals_the_plain_sum(spark):
    rng = random.Random(4)
    regions = {("A", ""): [0] * 3 + [rng.randint(0, 50) for _ in range(60)], ("A", "x"): [7] * 20, ("B", ""): [0] * 30 + [5]}
    found = {(r["country"], r["date"]): (r["new_cases_7d"], r["reproduction"]) for r in country_reproduction(history(spark, regions)).collect()}
    cases = defaultdict(int)
    for (country, _), values in regions.items():
        for i, n in enumerate(values):
            cases[country, LAST - dt.timedelta(days=len(values) - 1 - i)] += n
    assert found.keys() == cases.keys()
    raw = [k * math.exp(-k / 2.35) for k in range(1, 21)]

    def before(day, k):
        return day - dt.timedelta(days=k)

    for (country, day), (week, ratio) in found.items():
        days = [d for d in (before(day, k) for k in range(7)) if (country, d) in cases]
        pressure = sum(raw[k - 1] / sum(raw) * cases.get((country, before(d, k)), 0) for d in days for k in range(1, 21))
        assert week == sum(cases[country, d] for d in days)
        assert ratio == (pytest.approx(week / pressure) if pressure else None)


def test_surge_warning_learns_from_earlier_weeks_only(spark):
    rng = random.Random(5)
    regions = {("A", str(i)): [rng.choice([0, 1, 3, 9]) * (1 + d // 70 % 3) for d in range(420)] for i in range(12)}
    found = {(r["province"], r["week_end"]): r for r in region_surge_warning(history(spark, regions)).collect()}
    assert {end for _, end in found} == {LAST - dt.timedelta(weeks=k) for k in range(26)}
    for (province, end), row in found.items():
        at = 420 - (LAST - end).days
        now, later = (sum(regions["A", province][day - 7 : day]) for day in (at, at + 14))
        assert row["week_cases"] == now and 0 <= row["probability"] <= 1
        assert row["surged"] == (later >= 2 * now if at + 14 <= 420 else None)
    changed = {region: [*cases[:-7], *[99] * 7] for region, cases in regions.items()}
    for row in region_surge_warning(history(spark, changed)).where(f"week_end < '{LAST}'").collect():
        assert row["probability"] == found[row["province"], row["week_end"]]["probability"]


def test_surge_warning_beats_the_share_of_surges(spark, sf001):
    daily = jobs.repaired_case_history(spark, sf001)
    scored = [r for r in region_surge_warning(daily).collect() if r["surged"] is not None]
    weeks = defaultdict(lambda: defaultdict(int))
    rows = daily.select("country", "province", "date", "new_cases").collect()
    last = max(r["date"] for r in rows)
    for r in rows:
        weeks[r["country"], r["province"]][(last - r["date"]).days // 7] += r["new_cases"]
    past = [region[ago - 2] >= 2 * n for region in weeks.values() for ago, n in list(region.items()) if ago >= 28 and n > 0]
    share = sum(past) / len(past)
    assert sum((r["probability"] - r["surged"]) ** 2 for r in scored) < sum((share - r["surged"]) ** 2 for r in scored)


def test_short_history_has_warnings_too(spark):
    rows = region_surge_warning(history(spark, {("A", ""): [1] * 10})).collect()
    assert [(r["week_cases"], r["probability"], r["surged"]) for r in sorted(rows, key=lambda r: r["week_end"])] == [(3, 0.5, None), (7, 0.5, None)]
    assert region_surge_warning(spark.createDataFrame([], HISTORY)).count() == 0


def test_withdrawn_files_leave_no_trace(spark, odd, scratch):
    rows = valid_feed_rows(read_case_feed(spark, f"{odd}/case_feed.parquet"))
    withdrawn = rows.where("batch_id % 3 = 0").select("batch_id").distinct()
    stored = latest_by(rows, FEED_KEY, VERSION_ORDER, LATEST_COLUMNS)
    latest, changes = withdraw_files(stored, rows, withdrawn, f"{scratch}/first")
    expected = latest_by(rows.where("batch_id % 3 <> 0"), FEED_KEY, VERSION_ORDER, LATEST_COLUMNS)
    assert latest.exceptAll(expected).isEmpty() and expected.exceptAll(latest).isEmpty()
    assert {r["action"] for r in changes.select("action").distinct().collect()} == {"removed", "restored"}
    again, nothing = withdraw_files(latest, rows, withdrawn, f"{scratch}/second")
    assert nothing.isEmpty() and again.exceptAll(expected).isEmpty() and again.count() == expected.count()


def test_withdrawing_every_file_empties_the_table(spark, scratch):
    feed = spark.createDataFrame([(None, "A", None, None, "1/2/20", 1, 0, 0, None, 5, dt.datetime(2020, 1, 3))], CASE_FEED_SCHEMA)
    rows = valid_feed_rows(feed)
    latest, changes = withdraw_files(rows.select(*LATEST_COLUMNS), rows, rows.select("batch_id"), scratch)
    assert latest.count() == 0
    assert [(r["withdrawn_batch_id"], r["action"], r["new_batch_id"]) for r in changes.collect()] == [(5, "removed", None)]
