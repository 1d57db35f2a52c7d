"""Repaired histories and outbreak phases against exhaustive searches on short made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np

from cumulus import jobs
from cumulus.plans.histories import best_phases, case_change_points, never_falling, repaired_case_history
from cumulus.sources.schemas import CASE_FEED_SCHEMA


def test_never_falling_equals_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        values = [rng.randint(0, 4) for _ in range(rng.randint(1, 6))]
        series = list(itertools.combinations_with_replacement(range(5), len(values)))
        cost = {s: sum(abs(a - b) for a, b in zip(s, values, strict=True)) for s in series}
        best = [s for s in series if cost[s] == min(cost.values())]
        assert never_falling(values) == [max(level) for level in zip(*best, strict=True)]


def plain_phases(y: list[float]) -> list[int]:
    """Every division of a series, the best one by cost, number of phases and starts."""

    def error(part: list[float]) -> float:
        x = range(len(part))
        return float(np.square(np.array(part) - np.polyval(np.polyfit(x, part, 1), x)).sum())

    found = []
    for n in range(1, len(y) // 4 + 1):
        for cuts in itertools.combinations(range(4, len(y) - 3), n - 1):
            starts = [0, *cuts]
            ends = [*cuts, len(y)]
            if all(b - a >= 4 for a, b in zip(starts, ends, strict=True)):
                found.append((round(2 * n + sum(error(y[a:b]) for a, b in zip(starts, ends, strict=True)), 7), n, starts))
    return min(found)[2] if found else []


def test_phases_equal_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(60):
        y = [math.log1p(rng.choice([0, 0, 5, 50, 500, 5000])) for _ in range(rng.randint(1, 16))]
        assert best_phases(np.array(y)) == plain_phases(y)
    assert best_phases(np.zeros(30)) == [0]


def feed(spark, rows):
    """Made-up reports: province, country, date, confirmed, deaths, day of arrival."""
    full = [(p, c, None, None, d, n, m, None, None, t, dt.datetime(2020, 3, t)) for p, c, d, n, m, t in rows]
    return spark.createDataFrame(full, CASE_FEED_SCHEMA)


def test_history_has_every_date_and_never_falls(spark):
    rows = [
        (None, "Mainland China", "1/1/20", 10, None, 1),
        ("", "China", "1/1/20", None, 1, 2),
        (None, "China", "1/4/20", 20, -5, 1),
        (None, "China", "1/4/20", 20, -5, 1),
        (None, "China", "1/5/20", 5, 3, 1),
        (None, "China", "1/6/20", 25, 3, 1),
        ("Diamond Princess", "China", "2/1/20", 9, 9, 1),
        ("x", "Bland", "1/7/20", None, None, 1),
    ]
    found = defaultdict(list)
    for row in sorted(repaired_case_history(feed(spark, rows)).collect(), key=lambda row: row["date"]):
        found[row["country"]].append((row["date"].day, *row[3:]))
    assert found == {
        "China": [
            (1, 10, 1, 0, 0, True),
            (2, 13, 1, 3, 0, False),
            (3, 16, 2, 3, 1, False),
            (4, 20, 2, 4, 0, True),
            (5, 20, 3, 0, 1, True),
            (6, 25, 3, 5, 0, True),
            (7, 25, 3, 0, 0, False),
        ],
        "Bland": [(7, 0, 0, 0, 0, True)],
    }


def test_phases_cover_all_whole_weeks(spark, sf001):
    history = jobs.repaired_case_history(spark, sf001)
    first = {(r["country"], r["province"]): r["d"] for r in history.groupBy("country", "province").agg({"date": "min"}).toDF("country", "province", "d").collect()}
    last = history.agg({"date": "max"}).first()[0]
    regions = defaultdict(list)
    for row in sorted(case_change_points(history).collect(), key=lambda row: row["phase"]):
        regions[row["country"], row["province"]].append(row)
    assert set(regions) == {region for region, day in first.items() if (last - day).days + 1 >= 28}
    for region, phases in regions.items():
        assert [row["phase"] for row in phases] == list(range(1, len(phases) + 1))
        assert phases[-1]["end_date"] == last and 0 <= (phases[0]["start_date"] - first[region]).days < 7
        for row, following in itertools.pairwise(phases):
            assert following["start_date"] - row["end_date"] == dt.timedelta(days=1)
        assert all((row["end_date"] - row["start_date"]).days >= 27 for row in phases)
