"""Outbreak datasets and the operators behind them against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cumulus import jobs
from cumulus.operators.clustering import group_vectors
from cumulus.operators.spatial import sums_within
from cumulus.plans.outbreaks import days_to_double
from cumulus.plans.suite import SUITE


def ground_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (la, lo), (lb, lp) = (tuple(map(math.radians, place)) for place in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_sums_within_equal_all_pairs(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(rng.gauss(10, 3), rng.gauss(179.9, 4)) for _ in range(250)]  # crowded, over the 180th meridian
    places = [(la, (lo + 180) % 360 - 180) for la, lo in places]
    places += [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (89.0, -170.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (0.0, 0.0)]
    rows = [(la, lo, 1, i) for i, (la, lo) in enumerate(places)]
    for km in (50.0, 500.0, 3000.0):
        found = sums_within(spark.createDataFrame(rows, "lat double, lon double, n long, cases long"), km, ["n", "cases"]).collect()
        expected = {}
        for place in set(places):
            near = [i for i, other in enumerate(places) if ground_km(place, other) <= km]
            expected[place] = (len(near), sum(near))
        assert {(row["lat"], row["lon"]): (row["n"], row["cases"]) for row in found} == expected
    assert sums_within(spark.createDataFrame([], "lat double, lon double, n long"), 500.0, ["n"]).count() == 0


def test_days_to_double_equal_a_search_back():
    rng = random.Random(4)
    for _ in range(300):
        days = sorted(rng.sample(range(60), rng.randint(1, 30)))
        counts = [rng.choice([0, 1, 2, 3, 7, 8, 16, 40, 2**60, -3]) for _ in days]
        expected = []
        for i, (day, count) in enumerate(zip(days, counts, strict=True)):
            halves = [days[j] for j in range(i) if 0 < counts[j] and 2 * counts[j] <= count]
            expected.append(day - halves[-1] if halves else None)
        assert days_to_double(days, counts) == expected


def check_groups(vectors: dict[str, list[float]], found: dict[str, tuple[int, float]]) -> float:
    """No vector may be nearer to another group's mean; returns the sum of squared distances."""
    groups = {group for group, _ in found.values()}
    assert groups == set(range(1, len(groups) + 1)) and set(found) == set(vectors)
    means = {g: np.mean([vectors[key] for key, (group, _) in found.items() if group == g], axis=0) for g in groups}
    for key, (group, distance) in found.items():
        away = {g: float(np.linalg.norm(np.array(vectors[key]) - mean)) for g, mean in means.items()}
        assert abs(away[group] - distance) < 1e-6 and distance <= min(away.values()) + 1e-6
    return sum(distance**2 for _, distance in found.values())


@pytest.mark.parametrize("different, rows", [(40, 60), (6, 20), (3, 9), (1, 4), (7, 7)])
def test_vectors_are_in_their_nearest_group(spark, different, rows):
    rng = random.Random(different)
    kinds = [[rng.random() for _ in range(5)] for _ in range(different)]
    vectors = {f"v{i:02}": kinds[i % different] for i in range(rows)}
    df = spark.createDataFrame(list(vectors.items()), "name string, curve array<double>").repartition(3)
    found = {row["name"]: (row["group"], row["distance"]) for row in group_vectors(df, "name", "curve", 6).collect()}
    check_groups(vectors, found)
    assert len({group for group, _ in found.values()}) == min(6, different)
    assert {row["name"]: (row["group"], row["distance"]) for row in group_vectors(df.repartition(5), "name", "curve", 6).collect()} == found


def test_curve_groups_beat_equal_parts(spark, sf001):
    daily = jobs.country_daily(spark, sf001).toPandas()
    daily["month"] = daily["date"].map(lambda day: day.year * 12 + day.month)
    table = daily.pivot_table(index="country", columns="month", values="new_cases", aggfunc="sum", fill_value=0)
    table = table[table.sum(axis=1) > 0]
    table = table.div(table.sum(axis=1), axis=0)
    vectors = {country: row.tolist() for country, row in table.iterrows()}
    found = {row["country"]: (row["group_id"], row["distance"]) for row in jobs.country_curve_groups(spark, sf001).collect()}
    total = check_groups(vectors, found)
    order = sorted(vectors, key=lambda country: (np.dot(vectors[country], range(table.shape[1])), country))
    parts = [np.array([vectors[country] for country in part]) for part in np.array_split(order, 6)]
    assert total <= sum(((part - part.mean(axis=0)) ** 2).sum() for part in parts)


def test_questions_see_all_datasets_and_leave_the_callers_views(spark, sf001):
    spark.range(3).createOrReplaceTempView("day_wise")
    for name in SUITE:
        assert jobs.sql_over_reports(spark, sf001, f"SELECT * FROM {name.upper()}").columns
    days = jobs.sql_over_reports(spark, sf001, "SELECT count(*) AS n FROM day_wise").first()["n"]
    assert days == jobs.day_wise(spark, sf001).count()
    assert spark.table("day_wise").count() == 3
    spark.catalog.dropTempView("day_wise")
