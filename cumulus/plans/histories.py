"""Region histories that daily figures can be trusted on, and the phases of their outbreaks."""

from __future__ import annotations

from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.cleaning import replace_values
from cumulus.operators.timeseries import latest_date
from cumulus.plans.feed_quality import valid_feed_rows
from cumulus.plans.reports import is_ship
from cumulus.plans.rules import COUNTRY_ALIASES
from cumulus.sources.tables import VERSION_ORDER

#: Shortest phase of an outbreak, in weeks, and what each phase costs beside its errors.
PHASE_WEEKS = 4
PHASE_COST = 2.0
# Costs that differ by less are equal.
_SAME = 1e-9


def never_falling(values: list[int]) -> list[int]:
    """The highest series that never falls and is nearest to ``values`` in absolute differences.

    Goes from the last value to the first.  The heap holds the levels at which one
    more step up would cost more; its top is the highest level that costs least so far.
    """
    levels: list[int] = []
    highest = []
    for value in reversed(values):
        heappush(levels, value)
        if levels[0] < value:
            heapreplace(levels, value)
        highest.append(levels[0])
    out: list[int] = []
    for level in reversed(highest):
        out.append(max(level, out[-1]) if out else level)
    return out


def daily_values(days: np.ndarray, values: np.ndarray, every: np.ndarray) -> np.ndarray:
    """A never falling value for each of the days ``every``, from those known on some days.

    Missing days lie on a straight line between their neighbours, rounded down; days
    before the first known one have 0, and days after the last one its value.
    """
    if not len(days):
        return np.zeros(len(every), np.int64)
    known = np.array(never_falling(values.tolist()), np.int64)
    left = np.searchsorted(days, every, side="right") - 1
    right = np.minimum(left + 1, len(days) - 1)
    left_or_first = np.maximum(left, 0)
    width = np.maximum(days[right] - days[left_or_first], 1)
    # The quotient and the rest are multiplied apart, as their product may not fit.
    whole, rest = np.divmod(known[right] - known[left_or_first], width)
    passed = every - days[left_or_first]
    return np.where(left < 0, 0, known[left_or_first] + whole * passed + rest * passed // width)


def repaired_case_history(feed: DataFrame) -> DataFrame:
    """One row per region and calendar date with cumulative counts that never fall.

    Null and negative counts are left out, the latest version of each report counts,
    and falling counts are replaced with as little change as possible.  The history
    reaches from a region's first report to the feed's last date.  ``reported`` tells
    whether the region sent anything for the date.
    """
    rows = valid_feed_rows(feed).where(~is_ship())
    rows = rows.withColumns({"province": F.coalesce("province", F.lit("")), "country": replace_values(F.col("country"), COUNTRY_ALIASES)})
    counts = ["confirmed", "deaths"]
    latest = [F.max(F.when(F.col(c) >= 0, F.struct(*VERSION_ORDER))).getField(c) for c in counts]
    # All rows of a region are brought together once, for its reports and its history.
    reports = rows.repartition("country", "province").groupBy("country", "province", "date").agg(*[F.coalesce(top, F.lit(-1)).alias(c) for c, top in zip(counts, latest, strict=True)])
    reports = reports.select("country", "province", F.unix_date("date").alias("day"), *counts, F.unix_date(latest_date(rows)).alias("last_day"))

    def repair(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("day")
        days = region["day"].to_numpy()
        every = np.arange(days[0], region["last_day"].iloc[0] + 1)
        out = {"country": region["country"].iloc[0], "province": region["province"].iloc[0], "day": every}
        for column in counts:
            known = region[column].to_numpy() >= 0
            out[column] = daily_values(days[known], region[column].to_numpy()[known], every)
        for column, new in zip(counts, ("new_cases", "new_deaths"), strict=True):
            out[new] = np.diff(out[column], prepend=out[column][:1])
        return pd.DataFrame(out | {"reported": np.isin(every, days)})

    schema = "country string, province string, day int, confirmed long, deaths long, new_cases long, new_deaths long, reported boolean"
    repaired = reports.groupBy("country", "province").applyInPandas(repair, schema)
    return repaired.select("country", "province", F.date_from_unix_date("day").alias("date"), *repaired.columns[3:])


def best_phases(y: np.ndarray, shortest: int = PHASE_WEEKS, cost: float = PHASE_COST) -> list[int]:
    """Cut a series into phases that straight lines fit best; returns where each begins.

    A phase costs ``cost`` and the squared differences from its line.  Among divisions
    of equal cost, the one with fewest phases counts, then the one that begins earliest.
    """
    n = len(y)
    x = np.arange(n)
    sums = np.cumsum(np.insert(np.stack([x, y, x * x, y * y, x * y]), 0, 0, axis=1), axis=1)
    costs = np.append(0.0, np.full(n, np.inf))
    best: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        first = np.arange(0, end - shortest + 1)
        length = end - first
        sx, sy, sxx, syy, sxy = sums[:, end, None] - sums[:, first]
        errors = syy - sy**2 / length - (sxy - sx * sy / length) ** 2 / (sxx - sx**2 / length)
        totals = costs[first] + cost + np.maximum(errors, 0)
        equal = np.flatnonzero(totals < totals.min() + _SAME).tolist()
        start = min(equal, key=lambda at: (len(best[at]), [*best[at], at]))
        costs[end], best[end] = totals[start], [*best[start], start]
    return best[n]


def case_change_points(history: DataFrame) -> DataFrame:
    """The phases of each region's outbreak, with the factor by which weekly cases grew in them.

    Weeks are counted back from the history's last date.  Regions with fewer whole
    weeks than the shortest phase are absent.
    """
    week = F.floor(F.datediff(latest_date(history), "date") / 7).cast("int")
    weeks = history.groupBy("country", "province", week.alias("weeks_ago")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("new_cases").alias("cases"), F.unix_date(F.min("date")).alias("first_day")
    )

    def phases(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("first_day")
        first_day, cases = region["first_day"].to_numpy(), region["cases"].to_numpy()
        y = np.log1p(cases)
        starts = best_phases(y)
        ends = [*starts[1:], len(y)]
        slopes = [np.polyfit(np.arange(b - a), y[a:b], 1)[0] for a, b in zip(starts, ends, strict=False)]
        return pd.DataFrame(
            {
                "country": region["country"].iloc[0],
                "province": region["province"].iloc[0],
                "phase": np.arange(1, len(starts) + 1),
                "first": first_day[starts],
                "last": [first_day[b - 1] + 6 for _, b in zip(starts, ends, strict=False)],
                "new_cases": [cases[a:b].sum() for a, b in zip(starts, ends, strict=False)],
                "weekly_factor": np.exp(slopes),
            }
        )

    schema = "country string, province string, phase int, first int, last int, new_cases long, weekly_factor double"
    found = weeks.where("days = 7").groupBy("country", "province").applyInPandas(phases, schema)
    dates = [F.date_from_unix_date(day).alias(name) for day, name in (("first", "start_date"), ("last", "end_date"))]
    return found.select("country", "province", "phase", *dates, "new_cases", "weekly_factor")
