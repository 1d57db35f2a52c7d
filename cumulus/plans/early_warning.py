"""How fast outbreaks spread, and which regions may see a surge next.

Both read the repaired daily history, which has one row per region and date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.timeseries import latest_date

#: Days between a case and those it causes: the longest, and the scale of their spread.
GENERATION_DAYS = 20
GENERATION_SCALE = 2.35

#: A surge is this many times the weekly cases, this many weeks later.
SURGE_FACTOR = 2
SURGE_WEEKS = 2
#: The weeks at the end of the history that get warnings; earlier ones are learned from.
WARNED_WEEKS = 26
#: Weeks of the wider group that count beside those of a group of alike weeks.
GROUP_PRIOR = 30


def generation_weights() -> list[float]:
    """The chance that a case follows the one that caused it by 1, 2, ... days."""
    shares = [k * math.exp(-k / GENERATION_SCALE) for k in range(1, GENERATION_DAYS + 1)]
    return [share / sum(shares) for share in shares]


def country_reproduction(history: DataFrame) -> DataFrame:
    """How many new cases one case leads to, per country and date, over seven days.

    New cases are divided by those that earlier cases would cause if each caused one.
    A country's dates have no gaps, as each region's history reaches the last date.
    """
    by_date = Window.partitionBy("country").orderBy("date")
    week = by_date.rowsBetween(-6, 0)
    daily = history.groupBy("country", "date").agg(F.sum("new_cases").alias("new_cases"))
    caused = [F.lag("new_cases", k, 0).over(by_date) * F.lit(weight) for k, weight in enumerate(generation_weights(), 1)]
    pressed = daily.select("country", "date", "new_cases", sum(caused[1:], caused[0]).alias("pressure"))
    sums = pressed.select("country", "date", F.sum("new_cases").over(week).alias("new_cases_7d"), F.sum("pressure").over(week).alias("pressure"))
    ratio = F.when(F.col("pressure") > 0, F.col("new_cases_7d") / F.col("pressure"))
    return sums.select("country", "date", "new_cases_7d", ratio.alias("reproduction"))


def _growth(now: str, before: str) -> Column:
    """The change between two weeks in steps of half a doubling, at most four doublings."""
    steps = F.round(2 * F.log2((F.col(now) + 1) / (F.col(before) + 1)))
    return F.greatest(F.least(steps, F.lit(8)), F.lit(-8)).cast("int")


def region_weeks(history: DataFrame) -> DataFrame:
    """Weekly cases of each region, counted back from the last date, and whether they surged.

    ``surged`` is null where the history ends before the outcome.  ``size``, ``growth``
    and ``earlier_growth`` describe a week by itself and the two weeks before it.
    """
    last = latest_date(history)
    ago = F.floor(F.datediff(last, "date") / 7).cast("int")
    weeks = history.groupBy("country", "province", ago.alias("weeks_ago")).agg(F.sum("new_cases").alias("week_cases"))
    by_week = Window.partitionBy("country", "province").orderBy(F.desc("weeks_ago"))
    before = [F.lag("week_cases", k, 0).over(by_week).alias(f"before_{k}") for k in (1, 2)]
    later = F.lead("week_cases", SURGE_WEEKS).over(by_week)
    seen = weeks.select("*", *before, (later >= SURGE_FACTOR * F.col("week_cases")).alias("surged")).where("week_cases > 0")
    return seen.select(
        "country",
        "province",
        "weeks_ago",
        F.date_sub(last, 7 * F.col("weeks_ago")).alias("week_end"),
        "week_cases",
        "surged",
        F.least(F.floor(F.log2("week_cases")), F.lit(12)).cast("int").alias("size"),
        _growth("week_cases", "before_1").alias("growth"),
        _growth("before_1", "before_2").alias("earlier_growth"),
    )


def region_surge_warning(history: DataFrame) -> DataFrame:
    """The chance that a region's weekly cases at least double within two weeks.

    Earlier weeks of all regions are grouped by their size, then also by their growth,
    then by the growth before.  A week's chance is the share of surges in its narrowest
    group, drawn towards that of the wider one where the group is small.  Groups hold
    whole counts, so the same input gives the same chances; their number is fixed by the
    steps of size and growth, so they can be sent to all tasks.
    """
    weeks = region_weeks(history)
    levels = ["size", "growth", "earlier_growth"]
    learned = weeks.where(F.col("weeks_ago") >= WARNED_WEEKS + SURGE_WEEKS)
    overall = learned.agg(F.avg(F.col("surged").cast("int"))).scalar()
    scored = weeks.where(F.col("weeks_ago") < WARNED_WEEKS).withColumn("probability", F.coalesce(overall, F.lit(0.5)))
    for depth in range(1, len(levels) + 1):
        groups = learned.groupBy(*levels[:depth]).agg(F.count("surged").alias("n"), F.count_if("surged").alias("surges"))
        share = (F.col("surges") + GROUP_PRIOR * F.col("probability")) / (F.col("n") + GROUP_PRIOR)
        scored = scored.join(F.broadcast(groups), levels[:depth], "left").withColumn("probability", F.coalesce(share, "probability")).drop("n", "surges")
    return scored.select("country", "province", "week_end", "week_cases", "probability", "surged")
