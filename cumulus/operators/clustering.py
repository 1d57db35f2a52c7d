"""Deterministic grouping of vectors around means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.storage import run_folder

# Values are rounded to this unit, so that sums are exact and don't depend on the
# order in which tasks deliver them.
_UNIT = 2.0**-40


def _distance(vector: str, mean: list[float]) -> Column:
    """The squared distance between an array column and a fixed vector."""
    squares = F.zip_with(vector, F.array(*map(F.lit, mean)), lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def _nearest(rows: DataFrame, means: list[list[float]]) -> DataFrame:
    """Add each row's nearest mean, from 1, and the distance; the first of equals counts."""
    best = F.array_min(F.array(*[F.struct(_distance("vector", mean).alias("square"), F.lit(i + 1).alias("group")) for i, mean in enumerate(means)]))
    return rows.withColumn("best", best).select(*rows.columns, "best.group", F.sqrt("best.square").alias("distance"))


def _means(rows: DataFrame, groups: int) -> list[list[float] | None]:
    """The mean vector of each group; None for one without members."""
    values = rows.select("group", F.posexplode("vector").alias("place", "value"))
    sums = values.groupBy("group", "place").agg(F.sum((F.col("value") / _UNIT).cast("long")).alias("sum"), F.count(F.lit(1)).alias("n"))
    found: dict[int, dict[int, float]] = {}
    for group, place, total, n in sums.collect():
        found.setdefault(group, {})[place] = total * _UNIT / n
    return [[mean[place] for place in sorted(mean)] if (mean := found.get(group)) else None for group in range(1, groups + 1)]


def group_vectors(df: DataFrame, key: str, vector: str, groups: int) -> DataFrame:
    """Put rows into ``groups`` groups so that none is nearer to another group's mean.

    Starts from equal parts of the rows ordered by the centre of gravity of their
    vectors, and moves rows to their nearest mean until the means stay.  Each step
    lowers the sum of squared distances, so the result is never worse than the start.
    With fewer different vectors than groups, each gets its own group.  Vectors have
    equal lengths and values of at most a few thousand.  Only the means pass through
    Spark's driver.  Returns ``key, group, distance``, groups numbered from 1.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "group_vectors")
    df.select(F.col(key).alias("key"), F.transform(vector, lambda x: F.rint(x / _UNIT) * _UNIT).alias("vector")).write.parquet(folder)
    rows = spark.read.parquet(folder)

    different = [row[0] for row in rows.select("vector").distinct().orderBy("vector").limit(groups + 1).collect()]
    if len(different) <= groups:
        means = different
    else:
        moments = F.aggregate(F.transform("vector", lambda x, i: x * i), F.lit(0.0), lambda total, x: total + x)
        weight = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x)
        order = Window.orderBy(F.try_divide(moments, weight), "key")
        means = _means(rows.withColumn("group", F.ntile(groups).over(order)), groups)
    while different:
        assigned = _nearest(rows, means)
        moved = _means(assigned, len(means))
        empty = [i for i, mean in enumerate(moved) if mean is None]
        # A group that lost its members starts again from a row far from its mean.
        far = assigned.orderBy(F.desc("distance"), "key").limit(len(empty)).collect() if empty else []
        for i, row in zip(empty, far, strict=True):
            moved[i] = row["vector"]
        if moved == means:
            break
        means = moved
    found = _nearest(rows, means) if different else rows.select("*", F.lit(1).alias("group"), F.lit(0.0).alias("distance"))
    return found.select(F.col("key").alias(key), "group", "distance")
