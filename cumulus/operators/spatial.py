"""Sums over everything within a distance on the sphere.

Positions become points in space, where the straight distance between two points
grows with the distance on the ground.  So there is no seam at the 180th meridian
and nothing special about the poles.

The points lie in cubes, and each cube is split into smaller ones.  For each point,
a cube that lies wholly inside the distance is added as one, a cube outside is left,
and only cubes on the edge are looked at in smaller pieces.  A crowded area thus
costs each point some edge cubes, not a pair for each of its neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import run_folder

EARTH_RADIUS_KM = 6371.0
#: Sizes of the cubes as parts of the largest ones, which are as wide as the distance.
SPLITS = (1, 8, 64)


def space_point(lat: str, lon: str) -> list[Column]:
    """``x, y, z`` of a position on a sphere of radius 1."""
    la, lo = F.radians(lat), F.radians(lon)
    return [(F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z")]


def _cube(size: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(axis) / size).alias(f"{prefix}{axis}") for axis in "xyz"]


def sums_within(places: DataFrame, km: float, values: list[str], lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each distinct position, the sums of ``values`` over all rows within ``km``, its own included.

    Returns ``lat, lon`` and the sums under the values' names.  Rows at one position
    are added up first.  Distances are exact to well below a metre.  Positions must
    not be null; an empty table gives an empty result.
    """
    spark = places.sparkSession
    folder = run_folder(spark, "sums_within")
    reach = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    sums = [F.sum(value).alias(value) for value in values]
    points = places.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon")).agg(*sums)
    points.select("*", *space_point("lat", "lon")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    def cubes(level: int) -> DataFrame:
        """The cubes of a level with their sums and the box that their points fill; single points at last."""
        above = _cube(reach / SPLITS[max(level - 1, 0)], "in_")
        if level == len(SPLITS):
            box = [F.col(axis).alias(f"{end}_{axis}") for axis in "xyz" for end in ("low", "high")]
            return points.select(*above, *[F.lit(0).alias(f"at_{axis}") for axis in "xyz"], *box, *values)
        box = [fold(axis).alias(f"{end}_{axis}") for axis in "xyz" for end, fold in (("low", F.min), ("high", F.max))]
        return points.groupBy(*above, *_cube(reach / SPLITS[level], "at_")).agg(*box, *sums)

    # The first cubes looked at are the 27 around each point.
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    front = points.select("lat", "lon", "x", "y", "z", *_cube(reach, "own_"))
    for axis in "xyz":
        front = front.withColumn("step", F.explode(step)).withColumn(f"in_{axis}", F.col(f"own_{axis}") + F.col("step"))
    front = front.select("lat", "lon", "x", "y", "z", "in_x", "in_y", "in_z")

    least = sum(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) ** 2 for a in "xyz")
    most = sum(F.greatest(F.col(f"high_{a}") - F.col(a), F.col(a) - F.col(f"low_{a}")) ** 2 for a in "xyz")
    found = []
    for level in range(len(SPLITS) + 1):
        met = front.join(cubes(level), ["in_x", "in_y", "in_z"]).select("*", least.alias("least"), most.alias("most"))
        near = met.where(F.col("least") <= reach**2).withColumn("whole", F.col("most") <= reach**2)
        near.select("lat", "lon", "x", "y", "z", *[F.col(f"at_{a}").alias(f"in_{a}") for a in "xyz"], *values, "whole").write.parquet(
            f"{folder}/near-{level}"
        )
        near = spark.read.parquet(f"{folder}/near-{level}")
        found.append(near.where("whole").groupBy("lat", "lon").agg(*sums))
        front = near.where("NOT whole").drop("whole", *values)
    total = found[0]
    for part in found[1:]:
        total = total.unionByName(part)
    return total.groupBy("lat", "lon").agg(*sums)
