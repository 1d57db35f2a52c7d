"""Approximate aggregates for very large feeds: HyperLogLog++ distinct
counts and Greenwald-Khanna quantiles, both merged from per-task sketches so
no group is ever gathered into one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_where(entity: Column, pred: Column, rsd: float = 0.01) -> Column:
    """Estimated number of distinct ``entity`` values on rows where ``pred``
    holds; ``rsd`` is the relative standard deviation of the estimate."""
    return F.approx_count_distinct(F.when(pred, entity), rsd)


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: (quantile, value), value an input value whose
    rank is within ``n / accuracy`` of the exact rank; null on empty input."""
    qs = [float(q) for q in quantiles]
    sketch = df.filter(F.col(column).isNotNull()).agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    exploded = sketch.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "quantile"), "v")
    return exploded.select("quantile", F.try_element_at("v", F.col("i") + 1).alias("value"))
