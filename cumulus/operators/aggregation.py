"""Aggregations over panels.  All of them have a partial (map-side) phase, so a
key holding a large share of the rows is collapsed in every task before
anything is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per ``keys``; sums keep the measure names."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def hierarchy_totals(df: DataFrame, path: Sequence[str], measures: Sequence[str], level: str = "level") -> DataFrame:
    """Subtotals along a hierarchy (e.g. country -> province).

    ``level`` is Spark's ``grouping_id()``: 0 for leaves, 1 for the first
    parent, 3 for the next, and so on up to the grand total.  Null values in
    ``path`` at a given level mark the rolled-up columns.
    """
    out = df.rollup(*path).agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id().cast("int").alias(level))
    return out.select(level, *path, *measures)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the greatest row by ``order``, nulls lowest.

    Ties in ``order`` are broken by the values themselves, so the result is
    deterministic.  Implemented as ``max(struct(...))``, which aggregates
    partially before the shuffle.
    """
    fields = list(order) + [v for v in values if v not in order and v not in keys]
    top = F.max(F.struct(*[F.col(c) for c in fields])).alias("_top")
    out = [k for k in keys if k not in values] + list(values)
    return df.groupBy(*keys).agg(top).select(*[F.col(c) if c in keys else F.col(f"_top.{c}").alias(c) for c in out])
