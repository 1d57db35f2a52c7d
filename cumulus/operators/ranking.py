"""Sorting and top-k.  Top-k never sorts the whole table: a global top-k
plans as ``TakeOrderedAndProject`` and a per-group top-k as a window with a
group limit applied before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(t).asc() for t in tiebreak]


def top_k(
    df: DataFrame,
    metric: str,
    k: int = 15,
    tiebreak: Sequence[str] = (),
    where: Column | None = None,
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (nulls excluded), ranked 1..k.

    Ties are broken by ``tiebreak`` ascending.  The limit runs first, so the
    rank window only ever sees ``k`` rows.
    """
    if where is not None:
        df = df.filter(where)
    order = _order(metric, tiebreak)
    best = df.filter(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    metric: str,
    k: int = 15,
    tiebreak: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Per group, the ``k`` rows with the largest ``metric`` (nulls excluded)."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(metric, tiebreak))
    ranked = df.filter(F.col(metric).isNotNull()).withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank) <= k)
