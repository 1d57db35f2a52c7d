"""Time-series operators: increments, snapshots, period changes and spans.

A panel is a table keyed by entity and date.  Windows are always partitioned
by the entity key after the panel has been aggregated to one row per
(entity, date), so a window partition never holds more rows than there are
dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.numeric import clamp_min


def _window(keys: Sequence[str], order: str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(F.col(order))


def increments(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Sequence[str],
    names: Sequence[str] | None = None,
    first: int | None = None,
    clamp: Sequence[str] = (),
) -> DataFrame:
    """Add ``measure - previous measure`` per entity, ordered by ``order``.

    The previous row is the entity's previous present date, however far back.
    The first row gets ``first`` (null by default).  Measures listed in
    ``clamp`` have negative increments raised to 0.  With ``keys=[]`` the
    input must already be one row per date (a global series).
    """
    names = list(names) if names else [f"{m}_delta" for m in measures]
    w = _window(keys, order)
    cols = []
    for m, n in zip(measures, names):
        d = F.col(m) - F.lag(m).over(w)
        if first is not None:
            d = F.coalesce(d, F.lit(first).cast("long"))
        if m in clamp:
            d = clamp_min(d, 0)
        cols.append(d.alias(n))
    return df.select("*", *cols)


def _date_lit(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def latest_date(df: DataFrame, date: str = "date") -> Column:
    """The table-wide greatest ``date`` as a scalar subquery column."""
    return df.select(F.max(date)).scalar()


def latest_snapshot(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows at the table's greatest date (not each entity's own latest)."""
    return df.filter(F.col(date) == latest_date(df, date))


def period_change(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    days: int = 7,
    at: Column | None = None,
) -> DataFrame:
    """Per entity: ``value`` at date L and at exactly L - ``days``.

    L is the table's greatest date unless ``at`` is given.  Only entities
    with rows on both dates are returned, with columns ``<value>_now`` and
    ``<value>_before``.  Done as one conditional aggregate over the two
    dates, not a self-join.
    """
    L = at if at is not None else latest_date(df, date)
    before = F.date_sub(L, days)
    d = F.col(date)
    two = df.filter((d == L) | (d == before))
    agg = two.groupBy(*keys).agg(
        F.max(F.when(d == L, F.col(value))).alias(f"{value}_now"),
        F.max(F.when(d == before, F.col(value))).alias(f"{value}_before"),
        F.max(F.when(d == L, F.lit(1))).alias("_has_now"),
        F.max(F.when(d == before, F.lit(1))).alias("_has_before"),
    )
    return agg.filter(F.col("_has_now").isNotNull() & F.col("_has_before").isNotNull()).drop("_has_now", "_has_before")


def value_days_before(
    keys: Sequence[str], date: str, value: str, days: int
) -> tuple[Column, Column]:
    """``value`` of the same entity exactly ``days`` calendar days earlier.

    Returns (value, present) columns evaluated over a range window on the
    day number, so it shares the entity partitioning of other panel windows.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-days, -days)
    return F.first(F.col(value)).over(w), F.count(F.lit(1)).over(w) > 0


def activity_span(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    start_when: Column,
    rise_when: Column,
) -> DataFrame:
    """Per entity: first date where ``start_when`` holds and one day after the
    last date where ``rise_when`` holds (null if never), with the length in
    days.  Entities where ``start_when`` never holds are absent.  Pairing is
    by key, never by position."""
    span = df.groupBy(*keys).agg(
        F.min(F.when(start_when, F.col(date))).alias("start_date"),
        F.max(F.when(rise_when, F.col(date))).alias("_last_rise"),
    )
    return span.filter(F.col("start_date").isNotNull()).select(
        *keys,
        "start_date",
        F.date_add("_last_rise", 1).alias("finish_date"),
        F.datediff(F.date_add("_last_rise", 1), "start_date").cast("long").alias("days"),
    )


def as_of(df: DataFrame, keys: Sequence[str], date: str, values: Sequence[str], on_or_before) -> DataFrame:
    """Per entity, the row with the greatest ``date`` on or before a given day."""
    cutoff = _date_lit(on_or_before)
    top = F.max(F.struct(F.col(date), *[F.col(v) for v in values])).alias("_top")
    return (
        df.filter(F.col(date) <= cutoff)
        .groupBy(*keys)
        .agg(top)
        .select(*keys, F.col(f"_top.{date}").alias("as_of_date"), *[F.col(f"_top.{v}").alias(v) for v in values])
    )
