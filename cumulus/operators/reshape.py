"""Reshaping: wide to long, long to matrix, and literal rows appended."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long_form(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | Mapping[str, str],
    variable: str = "variable",
    value: str = "value",
    value_type: str | None = None,
) -> DataFrame:
    """Melt wide columns into (ids, variable, value) rows, keeping nulls.

    ``values`` may map column names to the labels written in ``variable``.
    Mixed numeric types widen (or cast to ``value_type``).  Plans as a
    shuffle-free ``Expand``.
    """
    labels = dict(values) if isinstance(values, Mapping) else {v: v for v in values}
    cols = []
    for name, label in labels.items():
        c = F.col(name)
        if value_type:
            c = c.cast(value_type)
        cols.append(c.alias(label))
    wide = df.select(*ids, *cols)
    return wide.unpivot(list(ids), [F.col(f"`{label}`") for label in labels.values()], variable, value)
