"""Lookups against dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(df: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``dim`` onto ``df`` by key; unmatched rows get nulls (left join).

    Spark broadcasts the dimension when its size in bytes allows.
    """
    return df.join(dim, key, how)
