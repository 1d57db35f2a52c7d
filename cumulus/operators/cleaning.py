"""Row-level cleaning: splitting, aliases, null fills and derived counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """``c`` with whole values replaced through ``mapping``; others unchanged."""
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def active_count(confirmed: str = "confirmed", deaths: str = "deaths", recovered: str = "recovered") -> Column:
    """``confirmed - deaths - recovered``, 0 when any is null; may be negative."""
    return F.coalesce(F.col(confirmed) - F.col(deaths) - F.col(recovered), F.lit(0).cast("long"))


def apply_overrides(df: DataFrame, overrides: Mapping[str, int], key: str, column: str) -> DataFrame:
    """Overwrite ``column`` for the listed keys, whether or not it was null.

    The mapping is a literal map evaluated per row, so no join is needed.
    """
    if not overrides:
        return df
    lit_map = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
    value = F.coalesce(F.try_element_at(lit_map, F.col(key)).cast(df.schema[column].dataType), F.col(column))
    return df.withColumn(column, value)
