"""Splitting a table into ranges of a numeric key, the same way on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges made at most; their bounds travel in the query plan.
MOST_RANGES = 20_000
_PER_RANGE = 16


def range_bounds(keys: DataFrame, key: str, rows: int) -> list[int]:
    """Lower bounds of the second and later ranges of about ``rows`` rows.

    They are taken from the keys with the smallest hashes, so that they depend
    on the keys alone and not on how the table is partitioned.  Only this
    sample (16 keys a range) reaches the driver.
    """
    total = keys.count()
    count = min(-(-total // rows), MOST_RANGES)
    if count < 2:
        return []
    share = max(1, total // (count * _PER_RANGE))
    hashed = keys.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(share)) == 0)).select(key).distinct()
    sample = sorted(row[0] for row in hashed.collect())
    return sorted({sample[i * len(sample) // count] for i in range(1, count)}) if sample else []


def range_index(key: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` that are not above ``key``: a binary search in SQL."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)
    return F.coalesce(
        F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at),
        ),
        F.lit(0),
    )
