"""Writers: tables and JSON Lines chart records, always from the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table, replacing an earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write JSON Lines, one object per row; null fields are left out."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)
