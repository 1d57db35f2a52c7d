"""Declared schemas, readers, writers and merge tables."""

from cumulus.sources.readers import (
    read_case_feed,
    read_cases,
    read_csv,
    read_feed_batches,
    read_json_records,
    read_population,
    read_population_table,
)
from cumulus.sources.storage import run_folder, shared_root
from cumulus.sources.writers import write_json_records, write_table

__all__ = [
    "read_case_feed",
    "read_cases",
    "read_csv",
    "read_feed_batches",
    "read_json_records",
    "read_population",
    "read_population_table",
    "run_folder",
    "shared_root",
    "write_json_records",
    "write_table",
]
