"""Keep the latest-version table and its derived daily totals current as
feed files arrive.

The feed is read with Structured Streaming from a folder of Parquet files.
Each micro-batch is merged into the latest-version table (one row per
region and report date, newer versions replacing older ones, rows of any
lateness applied).  The dates a batch touched are then re-aggregated from
the latest table:

* ``country_totals``: sums per (country, date), partitioned by date;
* ``country_daily``: increments over the country totals, rewritten whole
  (its size is countries x days, independent of the feed's volume);
* ``global_totals``: sums and reporting regions per date.

Progress lives in the stream checkpoint; every step recomputes from stored
tables instead of adding deltas, so a micro-batch replayed after a failure
changes nothing.  No watermark is used, so no late row is dropped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.plans import reports
from cumulus.plans.feed_quality import valid_feed_rows
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.storage import read_or_empty
from cumulus.sources.tables import LatestVersionTable
from cumulus.sources.writers import write_table

OUTPUTS = ("latest", "country_daily", "global_totals")
_COUNTS = ", ".join(f"{name} long" for name in reports.COUNTS)


class FeedStreamTables:
    """The folders of one stream's outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.latest = LatestVersionTable(spark, f"{self.root}/latest")
        self.country_totals = f"{self.root}/country_totals"
        self.country_daily = f"{self.root}/country_daily"
        self.global_totals = f"{self.root}/global_totals"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _clean(self, dates: Iterable[_dt.date]) -> DataFrame:
        return reports.clean_cases(self.latest.read_dates(list(dates)))

    def refresh_country(self, dates: list[_dt.date]) -> None:
        totals = reports.sum_by(self._clean(dates), ["country", "date"], reports.COUNTS)
        (
            totals.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.country_totals)
        )
        stored = read_or_empty(self.spark, self.country_totals, f"country string, date date, {_COUNTS}")
        daily = reports.increments(
            stored,
            ["country"],
            "date",
            ["confirmed", "deaths", "recovered"],
            names=["new_cases", "new_deaths", "new_recovered"],
            first=0,
            clamp=["confirmed"],
        )
        write_table(daily, self.country_daily)

    def refresh_global(self, dates: list[_dt.date]) -> None:
        clean = self._clean(dates)
        per_region = clean.groupBy("date", "country", "province").agg(
            *[F.sum(c).alias(c) for c in reports.COUNTS]
        )
        totals = per_region.groupBy("date").agg(
            *[F.sum(c).alias(c) for c in reports.COUNTS], F.count(F.lit(1)).alias("regions")
        )
        (
            totals.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.global_totals)
        )

    def apply(self, batch: DataFrame, outputs: Iterable[str] = OUTPUTS) -> None:
        """Merge one batch of raw feed rows and refresh the chosen outputs."""
        dates = self.latest.merge(valid_feed_rows(batch))
        if not dates:
            return
        if "country_daily" in outputs:
            self.refresh_country(dates)
        if "global_totals" in outputs:
            self.refresh_global(dates)

    def read_latest(self) -> DataFrame:
        return self.latest.read()

    def read_country_daily(self) -> DataFrame:
        schema = f"country string, date date, {_COUNTS}, new_cases long, new_deaths long, new_recovered long"
        return read_or_empty(self.spark, self.country_daily, schema)

    def read_global_totals(self) -> DataFrame:
        return read_or_empty(self.spark, self.global_totals, f"date date, {_COUNTS}, regions long").select(
            "date", *reports.COUNTS, "regions"
        )


def run_feed_stream(
    spark: SparkSession,
    source: str,
    root: str,
    outputs: Iterable[str] = OUTPUTS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the Parquet files that ``source`` names: a folder or a glob.

    With ``available_now`` the query processes what is there (in as many
    micro-batches as ``max_files_per_trigger`` makes) and stops; otherwise
    it keeps polling.  Restarting with the same ``root`` resumes from the
    checkpoint.
    """
    tables = FeedStreamTables(spark, root)
    outputs = tuple(outputs)
    reader = spark.readStream.schema(CASE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        tables.apply(batch, outputs)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
