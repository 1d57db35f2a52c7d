"""Watch the arriving feed for regions that go silent.

A region advances when it reports a later date than ever before.  If 72 hours pass
in the feed's own time without another advance, the region is silent.  Spark keeps
each region's last advance as keyed state with a timer, so a silence is reported
while it lasts, and again with its end when the region resumes.  The reports of each
micro-batch replace those of an earlier try of the same batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cumulus.functions.dates import parse_report_date
from cumulus.plans.reports import clean_cases
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.storage import read_or_empty

SILENT_HOURS = 72
_SILENCES = "country string, province string, since long, last_day int, resumed long"


def watch_region(silent_micros: int):
    """The state function: a region's last advance, its greatest date, and whether its silence was reported."""

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        since, last_day, reported = state.get if state.exists else (None, None, False)
        found = []
        if not state.hasTimedOut:
            rows = pd.concat(batches)
            # One row a moment: reports that arrive together count together.
            for loaded, day in rows.groupby("loaded")["day"].max().sort_index().items():
                if last_day is not None and day <= last_day:
                    continue
                if since is not None and loaded - since > silent_micros:
                    found.append((*key, since, last_day, loaded))
                since, last_day, reported = int(loaded), int(day), False
        # The clock is the watermark, a millisecond behind the latest arrival before this batch.
        due = (since + silent_micros) // 1000 - 1
        if not reported and due < state.getCurrentWatermarkMs():
            found.append((*key, since, last_day, None))
            reported = True
        state.update((since, last_day, reported))
        if not reported:
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        out = pd.DataFrame(found, columns=["country", "province", "since", "last_day", "resumed"])
        yield out.astype({"since": "int64", "last_day": "int32", "resumed": "Int64"})

    return watch


def silences(feed: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """The silences of a streamed feed that arrives in the order of ``loaded_at``."""
    timed = feed.withColumn("date", parse_report_date("date")).withWatermark("loaded_at", "1 millisecond")
    # Rows that cleaning leaves out still move the clock.  Tying the columns to the time
    # of arrival keeps Spark from leaving the rows out before it reads the clock.
    arrived = F.col("loaded_at").isNotNull()
    timed = timed.withColumns({name: F.when(arrived, F.col(name)) for name in ("province", "country", "date")})
    rows = clean_cases(timed, keep=["loaded_at"])
    rows = rows.select("country", "province", F.unix_date("date").alias("day"), F.unix_micros("loaded_at").alias("loaded"), "loaded_at")
    return rows.groupBy("country", "province").applyInPandasWithState(
        watch_region(hours * 3_600_000_000), _SILENCES, "since long, last_day int, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def run_region_watch(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in the feed's Parquet files that ``source`` names, report silences under ``root``, and stop.

    Started again with the same ``root``, it goes on after the last complete micro-batch.
    """
    reader = spark.readStream.schema(CASE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def report(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/silences/batch={number}")

    writer = silences(reader.parquet(source)).writeStream.foreachBatch(report)
    return writer.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """One row per silence so far; ``resumed_at`` is null while it lasts."""
    reports = read_or_empty(spark, f"{root}/silences", _SILENCES)
    last = reports.groupBy("country", "province", "since").agg(F.max("last_day").alias("last_day"), F.max("resumed").alias("resumed"))
    return last.select(
        "country",
        "province",
        F.timestamp_micros("since").alias("silent_since"),
        F.date_from_unix_date("last_day").alias("last_date"),
        F.timestamp_micros("resumed").alias("resumed_at"),
    )
