"""Large feeds are shuffled no more often than the work needs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.plans import feed_quality, outbreaks, reports, withdrawals
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.tables import LATEST_COLUMNS, LatestVersionTable

DAY = dt.datetime(2020, 3, 1, 12)


@pytest.fixture()
def feed(spark, scratch):
    rows = [(f"P{i % 5}", "Kadra", 1.0, 2.0 + i % 5, f"2020-02-{1 + i % 20:02d}", i, 0, 0, "Europe", i % 3, DAY) for i in range(60)]
    spark.createDataFrame(rows, CASE_FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    return spark.read.schema(CASE_FEED_SCHEMA).parquet(f"{scratch}/feed")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_compared_after_one_shuffle(spark, feed, scratch):
    rows = feed_quality.valid_feed_rows(feed)
    table = LatestVersionTable(spark, f"{scratch}/latest")
    written = []
    table._write = lambda rows, path, mode: written.append(plan(rows))
    table.merge(rows)
    assert written[0].count("Exchange") == 1 and written[0].index("SortAggregate") < written[0].index("Exchange")
    assert "SortAggregate" not in written[0][written[0].index("Exchange") :]


def test_withdrawn_files_are_joined_by_their_ids_alone(spark, feed):
    rows = feed_quality.valid_feed_rows(feed).select(*LATEST_COLUMNS)
    found = withdrawals.restored_versions(rows, rows, spark.createDataFrame([(1,)], "batch_id long"))
    assert plan(found).count("Join") == 2


def test_repeats_are_counted_after_the_shuffle(feed):
    found = plan(feed_quality.duplicate_rows_audit(feed.unionByName(feed)))
    assert found.count("Exchange") == 1 and "HashAggregate" not in found[found.index("Exchange") :]


def test_hotspots_read_the_feed_once(feed):
    found = outbreaks.regional_hotspots(feed.withColumn("date", F.col("date").cast("date")))
    assert found.count() == 5 and not any("/feed/" in name for name in found.inputFiles())


def test_region_increments_need_one_shuffle(feed):
    clean = reports.clean_cases(feed.withColumn("date", F.col("date").cast("date")))
    assert plan(reports.province_daily(clean)).count("Exchange") == 1
