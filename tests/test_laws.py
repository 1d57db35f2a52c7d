"""Laws of the queries whose results are not fixed exactly: sketches,
forecasts and the restartable stream."""

from __future__ import annotations

import math
import os
import shutil

from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import feed_quality_sql, forecast
from cumulus.sources.readers import read_case_feed
from cumulus.streaming.feed_stream import FeedStreamTables, run_feed_stream
from tests.compare import assert_same


def test_affected_regions_within_five_percent(spark, odd):
    approx = jobs.approx_affected_regions(spark, odd)
    clean = jobs.clean_cases(spark, odd)
    exact = clean.filter("confirmed > 0").groupBy("date").agg(F.count_distinct("country", "province").alias("e"))
    rows = approx.join(exact, "date", "left").fillna(0, ["e"]).collect()
    assert len(rows) == clean.select("date").distinct().count()
    for r in rows:
        assert abs(r.approx_regions - r.e) <= 0.05 * r.e


def test_increase_quantiles_rank_law(spark, sf001):
    values = sorted(r[0] for r in jobs.province_daily(spark, sf001).select("new_confirmed").collect() if r[0] is not None)
    n = len(values)
    for r in jobs.approx_increase_quantiles(spark, sf001).collect():
        target = math.ceil(r.quantile * n)
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_forecast_beats_naive_baseline(spark, sf001):
    daily = jobs.country_daily(spark, sf001)
    pred = forecast.new_case_forecast(daily).join(daily, ["country", "date"])
    base = forecast.baseline_forecast(daily).join(daily, ["country", "date"])
    err = pred.select(F.sum(F.abs(F.col("predicted") - F.col("new_cases")))).first()[0]
    base_err = base.select(F.sum(F.abs(F.col("predicted") - F.col("new_cases")))).first()[0]
    assert pred.count() == base.count() > 0
    assert err <= base_err
    assert pred.filter("predicted < 0").count() == 0


def test_stream_resumes_after_stop(spark, odd, scratch):
    source = f"{scratch}/landing"
    feed = read_case_feed(spark, f"{odd}/case_feed.parquet")
    edges = feed.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.25, 0.5, 0.75], 10000)).first()[0]
    micros = F.unix_micros("loaded_at")
    slices = [micros < edges[0], (micros >= edges[0]) & (micros < edges[1]),
              (micros >= edges[1]) & (micros < edges[2]), micros >= edges[2]]

    def land(i):
        feed.filter(slices[i]).coalesce(1).write.parquet(f"{scratch}/staging/{i}")
        for f in spark.read.parquet(f"{scratch}/staging/{i}").inputFiles():
            name = f.rsplit("/", 1)[-1]
            shutil.copy(f.replace("file://", ""), f"{source}/{i}-{name}")

    os.makedirs(source)
    root = f"{scratch}/stream"
    land(0)
    land(1)
    run_feed_stream(spark, source, root, max_files_per_trigger=1).awaitTermination()
    land(2)
    land(3)
    run_feed_stream(spark, source, root, max_files_per_trigger=1).awaitTermination()
    tables = FeedStreamTables(spark, root)
    assert_same(tables.read_latest(), odd, feed_quality_sql.FEED_UPSERT_LATEST)
    assert_same(tables.read_country_daily(), odd, feed_quality_sql.COUNTRY_DAILY_FROM_LATEST)
    assert_same(tables.read_global_totals(), odd, feed_quality_sql.GLOBAL_TOTALS_FROM_LATEST)
