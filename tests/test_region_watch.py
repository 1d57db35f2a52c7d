"""The watch over silent regions gives the same result however the stream is cut and restarted."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from cumulus.plans.outbreaks_sql import REGION_WATCH
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.streaming.region_watch import read_silences, run_region_watch
from tests.compare import assert_same


def test_restarts_lose_and_repeat_nothing(spark, odd, scratch):
    feed = spark.read.parquet(f"{odd}/case_feed.parquet")
    parts, arrived = f"{scratch}/parts", f"{scratch}/arrived"
    feed.repartitionByRange(6, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(parts)
    files = sorted(name for name in os.listdir(parts) if name.endswith(".parquet"))
    os.mkdir(arrived)
    still_silent = []
    for i, name in enumerate(files):
        shutil.copy(f"{parts}/{name}", f"{arrived}/{name}")
        os.utime(f"{arrived}/{name}", (1e9 + i, 1e9 + i))
        if i % 2:  # two files a start, each a micro-batch
            run_region_watch(spark, arrived, f"{scratch}/watch", max_files_per_trigger=1).awaitTermination()
            still_silent.append(read_silences(spark, f"{scratch}/watch").where(F.col("resumed_at").isNull()).count())
    assert all(still_silent)  # reported while they last
    assert_same(read_silences(spark, f"{scratch}/watch"), odd, REGION_WATCH)


def test_rows_left_out_by_cleaning_move_the_clock(spark, scratch):
    # Made-up reports: one region, and five days later a ship.
    rows = [(None, "Aland", None, None, "1/1/20", 1, 0, 0, None, 1, dt.datetime(2020, 1, 2))]
    rows.append(("Grand Princess", "Aland", None, None, "junk", 1, 0, 0, None, 1, dt.datetime(2020, 1, 7)))
    spark.createDataFrame(rows, CASE_FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed")
    run_region_watch(spark, f"{scratch}/feed", f"{scratch}/watch").awaitTermination()
    assert [tuple(row) for row in read_silences(spark, f"{scratch}/watch").collect()] == [
        ("Aland", "", dt.datetime(2020, 1, 2), dt.date(2020, 1, 1), None)
    ]
