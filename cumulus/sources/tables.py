"""A merge target holding the latest version of each region report.

The table is Parquet partitioned by report date.  A merge only touches the
dates present in the incoming rows: it reads those stored partitions, keeps
the latest version per key (``max(struct)``), writes the
merged dates to a pending table beside the target and then replaces just those
partitions (dynamic partition overwrite).  A merge first applies a complete
pending table that an interrupted one left, so no stored row is lost.  Rows are
dealt out by their date once; their versions are compared there and written from
there, so that nothing is shuffled a second time.  Re-merging the same rows
changes nothing, so a retried micro-batch is harmless.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.operators.aggregation import latest_by
from cumulus.sources.schemas import CASE_FEED_SCHEMA

FEED_KEY = ["province", "country", "date"]
VERSION_ORDER = ["loaded_at", "batch_id", "confirmed", "deaths", "recovered"]
LATEST_COLUMNS = ["province", "country", "date", "confirmed", "deaths", "recovered", "batch_id", "loaded_at"]


def _latest_schema() -> StructType:
    fields = {f.name: f for f in CASE_FEED_SCHEMA.fields}
    from pyspark.sql.types import DateType, StructField

    out = []
    for name in LATEST_COLUMNS:
        out.append(StructField("date", DateType()) if name == "date" else fields[name])
    return StructType(out)


class LatestVersionTable:
    """Latest version per (province, country, date), partitioned by date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = FEED_KEY,
        order: Sequence[str] = VERSION_ORDER,
        columns: Sequence[str] = LATEST_COLUMNS,
        partition: str = "date",
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = list(order)
        self.columns = list(columns)
        self.partition = partition
        self.schema = _latest_schema()
        self.pending = f"{path.rstrip('/')}_pending"

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        """The stored table, or an empty one before the first merge."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_dates(self, dates: Sequence[_dt.date]) -> DataFrame:
        """Stored rows of the given report dates only (partition pruning)."""
        return self.read().filter(F.col(self.partition).isin(list(dates)))

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(self.partition)
            .parquet(path)
        )

    def _pending_is_complete(self) -> bool:
        done = self.spark._jvm.org.apache.hadoop.fs.Path(self.pending, "_SUCCESS")
        return done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done)

    def apply_pending(self) -> None:
        """Replace the target's dates by the pending ones, then empty the pending table."""
        if self._pending_is_complete():
            pending = self.spark.read.schema(self.schema).parquet(self.pending).select(*self.columns)
            if not pending.isEmpty():
                self._write(pending, self.path, "dynamic")
                self._write(self.spark.createDataFrame([], self.schema).select(*self.columns), self.pending, "static")

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest version of each key, with all rows of a date in one partition."""
        return latest_by(rows.select(*self.columns).repartition(self.partition), self.key, self.order, self.columns)

    def merge(self, rows: DataFrame) -> list[_dt.date]:
        """Merge feed rows (date parsed, never null) and return the touched dates.

        The touched dates are the distinct report dates of ``rows``; their
        number is bounded by the calendar span of the feed.
        """
        self.apply_pending()
        dates = [r[0] for r in rows.select(self.partition).distinct().collect()]
        if not dates:
            return []
        if self.exists():
            stored = self.read_dates(dates)
            self._write(self._latest(stored.unionByName(rows.select(*self.columns))), self.pending, "static")
            self.apply_pending()
        else:
            self._write(self._latest(rows), self.path, "dynamic")
        return dates
