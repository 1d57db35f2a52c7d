"""The morning job: take in newly delivered CSV files and publish the reports.

Everything lies under one folder:

* ``intake/batch=N``: the rows of the files taken in together, accepted or
  quarantined with a reason;
* ``latest``: the latest version of every accepted report;
* ``releases/batch=N``: the reports made after batch N, and a marker written last.

The stream's checkpoint remembers the files taken in.  Every step writes whole
folders or merges versions, so a run that was interrupted is simply started again:
it repeats its last batch with the same result, and readers see the release before
until the new one is complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import reports
from cumulus.plans.feed_quality import classify_feed, write_validated
from cumulus.sources.csv_folder import case_rows, read_positions
from cumulus.sources.schemas import CASE_FEED_SCHEMA
from cumulus.sources.storage import read_or_empty
from cumulus.sources.tables import LatestVersionTable
from cumulus.sources.writers import write_table


class FeedRefresh:
    """Tables kept current from a folder of delivered files, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.latest = LatestVersionTable(spark, f"{self.root}/latest")

    def take_in(self, positions: DataFrame, batch: int) -> None:
        """Validate the records of some files and merge the accepted rows."""
        accepted, _ = write_validated(classify_feed(case_rows(positions)), f"{self.root}/intake/batch={batch}", by_date=False)
        rows = read_or_empty(self.spark, accepted, f"{_columns()}, report_date date")
        self.latest.merge(rows.withColumn("date", F.col("report_date")))

    def publish(self, population: DataFrame) -> None:
        """Make the reports of the newest batch, unless they are there already."""
        batch = self.newest("intake")
        if batch is None or batch == self.newest("releases/marks"):
            return
        release = f"{self.root}/releases/tables/batch={batch}"
        write_table(reports.country_daily(reports.clean_cases(self.latest.read())), f"{release}/country_daily")
        daily = self.spark.read.parquet(f"{release}/country_daily")
        write_table(reports.scorecard(daily, population), f"{release}/country_wise")
        write_table(self.spark.range(1), f"{self.root}/releases/marks/batch={batch}")

    def run(self, files: str, population: DataFrame, max_files_per_batch: int = 10_000) -> None:
        """Take in the files that are new in the folder ``files``, then publish."""
        stream = read_positions(self.spark, files, stream=True, max_files=max_files_per_batch)
        writer = stream.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        self.publish(population)

    def read(self, report: str) -> DataFrame:
        """A report of the newest complete release: ``country_wise`` or ``country_daily``."""
        return self.spark.read.parquet(f"{self.root}/releases/tables/batch={self.newest('releases/marks')}/{report}")

    def quarantined(self) -> DataFrame:
        """All rows that were not accepted, with the reason and their batch."""
        schema = f"{_columns()}, reason string, batch long, outcome string"
        return read_or_empty(self.spark, f"{self.root}/intake", schema).where("outcome = 'quarantined'").drop("outcome")

    def newest(self, folder: str) -> int | None:
        """The greatest batch with a complete table below a folder."""
        try:
            return self.spark.read.parquet(f"{self.root}/{folder}").select(F.max("batch")).first()[0]
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None


def _columns() -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CASE_FEED_SCHEMA.fields)
