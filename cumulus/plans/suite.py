"""The report datasets by name: one definition of how each follows from the others.

A :class:`ReportCatalogue` builds datasets as they are asked for.  It serves SQL
questions over their names, and the whole analysis job, which writes every dataset
once and lets later ones read their inputs back from the written tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import reports
from cumulus.sources.readers import parsed_cases, read_case_feed, read_population
from cumulus.sources.writers import write_table

#: Every dataset of the suite, made from a catalogue that has those before it.
SUITE: dict[str, Callable[[ReportCatalogue], DataFrame]] = {
    "clean_cases": lambda c: reports.clean_cases(c.raw),
    "ship_cases": lambda c: reports.ship_cases(c.raw),
    "ship_latest": lambda c: reports.ship_latest(c["ship_cases"]),
    "country_daily": lambda c: reports.country_daily(c["clean_cases"]),
    "day_wise": lambda c: reports.day_wise(c["country_daily"]),
    "country_snapshot": lambda c: reports.country_snapshot(c["country_daily"]),
    "country_per_capita": lambda c: reports.country_per_capita(c["country_snapshot"], c.population),
    "weekly_change": lambda c: reports.weekly_change(c["country_daily"]),
    "country_wise": lambda c: reports.country_wise(c["country_per_capita"], c["weekly_change"]),
    "cases_over_time": lambda c: reports.cases_over_time(c["clean_cases"]),
    "latest_composition": lambda c: reports.latest_composition(c["clean_cases"]),
    "leaderboards": lambda c: reports.leaderboards(c["country_wise"]),
    "deaths_vs_confirmed": lambda c: reports.deaths_vs_confirmed(c["country_wise"]),
    "country_series": lambda c: reports.country_series(c["country_daily"]),
    "province_latest": lambda c: reports.province_latest(c["clean_cases"]),
    "region_hierarchy": lambda c: reports.region_hierarchy(c["province_latest"]),
    "new_case_days": lambda c: reports.new_case_days(c["country_daily"]),
    "active_matrix": lambda c: reports.active_matrix(c["country_daily"]),
    "epidemic_span": lambda c: reports.epidemic_span(c["clean_cases"]),
    "country_increments": lambda c: reports.country_increments(c["clean_cases"]),
    "calendar_new_cases": lambda c: reports.calendar_new_cases(c["clean_cases"]),
    "calendar_new_countries": lambda c: reports.calendar_new_countries(c["clean_cases"]),
    "epidemic_comparison": lambda c: reports.epidemic_comparison(c.spark, c["province_latest"]),
    "epidemic_comparison_long": lambda c: reports.epidemic_comparison_long(c["epidemic_comparison"]),
}


class ReportCatalogue:
    """The datasets of one feed and population lookup, by name."""

    def __init__(self, spark: SparkSession, feed_path: str, population_path: str):
        self.spark = spark
        self.raw = parsed_cases(read_case_feed(spark, feed_path))
        self.population = read_population(spark, population_path)
        self.built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """A dataset, built from its inputs the first time it is asked for."""
        if name not in self.built:
            self.built[name] = SUITE[name](self)
        return self.built[name]

    def write(self, name: str, path: str) -> None:
        """Write a dataset; those built from it afterwards read the written table."""
        write_table(self[name], path)
        self.built[name] = self.spark.read.parquet(path)


def query_reports(spark: SparkSession, feed_path: str, population_path: str, question: str) -> DataFrame:
    """The rows of a SELECT over the datasets' names.

    Only datasets that the question names are built, and Spark computes no more of
    them than the question needs.  The names are views of a session of their own
    with the settings of ``spark``, so views of the caller are neither seen nor
    replaced.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    catalogue = ReportCatalogue(own, feed_path, population_path)
    words = set(re.findall(r"\w+", question.lower()))
    for name in SUITE:
        if name in words:
            catalogue[name].createOrReplaceTempView(name)
    return own.sql(question)


def build_report_suite(spark: SparkSession, feed_path: str, population_path: str, out_dir: str) -> DataFrame:
    """Write all report datasets under ``out_dir``; return (dataset, row_count).

    Outputs of an earlier run in the same folder are overwritten.
    """
    out_dir = out_dir.rstrip("/")
    catalogue = ReportCatalogue(spark, feed_path, population_path)
    for name in SUITE:
        catalogue.write(name, f"{out_dir}/{name}")
    counts = [catalogue[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count") for name in SUITE]
    return reduce(DataFrame.unionByName, counts)
