"""Suggestions for country names that the feed and the population lookup spell differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SUGGESTIONS = 3


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names in canonical decomposition without their combining marks."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)), na_action="ignore")


def plain_name(name: str) -> Column:
    """A name's letters and digits in lower case, without accents; '&' counts as 'and'."""
    return F.regexp_replace(F.replace(F.lower(without_accents(name)), F.lit("&"), F.lit("and")), r"[^\p{L}\p{Nd}]", "")


def population_name_matches(clean: DataFrame, population: DataFrame) -> DataFrame:
    """The population countries most similar to each feed country that has no exact match.

    Similarity is one minus the edit distance of the plain names over the length of the
    longer one.  Every feed country is compared with the whole lookup, which is one array
    as it holds one row per country of the world.
    """
    missing = clean.select("country").distinct().join(population, "country", "left_anti").select("country", plain_name("country").alias("plain"))
    entries = population.select(F.col("country").alias("name"), plain_name("country").alias("plain"), "population")
    lookup = entries.agg(F.collect_list(F.struct("name", "plain", "population"))).scalar()

    def compared(entry: Column) -> Column:
        longer = F.greatest(F.length("plain"), F.length(entry["plain"]))
        similarity = F.when(longer > 0, 1 - F.levenshtein(F.col("plain"), entry["plain"]) / longer).otherwise(0.0)
        return F.struct((-similarity).alias("order"), entry["name"].alias("name"), similarity.alias("similarity"), entry["population"].alias("population"))

    ranked = missing.withColumn("lookup", lookup).select("country", F.posexplode(F.slice(F.array_sort(F.transform("lookup", compared)), 1, SUGGESTIONS)))
    return ranked.select("country", (F.col("pos") + 1).alias("rank"), F.col("col.name").alias("population_country"), "col.similarity", "col.population")
