"""Importing delivered CSV files of several layouts, and the job that keeps reports current from them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cumulus.sources.csv_folder import import_cases
from cumulus.sources.csv_types import column_types, read_texts, read_with_types
from cumulus.sources.readers import read_population, read_population_table, unique_key
from cumulus.streaming.refresh import FeedRefresh

# Made-up deliveries: columns move, change their names, and are missing.
OLD = "Province/State,Country/Region,Date,Confirmed,Deaths,Recovered,batch_id,loaded_at\n"
NEW = "﻿loaded_at,Country_Region,Province_State,Other,Confirmed,Date,batch_id,Deaths\r\n"


def put(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_values_follow_their_header(spark, scratch):
    put(scratch, "a/1.csv", OLD + '" Nord ","A, ""B""",1/2/20,5,,NA,9007199254740993,2020-01-03T04:05:06.123456Z\n')
    put(scratch, "a/2.csv", OLD + '"two\nlines\\",NA,junk,1.0,2,3,4,2020-01-04T00:00:00Z\n,,,,,,,\n')
    put(scratch, "b/3.csv", NEW + "2021-01-02T00:00:00Z,Élan,,x,12.0,2021-01-01,7,1.2E1\r\n")
    put(scratch, "b/4.csv", OLD)
    rows = import_cases(spark, scratch).collect()
    day = dt.date(2020, 1, 2)
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [
            (" Nord ", 'A, "B"', day, 5, None, None, 9007199254740993, dt.datetime(2020, 1, 3, 4, 5, 6, 123456)),
            ("two\nlines\\", "NA", None, 1, 2, 3, 4, dt.datetime(2020, 1, 4)),
            (None,) * 8,
            (None, "Élan", dt.date(2021, 1, 1), 12, 12, None, 7, dt.datetime(2021, 1, 2)),
        ],
        key=repr,
    )


@pytest.mark.parametrize("header", ["Date,Date", "what,is,this", ",".join(f"c{i}" for i in range(60))])
def test_files_without_a_clear_header_fail(spark, scratch, header):
    put(scratch, "1.csv", f"{header}\n1,2,3\n")
    with pytest.raises(Exception, match="1.csv has"):
        import_cases(spark, scratch).collect()


def test_types_follow_from_all_values(spark, scratch):
    put(scratch, "1.csv", 'a.b,n,big,x,none,t\n1,1.5,9223372036854775807,1,,"a\nb"\n-2,2,9223372036854775808,N.A.,, c \n,.5e1,,,,\n')
    texts = read_texts(spark, scratch)
    types = column_types(texts)
    found = [tuple(row) for row in types.orderBy("position").collect()]
    kinds = ["bigint", "double", "double", "string", "string", "string"]
    assert found == list(zip(range(1, 7), ["a.b", "n", "big", "x", "none", "t"], kinds, [2, 3, 2, 2, 0, 2], strict=True))
    rows = read_with_types(texts, types).collect()
    assert [(row["a.b"], row["n"], row["t"]) for row in rows] == [(1, 1.5, "a\nb"), (-2, 2.0, " c "), (None, 5.0, None)]


def test_population_from_its_own_file(spark, scratch):
    # Made-up countries under the headings of the delivered file.
    heading = "Country (or dependency),Population (2020),Yearly Change,Net Change,Density,Land Area,Migrants (net),Fert. Rate,Med. Age,Urban Pop %,World Share\n"
    put(scratch, "1.csv", heading + "Côte d'Aland,1439323776,0.39 %,5,153,9388211,,N.A.,38,61 %,18.47 %\n")
    assert [tuple(row) for row in read_population(spark, scratch, fmt="csv").collect()] == [("Côte d'Aland", 1439323776)]
    assert tuple(read_population_table(spark, scratch, fmt="csv").first())[5:9] == (9388211, None, "N.A.", "38")


def day_rows(day: int, loaded: int, **counts: int) -> str:
    """One row a country for a day of January 2020, loaded on another."""
    return "".join(f",{c},1/{day}/20,{n},0,0,{loaded},2020-02-{loaded:02d}T00:00:00Z\n" for c, n in counts.items())


def test_refresh_takes_every_file_once_and_publishes_at_the_end(spark, scratch):
    population = spark.createDataFrame([("Aland", 2_000_000), ("Bland", 1000)], "country string, population long")
    files, refresh = f"{scratch}/files", FeedRefresh(spark, f"{scratch}/tables")
    put(files, "1.csv", OLD + day_rows(1, 2, Aland=10, Bland=5) + day_rows(8, 9, Aland=30, Bland=5) + ",Aland,junk,1,1,1,1,\n")
    refresh.run(files, population)
    confirmed = lambda: {row["country"]: (row["confirmed"], row["week_change"]) for row in refresh.read("country_wise").collect()}
    assert confirmed() == {"Aland": (30, 20), "Bland": (5, 0)}
    assert [row["reason"] for row in refresh.quarantined().collect()] == ["bad_date"]

    refresh.run(files, population)  # nothing new
    assert refresh.newest("releases/marks") == 0
    put(files, "2.csv", NEW + "2020-02-20T00:00:00Z,Aland,,,50.0,1/8/20,20,0\r\n2020-01-01T00:00:00Z,Bland,,,1,1/8/20,1,0\r\n")
    put(files, "3.csv", OLD + day_rows(8, 9, Aland=30))  # sent again, older than the revision
    repeated = unique_key(population.union(population), "country")
    with pytest.raises(Exception, match="repeated value"):
        refresh.run(files, repeated)
    assert confirmed() == {"Aland": (30, 20), "Bland": (5, 0)}  # the old release stays until the new one is complete
    refresh.run(files, population)
    assert confirmed() == {"Aland": (50, 40), "Bland": (5, 0)}
    assert refresh.quarantined().count() == 1
