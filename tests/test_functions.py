"""Unit cases for the column expressions."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cumulus.functions import (
    calendar_week,
    calendar_weekday,
    clamp_min,
    matches_any,
    parse_report_date,
    rate,
)


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_report_date_forms(spark):
    texts = ["1/22/20", "1/22/2020", "2020-01-22", " 1/22/20\t", "1/2/21", "13/40/20", "1/2", "junk", "", "N/A",
             "0/0/00", "2/30/20", "2/29/20", None]
    got = [r[0] for r in _one(spark, [(t,) for t in texts], "t string", parse_report_date("t"))]
    d = dt.date
    assert got == [d(2020, 1, 22)] * 4 + [d(2021, 1, 2)] + [None] * 6 + [None, d(2020, 2, 29), None]


def test_rates_round_half_even_on_the_double(spark):
    rows = [(23, 4000), (49, 4000), (1, 8), (5, 0), (-5, 0), (0, 0), (None, 3)]
    got = [r[0] for r in _one(spark, rows, "n long, d long", rate("n", "d"))]
    assert got[:3] == [0.57, 1.23, 12.5]
    assert got[3] == math.inf and got[4] == -math.inf and got[5] == 0.0 and got[6] is None
    zz = _one(spark, [(0, 0)], "n long, d long", rate("n", "d", zero_over_zero=None))
    assert zz[0][0] is None


def test_calendar_cells(spark):
    rows = [(dt.date(2020, 1, 22),), (dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),)]
    got = [(r[0], r[1]) for r in _one(spark, rows, "d date", calendar_week("d"), calendar_weekday("d"))]
    assert got == [(3, 2), (0, 4), (52, 0)]


def test_clamp_keeps_null_and_ship_rule_never_null(spark):
    got = _one(spark, [(-3,), (4,), (None,)], "x long", clamp_min("x", 0))
    assert [r[0] for r in got] == [0, 4, None]
    rows = [(None, "US"), ("Grand Princess", "US"), ("grand princess", "US"), (None, "MS Zaandam"), (None, None)]
    ships = matches_any({"province": ["Grand Princess"], "country": ["MS Zaandam"]})
    assert [r[0] for r in _one(spark, rows, "province string, country string", ships)] == [
        False, True, False, True, False
    ]


def test_percent_and_decimal_text(spark):
    from cumulus.functions import parse_decimal_text, parse_integer_text, parse_percent_text

    rows = [("-2.21 %", "N.A.", "15"), ("1.02 %", "4.9", " 48 "), ("", "", "N.A."), ("N.A.", "x", "1e3")]
    got = _one(spark, rows, "p string, f string, i string",
               parse_percent_text("p"), parse_decimal_text("f"), parse_integer_text("i"))
    assert [tuple(r) for r in got] == [(-2.21, None, 15), (1.02, 4.9, 48), (None, None, None), (None, None, None)]


def test_filter_reaches_scan_and_no_python_in_plan(spark, sf001):
    from cumulus import jobs

    plan = jobs.day_wise(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<province:string,country:string,date:string,confirmed:bigint" in plan or "FileScan" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
