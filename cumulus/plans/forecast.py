"""Forecast each country's daily new cases over the last fourteen days.

Only rows dated on or before the cut C (the greatest date minus 14 days)
inform a forecast.  A country qualifies with at least 28 rows up to C, one of
them dated C.  Per country a small set of level forecasts is backtested on
the fourteen rows before C (fitted on the rows before those) and the one with
the least absolute error is used; the naive level, the mean of the last
seven rows, is one of the candidates and wins ties.

The per-country series is one row per reported date, so each group is
bounded by the calendar span of the feed; the work runs as grouped pandas
functions spread over the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.timeseries import latest_date

HORIZON_DAYS = 14
MIN_HISTORY_ROWS = 28

OUTPUT_SCHEMA = "country string, date date, predicted double"


def _levels(values: np.ndarray) -> list[float]:
    """Candidate constant forecasts from a history, naive level first."""
    last7, last14, last28 = values[-7:], values[-14:], values[-28:]
    weights = 0.5 ** (np.arange(len(last14))[::-1] / 3.0)
    return [
        float(last7.mean()),
        float(np.median(last7)),
        float(np.median(last14)),
        float(last14.mean()),
        float(np.average(last14, weights=weights)),
        float(np.median(last28)),
    ]


def _choose(history: np.ndarray) -> float:
    fit, check = history[:-HORIZON_DAYS], history[-HORIZON_DAYS:]
    candidates = _levels(history)
    if len(fit) >= 28:
        errors = [np.abs(check - level).sum() for level in _levels(fit)]
        best = int(np.argmin(errors))
    else:
        best = 0
    return max(candidates[best], 0.0)


def _empty(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.iloc[0:0][["country", "date"]].assign(predicted=pd.Series(dtype="float64"))


def forecast_country(pdf: pd.DataFrame) -> pd.DataFrame:
    """Forecast one country's rows after the cut from the rows up to it."""
    pdf = pdf.sort_values("date")
    cut = pdf["cut"].iloc[0]
    history = pdf[pdf["date"] <= cut]
    future = pdf[pdf["date"] > cut]
    if len(history) < MIN_HISTORY_ROWS or history["date"].iloc[-1] != cut or future.empty:
        return _empty(pdf)
    level = _choose(history["new_cases"].to_numpy(dtype="float64"))
    return pd.DataFrame({"country": future["country"], "date": future["date"], "predicted": level})


def new_case_forecast(daily: DataFrame) -> DataFrame:
    """Per qualifying country and date after the cut: predicted new cases."""
    cut = F.date_sub(latest_date(daily, "date"), HORIZON_DAYS)
    series = daily.select("country", "date", "new_cases", cut.alias("cut"))
    return series.groupBy("country").applyInPandas(forecast_country, OUTPUT_SCHEMA)


def baseline_forecast(daily: DataFrame) -> DataFrame:
    """The naive forecast: each country's mean new_cases of its last 7 rows up to the cut."""
    cut = F.date_sub(latest_date(daily, "date"), HORIZON_DAYS)
    series = daily.select("country", "date", "new_cases", cut.alias("cut"))
    return series.groupBy("country").applyInPandas(_baseline_country, OUTPUT_SCHEMA)


def _baseline_country(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    cut = pdf["cut"].iloc[0]
    history = pdf[pdf["date"] <= cut]
    future = pdf[pdf["date"] > cut]
    if len(history) < MIN_HISTORY_ROWS or history["date"].iloc[-1] != cut or future.empty:
        return _empty(pdf)
    level = float(history["new_cases"].to_numpy(dtype="float64")[-7:].mean())
    return pd.DataFrame({"country": future["country"], "date": future["date"], "predicted": level})
