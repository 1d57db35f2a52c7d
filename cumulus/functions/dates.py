"""Date expressions for report dates and calendar layouts.

Report dates arrive as text in three forms: ``M/d/yy`` (a two-digit year means
20yy), ``M/d/yyyy`` and ``yyyy-MM-dd``.  Anything else, or a form naming a day
that does not exist, parses to null.  The exact shape is checked with a
regular expression first, so Spark's date parser only ever sees one of the
three canonical forms and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulus.functions.text import strip_space

# The three accepted shapes of a report date.
SLASH_SHORT_YEAR = r"^\d{1,2}/\d{1,2}/\d{2}$"
SLASH_LONG_YEAR = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _safe_date(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts, null unless the parts name a real day."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def parse_report_date(text: Column | str) -> Column:
    """Parse report-date text into a ``DateType`` value, null when invalid.

    Surrounding white space is ignored.  Accepted: ``M/d/yy`` (20yy),
    ``M/d/yyyy`` and ``yyyy-MM-dd``; month and day may have one or two digits
    in the slash forms.  Impossible days (``2/30/20``) give null.
    """
    t = strip_space(_col(text))
    return (
        F.when(t.rlike(SLASH_SHORT_YEAR), F.try_to_date(t, "M/d/yy"))
        .when(t.rlike(SLASH_LONG_YEAR), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_year(date: Column | str) -> Column:
    return F.year(_col(date))


def calendar_weekday(date: Column | str) -> Column:
    """Day of week, 0 for Monday through 6 for Sunday."""
    return F.weekday(_col(date))


def calendar_week(date: Column | str) -> Column:
    """Week column of a year calendar: week 0 holds 1 January.

    ``floor((day of year - 1 + weekday of 1 January) / 7)``; weeks never wrap
    into the next year the way ISO weeks do.
    """
    d = _col(date)
    jan1_weekday = F.weekday(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) - 1 + jan1_weekday) / 7).cast("int")
