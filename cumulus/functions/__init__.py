"""Column expressions: every function takes and returns ``pyspark.sql.Column``."""

from cumulus.functions.dates import (
    calendar_week,
    calendar_weekday,
    calendar_year,
    parse_report_date,
    utc_date,
)
from cumulus.functions.numeric import (
    clamp_min,
    log10_positive,
    rate,
    round_half_even,
    to_long,
)
from cumulus.functions.text import (
    matches_any,
    normalize_name,
    parse_decimal_text,
    parse_integer_text,
    parse_percent_text,
    strip_space,
)

__all__ = [
    "calendar_week",
    "calendar_weekday",
    "calendar_year",
    "clamp_min",
    "log10_positive",
    "matches_any",
    "normalize_name",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_percent_text",
    "parse_report_date",
    "rate",
    "round_half_even",
    "strip_space",
    "to_long",
    "utc_date",
]
