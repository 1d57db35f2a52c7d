"""Text expressions: substring rules, name normalisation and numeric text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A signed decimal number, and the same followed by ' %'.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
PERCENT_TEXT = r"^([+-]?(\d+(\.\d*)?|\.\d+)) %$"
INTEGER_TEXT = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_name(c: Column | str) -> Column:
    """Comparison key for names: edge white space removed, lower-cased."""
    return F.lower(strip_space(c))


def matches_any(patterns: Mapping[str, Sequence[str]]) -> Column:
    """True when any column contains any of its plain-text patterns.

    Case-sensitive substring match.  A null value never matches, so the
    result is never null and its negation keeps null rows.
    """
    cond = F.lit(False)
    for column, texts in patterns.items():
        for text in texts:
            cond = cond | F.coalesce(F.col(column).contains(text), F.lit(False))
    return cond


def parse_percent_text(c: Column | str) -> Column:
    """The number before ``' %'`` (``'-2.21 %'`` gives -2.21); null otherwise."""
    t = strip_space(c)
    return F.when(t.rlike(PERCENT_TEXT), F.regexp_extract(t, PERCENT_TEXT, 1).try_cast("double"))


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal text to double; ``'N.A.'``, empty or other text gives null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_integer_text(c: Column | str) -> Column:
    """Integer text to int; anything else, or out of range, gives null."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
