"""Numeric expressions: guarded rates, rounding and clamps.

Rates follow one rule everywhere: the ratio is computed in double, scaled,
then rounded half to even on the double (``rint(x * 10**d) / 10**d``).  A zero
denominator never divides: ``x/0`` gives an infinity with the sign of ``x``
and ``0/0`` gives a caller-chosen value (0.0 or null), so no NaN is ever
produced and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` decimals, on the double value."""
    scale = float(10**digits)
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def rate(
    num: Column | str,
    den: Column | str,
    per: float = 100.0,
    digits: int | None = 2,
    zero_over_zero: float | None = 0.0,
) -> Column:
    """``num / den * per`` rounded half to even, with explicit zero handling.

    ``x/0`` is +/-Infinity by the sign of ``x``; ``0/0`` is ``zero_over_zero``
    (``None`` gives null); a null operand gives null.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    on_zero = (
        F.when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(zero_over_zero).cast("double"))
    )
    ratio = F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, on_zero).otherwise(n / d * F.lit(float(per)))
    if digits is None:
        return ratio
    return round_half_even(ratio, digits)


def clamp_min(c: Column | str, lo: int | float = 0) -> Column:
    """Raise values below ``lo`` to ``lo``; null stays null (unlike ``greatest``)."""
    x = _col(c)
    return F.when(x < lo, F.lit(lo)).otherwise(x)


def log10_positive(c: Column | str) -> Column:
    """Base-10 logarithm for values above 0, else null."""
    x = _col(c)
    return F.when(x > 0, F.log10(x.cast("double")))


def to_long(c: Column | str) -> Column:
    """Number text to ``bigint``, exactly; ``'12.0'`` gives 12 and other text null."""
    x = _col(c)
    # A failed cast costs far more than a look for the point that makes it fail.
    whole = F.when(~F.contains(x, F.lit(".")), x.try_cast("long"))
    return F.coalesce(whole, x.try_cast("decimal(38,10)").try_cast("long"))
