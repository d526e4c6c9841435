"""Exact rounding of ratios, as JVM-side column expressions.

Reports round rates and averages half up (away from zero). Dividing decimals in Spark
rounds the quotient to a limited scale first, and doubles carry binary error, so either
can round a value that is close to a half the wrong way. ``half_up_ratio`` instead
computes ``round(scale * num / den, places)`` with integer division and an exact
remainder test, so the result is exact for integer and decimal inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type for exact arithmetic: counts and 2-place money both fit without loss.
_WORK = "decimal(38,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num, den, places: int, scale: int = 1, as_decimal: str | None = None) -> Column:
    """``round_half_up(scale * num / den, places)``, exact; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` must be exact numbers (integers or decimals). The result is a
    double unless ``as_decimal`` names a decimal type to return instead.
    """
    n = _col(num).cast(_WORK)
    d = _col(den).cast(_WORK)
    a = F.abs(n) * F.lit(scale * 10**places)
    b = F.abs(d)
    q = F.call_function("div", a, b)
    r = a - q.cast("decimal(38,0)") * b
    rounded = q + F.when(r * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -rounded).otherwise(rounded)
    if as_decimal is None:
        value = signed.cast("double") / F.lit(float(10**places))
    else:
        value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(as_decimal)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)


def minutes_half_up(seconds) -> Column:
    """Whole ``seconds`` (int) as minutes to two places, half up, as ``decimal(18,2)``.

    Equals ``half_up_ratio`` by 60, but works in long integers, many times faster on single events.
    """
    s = _col(seconds).cast("long")
    # 100 / 60 of the seconds plus a half, over the common denominator 6.
    hundredths = F.call_function("div", F.abs(s) * 10 + 3, F.lit(6))
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(10,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)")


def round_double_half_up(value, places: int) -> Column:
    """Round a double half up after settling binary error at nine decimal places.

    Used where the exact value is a sum of ratios with unlike denominators (the health
    score): the double is first cast to ``decimal(20,9)`` so that, for example,
    0.52499999999999 (a binary image of 0.525) rounds to 0.53.
    """
    return F.round(_col(value).cast("decimal(20,9)"), places).cast("double")
