"""Exact rounding."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revpulse.functions.numeric import half_up_ratio, minutes_half_up
from tests.conftest import frame


def _half_up(num: int, den: int, places: int, scale: int) -> float:
    q = Fraction(num * scale, den) * 10**places
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10**places


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)), min_size=1, max_size=20))
def test_half_up_ratio_is_exact(spark, pairs):
    df = frame(spark, "n long, d long", pairs)
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2, scale=100)).collect()]
    assert got == [_half_up(n, d, 2, 100) for n, d in pairs]


def test_half_up_ratio_edges(spark):
    df = frame(spark, "n long, d long", [(1, 8), (-1, 8), (5, 0), (None, 3), (2, 3)])
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, None, None, 0.67]


def test_minutes_equal_the_exact_ratio(spark):
    limits = [(s,) for s in (None, 2**31 - 1, -2**31)]
    df = frame(spark, "s int", [(s,) for s in range(-200, 200)] + limits)
    exact = half_up_ratio("s", F.lit(60), 2, as_decimal="decimal(18,2)")
    found = df.select(minutes_half_up("s").alias("found"), exact.alias("exact"))
    assert found.dtypes == [("found", "decimal(18,2)"), ("exact", "decimal(18,2)")]
    assert all(r["found"] == r["exact"] for r in found.collect())
