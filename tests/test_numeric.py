"""Exact rounded ratios against Python fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.numeric import discounted, percent, round_div


def _expected(num: Decimal, den: Decimal, places: int) -> Decimal | None:
    if den == 0:
        return None
    q = Fraction(num) / Fraction(den)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * whole).scaleb(-places)


cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))
counts = st.integers(min_value=-10**6, max_value=10**6)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_round_div_matches_fractions(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(round_div(F.col("n"), F.col("d"))).collect()]
    assert got == [_expected(n, Decimal(d), 2) for n, d in pairs]


def test_half_cents_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.005"), 1)], "n decimal(18,3), d int")
    got = [r[0] for r in df.select(round_div(F.col("n"), F.col("d"), 2, 3)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("1.01")]


def test_percent_and_nulls(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0), (None, 5), (5, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"), 2, 0)).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), None, None, None]


@settings(max_examples=30, deadline=None)
@given(
    st.integers(min_value=0, max_value=10**7).map(lambda c: Decimal(c).scaleb(-2)),
    st.integers(min_value=0, max_value=5000).map(lambda c: Decimal(c).scaleb(-2)),
)
def test_discounted_price(spark, price, discount):
    df = spark.createDataFrame([(price, discount)], "p decimal(18,2), d decimal(5,2)")
    got = df.select(discounted(F.col("p"), F.col("d"))).first()[0]
    exact = price * (Decimal(100) - discount) / Decimal(100)
    assert got == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got <= price
