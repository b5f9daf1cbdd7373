"""Exact decimal arithmetic for rounded money figures and ratios.

Doubles round 1.005 differently in every engine, and Spark's decimal ``avg`` rounds
to six places before any final rounding. Ratios here are therefore computed in
integers: with ``n / d`` expressed in units of the last kept digit, the value rounded
half away from zero is ``sign(n d) * ((2|n| + |d|) div (2|d|))``. Everything stays
inside JVM expressions, so it runs in whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_int(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact integer; ``c`` must have at most ``scale`` places."""
    if scale == 0:
        return c.cast(_INT)
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_INT)


def _idiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - a % b) / b).cast(_INT)


def round_div(num: Column, den: Column, places: int = 2, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` may be decimals with up to ``scale`` places or integers.
    NULL when either is NULL or ``den`` is 0. Returns ``decimal(18, places)``.
    """
    n = _as_int(num, scale) * F.lit(10**places).cast(_INT)
    d = _as_int(den, scale)
    q = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(1)
    value = (signed * unit).cast(f"decimal(18,{places})")
    return F.when(d != 0, value)


def percent(num: Column, den: Column, places: int = 2, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    return round_div(num.cast(f"decimal(38,{scale})") * 100, den, places, scale)


def round_money(c: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's decimal rounding is HALF_UP)."""
    return F.round(c, places).cast(f"decimal(18,{places})")


def discounted(price: Column, discount_pct: Column) -> Column:
    """``price * (1 - discount_pct / 100)`` rounded to cents, exactly."""
    raw = price.cast("decimal(18,2)") * (F.lit(Decimal(100)) - discount_pct.cast("decimal(5,2)"))
    return F.round(raw * F.lit(Decimal("0.01")), 2).cast("decimal(18,2)")
