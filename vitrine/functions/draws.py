"""Reproducible random draws that do not depend on partitioning.

``rand(seed)`` changes when the data is split differently. A draw here is derived
from the text ``seed:name:id`` instead: the first 15 hex digits of its MD5 give a
60-bit integer, and every draw is arithmetic on that integer. The same seed and
id give the same value on any cluster layout, and each named draw is independent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_bits(seed: int, name: str, row_id: Column) -> Column:
    """A 60-bit non-negative integer, uniform, fixed by ``seed``, ``name`` and ``row_id``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(20,0)")


def uniform_int(seed: int, name: str, row_id: Column, low: int, high: int) -> Column:
    """Integer uniform over ``low..high`` inclusive."""
    span = high - low + 1
    return (F.pmod(draw_bits(seed, name, row_id), F.lit(span)) + low).cast("int")


def uniform_cents(seed: int, name: str, row_id: Column, low: float, high: float) -> Column:
    """Decimal with two places uniform over ``low..high`` (both in whole cents)."""
    lo = int(round(low * 100))
    hi = int(round(high * 100))
    cents = F.pmod(draw_bits(seed, name, row_id), F.lit(hi - lo + 1)) + lo
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def choice(seed: int, name: str, row_id: Column, values: list[str]) -> Column:
    """One element of ``values``, each equally likely."""
    idx = uniform_int(seed, name, row_id, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_choice(seed: int, name: str, row_id: Column, weighted: list[tuple[object, int]]) -> Column:
    """One value of ``weighted`` (value, weight) pairs, drawn by relative weight."""
    total = sum(w for _, w in weighted)
    u = uniform_int(seed, name, row_id, 0, total - 1)
    expr = None
    upper = 0
    for value, weight in weighted:
        upper += weight
        expr = F.when(u < upper, F.lit(value)) if expr is None else expr.when(u < upper, F.lit(value))
    return expr
