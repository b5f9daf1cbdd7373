"""Order status and text-matching rules shared by every job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four order states a shop order can be in, in their canonical spelling.
CANONICAL_STATUSES = ("Completed", "Pending", "Cancelled", "Returned")


def match_key(c: Column) -> Column:
    """Text compared case-insensitively after removing outer spaces."""
    return F.lower(F.trim(c))


def canonical_status(c: Column) -> Column:
    """Canonical spelling of a raw status; NULL for NULL or an unknown value."""
    key = match_key(c)
    first, *rest = CANONICAL_STATUSES
    return reduce(
        lambda acc, s: acc.when(key == s.lower(), F.lit(s)),
        rest,
        F.when(key == first.lower(), F.lit(first)),
    )


def is_returned(c: Column) -> Column:
    """True when the trimmed, lower-cased status is ``returned``; NULL for NULL."""
    return match_key(c) == "returned"


def returned_flag(c: Column) -> Column:
    """1 for a returned order, else 0 (NULL status counts as not returned)."""
    return F.when(is_returned(c), 1).otherwise(0)
