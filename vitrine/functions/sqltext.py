"""DuckDB SQL fragments for the SQL statements that state query results.

``ratio_sql`` renders the same exact rule as ``numeric.round_div``: the ratio in
units of the last kept digit, rounded half away from zero in 128-bit integers,
returned as an exact DECIMAL.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, places: int = 2, scale: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``places``; NULL if ``den`` is 0."""
    n = f"(CAST(({num}) * {10**scale} AS HUGEINT) * {10**places})"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * {unit} END)"


def percent_sql(num: str, den: str, places: int = 2, scale: int = 2) -> str:
    """``100 * num / den`` rounded half away from zero; NULL if ``den`` is 0."""
    return ratio_sql(f"100 * ({num})", den, places, scale)


def key_sql(col: str) -> str:
    """Text compared case-insensitively after removing outer spaces."""
    return f"lower(trim({col}))"


def returned_sql(col: str) -> str:
    """1 when the normalised status is ``returned``, else 0."""
    return f"(CASE WHEN {key_sql(col)} = 'returned' THEN 1 ELSE 0 END)"


def canonical_status_sql(col: str) -> str:
    """Canonical spelling of a raw status, NULL for anything else."""
    k = key_sql(col)
    return (
        f"(CASE {k} WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' "
        f"WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END)"
    )


def discounted_sql(price: str, discount: str) -> str:
    """Price after a percentage discount, rounded to cents."""
    return ratio_sql(f"{price} * (100 - {discount})", "100", 2, 4)
