"""Many-to-one joins of a large table to a dimension, safe for hot keys.

Shop orders are heavily skewed: the shared guest account alone holds about a tenth
of them, and one key may hold far more. A plain shuffle join sends every row of a
key to one task. ``lookup_join`` salts the few hottest keys instead:

1. Keys are hot when they hold more than a task's fair share of the rows, 1 / ``spread``.
   They are found from a 1% sample chosen by a hash of each row's identity, so every
   recomputation finds the same keys. Shares add up to one, so there are about
   ``spread`` hot keys at most, however the data is skewed.
2. Rows of a hot key get a salt spread over as many buckets as its share needs; rows
   with a NULL key are spread over all buckets, other rows get salt 0.
3. Dimension rows of hot keys are copied once per bucket (about ``4 * spread`` rows in
   all at most); other dimension rows keep salt 0.
4. Both sides shuffle on (key, salt), so a hot key is split over many tasks.

Results are exact whatever the sample finds: the sample only decides which keys
are split. A dimension proven small (``is_small``) is broadcast instead, with no
sample and no salt; adaptive execution's skew-join handling remains a second line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SALT = "__salt"
_HKEY = "__hot_key"
_BUCKETS = "__buckets"


def _row_hash(df: DataFrame, row_id: list[str] | None):
    cols = row_id or df.columns
    return F.xxhash64(*[F.col(f"`{c}`") for c in cols])


def hot_keys(
    df: DataFrame, keys: list[str], spread: int | None = None, fraction: float = 0.01, row_id: list[str] | None = None
) -> dict[str, dict]:
    """Per column of ``keys`` (all of one type): its hot values and the buckets each needs.

    A value is hot when it holds more than 1 / ``spread`` of the sampled rows, and gets
    buckets for twice its share. The sample keeps the rows whose hash of ``row_id``
    (columns that tell rows apart; all columns by default) falls in one of
    ``1/fraction`` buckets, and its scan reads only ``keys`` and ``row_id``.
    """
    if not keys:
        return {}
    spread = spread or _spread(df)
    buckets = max(1, round(1 / fraction))
    fair_share = df.count() / buckets / spread
    sampled = df.where(F.pmod(_row_hash(df, row_id), F.lit(buckets)) == 0)
    pairs = sampled.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in keys])).alias("p")
    ).select("p.k", "p.v")
    counts = pairs.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    found: dict[str, dict] = {k: {} for k in keys}
    for row in counts.where((F.col("n") >= 2) & (F.col("n") > fair_share)).collect():
        found[row.k][row.v] = min(spread, 2 * math.ceil(row.n / fair_share))
    return found


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A collected limit runs incrementally (one partition, then a growing number)
    and stops once it holds ``max_rows + 1`` rows, so on a large table only a few
    partitions are read; a ``count()`` of the limit would start a task on every
    partition. Only a constant column is brought back.
    """
    return len(df.select(F.lit(True).alias("__one")).limit(max_rows + 1).collect()) <= max_rows


def small_lookup(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small, else unchanged
    (Catalyst then plans a shuffle join)."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def _spread(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    spread: int | None = None,
    broadcast_rows: int = 200_000,
    row_id: list[str] | None = None,
    known_small: bool = False,
    hot: dict | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` whose ``dim_key`` is unique, splitting hot keys.

    ``how`` is ``left`` (keep every fact row) or ``inner``. Returns the fact columns
    followed by the dimension columns; ``dim_key`` is kept as a column of its own.
    A dimension of at most ``broadcast_rows`` rows is broadcast instead of salted.
    ``row_id`` names columns that tell fact rows apart (such as an order id); they
    drive the sample and the salt, so the sample scan stays narrow. Pass
    ``known_small`` when the caller has already proven ``dim`` small, and ``hot``
    when the hot keys were already found (``hot_keys``).
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    clash = set(fact.columns) & set(dim.columns)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    if known_small or (broadcast_rows > 0 and is_small(dim, broadcast_rows)):
        return fact.join(F.broadcast(dim), F.col(fact_key) == F.col(dim_key), how)
    spread = spread or _spread(fact)
    if hot is None:
        hot = hot_keys(fact, [fact_key], spread, row_id=row_id)[fact_key]
    schema = T.StructType([T.StructField(_HKEY, fact.schema[fact_key].dataType), T.StructField(_BUCKETS, T.IntegerType())])
    table = F.broadcast(fact.sparkSession.createDataFrame(list(hot.items()), schema))
    buckets = F.when(F.col(fact_key).isNull(), F.lit(spread)).otherwise(F.coalesce(_BUCKETS, F.lit(1)))
    salted_fact = fact.join(table, F.col(fact_key) == F.col(_HKEY), "left").select(
        *[F.col(f"`{c}`") for c in fact.columns], F.pmod(_row_hash(fact, row_id), buckets).cast("int").alias(_SALT)
    )
    salted_dim = dim.join(table, F.col(dim_key) == F.col(_HKEY), "left").select(
        *[F.col(f"`{c}`") for c in dim.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(_BUCKETS, F.lit(1)) - 1)).alias(_SALT + "_d"),
    )
    cond: Column = (F.col(fact_key) == F.col(dim_key)) & (F.col(_SALT) == F.col(_SALT + "_d"))
    return salted_fact.join(salted_dim, cond, how).drop(_SALT, _SALT + "_d")
