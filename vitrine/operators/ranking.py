"""Exact global ranks and quantile tiles without a single-partition window.

``NTILE(5) OVER (ORDER BY x)`` has no PARTITION BY, so Spark evaluates it in one
task over every customer. Here the rows are globally sorted instead (a range
shuffle over all tasks), the sorted result is checkpointed to the shared folder so
that a recomputation cannot move rows between partitions, and each row's rank is
its partition's offset plus its position inside the partition. The offsets come
from one count per partition, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

_PID = "__pid"
_POS = "__pos"


def global_rank(df: DataFrame, order: list[Column], out: str = "rank0") -> DataFrame:
    """Add ``out`` = zero-based position of each row in the total order ``order``,
    and ``__n`` = the row count. ``order`` must be a total order (end with a key).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__cnt"))
    every = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(every).alias("__n"),
    )
    return (
        placed.join(F.broadcast(offsets), _PID)
        .withColumn(out, F.col("__offset") + F.col(_POS))
        .drop(_PID, _POS, "__offset")
    )


def tile_of(rank0: Column, n: Column, tiles: int) -> Column:
    """Tile (1 = first) of zero-based rank ``rank0`` among ``n`` rows cut into
    ``tiles`` consecutive groups, the first ``n mod tiles`` one row larger."""
    q = F.floor(n / tiles).cast("long")
    r = (n - q * tiles).cast("long")
    big = r * (q + 1)
    return (
        F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1)
        .otherwise(r + F.floor((rank0 - big) / F.when(q > 0, q)) + 1)
        .cast("int")
    )


def add_tile(df: DataFrame, order: list[Column], tiles: int, out: str) -> DataFrame:
    """Add column ``out`` equal to ``NTILE(tiles) OVER (ORDER BY order)``."""
    ranked = global_rank(df, order, "__rank0")
    return ranked.withColumn(out, tile_of(F.col("__rank0"), F.col("__n"), tiles)).drop("__rank0", "__n")
