"""Ordered scans within a key that stay balanced when one key is huge.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one task. Here
the rows are range-partitioned by (key, order) first, so a key with a third of the
rows spreads over many partitions, and checkpointed, so that a retried task finds the
same partitions. Windows then run within each part of a key. What a part needs from
the parts before and after it comes from one row per part; only a partition's first
and last key can have several, so that table is bounded by the partition count and
is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

_PART = "__part"


@dataclass(frozen=True)
class ScanSpec:
    """What to add to each row; ``order`` must be a total order within ``key``.

    * always ``__pos``: zero-based position of the row within its key,
    * ``sums``: ``<c>__sum``, running sum of the integer ``c``,
    * ``carry``: ``<c>__last``, last non-NULL value of ``c`` up to the row,
    * ``prev`` / ``next``: ``<c>__prev`` / ``<c>__next``, ``c`` on the neighbouring row.
    """

    key: str
    order: list[str]
    sums: list[str] = field(default_factory=list)
    carry: list[str] = field(default_factory=list)
    prev: list[str] = field(default_factory=list)
    next: list[str] = field(default_factory=list)


def _neighbour_parts(placed: DataFrame, spec: ScanSpec) -> DataFrame:
    """Per part of a key that may span partitions: totals and values of the parts around it."""
    key, at = spec.key, F.struct(*spec.order)
    ends = placed.groupBy(_PART).agg(F.min(F.struct(key)).alias("a"), F.max(F.struct(key)).alias("b"))
    edge_keys = ends.select(F.explode(F.array("a", "b")).alias("k")).select(F.col(f"k.{key}").alias("__key")).distinct()
    parts = (
        placed.join(F.broadcast(edge_keys), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
        .groupBy(F.col(key).alias("__key"), F.col(_PART).alias("__at_part"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(f"sum_{c}") for c in spec.sums],
            *[F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"carry_{c}") for c in spec.carry],
            *[F.max_by(c, at).alias(f"tail_{c}") for c in spec.prev],
            *[F.min_by(c, at).alias(f"head_{c}") for c in spec.next],
        )
    )
    along = Window.partitionBy("__key").orderBy("__at_part")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        "__key",
        "__at_part",
        F.sum("n").over(before).alias("__n_before"),
        *[F.sum(f"sum_{c}").over(before).alias(f"__sum_{c}") for c in spec.sums],
        *[F.last(f"carry_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in spec.carry],
        *[F.lag(f"tail_{c}").over(along).alias(f"__tail_{c}") for c in spec.prev],
        *[F.lead(f"head_{c}").over(along).alias(f"__head_{c}") for c in spec.next],
    )


def ordered_scan(df: DataFrame, spec: ScanSpec, partitions: int | None = None) -> DataFrame:
    """Add position, running sums, carried values and neighbours within each key."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, spec.key, *spec.order)
    placed = ranged.withColumn(_PART, F.spark_partition_id()).checkpoint()

    within = Window.partitionBy(_PART, spec.key).orderBy(*spec.order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = placed.select(
        "*",
        (F.row_number().over(within) - 1).cast("long").alias("__row"),
        F.lead(F.lit(True)).over(within).isNull().alias("__is_last"),
        *[F.sum(c).over(upto).alias(f"__run_{c}") for c in spec.sums],
        *[F.last(c, ignorenulls=True).over(upto).alias(f"__upto_{c}") for c in spec.carry],
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in spec.prev],
        *[F.lead(c).over(within).alias(f"__lead_{c}") for c in spec.next],
    )
    same_part = (F.col(_PART) == F.col("__at_part")) & F.col(spec.key).eqNullSafe(F.col("__key"))
    joined = scanned.join(F.broadcast(_neighbour_parts(placed, spec)), same_part, "left")
    zero = F.lit(0).cast("long")

    def total(*cols: str):
        return sum((F.coalesce(F.col(c), zero) for c in cols), zero)

    return joined.select(
        *df.columns,
        total("__row", "__n_before").alias("__pos"),
        *[total(f"__run_{c}", f"__sum_{c}").alias(f"{c}__sum") for c in spec.sums],
        *[F.coalesce(f"__upto_{c}", f"__carry_{c}").alias(f"{c}__last") for c in spec.carry],
        *[F.when(F.col("__row") == 0, F.col(f"__tail_{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"{c}__prev") for c in spec.prev],
        *[F.when(F.col("__is_last"), F.col(f"__head_{c}")).otherwise(F.col(f"__lead_{c}")).alias(f"{c}__next") for c in spec.next],
    )
