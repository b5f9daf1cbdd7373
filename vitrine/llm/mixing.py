"""Interleaving sources so that each keeps its target share of the text all along."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

#: Most blocks whose slots every executor gets as a whole; more are joined by a shuffle.
BROADCAST_BLOCKS = 4_000_000


def fair_schedule(weights: Sequence[float], blocks: Sequence[int]) -> tuple[array, array, array]:
    """Slots of all blocks in a proportionate-fair order: (number of the weight, block, slot).

    With ``share`` a weight's part of the sum, its block ``k`` may not start before slot
    ``floor(k / share)`` and must be done by ``ceil((k + 1) / share)``; each slot takes the
    released block with the earliest deadline. As the shares add up to one, no deadline is
    missed, so that after any number of slots each is less than one block away from its
    share, until it runs out of blocks. Slots without a released block stay empty.
    """
    # In whole numbers, so that no error adds up. A weight of less than 2 ** -40 of the largest counts as that.
    top = max(weights, default=1.0)
    units = [max(int(w / top * 2**60), 2**20) for w in weights]
    total = sum(units)
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    of, index, slots = array("q"), array("q"), array("q")
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // units[s]), s, k))
        _, s, k = heapq.heappop(ready)
        of.append(s)
        index.append(k)
        slots.append(slot)
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) * total // units[s], s, k + 1))
        slot += 1
    return of, index, slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_chars: int = 65_536,
    flatten: float = 0.5,
    rows_per_run: int = 10_000,
) -> DataFrame:
    """``docs`` in mixed order, with ``mix_slot`` and ``mix_offset`` to sort by.

    Each source is cut into blocks of ``block_chars`` characters, in an order shuffled by
    a hash of the id, and ``fair_schedule`` gives every block its slot. ``weights``
    are the target shares by source; without them a source weighs its number of characters
    to the power ``flatten``, which lifts small sources. A source missing from ``weights``
    weighs a thousandth of all others, or less if there are more than 100. Sources of equal
    weight and length take turns in the slots of their group, so that only one row per group
    and the slots of the blocks pass through the driver. Every row appears once: when a source has run out, its slots
    stay empty and the others keep their proportions. A text longer than a block takes up
    the blocks it covers. Null texts count as empty, and rows without a source are a source
    of their own. Repeated rows are placed one by one. Existing columns of the two new
    names are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    length = F.coalesce(F.length(text_col), F.lit(0)).cast("bigint")
    ensure_checkpoint_dir(spark)
    runs = max(1, -(-docs.count() // rows_per_run))

    # The caller's columns are numbered on the way, so that no name can clash.
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_offset")]
    docs = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), length.alias("length"),
        *[F.col(f"`{c}`").alias(f"own{k}") for k, c in enumerate(columns)],
    )
    id_col, source_col, length = "id", "source", F.col("length")

    # A running sum of characters per source in two levels: within runs, then over the runs.
    shuffled = F.xxhash64(F.col(id_col))
    rows = docs.withColumns({"__len": length, "__run": F.pmod(F.shiftright(shuffled, 20), F.lit(runs))})
    sums = (
        rows.groupBy(F.col(source_col).alias("__s"), F.col("__run").alias("__r")).agg(F.sum("__len").alias("__sum"))
        .checkpoint()
    )
    given = spark.createDataFrame(
        pa.table({"__of": pa.array(list(weights or {}), pa.string()),
                  "__weight": pa.array([float(w) for w in (weights or {}).values()], pa.float64())})
    )
    sources = sums.groupBy("__s").agg(F.sum("__sum").alias("__chars")).join(
        F.broadcast(given), F.col("__s").eqNullSafe(F.col("__of")), "left").drop("__of")
    groups = sources.groupBy("__weight", "__chars").agg(F.count("*").alias("n")).orderBy("__chars", "__weight").collect()
    share = [(g["__weight"] or 0.0) if weights else max(g["__chars"], 1) ** flatten for g in groups]
    least = sum(w * g["n"] for w, g in zip(share, groups)) / max(1000, 10 * sum(g["n"] for g in groups)) or 1.0
    of, index, slot = fair_schedule(
        [(w or least) * g["n"] for w, g in zip(share, groups)],
        [(g["__chars"] // block_chars + 1) * g["n"] for g in groups],
    )
    slots = spark.createDataFrame(pa.table({"__of": pa.array(of, pa.int64()), "__index": pa.array(index, pa.int64()),
                                            "__slot": pa.array(slot, pa.int64())}))
    numbers = spark.createDataFrame(pa.table({
        "__group": pa.array(range(len(groups)), pa.int64()), "__size": pa.array([g["n"] for g in groups], pa.int64()),
        "__c": pa.array([g["__chars"] for g in groups], pa.int64()),
        "__w": pa.array([g["__weight"] for g in groups], pa.float64()),
    }))
    turn = F.row_number().over(Window.partitionBy("__weight", "__chars").orderBy("__s")) - 1
    members = sources.withColumn("__turn", turn).join(
        F.broadcast(numbers), (F.col("__chars") == F.col("__c")) & F.col("__weight").eqNullSafe(F.col("__w"))
    ).select(F.col("__s").alias("__m"), "__group", "__size", "__turn")
    before = Window.partitionBy("__s").orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sums.withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
        .join(members, F.col("__s").eqNullSafe(F.col("__m"))).drop("__m", "__sum")
    )
    inside = Window.partitionBy(source_col, "__run").orderBy(shuffled, id_col, "__len")
    rows = rows.withColumn(
        "__in", F.coalesce(F.sum("__len").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    placed = (
        rows.join(sums, F.col(source_col).eqNullSafe(F.col("__s")) & (F.col("__run") == F.col("__r")))
        .withColumn("__at", F.col("__before") + F.col("__in"))
        .withColumn("__block", F.expr(f"__at div {block_chars}"))
    )
    timed = placed.join(
        F.broadcast(slots) if len(slot) <= BROADCAST_BLOCKS else slots,
        (F.col("__group") == F.col("__of")) & (F.col("__block") * F.col("__size") + F.col("__turn") == F.col("__index")),
    )
    ordered = timed.withColumn("__offset", F.col("__at") % block_chars).orderBy("__slot", "__offset", "id")
    return ordered.select(
        *[F.col(f"own{k}").alias(c) for k, c in enumerate(columns)], F.col("__slot").alias("mix_slot"), F.col("__offset").alias("mix_offset")
    )
