"""Distributed tiles and ranks against a brute-force NTILE."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.operators.ranking import add_tile, global_rank


def _ntile(n: int, tiles: int) -> list[int]:
    q, r = divmod(n, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + (1 if t <= r else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 23, 101])
def test_tiles_match_ntile_with_ties(spark, n):
    rows = [(k, k % 3) for k in range(n)]  # many ties on the measure
    df = spark.createDataFrame(rows, "key long, measure long").repartition(7)
    tiled = add_tile(df, [F.desc("measure"), F.asc("key")], 5, "tile")
    got = [r.tile for r in tiled.orderBy(F.desc("measure"), F.asc("key")).collect()]
    assert got == _ntile(n, 5)


def test_global_rank_is_a_permutation_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id").alias("k"))
    ranked = global_rank(df.repartition(13), [F.asc("v"), F.asc("k")], "r")
    rows = ranked.select("v", "k", "r", "__n").collect()
    assert sorted(r.r for r in rows) == list(range(5000))
    assert all(r["__n"] == 5000 for r in rows)
    by_rank = sorted(rows, key=lambda r: r.r)
    assert [(r.v, r.k) for r in by_rank] == sorted((r.v, r.k) for r in rows)


def test_null_keys_sort_last(spark):
    df = spark.createDataFrame([(None, 1), (5, 1), (3, 1)], "key long, m long")
    tiled = add_tile(df, [F.desc("m"), F.asc_nulls_last("key")], 5, "t")
    assert {r.key: r.t for r in tiled.collect()} == {3: 1, 5: 2, None: 3}
