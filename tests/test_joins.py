"""The skew-safe join gives the plain join's rows and spreads hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators.joins import hot_keys, lookup_join


def _data(spark):
    # One key holds a third of the rows; some keys are NULL or unknown.
    facts = spark.range(0, 30000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .when(F.col("id") % 89 == 0, F.lit(999999))
        .otherwise(F.col("id") % 500)
        .cast("long")
        .alias("user_id"),
    )
    dims = spark.range(0, 500).select(F.col("id").alias("uid"), (F.col("id") * 10).alias("attr"))
    return facts, dims


def test_salted_join_equals_plain_join(spark):
    facts, dims = _data(spark)
    for how in ("left", "inner"):
        for row_id in (None, ["order_id"]):
            salted = lookup_join(facts, dims, "user_id", "uid", how, spread=16, broadcast_rows=0, row_id=row_id)
            plain = facts.join(dims, facts.user_id == dims.uid, how)
            cols = ["order_id", "user_id", "uid", "attr"]
            assert sorted(salted.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_hot_key_is_found_and_split(spark):
    facts, dims = _data(spark)
    assert 7 in hot_keys(facts, ["user_id"])["user_id"]
    salted = lookup_join(facts, dims, "user_id", "uid", "left", spread=16, broadcast_rows=0)
    # Adaptive execution would merge these small partitions again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = salted.where(F.col("user_id") == 7).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 10000


def test_every_key_above_a_fair_share_is_split(spark):
    # 200 keys of 0.5% of the rows each, four times the fair share of 800 tasks.
    facts = spark.range(0, 400_000).select(F.col("id").alias("order_id"), (F.col("id") % 200).alias("user_id"))
    hot = hot_keys(facts, ["user_id"], spread=800, row_id=["order_id"])["user_id"]
    assert set(hot) == set(range(200))
    assert sum(hot.values()) <= 4 * 800


def test_small_dimension_is_broadcast(spark):
    facts, dims = _data(spark)
    joined = lookup_join(facts, dims, "user_id", "uid", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
