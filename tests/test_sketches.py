"""Approximate figures against exact counts, within their stated error."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine.operators import sketches
from vitrine.sources.tables import ShopTables


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def tables(spark, request):
    return ShopTables(spark, str(data_root() / request.param))


def test_daily_and_monthly_active_users(tables):
    got = {(r.grain, r.period_start): r.active_users for r in sketches.approx_daily_active_customers(tables.orders).collect()}
    dated = tables.orders.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    exact = {}
    for grain, period in (("day", F.to_date("timestamp")), ("month", F.trunc(F.to_date("timestamp"), "month"))):
        for r in dated.groupBy(period.alias("p")).agg(F.count_distinct("user_id").alias("n")).collect():
            exact[(grain, r.p)] = r.n
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 20 if n < 400 else 0), (k, got[k], n)


def test_distinct_customers_by_country(tables):
    got = {r.country: r.customers for r in sketches.approx_distinct_customers_by_country(tables.orders, tables.users).collect()}
    exact = {
        r.country: r.n
        for r in tables.orders.join(tables.users.select("user_id", "country"), "user_id")
        .groupBy("country").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= (0.05 * n if n >= 1000 else 50)


def test_order_value_quantiles_are_within_rank_error(tables):
    got = {r.category: r for r in sketches.approx_order_value_quantiles(tables.orders, tables.products).collect()}
    values = (
        tables.orders.where(F.col("total_price").isNotNull())
        .join(tables.products.select("product_id", "category"), "product_id")
        .select("category", "total_price").collect()
    )
    by_cat = {}
    for r in values:
        by_cat.setdefault(r.category, []).append(r.total_price)
    assert set(got) == set(by_cat)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # The value stands for the quantile levels ((lo - 1) / n, hi / n].
            assert hi >= n * (q - 0.01) and lo - 1 <= n * (q + 0.01), (cat, q, v, lo, hi, n)


def test_heavy_hitters_have_the_promised_bounds(tables):
    got = {r.product_id: r.orders for r in sketches.heavy_hitter_products(tables.orders).collect()}
    ids = [r.product_id for r in tables.orders.select("product_id").collect() if r.product_id is not None]
    exact = Counter(ids)
    n = len(ids)
    threshold, e = 0.001 * n, 0.0001 * n
    for p, f in exact.items():
        if f >= threshold:
            assert p in got
        if f < threshold - e:
            assert p not in got
    for p, c in got.items():
        assert exact[p] - e <= c <= exact[p]


def test_misra_gries_error_bound_with_few_counters(spark):
    # A skewed made-up stream: the bound must hold even when counters run out.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 997).cast("long").alias("product_id")
    ).repartition(4)
    summary = df.mapInPandas(sketches._misra_gries(50, "product_id"), "product_id long, count long")
    merged = {r.product_id: r.c for r in summary.groupBy("product_id").agg(F.sum("count").alias("c")).collect()}
    total = merged.pop(None)
    assert total == 20000
    exact = Counter(r.product_id for r in df.collect())
    for p, c in merged.items():
        assert exact[p] - total / 51 <= c <= exact[p]
    assert 1 in merged
