"""Products bought by the same customers."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations

from pyspark.sql.functions import spark_partition_id

from vitrine.operators import baskets
from vitrine.operators.baskets import also_bought, product_bundles
from vitrine.sources.tables import ShopTables


def test_busy_customers_count_in_full(spark):
    """Customer 1 has bought everything, in more products than a block holds."""
    bought = {1: range(12), 2: (0, 1, 2), 3: (1, 2), 1001: (5, 6), 4: (3, 99)}
    rows = [(u, p) for u, products in bought.items() for p in products] * 2 + [(None, 1), (2, None)]
    orders = spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    products = spark.createDataFrame([(p,) for p in range(12)], "product_id bigint")
    shared = Counter(pair for u in (1, 2, 3) for pair in permutations(bought[u], 2))
    expected = set()
    for p in range(12):
        best = sorted((-n, other) for (this, other), n in shared.items() if this == p)[:5]
        expected |= {(p, rank + 1, other, -n) for rank, (n, other) in enumerate(best)}
    assert set(map(tuple, also_bought(orders, products, block=3).collect())) == expected


def test_product_bundles_match_brute_force(spark, odd):
    tables = ShopTables(spark, odd)
    rows = [(u, p, None) for u in range(1, 8) for p in (1, 2, 3, 4)[: 2 + u % 3]] * 2 + [(1001, 1, None), (None, 2, None), (3, 99, None), (3, None, None)]
    orders = spark.createDataFrame(rows, "user_id bigint, product_id bigint, quantity int")
    products = spark.createDataFrame([(p,) for p in (1, 2, 3, 4)], "product_id bigint")
    for orders, products, least in ((orders, products, 2), (tables.orders, tables.products, 3)):
        known = {r.product_id for r in products.collect()}
        bought: dict = {}
        for r in orders.collect():
            if r.product_id in known and r.user_id not in (None, 1001):
                bought.setdefault(r.user_id, set()).add(r.product_id)
        pairs = Counter(c for items in bought.values() for c in combinations(sorted(items), 2))
        triples = Counter(c for items in bought.values() for c in combinations(sorted(items), 3) if all(pairs[p] >= least for p in combinations(c, 2)))
        found = {(r.products, r.size, r.customers) for r in product_bundles(orders, products, min_customers=least).collect()}
        assert {x for x in found if x[1] == 3} == {(",".join(map(str, c)), 3, n) for c, n in triples.items() if n >= least}
        for listed, size, customers in found:
            items = set(map(int, listed.split(",")))
            assert size == len(items) and customers == sum(items <= other for other in bought.values())


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """Fifty customers of twenty products make 9,500 pairs out of a thousand rows."""
    monkeypatch.setattr(baskets, "_PAIRS", 500)
    rows = [(u, p) for u in range(50) for p in range(u, u + 20)]
    orders = spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    pairs, tasks = baskets._paired(orders, ["user_id"], "product_id")
    held = [r["count"] for r in pairs.groupBy(spark_partition_id()).count().collect()]
    assert tasks == 21 and sum(held) == 9_500 and max(held) <= 8 * 190
    shared = Counter(pair for u in range(50) for pair in permutations(range(u, u + 20), 2))
    found = also_bought(orders, orders.select("product_id").distinct()).collect()
    assert len(found) == 69 * 5 and all(r.shared_customers == shared[r.product_id, r.other_product_id] for r in found)


def test_bundles_are_found_in_many_tasks(spark, monkeypatch):
    """Customer u has bought products u to u + 19, so eighteen customers share three in a row."""
    monkeypatch.setattr(baskets, "_PAIRS", 500)
    orders = spark.createDataFrame([(u, p) for u in range(50) for p in range(u, u + 20)], "user_id bigint, product_id bigint")
    found = product_bundles(orders, orders.select("product_id").distinct(), min_customers=18)
    assert set(map(tuple, found.collect())) == {(f"{p},{p + 1},{p + 2}", 3, 18) for p in range(17, 50)}
