"""Generated tables: keys, domains, shares and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators import generate
from vitrine.sources.tables import ShopTables


def test_users_products_orders(spark, sf001):
    t = ShopTables(spark, sf001)
    users = generate.generate_users(spark, t.users, n=3000, seed=3)
    products = generate.generate_products(spark, t.brand_tiers, n=800, seed=3)
    orders = generate.generate_orders(spark, users, products, n=20000, seed=3)
    u = users.collect()
    assert sorted(r.user_id for r in u) == list(range(1001, 4001))
    assert all(18 <= r.age <= 75 and r.signup_date.day <= 28 and 2018 <= r.signup_date.year <= 2024 for r in u)
    regions = {c: i for i, cs in enumerate(generate.REGION_COUNTRIES) for c in cs}
    assert all(r.country in regions for r in u)
    assert all(r.email == f"{r.first_name.lower()}.{r.last_name.lower()}@" + r.email.split("@")[1] for r in u)
    assert all(None not in tuple(r) for r in u)
    premium = sum(r.premium_member for r in u) / len(u)
    assert abs(premium - 0.3) < 0.04
    p = products.collect()
    luxury = {r.brand for r in t.brand_tiers.where("tier = 'luxury'").collect()}
    assert all(r.luxury_brand == (r.brand in luxury) for r in p)
    items = dict(generate.CATEGORY_ITEMS)
    assert all(r.product_name.split(" ", 1)[1] in items[r.category] for r in p)
    assert abs(sum(1 for r in p if r.discount == 0) / len(p) - 0.6) < 0.06
    o = orders.collect()
    ids_u, ids_p = {r.user_id for r in u}, {r.product_id: r.final_price for r in p}
    assert all(r.user_id in ids_u and r.product_id in ids_p for r in o)
    assert all(r.total_price == (ids_p[r.product_id] * r.quantity).quantize(r.total_price) for r in o)
    shares = {s: sum(1 for r in o if r.order_status == s) / len(o) for s, _ in generate.STATUS_WEIGHTS}
    for s, w in generate.STATUS_WEIGHTS:
        assert abs(shares[s] - w / 100) < 0.015
    assert all((r.returns == r.quantity) == (r.order_status == "Returned") for r in o)


def test_same_seed_same_rows_under_any_partitioning(spark, sf001):
    t = ShopTables(spark, sf001)
    a = generate.generate_users(spark, t.users.repartition(1), n=500, seed=9)
    b = generate.generate_users(spark, t.users.repartition(11), n=500, seed=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate.generate_users(spark, t.users, n=500, seed=10)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    orders_a = generate.generate_orders(spark, t.users, t.products, n=1000, seed=1)
    orders_b = generate.generate_orders(spark, t.users.repartition(5), t.products.repartition(3), n=1000, seed=1)
    assert orders_a.exceptAll(orders_b).count() == 0
    assert orders_a.where(F.col("user_id").isNull()).count() == 0
