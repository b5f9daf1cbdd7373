"""Each query against the SQL statement of its result in DuckDB, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.compare import compare_with_sql
from tests.conftest import duck_views
from vitrine.operators import changes, star


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


def test_salted_fact_matches_its_sql(spark, folder, con):
    from vitrine.operators.star import dim_products, dim_users, fact_orders
    from vitrine.sources.tables import ShopTables

    t = ShopTables(spark, folder)
    salted = fact_orders(t.orders, dim_users(t.users), dim_products(t.products, t.brand_tiers), broadcast_rows=0)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    compare_with_sql(salted, con, star.FACT_ORDERS_SQL)


def test_increment_fact_matches_its_sql(spark, folder, con):
    from vitrine.operators.star import dim_products, dim_users, fact_orders_increment
    from vitrine.sources.tables import ShopTables

    t = ShopTables(spark, folder)
    fact = fact_orders_increment(t.orders, dim_users(t.users), dim_products(t.products, t.brand_tiers))
    compare_with_sql(fact, con, star.FACT_ORDERS_SQL)
