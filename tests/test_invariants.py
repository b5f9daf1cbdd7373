"""Invariants that hold on any data, checked on the regular and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from vitrine.plans.kpis import fact_orders
from vitrine.schemas import SHOP_ORDERS
from vitrine.sources.tables import ShopTables, read_catalog_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


def test_fact_has_one_row_per_order(spark, folder):
    fact = fact_orders(spark, folder)
    orders = ShopTables(spark, folder).orders
    assert fact.count() == orders.count() == fact.select("order_id").distinct().count()


def test_read_by_catalog_name(spark, sf0001):
    spark.read.parquet(f"{sf0001}/shop_orders.parquet").createOrReplaceGlobalTempView("shop_orders")
    df = read_catalog_table(spark, "global_temp", "shop_orders")
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in SHOP_ORDERS.fields]
    assert df.count() == ShopTables(spark, sf0001).orders.count()
