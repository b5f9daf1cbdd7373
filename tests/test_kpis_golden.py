"""KPIs on a twelve-order fixture whose expected values were worked out by hand.

The rows are made up for the test: a padded upper-case status, a NULL status,
an unknown user, an unknown product, an undated order, a zero-revenue order
after a month gap and a user who never orders.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from vitrine.operators import star
from vitrine.schemas import BRAND_TIERS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_USERS


def _users(spark):
    rows = [
        (1001, "Ada", "Lang", "Germany", True),
        (1002, "Ben", "Roth", "Germany", False),
        (1003, "Cy", "Mori", "Japan", True),
        (1004, "Di", "Vega", "USA", False),
        (1005, "Ed", "Shaw", "USA", False),
        (1006, "Flo", "Petit", "France", False),
        (1007, "Gus", "Kerr", "Canada", False),
    ]
    full = [(u, f, l, None, None, c, None, None, D("0.00"), p) for u, f, l, c, p in rows]
    return spark.createDataFrame(full, SHOP_USERS)


def _products(spark):
    rows = [
        (2001, "Red Hoodie", "Tops", "Nike", D("100.00"), 5, D("0.00"), None),
        (2002, "Black Boots", "Footwear", "Gucci", D("250.00"), 5, D("20.00"), None),
        (2003, "Blue Hat", "Accessories", "Zara", D("20.10"), 5, D("50.00"), None),
        (2004, "Red Coat", "Outerwear", "Prada", D("0.00"), 5, D("0.00"), None),
    ]
    return spark.createDataFrame(rows, SHOP_PRODUCTS)


def _tiers(spark):
    return spark.createDataFrame(
        [("Nike", "mass"), ("Gucci", "luxury"), ("Zara", "mass"), ("Prada", "luxury")], BRAND_TIERS
    )


def _orders(spark):
    def ts(d):
        return None if d is None else datetime.fromisoformat(d)

    rows = [
        (3001, 1001, 2001, 1, D("100.00"), "Completed", "2023-01-05"),
        (3002, 1001, 2002, 2, D("400.00"), "Returned", "2023-01-20"),
        (3003, 1001, 2001, 3, D("300.00"), "Completed", "2023-02-10"),
        (3004, 1002, 2001, 2, D("200.00"), " RETURNED ", "2023-01-05"),
        (3005, 1002, 2003, 1, D("10.05"), "Cancelled", "2024-01-15"),
        (3006, 1003, 2002, 1, D("200.00"), None, "2023-02-10"),
        (3007, 1004, 2001, 1, D("100.00"), "Pending", "2023-01-20"),
        (3008, 1005, 2001, 1, D("100.00"), "Completed", "2024-01-15"),
        (3009, 1006, 2004, 1, D("0.00"), "Completed", "2023-04-01"),
        (3010, 9999, 2002, 1, D("200.00"), "Completed", "2023-02-10"),
        (3011, 1003, 8888, 1, D("50.00"), "Completed", "2023-05-03"),
        (3012, 1004, 2003, 2, D("20.10"), "Completed", None),
    ]
    full = [(o, u, p, q, t, s, None, ts(d), datetime(2025, 1, 1)) for o, u, p, q, t, s, d in rows]
    return spark.createDataFrame(full, SHOP_ORDERS)


@pytest.fixture(scope="module")
def fixture_star(spark):
    return star.build_star(_users(spark), _products(spark), _orders(spark), _tiers(spark))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_star_shapes(fixture_star):
    assert fixture_star.dim_users.count() == 7
    assert fixture_star.dim_products.count() == 4
    assert fixture_star.dim_time.count() == 7
    assert fixture_star.dim_time.where("date_id IS NULL").count() == 1
    fact = {r.order_id: r for r in fixture_star.fact_orders.collect()}
    assert len(fact) == 12
    assert fact[3010].userkey is None and fact[3010].country is None
    assert fact[3011].productkey is None and fact[3011].category is None
    assert fact[3012].date_id is None and fact[3012].year is None
    assert fact[3004].order_status == " RETURNED "
    prices = {r.productkey: r.final_price for r in fixture_star.dim_products.collect()}
    assert prices == {2001: D("100.00"), 2002: D("200.00"), 2003: D("10.05"), 2004: D("0.00")}


def test_dates_are_calendar_days(fixture_star):
    days = {r.date_id: (r.year, r.month, r.day) for r in fixture_star.dim_time.collect() if r.date_id}
    assert days["20230105"] == (2023, 1, 5)
    assert date(2023, 4, 1).strftime("%Y%m%d") in days
