"""Models: clusters at a fixed point, a useful and calibrated risk score, forecasts."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from vitrine.functions.status import match_key
from vitrine.operators import models
from vitrine.sources.tables import ShopTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_is_converged(spark, folder):
    from tests.conftest import data_root

    t = ShopTables(spark, str(data_root() / folder))
    rows = models.kmeans_customer_clusters(t.orders, t.users).collect()
    centroids = {}
    for r in rows:
        centroids.setdefault(r.cluster, (r.centroid_orders, r.centroid_revenue))
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    assert [centroids[i][1] for i in range(5)] == sorted(centroids[i][1] for i in range(5))
    for c, (cx, cy) in centroids.items():
        members = [r for r in rows if r.cluster == c]
        assert math.isclose(sum(r.f_orders for r in members) / len(members), cx, abs_tol=1e-9)
        assert math.isclose(sum(r.f_revenue for r in members) / len(members), cy, abs_tol=1e-9)
    for r in rows:
        own = (r.f_orders - r.centroid_orders) ** 2 + (r.f_revenue - r.centroid_revenue) ** 2
        best = min((r.f_orders - x) ** 2 + (r.f_revenue - y) ** 2 for x, y in centroids.values())
        assert own <= best + 1e-12
    assert len({r.user_id for r in rows}) == len(rows)


def _auc(pairs):
    """Area under the ROC curve: the chance a returned order outranks a kept one."""
    import bisect

    pos = [p for p, y in pairs if y]
    neg = sorted(p for p, y in pairs if not y)
    wins = 0.0
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_return_risk_quality(spark, folder, tmp_path):
    from tests.conftest import data_root

    t = ShopTables(spark, str(data_root() / folder))
    features = models.order_risk_features(t.orders, t.products, t.users, t.brand_tiers)
    path = str(tmp_path / "model")
    models.train_return_risk(features, date(2024, 1, 1), path)
    scored = models.score_return_risk(features, path, 2024)
    status = match_key(F.col("order_status"))
    eligible = (
        t.orders.where((F.year("timestamp") == 2024) & status.isin("completed", "returned"))
        .select("order_id", (status == "returned").alias("y"))
        .join(scored, "order_id")
        .collect()
    )
    positives = sum(1 for r in eligible if r.y)
    assert scored.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
    if positives >= 200:
        assert _auc([(r.return_probability, r.y) for r in eligible]) >= 0.58
        mean_p = sum(r.return_probability for r in eligible) / len(eligible)
        assert abs(mean_p - positives / len(eligible)) <= 0.03


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_repurchase_forecast_against_what_happened(spark, folder, tmp_path):
    from tests.conftest import data_root

    t = ShopTables(spark, str(data_root() / folder))
    as_of, end = date(2024, 1, 1), date(2024, 1, 1) + timedelta(days=models.REPURCHASE_DAYS)
    before = t.orders.where(F.col("timestamp") < F.lit(as_of))
    models.train_repurchase(t.orders, t.users, as_of, str(tmp_path / "model"))
    scored = models.score_repurchase(t.orders, t.users, as_of, str(tmp_path / "model"))
    later = t.orders.where((F.col("timestamp") >= F.lit(as_of)) & (F.col("timestamp") < F.lit(end)))
    again = {r.user_id for r in later.select("user_id").distinct().collect()}
    rows = [(r.repurchase_probability, r.user_id in again) for r in scored.collect()]
    assert len(rows) == t.users.join(before, "user_id", "left_semi").count()
    assert all(0 <= p <= 1 for p, _ in rows)
    assert _auc(rows) >= 0.55
    assert abs(sum(p - y for p, y in rows) / len(rows)) <= 0.05


def test_demand_forecast_covers_three_months(spark, sf001):
    t = ShopTables(spark, sf001)
    rows = models.demand_forecast(t.orders, t.products).collect()
    cats = {r.category for r in rows}
    assert len(rows) == 3 * len(cats)
    assert all(r.forecast_units >= 0 for r in rows)
    assert {r.forecast_month for r in rows} == {date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)}


@pytest.mark.parametrize("folder,bound", [("sf0.01", 0.25), ("sf0.1", 0.15)])
def test_demand_forecast_held_out_accuracy(spark, folder, bound):
    """Forecast Oct-Dec 2023 from the history before it; compare with what sold."""
    from datetime import datetime

    from tests.conftest import data_root

    t = ShopTables(spark, str(data_root() / folder))
    cut, end = datetime(2023, 10, 1), datetime(2024, 1, 1)
    forecast = models.demand_forecast(t.orders.where(F.col("timestamp") < cut), t.products)
    held_out = t.orders.where((F.col("timestamp") >= cut) & (F.col("timestamp") < end))
    actual = models.monthly_category_units(held_out, t.products).withColumnRenamed("month", "forecast_month")
    rows = forecast.join(actual, ["category", "forecast_month"], "full_outer").collect()
    error = sum(abs((r.forecast_units or 0) - (r.units or 0)) for r in rows)
    sold = sum(r.units or 0 for r in rows)
    assert error / sold <= bound
