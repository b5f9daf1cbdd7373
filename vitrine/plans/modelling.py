"""Model jobs over the raw tables under ``root``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import models
from vitrine.session import new_work_dir
from vitrine.sources.tables import ShopTables


def kmeans_customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return models.kmeans_customer_clusters(t.orders, t.users)


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on orders before 2024, save the model, then score 2024 from the saved copy."""
    t = ShopTables(spark, root)
    features = models.order_risk_features(t.orders, t.products, t.users, t.brand_tiers)
    path = new_work_dir(spark, "return_risk_model")
    models.train_return_risk(features, date(2024, 1, 1), path)
    return models.score_return_risk(features, path, 2024)


def repurchase_model(spark: SparkSession, root: str) -> DataFrame:
    """Who orders again in the first half of 2024, as forecast at its start."""
    t = ShopTables(spark, root)
    path, as_of = new_work_dir(spark, "repurchase_model"), date(2024, 1, 1)
    models.train_repurchase(t.orders, t.users, as_of, path)
    return models.score_repurchase(t.orders, t.users, as_of, path)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return models.demand_forecast(t.orders, t.products)
