"""KPI jobs: read the raw tables under ``root``, report.

Each function takes a session and a folder of Parquet tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import kpis, star
from vitrine.sources.tables import ShopTables


def raw_sales(spark: SparkSession, root: str) -> star.RawSales:
    """Order sums from the raw tables under ``root``."""
    t = ShopTables(spark, root)
    return star.RawSales(t.orders, star.dim_users(t.users), star.dim_products(t.products, t.brand_tiers))


def clv_by_order_month(spark: SparkSession, root: str) -> DataFrame:
    return kpis.clv_by_order_month(raw_sales(spark, root))


def country_sales(spark: SparkSession, root: str) -> DataFrame:
    return kpis.country_sales(raw_sales(spark, root))


def clv_by_category(spark: SparkSession, root: str) -> DataFrame:
    return kpis.clv_by_category(raw_sales(spark, root))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    return kpis.return_rates(raw_sales(spark, root))


def category_market_share(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_market_share(raw_sales(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return kpis.customer_segments(raw_sales(spark, root))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return kpis.segment_counts(raw_sales(spark, root))


def revenue_growth_day_weighted(spark: SparkSession, root: str) -> DataFrame:
    return kpis.revenue_growth_day_weighted(raw_sales(spark, root))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpis.revenue_growth(raw_sales(spark, root))


def clv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return kpis.clv_by_cohort(raw_sales(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_time(ShopTables(spark, root).orders)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return star.dim_products(t.products, t.brand_tiers)


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_users(ShopTables(spark, root).users)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return star.build_star(t.users, t.products, t.orders, t.brand_tiers).fact_orders
