"""Report jobs: each reads the raw tables under ``root`` and returns a lazy result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import baskets, enrich, reports, visits
from vitrine.sources.tables import ShopTables


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.revenue_by_region(t.orders, t.users, t.country_regions)


def luxury_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.luxury_share_by_country(t.orders, t.users, t.products, t.brand_tiers, t.country_regions)


def return_rates_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.return_rates_by_year_month(t.orders, t.products)


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.top_products_by_category(t.orders, t.products)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.top_customers(t.orders, t.users)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.repeat_purchase_rate(t.orders, t.users)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.cohort_retention(t.orders, t.users)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.rfm_scores(t.orders, t.users)


def basket_by_brand_tier(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.basket_by_brand_tier(t.orders, t.products, t.brand_tiers)


def discount_band_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.discount_band_sales(t.orders, t.products)


def stock_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.stock_vs_demand(t.products, t.orders)


def premium_vs_standard_clv(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.premium_vs_standard_clv(t.orders, t.users)


def conversion_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.conversion_by_price_band(t.orders, t.products)


def signup_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.signup_to_first_order(t.orders, t.users)


def orders_before_signup(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.orders_before_signup(t.orders, t.users)


def daily_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_order_kpis(ShopTables(spark, root).orders)


def year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_over_year_growth(ShopTables(spark, root).orders)


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.running_revenue(ShopTables(spark, root).orders)


def category_brand_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.category_brand_rollup(t.orders, t.products)


def demographic_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.demographic_sales(t.orders, t.users)


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.customer_lifetime_summary(t.orders, t.users)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.product_performance(t.orders, t.products)


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrivals_report(ShopTables(spark, root).orders)


def apply_discount(spark: SparkSession, root: str) -> DataFrame:
    return enrich.apply_discount(ShopTables(spark, root).products)


def flag_luxury(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return enrich.flag_luxury(t.products, t.brand_tiers)


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return enrich.price_orders(t.orders, t.products)


def derive_returns(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_returns(ShopTables(spark, root).orders)


def derive_email(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_email(ShopTables(spark, root).users)


def normalize_order_status(spark: SparkSession, root: str) -> DataFrame:
    return enrich.normalize_order_status(ShopTables(spark, root).orders)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return enrich.clean_users(t.users, t.country_regions)


def price_realisation(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.price_realisation(t.orders, t.products)


def customer_churn(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.customer_churn(t.orders, t.users, t.country_regions)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.basket_size_distribution(ShopTables(spark, root).orders)


def also_bought(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return baskets.also_bought(t.orders, t.products)


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return baskets.product_bundles(t.orders, t.products)


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.shopping_sessions(ShopTables(spark, root).events)
