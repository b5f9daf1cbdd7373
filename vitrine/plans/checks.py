"""Data-quality and approximate-dashboard jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import quality, sketches
from vitrine.session import new_work_dir
from vitrine.sources.tables import ShopTables


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Broken load rules per order.

    The orders are written once, unchanged but for a list of their broken rules: those
    that may be loaded to the partition ``valid=true``, the others to ``valid=false``.
    """
    t = ShopTables(spark, root)
    out = new_work_dir(spark, "order_load")
    checked = quality.check_orders(t.orders, t.users, t.products).withColumn("valid", F.size("broken_rules") == 0)
    checked.write.partitionBy("valid").parquet(out)
    return quality.violations(spark.read.schema(checked.schema).parquet(out).where("NOT valid"))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return quality.data_quality_summary(t.orders, t.users, t.products, t.country_regions, t.brand_tiers)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_active_customers(ShopTables(spark, root).orders)


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sketches.approx_distinct_customers_by_country(t.orders, t.users)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sketches.approx_order_value_quantiles(t.orders, t.products)


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_products(ShopTables(spark, root).orders)
