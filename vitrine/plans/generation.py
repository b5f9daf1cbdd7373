"""Generation jobs: synthetic shop tables at any size, and the raw CSV dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import generate
from vitrine.schemas import CSV_HEADERS
from vitrine.session import new_work_dir
from vitrine.sources import storage
from vitrine.sources.tables import ShopTables


def write_raw_dataset(
    spark: SparkSession, name_source: DataFrame, brand_tiers: DataFrame, out: str, factor: float = 1.0, seed: int = 0
) -> DataFrame:
    """Generate users, products and orders scaled by ``factor`` (1 = 5000, 1000 and
    8000 rows) and write each as headed CSV under ``out``.

    Returns (table_name, row_count) as read back from each folder.
    """
    users = generate.generate_users(spark, name_source, round(5000 * factor), seed)
    products = generate.generate_products(spark, brand_tiers, round(1000 * factor), seed)
    storage.write_raw_csv(users, f"{out}/users", CSV_HEADERS)
    storage.write_raw_csv(products, f"{out}/products", CSV_HEADERS)
    written_users = spark.read.option("header", "true").csv(f"{out}/users")
    written_products = spark.read.option("header", "true").csv(f"{out}/products")
    orders = generate.generate_orders(
        spark,
        written_users.selectExpr("CAST(User_ID AS BIGINT) AS user_id"),
        written_products.selectExpr(
            "CAST(Product_ID AS BIGINT) AS product_id", "CAST(Price AS DECIMAL(18,2)) AS price",
            "CAST(Discount AS DECIMAL(5,2)) AS discount",
        ),
        round(8000 * factor),
        seed,
    )
    storage.write_raw_csv(orders, f"{out}/orders", CSV_HEADERS)
    counts = [
        (name, spark.read.option("header", "true").csv(f"{out}/{name}").count())
        for name in ("users", "products", "orders")
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def generate_shop_users(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_users(spark, ShopTables(spark, root).users)


def generate_shop_products(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_products(spark, ShopTables(spark, root).brand_tiers)


def generate_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return generate.generate_orders(spark, t.users, t.products)


def generate_raw_dataset(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return write_raw_dataset(spark, t.users, t.brand_tiers, new_work_dir(spark, "raw_dataset"))
