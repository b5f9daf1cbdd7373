"""Orders joined to what was known about their customer when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.changes import SCD2_USER_HISTORY_SQL
from vitrine.operators.joins import lookup_join
from vitrine.operators.sequences import ScanSpec, ordered_scan
from vitrine.operators.star import day_key


def orders_with_versions(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """``orders`` with ``userkey`` and the user's ``version``, ``country`` and ``premium_member`` at order time.

    ``versions`` is a user history with validity intervals. Versions and orders are sorted together by user and
    time, and each order takes the last version before it, so that the orders of a busy account spread
    over many tasks and are never paired with all of its versions. The three columns are NULL
    for an undated order and for one outside every version, such as after the account was deleted.
    """
    held = F.struct("version", "country", "premium_member", "valid_to").alias("held")
    starts = versions.select("user_id", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), F.col("version").cast("long").alias("seq"), held)
    placed = orders.withColumns({"at": F.col("timestamp"), "kind": F.lit(1), "seq": F.col("order_id")})
    rows = placed.unionByName(starts, allowMissingColumns=True)
    scanned = ordered_scan(rows, ScanSpec(key="user_id", order=["at", "kind", "seq"], carry=["held"])).where("kind = 1")
    valid = F.coalesce(F.col("timestamp") < F.col("held__last.valid_to"), F.col("timestamp").isNotNull())
    return scanned.select(
        *orders.columns,
        F.when(F.col("held__last").isNotNull(), F.col("user_id")).alias("userkey"),
        *[F.when(valid, F.col(f"held__last.{c}")).alias(c) for c in ("version", "country", "premium_member")],
    )


def fact_with_history(orders: DataFrame, versions: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The order fact with the country and premium flag that each customer had when ordering."""
    columns = ["order_id", "user_id", "product_id", "quantity", "total_price", "order_status", "timestamp"]
    known = orders_with_versions(orders.select(*columns), versions)
    products = dim_products.select("productkey", "category")
    day = F.to_date("timestamp")
    return lookup_join(known, products, "product_id", "productkey", row_id=["order_id"]).select(
        "order_id", "userkey", F.col("version").alias("user_version"), "country", "premium_member", "productkey", "category",
        day_key(day).alias("date_id"), F.year(day).alias("year"), F.month(day).alias("month"),
        "quantity", "total_price", "order_status",
    )


FACT_WITH_HISTORY_SQL = f"""
WITH v AS ({SCD2_USER_HISTORY_SQL})
SELECT o.order_id, u.user_id AS userkey, v.version AS user_version, v.country, v.premium_member,
       p.product_id AS productkey, p.category, strftime(CAST(o."timestamp" AS DATE), '%Y%m%d') AS date_id,
       year(o."timestamp") AS year, month(o."timestamp") AS month, o.quantity, o.total_price, o.order_status
FROM shop_orders o
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
LEFT JOIN v ON o.user_id = v.user_id AND o."timestamp" IS NOT NULL
           AND (v.valid_from IS NULL OR v.valid_from <= o."timestamp") AND (v.valid_to IS NULL OR o."timestamp" < v.valid_to)
"""
