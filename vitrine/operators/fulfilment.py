"""Reports on what happens to orders after the sale: cancellations, returns, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import percent
from vitrine.functions.sqltext import key_sql, percent_sql
from vitrine.functions.status import match_key
from vitrine.operators.changes import APPLY_ORDER_UPDATES_SQL, apply_order_updates
from vitrine.operators.enrich import CLEAN_USERS_SQL, clean_users
from vitrine.operators.joins import small_lookup


def net_revenue_by_month(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Revenue per month of order, and what remains of it after cancellations and returns.

    A later return lowers the month of its order. Pending orders and those without a
    status still count as revenue.
    """
    dated = orders.where(F.col("timestamp").isNotNull())
    current = apply_order_updates(dated, updates, keep=["timestamp", "total_price"])

    def revenue(status: str | None = None):
        price = F.col("total_price") if status is None else F.when(F.col("status") == status, F.col("total_price"))
        return F.coalesce(F.sum(price), F.lit(0)).cast("decimal(28,2)")

    monthly = current.groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month")).agg(
        revenue().alias("gross_revenue"),
        revenue("Cancelled").alias("cancelled_revenue"),
        revenue("Returned").alias("returned_revenue"),
        revenue("Pending").alias("pending_revenue"),
    )
    net = F.col("gross_revenue") - F.col("cancelled_revenue") - F.col("returned_revenue")
    return monthly.withColumn("net_revenue", net.cast("decimal(28,2)"))


def return_reasons(
    orders: DataFrame, products: DataFrame, updates: DataFrame, shipments: DataFrame, notices: DataFrame
) -> DataFrame:
    """Returned orders per category, size and stated reason, as a share of the category and size.

    An order's reason is that of its latest notice that gives one. Orders, changes,
    shipments and notices meet on the order id; products join the per-product counts.
    """
    reasons = notices.where(F.col("reason").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("received_at", "notice_id", match_key(F.col("reason")).alias("reason"))).alias("notice")
    )
    returned = F.coalesce(F.col("status") == "Returned", F.lit(False))
    per_product = (
        apply_order_updates(orders.where(F.col("product_id").isNotNull()), updates, keep=["product_id"])
        .join(shipments.select("order_id", match_key(F.col("size")).alias("size")), "order_id", "left")
        .join(reasons, "order_id", "left")
        .groupBy("product_id", "size", F.when(returned, F.col("notice.reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(returned.cast("long")).alias("returned"))
    )
    categories = small_lookup(products.select("product_id", match_key(F.col("category")).alias("category")))
    grouped = per_product.join(categories, "product_id").groupBy("category", "size", "reason").agg(
        F.sum("returned").alias("returned"), F.sum("n").alias("n")
    )
    all_orders = F.sum("n").over(Window.partitionBy("category", "size"))
    return (
        grouped.withColumn("orders", all_orders)
        .where("returned > 0")
        .select(
            "category", "size", "reason", "returned", "orders",
            percent(F.col("returned"), F.col("orders"), 2, 0).alias("returned_share"),
        )
    )


def carrier_performance(
    shipments: DataFrame, orders: DataFrame, users: DataFrame, country_regions: DataFrame
) -> DataFrame:
    """Parcels, lost parcels, median and 95th percentile delivery time per carrier and region.

    Parcels are counted per distinct duration first, so the exact percentiles come from
    running counts over the durations and never sort a carrier's single parcels.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col("delivered_at"))
    per_user = (
        shipments.select("order_id", match_key(F.col("carrier")).alias("carrier"), micros.alias("took"))
        .join(orders.select("order_id", "user_id"), "order_id", "left")
        .groupBy("carrier", "user_id", "took")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    regions = small_lookup(clean_users(users, country_regions).select("user_id", "region"))
    per_duration = per_user.join(regions, "user_id", "left").groupBy("carrier", "region", "took").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("carrier", "region")
    arrived = F.when(F.col("took").isNotNull(), F.col("n"))
    ranked = per_duration.select(
        "*",
        F.sum("n").over(group.orderBy(F.asc_nulls_last("took"))).alias("upto"),
        F.sum(arrived).over(group).alias("delivered"),
    )

    def days_at(share: int):
        # The value at position ceil(share * delivered / 100), in whole numbers.
        reached = F.col("upto") * 100 >= F.col("delivered") * share
        return F.min(F.when(reached, F.col("took"))) / 86_400_000_000.0

    return ranked.groupBy("carrier", "region").agg(
        F.sum("n").alias("parcels"),
        F.coalesce(F.sum(F.when(F.col("took").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("undelivered"),
        days_at(50).alias("median_days"),
        days_at(95).alias("p95_days"),
    )


# The same results in SQL (DuckDB, over the raw tables as views), for the tests.

NET_REVENUE_BY_MONTH_SQL = f"""
WITH current AS ({APPLY_ORDER_UPDATES_SQL}),
o AS (SELECT year(o."timestamp") AS year, month(o."timestamp") AS month, coalesce(o.total_price, 0) AS price,
             coalesce(c.status, '') AS status
      FROM shop_orders o JOIN current c ON o.order_id = c.order_id WHERE o."timestamp" IS NOT NULL)
SELECT year, month, SUM(price) AS gross_revenue,
       SUM(CASE WHEN status = 'Cancelled' THEN price ELSE 0 END) AS cancelled_revenue,
       SUM(CASE WHEN status = 'Returned' THEN price ELSE 0 END) AS returned_revenue,
       SUM(CASE WHEN status = 'Pending' THEN price ELSE 0 END) AS pending_revenue,
       SUM(CASE WHEN status NOT IN ('Cancelled', 'Returned') THEN price ELSE 0 END) AS net_revenue
FROM o GROUP BY year, month
"""

RETURN_REASONS_SQL = f"""
WITH current AS ({APPLY_ORDER_UPDATES_SQL}),
stated AS (
  SELECT order_id, {key_sql('reason')} AS reason,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY received_at DESC, notice_id DESC) AS rn
  FROM return_notices WHERE reason IS NOT NULL),
o AS (
  SELECT {key_sql('p.category')} AS category, {key_sql('s.size')} AS size,
         coalesce(c.status = 'Returned', false) AS returned, n.reason
  FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
  JOIN current c ON o.order_id = c.order_id
  LEFT JOIN shipments s ON o.order_id = s.order_id
  LEFT JOIN stated n ON o.order_id = n.order_id AND n.rn = 1),
totals AS (SELECT category, size, COUNT(*) AS orders FROM o GROUP BY category, size),
r AS (SELECT category, size, reason, COUNT(*) AS returned FROM o WHERE returned GROUP BY category, size, reason)
SELECT r.category, r.size, r.reason, r.returned, t.orders,
       {percent_sql('r.returned', 't.orders', 2, 0)} AS returned_share
FROM r JOIN totals t ON r.category IS NOT DISTINCT FROM t.category AND r.size IS NOT DISTINCT FROM t.size
"""

CARRIER_PERFORMANCE_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}),
p AS (
  SELECT {key_sql('s.carrier')} AS carrier, u.region,
         (epoch_us(s.delivered_at) - epoch_us(s.shipped_at)) / 86400000000.0 AS days
  FROM shipments s LEFT JOIN shop_orders o ON s.order_id = o.order_id LEFT JOIN u ON o.user_id = u.user_id),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY carrier, region ORDER BY days NULLS LAST) AS i,
         COUNT(days) OVER (PARTITION BY carrier, region) AS n
  FROM p)
SELECT carrier, region, COUNT(*) AS parcels, COUNT(*) - COUNT(days) AS undelivered,
       MAX(CASE WHEN i = (n + 1) // 2 THEN days END) AS median_days,
       MAX(CASE WHEN i = (95 * n + 99) // 100 THEN days END) AS p95_days
FROM r GROUP BY carrier, region
"""
