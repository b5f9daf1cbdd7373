"""Load rules for raw tables: per-row violations, quarantine and a summary report.

Each table's rules are evaluated as boolean columns in one pass; the summary
counts all of them with one aggregation and unpivots the counts into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.sqltext import key_sql
from vitrine.functions.status import CANONICAL_STATUSES, match_key
from vitrine.operators.joins import lookup_join, small_lookup

_VALID_STATUS_KEYS = [s.lower() for s in CANONICAL_STATUSES]


def _order_rules(checked: DataFrame) -> dict[str, Column]:
    """Rule name -> broken flag, over orders carrying ``__user_known`` and ``__product_known``."""
    return {
        "user_missing": F.col("user_id").isNull(),
        "user_unknown": F.col("user_id").isNotNull() & ~F.col("__user_known"),
        "product_missing": F.col("product_id").isNull(),
        "product_unknown": F.col("product_id").isNotNull() & ~F.col("__product_known"),
        "quantity_invalid": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "price_missing": F.col("total_price").isNull(),
        "status_invalid": F.col("order_status").isNull() | ~match_key(F.col("order_status")).isin(*_VALID_STATUS_KEYS),
        "timestamp_missing": F.col("timestamp").isNull(),
    }


ORDER_RULES = (
    "user_missing",
    "user_unknown",
    "product_missing",
    "product_unknown",
    "quantity_invalid",
    "price_missing",
    "status_invalid",
    "timestamp_missing",
)


def check_orders(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with an array column ``broken_rules`` (empty for a valid order)."""
    with_user = lookup_join(
        orders, users.select(F.col("user_id").alias("__uid")), "user_id", "__uid", "left", row_id=["order_id"]
    )
    with_both = lookup_join(
        with_user, products.select(F.col("product_id").alias("__pid")), "product_id", "__pid", "left", row_id=["order_id"]
    )
    flagged = with_both.withColumn("__user_known", F.col("__uid").isNotNull()).withColumn(
        "__product_known", F.col("__pid").isNotNull()
    )
    rules = _order_rules(flagged)
    broken = F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in rules.items()]), lambda x: x.isNotNull()
    )
    return flagged.select(*orders.columns, broken.alias("broken_rules"))


def violations(checked: DataFrame) -> DataFrame:
    """One row per (order, broken rule) of orders carrying ``broken_rules``."""
    return checked.select("order_id", F.explode("broken_rules").alias("rule"))


def _summary(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(flag).alias(name) for name, flag in rules.items()],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)"),
        F.col("__rows").alias("rows"),
    ).select("table_name", "rule", "rows", F.col("violations").cast("long"))


def data_quality_summary(
    orders: DataFrame, users: DataFrame, products: DataFrame, country_regions: DataFrame, brand_tiers: DataFrame
) -> DataFrame:
    """Rows and rule violations per raw table and rule, zero counts included."""
    checked_orders = check_orders(orders, users, products)
    order_rules = {name: F.array_contains("broken_rules", name) for name in ORDER_RULES}
    countries = small_lookup(country_regions.select(match_key(F.col("country")).alias("__ck")).distinct())
    u = users.join(countries, match_key(F.col("country")) == F.col("__ck"), "left")
    user_rules = {
        "country_unknown": F.col("country").isNull() | F.col("__ck").isNull(),
        "age_invalid": F.col("age").isNull() | (F.col("age") < 18) | (F.col("age") > 100),
        "email_missing": F.col("email").isNull(),
    }
    brands = small_lookup(brand_tiers.select(match_key(F.col("brand")).alias("__bk")).distinct())
    p = products.join(brands, match_key(F.col("brand")) == F.col("__bk"), "left")
    product_rules = {
        "price_missing": F.col("price").isNull(),
        "price_zero": F.col("price") == 0,
        "brand_unknown": F.col("brand").isNull() | F.col("__bk").isNull(),
        "category_missing": F.col("category").isNull(),
    }
    return (
        _summary("shop_orders", checked_orders, order_rules)
        .unionByName(_summary("shop_users", u, user_rules))
        .unionByName(_summary("shop_products", p, product_rules))
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------

_ORDER_FLAGS_SQL = f"""
SELECT o.order_id,
       o.user_id IS NULL AS user_missing,
       o.user_id IS NOT NULL AND u.user_id IS NULL AS user_unknown,
       o.product_id IS NULL AS product_missing,
       o.product_id IS NOT NULL AND p.product_id IS NULL AS product_unknown,
       o.quantity IS NULL OR o.quantity < 1 AS quantity_invalid,
       o.total_price IS NULL AS price_missing,
       o.order_status IS NULL OR {key_sql('o.order_status')} NOT IN ('completed', 'pending', 'cancelled', 'returned')
         AS status_invalid,
       o."timestamp" IS NULL AS timestamp_missing
FROM shop_orders o
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
"""

VALIDATE_ORDERS_SQL = f"""
WITH c AS ({_ORDER_FLAGS_SQL})
{" UNION ALL ".join(f"SELECT order_id, '{r}' AS rule FROM c WHERE {r}" for r in ORDER_RULES)}
"""

DATA_QUALITY_SUMMARY_SQL = f"""
WITH c AS ({_ORDER_FLAGS_SQL}),
u AS (SELECT u.*, r.country AS known_country FROM shop_users u
      LEFT JOIN (SELECT DISTINCT {key_sql('country')} AS country FROM country_regions) r
      ON {key_sql('u.country')} = r.country),
p AS (SELECT p.*, b.brand AS known_brand FROM shop_products p
      LEFT JOIN (SELECT DISTINCT {key_sql('brand')} AS brand FROM brand_tiers) b
      ON {key_sql('p.brand')} = b.brand)
{" UNION ALL ".join(
    f"SELECT 'shop_orders' AS table_name, '{r}' AS rule, COUNT(*) AS rows, SUM(CASE WHEN {r} THEN 1 ELSE 0 END) AS violations FROM c"
    for r in ORDER_RULES)}
UNION ALL SELECT 'shop_users', 'country_unknown', COUNT(*),
  SUM(CASE WHEN country IS NULL OR known_country IS NULL THEN 1 ELSE 0 END) FROM u
UNION ALL SELECT 'shop_users', 'age_invalid', COUNT(*),
  SUM(CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN 1 ELSE 0 END) FROM u
UNION ALL SELECT 'shop_users', 'email_missing', COUNT(*), SUM(CASE WHEN email IS NULL THEN 1 ELSE 0 END) FROM u
UNION ALL SELECT 'shop_products', 'price_missing', COUNT(*), SUM(CASE WHEN price IS NULL THEN 1 ELSE 0 END) FROM p
UNION ALL SELECT 'shop_products', 'price_zero', COUNT(*), SUM(CASE WHEN price = 0 THEN 1 ELSE 0 END) FROM p
UNION ALL SELECT 'shop_products', 'brand_unknown', COUNT(*),
  SUM(CASE WHEN brand IS NULL OR known_brand IS NULL THEN 1 ELSE 0 END) FROM p
UNION ALL SELECT 'shop_products', 'category_missing', COUNT(*), SUM(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM p
"""
