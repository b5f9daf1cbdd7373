"""Row-level business rules: prices, flags, returns, e-mails and cleaning.

Each operator maps a raw table to a derived one with the same number of rows.
They are column expressions, plus lookups into small lookup tables or a
skew-safe join to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.draws import choice
from vitrine.functions.numeric import discounted, round_div
from vitrine.functions.sqltext import canonical_status_sql, discounted_sql, key_sql, ratio_sql
from vitrine.functions.status import canonical_status, match_key
from vitrine.operators.joins import lookup_join, small_lookup

DEFAULT_DOMAINS = ("example.com", "example.net", "example.org")


def apply_discount(products: DataFrame) -> DataFrame:
    """Price after discount: ``price * (1 - discount / 100)`` rounded to cents."""
    return products.select(
        "product_id", "price", "discount", discounted(F.col("price"), F.col("discount")).alias("final_price")
    )


def luxury_brands(brand_tiers: DataFrame) -> DataFrame:
    """The brands whose tier is ``luxury``, one row each."""
    return brand_tiers.where(F.col("tier") == "luxury").select("brand").distinct()


def with_luxury_flag(products: DataFrame, brand_tiers: DataFrame, out: str = "luxury_brand") -> DataFrame:
    """Add ``out``: the brand equals a luxury brand exactly (case and spaces matter)."""
    lux = small_lookup(luxury_brands(brand_tiers).select(F.col("brand").alias("__lux_brand"), F.lit(True).alias("__lux")))
    return (
        products.join(lux, F.col("brand") == F.col("__lux_brand"), "left")
        .withColumn(out, F.coalesce(F.col("__lux"), F.lit(False)))
        .drop("__lux_brand", "__lux")
    )


def flag_luxury(products: DataFrame, brand_tiers: DataFrame) -> DataFrame:
    """Mark each product whose brand is one of the luxury brands."""
    return with_luxury_flag(products.select("product_id", "brand"), brand_tiers)


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Re-price every order from the current catalogue: final price times quantity."""
    catalogue = apply_discount(products).select(F.col("product_id").alias("__pid"), "final_price")
    joined = lookup_join(
        orders.select("order_id", "product_id", "quantity"), catalogue, "product_id", "__pid", "left", row_id=["order_id"]
    )
    return joined.select(
        "order_id",
        "product_id",
        "quantity",
        "final_price",
        F.round(F.col("final_price") * F.col("quantity"), 2).cast("decimal(18,2)").alias("total_price"),
    )


def derive_returns(orders: DataFrame) -> DataFrame:
    """Returned units and return rate; only the exact status ``Returned`` counts."""
    returned = F.col("order_status") == "Returned"
    returned = F.coalesce(returned, F.lit(False))
    return orders.select(
        "order_id",
        "order_status",
        "quantity",
        F.when(returned, F.col("quantity")).otherwise(F.lit(0)).cast("int").alias("returns"),
        F.when(returned, round_div(F.col("quantity"), F.col("quantity"), 2, 0))
        .otherwise(F.lit(0))
        .cast("decimal(5,2)")
        .alias("return_rate"),
    )


def email_from_names(first: str, last: str, row_id: str, domains=DEFAULT_DOMAINS, seed: int = 0):
    """Column expression ``first.last@domain`` in lower case, the domain drawn per row."""
    domain = choice(seed, "email_domain", F.col(row_id), list(domains))
    return F.concat(F.lower(F.col(first)), F.lit("."), F.lower(F.col(last)), F.lit("@"), domain)


def derive_email(users: DataFrame, domains=DEFAULT_DOMAINS, seed: int = 0) -> DataFrame:
    """Stand-in e-mail address per user from the names and a list of domains."""
    return users.select("user_id", email_from_names("first_name", "last_name", "user_id", domains, seed).alias("email"))


def normalize_order_status(orders: DataFrame) -> DataFrame:
    """Canonical status per order (NULL for unknown values) beside the raw one."""
    return orders.select("order_id", F.col("order_status").alias("raw_status"), canonical_status(F.col("order_status")).alias("status"))


def region_lookup(country_regions: DataFrame) -> DataFrame:
    """Country names and regions keyed by their trimmed, lower-cased name."""
    return small_lookup(
        country_regions.select(
            match_key(F.col("country")).alias("__country_key"),
            F.col("country").alias("__country_name"),
            F.col("region").alias("__region"),
        )
    )


def clean_users(users: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Trimmed names, canonical country with its region, lower-case e-mail."""
    joined = users.join(region_lookup(country_regions), match_key(F.col("country")) == F.col("__country_key"), "left")
    return joined.select(
        "user_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        F.col("__country_name").alias("country"),
        F.col("__region").alias("region"),
        F.lower(F.trim("email")).alias("email"),
        "premium_member",
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------

APPLY_DISCOUNT_SQL = f"""
SELECT product_id, price, discount, {discounted_sql('price', 'discount')} AS final_price FROM shop_products
"""

FLAG_LUXURY_SQL = """
SELECT product_id, brand,
       coalesce(brand IN (SELECT brand FROM brand_tiers WHERE tier = 'luxury'), false) AS luxury_brand
FROM shop_products
"""

PRICE_ORDERS_SQL = f"""
WITH p AS (SELECT product_id, {discounted_sql('price', 'discount')} AS final_price FROM shop_products)
SELECT o.order_id, o.product_id, o.quantity, p.final_price,
       {ratio_sql('p.final_price * o.quantity', '1')} AS total_price
FROM shop_orders o LEFT JOIN p ON o.product_id = p.product_id
"""

DERIVE_RETURNS_SQL = """
SELECT order_id, order_status, quantity,
       CASE WHEN order_status = 'Returned' THEN quantity ELSE 0 END AS returns,
       CASE WHEN order_status = 'Returned' THEN (CASE WHEN quantity <> 0 THEN 1.00 END) ELSE 0.00 END AS return_rate
FROM shop_orders
"""

NORMALIZE_ORDER_STATUS_SQL = f"""
SELECT order_id, order_status AS raw_status, {canonical_status_sql('order_status')} AS status FROM shop_orders
"""

CLEAN_USERS_SQL = f"""
SELECT u.user_id, trim(u.first_name) AS first_name, trim(u.last_name) AS last_name,
       r.country, r.region, lower(trim(u.email)) AS email, u.premium_member
FROM shop_users u LEFT JOIN country_regions r ON {key_sql('u.country')} = {key_sql('r.country')}
"""
