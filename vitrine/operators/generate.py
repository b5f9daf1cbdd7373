"""Synthetic shop tables of any size, generated on the executors.

Rows come from ``spark.range`` and every column is a seeded draw keyed by the
row id (``functions.draws``), so the same seed gives the same rows however the
range is partitioned. Draws from a table's values (first names, brands, user and
product ids) index that table's rows by their rank in a fixed order and join on
the drawn index, which keeps the draw uniform over any table size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.draws import choice, draw_bits, uniform_cents, uniform_int, weighted_choice
from vitrine.functions.numeric import discounted
from vitrine.operators.enrich import DEFAULT_DOMAINS
from vitrine.operators.ranking import global_rank

# Sales regions of generated users and the countries in each:
# first a region uniformly, then a country uniformly within it.
REGION_COUNTRIES = (
    ("USA", "Canada", "Mexico"),
    ("Germany", "France", "UK", "Italy", "Spain"),
    ("China", "India", "Japan", "South Korea"),
    ("Australia", "New Zealand"),
)

GENDERS = ("Male", "Female", "Non-binary")

# Product categories with their two items, and the colours a product name starts with.
CATEGORY_ITEMS = (
    ("Tops", ("T-Shirt", "Hoodie")),
    ("Bottoms", ("Jeans", "Shorts")),
    ("Outerwear", ("Jacket", "Coat")),
    ("Footwear", ("Sneakers", "Boots")),
    ("Accessories", ("Hat", "Sunglasses")),
)
COLOURS = ("Red", "Blue", "Black")

# Order status weights in percent.
STATUS_WEIGHTS = (("Completed", 80), ("Pending", 10), ("Cancelled", 5), ("Returned", 5))

ORDER_PERIOD = (date(2019, 1, 1), date(2024, 12, 31))


def _indexed(values: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with a zero-based index in ascending order."""
    ranked = global_rank(values.select(column).distinct(), [F.asc(column)], "__idx")
    return ranked.select("__idx", "__n", column)


def _draw_from(
    rows: DataFrame, row_id: str, seed: int, name: str, indexed: DataFrame, out_cols: list[Column]
) -> DataFrame:
    """Join each row to one uniformly drawn row of ``indexed``."""
    size = indexed.select(F.max("__n")).scalar()
    drawn = rows.withColumn(f"__draw_{name}", F.pmod(draw_bits(seed, name, F.col(row_id)), size).cast("long"))
    picked = indexed.select(F.col("__idx").alias(f"__draw_{name}"), *out_cols)
    return drawn.join(picked, f"__draw_{name}").drop(f"__draw_{name}")


def generate_users(spark: SparkSession, name_source: DataFrame, n: int = 5000, seed: int = 0, domains=DEFAULT_DOMAINS) -> DataFrame:
    """Users 1001 .. 1000+n with names drawn from ``name_source``'s distinct trimmed names."""
    ids = spark.range(1001, 1001 + n).select(F.col("id").alias("user_id"))
    firsts = _indexed(name_source.select(F.trim("first_name").alias("first_name")).where(F.col("first_name").isNotNull()), "first_name")
    lasts = _indexed(name_source.select(F.trim("last_name").alias("last_name")).where(F.col("last_name").isNotNull()), "last_name")
    named = _draw_from(ids, "user_id", seed, "first_name", firsts, [F.col("first_name")])
    named = _draw_from(named, "user_id", seed, "last_name", lasts, [F.col("last_name")])
    uid = F.col("user_id")
    regions = F.array(*[F.array(*[F.lit(c) for c in countries]) for countries in REGION_COUNTRIES])
    region = F.element_at(regions, uniform_int(seed, "region", uid, 1, len(REGION_COUNTRIES)))
    country = F.element_at(region, (F.pmod(draw_bits(seed, "country", uid), F.size(region)) + 1).cast("int"))
    domain = choice(seed, "email_domain", uid, list(domains))
    email = F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), F.lit("@"), domain)
    signup = F.make_date(
        uniform_int(seed, "signup_year", uid, 2018, 2024),
        uniform_int(seed, "signup_month", uid, 1, 12),
        uniform_int(seed, "signup_day", uid, 1, 28),
    )
    return named.select(
        "user_id",
        "first_name",
        "last_name",
        choice(seed, "gender", uid, list(GENDERS)).alias("gender"),
        uniform_int(seed, "age", uid, 18, 75).alias("age"),
        country.alias("country"),
        email.alias("email"),
        signup.alias("signup_date"),
        uniform_cents(seed, "total_spent", uid, 10, 5000).alias("total_spent"),
        weighted_choice(seed, "premium", uid, [(True, 30), (False, 70)]).alias("premium_member"),
    )


def generate_products(spark: SparkSession, brand_tiers: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Products 2001 .. 2000+n; brands drawn uniformly from ``brand_tiers``."""
    ids = spark.range(2001, 2001 + n).select(F.col("id").alias("product_id"))
    tiers = brand_tiers.select("brand", "tier").dropDuplicates(["brand"])
    brands = global_rank(tiers, [F.asc("brand")], "__idx").select("__idx", "__n", "brand", "tier")
    branded = _draw_from(ids, "product_id", seed, "brand", brands, [F.col("brand"), F.col("tier")])
    pid = F.col("product_id")
    cat_idx = uniform_int(seed, "category", pid, 1, len(CATEGORY_ITEMS))
    categories = F.array(*[F.lit(c) for c, _ in CATEGORY_ITEMS])
    items = F.array(*[F.array(*[F.lit(i) for i in pair]) for _, pair in CATEGORY_ITEMS])
    item = F.element_at(F.element_at(items, cat_idx), uniform_int(seed, "item", pid, 1, 2))
    name = F.concat_ws(" ", choice(seed, "colour", pid, list(COLOURS)), item)
    discount = F.when(
        uniform_int(seed, "discounted", pid, 1, 100) <= 60, F.lit(0).cast("decimal(5,2)")
    ).otherwise(uniform_cents(seed, "discount", pid, 5, 50).cast("decimal(5,2)"))
    priced = branded.select(
        "product_id",
        name.alias("product_name"),
        F.element_at(categories, cat_idx).alias("category"),
        "brand",
        uniform_cents(seed, "price", pid, 10, 1000).alias("price"),
        uniform_int(seed, "stock", pid, 0, 500).alias("stock"),
        discount.alias("discount"),
        (F.col("tier") == "luxury").alias("luxury_brand"),
    )
    return priced.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "stock",
        "discount",
        discounted(F.col("price"), F.col("discount")).alias("final_price"),
        F.coalesce("luxury_brand", F.lit(False)).alias("luxury_brand"),
    )


def generate_orders(spark: SparkSession, users: DataFrame, products: DataFrame, n: int = 8000, seed: int = 0) -> DataFrame:
    """Orders 3001 .. 3000+n over the given users and products, priced from the catalogue."""
    ids = spark.range(3001, 3001 + n).select(F.col("id").alias("order_id"))
    user_idx = global_rank(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), [F.asc("user_id")], "__idx")
    with_user = _draw_from(ids, "order_id", seed, "user", user_idx.select("__idx", "__n", "user_id"), [F.col("user_id")])
    catalogue = products.select(
        "product_id", discounted(F.col("price"), F.col("discount")).alias("final_price")
    ).where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])
    product_idx = global_rank(catalogue, [F.asc("product_id")], "__idx")
    with_product = _draw_from(
        with_user, "order_id", seed, "product", product_idx, [F.col("product_id"), F.col("final_price")]
    )
    oid = F.col("order_id")
    quantity = uniform_int(seed, "quantity", oid, 1, 5)
    status = weighted_choice(seed, "status", oid, list(STATUS_WEIGHTS))
    cheap = F.coalesce(F.col("final_price") < 200, F.lit(False))
    conversion = F.when(cheap, uniform_cents(seed, "conversion", oid, 0.20, 0.90)).otherwise(
        uniform_cents(seed, "conversion", oid, 0.10, 0.70)
    )
    start, end = ORDER_PERIOD
    day = F.date_add(F.lit(start), uniform_int(seed, "day", oid, 0, (end - start).days))
    drawn = with_product.select(
        "order_id",
        "user_id",
        "product_id",
        quantity.alias("quantity"),
        F.round(F.col("final_price") * quantity, 2).cast("decimal(18,2)").alias("total_price"),
        status.alias("order_status"),
        conversion.cast("decimal(5,2)").alias("conversion_rate"),
        F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")).alias("timestamp"),
    )
    returned = F.col("order_status") == "Returned"
    return drawn.select(
        "order_id",
        "user_id",
        "product_id",
        "quantity",
        "total_price",
        "order_status",
        "conversion_rate",
        F.when(returned, F.col("quantity")).otherwise(0).cast("int").alias("returns"),
        F.when(returned, F.lit(1)).otherwise(F.lit(0)).cast("decimal(5,2)").alias("return_rate"),
        "timestamp",
    )
