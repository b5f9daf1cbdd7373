"""Star schema: the order fact and the time, product and user dimensions.

``fact_orders`` keeps every raw order. User and product keys come from the
dimension side of left joins, so an unknown or NULL id becomes a NULL key. Date
parts are computed from the order's own timestamp rather than joined back from
``dim_time``, which is built from the same rows (the join would only re-scan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import discounted
from vitrine.functions.sqltext import discounted_sql
from vitrine.functions.status import is_returned, returned_flag
from vitrine.operators.enrich import with_luxury_flag
from vitrine.operators.joins import hot_keys, is_small, lookup_join, small_lookup
from vitrine.schemas import FACT_ORDERS


@dataclass(frozen=True)
class Star:
    """The four star tables."""

    fact_orders: DataFrame
    dim_time: DataFrame
    dim_products: DataFrame
    dim_users: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_time": self.dim_time,
            "dim_products": self.dim_products,
            "dim_users": self.dim_users,
            "fact_orders": self.fact_orders,
        }

    def sums(self, *keys: str, where: str = "true") -> DataFrame:
        """Order sums (``SUMS``) per ``keys``: columns of the fact, ``premium_member``,
        ``day`` and ``known_product`` (the product is in the catalogue). ``where``
        filters the orders by their own columns."""
        fact = self.fact_orders.select(
            "*", F.col("date_id").alias("day"), F.col("productkey").isNotNull().alias("known_product")
        ).where(where)
        if "premium_member" not in keys:
            return _sum_orders(fact, keys)
        per_user = _sum_orders(fact, {*keys, "userkey"} - {"premium_member"})
        flagged = per_user.join(self.dim_users.select("userkey", "premium_member"), "userkey", "left")
        # A user has one flag, so sums per user have the grain that is asked for.
        return flagged.select(*keys, *SUMS) if "userkey" in keys else _add_sums(flagged, keys)


SUMS = ("orders", "priced", "revenue", "returned", "returned_revenue")

#: Orders that one task sums per user.
_ORDERS_A_TASK = 250_000


def _sum_orders(orders: DataFrame, keys) -> DataFrame:
    """Per ``keys``: orders, those with a price, their revenue, returned orders and their revenue.

    Sums per user are nearly as many as the orders, so summing before the shuffle would only fill memory. The orders
    are dealt out instead, to as many tasks as they need; without another key than the user, also by day, since
    a shared account may hold a large part of them.
    """
    status, price = F.col("order_status"), F.col("total_price")
    if {"userkey", "user_id"} & {*keys} and (tasks := orders.count() // _ORDERS_A_TASK + 1) > 1:
        alone = {*keys} <= {"userkey", "user_id", "country"}
        orders = orders.select(*{*keys, "day", "order_status", "total_price"}).repartition(tasks, *keys, *["day"] * alone)
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(price).alias("priced"),
        F.sum(price).alias("revenue"),
        F.sum(returned_flag(status)).alias("returned"),
        F.sum(F.when(is_returned(status), price).otherwise(F.lit(0))).alias("returned_revenue"),
    )


def _add_sums(sums: DataFrame, keys) -> DataFrame:
    """The same sums at the coarser grain ``keys``."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


@dataclass(frozen=True)
class RawSales:
    """``Star.sums`` straight from the raw orders, for reports that need no published star.

    Orders are summed per user and product id first, so the lookups join one row per
    id (or per user and product) instead of every order.
    """

    orders: DataFrame
    dim_users: DataFrame
    dim_products: DataFrame

    @property
    def dim_time(self) -> DataFrame:
        return dim_time(self.orders)

    def sums(self, *keys: str, where: str = "true") -> DataFrame:
        """See ``Star.sums``."""
        day = F.to_date("timestamp")
        orders = self.orders.select(
            "user_id", "product_id", "total_price", "order_status",
            day.alias("day"), F.year(day).alias("year"), F.month(day).alias("month"),
        ).where(where)
        of_user = [k for k in keys if k in ("userkey", "country", "premium_member")]
        of_product = [k for k in keys if k in ("productkey", "category", "known_product")]
        own = [k for k in keys if k not in of_user + of_product]
        user_id = ["user_id"] if of_user else []
        sums = _sum_orders(orders, own + user_id + (["product_id"] if of_product else []))
        if of_product:
            products = self.dim_products.select("productkey", "category")
            if of_user:
                sums = lookup_join(sums, products, "product_id", "productkey", row_id=["user_id", "product_id"])
            else:
                sums = sums.join(small_lookup(products), F.col("product_id") == F.col("productkey"), "left")
            sums = sums.withColumn("known_product", F.col("productkey").isNotNull())
            sums = _add_sums(sums, own + user_id + of_product)
        if of_user:
            users = small_lookup(self.dim_users.select("userkey", "country", "premium_member"))
            sums = _add_sums(sums.join(users, F.col("user_id") == F.col("userkey"), "left"), keys)
        return sums


def day_key(ts) -> F.Column:
    """``yyyyMMdd`` key of a timestamp's calendar day."""
    return F.date_format(ts, "yyyyMMdd")


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per distinct order day (one all-NULL row for undated orders)."""
    days = orders.select(F.to_date("timestamp").alias("d")).distinct()
    return days.select(
        day_key(F.col("d")).alias("date_id"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
    )


def dim_products(products: DataFrame, brand_tiers: DataFrame) -> DataFrame:
    """Products keyed by ``productkey`` with final price and luxury flag."""
    flagged = with_luxury_flag(products, brand_tiers)
    return flagged.select(
        F.col("product_id").alias("productkey"),
        "product_name",
        "category",
        "brand",
        "price",
        "discount",
        discounted(F.col("price"), F.col("discount")).alias("final_price"),
        "luxury_brand",
    )


def dim_users(users: DataFrame) -> DataFrame:
    """Users keyed by ``userkey`` with name, country and premium flag, as stored."""
    return users.select(F.col("user_id").alias("userkey"), "first_name", "last_name", "country", "premium_member")


def fact_orders(
    orders: DataFrame,
    dim_users_df: DataFrame,
    dim_products_df: DataFrame,
    broadcast_rows: int = 200_000,
    known_small: tuple[bool, bool] = (False, False),
) -> DataFrame:
    """Every order with user, product and day keys, country and category.

    Dimensions of at most ``broadcast_rows`` rows are broadcast; larger ones are joined with hot keys
    salted (``operators.joins.lookup_join``). ``known_small`` marks dimensions
    (users, products) the caller has already proven small.
    """
    base = orders.select("order_id", "user_id", "product_id", "quantity", "total_price", "order_status", "timestamp")
    users = dim_users_df.select("userkey", "country")
    products = dim_products_df.select("productkey", "category")
    lookups = [
        ("user_id", "userkey", users, known_small[0] or is_small(users, broadcast_rows)),
        ("product_id", "productkey", products, known_small[1] or is_small(products, broadcast_rows)),
    ]
    # Hot keys of every lookup that will be salted, from one sample scan of the orders.
    hot = hot_keys(base, [key for key, _, _, small in lookups if not small], row_id=["order_id"])
    for key, dim_key, dim, small in lookups:
        base = lookup_join(
            base, dim, key, dim_key, row_id=["order_id"], broadcast_rows=0, known_small=small, hot=hot.get(key)
        )
    day = F.to_date("timestamp")
    out = base.select(
        "order_id",
        "userkey",
        "country",
        "productkey",
        "category",
        day_key(day).alias("date_id"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        "quantity",
        "total_price",
        "order_status",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FACT_ORDERS.fields])


def fact_orders_increment(
    orders: DataFrame, dim_users_df: DataFrame, dim_products_df: DataFrame, max_keys: int = 200_000
) -> DataFrame:
    """``fact_orders`` for a batch of new orders that is small next to the dimensions.

    Each dimension is first cut down to the keys the batch uses (a semi-join with
    the batch's distinct keys, broadcast when there are at most ``max_keys``), so
    the lookups join the batch with a few rows instead of shuffling the whole
    user and product tables. Same rows as ``fact_orders``.
    """
    user_keys = orders.select(F.col("user_id").alias("userkey")).where(F.col("userkey").isNotNull()).distinct()
    product_keys = (
        orders.select(F.col("product_id").alias("productkey")).where(F.col("productkey").isNotNull()).distinct()
    )
    users_small, products_small = is_small(user_keys, max_keys), is_small(product_keys, max_keys)
    users = dim_users_df.join(F.broadcast(user_keys) if users_small else user_keys, "userkey", "left_semi")
    products = dim_products_df.join(
        F.broadcast(product_keys) if products_small else product_keys, "productkey", "left_semi"
    )
    # Dimension keys are unique, so a dimension cut to at most max_keys keys has at
    # most that many rows: no second size check (and scan) is needed.
    return fact_orders(orders, users, products, broadcast_rows=max_keys, known_small=(users_small, products_small))


def build_star(users: DataFrame, products: DataFrame, orders: DataFrame, brand_tiers: DataFrame) -> Star:
    """The four star tables from the raw tables."""
    du = dim_users(users)
    dp = dim_products(products, brand_tiers)
    return Star(
        fact_orders=fact_orders(orders, du, dp),
        dim_time=dim_time(orders),
        dim_products=dp,
        dim_users=du,
    )


# --------------------------------------------------------------------------
# The same tables stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------


DIM_TIME_SQL = """
SELECT DISTINCT strftime(CAST("timestamp" AS DATE), '%Y%m%d') AS date_id,
       year("timestamp") AS year, month("timestamp") AS month, day("timestamp") AS day
FROM shop_orders
"""

DIM_PRODUCTS_SQL = f"""
SELECT p.product_id AS productkey, p.product_name, p.category, p.brand, p.price, p.discount,
       {discounted_sql('p.price', 'p.discount')} AS final_price,
       coalesce(p.brand IN (SELECT brand FROM brand_tiers WHERE tier = 'luxury'), false) AS luxury_brand
FROM shop_products p
"""

DIM_USERS_SQL = """
SELECT user_id AS userkey, first_name, last_name, country, premium_member FROM shop_users
"""

FACT_ORDERS_SQL = """
SELECT o.order_id, u.user_id AS userkey, u.country, p.product_id AS productkey, p.category,
       strftime(CAST(o."timestamp" AS DATE), '%Y%m%d') AS date_id,
       year(o."timestamp") AS year, month(o."timestamp") AS month,
       o.quantity, o.total_price, o.order_status
FROM shop_orders o
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
"""

# The star as common table expressions, for SQL over the star.
STAR_CTES_SQL = f"""
fact_orders AS ({FACT_ORDERS_SQL}),
dim_time AS ({DIM_TIME_SQL}),
dim_users AS ({DIM_USERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL})
"""
