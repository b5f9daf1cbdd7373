"""Sales, customer and catalogue reports over the raw shop tables.

The common shape: orders are first aggregated by the key that leads to a
dimension (user or product). Partial aggregation on the map side absorbs hot
keys such as the shared guest account, and the much smaller aggregate then joins
the dimension one row per key, so no task receives a hot key's orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import discounted, percent, round_div
from vitrine.functions.sqltext import discounted_sql, key_sql, percent_sql, ratio_sql, returned_sql
from vitrine.functions.status import match_key, returned_flag
from vitrine.operators.enrich import luxury_brands, region_lookup
from vitrine.operators.joins import lookup_join, small_lookup
from vitrine.operators.ranking import add_tile

DEFAULT_AS_OF = datetime(2025, 1, 1)


def _revenue() -> Column:
    return F.sum("total_price")


def _money28(c: Column) -> Column:
    return c.cast("decimal(28,2)")


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("timestamp").isNotNull())


def _users_key(users: DataFrame, *cols: str) -> DataFrame:
    return users.select(F.col("user_id").alias("__uid"), *cols)


def _products_key(products: DataFrame, *cols: str) -> DataFrame:
    return products.select(F.col("product_id").alias("__pid"), *cols)


def tier_lookup(brand_tiers: DataFrame) -> DataFrame:
    """Brand tiers keyed by trimmed, lower-cased brand."""
    return small_lookup(
        brand_tiers.select(match_key(F.col("brand")).alias("__brand_key"), F.col("tier").alias("__tier"))
    )


def revenue_by_region(orders: DataFrame, users: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Yearly orders, customers and revenue per sales region of the ordering user."""
    per_user_year = _dated(orders).groupBy("user_id", F.year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), _revenue().alias("rev")
    )
    with_user = per_user_year.join(_users_key(users, "country"), F.col("user_id") == F.col("__uid"), "left")
    with_region = with_user.join(region_lookup(country_regions), match_key(F.col("country")) == F.col("__country_key"), "left")
    return with_region.groupBy("year", F.col("__region").alias("region")).agg(
        F.sum("n").cast("long").alias("orders"),
        F.count("user_id").alias("customers"),
        _money28(_zero_if_null(F.sum("rev"))).alias("revenue"),
    )


def luxury_share_by_country(
    orders: DataFrame, users: DataFrame, products: DataFrame, brand_tiers: DataFrame, country_regions: DataFrame
) -> DataFrame:
    """Share of each country's revenue spent on luxury-tier brands."""
    lux = small_lookup(luxury_brands(brand_tiers).select(match_key(F.col("brand")).alias("__lux_key")).distinct())
    product_flags = (
        products.select(F.col("product_id").alias("__pid"), "brand")
        .join(lux, match_key(F.col("brand")) == F.col("__lux_key"), "left")
        .select("__pid", F.col("__lux_key").isNotNull().alias("is_luxury"))
    )
    per_user_product = orders.groupBy("user_id", "product_id").agg(_revenue().alias("rev"))
    flagged = lookup_join(per_user_product, product_flags, "product_id", "__pid", "inner", row_id=["user_id", "product_id"])
    per_user = flagged.groupBy("user_id").agg(
        F.sum("rev").alias("rev"), F.sum(F.when(F.col("is_luxury"), F.col("rev"))).alias("lux_rev")
    )
    with_user = per_user.join(_users_key(users, "country"), F.col("user_id") == F.col("__uid"))
    with_country = with_user.join(region_lookup(country_regions), match_key(F.col("country")) == F.col("__country_key"), "left")
    agg = with_country.groupBy(F.col("__country_name").alias("country")).agg(
        _money28(_zero_if_null(F.sum("rev"))).alias("revenue"),
        _money28(_zero_if_null(F.sum("lux_rev"))).alias("luxury_revenue"),
    )
    return agg.withColumn("luxury_share", percent(F.col("luxury_revenue"), F.col("revenue")))


def return_rates_by_year_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return rate per calendar month and category, years kept apart."""
    eligible = _dated(orders).where(F.col("order_status").isNotNull())
    partial = eligible.groupBy("product_id", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(returned_flag(F.col("order_status"))).alias("r")
    )
    joined = partial.join(_products_key(products, "category"), F.col("product_id") == F.col("__pid"))
    agg = joined.groupBy("year", "month", "category").agg(
        F.sum("n").cast("long").alias("orders"), F.sum("r").cast("long").alias("returned")
    )
    return agg.withColumn("return_rate", percent(F.col("returned"), F.col("orders"), 2, 0))


def _product_sales(orders: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue, priced orders, returned and statused orders."""
    return orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        _revenue().alias("revenue"),
        F.count("total_price").alias("priced"),
        F.sum(returned_flag(F.col("order_status"))).alias("returned"),
        F.count("order_status").alias("statused"),
    )


def top_products_by_category(orders: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category (ties by product id)."""
    sales = _product_sales(orders).where(F.col("revenue").isNotNull())
    joined = sales.join(_products_key(products, "category", "product_name"), F.col("product_id") == F.col("__pid"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        _money28(F.col("revenue")).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
    )


def _user_sales(orders: DataFrame) -> DataFrame:
    """Per user id: orders, revenue, returned orders, first and last order."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue().alias("revenue"),
        F.sum(returned_flag(F.col("order_status"))).alias("returned"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _known_user_sales(orders: DataFrame, users: DataFrame, *user_cols: str) -> DataFrame:
    sales = _user_sales(orders).where(F.col("user_id").isNotNull())
    return sales.join(_users_key(users, *user_cols), F.col("user_id") == F.col("__uid")).drop("__uid")


def top_customers(orders: DataFrame, users: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` registered customers by total spend, with their order span."""
    sales = _known_user_sales(orders, users).where(F.col("revenue").isNotNull())
    best = sales.orderBy(F.desc("revenue"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("revenue"), F.asc("user_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        F.col("orders").cast("long").alias("orders"),
        _money28(F.col("revenue")).alias("revenue"),
        F.col("first_ts").alias("first_order"),
        F.col("last_ts").alias("last_order"),
    )


def repeat_purchase_rate(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Share of buying customers with two or more orders, per stored country."""
    sales = _known_user_sales(orders, users, "country")
    agg = sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")
    )
    return agg.withColumn("repeat_rate", percent(F.col("repeat_buyers"), F.col("buyers"), 2, 0))


def cohort_retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each first-order monthly cohort ordering again n months later."""
    active = (
        _dated(orders)
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(F.to_date("timestamp"), "month").alias("m"))
        .distinct()
        .join(users.select(F.col("user_id").alias("__uid")), F.col("user_id") == F.col("__uid"), "left_semi")
    )
    with_cohort = active.withColumn("cohort_month", F.min("m").over(Window.partitionBy("user_id")))
    since = (
        (F.year("m") - F.year("cohort_month")) * 12 + (F.month("m") - F.month("cohort_month"))
    ).cast("int")
    cells = with_cohort.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month",
        "months_since",
        size.cast("long").alias("cohort_size"),
        F.col("active").cast("long").alias("active"),
    ).withColumn("retention", percent(F.col("active"), F.col("cohort_size"), 2, 0))


def rfm_scores(orders: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer as of ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    recent = _dated(orders).where(F.col("timestamp") < cutoff)
    sales = _known_user_sales(recent, users)
    base = sales.select(
        "user_id",
        F.timestamp_diff("DAY", F.col("last_ts"), cutoff).cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"),
        _money28(_zero_if_null(F.col("revenue"))).alias("monetary"),
    )
    uid = F.asc("user_id")
    scored = add_tile(base, [F.asc("recency_days"), uid], 5, "r_tile")
    scored = add_tile(scored, [F.desc("frequency"), uid], 5, "f_tile")
    scored = add_tile(scored, [F.desc("monetary"), uid], 5, "m_tile")
    r, f, m = (6 - F.col(c) for c in ("r_tile", "f_tile", "m_tile"))
    return scored.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        r.cast("int").alias("r_score"),
        f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm"),
    )


def _joined_product_sales(orders: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return _product_sales(orders).join(_products_key(products, *cols), F.col("product_id") == F.col("__pid"))


def basket_by_brand_tier(orders: DataFrame, products: DataFrame, brand_tiers: DataFrame) -> DataFrame:
    """Orders, units, revenue and mean order value per brand price tier."""
    sales = _joined_product_sales(orders, products, "brand")
    tiered = sales.join(tier_lookup(brand_tiers), match_key(F.col("brand")) == F.col("__brand_key"), "left")
    agg = tiered.groupBy(F.coalesce(F.col("__tier"), F.lit("unknown")).alias("tier")).agg(
        F.sum("orders").cast("long").alias("orders"),
        _zero_if_null(F.sum("units")).cast("long").alias("units"),
        _money28(_zero_if_null(F.sum("revenue"))).alias("revenue"),
        F.sum("revenue").alias("__rev"),
        F.sum("priced").alias("__priced"),
    )
    return agg.select(
        "tier", "orders", "units", "revenue", round_div(F.col("__rev"), F.col("__priced")).alias("avg_order_value")
    )


def discount_band(discount: Column) -> Column:
    """Discount level of a percentage: none, low (<20), mid (<35), high, unknown."""
    return (
        F.when(discount == 0, "none")
        .when((discount > 0) & (discount < 20), "low")
        .when((discount >= 20) & (discount < 35), "mid")
        .when(discount >= 35, "high")
        .otherwise("unknown")
    )


def discount_band_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and return rate by the product's discount level."""
    sales = _joined_product_sales(orders, products, "discount")
    agg = sales.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("orders").cast("long").alias("orders"),
        _zero_if_null(F.sum("units")).cast("long").alias("units"),
        _money28(_zero_if_null(F.sum("revenue"))).alias("revenue"),
        F.sum("returned").alias("__r"),
        F.sum("statused").alias("__s"),
    )
    return agg.select(
        "band", "products", "orders", "units", "revenue", percent(F.col("__r"), F.col("__s"), 2, 0).alias("return_rate")
    )


def stock_vs_demand(products: DataFrame, orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Days of stock cover per product from its units sold in the last ``days`` days."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {days} DAYS")
    window_orders = orders.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    units = window_orders.groupBy(F.col("product_id").alias("__pid")).agg(F.sum("quantity").alias("__units"))
    joined = products.select("product_id", "stock").join(units, F.col("product_id") == F.col("__pid"), "left")
    u = _zero_if_null(F.col("__units")).cast("long")
    return joined.select(
        "product_id",
        "stock",
        u.alias("units_90d"),
        F.when(F.col("stock").isNotNull() & (u > 0), round_div(F.col("stock") * days, u, 2, 0)).alias("cover_days"),
    )


def premium_vs_standard_clv(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Customer value of premium members against other customers."""
    sales = _known_user_sales(orders, users, "premium_member")
    agg = sales.groupBy("premium_member").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        _money28(_zero_if_null(F.sum("revenue"))).alias("revenue"),
        F.sum("returned").alias("__returned"),
    )
    return agg.select(
        "premium_member",
        "customers",
        "orders",
        "revenue",
        round_div(F.col("revenue"), F.col("customers")).alias("avg_clv"),
        round_div(F.col("orders"), F.col("customers"), 2, 0).alias("avg_orders"),
        percent(F.col("__returned"), F.col("orders"), 2, 0).alias("returned_share"),
    )


def conversion_by_price_band(orders: DataFrame, products: DataFrame, threshold: int = 200) -> DataFrame:
    """Mean conversion rate of orders below and from ``threshold`` after discount."""
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("conversion_rate").alias("rated"),
        F.sum("conversion_rate").alias("conv"),
    )
    prices = products.select(
        F.col("product_id").alias("__pid"), discounted(F.col("price"), F.col("discount")).alias("final_price")
    )
    joined = per_product.join(prices, F.col("product_id") == F.col("__pid"), "left")
    band = F.when(F.col("final_price") < threshold, f"under_{threshold}").when(
        F.col("final_price") >= threshold, f"from_{threshold}"
    )
    agg = joined.groupBy(band.alias("band")).agg(
        F.sum("n").cast("long").alias("orders"),
        F.sum("rated").cast("long").alias("rated"),
        F.sum("conv").alias("__conv"),
    )
    return agg.select("band", "orders", "rated", round_div(F.col("__conv"), F.col("rated"), 4).alias("avg_conversion"))


def signup_to_first_order(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Days from each user's signup to their first order (negative if earlier)."""
    first = _dated(orders).groupBy("user_id").agg(F.min("timestamp").alias("first_order_at"))
    joined = first.join(
        _users_key(users, "signup_date").where(F.col("signup_date").isNotNull()), F.col("user_id") == F.col("__uid")
    )
    days = F.datediff(F.to_date("first_order_at"), F.col("signup_date")).cast("int")
    return joined.select("user_id", "signup_date", "first_order_at", days.alias("days_to_first_order"), (days < 0).alias("ordered_before_signup"))


def orders_before_signup(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders dated before their user signed up, with how many days early."""
    signups = _users_key(users, "signup_date").where(F.col("signup_date").isNotNull())
    dated = _dated(orders).select("order_id", "user_id", F.to_date("timestamp").alias("order_date"))
    joined = lookup_join(dated, signups, "user_id", "__uid", "inner", row_id=["order_id"])
    early = joined.where(F.col("order_date") < F.col("signup_date"))
    return early.select(
        "order_id", "user_id", "order_date", "signup_date", F.datediff("signup_date", "order_date").cast("int").alias("days_early")
    )


def daily_order_kpis(orders: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue, returns and mean order value per day."""
    return _dated(orders).groupBy(F.to_date("timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        _zero_if_null(F.sum("quantity")).cast("long").alias("units"),
        _money28(_zero_if_null(_revenue())).alias("revenue"),
        F.sum(returned_flag(F.col("order_status"))).cast("long").alias("returned"),
        round_div(_revenue(), F.count("total_price")).alias("avg_order_value"),
    )


def _monthly_revenue(orders: DataFrame) -> DataFrame:
    return _dated(orders).groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month")).agg(
        _money28(_zero_if_null(_revenue())).alias("revenue")
    )


def year_over_year_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the same month one year earlier."""
    monthly = _monthly_revenue(orders)
    previous = monthly.select(
        (F.col("year") + 1).alias("__y"), F.col("month").alias("__m"), F.col("revenue").alias("previous_year_revenue")
    )
    # One row per month with orders: at most 12 per year of history.
    joined = monthly.join(
        F.broadcast(previous), (F.col("year") == F.col("__y")) & (F.col("month") == F.col("__m")), "left"
    )
    prev = F.col("previous_year_revenue")
    return joined.select(
        "year",
        "month",
        "revenue",
        prev,
        F.when(prev > 0, percent(F.col("revenue") - prev, prev)).alias("yoy_growth"),
    )


def running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue with running totals overall and within each year.

    One row per month, so the ordered window holds at most 12 rows per year.
    """
    monthly = _monthly_revenue(orders)
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.sum("revenue").over(ytd).cast("decimal(38,2)").alias("year_to_date"),
    )


def category_brand_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue by category and brand, with category subtotals and a grand total."""
    sales = _joined_product_sales(orders, products, "category", "brand")
    agg = sales.rollup("category", "brand").agg(
        F.grouping_id().alias("__g"),
        F.sum("orders").cast("long").alias("orders"),
        _money28(_zero_if_null(F.sum("revenue"))).alias("revenue"),
    )
    level = F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "category").otherwise("total")
    return agg.select(level.alias("level"), "category", "brand", "orders", "revenue")


def age_band(age: Column) -> Column:
    """Age band of a user: 18-24 ... 65-100, 'invalid' outside 18..100, NULL if unknown."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when((age < 18) | (age > 100), "invalid")
        .when(age <= 24, "18-24")
        .when(age <= 34, "25-34")
        .when(age <= 44, "35-44")
        .when(age <= 54, "45-54")
        .when(age <= 64, "55-64")
        .otherwise("65-100")
    )


def demographic_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, orders and revenue by gender and age band."""
    sales = _known_user_sales(orders, users, "gender", "age")
    return sales.groupBy("gender", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        _money28(_zero_if_null(F.sum("revenue"))).alias("revenue"),
    )


def customer_lifetime_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row per registered user: orders, spend, returns, order span, active months."""
    sales = orders.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("__uid")).agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue().alias("revenue"),
        F.sum(returned_flag(F.col("order_status"))).alias("returned_orders"),
        F.min("timestamp").alias("first_order_at"),
        F.max("timestamp").alias("last_order_at"),
        F.count_distinct(F.trunc(F.to_date("timestamp"), "month")).alias("active_months"),
    )
    joined = users.select("user_id").join(sales, F.col("user_id") == F.col("__uid"), "left")
    return joined.select(
        "user_id",
        _zero_if_null(F.col("orders")).cast("long").alias("orders"),
        _money28(_zero_if_null(F.col("revenue"))).alias("revenue"),
        _zero_if_null(F.col("returned_orders")).cast("long").alias("returned_orders"),
        "first_order_at",
        "last_order_at",
        _zero_if_null(F.col("active_months")).cast("long").alias("active_months"),
    )


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: orders, units, revenue, returns and return rate."""
    sales = _product_sales(orders).withColumnRenamed("product_id", "__pid")
    joined = products.select("product_id").join(sales, F.col("product_id") == F.col("__pid"), "left")
    return joined.select(
        "product_id",
        _zero_if_null(F.col("orders")).cast("long").alias("orders"),
        _zero_if_null(F.col("units")).cast("long").alias("units"),
        _money28(_zero_if_null(F.col("revenue"))).alias("revenue"),
        _zero_if_null(F.col("returned")).cast("long").alias("returned"),
        percent(F.col("returned"), F.col("statused"), 2, 0).alias("return_rate"),
    )


def late_arrivals_report(orders: DataFrame) -> DataFrame:
    """Orders reaching the lake per arrival day, how many late and how late."""
    delay_days = F.timestamp_diff("DAY", F.col("timestamp"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("timestamp") + F.expr("INTERVAL 24 HOURS")
    return orders.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(F.col("timestamp").isNull()).alias("undated"),
        F.count_if(late).alias("late"),
        F.max(delay_days).cast("int").alias("max_delay_days"),
    )


def price_realisation(orders: DataFrame, products: DataFrame) -> DataFrame:
    """How far charged amounts stray from the current catalogue, by month and category.

    Over dated orders with an amount, a quantity and a known product with a final
    price. list_value = final price times quantity, rounded to cents; an order is
    repriced when its amount differs from that. gap = charged - list_value.
    """
    catalogue = products.select(
        F.col("product_id").alias("__pid"),
        "category",
        discounted(F.col("price"), F.col("discount")).alias("final_price"),
    ).where(F.col("final_price").isNotNull())
    priced = _dated(orders).where(F.col("total_price").isNotNull() & F.col("quantity").isNotNull())
    joined = lookup_join(
        priced.select("order_id", "product_id", "quantity", "total_price", "timestamp"),
        catalogue,
        "product_id",
        "__pid",
        "inner",
        row_id=["order_id"],
    )
    listed = F.round(F.col("final_price") * F.col("quantity"), 2)
    agg = joined.groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("total_price") != listed).alias("repriced"),
        _money28(F.sum("total_price")).alias("charged"),
        _money28(F.sum(listed)).alias("list_value"),
    )
    return agg.select(
        "year",
        "month",
        "category",
        "orders",
        "repriced",
        percent(F.col("repriced"), F.col("orders"), 2, 0).alias("repriced_share"),
        "charged",
        "list_value",
        _money28(F.col("charged") - F.col("list_value")).alias("gap"),
    )


def customer_churn(
    orders: DataFrame, users: DataFrame, country_regions: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Customers without an order in the ``days`` before ``as_of``, by first-order
    year and canonical country (NULL when the country matches no region)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    recent = _dated(orders).where(F.col("timestamp") < cutoff)
    sales = _known_user_sales(recent, users, "country")
    countries = sales.join(region_lookup(country_regions), match_key(F.col("country")) == F.col("__country_key"), "left")
    churned = F.col("last_ts") < cutoff - F.expr(f"INTERVAL {days} DAYS")
    agg = countries.groupBy(F.year("first_ts").alias("cohort_year"), F.col("__country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churned")
    )
    return agg.withColumn("churn_rate", percent(F.col("churned"), F.col("customers"), 2, 0))


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Orders and revenue by units per order, with each size's share of all orders.

    One row per quantity value present (NULL its own row); the share's
    denominator is summed over these few rows, not over the orders again.
    """
    sizes = orders.groupBy("quantity").agg(
        F.count(F.lit(1)).alias("orders"),
        _money28(_zero_if_null(_revenue())).alias("revenue"),
        round_div(_revenue(), F.count("total_price")).alias("avg_order_value"),
    )
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select(
        "quantity", "orders", "revenue", "avg_order_value", percent(F.col("orders"), total, 2, 0).alias("order_share")
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------

_LUXURY_KEYS = "(SELECT lower(trim(brand)) FROM brand_tiers WHERE tier = 'luxury')"

REVENUE_BY_REGION_SQL = f"""
SELECT year(o."timestamp") AS year, r.region, COUNT(*) AS orders, COUNT(DISTINCT o.user_id) AS customers,
       coalesce(SUM(o.total_price), 0) AS revenue
FROM shop_orders o
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN country_regions r ON {key_sql('u.country')} = {key_sql('r.country')}
WHERE o."timestamp" IS NOT NULL
GROUP BY 1, 2
"""

LUXURY_SHARE_BY_COUNTRY_SQL = f"""
WITH rows AS (
  SELECT r.country, o.total_price,
         {key_sql('p.brand')} IN {_LUXURY_KEYS} AS lux
  FROM shop_orders o
  JOIN shop_users u ON o.user_id = u.user_id
  JOIN shop_products p ON o.product_id = p.product_id
  LEFT JOIN country_regions r ON {key_sql('u.country')} = {key_sql('r.country')})
SELECT country, coalesce(SUM(total_price), 0) AS revenue,
       coalesce(SUM(CASE WHEN lux THEN total_price END), 0) AS luxury_revenue,
       {percent_sql('coalesce(SUM(CASE WHEN lux THEN total_price END), 0)', 'coalesce(SUM(total_price), 0)')} AS luxury_share
FROM rows GROUP BY country
"""

RETURN_RATES_BY_YEAR_MONTH_SQL = f"""
SELECT year(o."timestamp") AS year, month(o."timestamp") AS month, p.category,
       COUNT(*) AS orders, SUM({returned_sql('o.order_status')}) AS returned,
       {percent_sql(f"SUM({returned_sql('o.order_status')})", 'COUNT(*)', 2, 0)} AS return_rate
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE o."timestamp" IS NOT NULL AND o.order_status IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH sales AS (
  SELECT p.category, p.product_id, p.product_name, SUM(o.total_price) AS revenue, COUNT(*) AS orders
  FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
  GROUP BY p.category, p.product_id, p.product_name HAVING SUM(o.total_price) IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM sales)
SELECT category, rank, product_id, product_name, revenue, orders FROM ranked WHERE rank <= 10
"""

TOP_CUSTOMERS_SQL = """
WITH sales AS (
  SELECT o.user_id, COUNT(*) AS orders, SUM(o.total_price) AS revenue,
         MIN(o."timestamp") AS first_order, MAX(o."timestamp") AS last_order
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
  GROUP BY o.user_id HAVING SUM(o.total_price) IS NOT NULL),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, user_id) AS rank FROM sales)
SELECT rank, user_id, orders, revenue, first_order, last_order FROM ranked WHERE rank <= 100
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH per_user AS (
  SELECT u.user_id, u.country, COUNT(*) AS n
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id GROUP BY u.user_id, u.country)
SELECT country, COUNT(*) AS buyers, SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS repeat_buyers,
       {percent_sql('SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END)', 'COUNT(*)', 2, 0)} AS repeat_rate
FROM per_user GROUP BY country
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT o.user_id, date_trunc('month', o."timestamp")::DATE AS m
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
  WHERE o."timestamp" IS NOT NULL),
cohorts AS (SELECT user_id, MIN(m) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active,
       {percent_sql('COUNT(*)', 's.cohort_size', 2, 0)} AS retention
FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""

RFM_SCORES_SQL = """
WITH base AS (
  SELECT o.user_id,
         CAST((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(MAX(o."timestamp"))) // 86400000000 AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, coalesce(SUM(o.total_price), 0) AS monetary
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
  WHERE o."timestamp" IS NOT NULL AND o."timestamp" < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY o.user_id),
scored AS (
  SELECT *, 6 - NTILE(5) OVER (ORDER BY recency_days, user_id) AS r_score,
            6 - NTILE(5) OVER (ORDER BY frequency DESC, user_id) AS f_score,
            6 - NTILE(5) OVER (ORDER BY monetary DESC, user_id) AS m_score
  FROM base)
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored
"""

BASKET_BY_BRAND_TIER_SQL = f"""
SELECT coalesce(t.tier, 'unknown') AS tier, COUNT(*) AS orders, coalesce(SUM(o.quantity), 0) AS units,
       coalesce(SUM(o.total_price), 0) AS revenue,
       {ratio_sql('SUM(o.total_price)', 'COUNT(o.total_price)')} AS avg_order_value
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
LEFT JOIN brand_tiers t ON {key_sql('p.brand')} = {key_sql('t.brand')}
GROUP BY 1
"""

DISCOUNT_BAND_SALES_SQL = f"""
SELECT CASE WHEN p.discount = 0 THEN 'none' WHEN p.discount > 0 AND p.discount < 20 THEN 'low'
            WHEN p.discount >= 20 AND p.discount < 35 THEN 'mid' WHEN p.discount >= 35 THEN 'high'
            ELSE 'unknown' END AS band,
       COUNT(DISTINCT p.product_id) AS products, COUNT(*) AS orders,
       coalesce(SUM(o.quantity), 0) AS units, coalesce(SUM(o.total_price), 0) AS revenue,
       {percent_sql(f"SUM({returned_sql('o.order_status')})", 'COUNT(o.order_status)', 2, 0)} AS return_rate
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
GROUP BY 1
"""

STOCK_VS_DEMAND_SQL = f"""
WITH units AS (
  SELECT product_id, SUM(quantity) AS u FROM shop_orders
  WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
    AND "timestamp" < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY product_id)
SELECT p.product_id, p.stock, coalesce(u.u, 0) AS units_90d,
       CASE WHEN p.stock IS NOT NULL AND coalesce(u.u, 0) > 0
            THEN {ratio_sql('p.stock * 90', 'u.u', 2, 0)} END AS cover_days
FROM shop_products p LEFT JOIN units u ON p.product_id = u.product_id
"""

PREMIUM_VS_STANDARD_CLV_SQL = f"""
SELECT u.premium_member, COUNT(DISTINCT u.user_id) AS customers, COUNT(*) AS orders,
       coalesce(SUM(o.total_price), 0) AS revenue,
       {ratio_sql('coalesce(SUM(o.total_price), 0)', 'COUNT(DISTINCT u.user_id)')} AS avg_clv,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT u.user_id)', 2, 0)} AS avg_orders,
       {percent_sql(f"SUM({returned_sql('o.order_status')})", 'COUNT(*)', 2, 0)} AS returned_share
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY u.premium_member
"""

CONVERSION_BY_PRICE_BAND_SQL = f"""
WITH priced AS (
  SELECT o.conversion_rate, {discounted_sql('p.price', 'p.discount')} AS final_price
  FROM shop_orders o LEFT JOIN shop_products p ON o.product_id = p.product_id)
SELECT CASE WHEN final_price < 200 THEN 'under_200' WHEN final_price >= 200 THEN 'from_200' END AS band,
       COUNT(*) AS orders, COUNT(conversion_rate) AS rated,
       {ratio_sql('SUM(conversion_rate)', 'COUNT(conversion_rate)', 4)} AS avg_conversion
FROM priced GROUP BY 1
"""

SIGNUP_TO_FIRST_ORDER_SQL = """
WITH firsts AS (
  SELECT user_id, MIN("timestamp") AS first_order_at FROM shop_orders
  WHERE "timestamp" IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.signup_date, f.first_order_at,
       CAST(date_diff('day', u.signup_date, CAST(f.first_order_at AS DATE)) AS INTEGER) AS days_to_first_order,
       date_diff('day', u.signup_date, CAST(f.first_order_at AS DATE)) < 0 AS ordered_before_signup
FROM shop_users u JOIN firsts f ON u.user_id = f.user_id
WHERE u.signup_date IS NOT NULL
"""

ORDERS_BEFORE_SIGNUP_SQL = """
SELECT o.order_id, o.user_id, CAST(o."timestamp" AS DATE) AS order_date, u.signup_date,
       CAST(date_diff('day', CAST(o."timestamp" AS DATE), u.signup_date) AS INTEGER) AS days_early
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
WHERE o."timestamp" IS NOT NULL AND u.signup_date IS NOT NULL AND CAST(o."timestamp" AS DATE) < u.signup_date
"""

DAILY_ORDER_KPIS_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS order_date, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS customers,
       coalesce(SUM(quantity), 0) AS units, coalesce(SUM(total_price), 0) AS revenue,
       SUM({returned_sql('order_status')}) AS returned,
       {ratio_sql('SUM(total_price)', 'COUNT(total_price)')} AS avg_order_value
FROM shop_orders WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

_MONTHLY_SQL = """
SELECT year("timestamp") AS year, month("timestamp") AS month, coalesce(SUM(total_price), 0) AS revenue
FROM shop_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT a.year, a.month, a.revenue, b.revenue AS previous_year_revenue,
       CASE WHEN b.revenue > 0 THEN {percent_sql('a.revenue - b.revenue', 'b.revenue')} END AS yoy_growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

RUNNING_REVENUE_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT year, month, revenue,
       SUM(revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       SUM(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM m
"""

CATEGORY_BRAND_ROLLUP_SQL = """
WITH j AS (SELECT p.category, p.brand, o.total_price
           FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id)
SELECT 'detail' AS level, category, brand, COUNT(*) AS orders, coalesce(SUM(total_price), 0) AS revenue
FROM j GROUP BY category, brand
UNION ALL
SELECT 'category', category, NULL, COUNT(*), coalesce(SUM(total_price), 0) FROM j GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*), coalesce(SUM(total_price), 0) FROM j
"""

DEMOGRAPHIC_SALES_SQL = """
SELECT u.gender,
       CASE WHEN u.age IS NULL THEN NULL WHEN u.age < 18 OR u.age > 100 THEN 'invalid'
            WHEN u.age <= 24 THEN '18-24' WHEN u.age <= 34 THEN '25-34' WHEN u.age <= 44 THEN '35-44'
            WHEN u.age <= 54 THEN '45-54' WHEN u.age <= 64 THEN '55-64' ELSE '65-100' END AS age_band,
       COUNT(DISTINCT u.user_id) AS customers, COUNT(*) AS orders, coalesce(SUM(o.total_price), 0) AS revenue
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT u.user_id, COUNT(o.order_id) AS orders, coalesce(SUM(o.total_price), 0) AS revenue,
       coalesce(SUM(CASE WHEN o.order_id IS NOT NULL THEN {returned_sql('o.order_status')} END), 0) AS returned_orders,
       MIN(o."timestamp") AS first_order_at, MAX(o."timestamp") AS last_order_at,
       COUNT(DISTINCT date_trunc('month', o."timestamp")) AS active_months
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY u.user_id
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT p.product_id, COUNT(o.order_id) AS orders, coalesce(SUM(o.quantity), 0) AS units,
       coalesce(SUM(o.total_price), 0) AS revenue,
       coalesce(SUM(CASE WHEN o.order_id IS NOT NULL THEN {returned_sql('o.order_status')} END), 0) AS returned,
       {percent_sql(f"SUM(CASE WHEN o.order_id IS NOT NULL THEN {returned_sql('o.order_status')} END)", 'COUNT(o.order_status)', 2, 0)} AS return_rate
FROM shop_products p LEFT JOIN shop_orders o ON o.product_id = p.product_id
GROUP BY p.product_id
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS arrival_date, COUNT(*) AS arrived,
       SUM(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS undated,
       SUM(CASE WHEN ingested_at > "timestamp" + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS late,
       CAST(MAX(trunc((epoch_us(ingested_at) - epoch_us("timestamp")) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM shop_orders GROUP BY 1
"""

PRICE_REALISATION_SQL = f"""
WITH j AS (
  SELECT year(o."timestamp") AS year, month(o."timestamp") AS month, p.category, o.total_price,
         {ratio_sql(f"{discounted_sql('p.price', 'p.discount')} * o.quantity", '1')} AS listed
  FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
  WHERE o."timestamp" IS NOT NULL AND o.total_price IS NOT NULL AND o.quantity IS NOT NULL
    AND p.price IS NOT NULL AND p.discount IS NOT NULL)
SELECT year, month, category, COUNT(*) AS orders,
       SUM(CASE WHEN total_price <> listed THEN 1 ELSE 0 END) AS repriced,
       {percent_sql('SUM(CASE WHEN total_price <> listed THEN 1 ELSE 0 END)', 'COUNT(*)', 2, 0)} AS repriced_share,
       SUM(total_price) AS charged, SUM(listed) AS list_value, SUM(total_price) - SUM(listed) AS gap
FROM j GROUP BY 1, 2, 3
"""

CUSTOMER_CHURN_SQL = f"""
WITH per_user AS (
  SELECT u.user_id, u.country, MIN(o."timestamp") AS first_ts, MAX(o."timestamp") AS last_ts
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
  WHERE o."timestamp" IS NOT NULL AND o."timestamp" < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY u.user_id, u.country)
SELECT year(first_ts) AS cohort_year, r.country, COUNT(*) AS customers,
       SUM(CASE WHEN last_ts < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY THEN 1 ELSE 0 END) AS churned,
       {percent_sql("SUM(CASE WHEN last_ts < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY THEN 1 ELSE 0 END)", 'COUNT(*)', 2, 0)} AS churn_rate
FROM per_user p LEFT JOIN country_regions r ON {key_sql('p.country')} = {key_sql('r.country')}
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH sizes AS (
  SELECT quantity, COUNT(*) AS orders, coalesce(SUM(total_price), 0) AS revenue,
         {ratio_sql('SUM(total_price)', 'COUNT(total_price)')} AS avg_order_value
  FROM shop_orders GROUP BY quantity)
SELECT quantity, orders, revenue, avg_order_value,
       {percent_sql('orders', 'SUM(orders) OVER ()', 2, 0)} AS order_share
FROM sizes
"""
