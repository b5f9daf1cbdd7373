"""Declared schemas of the raw shop tables and of the star schema.

Every reader in the package applies one of these, so a table is never typed by
inference. Money is ``decimal(18,2)``, rates and percentages ``decimal(5,2)`` and
instants ``timestamp_ntz``, so that day keys never depend on a session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_USERS = _schema(
    ("user_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("country", T.StringType()),
    ("email", T.StringType()),
    ("signup_date", T.DateType()),
    ("total_spent", MONEY),
    ("premium_member", T.BooleanType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("stock", T.IntegerType()),
    ("discount", RATE),
    ("material", T.StringType()),
)

# The eight columns that an order CSV line carries, in file order.
ORDER_CSV_FIELDS = _schema(
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("total_price", MONEY),
    ("order_status", T.StringType()),
    ("conversion_rate", RATE),
    ("timestamp", T.TimestampNTZType()),
)

SHOP_ORDERS = T.StructType(
    ORDER_CSV_FIELDS.fields + [T.StructField("ingested_at", T.TimestampNTZType(), True)]
)

ORDER_UPDATES = _schema(
    ("update_id", T.LongType()),
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("event_time", T.TimestampNTZType()),
    ("ingest_time", T.TimestampNTZType()),
)

ORDER_DROPS = _schema(
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

SHIPMENTS = _schema(
    ("order_id", T.LongType()),
    ("size", T.StringType()),
    ("carrier", T.StringType()),
    ("shipped_at", T.TimestampNTZType()),
    ("delivered_at", T.TimestampNTZType()),
)

RETURN_NOTICES = _schema(
    ("notice_id", T.LongType()),
    ("order_id", T.LongType()),
    ("reason", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)

USER_UPDATES = _schema(
    ("change_id", T.LongType()),
    ("user_id", T.LongType()),
    ("changed_at", T.TimestampNTZType()),
    ("op", T.StringType()),
    ("country", T.StringType()),
    ("premium_member", T.BooleanType()),
    ("email", T.StringType()),
)

COUNTRY_REGIONS = _schema(("country", T.StringType()), ("region", T.StringType()))

BRAND_TIERS = _schema(("brand", T.StringType()), ("tier", T.StringType()))

EVENTS = _schema(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "events": EVENTS,
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_updates": ORDER_UPDATES,
    "shipments": SHIPMENTS,
    "return_notices": RETURN_NOTICES,
    "order_drops": ORDER_DROPS,
    "user_updates": USER_UPDATES,
    "country_regions": COUNTRY_REGIONS,
    "brand_tiers": BRAND_TIERS,
}

# Star schema: one fact and three dimensions.
DIM_TIME = _schema(
    ("date_id", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
)

DIM_PRODUCTS = _schema(
    ("productkey", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("discount", RATE),
    ("final_price", MONEY),
    ("luxury_brand", T.BooleanType()),
)

DIM_USERS = _schema(
    ("userkey", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("country", T.StringType()),
    ("premium_member", T.BooleanType()),
)

FACT_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("userkey", T.LongType()),
    ("country", T.StringType()),
    ("productkey", T.LongType()),
    ("category", T.StringType()),
    ("date_id", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("quantity", T.IntegerType()),
    ("total_price", MONEY),
    ("order_status", T.StringType()),
)

STAR_TABLES: dict[str, T.StructType] = {
    "dim_time": DIM_TIME,
    "dim_products": DIM_PRODUCTS,
    "dim_users": DIM_USERS,
    "fact_orders": FACT_ORDERS,
}

# Mixed-case CSV headers used by the shop's export files (column name -> header).
CSV_HEADERS = {
    "user_id": "User_ID",
    "first_name": "First_Name",
    "last_name": "Last_Name",
    "gender": "Gender",
    "age": "Age",
    "country": "Country",
    "email": "Email",
    "signup_date": "Signup_Date",
    "total_spent": "Total_Spent",
    "premium_member": "Premium_Member",
    "product_id": "Product_ID",
    "product_name": "Product_Name",
    "category": "Category",
    "brand": "Brand",
    "price": "Price",
    "stock": "Stock",
    "discount": "Discount",
    "material": "Material",
    "final_price": "Final_Price",
    "luxury_brand": "Luxury_Brand",
    "order_id": "Order_ID",
    "quantity": "Quantity",
    "total_price": "Total_Price",
    "order_status": "Order_Status",
    "conversion_rate": "Conversion_Rate",
    "returns": "Returns",
    "return_rate": "Return_Rate",
    "timestamp": "Timestamp",
    "ingested_at": "Ingested_At",
}
