"""Warehouse jobs: the daily refresh from files and change feeds, and the star of a past day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import changes
from vitrine.operators.star import FACT_ORDERS_SQL, build_star
from vitrine.session import new_work_dir
from vitrine.sources import storage
from vitrine.sources.tables import ShopTables


def _publish(t: ShopTables, orders: DataFrame, users: DataFrame, out: str) -> DataFrame:
    """Write the order and user tables under ``out``, and the star made from them to ``out/star``."""
    spark = orders.sparkSession
    storage.write_parquet(orders, f"{out}/shop_orders")
    storage.write_parquet(users.drop("updated_at"), f"{out}/shop_users")
    orders, users = (spark.read.parquet(f"{out}/{name}") for name in ("shop_orders", "shop_users"))
    for name, df in build_star(users, t.products, orders, t.brand_tiers).tables().items():
        storage.write_parquet(df, f"{out}/star/{name}")
    return spark.read.parquet(f"{out}/star/fact_orders")


def run_warehouse_refresh(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Bring orders and users up to date and publish the star from them; returns its fact table.

    Landed order records are merged first, then the status feed decides each order's
    status. Malformed lines go to ``out/quarantine``, changes for unknown orders and users
    to ``out/orphans``. Every table is replaced as a whole and depends on the raw tables
    only, so a run that stopped is simply run again.
    """
    t = ShopTables(spark, raw_root)
    storage.write_parquet(changes.ingest_order_drops(t.order_drops).lines, f"{out}/landed_lines")
    landed = changes.split_parsed(spark.read.parquet(f"{out}/landed_lines"))
    storage.write_parquet(landed.quarantine, f"{out}/quarantine")
    orders = changes.with_current_status(changes.merge_order_drops(t.orders, landed.valid), t.order_updates)
    fact = _publish(t, orders, changes.merge_user_updates(t.users, t.user_updates), out)
    merged = spark.read.parquet(f"{out}/shop_orders")
    storage.write_parquet(changes.order_update_orphans(merged, t.order_updates), f"{out}/orphans/order_updates")
    storage.write_parquet(changes.user_update_orphans(t.users, t.user_updates), f"{out}/orphans/user_updates")
    return fact


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return run_warehouse_refresh(spark, root, new_work_dir(spark, "warehouse"))


def run_warehouse_as_of(spark: SparkSession, raw_root: str, as_of: datetime, out: str) -> DataFrame:
    """Write the star as it stood at ``as_of`` under ``out``; returns its fact table.

    Only orders and changes that had arrived by then count. Products have no history and
    are taken as they are.
    """
    t = ShopTables(spark, raw_root)
    then = F.lit(as_of).cast("timestamp_ntz")
    orders = changes.with_current_status(
        t.orders.where(F.col("ingested_at") <= then), t.order_updates.where(F.col("ingest_time") <= then)
    )
    return _publish(t, orders, changes.merge_user_updates(t.users, t.user_updates.where(F.col("changed_at") <= then)), out)


def warehouse_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The order fact as it stood at the start of July 2024."""
    return run_warehouse_as_of(spark, root, datetime(2024, 7, 1), new_work_dir(spark, "warehouse_as_of"))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------


def _fact_sql(orders: str, updates: str, user_updates: str) -> str:
    """The fact table over queries that stand for the raw orders and the two change feeds."""
    status = changes.APPLY_ORDER_UPDATES_SQL.replace("shop_orders", "the_orders").replace("order_updates", "the_changes")
    users = changes.MERGE_USER_UPDATES_SQL.replace("user_updates", "the_user_changes")
    fact = FACT_ORDERS_SQL.replace("shop_orders", "current_orders").replace("shop_users", "current_users")
    return f"""
    WITH the_orders AS ({orders}), the_changes AS ({updates}), the_user_changes AS ({user_updates}),
    current_status AS ({status}),
    current_orders AS (SELECT o.* REPLACE (s.status AS order_status)
                       FROM the_orders o JOIN current_status s ON o.order_id = s.order_id),
    current_users AS ({users})
    {fact}"""


REFRESH_WAREHOUSE_SQL = _fact_sql(
    changes.MERGE_ORDER_DROPS_SQL, "SELECT * FROM order_updates", "SELECT * FROM user_updates"
)

WAREHOUSE_AS_OF_SQL = _fact_sql(
    "SELECT * FROM shop_orders WHERE ingested_at <= TIMESTAMP '2024-07-01'",
    "SELECT * FROM order_updates WHERE ingest_time <= TIMESTAMP '2024-07-01'",
    "SELECT * FROM user_updates WHERE changed_at <= TIMESTAMP '2024-07-01'",
)
