"""Change-feed jobs: order status, user changes and landed order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import changes, fulfilment, parcels
from vitrine.session import new_work_dir
from vitrine.sources import order_table
from vitrine.sources.tables import ShopTables


def apply_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """Current order status; changes for unknown orders are written aside as orphans."""
    t = ShopTables(spark, root)
    changes.order_update_orphans(t.orders, t.order_updates).write.mode("errorifexists").parquet(
        new_work_dir(spark, "order_update_orphans")
    )
    return changes.apply_order_updates(t.orders, t.order_updates)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return changes.order_status_transitions(t.orders, t.order_updates)


def fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return changes.fulfilment_times(t.orders, t.order_updates)


def merge_user_updates(spark: SparkSession, root: str) -> DataFrame:
    """Users after their change feed, written as a new user table; orphans set aside.
    Returns the columns that changes touch, with each user's name."""
    t = ShopTables(spark, root)
    out = new_work_dir(spark, "merge_user_updates")
    changes.user_update_orphans(t.users, t.user_updates).write.parquet(f"{out}/orphans")
    changes.merge_user_updates(t.users, t.user_updates).write.parquet(f"{out}/shop_users")
    columns = ["user_id", "first_name", "last_name", *changes.USER_CHANGE_COLUMNS, "updated_at"]
    return spark.read.parquet(f"{out}/shop_users").select(*columns)


def scd2_user_history(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return changes.scd2_user_history(t.users, t.user_updates)


def ingest_order_drops(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed order records; malformed lines are written to a quarantine table.

    The lines are deduplicated and parsed once, into a table under the shared
    folder; the quarantine and the valid records are both read from it.
    """
    t = ShopTables(spark, root)
    work = new_work_dir(spark, "order_drops")
    changes.ingest_order_drops(t.order_drops).lines.write.parquet(f"{work}/parsed")
    parsed = changes.split_parsed(spark.read.parquet(f"{work}/parsed"))
    parsed.quarantine.write.parquet(f"{work}/quarantine")
    return parsed.valid


def merge_order_drops(spark: SparkSession, root: str) -> DataFrame:
    """The order table after merging the valid landed records.

    The raw orders are laid out as an updatable table under the shared folder first; the
    merge then rewrites only the folders of order ids that have records.
    """
    table = new_work_dir(spark, "merge_order_drops") + "/shop_orders"
    order_table.write_orders(ShopTables(spark, root).orders, table)
    order_table.merge_into(spark, table, ingest_order_drops(spark, root))
    return order_table.read_orders(spark, table)


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return changes.pending_backlog(t.orders, t.order_updates)


def net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return fulfilment.net_revenue_by_month(t.orders, t.order_updates)


def return_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return fulfilment.return_reasons(t.orders, t.products, t.order_updates, t.shipments, t.return_notices)


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return fulfilment.carrier_performance(t.shipments, t.orders, t.users, t.country_regions)


def parcels_in_transit(spark: SparkSession, root: str) -> DataFrame:
    return parcels.parcels_in_transit(ShopTables(spark, root).shipments)


def delivery_promise(spark: SparkSession, root: str) -> DataFrame:
    return parcels.delivery_promise(ShopTables(spark, root).shipments)


def reconcile_order_feeds(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return parcels.reconcile_order_feeds(t.orders, t.order_updates, t.shipments, t.return_notices)
