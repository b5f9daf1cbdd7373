"""ETL jobs: build and publish the star, load it, export it, refresh it incrementally.

The functions taking explicit input and output locations are the jobs a scheduler
runs. The functions of ``(spark, root)`` run them against the raw tables under
``root`` and write into a fresh folder under the cluster's shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import kpis
from vitrine.operators.star import Star, build_star, dim_products as make_dim_products, dim_users as make_dim_users
from vitrine.operators.changes import scd2_user_history
from vitrine.operators.history import fact_with_history
from vitrine.operators.star import dim_time, fact_orders_increment
from vitrine.schemas import CSV_HEADERS, SHOP_ORDERS
from vitrine.session import new_work_dir
from vitrine.sources import storage
from vitrine.sources.tables import ShopTables, read_declared, table_path

log = logging.getLogger(__name__)

# --------------------------------------------------------------------------
# Full refresh of the star
# --------------------------------------------------------------------------


def run_star_build(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Read the raw tables with declared schemas, build the star and publish it.

    Every table is replaced as a whole, so a rerun never appends and a failed run
    leaves the previous tables in place. Returns the published fact table.
    """
    t = ShopTables(spark, raw_root)
    star = build_star(t.users, t.products, t.orders, t.brand_tiers)
    counts = storage.publish_star(star, out_root)
    for row in counts.collect():
        log.info("published %s: %d rows", row.table_name, row.row_count)
    log.info("star schema build completed under %s", out_root)
    return storage.load_star(spark, out_root).fact_orders


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return run_star_build(spark, root, new_work_dir(spark, "star"))


def run_star_with_history(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Publish the star with one user row per version; returns the fact, which shows customers as they were.

    The history is written first and read back, so that the fact refers to the published versions.
    """
    t = ShopTables(spark, raw_root)
    tables = {"dim_users": scd2_user_history(t.users, t.user_updates), "dim_products": make_dim_products(t.products, t.brand_tiers),
              "dim_time": dim_time(t.orders)}
    for name, table in tables.items():
        storage.write_parquet(table, f"{out_root}/{name}")
    versions, products = (spark.read.parquet(f"{out_root}/{name}") for name in ("dim_users", "dim_products"))
    storage.write_parquet(fact_with_history(t.orders, versions, products), f"{out_root}/fact_orders")
    return spark.read.parquet(f"{out_root}/fact_orders")


def build_star_with_history(spark: SparkSession, root: str) -> DataFrame:
    return run_star_with_history(spark, root, new_work_dir(spark, "star_with_history"))


def run_csv_warehouse(
    spark: SparkSession, folders: Mapping[str, str], brand_tiers: DataFrame, database: str, out_root: str
) -> Star:
    """Build and publish the star from headed CSV folders.

    ``folders`` gives the folder of shop_users, shop_products and shop_orders. They are
    registered in the existing catalog ``database`` and read from there by name, so ad-hoc
    SQL sees the same raw tables as the star.
    """
    for name, path in folders.items():
        storage.register_csv(spark, database, name, path)
    users, products, orders = (
        storage.read_csv_table(spark, database, name) for name in ("shop_users", "shop_products", "shop_orders")
    )
    storage.publish_star(build_star(users, products, orders, brand_tiers), out_root)
    return storage.load_star(spark, out_root)


def warehouse_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Return rates by way of the files: raw tables to CSV, catalog, published star, report."""
    t = ShopTables(spark, root)
    work = new_work_dir(spark, "csv_warehouse")
    folders = {name: f"{work}/raw/{name}" for name in ("shop_users", "shop_products", "shop_orders")}
    for name, path in folders.items():
        storage.write_raw_csv(t.read(name), path, CSV_HEADERS)
    database = "raw_" + work.rpartition("-")[2]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work}/catalog'")
    return kpis.return_rates(run_csv_warehouse(spark, folders, t.brand_tiers, database, f"{work}/star"))


def publish_star(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star as Parquet folders; returns the rows written per table."""
    t = ShopTables(spark, root)
    return storage.publish_star(build_star(t.users, t.products, t.orders, t.brand_tiers), new_work_dir(spark, "star"))


def export_star_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star as one named file per table, for tools that cannot read folders."""
    t = ShopTables(spark, root)
    star = build_star(t.users, t.products, t.orders, t.brand_tiers)
    return storage.export_star_files(star, new_work_dir(spark, "star_files"))


def load_star(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star, open it by name and return the fact table through SQL."""
    out = new_work_dir(spark, "star")
    t = ShopTables(spark, root)
    storage.publish_star(build_star(t.users, t.products, t.orders, t.brand_tiers), out)
    storage.load_star(spark, out)
    return spark.sql("SELECT * FROM fact_orders")


def export_single_file(spark: SparkSession, root: str) -> DataFrame:
    """Export dim_products as one named Parquet file and read it back."""
    t = ShopTables(spark, root)
    dp = make_dim_products(t.products, t.brand_tiers)
    out = new_work_dir(spark, "export")
    path = storage.export_single_file(dp, out, "dim_products")
    return spark.read.parquet(path)


# The result in SQL (DuckDB): the raw order table as stored.
READ_RAW_ORDERS_SQL = """
SELECT order_id, user_id, product_id, quantity, total_price, order_status, conversion_rate,
       "timestamp", ingested_at
FROM shop_orders
"""


def read_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """The raw order table, checked against its declared schema."""
    return read_declared(spark, table_path(root, "shop_orders"), SHOP_ORDERS, "shop_orders")


def write_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the raw orders as headed CSV and read them back with the declared schema."""
    orders = read_raw_orders(spark, root)
    out = new_work_dir(spark, "raw_csv") + "/orders"
    storage.write_raw_csv(orders, out, CSV_HEADERS)
    return storage.read_raw_csv(spark, out, SHOP_ORDERS, CSV_HEADERS)


# --------------------------------------------------------------------------
# Incremental append of new orders to the fact table
# --------------------------------------------------------------------------


def _completed_runs(spark: SparkSession, state: str) -> list[int]:
    """Run numbers whose state was committed."""
    runs = [name for name in storage.subfolders(spark, state) if name.startswith("run=")]
    return sorted(int(r.removeprefix("run=")) for r in runs if storage.is_committed(spark, f"{state}/{r}"))


def refresh_fact_increment(
    spark: SparkSession,
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    brand_tiers: DataFrame,
    target: str,
    state: str,
) -> int:
    """Append fact rows for orders that arrived since the last committed run.

    The state of run ``n`` holds the high-water mark (largest ``ingested_at``
    taken) and the ids of the orders taken at exactly that instant. Run ``n + 1``
    takes orders with ``ingested_at >= mark`` except those ids, writes them to
    ``target/batch=n+1`` (replacing that folder if a stopped attempt left one),
    and only then commits state ``run=n+1``. A run stopped at any point is
    simply repeated; no order is lost or appended twice. A batch folder left by
    a stopped attempt is moved aside (hidden from readers), never deleted.
    Returns rows appended.
    """
    runs = _completed_runs(spark, state)
    candidates = orders
    if runs:
        last = spark.read.schema("mark timestamp_ntz, order_id bigint").parquet(f"{state}/run={runs[-1]}")
        mark = last.select(F.max("mark")).first()[0]
        seen = last.where(F.col("order_id").isNotNull()).select("order_id")
        candidates = orders.where(F.col("ingested_at") >= F.lit(mark)).join(seen, "order_id", "left_anti")
    run = (runs[-1] if runs else 0) + 1
    batch = f"{target}/batch={run}"
    fact = fact_orders_increment(candidates, make_dim_users(users), make_dim_products(products, brand_tiers))
    storage.write_parquet(fact, batch)
    written = spark.read.parquet(batch)
    appended = written.count()
    if appended == 0:
        return 0
    taken = candidates.join(written.select("order_id"), "order_id", "left_semi")
    new_mark = taken.select(F.max("ingested_at")).first()[0]
    at_mark = taken.where(F.col("ingested_at") == F.lit(new_mark)).select("order_id")
    if runs:
        previous = spark.read.schema("mark timestamp_ntz, order_id bigint").parquet(f"{state}/run={runs[-1]}")
        if previous.select(F.max("mark")).first()[0] == new_mark:
            at_mark = at_mark.unionByName(previous.select("order_id"))
    marked = at_mark.select(F.lit(new_mark).cast("timestamp_ntz").alias("mark"), "order_id")
    storage.write_once(marked, f"{state}/run={run}")
    return appended


def read_fact_increments(spark: SparkSession, target: str) -> DataFrame:
    """The fact table made of all appended batches."""
    return spark.read.parquet(target).drop("batch")


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental refresh from its first batch; returns the resulting fact table."""
    t = ShopTables(spark, root)
    work = new_work_dir(spark, "fact_increments")
    refresh_fact_increment(spark, t.orders, t.users, t.products, t.brand_tiers, f"{work}/fact", f"{work}/state")
    return read_fact_increments(spark, f"{work}/fact")


# --------------------------------------------------------------------------
# Scheduled KPI suite over a published star
# --------------------------------------------------------------------------

KPI_REPORTS = {
    "clv_by_order_month": kpis.clv_by_order_month,
    "country_sales": kpis.country_sales,
    "clv_by_category": kpis.clv_by_category,
    "return_rates": kpis.return_rates,
    "category_market_share": kpis.category_market_share,
    "segment_counts": kpis.segment_counts,
    "revenue_growth_day_weighted": kpis.revenue_growth_day_weighted,
    "clv_by_cohort": kpis.clv_by_cohort,
    "revenue_growth": kpis.revenue_growth,
}


def run_kpi_reports(spark: SparkSession, star_root: str, out_root: str) -> DataFrame:
    """Load the published star, compute every KPI and publish each as Parquet.

    Returns (kpi, row_count) per report as written.
    """
    star: Star = storage.load_star(spark, star_root)
    counts = []
    for name, report in KPI_REPORTS.items():
        path = f"{out_root.rstrip('/')}/{name}"
        storage.write_parquet(report(star), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "kpi string, row_count bigint")


def run_kpi_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star from the raw tables, then run the KPI suite on it."""
    work = new_work_dir(spark, "kpi_suite")
    run_star_build(spark, root, f"{work}/star")
    return run_kpi_reports(spark, f"{work}/star", f"{work}/reports")
