"""Round trips through the sinks, full refresh semantics and incremental appends."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from vitrine.operators.star import build_star, dim_products, dim_users, fact_orders
from vitrine.plans import etl
from vitrine.plans import kpis as kpi_jobs
from vitrine.schemas import CSV_HEADERS, SHOP_ORDERS
from vitrine.sources import storage
from vitrine.sources.tables import SchemaMismatch, ShopTables, conform


def _work():
    return tempfile.mkdtemp(prefix="vitrine-storage-test-")


def test_csv_round_trip_keeps_values_nulls_and_spaces(spark, odd):
    orders = ShopTables(spark, odd).orders
    out = _work() + "/orders"
    storage.write_raw_csv(orders, out, CSV_HEADERS)
    header = open(sorted(glob.glob(out + "/part-*.csv"))[0]).readline().strip()
    assert header.split(",") == [CSV_HEADERS[c] for c in SHOP_ORDERS.fieldNames()]
    back = storage.read_raw_csv(spark, out, SHOP_ORDERS, CSV_HEADERS)
    truncated = orders.select(
        *[F.date_trunc("second", F.col(c)).cast("timestamp_ntz").alias(c) if c in ("timestamp", "ingested_at") else F.col(c) for c in orders.columns]
    )
    assert back.dtypes == [(f.name, f.dataType.simpleString()) for f in SHOP_ORDERS.fields]
    assert back.exceptAll(truncated).count() == 0 and truncated.exceptAll(back).count() == 0
    assert back.where(F.col("order_status").startswith(" ")).count() == orders.where(F.col("order_status").startswith(" ")).count() > 0


def test_csv_keeps_odd_text_apart(spark):
    # Made-up names with everything that CSV treats specially.
    texts = [None, "", " a ", 'say "hi"', '"', '""', "a,b", "x\ny", "x\r\ny", "\\", 'b\\"', "Zoë", "#c", "\t"]
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("country", T.StringType())])
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    out = _work() + "/t"
    storage.write_raw_csv(df, out, CSV_HEADERS)
    back = storage.read_raw_csv(spark, out, schema, CSV_HEADERS)
    assert [r.country for r in back.orderBy("order_id").collect()] == texts


def test_warehouse_from_csv_gives_the_same_return_rates(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = etl.warehouse_from_csv(spark, folder)
        expected = kpi_jobs.return_rates(spark, folder)
        assert got.dtypes == expected.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_publish_twice_replaces_and_load_registers_views(spark, sf0001):
    t = ShopTables(spark, sf0001)
    s = build_star(t.users, t.products, t.orders, t.brand_tiers)
    root = _work()
    storage.publish_star(s, root)
    counts = {r.table_name: r.row_count for r in storage.publish_star(s, root).collect()}
    assert counts["fact_orders"] == t.orders.count()
    assert counts["dim_users"] == t.users.count()
    loaded = storage.load_star(spark, root)
    assert spark.sql("SELECT COUNT(*) FROM fact_orders").first()[0] == counts["fact_orders"]
    assert loaded.fact_orders.dtypes == s.fact_orders.dtypes
    assert loaded.fact_orders.exceptAll(s.fact_orders).count() == 0


def test_export_single_file_leaves_one_named_file(spark, sf0001):
    t = ShopTables(spark, sf0001)
    dp = dim_products(t.products, t.brand_tiers)
    root = _work()
    storage.export_single_file(dp, root, "dim_products")
    path = storage.export_single_file(dp, root, "dim_products")
    files = [f for f in os.listdir(f"{root}/dim_products") if not f.startswith(".")]
    assert files == ["dim_products.parquet"]
    assert not [d for d in os.listdir(root) if ".staging-" in d]
    back = spark.read.parquet(path)
    assert back.dtypes == dp.dtypes and back.exceptAll(dp).count() == 0 and back.count() == dp.count()


def test_stopped_replacement_is_recovered(spark):
    table = _work() + "/t"
    storage.write_parquet(spark.range(3).toDF("id"), table)
    assert not storage.recover(spark, table)
    # A replacement that stopped after it had moved the old table aside.
    os.rename(table, storage.staging_path(table, "replaced"))
    assert storage.recover(spark, table)
    assert spark.read.parquet(table).count() == 3


def test_star_files_are_single_also_when_empty(spark, sf0001):
    t = ShopTables(spark, sf0001)
    s = build_star(t.users, t.products, t.orders.limit(0), t.brand_tiers)
    root = _work()
    storage.export_star_files(s, root)
    rows = {r.table_name: r for r in storage.export_star_files(s, root).collect()}
    assert rows["fact_orders"].row_count == 0 and rows["dim_users"].row_count == t.users.count()
    for name, r in rows.items():
        assert r.file_name == f"{name}/{name}.parquet"
        assert [f for f in os.listdir(f"{root}/{name}") if not f.startswith(".")] == [f"{name}.parquet"]
        assert spark.read.parquet(f"{root}/{r.file_name}").columns == s.tables()[name].columns


def test_schema_mismatch_names_the_column(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    with pytest.raises(SchemaMismatch, match="quantity"):
        conform(orders.withColumn("quantity", F.col("quantity").cast("string")), SHOP_ORDERS)
    with pytest.raises(SchemaMismatch, match="ingested_at"):
        conform(orders.drop("ingested_at"), SHOP_ORDERS)
    upper = orders.select(*[F.col(c).alias(c.upper()) for c in orders.columns], F.lit(1).alias("extra"))
    assert conform(upper, SHOP_ORDERS).columns == SHOP_ORDERS.fieldNames()


def test_incremental_refresh_survives_a_stop_and_never_doubles(spark, sf0001):
    t = ShopTables(spark, sf0001)
    orders = t.orders
    work = _work()
    target, state = f"{work}/fact", f"{work}/state"
    first_half = orders.where(F.col("ingested_at") <= orders.select(F.percentile_approx("ingested_at", 0.5)).first()[0])
    assert etl.refresh_fact_increment(spark, first_half, t.users, t.products, t.brand_tiers, target, state) > 0
    # A run that wrote its batch but stopped before committing its state:
    runs = etl._completed_runs(spark, state)
    stopped_batch = f"{target}/batch={runs[-1] + 1}"
    fact_orders(orders, dim_users(t.users), dim_products(t.products, t.brand_tiers)).limit(50).write.parquet(stopped_batch)
    # The restart repeats that run from the stored mark.
    etl.refresh_fact_increment(spark, orders, t.users, t.products, t.brand_tiers, target, state)
    assert etl.refresh_fact_increment(spark, orders, t.users, t.products, t.brand_tiers, target, state) == 0
    result = etl.read_fact_increments(spark, target)
    expected = fact_orders(orders, dim_users(t.users), dim_products(t.products, t.brand_tiers))
    assert result.count() == orders.count() == result.select("order_id").distinct().count()
    assert result.exceptAll(expected).count() == 0


def test_rows_sharing_the_mark_are_not_lost(spark, sf0001):
    t = ShopTables(spark, sf0001)
    mark = t.orders.select(F.max("ingested_at")).first()[0]
    # Made up for the test: a late copy of one order arriving at exactly the mark.
    late = t.orders.limit(1).withColumn("order_id", F.lit(99_999_999).cast("long")).withColumn("ingested_at", F.lit(mark))
    work = _work()
    etl.refresh_fact_increment(spark, t.orders, t.users, t.products, t.brand_tiers, f"{work}/fact", f"{work}/state")
    etl.refresh_fact_increment(spark, t.orders.unionByName(late), t.users, t.products, t.brand_tiers, f"{work}/fact", f"{work}/state")
    ids = etl.read_fact_increments(spark, f"{work}/fact").select("order_id")
    assert ids.count() == t.orders.count() + 1 == ids.distinct().count()


def test_write_once_skips_a_replay_and_replaces_a_partial_attempt(spark):
    root = _work()
    first = spark.range(0, 10).toDF("id")
    assert storage.write_once(first, f"{root}/epoch=3")
    assert not storage.write_once(spark.range(0, 99).toDF("id"), f"{root}/epoch=3")
    assert spark.read.parquet(f"{root}/epoch=3").count() == 10
    # A stopped attempt: data files but no commit marker.
    partial = f"{root}/epoch=4"
    spark.range(0, 5).toDF("id").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert not storage.is_committed(spark, partial)
    assert storage.write_once(spark.range(0, 7).toDF("id"), partial)
    assert spark.read.parquet(partial).count() == 7
    assert [d for d in os.listdir(root) if d.startswith(".epoch=4.replaced-")]


def test_kpi_suite_publishes_each_report_exactly(spark, sf0001):
    from collections import Counter

    from vitrine.plans.kpis import raw_sales

    root = _work()
    etl.run_star_build(spark, sf0001, f"{root}/star")
    counts = {r.kpi: r.row_count for r in etl.run_kpi_reports(spark, f"{root}/star", f"{root}/reports").collect()}
    direct = raw_sales(spark, sf0001)
    assert set(counts) == set(etl.KPI_REPORTS)
    for name, report in etl.KPI_REPORTS.items():
        published = spark.read.parquet(f"{root}/reports/{name}")
        expected = report(direct)
        assert published.dtypes == expected.dtypes
        assert Counter(map(tuple, published.collect())) == Counter(map(tuple, expected.collect()))
        assert counts[name] == published.count()


def test_single_file_is_not_fed_by_a_shuffle(spark, tmp_path):
    """The one writing task reads compressed columns, and the folder they lay in is gone afterwards."""
    context, rows = spark.sparkContext, spark.range(0, 1000, 1, 4)
    context.setJobGroup("single file", "export")
    path = storage.export_single_file(rows, str(tmp_path), "numbers")
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getJobInfo(job).stageIds for job in tracker.getJobIdsForGroup("single file")]
    assert stages and all(len(ids) == 1 for ids in stages)
    assert os.listdir(tmp_path) == ["numbers"] and spark.read.parquet(path).count() == 1000
