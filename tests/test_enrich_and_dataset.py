"""Stand-in e-mails and the raw CSV dataset job."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from vitrine.operators.enrich import DEFAULT_DOMAINS, derive_email
from vitrine.plans.generation import write_raw_dataset
from vitrine.sources.tables import ShopTables


def test_derive_email_is_fixed_by_seed_and_user(spark, odd):
    users = ShopTables(spark, odd).users
    a = {r.user_id: r.email for r in derive_email(users.repartition(1), seed=5).collect()}
    b = {r.user_id: r.email for r in derive_email(users.repartition(7), seed=5).collect()}
    c = {r.user_id: r.email for r in derive_email(users, seed=6).collect()}
    assert a == b and a != c
    rows = users.select("user_id", "first_name", "last_name").collect()
    for r in rows:
        email = a[r.user_id]
        if r.first_name is None or r.last_name is None:
            assert email is None
        else:
            local, domain = email.rsplit("@", 1)
            assert local == f"{r.first_name.lower()}.{r.last_name.lower()}"
            assert domain in DEFAULT_DOMAINS
    assert {e.rsplit("@", 1)[1] for e in a.values() if e} == set(DEFAULT_DOMAINS)


def test_raw_dataset_is_three_headed_csv_folders(spark, sf0001):
    t = ShopTables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="vitrine-dataset-test-")
    counts = {r.table_name: r.row_count for r in write_raw_dataset(spark, t.users, t.brand_tiers, out, factor=0.1, seed=3).collect()}
    assert counts == {"users": 500, "products": 100, "orders": 800}
    header = open(sorted(glob.glob(f"{out}/orders/part-*.csv"))[0]).readline().strip().split(",")
    assert header[:3] == ["Order_ID", "User_ID", "Product_ID"] and "Return_Rate" in header
    orders = spark.read.option("header", "true").csv(f"{out}/orders")
    users = spark.read.option("header", "true").csv(f"{out}/users")
    assert orders.join(users, "User_ID", "left_anti").count() == 0
    again = tempfile.mkdtemp(prefix="vitrine-dataset-test-")
    write_raw_dataset(spark, t.users, t.brand_tiers, again, factor=0.1, seed=3)
    first = spark.read.option("header", "true").csv(f"{out}/orders")
    second = spark.read.option("header", "true").csv(f"{again}/orders")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert orders.where(F.col("Total_Price").isNull()).count() == 0
