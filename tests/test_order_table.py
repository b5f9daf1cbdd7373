"""Landed records merged into a stored order table."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from vitrine.operators import changes
from vitrine.sources import order_table, storage
from vitrine.sources.tables import ShopTables


@pytest.fixture
def table(spark, sf0001, monkeypatch):
    """The small shop's orders in folders of 200 ids, at most 50 folders."""
    monkeypatch.setattr(order_table, "IDS", 200)
    monkeypatch.setattr(order_table, "FOLDERS", 50)
    path = tempfile.mkdtemp(prefix="vitrine-orders-test-") + "/shop_orders"
    order_table.write_orders(ShopTables(spark, sf0001).orders, path)
    return path


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/id_folder=*/*.parquet")}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merge_rewrites_only_touched_folders(spark, sf0001, table):
    t = ShopTables(spark, sf0001)
    ids = [r.order_id for r in t.orders.select("order_id").orderBy("order_id").collect()]
    # Made-up records: one for an old order, two for an order beyond the last.
    lines = [("a.csv", k + 2, f"{i},1,2,3,4.50,Completed,0.25,2024-12-01 10:00:0{k}") for k, i in enumerate([ids[0], ids[-1] + 1, ids[-1] + 1])]
    header = ("a.csv", 1, "order_id,user_id,product_id,quantity,total_price,order_status,conversion_rate,timestamp")
    records = changes.ingest_order_drops(spark.createDataFrame([header, *lines], t.order_drops.schema)).valid
    before, expected = _files(table), _rows(changes.merge_order_drops(t.orders, records))
    touched = order_table.merge_into(spark, table, records)
    assert touched == sorted({i // 200 % 50 for i in (ids[0], ids[-1] + 1)})
    assert _rows(order_table.read_orders(spark, table)) == expected
    changed = {f.split("id_folder=")[1].split("/")[0] for f in dict(before.items() ^ _files(table).items())}
    assert changed == {str(k) for k in touched}
    order_table.merge_into(spark, table, records)
    assert _rows(order_table.read_orders(spark, table)) == expected
    assert order_table.merge_into(spark, table, records.limit(0)) == []


def test_merge_that_stops_midway_is_completed(spark, sf0001, table, monkeypatch):
    t = ShopTables(spark, sf0001)
    records = changes.ingest_order_drops(t.order_drops).valid.cache()
    moved = storage.swap_in

    def stop_between_renames(spark, staged, target):
        if len(stopped) == 1:
            os.rename(target, storage.staging_path(target, "replaced"))
            raise OSError("stopped")
        stopped.append(target)
        moved(spark, staged, target)

    stopped: list[str] = []
    monkeypatch.setattr(storage, "swap_in", stop_between_renames)
    with pytest.raises(OSError, match="stopped"):
        order_table.merge_into(spark, table, records)
    monkeypatch.setattr(storage, "swap_in", moved)
    order_table.merge_into(spark, table, records)
    assert _rows(order_table.read_orders(spark, table)) == _rows(changes.merge_order_drops(t.orders, records))
    records.unpersist()
