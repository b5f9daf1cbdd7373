"""Streaming order status on a small made-up feed, across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from vitrine.schemas import ORDER_UPDATES, SHOP_ORDERS
from vitrine.streaming import jobs

T0 = datetime(2024, 5, 1)


def _h(n):
    return T0 + timedelta(hours=n)


def test_order_status_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="vitrine-stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/status", f"{work}/ckpt"
    orders = spark.createDataFrame(
        [(o, 1, 1, 1, Decimal("1.00"), "Pending", None, T0, T0) for o in (1, 2)], SHOP_ORDERS
    )
    # Made-up change feed: order 1 gets a copy and a late change with an older event time,
    # order 99 does not exist and gets two changes.
    first = [(1, 1, "Completed", _h(5), _h(5)), (1, 1, "Completed", _h(5), _h(5)), (2, 99, "Returned", _h(1), _h(1))]
    second = [(1, 1, "Completed", _h(5), _h(5)), (6, 99, None, _h(2), _h(33)), (3, 1, " pending", _h(2), _h(30)), (4, 2, "CANCELLED", _h(3), _h(31)), (5, 1, "Lost", _h(9), _h(32))]
    spark.createDataFrame(first, ORDER_UPDATES).coalesce(1).write.parquet(f"{work}/batch1")
    spark.createDataFrame(second, ORDER_UPDATES).coalesce(1).write.parquet(f"{work}/batch2")

    def land(batch):
        import os

        os.makedirs(landing, exist_ok=True)
        for name in os.listdir(f"{work}/{batch}"):
            if name.endswith(".parquet"):
                os.rename(f"{work}/{batch}/{name}", f"{landing}/{batch}-{name}")

    land("batch1")
    jobs.start_order_status(spark, landing, orders, sink, ckpt).awaitTermination(300)
    land("batch2")
    jobs.start_order_status(spark, landing, orders, sink, ckpt).awaitTermination(300)
    status = {r.order_id: tuple(r)[1:] for r in jobs.read_order_status(spark, sink, orders).collect()}
    assert status == {1: ("Completed", _h(5), 2), 2: ("Cancelled", _h(3), 1)}
    assert sorted(r.update_id for r in jobs.read_order_status_orphans(spark, sink).collect()) == [2, 6]


def test_order_status_is_compacted_and_survives_a_stop_in_between(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="vitrine-stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/status", f"{work}/ckpt"
    orders = spark.createDataFrame([(o, 1, 1, 1, None, "Pending", None, T0, T0) for o in range(5)], SHOP_ORDERS)
    monkeypatch.setattr(jobs, "COMPACT", 2)
    write_once, stops = jobs.write_once, [True]

    def stop_once(df, path):
        if "status_base" in path and stops:
            stops.pop()
            raise OSError("stopped")
        return write_once(df, path)

    monkeypatch.setattr(jobs, "write_once", stop_once)
    for k in range(5):
        # Made-up changes: order 0 changes every time, another order once.
        rows = [(2 * k, 0, "Completed", _h(k), _h(k)), (2 * k + 1, k, "Returned", _h(k), _h(k))]
        spark.createDataFrame(rows, ORDER_UPDATES).coalesce(1).write.mode("append").parquet(landing)
        if k == 1:
            with pytest.raises(Exception, match="stopped"):
                jobs.start_order_status(spark, landing, orders, sink, ckpt).awaitTermination(300)
        jobs.start_order_status(spark, landing, orders, sink, ckpt).awaitTermination(300)
        found = {r.order_id: (r.status_time, r.changes) for r in jobs.read_order_status(spark, sink, orders).collect()}
        assert found == {i: (_h(i), 1) for i in range(1, k + 1)} | {0: (_h(k), k + 2)}
    assert len(jobs.read_order_status(spark, sink, orders).inputFiles()) < 5 + len(orders.inputFiles())
    assert sorted(os.listdir(f"{sink}/status_base")) == ["epoch=1", "epoch=3"]


def test_dedup_stream_keeps_late_first_deliveries(spark):
    work = tempfile.mkdtemp(prefix="vitrine-stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/changes", f"{work}/ckpt"
    # Made-up changes: the second batch brings a copy and a first delivery from 30 days before.
    first = [(1, 1, "Completed", _h(5), _h(5)), (1, 1, "Completed", _h(5), _h(5))]
    second = [(2, 7, "Returned", _h(-730), _h(-720)), (1, 1, "Completed", _h(5), _h(5)), (3, 1, "Lost", _h(9), _h(32))]
    for rows in (first, second):
        spark.createDataFrame(rows, ORDER_UPDATES).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_dedup_order_updates(spark, landing, sink, ckpt).awaitTermination(300)
    assert sorted(r.update_id for r in jobs.read_epochs(spark, sink, ORDER_UPDATES).collect()) == [1, 2, 3]


def test_late_order_alerts_come_and_go(spark):
    work = tempfile.mkdtemp(prefix="vitrine-stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/tables", f"{work}/ckpt"
    assert jobs.read_late_order_alerts(spark, sink).isEmpty()
    days = lambda n: T0 + timedelta(days=n)
    ordered = {1: days(0), 2: days(0), 3: days(10), 4: None}
    orders = spark.createDataFrame(
        [(o, 1, 1, 1, Decimal("1.00"), "pending ", None, at, T0) for o, at in ordered.items()], SHOP_ORDERS
    )
    # Made-up changes: order 2 is completed once its alert is out, then an older change arrives.
    first = [(1, 9, "Returned", days(1), days(14))]
    second = [(2, 2, "Completed", days(15), days(16))]
    third = [(3, 2, "Pending", days(2), days(24) + timedelta(hours=1))]
    seen = []
    for rows in (first, second, third):
        spark.createDataFrame(rows, ORDER_UPDATES).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_late_order_alerts(spark, landing, orders, sink, ckpt).awaitTermination(300)
        seen.append({r.order_id: r.pending_days for r in jobs.read_late_order_alerts(spark, sink).collect()})
    assert seen == [{1: 14, 2: 14}, {1: 16}, {1: 24, 3: 14}]
