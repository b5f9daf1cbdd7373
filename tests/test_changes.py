"""Change-feed operators against brute-force Python on small made-up feeds."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from vitrine.operators import changes
from vitrine.schemas import ORDER_DROPS, ORDER_UPDATES, SHOP_ORDERS, SHOP_USERS, USER_UPDATES

T0 = datetime(2024, 1, 1)


def _users(spark):
    rows = [(u, f"F{u}", f"L{u}", None, None, c, f"u{u}@x.org", None, Decimal("1.00"), p)
            for u, c, p in [(1, "France", False), (2, "Spain", True), (3, "Peru", None), (4, None, False)]]
    return spark.createDataFrame(rows, SHOP_USERS)


def _user_feed(spark):
    # Made up for the test: copies, equal change times, a delete followed by an update,
    # NULL values that must not overwrite, and a change for an unknown user.
    def h(n):
        return T0 + timedelta(hours=n)

    rows = [
        (10, 1, h(1), "update", "Italy", None, None),
        (10, 1, h(1), "update", "Italy", None, None),
        (11, 1, h(2), "update", None, True, "new@x.org"),
        (12, 2, h(1), "delete", None, None, None),
        (13, 2, h(3), "update", " spain ", None, None),
        (14, 3, h(5), "update", "Chile", False, None),
        (15, 3, h(5), "delete", None, None, None),
        (16, 9, h(1), "update", "Oz", True, "z@x.org"),
    ]
    return spark.createDataFrame(rows, USER_UPDATES)


def _brute_history(users, feed):
    """Every change closes the row before it; deletes open no version."""
    known = {u.user_id: u for u in users}
    dedup = {c.change_id: c for c in feed if c.user_id in known}
    out = []
    for uid, u in known.items():
        chs = sorted((c for c in dedup.values() if c.user_id == uid), key=lambda c: (c.changed_at, c.change_id))
        cur = {"country": u.country, "premium_member": u.premium_member, "email": u.email}
        rows = [("base", None, dict(cur))]
        for c in chs:
            if c.op != "delete":
                for k in cur:
                    if getattr(c, k) is not None:
                        cur[k] = getattr(c, k)
            rows.append((c.op, c.changed_at, dict(cur)))
        version = 0
        for i, (op, start, vals) in enumerate(rows):
            if op == "delete":
                continue
            version += 1
            end = rows[i + 1][1] if i + 1 < len(rows) else None
            out.append((uid, version, vals["country"], vals["premium_member"], vals["email"], start, end, end is None))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_scd2_matches_brute_force(spark):
    users, feed = _users(spark), _user_feed(spark)
    got = sorted((tuple(r) for r in changes.scd2_user_history(users, feed).collect()), key=lambda r: (r[0], r[1]))
    assert got == _brute_history(users.collect(), feed.collect())


def test_merge_user_updates(spark):
    users, feed = _users(spark), _user_feed(spark)
    got = {r.user_id: r for r in changes.merge_user_updates(users, feed).collect()}
    assert set(got) == {1, 2, 4}  # user 3's latest change is a delete (ties broken by change id)
    assert (got[1].country, got[1].premium_member, got[1].email) == ("Italy", True, "new@x.org")
    assert got[2].country == " spain " and got[2].updated_at == T0 + timedelta(hours=3)
    assert got[4].updated_at is None and got[4].country is None
    assert [r.change_id for r in changes.user_update_orphans(users, feed).collect()] == [16]


def test_merged_users_serve_as_the_next_user_table(spark):
    users, feed = _users(spark), _user_feed(spark)
    merged = changes.merge_user_updates(users, feed).drop("updated_at")
    assert merged.schema == users.schema
    again = changes.merge_user_updates(merged, feed).drop("updated_at")
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def _orders(spark):
    rows = [
        (1, 1, 1, 1, Decimal("1.00"), " completed ", None, T0, T0),
        (2, 1, 1, 1, Decimal("1.00"), "Processing", None, T0, T0),
        (3, 1, 1, 1, Decimal("1.00"), None, None, None, T0),
    ]
    return spark.createDataFrame(rows, SHOP_ORDERS)


def _status_feed(spark):
    # Made up for the test: a late change with an older event time, a copy,
    # equal event times broken by update id, an unknown status and an unknown order.
    def h(n):
        return T0 + timedelta(hours=n)

    rows = [
        (1, 1, "Completed", h(5), h(5)),
        (2, 1, "RETURNED ", h(9), h(9)),
        (2, 1, "RETURNED ", h(9), h(9)),
        (3, 1, "Pending", h(2), h(30)),
        (4, 2, "Cancelled", h(1), h(1)),
        (5, 2, "Completed", h(1), h(1)),
        (6, 2, "Shipped", h(7), h(7)),
        (7, 99, "Completed", h(1), h(1)),
    ]
    return spark.createDataFrame(rows, ORDER_UPDATES)


def test_apply_order_updates(spark):
    got = {r.order_id: tuple(r)[1:] for r in changes.apply_order_updates(_orders(spark), _status_feed(spark)).collect()}
    assert got == {
        1: ("Returned", T0 + timedelta(hours=9), 3),
        2: ("Completed", T0 + timedelta(hours=1), 2),
        3: (None, None, 0),
    }
    assert [r.update_id for r in changes.order_update_orphans(_orders(spark), _status_feed(spark)).collect()] == [7]


def test_status_transitions(spark):
    def order(r):
        return tuple("" if v is None else str(v) for v in r)

    got = sorted((tuple(r) for r in changes.order_status_transitions(_orders(spark), _status_feed(spark)).collect()), key=order)
    assert got == sorted([
        ("Completed", "Pending", 1, 1),
        ("Pending", "Completed", 1, 1),
        ("Completed", "Returned", 1, 1),
        (None, "Cancelled", 1, 1),
        ("Cancelled", "Completed", 1, 1),
    ], key=order)


def test_order_lines_are_parsed_and_quarantined(spark):
    # Made-up landed lines, one per validity rule, and a file landed twice.
    lines = [
        ("a.csv", 1, "Order_ID,User_ID,Product_ID,Quantity,Total_Price,Order_Status,Conversion_Rate,Timestamp"),
        ("a.csv", 2, "10,1,2,3,4.50, PENDING ,0.25,2024-12-01 10:00:00"),
        ("a.csv", 2, "10,1,2,3,4.50, PENDING ,0.25,2024-12-01 10:00:00"),
        ("a.csv", 3, "11,,2,,,,,"),
        ("a.csv", 4, "12,1,2,2.5,4.50,Completed,0.25,2024-12-01 10:00:00"),
        ("a.csv", 5, "13,1,2,3,4.50,Completed,0.25,01/12/2024"),
        ("a.csv", 6, ""),
        ("a.csv", 7, "14,1,2,3,4.50,Completed,0.25"),
        ("a.csv", 8, ",1,2,3,4.50,Completed,0.25,2024-12-01 10:00:00"),
        ("a.csv", 9, "15,1,2,3,4.50,Completed,0.25,2024-02-30 10:00:00"),
        ("b.csv", 1, "order_id,user_id,product_id,quantity,total_price,order_status,conversion_rate,timestamp"),
        ("b.csv", 2, "10,1,2,3,9.99,Returned,0.25,2024-12-02 10:00:00"),
    ]
    parsed = changes.ingest_order_drops(spark.createDataFrame(lines, ORDER_DROPS))
    valid = {(r.file_name, r.line_no): r for r in parsed.valid.collect()}
    assert set(valid) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert valid[("a.csv", 2)].order_status == " PENDING " and valid[("a.csv", 2)].timestamp == datetime(2024, 12, 1, 10)
    assert valid[("a.csv", 3)].quantity is None and valid[("a.csv", 3)].total_price is None
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {4: "quantity_invalid", 5: "timestamp_invalid", 6: "empty_line", 7: "field_count", 8: "order_id_missing", 9: "timestamp_invalid"}
    merged = changes.merge_order_drops(_orders(spark), parsed.valid)
    by_id = {r.order_id: r for r in merged.collect()}
    assert by_id[10].total_price == Decimal("9.99") and by_id[10].ingested_at is None
    assert by_id[1].order_status == " completed "
    again = changes.merge_order_drops(merged, parsed.valid)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
