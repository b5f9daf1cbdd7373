"""Parcels on their way: how many at a time, how long they take, and orders whose parcel contradicts their status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.status import match_key
from vitrine.operators.changes import APPLY_ORDER_UPDATES_SQL, apply_order_updates


def parcels_in_transit(shipments: DataFrame) -> DataFrame:
    """Per carrier and day: parcels under way at some time, most at one instant, and the first such instant.

    Every dispatch adds one parcel and every delivery takes one off. These changes are summed per instant
    first; running sums then go over the days of a carrier, and over the instants within a day, so a task
    holds one carrier's day at most. Parcels without a delivery are left out.
    """
    sent = shipments.where("delivered_at > shipped_at").select(match_key(F.col("carrier")).alias("carrier"), "shipped_at", "delivered_at")
    events = sent.select("carrier", F.inline(F.array(
        F.struct(F.col("shipped_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("sent")),
        F.struct(F.col("delivered_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("sent")),
    )))
    days = sent.groupBy("carrier").agg(F.to_date(F.min("shipped_at")).alias("a"), F.to_date(F.max("delivered_at")).alias("b"))
    days = days.select("carrier", F.explode(F.sequence("a", "b")).alias("day"))
    midnights = days.select("carrier", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("sent"))
    instants = (
        events.union(midnights).groupBy("carrier", "at").agg(F.sum("change").alias("change"), F.sum("sent").alias("sent"))
        .withColumn("day", F.to_date("at"))
    )
    before = Window.partitionBy("carrier").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = instants.groupBy("carrier", "day").agg(F.sum("change").alias("change")).select(
        F.col("carrier").alias("of"), F.col("day").alias("on"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))
    day = Window.partitionBy("carrier", "day")
    levels = (
        instants.join(opening, F.col("carrier").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
        .withColumn("level", F.col("opening") + F.sum("change").over(day.orderBy("at")))
        .withColumn("peak", F.max("level").over(day))
    )
    midnight = F.col("at") == F.col("day").cast("timestamp_ntz")
    return (
        levels.groupBy("carrier", "day", "peak")
        .agg(F.sum(F.when(midnight, F.col("level")).otherwise(F.col("sent"))).alias("parcels"),
             F.min(F.when(F.col("level") == F.col("peak"), F.col("at"))).alias("peak_at"))
        .where("parcels > 0").select("carrier", "day", "parcels", "peak", "peak_at")
    )


def delivery_promise(shipments: DataFrame) -> DataFrame:
    """Share of each carrier's parcels that arrive within each number of days (a Kaplan-Meier estimate).

    A parcel that has not arrived counts as waiting for as many days as it has been open on the table's last instant,
    so lost parcels lower the shares instead of dropping out.
    """
    last = shipments.agg(F.greatest(F.max("shipped_at"), F.max("delivered_at")).alias("last"))
    took = lambda end: F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col(end)) / F.lit(86_400_000_000)
    days = F.when(F.col("delivered_at").isNotNull(), F.ceil(took("delivered_at"))).otherwise(F.floor(took("last"))).cast("int")
    counts = (
        shipments.join(F.broadcast(last)).groupBy(match_key(F.col("carrier")).alias("carrier"), days.alias("days"))
        .agg(F.count("delivered_at").alias("arrived"), F.count("*").alias("parcels"))
    )
    by_days = Window.partitionBy("carrier").orderBy("days")
    waiting = F.sum("parcels").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("waiting", waiting).where("arrived > 0")
    left = F.product(1 - F.col("arrived") / F.col("waiting")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("carrier", "days", "arrived", "waiting", (1 - left).alias("share_arrived"))


def reconcile_order_feeds(orders: DataFrame, updates: DataFrame, shipments: DataFrame, notices: DataFrame) -> DataFrame:
    """Orders whose current status, parcel and return notice contradict each other: one row per order and issue.

    Parcels and notices of unknown orders are listed too. All tables meet on the order id, each with one row per order.
    """
    current = apply_order_updates(orders, updates, keep=["total_price"]).select("order_id", "status", "total_price", F.lit(True).alias("known"))
    parcels = shipments.groupBy("order_id").agg(F.count("delivered_at").alias("delivered"))
    returns = notices.select("order_id").distinct().withColumn("noticed", F.lit(True))
    joined = current.join(parcels, "order_id", "full").join(returns, "order_id", "full")
    known, status = F.col("known").isNotNull(), F.coalesce("status", F.lit(""))
    parcel, notice = F.col("delivered").isNotNull(), F.col("noticed").isNotNull()
    issues = {
        "completed_not_shipped": known & (status == "Completed") & ~parcel,
        "completed_not_delivered": known & (status == "Completed") & (F.col("delivered") == 0),
        "cancelled_but_shipped": known & (status == "Cancelled") & parcel,
        "returned_without_notice": known & (status == "Returned") & ~notice,
        "notice_without_return": known & (status != "Returned") & notice,
        "parcel_of_unknown_order": ~known & parcel,
        "notice_of_unknown_order": ~known & notice,
    }
    found = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in issues.items()]))
    return joined.select("order_id", F.explode(found).alias("issue"), "status", "total_price")


PARCELS_IN_TRANSIT_SQL = """
WITH s AS (SELECT lower(trim(carrier)) AS carrier, shipped_at, delivered_at FROM shipments WHERE delivered_at > shipped_at),
days AS (SELECT carrier, unnest(generate_series(CAST(MIN(shipped_at) AS DATE), CAST(MAX(delivered_at) AS DATE), INTERVAL 1 DAY)) AS d
         FROM s GROUP BY carrier),
e AS (SELECT carrier, shipped_at AS t, 1 AS c FROM s UNION ALL SELECT carrier, delivered_at, -1 FROM s UNION ALL SELECT carrier, d, 0 FROM days),
g AS (SELECT carrier, t, SUM(c) AS c FROM e GROUP BY carrier, t),
l AS (SELECT carrier, t, SUM(c) OVER (PARTITION BY carrier ORDER BY t) AS level FROM g),
p AS (SELECT carrier, CAST(t AS DATE) AS day, MAX(level) AS peak, arg_max(t, (level, -epoch_us(t))) AS peak_at FROM l GROUP BY ALL),
n AS (SELECT carrier, CAST(unnest(generate_series(CAST(shipped_at AS DATE), CAST(delivered_at - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM s),
c AS (SELECT carrier, day, COUNT(*) AS parcels FROM n GROUP BY ALL)
SELECT p.carrier, p.day, c.parcels, p.peak, p.peak_at FROM p JOIN c ON p.carrier IS NOT DISTINCT FROM c.carrier AND p.day = c.day
"""

DELIVERY_PROMISE_SQL = """
WITH l AS (SELECT greatest(MAX(shipped_at), MAX(delivered_at)) AS last FROM shipments),
s AS (SELECT lower(trim(carrier)) AS carrier, delivered_at IS NOT NULL AS here,
             CASE WHEN delivered_at IS NOT NULL THEN ceil((epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400000000.0)
                  ELSE floor((epoch_us(last) - epoch_us(shipped_at)) / 86400000000.0) END AS days FROM shipments, l),
d AS (SELECT carrier, days, SUM(CASE WHEN here THEN 1 ELSE 0 END) AS arrived, COUNT(*) AS n FROM s GROUP BY ALL),
w AS (SELECT *, SUM(n) OVER (PARTITION BY carrier ORDER BY days DESC) AS waiting FROM d)
SELECT carrier, CAST(days AS INTEGER) AS days, arrived, waiting,
       1 - product(1 - arrived / waiting) OVER (PARTITION BY carrier ORDER BY days) AS share_arrived
FROM w WHERE arrived > 0
"""

RECONCILE_ORDER_FEEDS_SQL = f"""
WITH c AS ({APPLY_ORDER_UPDATES_SQL}),
o AS (SELECT o.order_id, c.status, o.total_price, s.order_id IS NOT NULL AS parcel, s.delivered_at,
             o.order_id IN (SELECT order_id FROM return_notices) AS notice
      FROM shop_orders o JOIN c ON o.order_id = c.order_id LEFT JOIN shipments s ON o.order_id = s.order_id)
SELECT order_id, 'completed_not_shipped' AS issue, status, total_price FROM o WHERE status = 'Completed' AND NOT parcel
UNION ALL SELECT order_id, 'completed_not_delivered', status, total_price FROM o WHERE status = 'Completed' AND parcel AND delivered_at IS NULL
UNION ALL SELECT order_id, 'cancelled_but_shipped', status, total_price FROM o WHERE status = 'Cancelled' AND parcel
UNION ALL SELECT order_id, 'returned_without_notice', status, total_price FROM o WHERE status = 'Returned' AND NOT notice
UNION ALL SELECT order_id, 'notice_without_return', status, total_price FROM o WHERE status IS DISTINCT FROM 'Returned' AND notice
UNION ALL SELECT DISTINCT order_id, 'parcel_of_unknown_order', NULL, NULL FROM shipments WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT DISTINCT order_id, 'notice_of_unknown_order', NULL, NULL FROM return_notices WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
"""
