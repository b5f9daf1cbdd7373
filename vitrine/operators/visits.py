"""Visits to the shop, from its event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.sequences import ScanSpec, ordered_scan


def shopping_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events with no more than ``gap_minutes`` from one to the next.

    Counts distinct events and purchases, so an event that was delivered twice counts once. Events
    without a user or an instant belong to no visit. A user's events are sorted over as many tasks as they need.
    """
    rows = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "ts", "event_id", F.when(F.col("event_type") == "purchase", F.col("event_id")).alias("purchase_id"))
    order = ["ts", "event_id"]
    timed = ordered_scan(rows, ScanSpec(key="user_id", order=order, prev=["ts"]))
    goes_on = F.col("ts") <= F.col("ts__prev") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    goes_on = F.coalesce(goes_on, F.lit(False))
    timed = timed.select(*rows.columns, goes_on.cast("int").alias("later"), F.when(~goes_on, F.col("ts")).alias("start"))
    # Of an event's copies, the one that starts a visit comes first again.
    visits = ordered_scan(timed, ScanSpec(key="user_id", order=[*order, "later"], carry=["start"]))
    return visits.groupBy("user_id", F.col("start__last").alias("visit_start")).agg(
        F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"), F.count_distinct("purchase_id").alias("purchases")
    )


SHOPPING_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, SUM(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM e)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM v GROUP BY user_id, visit
"""
