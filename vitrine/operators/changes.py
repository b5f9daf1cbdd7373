"""Change feeds: order status updates, user changes and landed order files.

The feeds are delivered at least once and out of order. Every operator here is
stated by its result, never by arrival order: re-delivered copies collapse on
their id, and "latest" means greatest (event time, id). Latest values are found
with ``max(struct(...))`` aggregations, which combine partially on the map side,
and ordered histories with a skew-safe ordered scan (``operators.sequences``),
never with windows that would put all of one key's changes in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.sqltext import canonical_status_sql
from vitrine.functions.status import canonical_status
from vitrine.operators.joins import small_lookup
from vitrine.operators.ranking import global_rank
from vitrine.operators.sequences import ScanSpec, ordered_scan
from vitrine.schemas import ORDER_CSV_FIELDS
from vitrine.session import ensure_checkpoint_dir

# --------------------------------------------------------------------------
# Order status feed
# --------------------------------------------------------------------------


def counted_changes(updates: DataFrame) -> DataFrame:
    """Status changes that count: a canonical status; columns order_id, update_id,
    status, event_time. Copies of one update_id are still present (they are equal)."""
    return updates.select(
        "order_id", "update_id", canonical_status(F.col("status")).alias("status"), "event_time"
    ).where(F.col("status").isNotNull())


def order_update_orphans(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes that name an order absent from the order table, set aside as they came."""
    return updates.join(orders.select("order_id"), "order_id", "left_anti")


def apply_order_updates(orders: DataFrame, updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current status of every order after its counted changes.

    Latest change = greatest (event_time, update_id); orders without counted
    changes keep their own status, canonicalised, and their order timestamp.
    ``keep`` names further order columns to return.
    """
    latest = counted_changes(updates).groupBy("order_id").agg(
        F.max(F.struct("event_time", "update_id", "status")).alias("last"),
        F.count_distinct("update_id").alias("changes"),
    )
    columns = dict.fromkeys(["order_id", "order_status", "timestamp", *keep])
    joined = orders.select(*columns).join(latest, "order_id", "left")
    has = F.col("last").isNotNull()
    return joined.select(
        "order_id",
        F.when(has, F.col("last.status")).otherwise(canonical_status(F.col("order_status"))).alias("status"),
        F.when(has, F.col("last.event_time")).otherwise(F.col("timestamp")).alias("status_time"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"),
        *keep,
    )


def with_current_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The order table with each order's current status as its ``order_status``."""
    others = [c for c in orders.columns if c not in ("order_id", "order_status")]
    current = apply_order_updates(orders, updates, others)
    return current.withColumnRenamed("status", "order_status").select(*orders.columns)


def order_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """How often orders move from one status to another.

    Each counted change is one transition from the previous counted change of its
    order (by event_time, update_id) or, for the first, from the order's own status.
    The previous change comes from a skew-safe ordered scan, so even an order with
    an enormous change history is spread over many tasks.
    """
    changes = counted_changes(updates).dropDuplicates(["update_id"])
    known = changes.join(
        orders.select("order_id", canonical_status(F.col("order_status")).alias("initial")), "order_id"
    )
    scanned = ordered_scan(known, ScanSpec(key="order_id", order=["event_time", "update_id"], prev=["status"]))
    steps = scanned.select(
        "order_id",
        F.when(F.col("__pos") == 0, F.col("initial")).otherwise(F.col("status__prev")).alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def group_lower_median(df: DataFrame, group: list[str], value: str, key: str, out: str) -> DataFrame:
    """Per group of ``group`` columns: count ``n`` and the lower median of ``value``
    (the value at position ceil(n/2) ascending), exactly and without collecting
    a group into one task. ``key`` makes the order total."""
    ranked = global_rank(df.where(F.col(value).isNotNull()), [*map(F.col, group), F.col(value), F.col(key)], "__r")
    stats = ranked.groupBy(*group).agg(F.min("__r").alias("__start"), F.count(F.lit(1)).alias("__cnt"))
    picked = ranked.join(small_lookup(stats), group).where(
        F.col("__r") - F.col("__start") == F.ceil(F.col("__cnt") / 2) - 1
    )
    return picked.select(*group, F.col("__cnt").alias("n"), F.col(value).alias(out))


def fulfilment_times(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Days from order to first completion and first return, by month of order."""
    firsts = counted_changes(updates).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "Completed", F.col("event_time"))).alias("done_at"),
        F.min(F.when(F.col("status") == "Returned", F.col("event_time"))).alias("returned_at"),
    )
    dated = orders.where(F.col("timestamp").isNotNull()).select(
        "order_id", "timestamp", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")
    )
    joined = dated.join(firsts, "order_id", "left")
    micros_per_day = 86_400_000_000.0

    def days(to: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col(to)) / micros_per_day

    ensure_checkpoint_dir(orders.sparkSession)
    # Read three times below: joined once.
    per_order = joined.select(
        "order_id", "year", "month", days("done_at").alias("to_complete"), days("returned_at").alias("to_return")
    ).checkpoint()
    months = per_order.select("year", "month").distinct()
    done = group_lower_median(per_order, ["year", "month"], "to_complete", "order_id", "median_days_to_complete")
    back = group_lower_median(per_order, ["year", "month"], "to_return", "order_id", "median_days_to_return")
    return (
        months.join(done.withColumnRenamed("n", "completed"), ["year", "month"], "left")
        .join(back.withColumnRenamed("n", "returned"), ["year", "month"], "left")
        .select(
            "year",
            "month",
            F.coalesce(F.col("completed"), F.lit(0)).cast("long").alias("completed"),
            F.col("median_days_to_complete").cast("double"),
            F.coalesce(F.col("returned"), F.lit(0)).cast("long").alias("returned"),
            F.col("median_days_to_return").cast("double"),
        )
    )


def pending_backlog(orders: DataFrame, updates: DataFrame, as_of=None) -> DataFrame:
    """Orders still Pending after the status feed, by age since ordering.

    Age is whole days from the order timestamp to ``as_of`` (default 2025-01-01),
    banded 0-7, 8-30, 31-90 and 91+ days; undated orders are left out.
    """
    cutoff = F.lit(as_of or datetime(2025, 1, 1)).cast("timestamp_ntz")
    current = apply_order_updates(orders.where(F.col("timestamp").isNotNull()), updates, ["timestamp", "total_price"])
    dated = current.where(F.col("status") == "Pending")
    age = F.timestamp_diff("DAY", F.col("timestamp"), cutoff)
    band = F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    return dated.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("value"),
        F.max(age).cast("int").alias("max_age_days"),
    )


# --------------------------------------------------------------------------
# User change feed
# --------------------------------------------------------------------------

USER_CHANGE_COLUMNS = ("country", "premium_member", "email")


def known_user_changes(users: DataFrame, user_updates: DataFrame) -> DataFrame:
    """User changes for users of the user table, one row per change_id."""
    return user_updates.dropDuplicates(["change_id"]).join(
        users.select(F.col("user_id")), "user_id", "left_semi"
    )


def user_update_orphans(users: DataFrame, user_updates: DataFrame) -> DataFrame:
    """Changes for users absent from the user table, set aside."""
    return user_updates.join(users.select("user_id"), "user_id", "left_anti")


def merge_user_updates(users: DataFrame, user_updates: DataFrame) -> DataFrame:
    """The user table after its change feed: latest known values, deleted users removed.

    All columns of ``users`` are kept, so the result can serve as the user table of the
    next merge. ``updated_at`` is the time of a user's latest change in this feed.
    """
    order = [F.col("changed_at"), F.col("change_id")]
    is_update = F.col("op") == "update"
    aggs = [F.max(F.struct(*order, F.col("op"))).alias("__last")]
    for c in USER_CHANGE_COLUMNS:
        aggs.append(F.max(F.when(is_update & F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(f"__{c}"))
    latest = user_updates.groupBy(F.col("user_id").alias("__uid")).agg(*aggs)
    joined = users.join(latest, F.col("user_id") == F.col("__uid"), "left")
    kept = joined.where(F.col("__last").isNull() | (F.col("__last.op") != "delete"))
    return kept.select(
        *[F.coalesce(F.col(f"__{c}.v"), F.col(c)).alias(c) if c in USER_CHANGE_COLUMNS else F.col(c) for c in users.columns],
        F.col("__last.changed_at").alias("updated_at"),
    )


def scd2_user_history(users: DataFrame, user_updates: DataFrame) -> DataFrame:
    """One row per version of each user's country, premium flag and e-mail.

    Version 1 holds the user table's values. Each update starts a version whose
    columns take the update's non-NULL values, else the previous version's; a
    delete closes the current version without opening one. The per-user history
    is computed by a skew-safe ordered scan, not a window per user.
    """
    is_version = F.col("op") != "delete"
    base = users.select(
        "user_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit("base").alias("op"),
        *USER_CHANGE_COLUMNS,
        F.lit(0).alias("__seq"),
    )
    changes = known_user_changes(users, user_updates).select(
        "user_id", "changed_at", "change_id", "op", *USER_CHANGE_COLUMNS, F.lit(1).alias("__seq")
    )
    rows = base.unionByName(changes).select(
        "user_id",
        "changed_at",
        "change_id",
        "op",
        "__seq",
        *[F.when(is_version, F.col(c)).alias(c) for c in USER_CHANGE_COLUMNS],
        is_version.cast("long").alias("__v"),
    )
    spec = ScanSpec(
        key="user_id",
        order=["__seq", "changed_at", "change_id"],
        sums=["__v"],
        carry=list(USER_CHANGE_COLUMNS),
        next=["changed_at"],
    )
    versions = ordered_scan(rows, spec).where(F.col("op") != "delete")
    return versions.select(
        "user_id",
        F.col("__v__sum").cast("int").alias("version"),
        *[F.col(f"{c}__last").alias(c) for c in USER_CHANGE_COLUMNS],
        F.col("changed_at").alias("valid_from"),
        F.col("changed_at__next").alias("valid_to"),
        F.col("changed_at__next").isNull().alias("is_current"),
    )


# --------------------------------------------------------------------------
# Landed order CSV files
# --------------------------------------------------------------------------

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _parsed_value(raw: Column, dtype) -> Column:
    """The typed value of one non-empty CSV field, NULL when it does not parse."""
    name = dtype.simpleString()
    if name in ("bigint", "int"):
        return F.when(raw.rlike(_INT_RE), raw).try_cast(name)
    if name.startswith("decimal"):
        return F.when(raw.rlike(_DEC_RE), raw).try_cast(name)
    if name == "timestamp_ntz":
        parts = [F.regexp_extract(raw, _TS_RE, i).try_cast("int") for i in range(1, 7)]
        return F.when(raw.rlike(_TS_RE), F.try_make_timestamp_ntz(*parts))
    return raw


@dataclass(frozen=True)
class ParsedDrops:
    """Parsed landed lines: all of them with their ``reason`` (NULL when valid),
    the valid order records and the quarantined lines."""

    lines: DataFrame
    valid: DataFrame
    quarantine: DataFrame


def parse_order_lines(lines: DataFrame) -> ParsedDrops:
    """Parse landed CSV lines (file_name, line_no, line) with the declared schema.

    Line 1 of every file is its header and is skipped. A data line is valid when
    it has exactly eight comma-separated fields, a non-empty integer order id, and
    every other non-empty field parses as its type. Invalid lines are returned in
    ``quarantine`` with the first broken rule as ``reason``. Copies of a line
    (a file landed twice) must be removed by the caller.

    The line is split once, each field is parsed once and each check reads the
    parsed value, in successive projections.
    """
    fields = ORDER_CSV_FIELDS.fields
    split = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", F.split(F.col("line"), ",", -1).alias("__f")
    )
    raw = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("__f").alias("__n"),
        *[F.when(F.size("__f") == 8, F.try_element_at("__f", F.lit(i + 1))).alias(f"__raw_{f.name}") for i, f in enumerate(fields)],
    )
    typed = raw.select(
        "*",
        *[
            F.when(F.col(f"__raw_{f.name}") != "", _parsed_value(F.col(f"__raw_{f.name}"), f.dataType))
            .cast(f.dataType)
            .alias(f.name)
            for f in fields
        ],
    )
    reason = F.when(F.trim(F.col("line")) == "", "empty_line").when(F.col("__n") != 8, "field_count")
    reason = reason.when(F.col("__raw_order_id") == "", "order_id_missing")
    for f in fields:
        raw_col = F.col(f"__raw_{f.name}")
        reason = reason.when((raw_col != "") & F.col(f.name).isNull(), f"{f.name}_invalid")
    record = F.struct(
        F.col("file_name"), F.col("line_no"), F.col("line"), reason.alias("reason"), *[F.col(f.name) for f in fields]
    )
    # Producing the record through a generator keeps the filters below from being
    # pushed into the parse, which would inline (and repeat) it in their conditions.
    staged = typed.select(F.inline(F.array(record)))
    return split_parsed(staged)


def split_parsed(lines: DataFrame) -> ParsedDrops:
    """Valid records and quarantined lines from parsed lines carrying ``reason``."""
    valid = lines.where(F.col("reason").isNull()).drop("line", "reason")
    quarantine = lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return ParsedDrops(lines=lines, valid=valid, quarantine=quarantine)


def ingest_order_drops(drops: DataFrame) -> ParsedDrops:
    """Valid records once per (file_name, line_no), and quarantined lines."""
    return parse_order_lines(drops.dropDuplicates(["file_name", "line_no"]))


def merge_order_drops(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert valid landed records into the order table by order id.

    The record in the greatest file_name, then line_no, wins for an order id. A
    record replaces all eight CSV columns of an existing order; ``ingested_at``
    is kept (NULL for a new order). Rerunning with the same records is a no-op.
    """
    cols = [f.name for f in ORDER_CSV_FIELDS.fields if f.name != "order_id"]
    winners = records.groupBy("order_id").agg(
        F.max(F.struct("file_name", "line_no", *cols)).alias("__rec")
    )
    joined = orders.join(winners, "order_id", "full_outer")
    has = F.col("__rec").isNotNull()
    return joined.select(
        "order_id",
        *[F.when(has, F.col(f"__rec.{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        "ingested_at",
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the raw tables as views), for the tests.
# --------------------------------------------------------------------------

_COUNTED_SQL = f"""
SELECT DISTINCT order_id, update_id, {canonical_status_sql('status')} AS status, event_time
FROM order_updates WHERE {canonical_status_sql('status')} IS NOT NULL
"""

APPLY_ORDER_UPDATES_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
r AS (SELECT order_id, status, event_time,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, update_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS changes
      FROM c)
SELECT o.order_id,
       CASE WHEN r.order_id IS NOT NULL THEN r.status ELSE {canonical_status_sql('o.order_status')} END AS status,
       CASE WHEN r.order_id IS NOT NULL THEN r.event_time ELSE o."timestamp" END AS status_time,
       coalesce(r.changes, 0) AS changes
FROM shop_orders o LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON o.order_id = r.order_id
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
k AS (SELECT c.*, {canonical_status_sql('o.order_status')} AS initial
      FROM c JOIN shop_orders o ON c.order_id = o.order_id),
s AS (SELECT order_id,
             CASE WHEN ROW_NUMBER() OVER w = 1 THEN initial ELSE LAG(status) OVER w END AS from_status,
             status AS to_status
      FROM k WINDOW w AS (PARTITION BY order_id ORDER BY event_time, update_id))
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM s GROUP BY 1, 2
"""

FULFILMENT_TIMES_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
f AS (SELECT order_id, MIN(CASE WHEN status = 'Completed' THEN event_time END) AS done_at,
             MIN(CASE WHEN status = 'Returned' THEN event_time END) AS returned_at
      FROM c GROUP BY order_id),
d AS (SELECT o.order_id, year(o."timestamp") AS year, month(o."timestamp") AS month,
             (epoch_us(f.done_at) - epoch_us(o."timestamp")) / 86400000000.0 AS tc,
             (epoch_us(f.returned_at) - epoch_us(o."timestamp")) / 86400000000.0 AS tr
      FROM shop_orders o LEFT JOIN f ON o.order_id = f.order_id WHERE o."timestamp" IS NOT NULL),
rc AS (SELECT year, month, tc, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY tc, order_id) AS i,
              COUNT(*) OVER (PARTITION BY year, month) AS n FROM d WHERE tc IS NOT NULL),
rr AS (SELECT year, month, tr, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY tr, order_id) AS i,
              COUNT(*) OVER (PARTITION BY year, month) AS n FROM d WHERE tr IS NOT NULL),
months AS (SELECT DISTINCT year, month FROM d)
SELECT m.year, m.month, coalesce(a.n, 0) AS completed, a.tc AS median_days_to_complete,
       coalesce(b.n, 0) AS returned, b.tr AS median_days_to_return
FROM months m
LEFT JOIN (SELECT * FROM rc WHERE i = CAST(ceil(n / 2.0) AS BIGINT)) a ON a.year = m.year AND a.month = m.month
LEFT JOIN (SELECT * FROM rr WHERE i = CAST(ceil(n / 2.0) AS BIGINT)) b ON b.year = m.year AND b.month = m.month
"""

_KNOWN_USER_CHANGES_SQL = """
SELECT DISTINCT * FROM user_updates WHERE user_id IN (SELECT user_id FROM shop_users)
"""


def _latest_value_sql(column: str) -> str:
    return f"""
    SELECT user_id, {column} AS v FROM (
      SELECT user_id, {column}, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM ch WHERE op = 'update' AND {column} IS NOT NULL) WHERE rn = 1"""


MERGE_USER_UPDATES_SQL = f"""
WITH ch AS ({_KNOWN_USER_CHANGES_SQL}),
l AS (SELECT user_id, op, changed_at FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch)
      WHERE rn = 1),
lc AS ({_latest_value_sql('country')}),
lp AS ({_latest_value_sql('premium_member')}),
le AS ({_latest_value_sql('email')})
SELECT u.user_id, u.first_name, u.last_name, coalesce(lc.v, u.country) AS country,
       coalesce(lp.v, u.premium_member) AS premium_member, coalesce(le.v, u.email) AS email,
       l.changed_at AS updated_at
FROM shop_users u
LEFT JOIN l ON u.user_id = l.user_id
LEFT JOIN lc ON u.user_id = lc.user_id
LEFT JOIN lp ON u.user_id = lp.user_id
LEFT JOIN le ON u.user_id = le.user_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""

SCD2_USER_HISTORY_SQL = f"""
WITH ch AS ({_KNOWN_USER_CHANGES_SQL}),
rows AS (
  SELECT user_id, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id, 'base' AS op,
         country, premium_member, email, 0 AS seq FROM shop_users
  UNION ALL
  SELECT user_id, changed_at, change_id, op, country, premium_member, email, 1 FROM ch),
w AS (
  SELECT *,
         last_value(CASE WHEN op <> 'delete' THEN country END IGNORE NULLS) OVER upto AS c_country,
         last_value(CASE WHEN op <> 'delete' THEN premium_member END IGNORE NULLS) OVER upto AS c_premium,
         last_value(CASE WHEN op <> 'delete' THEN email END IGNORE NULLS) OVER upto AS c_email,
         LEAD(changed_at) OVER ordered AS valid_to,
         SUM(CASE WHEN op <> 'delete' THEN 1 ELSE 0 END) OVER upto AS version
  FROM rows
  WINDOW ordered AS (PARTITION BY user_id ORDER BY seq, changed_at, change_id),
         upto AS (PARTITION BY user_id ORDER BY seq, changed_at, change_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, CAST(version AS INTEGER) AS version, c_country AS country, c_premium AS premium_member,
       c_email AS email, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM w WHERE op <> 'delete'
"""

_INT_FIELD = "regexp_full_match({f}, '[+-]?[0-9]+')"
_DEC_FIELD = "regexp_full_match({f}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
_TS_FIELD = "regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"


def _opt(f: str, test: str, cast: str) -> str:
    return f"({f} = '' OR ({test.format(f=f)} AND {cast} IS NOT NULL))"


INGEST_ORDER_DROPS_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM order_drops WHERE line_no > 1),
p AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM d),
v AS (SELECT file_name, line_no, line, len(f) AS n,
             f[1] AS a1, f[2] AS a2, f[3] AS a3, f[4] AS a4, f[5] AS a5, f[6] AS a6, f[7] AS a7, f[8] AS a8
      FROM p)
SELECT file_name, line_no,
       TRY_CAST(a1 AS BIGINT) AS order_id,
       CASE WHEN a2 <> '' THEN TRY_CAST(a2 AS BIGINT) END AS user_id,
       CASE WHEN a3 <> '' THEN TRY_CAST(a3 AS BIGINT) END AS product_id,
       CASE WHEN a4 <> '' THEN TRY_CAST(a4 AS INTEGER) END AS quantity,
       CASE WHEN a5 <> '' THEN TRY_CAST(a5 AS DECIMAL(18,2)) END AS total_price,
       CASE WHEN a6 <> '' THEN a6 END AS order_status,
       CASE WHEN a7 <> '' THEN TRY_CAST(a7 AS DECIMAL(5,2)) END AS conversion_rate,
       CASE WHEN a8 <> '' THEN TRY_STRPTIME(a8, '%Y-%m-%d %H:%M:%S') END AS "timestamp"
FROM v
WHERE trim(line) <> '' AND n = 8 AND a1 <> ''
  AND {_INT_FIELD.format(f='a1')} AND TRY_CAST(a1 AS BIGINT) IS NOT NULL
  AND {_opt('a2', _INT_FIELD, 'TRY_CAST(a2 AS BIGINT)')}
  AND {_opt('a3', _INT_FIELD, 'TRY_CAST(a3 AS BIGINT)')}
  AND {_opt('a4', _INT_FIELD, 'TRY_CAST(a4 AS INTEGER)')}
  AND {_opt('a5', _DEC_FIELD, 'TRY_CAST(a5 AS DECIMAL(18,2))')}
  AND {_opt('a7', _DEC_FIELD, 'TRY_CAST(a7 AS DECIMAL(5,2))')}
  AND {_opt('a8', _TS_FIELD, "TRY_STRPTIME(a8, '%Y-%m-%d %H:%M:%S')")}
"""

MERGE_ORDER_DROPS_SQL = f"""
WITH valid AS ({INGEST_ORDER_DROPS_SQL}),
w AS (SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) AS rn FROM valid)
      WHERE rn = 1)
SELECT coalesce(o.order_id, w.order_id) AS order_id,
       CASE WHEN w.order_id IS NOT NULL THEN w.user_id ELSE o.user_id END AS user_id,
       CASE WHEN w.order_id IS NOT NULL THEN w.product_id ELSE o.product_id END AS product_id,
       CASE WHEN w.order_id IS NOT NULL THEN w.quantity ELSE o.quantity END AS quantity,
       CASE WHEN w.order_id IS NOT NULL THEN w.total_price ELSE o.total_price END AS total_price,
       CASE WHEN w.order_id IS NOT NULL THEN w.order_status ELSE o.order_status END AS order_status,
       CASE WHEN w.order_id IS NOT NULL THEN w.conversion_rate ELSE o.conversion_rate END AS conversion_rate,
       CASE WHEN w.order_id IS NOT NULL THEN w."timestamp" ELSE o."timestamp" END AS "timestamp",
       o.ingested_at
FROM shop_orders o FULL OUTER JOIN w ON o.order_id = w.order_id
"""

PENDING_BACKLOG_SQL = f"""
WITH current AS ({APPLY_ORDER_UPDATES_SQL}),
p AS (SELECT o.order_id, o.total_price,
             (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(o."timestamp")) // 86400000000 AS age
      FROM current c JOIN shop_orders o ON c.order_id = o.order_id
      WHERE c.status = 'Pending' AND o."timestamp" IS NOT NULL)
SELECT CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       COUNT(*) AS orders, coalesce(SUM(total_price), 0) AS value, CAST(MAX(age) AS INTEGER) AS max_age_days
FROM p GROUP BY 1
"""
