"""Structured Streaming loads over landed Parquet files.

Every query is checkpointed and exactly-once, so it can be stopped at any point
and started again with the same checkpoint:

* Sinks written with ``foreachBatch`` put each micro-batch in a folder named by
  its epoch and write it once: a replayed epoch (same id, same input) finds its
  committed folder and writes nothing, and a folder left half-written by a
  stopped attempt is moved aside and replaced.
* Upserted tables (daily revenue, order status) are kept merge-on-read: every
  epoch writes the changed keys only, and readers merge a key's rows.
* Feeds delivered more than once are compared with what was already written, not
  with streaming state, so nothing is dropped for its age and no state grows.

Queries are started with ``trigger(availableNow=True)`` by default: they drain
what has landed and stop, which is how a scheduled incremental load runs. Pass
another trigger for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.status import canonical_status
from vitrine.operators.changes import counted_changes, order_update_orphans, parse_order_lines
from vitrine.operators.joins import small_lookup
from vitrine.operators.star import dim_products, dim_users, fact_orders_increment
from vitrine.schemas import ORDER_DROPS, ORDER_UPDATES, SHOP_ORDERS
from vitrine.sources.storage import subfolders, write_once

_EPOCH = "epoch"


def read_landed(spark: SparkSession, landing: str, schema, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _epoch_writer(sink: str):
    """foreachBatch function writing an epoch's rows to ``sink/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_once(batch, f"{sink}/{_EPOCH}={epoch_id}")

    return write


def read_epochs(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All rows written by an epoch-folder sink, without the epoch column."""
    return spark.read.schema(schema).parquet(sink).drop(_EPOCH)


def read_latest(spark: SparkSession, sink: str, schema, key: list[str]) -> DataFrame:
    """Merge-on-read: each key's row from the greatest epoch that wrote it."""
    rows = spark.read.parquet(sink)
    values = [c for c in schema.fieldNames() if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(_EPOCH)).alias("__row"))
    return latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def _not_yet_written(batch: DataFrame, epoch_id: int, sinks: list[str], key: list[str], span: str) -> DataFrame:
    """Rows of ``batch``, once per ``key``, that no earlier epoch of ``sinks`` holds.

    Copies must share the value of ``span``: only written rows between the batch's
    smallest and largest value are read, a filter that reaches the Parquet scan.
    """
    session = batch.sparkSession
    fresh = batch.dropDuplicates(key)
    first, last = batch.agg(F.min(span), F.max(span)).first()
    for sink in sinks:
        if subfolders(session, sink):
            known = session.read.parquet(sink).where((F.col(_EPOCH) < epoch_id) & F.col(span).between(first, last))
            fresh = fresh.join(known.select(*key), key, "left_anti")
    return fresh.select(*batch.columns)


# --------------------------------------------------------------------------
# Star load: orders to fact rows, exactly once
# --------------------------------------------------------------------------


def start_fact_orders(
    spark: SparkSession,
    landing: str,
    users: DataFrame,
    products: DataFrame,
    brand_tiers: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Turn landed orders into fact rows as they arrive, appended exactly once.

    Each micro-batch is an ordinary DataFrame; the dimensions are first cut down
    to the keys the micro-batch uses, so a small batch meets a few dimension
    rows (broadcast) rather than the whole user and product tables.
    """
    du = dim_users(users)
    dp = dim_products(products, brand_tiers)
    orders = read_landed(spark, landing, SHOP_ORDERS)

    def load(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_once(fact_orders_increment(batch, du, dp), f"{sink}/{_EPOCH}={epoch_id}")
        finally:
            batch.unpersist()

    return _start(orders.writeStream.foreachBatch(load), checkpoint, trigger)


# --------------------------------------------------------------------------
# Daily revenue, updated as late orders arrive
# --------------------------------------------------------------------------

DAILY_REVENUE = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
    ]
)


def start_daily_revenue(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running order count and revenue per order day; a late order updates its day.

    The aggregation state holds one row per calendar day. Each epoch writes the
    days it changed (update mode); ``read_daily_revenue`` merges them.
    """
    orders = read_landed(spark, landing, SHOP_ORDERS).where(F.col("timestamp").isNotNull())
    daily = orders.groupBy(F.to_date("timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(28,2)").alias("revenue")
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(_epoch_writer(sink))
    return _start(writer, checkpoint, trigger)


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The daily revenue table: each day's row from the latest epoch that changed it."""
    return read_latest(spark, sink, DAILY_REVENUE, ["order_date"])


# --------------------------------------------------------------------------
# Clean change table: each status update once
# --------------------------------------------------------------------------


def start_dedup_order_updates(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each update_id once to a clean change table (read with ``read_epochs``).

    Copies of a change share all values, their arrival time included, so each micro-batch
    meets only the rows of the table from its own span of arrival times.
    """

    def append(batch: DataFrame, epoch_id: int) -> None:
        fresh = _not_yet_written(batch, epoch_id, [sink], ["update_id"], span="ingest_time")
        write_once(fresh, f"{sink}/{_EPOCH}={epoch_id}")

    return _start(read_landed(spark, landing, ORDER_UPDATES).writeStream.foreachBatch(append), checkpoint, trigger)


# --------------------------------------------------------------------------
# Order status table, upserted from the change feed
# --------------------------------------------------------------------------


#: Epochs after which the order status so far is merged into one table.
COMPACT = 50

_STATUS = "order_id bigint, last struct<event_time: timestamp_ntz, update_id: bigint, status: string>, changes bigint"


def start_order_status(
    spark: SparkSession,
    landing: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each order's current status from the streamed change feed.

    Three tables grow under ``sink``: ``changes`` holds each delivered change once,
    ``status`` an order's latest counted change and their number per epoch, and
    ``orphans`` every change that names an order absent from ``orders``. The latest
    change is the greatest (event time, update id), so a late one never overrides a
    newer one, and the epochs of an order merge in any sequence. Every ``COMPACT`` epochs
    all status so far is merged into one table in ``status_base``, so that readers open that
    and the few epochs after it, however long the stream has run. The folders of merged
    epochs are not read any more; removing them is left to the lake's retention policy.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        _write_status_epoch(batch, epoch_id, orders, sink)

    return _start(read_landed(spark, landing, ORDER_UPDATES).writeStream.foreachBatch(upsert), checkpoint, trigger)


def _write_status_epoch(batch: DataFrame, epoch_id: int, orders: DataFrame, sink: str) -> DataFrame:
    """Write one micro-batch of the change feed to the tables under ``sink``; returns its new changes."""
    epoch = f"{_EPOCH}={epoch_id}"
    fresh = _not_yet_written(batch, epoch_id, [f"{sink}/changes"], ["update_id"], span="ingest_time")
    write_once(fresh, f"{sink}/changes/{epoch}")
    changes = batch.sparkSession.read.schema(ORDER_UPDATES).parquet(f"{sink}/changes/{epoch}")
    status = counted_changes(changes).groupBy("order_id").agg(
        F.max(F.struct("event_time", "update_id", "status")).alias("last"), F.count(F.lit(1)).alias("changes")
    )
    write_once(status, f"{sink}/status/{epoch}")
    if (epoch_id + 1) % COMPACT == 0:
        write_once(_merged_status(batch.sparkSession, sink, epoch_id), f"{sink}/status_base/{epoch}")
    named = small_lookup(changes.select("order_id").distinct())
    known = orders.select("order_id").join(named, "order_id", "left_semi")
    write_once(order_update_orphans(known, changes), f"{sink}/orphans/{epoch}")
    return changes


def _merged_status(spark: SparkSession, sink: str, last_epoch: int | None = None) -> DataFrame:
    """Latest counted change of each order and their number, up to ``last_epoch`` (all epochs by default)."""

    def epochs(table: str) -> list[int]:
        found = (int(name.partition("=")[2]) for name in subfolders(spark, f"{sink}/{table}"))
        return sorted(k for k in found if last_epoch is None or k <= last_epoch)

    base = epochs("status_base")[-1:]
    folders = [f"{sink}/status_base/{_EPOCH}={k}" for k in base]
    folders += [f"{sink}/status/{_EPOCH}={k}" for k in epochs("status") if not base or k > base[0]]
    rows = spark.read.schema(_STATUS).parquet(*folders) if folders else spark.createDataFrame([], _STATUS)
    return rows.groupBy("order_id").agg(F.max("last").alias("last"), F.sum("changes").alias("changes"))


def read_order_status(spark: SparkSession, sink: str, orders: DataFrame) -> DataFrame:
    """Current status of every order of ``orders`` that has counted changes."""
    return _merged_status(spark, sink).join(orders.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.col("last.status").alias("status"), F.col("last.event_time").alias("status_time"), "changes"
    )


def read_order_status_orphans(spark: SparkSession, sink: str) -> DataFrame:
    """Every change set aside because its order was unknown when it arrived."""
    return read_epochs(spark, f"{sink}/orphans", ORDER_UPDATES)


# --------------------------------------------------------------------------
# Alerts for orders that stay pending
# --------------------------------------------------------------------------

LATE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("total_price", T.DecimalType(18, 2)),
        T.StructField("pending_days", T.IntegerType()),
    ]
)


def start_late_order_alerts(
    spark: SparkSession,
    landing: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    days: int = 14,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a list of orders still pending ``days`` days after ordering.

    The clock is the latest arrival time in the change feed. Besides the tables of
    ``start_order_status``, ``sink`` gets the ``clock`` after each epoch and ``alerts``:
    the orders that became due in the epoch, and those due ones whose status changed, each
    with whether it is pending now. So an epoch looks at these orders only.
    """

    def update(batch: DataFrame, epoch_id: int) -> None:
        session, epoch = batch.sparkSession, f"{_EPOCH}={epoch_id}"
        changes = _write_status_epoch(batch, epoch_id, orders, sink)
        before = None
        if subfolders(session, f"{sink}/clock"):
            before = session.read.parquet(f"{sink}/clock").where(F.col(_EPOCH) < epoch_id).agg(F.max("clock")).first()[0]
        arrived = batch.agg(F.max("ingest_time")).first()[0]
        clock = max((t for t in (before, arrived) if t is not None), default=None)
        due = F.col("timestamp") <= F.lit(clock).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
        dated = orders.where(due).select("order_id", "timestamp", "total_price", "order_status")
        fresh = F.lit(True)
        if before is not None:
            fresh = F.col("timestamp") > F.lit(before).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
        changed = small_lookup(changes.select("order_id").distinct())
        looked_at = dated.where(fresh).unionByName(dated.where(~fresh).join(changed, "order_id", "left_semi"))
        named = small_lookup(looked_at.select("order_id"))
        latest = _merged_status(session, sink, epoch_id).join(named, "order_id", "left_semi").select("order_id", "last")
        current = F.coalesce("last.status", canonical_status(F.col("order_status")))
        alerts = looked_at.join(latest, "order_id", "left").select(
            "order_id", F.col("timestamp").alias("ordered_at"), "total_price",
            F.coalesce(current == "Pending", F.lit(False)).alias("pending"),
        )
        write_once(alerts, f"{sink}/alerts/{epoch}")
        write_once(session.range(1).select(F.lit(clock).cast("timestamp_ntz").alias("clock")), f"{sink}/clock/{epoch}")

    return _start(read_landed(spark, landing, ORDER_UPDATES).writeStream.foreachBatch(update), checkpoint, trigger)


def read_late_order_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Orders that are overdue and pending by now, with their whole days since ordering."""
    if not subfolders(spark, f"{sink}/clock"):
        return spark.createDataFrame([], LATE_ORDERS)
    clock = spark.read.parquet(f"{sink}/clock").agg(F.max("clock")).first()[0]
    age = F.timestamp_diff("DAY", F.col("ordered_at"), F.lit(clock).cast("timestamp_ntz")).cast("int")
    alerts = spark.read.parquet(f"{sink}/alerts").groupBy("order_id").agg(
        F.max_by(F.struct("ordered_at", "total_price", "pending"), _EPOCH).alias("last")
    )
    pending = alerts.where("last.pending").select("order_id", "last.ordered_at", "last.total_price")
    return pending.withColumn("pending_days", age)


# --------------------------------------------------------------------------
# Landed order CSV lines: validate, quarantine, ingest once
# --------------------------------------------------------------------------


def start_ingest_order_drops(
    spark: SparkSession, landing: str, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse landed order lines as they arrive; each valid line is ingested once.

    A line seen before (a file landed again under its name) is found among the lines
    already written; the parse and the validity rules are the batch ingestion's. Valid
    records and quarantined lines are written per epoch, so a replayed epoch writes
    nothing twice.
    """

    def load(batch: DataFrame, epoch_id: int) -> None:
        # Two outputs from one micro-batch: keep the new lines instead of finding them twice.
        fresh = _not_yet_written(batch, epoch_id, [sink, quarantine], ["file_name", "line_no"], span="file_name")
        fresh.persist()
        try:
            parsed = parse_order_lines(fresh)
            write_once(parsed.valid, f"{sink}/{_EPOCH}={epoch_id}")
            write_once(parsed.quarantine, f"{quarantine}/{_EPOCH}={epoch_id}")
        finally:
            fresh.unpersist()

    return _start(read_landed(spark, landing, ORDER_DROPS).writeStream.foreachBatch(load), checkpoint, trigger)
