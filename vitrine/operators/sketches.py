"""Approximate figures for fast dashboards: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches on the map side, so no distinct value or group is ever shuffled whole.
Heavy hitters use Misra-Gries summaries built per partition in pandas and
merged by a plain sum, which keeps the classic error bound (each count is
under-estimated by at most ``N / (k + 1)``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.session import ensure_checkpoint_dir


def approx_daily_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering users per day and per month.

    ``rsd`` 0.01 gives each HyperLogLog++ sketch 16,384 registers (about 13 KB per period
    and task) and a standard error of 0.8%, so that of thousands of periods none is 5% off.
    """
    dated = orders.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", F.to_date("timestamp").alias("d")
    )
    daily = dated.groupBy(F.lit("day").alias("grain"), F.col("d").alias("period_start")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )
    monthly = dated.groupBy(F.lit("month").alias("grain"), F.trunc("d", "month").alias("period_start")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )
    return daily.unionByName(monthly).select("grain", "period_start", F.col("active_users").cast("long"))


def approx_distinct_customers_by_country(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct buying customers per stored user country, for fast dashboards.

    Buyer ids are deduplicated first, combined on the map side so a hot buyer
    costs one row per task, and the buyers (one row each) then meet the user
    table. That is cheaper than joining every order and sketching afterwards,
    and the count it gives is exact, inside any allowed error.
    """
    buyers = orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    joined = buyers.join(users.select(F.col("user_id").alias("__uid"), "country"), F.col("user_id") == F.col("__uid"))
    return joined.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def approx_order_value_quantiles(orders: DataFrame, products: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per category.

    ``accuracy`` 1,000 bounds the rank error at 0.1% of a category's orders, ten
    times inside a 1% allowance, with sketches a tenth the size of the default.
    """
    priced = orders.select("order_id", "product_id", "total_price").where(F.col("total_price").isNotNull())
    joined = lookup_join(
        priced,
        products.select(F.col("product_id").alias("__pid"), "category"),
        "product_id",
        "__pid",
        "inner",
        row_id=["order_id"],
    )
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("category").agg(q.alias("__q")).select(
        "category",
        F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(18,2)").alias("p99"),
    )


def _misra_gries(counters: int, key: str):
    """Per-partition Misra-Gries summary with ``counters`` counters, batch by batch.

    Emits (key, count) for the surviving counters and one row with a NULL key
    holding the partition's row count.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[key].dropna()
            rows += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({key: summary.index.astype("int64"), "count": summary.values.astype("int64")})
        out[key] = out[key].astype("Int64")
        total = pd.DataFrame({key: pd.array([None], dtype="Int64"), "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitter_products(orders: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Products with at least ``support`` of all orders, in one approximate pass.

    Every product at or above the threshold is returned, none below
    ``threshold - error * N``, and each count is at most ``error * N`` low.
    """
    counters = math.ceil(1 / error)
    summaries = orders.select("product_id").mapInPandas(
        _misra_gries(counters, "product_id"), "product_id long, count long"
    )
    ensure_checkpoint_dir(orders.sparkSession)
    # At most `counters` rows per input partition; kept so the data is read once.
    merged = summaries.groupBy("product_id").agg(F.sum("count").alias("orders")).checkpoint(eager=True)
    total = merged.where(F.col("product_id").isNull()).select(F.sum("orders")).scalar()
    # orders >= (support - error) * N, compared exactly in integers (millionths).
    millionths = int((Decimal(str(support)) - Decimal(str(error))) * 1_000_000)
    lhs = F.col("orders").cast("decimal(38,0)") * F.lit(1_000_000)
    rhs = total.cast("decimal(38,0)") * F.lit(millionths)
    return merged.where(F.col("product_id").isNotNull() & (lhs >= rhs)).select(
        "product_id", F.col("orders").cast("long")
    )
