"""The skew-safe ordered scan equals per-key windows, even when a key spans partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.sequences import ScanSpec, ordered_scan


def _data(spark):
    # Made up for the test: key 0 holds a third of the rows; NULL keys and NULL values occur.
    base = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 40)
        .cast("long").alias("k"),
        F.col("id").alias("seq"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("v"), F.col("id").cast("string"))).alias("s"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 2 == 0).alias("b"),
        (F.col("id") % 3).cast("long").alias("n"),
        (F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id").cast("int"))).alias("t"),
    )
    return base


def test_matches_windows(spark):
    df = _data(spark)
    spec = ScanSpec(key="k", order=["seq"], sums=["n"], carry=["s", "b"], prev=["s", "t"], next=["t"])
    got = ordered_scan(df, spec, partitions=8)
    w = Window.partitionBy("k").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select(
        "*",
        (F.row_number().over(w) - 1).cast("long").alias("__pos"),
        F.sum(F.coalesce("n", F.lit(0))).over(upto).cast("long").alias("n__sum"),
        F.last("s", ignorenulls=True).over(upto).alias("s__last"),
        F.last("b", ignorenulls=True).over(upto).alias("b__last"),
        F.lag("s").over(w).alias("s__prev"),
        F.lag("t").over(w).alias("t__prev"),
        F.lead("t").over(w).alias("t__next"),
    )
    cols = expected.columns
    a = sorted(map(tuple, got.select(cols).collect()), key=lambda r: r[1])
    b = sorted(map(tuple, expected.select(cols).collect()), key=lambda r: r[1])
    assert a == b
    spans = got.where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spans > 1
