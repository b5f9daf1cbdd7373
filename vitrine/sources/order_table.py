"""An order table that takes in landed records by rewriting only what they touch.

Orders are stored in folders of neighbouring order ids. Shops number their orders in turn, so
a landed file of new and recent orders touches the last folder or two, however long the
history is. Folders are reused for later ids once there are ``FOLDERS`` of them, which
bounds their number whatever the ids look like.

Each touched folder is written completely beside the table and then renamed into place. A
merge that stops midway leaves some folders merged and others not; running it again with
the same records completes it, as a record merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.changes import merge_order_drops
from vitrine.schemas import SHOP_ORDERS
from vitrine.sources.storage import recover, recover_partitions, staging_path, swap_in_partitions, write_parquet

#: Neighbouring order ids per folder, and folders. A table must be written anew when these change.
IDS = 1_000_000
FOLDERS = 4096

_FOLDER = "id_folder"
_STORED = T.StructType([*SHOP_ORDERS.fields, T.StructField(_FOLDER, T.IntegerType())])


def _folder() -> Column:
    return F.pmod(F.floor(F.col("order_id") / IDS), F.lit(FOLDERS)).cast("int")


def _laid_out(orders: DataFrame) -> DataFrame:
    """The orders with their folder; each run of ``IDS`` ids is written by one task."""
    return orders.withColumn(_FOLDER, _folder()).repartition(_FOLDER, F.floor(F.col("order_id") / IDS))


def write_orders(orders: DataFrame, path: str) -> None:
    """Replace the order table at ``path`` as a whole."""
    write_parquet(_laid_out(orders.select(*SHOP_ORDERS.fieldNames())), path, (_FOLDER,))


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path).select(*SHOP_ORDERS.fieldNames())


def merge_into(spark: SparkSession, path: str, records: DataFrame) -> list[int]:
    """Upsert landed ``records`` into the order table at ``path``; returns the rewritten folders.

    The records are read twice: for the folders that they touch, and to merge them.
    """
    recover(spark, path)
    recover_partitions(spark, path)
    touched = sorted(r[0] for r in records.select(_folder()).distinct().collect())  # FOLDERS at most
    if touched:
        stored = spark.read.schema(_STORED).parquet(path).where(F.col(_FOLDER).isin(touched))
        staged = staging_path(path)
        _laid_out(merge_order_drops(stored.drop(_FOLDER), records)).write.partitionBy(_FOLDER).parquet(staged)
        swap_in_partitions(spark, staged, path)
    return touched
