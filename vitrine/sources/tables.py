"""Reading raw tables with their declared schemas.

A table is found either by path (a Parquet file or folder) or by catalog name. Its
columns are matched to the declared schema case-insensitively; a missing column or
one of another type stops the job with an error that names the column, and extra
columns are dropped. Only Parquet footers are consulted for the check, so it costs
no scan; the data itself is read lazily with column pruning and filter pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table does not have a declared column or has it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table", optional: Sequence[str] = ()) -> DataFrame:
    """Select the declared columns of ``df`` in declared order, lower-case names.

    Columns named in ``optional`` may be missing and are NULL then. Raises SchemaMismatch naming the first missing or mistyped column.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        found = by_lower.get(field.name.lower())
        if found is None and field.name in optional:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if found is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if found.dataType != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{found.name}`").alias(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, source: str, schema: T.StructType, table: str | None = None) -> DataFrame:
    """Read ``source`` (a path, or a catalog name without a slash) and conform it."""
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return conform(df, schema, table or source)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Load a raw table registered in the catalog, checked against its declared schema."""
    return read_declared(spark, f"{database}.{name}", RAW_TABLES[name], name)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ShopTables:
    """Lazy accessors for the raw shop tables stored as Parquet under ``root``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_declared(self.spark, table_path(self.root, name), RAW_TABLES[name], name)

    @property
    def users(self) -> DataFrame:
        return self.read("shop_users")

    @property
    def products(self) -> DataFrame:
        return self.read("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def order_updates(self) -> DataFrame:
        return self.read("order_updates")

    @property
    def shipments(self) -> DataFrame:
        return self.read("shipments")

    @property
    def return_notices(self) -> DataFrame:
        return self.read("return_notices")

    @property
    def events(self) -> DataFrame:
        return self.read("events")

    @property
    def order_drops(self) -> DataFrame:
        return self.read("order_drops")

    @property
    def user_updates(self) -> DataFrame:
        return self.read("user_updates")

    @property
    def country_regions(self) -> DataFrame:
        return self.read("country_regions")

    @property
    def brand_tiers(self) -> DataFrame:
        return self.read("brand_tiers")
