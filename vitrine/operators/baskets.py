"""Products that the same customers buy.

Everything starts from pairs of products in one customer's hands. Their number grows with the
square of what a customer has bought, not with the size of the table, so the pairs themselves
decide how many tasks make and count them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import small_lookup
from vitrine.session import ensure_checkpoint_dir

#: About as many pairs are made or counted by one task.
_PAIRS = 500_000


def _purchases(orders: DataFrame, products: DataFrame, guest: int) -> DataFrame:
    """Each known product that a customer has bought, once; orders of the shared ``guest`` account do not count."""
    ensure_checkpoint_dir(orders.sparkSession)
    bought = orders.where(F.col("user_id") != guest).select("user_id", "product_id").distinct()
    return bought.join(small_lookup(products.select("product_id")), "product_id", "left_semi").checkpoint()


def _paired(rows: DataFrame, keys: list[str], item: str, block: int = 1000) -> tuple[DataFrame, int]:
    """Pairs ``a < b`` of the items that rows with equal ``keys`` hold, and the number of tasks that they need.

    The pairs of a group of more than ``block`` items are made in several tasks, each of which pairs one part
    of the items with all of them.
    """
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    tasks = (groups.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) // (2 * _PAIRS) + 1
    busy = groups.where(F.col("n") > block).select(*keys, F.ceil(F.col("n") / block).cast("int").alias("parts"))
    dealt = rows.join(small_lookup(busy), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select(*keys, F.pmod(F.hash(item), "parts").alias("part"), F.col(item).alias("a"))
    other = dealt.select(*keys, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(item).alias("b"))
    one, other = (side.repartition(tasks, *keys, "part") for side in (one, other))
    return one.join(other, [*keys, "part"]).where("a < b").drop("part"), tasks


def _counted(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """``customers``, the number of rows per ``keys``. Few rows are alike, so they are not summed before the shuffle."""
    return rows.select(*keys).repartition(tasks, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"))


def product_bundles(orders: DataFrame, products: DataFrame, guest: int = 1001, min_customers: int = 5) -> DataFrame:
    """Sets of three or more products that at least ``min_customers`` customers bought, with their number.

    Orders of the shared ``guest`` account and of unknown products do not count; orders of a product at any time
    count once per customer. Sets grow by one product a round: two sets of a customer that differ in their last
    product make a longer one, and those that enough customers hold stay for the next round.
    """
    bought = _purchases(orders, products, guest)
    pairs, tasks = _paired(bought, ["user_id"], "product_id")
    # A product of a larger set is in two frequent pairs at least. Most products are not, and drop out here.
    ties = (
        _counted(pairs, ["a", "b"], tasks).where(F.col("customers") >= min_customers)
        .select(F.explode(F.array("a", "b")).alias("product_id"))
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("ties")).where("ties > 1").checkpoint()
    )
    # Sets begin with the product of fewest ties, so that few of them have the same beginning.
    item = F.struct("ties", "product_id")
    held = bought.join(small_lookup(ties), "product_id").select("user_id", F.slice(F.array(item), 1, 0).alias("head"), item.alias("last"))
    rounds: list[DataFrame] = []
    while not rounds or not rounds[-1].isEmpty():
        grown, tasks = _paired(held, ["user_id", "head"], "last")
        grown = grown.select("user_id", F.concat("head", F.array("a")).alias("head"), F.col("b").alias("last"))
        rounds.append(_counted(grown, ["head", "last"], tasks).where(F.col("customers") >= min_customers).checkpoint())
        held = grown.join(small_lookup(rounds[-1].select("head", "last")), ["head", "last"], "left_semi").checkpoint()
    items = F.transform(F.concat("head", F.array("last")), lambda x: x["product_id"])
    return reduce(DataFrame.union, rounds).where(F.size("head") >= 2).select(
        F.array_join(F.array_sort(items), ",").alias("products"), F.size(items).alias("size"), "customers"
    )


def also_bought(orders: DataFrame, products: DataFrame, guest: int = 1001, top: int = 5, block: int = 1000) -> DataFrame:
    """For each product, the ``top`` others that most of its customers bought too.

    Orders of the shared ``guest`` account do not count. A customer's products are paired
    with each other once, whatever the number of orders; ``block`` is the number of products
    from which several tasks pair those of one customer.
    """
    pairs, tasks = _paired(_purchases(orders, products, guest), ["user_id"], "product_id", block)
    # Pairs are counted in the cells of a grid. A product's pairs lie in one row and one column of it, so each
    # cell can keep the best few of many, and only those are compared across cells.
    side = 4 * math.isqrt(tasks) + 1
    cells = pairs.select("a", "b", *[F.pmod(F.hash(x), F.lit(side)).alias(f"{x}_cell") for x in "ab"])
    counted = cells.repartition(tasks, "a_cell", "b_cell").groupBy("a_cell", "b_cell", "a", "b").agg(
        F.count(F.lit(1)).alias("shared_customers")
    )
    directions = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")]
    both = counted.select("shared_customers", F.inline(F.array(*directions)))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "product_id", "rank", "other_product_id", "shared_customers"
    )


# The result in SQL (DuckDB, over the raw tables as views), for the tests.
ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_orders
           WHERE user_id <> 1001 AND product_id IN (SELECT product_id FROM shop_products)),
p AS (SELECT x.product_id, y.product_id AS other_product_id, COUNT(*) AS shared_customers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, other_product_id, shared_customers,
       ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id) AS rank
FROM p QUALIFY rank <= 5
"""
