"""Benchmark items that occur inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import small_lookup
from vitrine.session import ensure_checkpoint_dir


def _plain(text: Column) -> Column:
    """The words of a text (anything but white space) in lower case, with blanks between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D]", " "))


def shingle_hashes(text: Column, *sizes: int) -> Column:
    """64-bit hashes of all runs of ``n`` words, in order, for each ``n`` of ``sizes``."""
    words = F.transform(F.split(_plain(text), " +"), lambda word: F.xxhash64(word))

    def runs(w: Column, n: int) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[w[i + k] for k in range(n)]))
        return F.when(F.size(w) >= n, hashes).otherwise(F.array().cast("array<bigint>"))

    # A lambda over a one-element array binds the words, so that they are hashed once.
    return F.flatten(F.transform(F.array(words), lambda w: F.concat(*[runs(w, n) for n in sizes])))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    An item is contained when at least ``percent`` of its distinct word ``n``-grams occur
    in the document. Gives (id_col, item_col, n_shared, n_item), once per pair.

    Items are partitioned by size. The signature of an item is its smallest hashes, one
    more than the largest item of its partition could lack and still be contained: a
    document that contains the item has one of them for certain, however long it is. So
    every document n-gram is looked up among the signatures only, and candidates are then
    verified by all n-grams of the item. The items are broadcast only if they are few.

    An item of fewer than ``n`` words is one shingle as a whole: it is contained where its
    words follow one another. Null, empty and blank texts contain nothing and are not contained.
    Repeated rows give their pairs once; if an id occurs with several texts, their n-grams
    count together. Rows without an id are not reported. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    text = F.col(item_text_col)
    items = items.select(
        F.col(item_col).alias("item"), text.alias("text"), F.least(F.size(F.split(_plain(text), " +")), F.lit(n)).alias("words")
    ).where((_plain(text) != "") & F.col(item_col).isNotNull())
    sizes = sorted({n} | {row.words for row in items.select("words").distinct().collect()})  # n values at most
    whole = F.coalesce(*[F.when(F.col("words") == k, shingle_hashes(F.col("text"), k)) for k in sizes])
    grams = (
        items.select("item", F.explode(whole).alias("gram"))
        .distinct()
        .withColumn("n_item", F.count("*").over(Window.partitionBy("item")))
        .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("gram")))
        .checkpoint()
    )
    # Partitions double in size; the largest item of one has under twice its smallest one's.
    largest = F.least(F.pow(F.lit(2), F.floor(F.log2("n_item")) + 1) - 1, F.col("n_item") * 2)
    lacking = F.floor(largest * (100 - percent) / 100)
    signatures = small_lookup(grams.where(F.col("rank") <= lacking + 1).select("item", "gram"), 1_000_000)
    found = (
        docs.select("doc", F.explode(shingle_hashes(F.col("text"), *sizes)).alias("gram"))
        .join(signatures, "gram")
        .select("doc", "item")
        .distinct()
        .checkpoint()
    )
    suspects = docs.join(small_lookup(found.select("doc").distinct(), 1_000_000), "doc", "left_semi")
    return (
        suspects.select("doc", F.explode(shingle_hashes(F.col("text"), *sizes)).alias("gram"))
        .join(small_lookup(grams.select("item", "gram", "n_item"), 1_000_000), "gram")
        .distinct()
        .groupBy("doc", "item", "n_item")
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_item") * percent)
        .join(found, ["doc", "item"], "left_semi")
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "n_shared", "n_item")
    )
