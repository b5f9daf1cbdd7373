"""Exact deduplication by merging runs of digests over a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

#: Runs that one merge takes in.
FAN_IN = 8


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each run of white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _some(column: str) -> Column:
    """The column as a struct, or null; Spark takes the minimum of structs in one pass over sorted rows."""
    return F.when(F.col(column).isNotNull(), F.struct(column))


def _merge(runs: DataFrame) -> DataFrame:
    """One row per digest of each run, from the sorted rows of all that now belong to the run."""
    return (
        runs.repartition("part", "run")
        .sortWithinPartitions("part", "run", "digest")
        .groupBy("part", "run", "digest")
        .agg(F.min("keep").alias("keep"), F.sum("size").alias("size"))
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Gives one row per input row: ``id_col``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when they are identical
    after ``text_digest``'s normalisation; a null text equals an empty one. Of rows that
    repeat the id that stays, one is kept. An id that is null is never the smallest unless
    the whole group has none. An empty table gives an empty result; other columns are not read.

    Rows are dealt into runs by id, and each run is sorted by digest. Each round merges
    ``FAN_IN`` neighbouring runs into a sorted one, which keeps the smallest id and the
    number of rows of every digest, so that a text copied a billion times meets as a few
    rows per task in every round. Runs are cut into ranges of digests that merge apart from
    each other, so the last runs are spread over all tasks too. The answer returns to the
    rows through the first level of runs, which spreads them just as far.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    tasks, rounds = int(spark.conf.get("spark.sql.shuffle.partitions")), 1
    while FAN_IN**rounds < tasks:
        rounds += 1
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(FAN_IN**rounds)).alias("run"),
    ).checkpoint()
    part = F.floor(F.conv(F.substring("digest", 1, 8), 16, 10).cast("bigint") * (FAN_IN * tasks) / 2**32)
    merged = runs = _merge(rows.select("run", part.alias("part"), "digest", _some("id").alias("keep"), F.lit(1).alias("size")))
    for _ in range(rounds):
        merged = _merge(merged.withColumn("run", F.expr(f"run div {FAN_IN}")))
    merged = merged.select("digest", F.col("keep.id").alias("keep"), "size")
    answer = runs.select("run", "digest").join(merged, "digest")
    first = F.row_number().over(Window.partitionBy("run", "digest", "id").orderBy("id")) == 1
    return rows.join(answer, ["run", "digest"]).select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keep")) & first).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, each once, with all their columns."""
    kept = copy_groups(docs, id_col, text_col).where("kept").select(F.struct(id_col, "text_sha256").alias("kept"))
    rows = docs.select(
        F.struct(F.col(id_col).cast("bigint").alias(id_col), text_digest(F.col(text_col)).alias("text_sha256")).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    return rows.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["key"]).select("row.*")
