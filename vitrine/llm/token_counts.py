"""Token totals by source, language and tokenizer version, kept current from changes.

A store holds two tables for each tokenizer version, written once per batch: ``ledger`` holds what
every changed document now counts, ``deltas`` what the batch adds to the totals. The
totals are the sum of the deltas. A batch is committed by its deltas; one that stopped midway is
invisible and can be run again, and one that is committed already changes nothing.

The ledger is divided by a hash of the id, and a batch reads only the parts that its own documents
fall into. After every ``COMPACT`` batches their ledgers become one ``base`` with a single row per
document, so what a batch reads does not grow with the number of batches before it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.encoding import ByteRanks
from vitrine.sources import storage

#: Parts of a ledger, and batches from one compaction to the next.
PARTS, COMPACT = 64, 16
#: A document's state: ``live`` is false once it is deleted.
LEDGER = "doc_id bigint, source string, lang string, tokens bigint, live boolean, batch bigint, part int"
DELTAS = "source string, lang string, version string, documents bigint, tokens bigint, batch bigint"
_KEYS = ["source", "lang", "version"]
_encodings: dict[str, ByteRanks] = {}


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def count_tokens(changes: DataFrame, ranks: str) -> DataFrame:
    """``changes`` with ``tokens`` instead of ``text``; a null text has none.

    The rank file is read once and broadcast (about a megabyte), so executors need no file.
    """
    shared = changes.sparkSession.sparkContext.broadcast(ByteRanks.read(ranks))
    rows = changes.select(*[c for c in changes.columns if c != "text"], "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks not in _encodings:
            _encodings[ranks] = ByteRanks(shared.value)
        encode = _encodings[ranks].encode
        for batch in batches:
            tokens = pa.array((len(encode(x.as_py() or "")) for x in batch.columns[-1]), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], names=[*batch.schema.names[:-1], "tokens"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(count, f"{schema}, tokens bigint")


def _batches(spark: SparkSession, store: str, version: str, table: str) -> list[int]:
    return sorted(int(b) for b in storage.subfolders(spark, f"{store}/{version}/{table}"))


def _latest(spark: SparkSession, store: str, version: str, before: int, parts: list[int] | None = None) -> DataFrame:
    """The state of every document after the committed batches before ``before``, or of those in some parts."""
    root = f"{store}/{version}"
    base = max((b for b in _batches(spark, store, version, "base") if b < before), default=None)
    later = [b for b in _batches(spark, store, version, "deltas") if b < before and (base is None or b > base)]
    folders = [f"{root}/ledger/{b}" for b in later] + ([f"{root}/base/{base}"] if base is not None else [])
    rows = [spark.read.schema(LEDGER).parquet(f) for f in folders] or [spark.createDataFrame([], LEDGER)]
    rows = functools.reduce(DataFrame.union, rows)
    rows = rows if parts is None else rows.where(F.col("part").isin(parts))
    latest = F.max(F.struct("batch", "live", "source", "lang", "tokens")).alias("s")
    return rows.groupBy("doc_id", "part").agg(latest).select("doc_id", "s.source", "s.lang", "s.tokens", "s.live", "s.batch", "part")


def apply_batch(changes: DataFrame, store: str, batch: int, version: str, ranks: str) -> bool:
    """Bring one version's totals up to date with a batch of changes; False if it was committed before.

    ``changes`` has doc_id, text, source, lang and ``deleted``; others are not read.
    A document that is new counts in full, a changed one by the difference, under its old
    and its new source and language; a deleted one is taken off. Each version has its own batches,
    numbered in the order in which they apply. If a batch changes a document more than once, a
    deletion wins, then the largest count. Rows without an id are counted as
    one document; null sources and languages form groups of their own.
    """
    spark, root = changes.sparkSession, f"{store}/{version}"
    if storage.is_committed(spark, f"{root}/deltas/{batch}"):
        return False
    rows = changes.select("doc_id", "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"),
                          F.expr("CASE WHEN deleted THEN NULL ELSE text END").alias("text"))
    last = F.max(F.struct("deleted", "tokens", "source", "lang")).alias("s")
    now = (
        count_tokens(rows, ranks).groupBy("doc_id").agg(last)
        .select("doc_id", "s.source", "s.lang", "s.tokens", (~F.col("s.deleted")).alias("live"),
                F.lit(batch).cast("bigint").alias("batch"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    )
    storage.write_once(now.repartition("part"), f"{root}/ledger/{batch}", ("part",))
    now = spark.read.schema(LEDGER).parquet(f"{root}/ledger/{batch}")
    parts = [r.part for r in now.select("part").distinct().collect()]
    was = _latest(spark, store, version, batch, parts).join(
        now.select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    signed = now.withColumn("sign", F.lit(1)).unionByName(was.withColumn("sign", F.lit(-1)))
    deltas = signed.where("live").groupBy("source", "lang", F.lit(version).alias("version")).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
        F.lit(batch).cast("bigint").alias("batch"),
    )
    written = storage.write_once(deltas, f"{root}/deltas/{batch}")
    base = max(_batches(spark, store, version, "base"), default=-1)
    if sum(base < b <= batch for b in _batches(spark, store, version, "deltas")) >= COMPACT:
        merged = _latest(spark, store, version, batch + 1).repartition("part")
        storage.write_once(merged, f"{root}/base/{batch}", ("part",))
    return written


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after all committed batches."""
    folders = [f"{store}/{v}/deltas/{b}" for v in storage.subfolders(spark, store) for b in _batches(spark, store, v, "deltas")]
    deltas = spark.read.schema(DELTAS).parquet(*folders) if folders else spark.createDataFrame([], DELTAS)
    return (
        deltas.groupBy(*_KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0")
    )
