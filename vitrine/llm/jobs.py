"""Corpus jobs: functions of (spark, root) over the tables under ``root``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    decontamination,
    exact_dedup,
    html_text,
    jaccard_join,
    mixing,
    periodic_runs,
    quality,
    secrets,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)
from vitrine.session import new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(id_col: str) -> Column:
    """True for the fifth of the ids that models never learn from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word phrases."""
    return jaccard_join.near_duplicates(read(spark, root, "documents"), n=4, percent=85)


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without menus, adverts and the like."""
    text = html_text.extract_pages(read(spark, root, "pages").select("page_id", "url", "html"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents that are not held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def mixing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in a mixture that lifts small sources."""
    docs = read(spark, root, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_offset")


def token_totals(spark: SparkSession, batches: list[tuple[int, DataFrame]]) -> DataFrame:
    """Tokens by source, language and tokenizer version after applying numbered batches of changes to a new store."""
    store = new_work_dir(spark, "token-counts")
    for number, changes in batches:
        token_counts.apply_batch(changes, store, number, "byte_bpe_50k", token_counts.default_ranks())
    return token_counts.totals(spark, store)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_groups(read(spark, root, "documents"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of each document and the probability of the best grade."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality.train(docs, labels.where(~held_out("doc_id")))
    grades = quality.grade(docs, model)
    return grades.select("doc_id", held_out("doc_id").alias("held_out"), "expected_grade", "top_probability",
                         (F.col("top_probability") >= 0.5).alias("keep"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, keys and other credentials."""
    return secrets.secret_report(read(spark, root, "documents"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Where documents repeat the same words again and again, with digests of all runs and of the text without them."""
    found = periodic_runs.collapse_repeats(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_texts(
        read(spark, root, "documents"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = token_alignment.link_strength(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "times"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
