"""Secrets in texts: single tokens, and credentials whose parts stand close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

#: Tokens that are secrets on their own, in the order in which ties are listed. A run of
#: at least the given length is found by the longest match, so the length is in the pattern.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Parts that mean little alone: who logs in, a bare key, and where.
LOGIN = r"""(?i)\b(user_?name|user_?id|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
KEY = r"(?<![A-Za-z0-9/+=_-])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])"
ENDPOINT = r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[A-Za-z0-9._-]+(?::[0-9]+)?"

KINDS = ("assign", "access", "hex", "login", "key", "endpoint")
_SPAN = "array<struct<start:int,kind:int,end:int>>"


_MATCH = "array<struct<kind:int,number:int,gap:int,hit:int,counts:boolean>>"


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0, shortest: int = 0) -> Column:
    """A pattern's matches by number: characters since the match before, own characters, and whether it counts.

    It does not if its ``value_group`` is shorter than ``shortest``.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length)
    # The text after the last match has no partner in the other arrays.
    matches = F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))
    numbered = F.transform(matches, lambda x, k: F.struct(
        F.lit(kind).alias("kind"), k.alias("number"), x["gap"].alias("gap"), x["hit"].alias("hit"),
        (x["value"] >= shortest).alias("counts")))
    return F.when(text.rlike(pattern), numbered).otherwise(F.array()).cast(_MATCH)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    words = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return F.array_join(words, ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Secrets of every text, one row per input row.

    Gives ``id_col``, the base spans ``base`` and all spans ``spans`` as arrays of (start,
    kind, end) by start, then kind: code points, end exclusive, kind an index of ``KINDS``. Base spans are
    assignments, access identifiers and long hex strings. The weak kinds (login, key,
    endpoint) count only as part of a credential: a login or endpoint with at most ``reach``
    characters between it and a secret, a bare key as close to an identifier or endpoint. These
    parts are found with an interval join on (row, stretch of text), so a text full of
    them costs in proportion to its length. A null or empty text has no spans, repeated
    rows are handled one by one, and other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = enumerate((ACCESS, HEX, LOGIN, KEY, ENDPOINT), start=1)
    matches = [_matches(text, ASSIGN, 0, value_group=2, shortest=6), *[_matches(text, p, k) for k, p in patterns]]
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", F.monotonically_increasing_id().alias("row"), F.concat(*matches).alias("matches"))
        .checkpoint()  # fixes the row numbers
    )
    # A match ends where the texts between the matches of its kind and these matches up to it end.
    upto = Window.partitionBy("row", "kind").orderBy("number")
    part = (
        rows.select("row", F.explode("matches").alias("m")).select("row", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(upto).cast("int")).where("counts")
        .select("row", F.struct((F.col("end") - F.col("hit")).alias("start"), "kind", "end").alias("s"),
                F.col("kind").isin(0, 2, 4).alias("secret"))
        .checkpoint()
    )
    # A part is in every stretch that it covers, and is looked for in one more on either side.
    cells = lambda more: F.explode(F.expr(f"sequence(s.start div {reach} - {more}, s.end div {reach} + {more})"))
    with_weak = part.where("s.kind >= 3").select("row").distinct()
    near = part.join(with_weak, "row", "left_semi").select(
        "row", cells(1).alias("cell"), F.col("s").alias("o"), F.col("secret").alias("other"))
    gap = F.greatest("s.start", "o.start") - F.least("s.end", "o.end")
    linked = (
        part.where("s.kind >= 3").withColumn("cell", cells(0))
        .join(near, ["row", "cell"])
        .where((F.col("secret") != F.col("other")) & (gap <= reach))
        .select("row", "s").distinct()
    )
    found = part.where("s.kind < 3").select("row", "s").union(linked).groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("spans"))
    spans = F.coalesce("spans", F.array().cast(_SPAN))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), F.filter(spans, lambda s: s["kind"] < 3).alias("base"), spans.alias("spans")
    )


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text, per row."""
    found = find_secrets(docs, id_col, text_col)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        id_col, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
