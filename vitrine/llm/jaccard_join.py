"""Near-duplicate texts: a join on the Jaccard similarity of word n-gram sets.

Two texts are linked when their sets of word n-grams overlap in at least
``percent`` of their union. The join is exact and has these steps:

1. Each text becomes a small sketch: the digest of its n-gram set, a bitmap of it, and
   its *prefix*, the rarest n-grams of the set. Texts with equal sets form one class;
   from here on one text stands for its class.
2. Two sets that are similar enough must share several n-grams of their prefixes. So each
   text leaves out that many, less one, of its most frequent ones, such as a passage that
   thousands of documents quote. The classes that share one of the rest form a bucket,
   which is searched with a signature tree: its nodes hold the OR of their members' bitmaps
   and their size range, and a pair of nodes is left out when no members of the two can
   overlap enough, or when all are linked already.
3. At first only the most promising partner of each class is compared, within blocks of
   a bucket. Two such rounds link most of a large group of copies with a few comparisons per
   text. The last round takes all candidates that are left: in a bucket of several blocks, those texts
   that are not linked to its largest group yet go to every block.
4. Every candidate pair is compared by its full n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.graph import components
from vitrine.llm.hashing import combine, distinct, texts, word_hashes
from vitrine.operators.joins import lookup_join
from vitrine.session import ensure_checkpoint_dir

_BITS = 1024
_LEAF = 16
_SKETCH = "id bigint, n bigint, digest binary, bits binary, low bigint, prefix array<bigint>, spare bigint"
_PAIR = "a bigint, b bigint"


def _occurrences(text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the length in bytes of each n-gram of a text, in order.

    A text of fewer words is one n-gram as a whole; one without words has none.
    """
    words, lengths = word_hashes(text)
    if len(words) < n:
        return combine(words, len(words)) if len(words) else words, lengths.sum(keepdims=True)[: len(words)]
    total = np.concatenate([[0], np.cumsum(lengths)])
    return combine(words, n), total[n:] - total[:-n]


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many n-grams a set of ``n`` must share with any set similar to it."""
    return -(-percent * n // 100)


def _spare(n: int, percent: int) -> int:
    """How many n-grams a prefix holds beyond the one that similar sets share at least.

    Two similar sets share one more than the smaller one's number.
    """
    return n * (100 - percent) // 200


def _sketch(n: int, percent: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch.column(1)):
                grams, lengths = _occurrences(text, n)
                hashes = distinct(grams)
                size = len(hashes)
                bits = np.zeros(_BITS, np.uint8)
                bits[(hashes % np.uint64(_BITS)).astype(np.int64)] = 1
                # Longest first, as long n-grams are rare, then by hash.
                rank = (np.uint64(4095) - np.minimum(lengths, 4095).astype(np.uint64)) << np.uint64(51)
                rank |= grams >> np.uint64(13)
                needed = _needed(size, percent)
                prefix = distinct(rank)[: size - needed + 1 + _spare(size, percent)]
                low = int(hashes[:1].view(np.int64).sum())
                rows.append((size, _digest(hashes), np.packbits(bits).tobytes(), low, prefix.view(np.int64),
                             _spare(needed, percent)))
            size, digest, bits, low, prefix, spare = zip(*rows) if rows else ([],) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(bits, pa.binary()), pa.array(low, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(spare, pa.int64())],
                names=["id", "n", "digest", "bits", "low", "prefix", "spare"],
            )

    return sketch


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(a, b), pa.int64()), pa.array(np.maximum(a, b), pa.int64())], names=["a", "b"]
    )


class _Level:
    """Nodes of one level of a signature tree: OR of bitmaps, sizes, fewest bits, groups."""

    def __init__(self, bits, low, high, fewest, first, last):
        self.bits, self.low, self.high, self.fewest, self.first, self.last = bits, low, high, fewest, first, last

    @classmethod
    def leaves(cls, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> "_Level":
        return cls(bits, sizes, sizes, np.bitwise_count(bits).sum(axis=1, dtype=np.int64), groups, groups)

    def matches(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the pairs that ``may_match``, tested in pieces."""
        parts = [np.flatnonzero(self.may_match(i[k : k + 65536], j[k : k + 65536], percent)) + k
                 for k in range(0, len(i), 65536)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def above(self, width: int) -> "_Level":
        at = np.arange(0, len(self.low), width)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at), np.minimum.reduceat(self.fewest, at),
            np.minimum.reduceat(self.first, at), np.maximum.reduceat(self.last, at),
        )

    def may_match(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether members of nodes i and j can be similar and are not all linked already."""
        shared = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        # Each bit that a member has beyond the shared ones is an n-gram its partner lacks.
        over_i = self.high[i] - np.maximum(self.fewest[i] - shared, 0)
        over_j = self.high[j] - np.maximum(self.fewest[j] - shared, 0)
        most = np.minimum(over_i, over_j)
        fits = 100 * most >= percent * (np.maximum(self.low[i], most) + np.maximum(self.low[j], most) - most)
        fits &= (100 * self.high[i] >= percent * self.low[j]) & (100 * self.high[j] >= percent * self.low[i])
        linked = (self.first[i] == self.last[i]) & (self.first[j] == self.last[j]) & (self.first[i] == self.first[j])
        return fits & ~linked


def tree_search(bits, sizes, groups, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows that may be similar and are in different groups.

    Builds a tree over the rows in their given order and walks down both sides of it at
    once, from pairs of nodes to pairs of rows.
    """
    levels = [_Level.leaves(bits, sizes, groups)]
    while len(levels[-1].low) > _LEAF:
        levels.append(levels[-1].above(_LEAF))
    i, j = np.triu_indices(len(levels[-1].low))
    for depth in range(len(levels) - 1, -1, -1):
        keep = levels[depth].matches(i, j, percent)
        i, j = i[keep], j[keep]
        if depth:
            below = len(levels[depth - 1].low)
            di, dj = (x.ravel() for x in np.indices((_LEAF, _LEAF)))
            i, j = (i[:, None] * _LEAF + di).ravel(), (j[:, None] * _LEAF + dj).ravel()
            inside = (i <= j) & (j < below)
            i, j = i[inside], j[inside]
    return i[i != j], j[i != j]


def _best(bits: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row that occurs in the pairs (i, j), the pair whose bitmaps agree most."""
    differ = np.concatenate([np.bitwise_count(bits[i[k : k + 65536]] ^ bits[j[k : k + 65536]]).sum(axis=1, dtype=np.int64)
                             for k in range(0, len(i), 65536)] or [i])
    row, pair = np.concatenate([i, j]), np.tile(np.arange(len(i)), 2)
    order = np.lexsort((pair, np.tile(differ, 2), row))
    first = np.flatnonzero(np.diff(row[order], prepend=-1))
    return np.unique(pair[order][first])


def _search(percent: int, best: bool) -> Callable:
    """Candidate pairs of each bucket, or the ``best`` one of each row.

    Rows are (bucket, block, strays, id, n, label, bits), sorted by the first three.
    """

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.stack([rows.column(k).to_numpy() for k in range(3)])
        ident, size, label = (rows.column(k).to_numpy() for k in range(3, 6))
        bits = np.frombuffer(b"".join(rows.column(6).to_pylist()), np.uint64).reshape(len(ident), _BITS // 64)
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        starts, ends = np.concatenate([[0], ends]), np.concatenate([ends, [len(ident)]])
        members = ends - starts
        pairs = [np.zeros((2, 0), np.int64)]
        for m in range(2, _LEAF + 1):  # buckets of one leaf: all of a size at once
            at = starts[members == m][:, None]
            pairs.append(np.stack([(at + side).ravel() for side in np.triu_indices(m, 1)]))
        i, j = np.concatenate(pairs, axis=1)
        pairs = [np.stack([i, j])[:, _Level.leaves(bits, size, label).matches(i, j, percent)]]
        for start, end in zip(starts[members > _LEAF], ends[members > _LEAF]):
            found = tree_search(bits[start:end], size[start:end], label[start:end], percent)
            pairs.append(np.stack(found) + start)
        i, j = np.concatenate(pairs, axis=1)
        if best:
            chosen = _best(bits, i, j)
            i, j = i[chosen], j[chosen]
        yield _pairs(ident[i], ident[j])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in range(3)):
                yield from found(pa.Table.from_batches(held))
                held = []
            if len(ends):
                yield from found(pa.Table.from_batches([*held, batch.slice(0, int(ends[-1]) + 1)]))
                held, batch = [], batch.slice(int(ends[-1]) + 1)
            held.append(batch)
        if held:
            yield from found(pa.Table.from_batches(held))

    return search


def _compare(n: int, percent: int) -> Callable:
    """Keep the pairs whose full n-gram sets are similar, from rows (a, b, digest, text) sorted by pair.

    A text whose digest is not the expected one has an id that occurs with several texts,
    and is not the one that stands for the class. One with the digest of the first text is a copy of that.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, of = None, None, None
        for batch in batches:
            similar = []
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist())
            for (a, b, digest), text in zip(pairs, texts(batch.column(3))):
                hashes = distinct(_occurrences(text, n)[0])
                if _digest(hashes) != digest:
                    continue
                if last != (a, b):
                    last, first, of = (a, b), hashes, digest
                if digest == of:
                    continue
                shared = len(np.intersect1d(first, hashes, assume_unique=True))
                if 100 * shared >= percent * (len(first) + len(hashes) - shared):
                    similar.append((a, b))
            a, b = np.array(similar, np.int64).reshape(-1, 2).T
            yield _pairs(a, b)

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, block: int = 2048
) -> DataFrame:
    """Size of the n-gram set and component of every text: (id_col, n_shingles, component_id).

    Words are runs of anything but ASCII white space, compared with A-Z as a-z. Texts with
    a Jaccard similarity of at least ``percent`` are linked, and ``component_id`` is the
    smallest id that can be reached over links, the row's own included. Gives one row per
    input row, repeated rows too. A text that is null, empty or blank has no n-grams and
    no links; a row without an id takes the smallest id of the texts equal to it, and is
    not linked otherwise. If an id occurs with several texts, each row is labelled by its
    own text. Other columns of ``docs`` are not read. Groups above ``block`` rows are
    compared block by block.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = docs.mapInArrow(_sketch(n, percent), _SKETCH).checkpoint()

    classes = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"))
    one = sketches.where("n > 0").join(classes, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    # Classes have numbers of their own, as an id can occur with several texts.
    one = one.withColumnRenamed("id", "member").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
        ends = ends.join(one.select("id", "member", "digest"), "id").select("a", "b", "digest", F.col("member").alias("id"))
        both = docs.join(F.broadcast(ends) if pairs.count() <= 1_000_000 else ends, "id").select("a", "b", "digest", "text")
        return both.repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(_compare(n, percent), _PAIR)

    grams = one.select(F.explode("prefix").alias("gram"), "id", "spare")
    several = grams.groupBy("gram").agg(F.count("*").alias("members")).where("members > 1")
    frequent = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("members"), "gram"))
    buckets = (
        grams.join(several, "gram").withColumn("place", frequent).where("place > spare").select("gram", "id").checkpoint()
    )

    def candidates(labels: DataFrame, best: bool, seed: int) -> DataFrame:
        """Pairs to compare: of classes that share a bucket and have different labels."""
        known = one.join(labels, "id", "left").select("id", "n", "low", "bits", F.coalesce("label", "id").alias("label"))
        rows = buckets.join(known.select("id", "label"), "id")
        mixed = (
            rows.groupBy("gram")
            .agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("members"))
            .where("least < most")
            .select("gram", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
        )
        own = lambda blocks: F.pmod(F.xxhash64("id", F.lit(seed)), blocks).cast("int")
        dealt = buckets.join(mixed, "gram").select("gram", own(F.col("blocks")).alias("block"), F.lit(0).alias("strays"), "id")
        if not best:
            large = mixed.where("blocks > 1").checkpoint()
            inside = rows.join(F.broadcast(large), "gram")
            groups = inside.groupBy("gram", "blocks", "label").agg(F.count("*").alias("n"))
            groups = groups.groupBy("gram", "blocks").agg(
                F.max_by("label", F.struct("n", "label")).alias("largest"),
                F.ceil((F.sum("n") - F.max("n")) / block).cast("int").alias("parts"),
            ).checkpoint()
            # Every text of a large bucket meets each part of the strays, in the block of either.
            each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
            all_rows = rows.join(F.broadcast(groups), "gram")
            strays = all_rows.where("label != largest").withColumn("strays", own(F.col("parts")))
            dealt = (
                dealt.join(F.broadcast(large), "gram", "left_anti")
                .union(all_rows.withColumns({"block": own(F.col("blocks")), "strays": each("parts")}).select(*dealt.columns))
                .union(strays.withColumn("block", each("blocks")).select(*dealt.columns))
            )
        dealt = (
            dealt.join(known, "id")
            .repartition("gram", "block", "strays")
            .sortWithinPartitions("gram", "block", "strays", "low", "id")
            .select("gram", "block", "strays", "id", "n", "label", "bits")
        )
        return dealt.mapInArrow(_search(percent, best), _PAIR).distinct().checkpoint()

    found, labels = None, spark.createDataFrame([], "id bigint, label bigint")
    for seed, best in enumerate((True, True, False)):
        more = links(candidates(labels, best, seed)).checkpoint()
        found = found.union(more) if found else more
        labels = components(found)

    linked = one.join(labels, "id").select("digest", "member", "label").checkpoint()
    smallest = linked.groupBy(F.col("label").alias("group")).agg(F.min("member").alias("component"))
    linked = lookup_join(linked, smallest, "label", "group", "inner").select("digest", "component")
    classes = classes.join(linked, "digest", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n", "digest")
        .join(classes, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"))
    )
