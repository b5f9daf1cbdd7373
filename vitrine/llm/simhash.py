"""Near-duplicate texts by SimHash fingerprints, found with BK-trees.

Fingerprints that differ in at most ``radius`` of their 64 bits are linked. The search is exact:

1. The bits are cut into more than ``radius`` blocks. Two linked fingerprints agree in all but
   ``radius`` of these, so each fingerprint goes into one shard for every such choice of
   blocks, together with all that have the same bits there.
2. A shard is a BK-tree: the children of a node are keyed by their distance to it. By the
   triangle inequality, a search only follows the keys that are within the radius of the
   node's own distance to the fingerprint looked for. Branches that are linked to it already are
   left out, so a group of many near copies takes a few comparisons per member, not all pairs.
3. A shard above ``tree_size`` nodes is dealt over several trees. Once the links inside these are
   known, each of the trees goes to all tasks that hold fingerprints of another group than the
   shard's largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.graph import components
from vitrine.operators.joins import lookup_join
from vitrine.session import ensure_checkpoint_dir

BITS, SEED = 64, 42
#: Shingles hashed, and fingerprints searched for, at a time.
_PIECE, _SEARCHED = 1 << 16, 4096
#: Fingerprints that a shard should hold on average at most.
_CROWDED = 4000


def fingerprint(text: bytes | None, n: int = 4) -> int:
    """The SimHash of a text: each bit is that of the majority of its shingles' hashes.

    Shingles are runs of ``n`` words joined by a blank, with A-Z as a-z, and count as often as
    they occur. A text of fewer words is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(words) - n + 1, _PIECE):
        spans = zip(starts[k : min(k + _PIECE, len(words) - n + 1)], starts[k + n :])
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(words) - n + 1, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4) -> DataFrame:
    """(id, code): the fingerprint of every row as a signed integer."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x.as_py(), n) for x in batch.column(1).cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["id", "code"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, "id bigint, code bigint")


class Forest:
    """BK-trees over ``codes``, one for each number in ``trees``, that know which codes are linked.

    ``nodes`` holds positions in ``codes``, level by level. ``keys`` is 65 times the number of a node's parent
    plus its distance to it, which rises from node to node; roots have negative keys.
    """

    def __init__(self, codes: np.ndarray, trees: np.ndarray, labels: np.ndarray) -> None:
        self.codes, self.labels = codes, labels
        key, self.tree = np.unique(trees, return_inverse=True)
        key, left = self.tree - len(key), np.arange(len(codes))
        nodes, keys, self.levels = [], [], [0]
        while len(left):
            found, first, branch = np.unique(key, return_index=True, return_inverse=True)
            nodes.append(left[first])
            keys.append(found)
            distance = np.bitwise_count(codes[left] ^ codes[left[first]][branch]).astype(np.int64)
            below = np.ones(len(left), bool)
            below[first] = False
            key, left = ((self.levels[-1] + branch) * (BITS + 1) + distance)[below], left[below]
            self.levels.append(self.levels[-1] + len(first))
        self.nodes, self.keys = np.concatenate(nodes), np.concatenate(keys)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Gives the codes at ``a`` and those at ``b`` a common label, the smallest position in their group."""
        while True:
            x, y = self.labels[a], self.labels[b]
            if (x == y).all():
                return
            np.minimum.at(self.labels, np.maximum(x, y), np.minimum(x, y))
            while (self.labels != self.labels[self.labels]).any():
                self.labels = self.labels[self.labels]

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest label in the branch below each node."""
        low, high = self.labels[self.nodes], self.labels[self.nodes]
        for start, end in reversed(list(zip(self.levels[1:], self.levels[2:]))):
            parent = self.keys[start:end] // (BITS + 1)
            np.minimum.at(low, parent, low[start:end])
            np.maximum.at(high, parent, high[start:end])
        return low, high

    def search(self, wanted: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: those ``wanted``, and others of their tree within the radius and not yet linked."""
        low, high = self.ranges()
        at, pairs = self.tree[wanted], []
        while len(wanted):
            new = (low[at] != high[at]) | (low[at] != self.labels[wanted])
            wanted, at = wanted[new], at[new]
            distance = np.bitwise_count(self.codes[wanted] ^ self.codes[self.nodes[at]]).astype(np.int64)
            near = distance <= radius
            pairs.append((wanted[near], self.nodes[at[near]]))
            base = at * (BITS + 1)
            first = np.searchsorted(self.keys, base + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.keys, base + np.minimum(distance + radius, BITS), side="right") - first
            wanted = np.repeat(wanted, count)
            at = np.arange(len(wanted)) + np.repeat(first - np.cumsum(count) + count, count)
        return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (wanted, wanted)


def _link(radius: int):
    """Links each code to the first one of its group, from rows (tree, code, label) sorted by tree."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        tree, code, label = (rows.column(k).to_numpy() for k in range(3))
        position = np.arange(len(code))
        # What has the same label in the same tree is linked from the start.
        order = np.lexsort((position, label, tree))
        new = np.append(True, (np.diff(label[order]) != 0) | (np.diff(tree[order]) != 0))
        labels = np.empty_like(position)
        labels[order] = order[np.maximum.accumulate(np.where(new, position, 0))]
        forest = Forest(code.view(np.uint64), tree, labels)
        for k in range(0, len(code), _SEARCHED):
            forest.link(*forest.search(position[k : k + _SEARCHED], radius))
        linked = forest.labels != position
        return pa.RecordBatch.from_arrays(
            [pa.array(code[forest.labels[linked]]), pa.array(code[linked])], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of a tree that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column(0).to_numpy()
            if held and held[-1].column(0)[-1].as_py() != trees[0]:
                yield found(pa.Table.from_batches(held))
                held = []
            last = int(np.searchsorted(trees, trees[-1]))
            if last:
                yield found(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield found(pa.Table.from_batches(held))

    return link


def shard_masks(radius: int, codes: int) -> list[int]:
    """Bit masks of the blocks in which linked fingerprints may agree.

    More and smaller blocks give more shards of fewer fingerprints each, so their number follows that of the codes.
    """
    blocks = radius + 1
    while blocks < 2 * radius and codes >> (BITS * (blocks - radius) // blocks) > _CROWDED:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - radius)]


def link_codes(codes: DataFrame, radius: int = 4, tree_size: int = 100_000) -> DataFrame:
    """(id, label) of each code that is linked to another one: the smallest signed code of its group.

    ``codes`` has one column ``code`` of distinct signed integers.
    """
    ensure_checkpoint_dir(codes.sparkSession)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(radius, codes.count())]
    shards = codes.select("code", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask", "bits"))
    shards = shards.select("mask", F.col("code").bitwiseAND(F.col("bits")).alias("shard"), "code")

    def linked(rows: DataFrame) -> DataFrame:
        """Links within the trees of ``rows`` (mask, shard, part, other, code, label)."""
        keys = ["mask", "shard", "part", "other"]
        sorted_rows = rows.repartition(*keys).select(F.xxhash64(*keys).alias("tree"), "code", "label").sortWithinPartitions("tree")
        return sorted_rows.mapInArrow(_link(radius), "a bigint, b bigint").distinct()

    large = shards.groupBy("mask", "shard").agg(F.count("*").alias("n")).where(F.col("n") > tree_size)
    large = large.select("mask", "shard", F.ceil(F.col("n") / tree_size).cast("int").alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("code", "mask"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = shards.join(F.broadcast(large), ["mask", "shard"], "left").withColumn("part", part)
    links = linked(dealt.withColumns({"other": F.lit(0), "label": F.col("code")})).checkpoint()
    labels = components(links)
    if large.isEmpty():
        return labels

    # Codes outside the largest group of a divided shard are looked for in all of its trees.
    known = dealt.where("parts IS NOT NULL").join(labels.withColumnRenamed("id", "code"), "code", "left")
    known = known.withColumn("label", F.coalesce("label", "code"))
    sizes = known.groupBy("mask", "shard", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("mask", "shard").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    strays = known.join(F.broadcast(largest), ["mask", "shard"]).where("label != largest")
    held = strays.groupBy("mask", "shard").agg(F.ceil(F.count("*") / tree_size).cast("int").alias("others"))
    trees = known.join(F.broadcast(held), ["mask", "shard"]).withColumn("other", F.explode(F.expr("sequence(0, others - 1)")))
    other = F.pmod(F.xxhash64("code", F.lit(1)), "others").cast("int")
    looked = (
        strays.join(F.broadcast(held), ["mask", "shard"]).withColumn("other", other)
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    columns = ["mask", "shard", "part", "other", "code", "label"]
    more = linked(trees.select(columns).union(looked.select(columns)))
    return components(links.union(more).checkpoint())


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4, radius: int = 4, tree_size: int = 100_000
) -> DataFrame:
    """Fingerprint and group of every text: (id_col, fingerprint, component_id).

    ``fingerprint`` has 16 lowercase hexadecimal digits; ``component_id`` is the smallest id that can be
    reached over links between fingerprints that differ in at most ``radius`` bits. Gives one
    row per input row, repeated rows too. Null, empty and blank texts have the fingerprint zero and
    are linked like others. A row without an id takes the smallest id of its group, or null if the group
    has none. Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    codes = fingerprints(docs, id_col, text_col, n).checkpoint()
    first = codes.groupBy("code").agg(F.min("id").alias("first")).checkpoint()
    labels = link_codes(first.select("code"), radius, tree_size)
    members = first.join(labels, F.col("code") == F.col("id")).select("code", "first", "label").checkpoint()
    smallest = members.groupBy("label").agg(F.min("first").alias("smallest")).withColumnRenamed("label", "group")
    members = lookup_join(members, smallest, "label", "group", "inner").select("code", "smallest")
    groups = first.join(members, "code", "left").select(
        F.col("code").alias("key"), F.coalesce("smallest", "first").alias("component_id")).checkpoint()
    return lookup_join(codes, groups, "code", "key", "inner").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
