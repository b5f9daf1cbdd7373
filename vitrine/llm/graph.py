"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

_EDGE = "a bigint, b bigint"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to its smallest partner."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    links = [(x, root(x)) for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in links], pa.int64()), pa.array([r for _, r in links], pa.int64())], names=["a", "b"]
    )


def components(links: DataFrame, one_task: int = 500_000) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b): the smallest id of its component.

    Each partition first reduces its links to a forest. Then every id takes the
    smallest label among its partners and the label of its label, until nothing
    changes; labels are checkpointed in each step, so a lost executor costs one step.
    Up to ``one_task`` links are a single partition, whose forest is the answer.
    """
    ensure_checkpoint_dir(links.sparkSession)
    if links.count() <= one_task:
        tree = links.coalesce(1).mapInArrow(_forest, _EDGE)
        roots = tree.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
        return tree.toDF("id", "label").union(roots).checkpoint()
    tree = links.mapInArrow(_forest, _EDGE).checkpoint()
    both = tree.union(tree.select("b", "a")).toDF("id", "other")
    labels = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("label"))
    labels = labels.checkpoint()
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near"))
        step = labels.join(near, "id").select("id", F.col("label").alias("was"), F.least("label", "near").alias("now"))
        jump = labels.toDF("now", "jump")
        # A label may itself have a smaller label by now.
        step = step.join(jump, "now").select("id", "was", F.least("now", "jump").alias("label")).checkpoint()
        labels = step.select("id", "label")
        if step.where("label < was").isEmpty():
            return labels
