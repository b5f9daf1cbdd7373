"""Toxicity scores from a sparse logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import NON_WORD, combine, distinct, texts, word_and_stem_hashes

#: Offsets of the words in a feature: single words, pairs, and pairs with words between.
GRAMS = ((0,), (0, 1), (0, 2), (0, 3))
#: First bytes of a word that count as a feature too, as insults come in many inflections.
STEMS = (4, 5, 6, 7, 8)
DIMENSIONS = 1 << 22


def features(text: np.ndarray) -> np.ndarray:
    """Hashed n-grams, skip-grams and stems of a whole text, each once, after a constant one."""
    words, *stems = word_and_stem_hashes(text, NON_WORD, STEMS)
    grams = np.concatenate([*[combine(words, len(g), g) for g in GRAMS], *stems])
    return np.concatenate([[0], distinct(grams % np.uint64(DIMENSIONS - 1)).astype(np.int64) + 1])


@dataclass
class FtrlModel:
    """Follow-the-regularised-leader logistic regression with a learning rate per coordinate.

    ``l1`` keeps weights at exactly zero until a feature has gathered evidence, so the
    weights to broadcast are few.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: float) -> None:
        w = self.weights(at)
        gradient = sigmoid(w.sum()) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _fit(epochs: int) -> Callable:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip((features(t).astype(np.int32) for t in texts(batch.column(0))), batch.column(1).to_pylist())
        order, model = np.random.default_rng(0), FtrlModel()
        for _ in range(epochs):
            for k in order.permutation(len(rows)):
                model.learn(*rows[k])
        used = np.flatnonzero(model.z)
        w = model.weights(used)
        yield pa.RecordBatch.from_arrays([pa.array(used[w != 0]), pa.array(w[w != 0])], names=["feature", "weight"])

    return fit


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: Column, most: int) -> DataFrame:
    """About ``most`` rows (text, label) of the labelled documents, chosen by a hash of the id.

    The sample is one partition in a fixed order, so a task that runs again learns the
    same model.
    """
    known = labels.select(F.col(id_col).alias("id"), label.cast("double").alias("label")).dropna()
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < round(share * 1_000_000))
    texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts_of.join(F.broadcast(chosen), "id")
    return rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "label", "text").select("text", "label")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = 20_000, epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of the model, in order of the features.

    Learns from a sample of about ``most`` of the labelled rows; rows without a label or a
    document are left out. Without any labels all weights are zero.
    """
    sample = sample_labelled(docs, labels, id_col, text_col, F.col(label_col), most)
    weights = sample.mapInArrow(_fit(epochs), "feature bigint, weight double").toPandas().sort_values("feature")
    return weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(float)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) of every row: the probability that its whole text is toxic.

    Null and empty texts get the score of a text without words. Repeated rows are scored
    one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, w = shared.value
        dense = np.zeros(DIMENSIONS, np.float32)
        dense[used] = w
        for batch in batches:
            scores = pa.array((sigmoid(dense[features(t)].sum(dtype=float)) for t in texts(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
