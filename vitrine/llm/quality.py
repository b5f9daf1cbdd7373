"""Quality grades of texts from an ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.hashing import texts, word_hashes
from vitrine.llm.toxicity import sample_labelled

DIMENSIONS = 2048
_PIECE = 1 << 20
#: Bytes to classes of characters: lower case, upper case, digits, other letters, line
#: breaks and blanks; every other sign is a class of its own.
_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[0x61:0x7B] = 1
_CLASS[0x41:0x5B] = 2
_CLASS[0x30:0x3A] = 3
_CLASS[0x80:] = 1
_CLASS[[0x0A, 0x0D]] = 4
_CLASS[[0x20, 0x09]] = 5


def features(text: np.ndarray) -> np.ndarray:
    """A unit vector of hashed runs of four character classes over the whole text.

    It shows how a text is written (signs after words, capitals, tables, short lines)
    rather than what it is about. Counts are damped by their square root. The last value
    is the share of words that repeat the word before.
    """
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(text), _PIECE):
        c = _CLASS[text[start : start + _PIECE + 3]]
        if len(c) > 3:
            code = ((c[:-3] * 131 + c[1:-2]) * 131 + c[2:-1]) * 131 + c[3:]
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
    damped = np.sqrt(counts)
    words, _ = word_hashes(text)
    repeated = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
    return np.append(damped / max(1.0, np.linalg.norm(damped)), repeated).astype(np.float32)


@dataclass
class GradeModel:
    """P(grade > k) = sigmoid(weights . features - thresholds[k]) for ordered grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or a better one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights.astype(x.dtype))[:, None], -30, 30)))

    def expected(self, x: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.tails(x) @ np.diff(self.grades)


def fit_grades(x: np.ndarray, ratings: np.ndarray, steps: int = 300, rate: float = 0.5, l2: float = 1e-5) -> GradeModel:
    """Maximum likelihood by gradient steps with a rate per coordinate.

    The thresholds are a start and positive gaps, so they stay in order.
    """
    grades = np.unique(ratings)
    rank = np.searchsorted(grades, ratings)
    rows = np.arange(len(x))
    w, first, gaps = np.zeros(x.shape[1]), np.zeros(1), np.zeros(max(0, len(grades) - 2))
    seen = [np.full(p.shape, 1e-8) for p in (w, first, gaps)]
    for _ in range(steps if len(grades) > 1 else 0):
        thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        tail = 1 / (1 + np.exp(np.clip(thresholds - (x @ w.astype(x.dtype))[:, None], -30, 30)))
        full = np.concatenate([np.ones((len(x), 1)), tail, np.zeros((len(x), 1))], axis=1)
        slope = full * (1 - full)
        p = np.maximum(full[rows, rank] - full[rows, rank + 1], 1e-12)
        upper, lower = slope[rows, rank] / p, slope[rows, rank + 1] / p
        score = lower - upper  # of the negative log likelihood, by w . x
        at = np.zeros(len(grades) + 1)
        np.add.at(at, rank, upper)
        np.add.at(at, rank + 1, -lower)
        by_threshold = at[1:-1] / len(x)
        steps_down = (score.astype(x.dtype) @ x / len(x) + l2 * w, by_threshold.sum(keepdims=True),
                      np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps))
        for parameter, g, s in zip((w, first, gaps), steps_down, seen):
            s += g * g
            parameter -= rate * g / np.sqrt(s)
    thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])[: len(grades) - 1]
    return GradeModel(grades, w, thresholds)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    x, ratings = [], []
    for batch in batches:
        x += [features(t) for t in texts(batch.column(0))]
        ratings += batch.column(1).to_pylist()
    if x:
        model = fit_grades(np.stack(x), np.array(ratings, float))
        parts = [pa.array([list(p)], pa.list_(pa.float64())) for p in (model.grades, model.weights, model.thresholds)]
        yield pa.RecordBatch.from_arrays(parts, names=["grades", "weights", "thresholds"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rating_col: str = "quality", most: int = 10_000) -> GradeModel:
    """A model of the ratings, from a sample of about ``most`` of the rated documents.

    Rows without a rating or a document are left out. Without any, or with a single
    grade, every text is of that grade (0 if there is none).
    """
    sample = sample_labelled(docs, labels, id_col, text_col, F.col(rating_col), most)
    found = sample.mapInArrow(_fit, "grades array<double>, weights array<double>, thresholds array<double>").first()
    if found is None:
        return GradeModel(np.zeros(1), np.zeros(DIMENSIONS + 1), np.zeros(0))
    return GradeModel(*(np.array(p) for p in found))


def _predict(shared) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: GradeModel = shared.value
        for batch in batches:
            rows = [features(t) for t in texts(batch.column(batch.num_columns - 1))]
            x = np.stack(rows) if rows else np.zeros((0, DIMENSIONS + 1), np.float32)
            tails = model.tails(x)
            top = tails[:, -1] if tails.shape[1] else np.ones(len(x))
            names = [*batch.schema.names, "expected_grade", "top_probability"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.expected(x)), pa.array(top)], names=names)

    return predict


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, expected_grade, top_probability) of every row, from its whole text.

    ``top_probability`` is that of the best grade. Null and empty texts are graded by the
    thresholds alone. Repeated rows are graded one by one; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string, expected_grade double, top_probability double"
    return rows.mapInArrow(_predict(shared), schema).select(F.col("id").alias(id_col), "expected_grade", "top_probability")


def keep_good(docs: DataFrame, model: GradeModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose best grade has a probability of ``least``."""
    columns = {f"c{k}": F.col(c) for k, c in enumerate(docs.columns) if c != text_col}
    rows = docs.select(*[c.alias(k) for k, c in columns.items()], F.col(text_col).alias("text"))
    found = [T.StructField(name, T.DoubleType()) for name in ("expected_grade", "top_probability")]
    schema = T.StructType([*rows.schema.fields, *found])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = rows.mapInArrow(_predict(shared), schema).where(F.col("top_probability") >= least)
    back = dict(zip([c for c in docs.columns if c != text_col], columns)) | {text_col: "text"}
    return kept.select(*[F.col(back[c]).alias(c) for c in docs.columns])
