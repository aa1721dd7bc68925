"""A quality classifier by ordinal regression on graded ratings.

The cumulative-link model has one weight for each hashed feature of a text, shared by all
grades, and ordered thresholds: a grade of at least ``k`` has the probability
``sigmoid(weights * text - threshold k)``. That gives an expected grade, and the tail
probability by which documents are selected. Features are byte n-grams of the whole text,
with letter case and symbols, and how much of it repeats itself.

The model is fitted to a bounded sample of the rated documents. NULL and empty texts have
no features and get what the thresholds alone say. Without ratings of two different
grades there is no model, and every document is selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import kept, named, unpacked, whole_row
from spokehouse.llm.vectors import by_rows, gram_counts, sampled, unit

SIZE = 2048
#: Rated documents that the model is fitted to.
SAMPLE = 8000
FIT_STEPS, RATE, PULL = 400, 0.05, 1e-4
#: Least probability of the selected grade or better.
SELECT = 0.5
_INSIDE = ta.separators(ta.BLANK_BYTES)


def features(column: pa.Array) -> np.ndarray:
    """``SIZE`` n-gram features at length 1, then the shares of words that repeat the word before and of repeated 3-word runs."""
    data, bounds = ta.utf8(column)
    grams = unit(np.sqrt(gram_counts(data, bounds, SIZE)))
    words, rows = ta.words(data, bounds, _INSIDE)
    n = np.maximum(np.diff(rows), 1)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    same = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    stutter = np.bincount(row[same], minlength=len(column)) / n
    repeated = np.zeros(len(column))
    for i in range(len(column)):
        w = words[rows[i] : rows[i + 1]]
        if len(w) > 2:
            runs = w[:-2] * np.uint64(3) + w[1:-1] * np.uint64(5) + w[2:] * np.uint64(7)
            repeated[i] = 1 - len(np.unique(runs)) / len(runs)
    return np.column_stack([grams, stutter, repeated]).astype(np.float32)


def fit_grades(x: np.ndarray, grade: np.ndarray, steps: int = FIT_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for grades 0, 1, ... by gradient steps of adaptive size."""
    levels = np.arange(1, grade.max() + 1)
    above = (grade[:, None] >= levels).astype(np.float32)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    value = np.concatenate([np.zeros(x.shape[1]), np.log((1 - share) / share)]).astype(np.float32)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        w, at = value[: x.shape[1]], value[x.shape[1] :]
        wrong = 1 / (1 + np.exp(-np.clip((x @ w)[:, None] - at, -30, 30))) - above
        slope = np.concatenate([x.T @ wrong.sum(axis=1) / len(x) + PULL * w, -wrong.mean(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        value[x.shape[1] :] = np.maximum.accumulate(value[x.shape[1] :])
    return value[: x.shape[1]], value[x.shape[1] :]


def grades(labels: DataFrame) -> DataFrame:
    """``known_id, grade``: 0 poor, 1 good but toxic, 2 good. Of several ratings the lowest counts."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("known_id")).agg(F.min(grade).alias("grade"))


def fitted(docs: DataFrame, rated: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The model from the documents rated in ``known_id, grade``."""
    rate = SAMPLE / max(1, rated.count())
    some = kept(rated.where(sampled(F.col("known_id"), F.lit(min(rate, 1.0)))), "ratings")

    @F.arrow_udf("array<float>")
    def vector(column: pa.Array) -> pa.Array:
        return pa.array(list(by_rows(column, features)), pa.list_(pa.float32()))

    texts = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    rows = texts.join(F.broadcast(some), F.col("doc_id") == F.col("known_id")).select("grade", vector("text").alias("x")).toArrow()
    grade = rows.column("grade").to_numpy()
    if len(np.unique(grade)) < 2:
        return None
    return fit_grades(rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(grade), -1), grade)


def graded(docs: DataFrame, rated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns as a struct), ``tails`` (the probability of each grade from 1 on, or better) and ``expected_grade``."""
    model = fitted(docs, rated, id_col, text_col)
    rows = docs.select(whole_row(docs).alias("row"), named(text_col).alias("text"))
    if model is None:
        return rows.select("row", F.array(F.lit(1.0)).alias("tails"), F.lit(None).cast("double").alias("expected_grade"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def tails(column: pa.Array) -> pa.Array:
        weights, thresholds = shared.value
        score = by_rows(column, lambda part: features(part) @ weights)
        return pa.array(list(1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)).astype(np.float64))), pa.list_(pa.float64()))

    found = rows.select("row", tails("text").alias("tails"))
    return found.withColumn("expected_grade", F.aggregate("tails", F.lit(0.0), lambda total, p: total + p))


def selected(grade: int = 1) -> Column:
    """Whether a graded document probably has this grade or a better one."""
    return F.element_at("tails", grade) >= SELECT


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The selected rows of ``docs``, with their own columns."""
    return unpacked(graded(docs, grades(labels), id_col, text_col).where(selected()), "row", docs.columns)
