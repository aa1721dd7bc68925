"""Language identification by the nearest centroid.

Texts are unit vectors of hashed byte n-grams, weighed by inverse document frequency. Each
language has several centroids, clustered by cosine from a bounded sample of its labelled
texts; document frequencies come from all labelled texts. The ``MAX_LANGUAGES`` values of ``lang``
with the most texts are learned. A text gets the language of the
centroid with the largest cosine. ``is_far`` rejects that answer: the text lies farther
from the centroid than almost all texts it was made from.

NULL texts, texts without a letter, and all texts if no language was learned, are ``und``.
Repeated rows teach as often as they occur and get the same answer; of equally near centroids the
first one counts, by language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import named
from spokehouse.llm.vectors import batches_of, by_rows, gram_counts, sampled, unit

SIZE, CENTROIDS, LLOYD_STEPS = 4096, 4, 12
#: Labelled texts of each language from which its centroids are clustered.
SAMPLE_PER_LANGUAGE = 1500
#: Languages that are learned, which bounds the centroids sent to every task to 64 MB.
MAX_LANGUAGES = 1000
#: Share of a centroid's own texts that are near enough.
NEAR_SHARE = 0.999
UNKNOWN = "und"
_SPACES = np.where(np.isin(np.arange(256), [*range(65), *range(91, 97), *range(123, 128)]), 32, np.arange(256)).astype(np.uint8)


def _counts(column: pa.Array) -> np.ndarray:
    data, bounds = ta.utf8(column)
    return gram_counts(_SPACES[data], bounds, SIZE)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, texts = np.zeros(SIZE, np.int64), 0
    for batch in batches:
        for part in batches_of(batch):
            found += (_counts(part.column(0)) > 0).sum(axis=0)
            texts += len(part)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1), pa.int32()), pa.array([*found, texts], pa.int64())], ["gram", "n"])


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of each text in place of the text, so that a group's size doesn't depend on its texts' lengths."""
    for batch in batches:
        for part in batches_of(batch):
            found = _counts(part.column(0)).astype(np.int32)
            offsets = pa.array(np.arange(len(part) + 1) * SIZE, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(1), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["lang", "counts"])


def _clusters(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine that counts as near for each."""
    centers = x[:1]
    while len(centers) < min(CENTROIDS, len(x)):  # the next one starts at the text farthest from all
        centers = np.vstack([centers, x[[np.argmin((x @ centers.T).max(axis=1))]]])
    for _ in range(LLOYD_STEPS):
        nearest = (x @ centers.T).argmax(axis=1)
        centers = unit(np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centers)]))
    cosine = x @ centers.T
    own = [cosine[cosine.argmax(axis=1) == k, k] for k in range(len(centers))]
    return centers, np.array([np.quantile(c, 1 - NEAR_SHARE) if len(c) else 1.0 for c in own])


def learned(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Languages, centroids and radii, one per centroid, and the n-grams' weights, from ``key, text, lang``."""
    totals = {r.gram: r.n for r in examples.select("text").mapInArrow(_frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    weights = np.log((1 + totals.get(SIZE, 0)) / (1 + np.array([totals.get(g, 0) for g in range(SIZE)]))).astype(np.float32) + 0.1

    def fit(table: pa.Table) -> pa.Table:
        found = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("counts").chunks]).reshape(-1, SIZE)
        centers, near = _clusters(unit(np.sqrt(found.astype(np.float32)) * weights))
        lang = table.column("lang").combine_chunks().slice(0, 1).take(pa.array([0] * len(centers)))
        return pa.table({"lang": lang, "center": pa.array(list(centers.astype(np.float32)), pa.list_(pa.float32())), "near": near.astype(np.float64)})

    sizes = examples.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(MAX_LANGUAGES)
    shares = sizes.select("lang", (SAMPLE_PER_LANGUAGE / F.col("texts")).alias("share"))
    some = examples.join(F.broadcast(shares), "lang").where(sampled(F.col("key"), F.col("share")) | (F.col("share") >= 1))
    counted = some.select("text", "lang").mapInArrow(_count_rows, "lang string, counts array<int>")
    rows = counted.groupBy("lang").applyInArrow(fit, "lang string, center array<float>, near double").orderBy("lang", "center").collect()
    return [r.lang for r in rows], np.array([r.center for r in rows], np.float32).reshape(-1, SIZE), np.array([r.near for r in rows]), weights


def identified(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, learned_from, lang_pred, score, is_far`` for each document.

    Only rows where ``may_learn`` holds and the language is known teach; ``score`` is the cosine.
    """
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"), named(lang_col).cast("string").alias("lang"), F.coalesce(may_learn, F.lit(True)).alias("learned_from"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    examples = rows.where(F.col("learned_from") & F.col("lang").isNotNull() & has_letter)
    languages, centers, near, weights = learned(examples.select(F.xxhash64("doc_id", "text").alias("key"), F.lower("text").alias("text"), "lang"))
    model = docs.sparkSession.sparkContext.broadcast((centers.T.copy(), weights))

    @F.arrow_udf("struct<at:int,cosine:double>")
    def nearest(column: pa.Array) -> pa.Array:
        by_gram, w = model.value

        def compare(part: pa.Array) -> np.ndarray:
            cosine = unit(np.sqrt(_counts(part)) * w) @ by_gram
            return np.stack([cosine.argmax(axis=1), cosine.max(axis=1)], axis=1)

        best = by_rows(column, compare).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(best[:, 0].astype(np.int32)), pa.array(best[:, 1].astype(np.float64))], ["at", "cosine"])

    if not languages:
        return rows.select("doc_id", "learned_from", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("is_far"))
    names, limits = F.array(*[F.lit(x) for x in languages]), F.array(*[F.lit(float(x)) for x in near])
    found = rows.select("doc_id", "learned_from", has_letter.alias("has_letter"), nearest(F.lower("text")).alias("best"))
    return found.select(
        "doc_id",
        "learned_from",
        F.when(F.col("has_letter"), names[F.col("best.at")]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("best.cosine")))).otherwise(0.0).alias("score"),
        (~F.col("has_letter") | (F.col("best.cosine") < limits[F.col("best.at")])).alias("is_far"),
    )
