"""Toxicity scores from class-conditional Kneser-Ney models.

Two models give the probability of a word, one in toxic and one in ordinary texts. Both
discount what they have counted by a constant and give the freed mass to a distribution
that they share: Kneser-Ney's continuation counts, the number of different contexts in
which a word occurs, here documents, taken over the whole corpus. A word whose presence in
toxic and ordinary documents differs by no more than chance takes its probability from the
shared distribution alone, in both models. So a rare word that neither class knows well
says nothing.

After some words the models know what follows: two words in a row have a count of their own if
toxic texts hold them more often than either word explains. So harmless words can make a toxic
phrase. All other words after the first one back off to their single probabilities, with
the mass that the counted pairs leave. A text's score compares its two log-likelihoods per word
and turns the difference into a probability by a logistic curve.

The shared counts cover all documents and every word of its own, by a 64-bit hash. Only words and
pairs whose classes differ by more than chance are broadcast, with their weights. Pairs are looked for in
labelled texts alone, and only those in enough toxic ones are sent out to be counted in the ordinary
ones: eight bytes each, fewer than the words of at most ``LABEL_SAMPLE`` texts. The classes are learned from a bounded sample of the
labels, so that texts need no shuffle: one part is counted by class, and the curve is fitted to a bounded sample of the other part, whose words the models don't know.

Texts without words (NULL, empty) get the score of an even comparison. Without labelled
documents of both classes nothing can be told and every score is 0. If they don't suffice to
fit the curve too, a fixed one is used. Repeated rows are scored one by one and count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import kept, named
from spokehouse.llm.vectors import by_rows, sampled

DISCOUNT = 0.75
#: A word's classes differ by more than chance if the log-likelihood ratio statistic of its documents
#: exceeds what the luckiest of all words would reach by at least this.
EVIDENCE = 3.0
#: Labels that are used, which bounds their broadcast, and labelled documents to which the logistic curve is fitted.
LABEL_SAMPLE, CURVE_SAMPLE = 100_000, 20_000
THRESHOLD = 0.7
#: Differences per word up to about this enter the curve as they are, larger ones by their logarithm:
#: one toxic word in a few hundred says nearly as much as one in ten.
LINEAR_UP_TO = 0.005
#: Slope and intercept of the curve if no labels of both classes are left to fit it.
FIXED_CURVE = (1.0, -1.0)
#: Words are runs of letters and digits; all other ASCII characters separate them.
_INSIDE = ta.separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = ta.words(*ta.utf8(column), _INSIDE)
    return words.view(np.int64), bounds


COUNTS = ["ordinary", "toxic", "ordinary_documents", "toxic_documents", "documents"]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a run of texts: its occurrences and documents by class, and all its documents."""
    texts = np.zeros(2, np.int64)
    for batch in ta.runs(batches, 0):
        words, bounds = _words(batch.column(0))
        kind = batch.column(1).to_numpy()
        types, word = np.unique(words, return_inverse=True)
        n = len(types)
        once = np.unique(np.repeat(np.arange(len(batch)), np.diff(bounds)) * n + word)
        document, once = once // max(n, 1), once % max(n, 1)
        of_word = np.repeat(kind, np.diff(bounds))
        found = [np.bincount(w[k == c], minlength=n) for w, k in ((word, of_word), (once, kind[document])) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(types), *[pa.array(f) for f in (*found, np.bincount(once, minlength=n))]], ["word", *COUNTS])
        texts += [(kind == c).sum() for c in (0, 1)]
    # the row without a word holds the number of texts of each class
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), *[pa.array([n], pa.int64()) for n in (0, 0, *texts, 0)]], ["word", *COUNTS])


def _pairs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each two words in a row of the same text, and the position of the second one."""
    follows = np.ones(len(words) + 1, bool)
    follows[bounds] = False
    at = np.flatnonzero(follows[: len(words)])
    first, second = words.view(np.uint64)[at - 1], words.view(np.uint64)[at]
    return ta.mixed(ta.mixed(first) + second).view(np.int64), at


def _pairs_of(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``pair, first, second, n, documents`` for the pairs of words in ``text``, or for the wanted ones (sorted)."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.runs(batches, 0):
            words, bounds = _words(batch.column(0))
            pairs, at = _pairs(words, bounds)
            if sent.value is not None:
                known = _found(pairs, sent.value)
                pairs, at = pairs[known], at[known]
            types, example, pair = np.unique(pairs, return_index=True, return_inverse=True)
            n, text = max(len(types), 1), np.searchsorted(bounds, at, "right")
            once = np.unique(text * n + pair) % n
            counts = [np.bincount(x, minlength=len(types))[: len(types)] for x in (pair, once)]
            example = at[example]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (types, words[example - 1], words[example], *counts)], ["pair", "first", "second", "n", "documents"])

    by_run = texts.select("text").mapInArrow(count, "pair long, first long, second long, n long, documents long")
    return by_run.groupBy("pair").agg(F.min("first").alias("first"), F.min("second").alias("second"), F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _surprise(toxic: Column, ordinary: Column, share: Column) -> Column:
    """The log-likelihood ratio statistic of documents by class, where ``share`` of them should be toxic."""

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, 2 * n * F.log(n / ((toxic + ordinary) * expected))).otherwise(0.0)

    return part(toxic, share) + part(ordinary, 1 - share)


Weights = tuple[np.ndarray, np.ndarray]
_NOTHING: Weights = (np.zeros(0, np.int64), np.zeros(0, np.float32))


def learned(texts: DataFrame) -> tuple[Weights, Weights, Weights] | None:
    """What toxic texts use more or less often than ordinary ones, as sorted hashes and the logs of the ratios.

    For single words, for pairs of words, and for any other word after the first one of such a pair.
    ``texts`` has ``text`` and ``kind`` (1 toxic, 0 ordinary, -1 not labelled).
    """
    by_run = texts.select("text", "kind").mapInArrow(_counts, "word long, " + ", ".join(f"{c} long" for c in COUNTS))
    counts = kept(by_run.groupBy("word").agg(*[F.sum(c).alias(c) for c in COUNTS]), "word_counts")
    texts_of = counts.where("word is null").first()
    words = counts.where("word is not null")
    total = words.agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in COUNTS[:2]], F.count("*").alias("types")).first()
    if not total.toxic or not total.ordinary:
        return None
    share = texts_of.toxic_documents / (texts_of.toxic_documents + texts_of.ordinary_documents)
    shared = (F.col("documents") + 1) / float(total.documents + total.types)
    is_telling = _surprise(F.col("toxic_documents"), F.col("ordinary_documents"), F.lit(share)) > 2 * float(np.log(total.types)) + EVIDENCE

    def probability(kind: str) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / float(total[kind]) + total[f"{kind}_freed"] / total[kind] * shared
        return F.when(is_telling, own).otherwise(shared)

    table = words.where(is_telling).select("word", F.log(probability("toxic") / probability("ordinary")).cast("float").alias("weight")).toArrow().sort_by("word")
    known = words.where("toxic > 0").select("word", *COUNTS[:4], probability("toxic").alias("p_toxic"), probability("ordinary").alias("p_ordinary"))
    return (table.column("word").to_numpy(), table.column("weight").to_numpy()), *_phrases(texts, known, share)


def _phrases(texts: DataFrame, words: DataFrame, share: float) -> tuple[Weights, Weights]:
    """The weights of pairs that toxic texts hold more often than their words explain, and of what else follows their first words."""
    toxic = kept(_pairs_of(texts.where("kind = 1")), "toxic_pairs")
    enough = 2 * float(np.log(max(toxic.count(), 1))) + EVIDENCE
    of_first = words.select(F.col("word").alias("first"), F.col("toxic").alias("first_toxic"), F.col("ordinary").alias("first_ordinary"), _toxic_share().alias("first_share"))
    of_second = words.select(F.col("word").alias("second"), "p_toxic", "p_ordinary", _toxic_share().alias("second_share"))
    expected = F.greatest(F.lit(share), "first_share", "second_share")
    # what ordinary texts hold can only lower the evidence, so pairs that fail without it are out
    frequent = toxic.where(_surprise(F.col("documents"), F.lit(0), F.lit(share)) > enough)
    possible = frequent.join(of_first, "first").join(of_second, "second").withColumn("share", expected)
    possible = kept(possible.where(_surprise(F.col("documents"), F.lit(0), F.col("share")) > enough), "possible_phrases")
    wanted = np.sort(possible.select("pair").toArrow().column("pair").to_numpy())
    if len(wanted) == 0:
        return _NOTHING, _NOTHING
    ordinary = _pairs_of(texts.where("kind = 0"), wanted).select("pair", F.col("n").alias("n_ordinary"), F.col("documents").alias("ordinary_documents"))
    both = possible.join(ordinary, "pair", "left").fillna(0, ["n_ordinary", "ordinary_documents"])
    more = F.col("documents") > F.col("share") * (F.col("documents") + F.col("ordinary_documents"))
    phrases = both.where(more & (_surprise(F.col("documents"), F.col("ordinary_documents"), F.col("share")) > enough)).toArrow().sort_by("pair")
    value = {name: phrases.column(name).to_numpy() for name in phrases.column_names}
    firsts, example, first = np.unique(value["first"], return_index=True, return_inverse=True)
    after, pair = np.zeros(len(firsts)), np.zeros(len(first))
    for kind, n, sign in (("toxic", "n", 1), ("ordinary", "n_ordinary", -1)):
        times = np.maximum(value[f"first_{kind}"], 1)  # a first word that a class doesn't know leaves all to single words
        own = np.maximum(value[n] - DISCOUNT, 0) / times
        left = 1 - np.bincount(first, own, len(firsts))
        after += sign * np.log(left)
        pair += sign * np.log(own + left[first] * value[f"p_{kind}"])
    return (value["pair"], pair.astype(np.float32)), (firsts, after.astype(np.float32))


def _toxic_share() -> Column:
    return F.col("toxic_documents") / (F.col("toxic_documents") + F.col("ordinary_documents"))


def _found(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the known ones, which are sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def weights_of(words: np.ndarray, telling: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each word; 0 for words that aren't telling."""
    if len(telling) == 0:
        return np.zeros(len(words), np.float32)
    at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    return np.where(telling[at] == words, weights[at], np.float32(0))


def text_weights(column: pa.Array, model: tuple[Weights, Weights, Weights]) -> np.ndarray:
    """How much likelier toxic texts are to hold each text's words, as a log per word."""
    single, phrases, after = model
    words, bounds = _words(column)
    each = weights_of(words, *single).astype(np.float64)
    if len(phrases[0]) and len(words):
        pairs, at = _pairs(words, bounds)
        is_phrase = _found(pairs, phrases[0])
        each[at] = np.where(is_phrase, weights_of(pairs, *phrases), each[at] + weights_of(words[at - 1], *after))
    sums = np.concatenate([[0.0], np.cumsum(each)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def logistic_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of ``P(y = 1 | x)``, with a slight pull to 0, by Newton's method."""
    if not 0 < y.sum() < len(y):
        return FIXED_CURVE
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def scored(docs: DataFrame, labels: DataFrame, may_learn: Column, count_share: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, learned_from, score, predicted`` for each document.

    ``labels`` has ``doc_id, toxic``. Only labels of rows where ``may_learn`` holds are
    used; those where ``count_share`` holds too are counted, the others fit the curve.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("known_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    rate = min(1.0, LABEL_SAMPLE / max(1, known.count()))
    known = kept(known.where(sampled(F.col("known_id"), F.lit(rate))), "toxic_labels")
    rows = docs.select(
        named(id_col).alias("doc_id"), F.lower(named(text_col)).alias("text"), F.coalesce(may_learn, F.lit(True)).alias("learned_from"), F.coalesce(count_share, F.lit(True)).alias("counted")
    )
    labelled = rows.join(F.broadcast(known), rows.doc_id == known.known_id, "left")
    kind = F.when(F.col("learned_from") & F.col("counted") & F.col("toxic").isNotNull(), F.col("toxic")).otherwise(-1)
    weights = learned(labelled.withColumn("kind", kind))
    if weights is None:
        return rows.select("doc_id", "learned_from", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def difference(column: pa.Array) -> pa.Array:
        return pa.array(by_rows(column, lambda part: np.arcsinh(text_weights(part, model.value) / LINEAR_UP_TO)), pa.float64())

    compared = kept(rows.select("doc_id", "learned_from", "counted", difference("text").alias("difference")), "differences")
    fit = compared.where("learned_from and not counted").join(F.broadcast(known), compared.doc_id == known.known_id)
    size = fit.count()
    sample = fit.where(sampled(F.col("doc_id"), F.lit(min(1.0, CURVE_SAMPLE / max(1, size))))).select("difference", "toxic").toArrow()
    slope, intercept = logistic_curve(sample.column("difference").to_numpy(), sample.column("toxic").to_numpy())
    score = 1 / (1 + F.exp(-(F.col("difference") * slope + intercept)))
    return compared.select("doc_id", "learned_from", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
