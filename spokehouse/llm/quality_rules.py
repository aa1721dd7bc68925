"""Quality rules as weak supervision.

Every rule looks at one trait of a document and votes good in its normal range, bad outside
it, and abstains between the two. No rule has a veto: expectation maximisation estimates
from all documents how often each rule casts each vote on good and on bad ones, and the votes
together, weighed by that, give the probability that a document is good. A rule that often
rejects what all others accept loses its weight. Documents enter the estimate as counts of
vote patterns, of which there are at most 3 to the number of rules, whatever the size of the
corpus.

NULL and empty texts have no words: all counts are 0 and the base check fails. Repeated rows
are judged, and count in the estimate, as often as they occur. A document whose probability
equals the threshold is kept. An empty table gives an empty result.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tables import BLANKS, kept, named

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
EM_STEPS = 50
#: How likely a rule votes bad, abstains or votes good before any vote is counted, on good and on bad
#: documents: most faults are rare, and a bad document has few of them.
PRIOR_GOOD, PRIOR_BAD = (0.002, 0.098, 0.9), (0.25, 0.15, 0.6)
#: How many documents that belief weighs for each one that is there.
PRIOR_SHARE = 1.0


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Sorting the windows' hashes with their positions brings equal ones together. Each
    repeated window then adds the words that the repeated one before it didn't cover.
    """
    sorted_ = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(all_: Column) -> Column:
        twin = lambda w, i: F.coalesce(F.get(all_, i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(all_, i + 1)["h"] == w["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(all_, twin), lambda w: w["i"]))

    covered = lambda at: F.aggregate(
        at,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda s, i: F.struct(i.alias("last"), (s.words + F.least(F.lit(3), i - s.last)).alias("words")),
    )["words"]
    # one-element arrays bind the sorted windows and the positions, which are used several times
    bound = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return bound(sorted_, lambda all_: covered(positions(all_)))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and, as longs, the words and what the rules count in each text.

    ``word_chars``: code points in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``:
    words in 3-word windows found twice or more. ``n_capitals``: upper-case letters.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    split = docs.select(
        named(id_col).alias("doc_id"),
        F.array_remove(F.split(text, f"[{BLANKS}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    windows = F.when(F.col("n_words") > 2, F.transform(F.sequence(F.lit(0), F.col("n_words") - 3), window)).otherwise(F.expr("cast(array() as array<bigint>)"))
    counted = hashed.select("doc_id", *COUNTS[:4], "n_capitals", windows.alias("windows"))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0)
    return counted.select("doc_id", *[F.col(c).cast("long") for c in COUNTS[:4]], repeats.cast("long").alias("n_repeat_words"), F.col("n_capitals").cast("long"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    good_and_bad = {
        "length": (words >= 2 * MIN_WORDS, words < MIN_WORDS),
        "word_length": ((chars >= 3 * words) & (chars <= 9 * words), (chars < 2 * words) | (chars > 15 * words)),
        "symbols": (F.col("n_symbols") < 0.02 * words, F.col("n_symbols") > 0.1 * words),
        "same_lines": (F.col("n_dup_lines") == 0, 40 * F.col("n_dup_lines") > words),
        "repetition": (F.col("n_repeat_words") < 0.1 * words, F.col("n_repeat_words") > 0.4 * words),
        "capitals": (F.col("n_capitals") < 0.1 * chars, F.col("n_capitals") > 0.4 * chars),
    }
    return {name: F.when(bad, -1).when(good, 1).otherwise(0) for name, (good, bad) in good_and_bad.items()}


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """The probability that a document is good for each vote pattern, from the patterns and their numbers of documents.

    Both classes count as equally likely.
    """
    rules = range(len(patterns[0][0])) if patterns else range(0)
    weight = max(1.0, PRIOR_SHARE * sum(n for _, n in patterns))
    casts = [[dict(zip((-1, 0, 1), prior, strict=True)) for _ in rules] for prior in (PRIOR_BAD, PRIOR_GOOD)]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(EM_STEPS):
        for pattern, _n in patterns:
            bad, good = (prod(cast[r][vote] for r, vote in enumerate(pattern)) for cast in casts)
            chance[pattern] = good / (good + bad)
        for is_good, prior in enumerate((PRIOR_BAD, PRIOR_GOOD)):
            members = [(p, n * (chance[p] if is_good else 1 - chance[p])) for p, n in patterns]
            total = sum(n for _, n in members)
            for r in rules:
                for vote, share in zip((-1, 0, 1), prior, strict=True):
                    casts[is_good][r][vote] = (sum(n for p, n in members if p[r] == vote) + weight * share) / (total + weight)
    return chance


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``p_good`` for each document."""
    counted = kept(text_counts(docs, id_col, text_col), "text_counts")
    rules = votes()
    voted = counted.withColumn("votes", F.concat_ws(",", *[v.cast("string") for v in rules.values()]))
    patterns = [(tuple(map(int, r.votes.split(","))), r.n) for r in voted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()]
    chances = estimate(patterns)
    known = ";".join(f"{','.join(map(str, p))}:{chance!r}" for p, chance in chances.items())
    good = F.element_at(F.str_to_map(F.lit(known), F.lit(";"), F.lit(":")), F.col("votes")).cast("double")
    judged = voted.withColumn("p_good", good).withColumn("base_failed", base_failed())
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("p_good") >= threshold)).alias("kept"), "p_good")
