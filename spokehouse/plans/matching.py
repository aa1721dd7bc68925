"""People who are registered more than once, found without a common id."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.session import scratch_path

ATTRIBUTES = ["country", "gender", "marital_status"]
UNKNOWN = "n/a"
#: Levels of how names and birth dates agree, and how likely records of one person or of two are to show each before the data tells.
IDENTITY = ["all equal", "initial only", "a year apart", "other"]
ONE_PERSON, TWO_PEOPLE = [0.40, 0.25, 0.25, 0.10], [0.05, 0.05, 0.10, 0.80]
#: Pairs that this first guess, and that of the attributes, weigh as much as.
PRIOR_PAIRS = 20.0
STEPS = 200


def _agreement(a: Column, b: Column) -> Column:
    """1 if equal, 0 if different, -1 if one is unknown."""
    known = F.coalesce(a != UNKNOWN, F.lit(False)) & F.coalesce(b != UNKNOWN, F.lit(False))
    return F.when(known, (a == b).cast("int")).otherwise(-1)


def _compared(records: DataFrame) -> DataFrame:
    """Pairs that agree in last name and either in initial and birth date, or in first name and birthday, with their agreement."""
    clean = records.select(
        "customer_id",
        F.lower(F.trim("first_name")).alias("first"),
        F.lower(F.trim("last_name")).alias("last"),
        "birth_date",
        *[F.lower(F.trim(c)).alias(c) for c in ATTRIBUTES],
    ).where("first <> '' and last <> '' and birth_date is not null and customer_id is not null")
    birthday = F.least(F.date_format("birth_date", "MMdd"), F.when(F.month("birth_date") == 2, "0228").otherwise("9999"))
    blocks = F.array(
        F.struct(F.lit(0).alias("way"), F.substring("first", 1, 1).alias("name"), F.date_format("birth_date", "yyyyMMdd").alias("born")),
        F.struct(F.lit(1).alias("way"), F.col("first").alias("name"), birthday.alias("born")),
    )
    keyed = clean.select(F.struct(*clean.columns).alias("r"), "last", F.inline(blocks))
    a, b = keyed.withColumnRenamed("r", "a"), keyed.withColumnRenamed("r", "b")
    pairs = a.join(b, ["last", "way", "name", "born"]).where("a.customer_id < b.customer_id")
    # pairs that meet both ways count once
    pairs = pairs.where("way = 0 or a.birth_date <> b.birth_date")
    same_name = F.col("a.first") == F.col("b.first")
    initial = F.least(F.length("a.first"), F.length("b.first")) == 1
    apart = F.abs(F.months_between("a.birth_date", "b.birth_date"))
    identity = F.when(same_name & (F.col("way") == 0), 0).when(initial & ~same_name, 1).when(same_name & (apart == 12), 2).otherwise(3)
    return pairs.select(
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
        identity.alias("identity"),
        *[_agreement(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in ATTRIBUTES],
    )


def match_probabilities(identity: np.ndarray, agree: np.ndarray, pairs: np.ndarray, by_chance: Sequence[float]) -> np.ndarray:
    """For each pattern of agreement, the probability that it is one person, by expectation-maximisation.

    ``identity`` holds levels, ``agree`` one column per attribute (1, 0, -1 unknown), ``pairs`` how
    many pairs show the pattern, and ``by_chance`` how often two people agree in each attribute.
    """
    chance = np.clip(np.array(by_chance), 0.01, 0.99)
    one, two = np.array(ONE_PERSON), np.array(TWO_PEOPLE)
    same, share = np.full(agree.shape[1], 0.95), 0.5

    def likelihood(levels: np.ndarray, equal: np.ndarray) -> np.ndarray:
        return levels[identity] * np.where(agree == 1, equal, np.where(agree == 0, 1 - equal, 1.0)).prod(axis=1)

    for _ in range(STEPS):
        p = share * likelihood(one, same)
        p = p / (p + (1 - share) * likelihood(two, chance))
        matched, other = pairs * p, pairs * (1 - p)
        one, two = (
            (np.bincount(identity, w, len(IDENTITY)) + PRIOR_PAIRS * np.array(first)) / (w.sum() + PRIOR_PAIRS)
            for w, first in ((matched, ONE_PERSON), (other, TWO_PEOPLE))
        )
        same = ((agree == 1).T @ matched + 0.95 * PRIOR_PAIRS) / ((agree >= 0).T @ matched + PRIOR_PAIRS)
        share = (matched.sum() + PRIOR_PAIRS / 2) / (pairs.sum() + PRIOR_PAIRS)
    return p


def duplicate_customers(records: DataFrame, least: float = 0.5) -> DataFrame:
    """``customer_id_a, customer_id_b, probability`` for pairs of records that are probably one person.

    ``records`` has ``customer_id, first_name, last_name, birth_date, country, gender,
    marital_status``. Names are compared without regard to case; a first name may be only an
    initial, or the birth date a year off. Records without names or birth date match nothing.
    """
    spark = records.sparkSession
    path = scratch_path(spark, "compared_customers")
    _compared(records).write.parquet(path)
    compared = spark.read.parquet(path)
    by_chance = []
    for c in ATTRIBUTES:
        counts = records.where(F.lower(F.trim(c)) != UNKNOWN).groupBy(F.lower(F.trim(c))).agg(F.count("*").cast("double").alias("n"))
        by_chance.append(counts.agg(F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).first()[0] or 0.5)
    # at most one row for each of the few patterns
    patterns = compared.groupBy("identity", *ATTRIBUTES).agg(F.count("*").alias("pairs")).toPandas()
    if patterns.empty:
        return compared.select("customer_id_a", "customer_id_b", F.lit(1.0).alias("probability"))
    patterns["probability"] = match_probabilities(
        patterns["identity"].to_numpy(), patterns[ATTRIBUTES].to_numpy(), patterns["pairs"].to_numpy(float), by_chance
    )
    judged = F.broadcast(spark.createDataFrame(patterns.drop(columns="pairs")))
    return compared.join(judged, ["identity", *ATTRIBUTES]).where(F.col("probability") >= least).select("customer_id_a", "customer_id_b", "probability")
