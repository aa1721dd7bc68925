"""Small corpora made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Names that the operators use themselves.
CLASHING = ["row", "key", "block", "bits", "maybe", "text_sha256", "size", "band", "draw", "copies", "copy", "k1", "k2", "node", "tails"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)


def prose(seed: int, n: int) -> str:
    """Invented words in random order."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ru", "se", "ta"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and blank texts, a long one, ties, repeated rows and extra columns."""
    base = prose(1, 300)
    texts = [base, base.replace("ka", "ko", 1), base + "\n", base.replace(" ", " \t"), None, None, "", " \n ", "word", "***", prose(2, 30_000)]
    texts += [prose(10 + i, 40 + i) for i in range(40)]
    rows = [(i, t, "xx", f"s{i % 4}") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, None, None, None), (None, prose(3, 60), None, None), (7, prose(4, 60), "yy", None)]
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
