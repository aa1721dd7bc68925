"""Helpers that the corpus operators share: kept tables and whole rows as one value."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import scratch_path

#: Characters that separate words, as the inside of a regular expression's class.
BLANKS = r"\x20\x09-\x0D"
_noted: ContextVar[list[str] | None] = ContextVar("_noted", default=None)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """The folders that ``kept`` writes meanwhile, in the order in which it starts them."""
    paths: list[str] = []
    before = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(before)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables noted in this run, once nothing reads them any more."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, "corpus", name)
    if (paths := _noted.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named(name: str) -> Column:
    """The column with exactly this name, whatever characters it holds."""
    return F.col(f"`{name.replace('`', '``')}`")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that helper columns can't clash with them."""
    return F.struct(*[named(c) for c in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str]) -> DataFrame:
    """The columns that ``whole_row`` packed."""
    return df.select(*[F.col(row)[c].alias(c) for c in columns])


def n_words(text: Column) -> Column:
    """Runs of characters between blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")
