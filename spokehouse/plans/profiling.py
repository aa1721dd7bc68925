"""Keys and dependencies between columns that hold in a table without being declared."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows for each column from which most sets of columns are ruled out before the whole table is asked.
SAMPLE_ROWS = 20_000

#: Larger tables are first searched for contradictions in slices of about this many rows.
SLICE_ROWS = 1_000_000

Columns = frozenset[str]
#: A set of columns that may determine another column, or may be a key if there is none.
Claim = tuple[Columns, str | None]


def _contradicted(df: DataFrame, claims: list[Claim], slices: int = 1) -> set[Claim]:
    """Claims that two rows of the table contradict, all in one pass over it.

    Every value has a hash of 128 bits of its own, and a set's hash is put together from
    those, so that what is shuffled doesn't depend on the width of the columns. With more
    than one slice, each claim only meets the rows whose hash of its set falls into the first;
    rows that agree in the set are all in the same slice.
    """
    halves = (0, 1)
    # hashes pass over NULLs, so each one also says whether the value is NULL
    hashed = df.select(*[F.xxhash64(F.lit(c), F.lit(half), F.col(c), F.col(c).isNull()).alias(f"{half}{c}") for c in df.columns for half in halves])

    def entry(at: int, columns: Columns, dependent: str | None) -> Column:
        joined = [reduce(Column.bitwiseXOR, [F.col(f"`{half}{c}`") for c in df.columns if c in columns], F.lit(0).cast("long")) for half in halves]
        value = F.lit(None).cast("long") if dependent is None else F.col(f"`0{dependent}`")
        whole = F.struct(F.lit(at).alias("at"), joined[0].alias("h0"), joined[1].alias("h1"), value.alias("value"))
        return whole if slices == 1 else F.when(F.pmod(joined[0], F.lit(slices)) == 0, whole)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:  # a table in few files would be searched by as few tasks
        hashed = hashed.repartition(parallelism)
    entries = hashed.select(F.explode(F.array_compact(F.array(*[entry(at, *claim) for at, claim in enumerate(claims)]))).alias("e")).select("e.*")
    groups = entries.groupBy("at", "h0", "h1").agg(F.min("value").alias("least"), F.max("value").alias("most"), F.count(F.lit(1)).alias("rows"))
    broken = groups.where((F.col("least") < F.col("most")) | (F.col("least").isNull() & (F.col("rows") > 1)))
    return {claims[r["at"]] for r in broken.select("at").distinct().collect()}


def _holding(df: DataFrame, rows: int, claims: list[Claim]) -> set[Claim]:
    """The claims that hold in the whole table. Most others fall in a slice of a large table already."""
    left = list(claims)
    for slices in sorted({max(1, rows // SLICE_ROWS), 1}, reverse=True):
        if left:
            wrong = _contradicted(df, left, slices)
            left = [claim for claim in left if claim not in wrong]
    return set(left)


def _sampled_rows(df: DataFrame) -> pd.DataFrame:
    """Hashed rows: for each column all rows of a few of its values, as only rows that agree somewhere can contradict."""
    hashed = df.select(*[F.xxhash64(F.col(c), F.col(c).isNull()).alias(c) for c in df.columns])
    parts = [hashed.orderBy(F.xxhash64(F.col(c)), F.xxhash64(*df.columns)).limit(SAMPLE_ROWS) for c in df.columns]
    return reduce(DataFrame.union, parts).distinct().toArrow().to_pandas()


class _Sample:
    """Some rows of a table: what they contradict can't hold in the table."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.codes = {frozenset([c]): pd.factorize(rows[c], use_na_sentinel=False)[0].astype(np.int64) for c in rows}
        self.codes[frozenset()] = np.zeros(len(rows), np.int64)
        self.rows = len(rows)

    def _code(self, columns: Columns) -> np.ndarray:
        """A number for each different value of the columns."""
        if columns not in self.codes:
            last = frozenset([max(columns)])
            self.codes[columns] = pd.factorize(self._code(columns - last) * self.rows + self.codes[last])[0].astype(np.int64)
        return self.codes[columns]

    def count(self, columns: Columns) -> int:
        return int(self._code(columns).max(initial=-1)) + 1


def keys_and_dependencies(df: DataFrame) -> list[tuple[str, Columns, str | None]]:
    """All minimal keys and dependencies: ``kind, determinant, dependent``.

    A column that all others together don't determine is determined by no set, and a table
    with repeated rows has no key, which the first pass over the table finds out. Then sets are
    tried from small to large. Sets that contain a known key or determinant are not tried
    again, and neither are those that a sample of the rows contradicts.
    """
    rows, columns = df.count(), df.columns
    if rows <= 1:
        return [("key", frozenset(), None)]
    every = frozenset(columns)
    possible = _holding(df, rows, [(every, None)] + [(every - {c}, c) for c in columns])
    has_key = (every, None) in possible
    dependents = [c for c in columns if (every - {c}, c) in possible]
    if not possible:
        return []
    sample = _Sample(_sampled_rows(df))
    keys: list[Columns] = []
    determined: dict[str, list[Columns]] = {c: [] for c in columns}
    for size in range(len(columns) + 1):
        open_sets = [s for s in map(frozenset, combinations(columns, size)) if not any(k <= s for k in keys)]
        claims: list[Claim] = [(s, None) for s in open_sets if has_key and sample.count(s) == sample.rows]
        claims += [(s, c) for s in open_sets for c in dependents if c not in s and not any(d <= s for d in determined[c]) and sample.count(s) == sample.count(s | {c})]
        holding = _holding(df, rows, claims)
        new_keys = [s for s in open_sets if (s, None) in holding]
        keys += new_keys
        for s, c in claims:
            if c is not None and s not in new_keys and (s, c) in holding:
                determined[c].append(s)
    return [("key", k, None) for k in keys] + [("dependency", s, c) for c in columns for s in determined[c]]


def raw_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, kind, determinant, dependent`` for the minimal keys and dependencies of each table."""
    found = [
        (name, kind, ",".join(c for c in df.columns if c in determinant), dependent)
        for name, df in tables.items()
        for kind, determinant, dependent in keys_and_dependencies(df)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, kind string, determinant string, dependent string")
