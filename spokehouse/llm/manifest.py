"""A Merkle manifest: one digest for a dataset, and a proof for each row that it belongs to it.

Rows form one binary tree for each group, in order of their id, and the groups' top digests
form the tree of the whole dataset. Each node is the digest of its two children, and the
last node of a level may have a single one. Changing, adding or removing a row changes the
root.

Only every few levels are stored. A stored node and its ``2 ** height`` stored descendants
span an aligned subtree, which one task can compute by itself. Proofs are made from the top
down: each subtree computes its missing nodes again, hands every row below it the siblings
on its way up, and forgets them. So stored digests take little more room than the rows' own,
and no task ever holds more than one subtree.

NULL is a value of its own in rows and groups. Rows that share group and id are ordered by
their digest; repeated rows are leaves of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tables import kept, named, whole_row
from spokehouse.operators.keys import surrogate_key

#: Levels from one stored level to the next, unless told otherwise.
HEIGHT = 8
#: From the leaf's level up, the digests before and after the node among its siblings; both empty for a single child.
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' UTF-8 bytes one after the other, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its number of bytes before it, and ``-`` for NULL."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _subtree(digests: list[str], total: int, height: int) -> list[list[str]]:
    """All levels from one stored level to the next, or to the top of the tree, whose level has ``total`` nodes."""
    levels = [digests]
    for _ in range(min(height, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _stored_parents(nodes: DataFrame, height: int) -> DataFrame:
    """The next stored level: ``tree, at, total, digest``."""

    def grow(subtree: pa.Table) -> pa.Table:
        ordered = subtree.sort_by("at")
        tree, at, total = (ordered.column(c)[0].as_py() for c in ("tree", "at", "total"))
        top = _subtree(ordered.column("digest").to_pylist(), total, height)[-1]
        return pa.table({"tree": [tree], "at": [at >> height], "total": [-(-total >> height)], "digest": top})

    block = F.shiftright("at", height).alias("block")
    grown = nodes.select("tree", "at", "total", "digest").groupBy("tree", block).applyInArrow(grow, "tree long, at long, total long, digest string")
    return kept(grown, "manifest_level")


def _siblings(levels: list[list[str]]) -> pa.Array:
    """For each node of the lowest level the siblings on its way up."""
    n, height = len(levels[0]), len(levels) - 1
    sides = np.zeros((2, n, height), "U64")
    for k, level in enumerate(levels[:-1]):
        padded = np.array([*level, ""])
        way = np.arange(n) >> k
        sides[0, :, k] = np.where(way % 2, padded[way - 1], "")
        sides[1, :, k] = np.where(way % 2, "", padded[np.minimum(way + 1, len(level))])
    values = pa.StructArray.from_arrays([pa.array(side.reshape(-1), pa.string()) for side in sides], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * height), values)


def _handed_down(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the ``proof`` and ``tops`` that their stored parents in ``above`` (``tree, at, proof, tops``) hand down."""
    names = [*nodes.columns, "own", "proof", "tops"]

    def prove(subtree: pa.Table, parent: pa.Table) -> pa.Table:
        ordered = subtree.sort_by("at")
        own = _siblings(_subtree(ordered.column("digest").to_pylist(), ordered.column("total")[0].as_py(), height))
        shared = [parent.column(c).combine_chunks().take(pa.array(np.zeros(len(ordered), np.int32))) for c in ("proof", "tops")]
        return pa.table([*ordered.columns, own, *shared], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    below = nodes.groupBy("tree", F.shiftright("at", height).alias("block"))
    proven = below.cogroup(above.groupBy("tree", "at")).applyInArrow(prove, f"{fields}, own {PROOF}, proof {PROOF}, tops array<string>")
    return proven.withColumn("proof", F.concat("own", "proof")).drop("own")


def _stored_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves and all stored levels above them, the last one having one node for each tree."""
    levels = [leaves, _stored_parents(leaves, height)]
    while not levels[-1].where("total > 1").isEmpty():
        levels.append(_stored_parents(levels[-1], height))
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The leaves with their proofs, from those of the trees' tops."""
    above = tops
    for nodes in reversed(levels[1:-1]):
        above = kept(_handed_down(nodes, above, height), "manifest_proofs")
    return _handed_down(levels[0], above, height)


def proven_rows(rows: DataFrame, group: str, order: str, leaf: str, height: int = HEIGHT) -> DataFrame:
    """``row`` (all columns of ``rows``), ``proof, subroot, root`` for each row.

    ``leaf`` names the column with the row's digest, ``group`` and ``order`` those that place it.
    One level in ``height`` is stored.
    """
    named_columns = rows.select(whole_row(rows).alias("row"), named(group).alias("group"), named(order).alias("order"), named(leaf).alias("digest"))
    placed = surrogate_key(named_columns, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")], "place")
    groups = kept(placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("total")), "manifest_groups")
    found = placed.join(groups, placed.group.eqNullSafe(groups.of))
    leaves = _stored_levels(kept(found.select("tree", (F.col("place") - F.col("tree")).alias("at"), "total", "digest", "row"), "manifest_leaves"), height)

    numbered = surrogate_key(leaves[-1].select(F.col("tree").alias("of"), "digest"), [F.col("of")], "place")
    subroots = _stored_levels(kept(numbered.select(F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(groups.count()).cast("long").alias("total"), "digest", "of"), "manifest_subroots"), height)
    root = subroots[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"), F.array("digest").alias("tops"))
    proven = _proven(subroots, root, height).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.concat(F.array("digest"), "tops").alias("tops"))
    return _proven(leaves, kept(proven, "manifest_proofs"), height).select("row", "proof", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))
