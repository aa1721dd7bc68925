"""Near-duplicate documents by DartMinHash signatures.

A text is the weighted set of its five-word shingles, a shingle that occurs more than
once weighing as much as it occurs. Every unit of weight receives hashed darts at random
ranks; the darts fall on the signature's coordinates, and each coordinate keeps the
earliest. Two texts agree in a coordinate with the probability of their weighted Jaccard
similarity. Only darts below a rank that leaves some hundred per text are looked at, so
long texts cost little more than reading them.

Texts that agree in all coordinates of a band share a bucket, and any two similar texts of
a bucket end in one class. Three steps find the links, each for what the one before left:

* A bucket's texts are sorted by further coordinates, which puts the most similar ones side
  by side, and each is compared with its neighbour. A few bands find most classes; in the
  others only neighbours of different classes are compared.
* Where a bucket still holds several classes, its text with the most links is compared with
  the texts of all other classes. This gathers the copies of one original, which may be
  similar to it but not to each other.
* Where several classes are left even so, texts with too many shingles of their own are put
  aside, because they can't be similar to any other: pages that only share a template go no
  further. Each other text outside the bucket's largest class is compared with all texts of
  other classes, block by block.

The comparison is exact, on the full shingle sets. Linked texts form a class. Each step
links the classes of the one before, so links within a class are not carried along.

Words are compared without case and punctuation. Texts of fewer than five words have one
shingle. Equal texts (NULL counts as empty) are always in one class, also without words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.components import components
from spokehouse.llm.tables import kept, named, unpacked, whole_row

WORDS, SIMILARITY = 5, 0.8
#: 16 bands of 4: two texts of similarity 0.8 share no bucket in 1 of 4,600 cases.
BANDS, ROWS = 16, 4
COORDINATES = BANDS * ROWS
#: Bands whose neighbours are compared whatever their classes.
FIRST_BANDS = 4
#: Darts thrown at a text at first; doubled for texts with a coordinate that none hit.
DARTS = 8 * COORDINATES
#: Texts of a block, and shingles that are compared at a time.
BLOCK, COLUMNS = 256, 2048
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def dart_signatures(elements: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES, darts: int = DARTS) -> np.ndarray:
    """For each row the earliest dart of each coordinate; rows without elements keep a constant."""
    weights = np.diff(bounds)
    earliest = np.full((len(weights), coordinates), _FREE)
    reach = darts / np.maximum(weights, 1)
    rows = np.flatnonzero(weights)
    while len(rows):
        n = weights[rows]
        row = np.repeat(rows, n)
        e = elements[np.arange(n.sum()) + np.repeat(bounds[rows] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)]
        rank = np.zeros(len(e))
        while len(e):  # the next dart of each element that may still have one in reach
            e = ta.mixed(e + np.uint64(ta._BASE))
            rank = rank - np.log(((e >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            hit = rank < reach[row]
            e, rank, row = e[hit], rank[hit], row[hit]
            dart = ta.mixed(e ^ np.uint64(ta._INVERSE))
            place = row * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
            ranked = (rank.view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | (dart >> np.uint64(32))
            np.minimum.at(earliest.reshape(-1), place, ranked)
        rows = rows[(earliest[rows] == _FREE).any(axis=1)]
        reach[rows] *= 2
    return earliest


def _text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.utf8(column)
    return ta.shingles(*ta.words(data, bounds, ta.separators(ta.BLANK_BYTES, ta.PUNCTUATION_BYTES)), WORDS)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width, dtype=np.int32)), pa.array(values.reshape(-1), kind))


def _signed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.runs(batches, 3):
        elements, bounds = _text_shingles(batch.column(3))
        signature = ta.mixed(dart_signatures(elements, bounds))
        key = np.zeros((len(signature), BANDS), np.uint64)
        for r in range(ROWS):
            key = ta.mixed(key * np.uint64(ta._BASE) + signature[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
        low = (signature & np.uint64(255)).astype(np.uint8)
        # the coordinates that follow each band, one byte each, order the texts of its buckets
        turns = [np.roll(low, -(at + 1), axis=1)[:, :COORDINATES:ROWS][:, :8] for at in range(BANDS)]
        order = np.stack([np.ascontiguousarray(np.roll(t, -at, axis=1)).view(">u8")[:, 0].astype(np.uint64) for at, t in enumerate(turns)], axis=1)
        empty = np.diff(bounds) == 0
        buckets, orders = (_lists(x.view(np.int64), pa.int64()) for x in (key, order))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], buckets, orders, pa.array(~empty)], ["doc_id", "k1", "k2", "bucket", "near", "has_words"])


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.runs(batches, 1):
        elements, bounds = _text_shingles(batch.column(1))
        short = pa.array((elements >> np.uint64(32)).astype(np.uint32).view(np.int32), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), short)], ["text_id", "elements"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent texts of a bucket in a sorted partition, and the partition's first and last text (``b`` NULL)."""
    names = ["bucket", "near", "a", "b"]
    last = None
    for batch in batches:
        if len(batch) == 0:
            continue
        if last is None:
            yield pa.RecordBatch.from_arrays([*batch.slice(0, 1).columns, pa.nulls(1, pa.int64())], names)
        bucket, near, text = (np.concatenate([last[i] if last else [], c.to_numpy()]).astype(np.int64) if last else c.to_numpy() for i, c in enumerate(batch.columns))
        pair = np.flatnonzero(bucket[1:] == bucket[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket[pair], near[pair], text[pair], text[pair + 1])], names)
        last = [x[-1:] for x in (bucket, near, text)]
    if last:
        yield pa.RecordBatch.from_arrays([*[pa.array(x) for x in last], pa.nulls(1, pa.int64())], names)


def _text_keys(text: Column) -> list[Column]:
    """128 bits that stand for a text without its outer blanks."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return [F.xxhash64(bare).alias("k1"), F.xxhash64(F.lit(1), bare).alias("k2")]


def bucket_neighbours(texts: DataFrame) -> DataFrame:
    """``bucket, a, b`` for all texts that are neighbours in a bucket, from ``text_id, bucket, near``."""
    entries = texts.select(F.inline(F.arrays_zip("bucket", "near")), F.col("text_id").alias("a"))
    # sorted by range, so that a bucket of any size is shared out over tasks
    ordered = entries.repartitionByRange("bucket", "near", "a").sortWithinPartitions("bucket", "near", "a")
    chained = kept(ordered.mapInArrow(_neighbours, "bucket long, near long, a long, b long"), "neighbours")
    ends = chained.where("b is null").selectExpr("bucket", "a", "lead(a) over (partition by bucket order by near, a) b")
    return chained.select("bucket", "a", "b").unionByName(ends).where("b is not null and a <> b")


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, elements: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets (``text_id, elements``) are at least so similar."""
    side = lambda name: elements.select(F.col("text_id").alias(name), F.col("elements").alias(f"in_{name}"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared >= similarity * (F.size("in_a") + F.size("in_b") - shared)).select("a", "b")


def _between_classes(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose texts are in different classes, with their roots (``root_a, root_b``)."""
    side = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where("root_a <> root_b")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``node, root``) after joining the classes that ``links`` (``a, b``) connect."""
    between = _between_classes(links, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
    tops = components(between).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return kept(roots.join(tops, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (``bucket, text_id``) with the ``root`` of their class so far."""
    return members.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))


def links_to_hubs(members: DataFrame, roots: DataFrame, links: DataFrame, elements: DataFrame) -> DataFrame:
    """Links between each bucket's most linked text and the bucket's texts of other classes."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("degree"))
    rooted = _rooted(members, roots)
    hub = F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "text_id", "root")).alias("hub")
    hubs = rooted.join(degrees, "text_id", "left").groupBy("bucket").agg(hub, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    # written first, so that the join can split a bucket of many texts
    pairs = rooted.join(kept(hubs.select("bucket", "hub"), "hubs"), "bucket").where("root <> hub.root").select(F.col("hub.text_id").alias("a"), F.col("text_id").alias("b"))
    return similar_pairs(kept(_distinct_pairs(pairs), "hub_pairs"), elements)


def _similar_in_cell(cell: pa.Table) -> pa.Table:
    """Links that join the cell's classes as all links of its first block would, fewer than there are texts."""
    lists = cell["elements"].combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    text, root, first = (cell[c].to_numpy() for c in ("text_id", "root", "first"))
    pivot = np.flatnonzero(first)
    _, code, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = times[code] > 1
    code = (np.cumsum(times > 1) - 1)[code[common]]
    row = np.repeat(np.arange(len(size)), size)[common]
    order = np.argsort(code, kind="stable")
    code, row = code[order], row[order]
    shared = np.zeros((len(pivot), len(size)))
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        low, high = np.searchsorted(code, [at, at + COLUMNS])
        holds = np.zeros((len(size), code[high - 1] - at + 1), np.float32)
        holds[row[low:high], code[low:high] - at] = 1
        shared += holds[pivot] @ holds.T
    alike = shared >= SIMILARITY * (size[pivot][:, None] + size - shared)
    label, a, b = root.copy(), [text[:0]], [text[:0]]
    for p, near in zip(pivot, alike, strict=True):
        near = np.flatnonzero(near & (label != label[p]))
        joined, at = np.unique(label[near], return_index=True)
        a.append(np.repeat(text[p], len(at)))
        b.append(text[near[at]])
        label[np.isin(label, joined)] = label[p]
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def able_to_link(texts: DataFrame, elements: DataFrame) -> DataFrame:
    """The ``texts`` (``text_id``) that have enough shingles in common with others of them to be similar to one."""
    sets = elements.join(texts, "text_id", "left_semi")
    entries = kept(sets.select("text_id", F.size("elements").alias("size"), F.explode("elements").alias("element")), "open_shingles")
    repeated = kept(entries.groupBy("element").agg(F.count("*").alias("n")).where("n > 1").select("element"), "repeated_shingles")
    shared = entries.join(repeated, "element").groupBy("text_id").agg(F.count("*").alias("shared"), F.any_value("size").alias("size"))
    return shared.where(F.col("shared") >= SIMILARITY * F.col("size")).select("text_id")


def links_left(members: DataFrame, roots: DataFrame, elements: DataFrame) -> DataFrame:
    """Links that join all classes of a bucket which hold similar texts.

    The texts outside the bucket's largest class fill the first ``outer`` of its ``blocks``,
    the largest class fills the others. Each outer block meets every other block in a cell.
    """
    rooted = kept(_rooted(members, roots), "rooted_members")
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    apart = kept(rooted.join(mixed, "bucket"), "members_of_open_buckets")
    rooted = kept(apart.join(able_to_link(apart.select("text_id").distinct(), elements), "text_id"), "members_able_to_link")
    classes = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
    sized = buckets.select("bucket", F.col("largest.root").alias("main"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("outer"), F.ceil(F.col("largest.n") / BLOCK).alias("inner"))
    draw = F.xxhash64("text_id")
    block = F.when(F.col("root") == F.col("main"), F.col("outer") + F.pmod(draw, "inner")).otherwise(F.pmod(draw, "outer"))
    placed = rooted.join(kept(sized, "open_buckets"), "bucket").select("bucket", "text_id", "root", "outer", block.alias("block"), (F.col("outer") + F.col("inner")).alias("blocks"))
    met = placed.join(elements, "text_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block and least(other, block) < outer")
    cells = met.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "text_id", "root", (F.col("block") < F.col("other")).alias("first"), "elements")
    return cells.groupBy("bucket", "i", "j").applyInArrow(_similar_in_cell, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, text_copies, kept, k1, k2``.

    ``class_id`` is the smallest id in the class and ``kept`` marks one document of each
    class, one that has that id. ``text_copies`` counts documents with the same text.
    """
    keyed = docs.select(named(id_col).alias("doc_id"), *_text_keys(named(text_col)), F.lower(named(text_col)).alias("text"))
    schema = "doc_id {}, k1 long, k2 long, bucket array<long>, near array<long>, has_words boolean".format(keyed.schema["doc_id"].dataType.simpleString())
    signed = kept(keyed.mapInArrow(_signed_batches, schema).withColumn("node", F.monotonically_increasing_id()), "signatures")
    first = F.min_by(F.struct("doc_id", "bucket", "near", "has_words"), "node").alias("first")
    texts = kept(signed.groupBy("k1", "k2").agg(F.min("node").alias("text_id"), F.count("*").alias("text_copies"), first), "texts")
    worded = texts.where("first.has_words").select("text_id", "first.bucket", "first.near")
    bands = lambda start, n: worded.select("text_id", *[F.slice(c, start, n).alias(c) for c in ("bucket", "near")])
    early, late = (bucket_neighbours(bands(*part)) for part in ((1, FIRST_BANDS), (FIRST_BANDS + 1, BANDS)))
    neighbours = early.unionByName(late)

    involved = kept(neighbours.select(F.explode(F.array("a", "b")).alias("text_id")).distinct(), "involved_texts")
    wanted = texts.join(involved, "text_id").select("text_id", "k1", "k2", F.col("first.doc_id").alias("known_id"))
    found = keyed.join(wanted, (keyed.k1 == wanted.k1) & (keyed.k2 == wanted.k2) & keyed.doc_id.eqNullSafe(wanted.known_id))
    elements = kept(found.select("text_id", "text").mapInArrow(_element_batches, "text_id long, elements array<int>").dropDuplicates(["text_id"]), "elements")
    links = kept(similar_pairs(_distinct_pairs(early), elements), "links")
    roots = _merged(involved.select(F.col("text_id").alias("node"), F.col("text_id").alias("root")), links)
    apart = kept(_between_classes(_distinct_pairs(late), roots).select("a", "b"), "pairs_between_classes")
    more = kept(similar_pairs(apart, elements), "late_links")
    roots, links = _merged(roots, more), links.unionByName(more)
    # in buckets of two texts, all has been compared
    larger = kept(neighbours.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "larger_buckets")
    shared = neighbours.join(larger, "bucket").select("bucket", F.explode(F.array("a", "b")).alias("text_id"))
    members = kept(shared.repartition("bucket", "text_id").distinct(), "bucket_members")
    roots = _merged(roots, kept(links_to_hubs(members, roots, links, elements), "hub_links"))
    roots = _merged(roots, kept(links_left(members, roots, elements), "links_left"))

    classed = texts.select("k1", "k2", "text_id", "text_copies").join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    owner = kept(classed.select("k1", "k2", "text_copies", F.coalesce("root", "text_id").alias("root")), "text_classes")
    members = kept(signed.select("doc_id", "node", "k1", "k2").join(owner, ["k1", "k2"]), "members")
    heads = kept(members.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("head"), F.count("*").alias("class_size")), "classes")
    return members.join(heads, "root").select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "class_size", "text_copies", (F.col("node") == F.col("head.node")).alias("kept"), "k1", "k2"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, with their own columns."""
    stays = near_duplicate_classes(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("known_id"), F.col("k1").alias("s1"), F.col("k2").alias("s2"))
    rows = docs.select(whole_row(docs).alias("row"), named(id_col).alias("doc_id"), *_text_keys(named(text_col)))
    found = rows.join(kept(stays, "kept_documents"), F.col("doc_id").eqNullSafe(F.col("known_id")) & (F.col("k1") == F.col("s1")) & (F.col("k2") == F.col("s2")), "left_semi")
    # rows that repeat both id and text count once
    return unpacked(found.groupBy("doc_id", "k1", "k2").agg(F.first("row").alias("row")), "row", docs.columns)
