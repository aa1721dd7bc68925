"""Mixing sources to target word counts by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all
rates that meet every source's word target, entropy balancing takes those closest to
"one copy each" in relative entropy, where a document weighs as much as its words plus
its source's mean document. The dual of that problem is convex, with one multiplier per
source, and its solution tilts documents exponentially:

    rate = min(max_copies, exp(multiplier * words / (words + mean words)))

Documents of nearly equal length (within 1.6 %) share a band and a rate, so the dual needs
only the number of documents and words per source and band: a summary whose size does
not follow the corpus. Every source's Newton iteration runs on its own bands, all
sources at once. Bands then get whole numbers of copies, from the longest documents to
the shortest, each making up for what rounding left over so far. Inside a band the
documents with the smallest hashes get the odd copy, so reruns agree.

NULL texts count 0 words and are never repeated or dropped by the balance: a document
without words keeps one copy. NULL sources form a source of their own. Rows that agree
in id and text get the same number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.tables import kept, n_words, named, unpacked, whole_row

MAX_COPIES = 3
NEWTON_STEPS = 60
#: Multipliers at which every rate is practically 0 or at its maximum.
LOWEST, HIGHEST = -5000.0, 5000.0
#: Parts into which the documents of one band are dealt to be ranked.
CELLS = 256

SOURCE = ["no_source", "source_name"]
BAND = [*SOURCE, "band"]


def sized_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, *extra: Column) -> DataFrame:
    """``no_source, source_name, size, band, draw`` and the extra columns for each document.

    ``band`` numbers the sizes that share their seven leading binary digits.
    """
    sized = docs.select(
        named(source_col).isNull().alias("no_source"),
        F.coalesce(named(source_col).cast("string"), F.lit("")).alias("source_name"),
        n_words(named(text_col)).alias("size"),
        F.xxhash64(named(id_col), named(text_col)).alias("draw"),
        *extra,
    )
    cut = F.greatest(F.length(F.bin("size")) - 7, F.lit(0))
    return sized.withColumn("band", (cut * 128 + F.call_function("shiftright", F.col("size"), cut)).cast("int"))


def word_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, no source above ``max_copies`` times its ``words``.

    What a source can't take goes to the others by weight. That ends at a level of words
    per unit of weight, found along the sources in the order in which they fill up. Takes
    one row per source.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("room") / F.col("weight"), *SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    filled = sources.withColumn("room", F.col("words") * max_copies).select(
        "*",
        F.coalesce(F.sum("room").over(before), F.lit(0)).alias("taken_before"),
        F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("weight_before"),
        F.sum("words").over(everything).alias("all_words"),
        F.sum("weight").over(everything).alias("all_weight"),
    )
    level = (F.col("all_words") - F.col("taken_before")) / (F.col("all_weight") - F.col("weight_before"))
    levels = filled.withColumn("level", F.when(F.col("room") >= level * F.col("weight"), level))
    # the first source that does not fill up has the highest of these levels
    share = F.col("weight") * F.max("level").over(everything)
    return levels.select(*sources.columns, F.least(F.col("room").cast("double"), F.coalesce(share, F.col("room"))).alias("target"))


def _multiplier(bands: Column, target: Column, max_copies: int) -> Column:
    """Newton's iteration on one source's dual; a step that leaves the bracket is replaced by halving it."""

    def sums(at: Column) -> Column:
        def add(total: Column, b: Column) -> Column:
            tilted = F.exp(at * b.tilt)
            open_ = tilted < max_copies
            return F.struct(
                (total.words + b.words * F.least(tilted, F.lit(float(max_copies)))).alias("words"),
                (total.slope + F.when(open_, b.words * b.tilt * tilted).otherwise(0.0)).alias("slope"),
            )

        return F.aggregate(bands, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

    def step(state: Column, _: Column) -> Column:
        short = state.now.words < target
        low, high = F.when(short, state.at).otherwise(state.low), F.when(short, state.high).otherwise(state.at)
        newton = state.at + (target - state.now.words) / F.when(state.now.slope > 0, state.now.slope)
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        return F.struct(low.alias("low"), high.alias("high"), moved.alias("at"))

    # each round first evaluates the sums at the current multiplier, then moves it
    start = F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"), F.lit(0.0).alias("at"))
    evaluated = lambda s: F.struct(s.low.alias("low"), s.high.alias("high"), s["at"].alias("at"), sums(s["at"]).alias("now"))
    once = lambda s, k: F.element_at(F.transform(F.array(evaluated(s)), lambda e: step(e, k)), 1)
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, once)["at"]


def _whole_copies(bands: Column, multiplier: Column, max_copies: int) -> Column:
    """Copies for each band, longest documents first, with the words still owed carried on."""

    def place(state: Column, b: Column) -> Column:
        mean = b.words / b.n
        owed = state.owed + b.words * F.least(F.exp(multiplier * b.tilt), F.lit(float(max_copies)))
        copies = F.greatest(F.lit(0.0), F.least(F.round(owed / mean), b.n * float(max_copies)))
        made = F.struct(b.band.alias("band"), b.n.alias("n"), copies.cast("long").alias("copies"))
        return F.struct((owed - copies * mean).alias("owed"), F.concat(state.made, F.array(made)).alias("made"))

    none = F.expr("cast(array() as array<struct<band:int,n:bigint,copies:bigint>>)")
    return F.aggregate(bands, F.struct(F.lit(0.0).alias("owed"), none.alias("made")), place)["made"]


def balanced_copies(sized: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """For each source and band: every document gets ``copies``, those with ``draw <= last_draw`` one more."""
    counts = sized.where("size > 0").groupBy(*BAND).agg(F.count("*").alias("n"), F.sum("size").cast("double").alias("words"))
    one = F.col("words") / F.col("n")
    mean = F.sum("words").over(Window.partitionBy(*SOURCE)) / F.sum("n").over(Window.partitionBy(*SOURCE))
    entry = F.struct((-F.col("band")).alias("order"), "band", "n", "words", "tilt")
    solved = (
        counts.withColumn("tilt", one / (one + mean))
        .groupBy(*SOURCE)
        .agg(F.sort_array(F.collect_list(entry)).alias("bands"))
        .join(targets.select(*SOURCE, "target"), SOURCE)
        .withColumn("multiplier", _multiplier(F.col("bands"), F.col("target"), max_copies))
        .select(*SOURCE, F.inline(_whole_copies(F.col("bands"), F.col("multiplier"), max_copies)))
    )
    plan = kept(solved.select(*BAND, F.expr("copies div n").cast("int").alias("copies"), (F.col("copies") % F.col("n")).alias("odd")), "band_copies")

    # the draw that ends the odd copies of each band: ranks are counted per cell of draws, then across cells
    cell = F.shiftright("draw", 56)
    cells = sized.where("size > 0").groupBy(*BAND, cell.alias("cell")).agg(F.count("*").alias("n"))
    before = Window.partitionBy(*BAND).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    last_cells = (
        cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(plan, BAND)
        .where("before < odd and odd <= before + n")
        .select(*BAND, "cell", (F.col("odd") - F.col("before")).alias("rank"))
    )
    ranked = Window.partitionBy(*BAND, "cell").orderBy("draw")
    last = (
        sized.where("size > 0")
        .select(*BAND, cell.alias("cell"), "draw")
        .join(last_cells, [*BAND, "cell"])
        .withColumn("at", F.row_number().over(ranked))
        .where("at = rank")
        .select(*BAND, F.col("draw").alias("last_draw"))
    )
    return kept(plan.drop("odd").join(last, BAND, "left"), "copies")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` to sized documents; those without words keep one."""
    odd = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("int"), F.lit(0))
    return sized.join(plan.withColumnRenamed("copies", "each"), BAND, "left").withColumn("copies", F.coalesce(F.col("each") + odd, F.lit(1))).drop("each", "last_draw")


def source_words(sized: DataFrame) -> DataFrame:
    """``words`` per source."""
    return sized.groupBy(*SOURCE).agg(F.sum("size").alias("words"))


def weights_in_turn(sources: DataFrame, turns: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``turns``, repeating, along the sources by code point, NULL last."""
    order = Window.orderBy(*SOURCE)
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % turns + 1)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``."""
    sized = kept(sized_documents(docs, id_col, text_col, source_col, named(id_col).alias("doc_id")), "sizes")
    targets = kept(word_targets(weights_in_turn(source_words(sized)), max_copies), "word_targets")
    placed = with_copies(sized, balanced_copies(sized, targets, max_copies))
    return placed.join(targets, SOURCE).select(
        "doc_id", "size", F.col("words").alias("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    sized = kept(sized_documents(docs, id_col, text_col, source_col), "sizes")
    targets = kept(word_targets(weights_in_turn(source_words(sized)), max_copies), "word_targets")
    plan = balanced_copies(sized, targets, max_copies)
    placed = with_copies(sized_documents(docs, id_col, text_col, source_col, whole_row(docs).alias("row")), plan)
    copied = placed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return unpacked(copied, "row", docs.columns)
