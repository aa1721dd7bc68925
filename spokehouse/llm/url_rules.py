"""Block and allow rules for URLs, matched by host and path.

A rule names a host and the start of a path. It fits the host itself and all its
subdomains; of several rules that fit, the longest decides, and what no rule fits is
allowed. A list may hold many millions of rules, so most URLs should not take part in a
join with it. All listed hosts and rules are hashed into a blocked Bloom filter, in which
the bits of one entry lie in one block. A URL is tested by the hosts that contain it and
then by the starts of its path that are as long as some listed path. What the filter
passes is looked up in the list itself, which removes its false hits; all other URLs go
straight through.

Hosts are compared in lower case (A to Z only), paths as they are. A NULL URL, and one
without ``://``, has an empty host and path. Repeated rows are judged one by one. Rules with
a NULL host or path are ignored; of rules that share both, a block wins over an allow. An
empty list allows everything.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tables import kept, named

#: Bits of a filter block, which is what ``bitmap_construct_agg`` fills, and of each entry.
BLOCK_BITS, BITS_PER_ENTRY = 32_768, 16
#: Where in an entry's hash its cells in the block begin.
CELL_SHIFTS = (49, 34, 19)
#: Bounds the filter to 64 MB. Longer lists pass more false hits to the join, with the same result.
MAX_BLOCKS = 16_384


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, without query and fragment."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _may_be_listed(blocks: Column, entry: Column) -> Column:
    """Whether the filter holds all cells of an entry. Never false for a listed one."""
    key = F.xxhash64(entry)
    block = F.get(blocks, F.pmod(key, F.size(blocks)).cast("int"))

    def hit(shift: int) -> Column:
        cell = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
        byte = F.conv(F.hex(F.substring(block, F.shiftright(cell, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.call_function("shiftright", byte, cell % 8).bitwiseAND(F.lit(1)) == 1

    found = hit(CELL_SHIFTS[0])
    for shift in CELL_SHIFTS[1:]:
        found &= hit(shift)
    return F.coalesce(found, F.lit(False))


def listed_filter(rules: DataFrame) -> DataFrame:
    """The Bloom filter of a list (``host, path``) as one row: its ``blocks``, each the bits of one block or NULL."""
    entries = rules.select(F.explode(F.array("host", F.concat("host", "path"))).alias("entry")).distinct()
    count = min(MAX_BLOCKS, max(1, math.ceil(entries.count() * BITS_PER_ENTRY / BLOCK_BITS)))
    key = F.xxhash64("entry")
    cells = F.array(*[F.shiftrightunsigned(key, s).bitwiseAND(F.lit(BLOCK_BITS - 1)) for s in CELL_SHIFTS])
    filled = entries.select(F.pmod(key, F.lit(count)).alias("id"), F.explode(cells).alias("cell")).groupBy("id").agg(F.bitmap_construct_agg("cell").alias("bits"))
    all_blocks = rules.sparkSession.range(count).join(filled, "id", "left")
    return all_blocks.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda b: b["bits"]).alias("blocks"))


def _possible_rules(listed: Column, host: Column, path: Column) -> Column:
    """The rules that could fit a URL and that the filter doesn't rule out."""
    labels = F.least(F.size(F.split(host, r"\.")), listed["labels"])
    hosts = F.transform(F.sequence(F.lit(0), labels), lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    known = F.filter(hosts, lambda h, n: (n > 0) & _may_be_listed(listed["blocks"], h))
    lengths = F.filter(listed["lengths"], lambda n: n <= F.length(path))
    starts = lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))
    return F.flatten(F.transform(known, lambda h: F.filter(starts(h), lambda rule: _may_be_listed(listed["blocks"], rule))))


def judged_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page; ``rule`` is the one that decides, or NULL.

    ``rules`` has ``host, path, verdict``, the verdict being ``block`` or ``allow``.
    """
    usable = rules.where("host is not null and path is not null").select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"), "path", "verdict")
    listed = kept(usable.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url_rules")
    blocks = kept(listed_filter(listed), "url_filter").scalar()
    lengths = listed.agg(F.collect_set(F.length("path"))).scalar()
    labels = listed.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).scalar()
    host, path = host_and_path(named(url_col))
    urls = pages.select(F.monotonically_increasing_id().alias("at"), named(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    with_filter = urls.withColumn("listed", F.struct(blocks.alias("blocks"), lengths.alias("lengths"), labels.alias("labels")))
    # a one-element array binds the filter by its only use, so that Spark never copies it into rows
    possible = F.element_at(F.transform(F.array("listed"), lambda t: _possible_rules(t, F.col("host"), F.col("path"))), 1)
    tested = kept(with_filter.select("at", "page_id", "host", "path", possible.alias("possible")), "tested_urls")

    free = tested.where("size(possible) = 0").select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    entries = listed.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    looked_up = tested.where("size(possible) > 0").withColumn("rule", F.explode("possible")).join(entries.withColumn("length", F.length("rule")), "rule", "left")
    longest = F.max(F.when(F.col("length").isNotNull(), F.struct("length", "host_length", "rule", "verdict"))).alias("longest")
    decided = looked_up.groupBy("at").agg(*[F.any_value(c).alias(c) for c in ("page_id", "host", "path")], longest)
    return free.unionByName(decided.select("page_id", "host", "path", "longest.rule", F.coalesce("longest.verdict", F.lit("allow")).alias("verdict")))


def drop_blocked(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The pages whose URL isn't blocked, with their own columns."""
    urls = pages.select(named(url_col).alias("url")).distinct()
    blocked = kept(judged_urls(urls, rules, "url", "url").where("verdict = 'block'").select(F.col("page_id").alias("blocked_url")), "blocked_urls")
    return pages.join(blocked, named(url_col) == F.col("blocked_url"), "left_anti")
