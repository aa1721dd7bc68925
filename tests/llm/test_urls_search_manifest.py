"""URL rules and ranked search against SQL and brute force; manifest proofs against a tree built in memory."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import lexical_search, manifest, queries, url_rules

from .conftest import CLASHING, prose

RULES = "host string, path string, verdict string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("name", "table"), [("judge_urls", "pages"), ("search_documents", "documents")])
def test_results_equal_reference_sql(spark, data_root, name, table, folder):
    con = duckdb.connect()
    for t in (table, "benchmark"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    got = getattr(queries, name)(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(con.execute(queries.reference_sql(name)).fetchall(), key=repr)


def fitting(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    found = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(found)[2:] if found else (None, "allow")))


def test_long_rule_lists_and_odd_urls(spark):
    rules = [(f"site{i}.example", f"/{'x' * (i % 7)}", "block" if i % 3 else "allow") for i in range(5000)]
    rules += [("a.b", "", "block"), ("b", "/x", "allow"), ("", "/", "block"), ("a.b", "/q/r", "allow")]
    urls = [f"HTTP://www.Site{i}.example/{'x' * (i % 9)}/y?z" for i in range(0, 6000, 7)]
    urls += [None, "", "no scheme", "://", "x:///p", "x://a.b", "x://c.a.b/x", "x://a.b/q/r/s#t", "x://b/x", "x://xa.b/x", "x://..b/x\ny", "x://É.B/x", "x://a.b?u=x://b/x"]
    urls += ["x://" + "a." * 3000 + "b/x" + "y" * 50_000, urls[0], urls[0]]
    pages = spark.createDataFrame([(i % 800, u, *CLASHING) for i, u in enumerate(urls)], "page_id int, url string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    listed = spark.createDataFrame([*rules, (None, "/", "block"), ("b", None, "block"), ("site3.example", rules[3][1], "block")], RULES)
    want = {**{(h, p): v for h, p, v in rules}, ("site3.example", rules[3][1]): "block"}
    got = Counter(tuple(r) for r in url_rules.judged_urls(pages, listed).collect())
    assert got == Counter((i % 800, *fitting(u, [(*k, v) for k, v in want.items()])) for i, u in enumerate(urls))
    left = url_rules.drop_blocked(pages, listed)
    assert left.columns == pages.columns
    assert left.count() == sum(n for r, n in got.items() if r[4] == "allow")


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "x://a/b")], "page_id int, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in url_rules.judged_urls(pages, none).collect()] == [(1, "a", "/b", None, "allow")]
    assert url_rules.judged_urls(pages.limit(0), none).count() == 0


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_documents(docs, items, best):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    total, holding = sum(n for *_, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    weight = {t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df + 1))) for t, df in holding.items()}
    rows = []
    for item, text in items:
        scored = []
        for i, bag, n in bags:
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * (10 + 90 * n * len(bags) // total))) for t in set(terms(text)) if t in bag)
            scored += [(-score, i is None, i or 0, i)] if score else []
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:best], 1)]
    return Counter(rows)


def test_search_equals_scoring_everything(spark, odd_docs, no_docs, monkeypatch):
    # blocks of a few documents and items, so that earlier blocks rule out later documents
    monkeypatch.setattr(lexical_search, "ITEMS", 12)
    more = spark.createDataFrame([(1000 + i, prose(i, 5 + i % 90) + " É1") for i in range(900)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more).repartition(3)
    items = [(i, prose(i, 3 + i)) for i in range(25)] + [(90, None), (91, ""), (92, "*"), (93, "é1"), (94, "É1 katalo"), (None, "Word"), (95, "nowhere")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for best in (3, 10):
        got = Counter(tuple(r) for r in lexical_search.ranked_documents(docs, benchmark, best).collect())
        assert got == best_documents([tuple(r) for r in docs.collect()], items, best)
    assert lexical_search.ranked_documents(no_docs, benchmark).count() == 0
    assert lexical_search.ranked_documents(docs, benchmark.limit(0)).count() == 0


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top digest, and for each leaf its siblings from the bottom up."""
    proofs, way = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(way):
            proofs[leaf] += [nodes[at ^ 1]] if at ^ 1 < len(nodes) else []
            way[leaf] = at // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 3, 8])
def test_proofs_equal_a_tree_in_memory(spark, no_docs, height):
    groups = [None] * 37 + ["a"] + ["b"] * 2 + ["é"] * 9 + ["Z"] * 16 + [""] * 5
    rows = [(i, g, None if i % 5 == 0 else f"té {i}") for i, g in enumerate(groups)] + [(3, None, "twice")] * 2 + [(None, "b", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaves = docs.select("*", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_group = defaultdict(list)
    for i, g, t in rows:
        by_group[g].append((i is not None, i, h(value(i), value(t))))
    ordered = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([leaf for *_, leaf in sorted(by_group[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in ordered}
    root, upper = tree([tops[g][0] for g in ordered])
    want = Counter(
        (g, i, leaf, tops[g][0], root, "".join(proof + above))
        for g, above in zip(ordered, upper, strict=True)
        for (_, i, leaf), proof in zip(sorted(by_group[g], key=lambda r: (r[0], r[1] or 0, r[2])), tops[g][1], strict=True)
    )
    proven = manifest.proven_rows(leaves, "lang", "doc_id", "leaf", height).withColumn("end", manifest.folded(F.col("row.leaf"), F.col("proof"))).collect()
    assert Counter((r.row.lang, r.row.doc_id, r.row.leaf, r.subroot, r.root, "".join(p.before + p.after for p in r.proof)) for r in proven) == want
    assert {r.end for r in proven} == {root}
    assert manifest.proven_rows(no_docs.withColumn("leaf", F.lit("")), "lang", "doc_id", "leaf").count() == 0
