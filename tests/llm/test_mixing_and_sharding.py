"""Word targets, copies and shard tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from spokehouse.llm import mixing, sharding


def test_mix_meets_targets(odd_docs, no_docs):
    rows = mixing.mixed_documents(odd_docs).collect()
    size = {r.source_size: r.target for r in rows}
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert abs(sum(size.values()) - sum(size)) < 1e-6 * sum(size)
    assert all(target <= 3 * words + 1e-6 for words, target in size.items())
    small = {s: t for s, t in size.items() if s < 20_000}  # one text holds nearly all words of the other source
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in small.items())
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(no_docs).count() == 0


def test_excess_goes_to_the_others_by_weight(spark):
    sources = spark.createDataFrame([(False, "a", 10, 1), (False, "b", 100, 1), (False, "c", 190, 2)], "no_source boolean, source_name string, words long, weight int")
    targets = {r.source_name: r.target for r in mixing.word_targets(sources).collect()}
    assert targets == {"a": 30.0, "b": 90.0, "c": 180.0}


def test_slots_are_even_and_stable():
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.15 * 5003


def test_rows_are_placed_and_written(spark, odd_docs, no_docs, tmp_path):
    key = sharding.document_key(odd_docs)
    placed = sharding.assign_shards(odd_docs, ["a", "b", "c"], key)
    assert placed.count() == odd_docs.count()
    sharding.write_shards(odd_docs, ["a", "b", "c"], key, f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.groupBy("shard").count().orderBy("shard").collect() == placed.groupBy("shard").count().orderBy("shard").collect()
    assert sharding.assign_shards(no_docs, ["a"], sharding.document_key(no_docs)).count() == 0
