"""The corpus pipeline over odd rows and an empty table."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from spokehouse.llm import tables


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_on_small_tables(spark, tmp_path, rows):
    words = " ".join(f"word{i}" for i in range(200))
    docs = [(1, words, "en", "a"), (2, words, "en", "a"), (3, words + " more", None, "b"), (4, None, None, None), (5, "", "en", "a"), (None, "short text", "en", None)]
    docs += [(9, " ".join(f"other{i}" for i in range(9000)), "en", "b"), (1, words, "en", "a")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(docs if rows == "odd" else [], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in packed}
    assert (9 in found and len(found & {1, 2, 3}) == 1) if rows == "odd" else not packed
    assert all(r.length == len(r.ids) for r in packed)


def test_tables_in_between_are_deleted(spark):
    with tables.noted_tables() as paths:
        first = tables.kept(spark.range(10), "first")
        second = tables.kept(first.where("id > 4"), "second")
        tables.remove_tables(spark, paths[:-1])
    tables.kept(spark.range(3), "later")
    assert len(paths) == 2 and second.count() == 5
    assert [Path(p.removeprefix("file:")).exists() for p in paths] == [False, True]
