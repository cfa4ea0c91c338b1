"""All stages of the corpus pipeline on a small table made up for this test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou" if i % 2 else "bcdfglmnprst") for i in range(rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture()
def tables(spark, tmp_path):
    before = spark.conf.get("spark.checkpoint.dir", None)
    if before is None:
        spark.conf.set("spark.checkpoint.dir", f"{tmp_path}/shared")
    item, original = _prose(1, 40), _prose(2, 200)
    texts = {1: original, 2: original, 3: original.replace(original.split()[90], "changed"), 4: f"{_prose(3, 30)} {item} {_prose(4, 30)}"}
    texts |= {5: None, 6: "", 7: "123 456 !", **{i: _prose(i, 60) for i in range(10, 30)}}
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, "clash") for i, t in texts.items()] + [(None, _prose(5, 9), None, "s1", "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, similarity string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    yield str(tmp_path)
    if before is None:
        spark.conf.unset("spark.checkpoint.dir")


def test_each_stage_drops_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), spark, name)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(10, 30))
    # No language is known here, and yet every text with a letter stays.
    assert left == [{1, 2, 3, 4} | clean, {2, 3, 4} | clean, {2, 4} | clean, {2} | clean]
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in mixed.collect()} == left[-1]
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), tables).count() == 0
