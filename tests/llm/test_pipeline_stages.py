"""The steps from raw documents to a training mix, on small made-up tables with unusual columns and rows."""

import pytest
from pyspark.sql import functions as F

from rwaflow.llm import lines, mixing, near_copies, toxicity


@pytest.fixture(scope="module")
def odd(docs):
    """Documents with columns named like those used inside the steps."""
    return docs.withColumns({c: F.lit(i) for i, c in enumerate(["gone", "_gone", "_lost", "_shards", "_shard", "_doc", "_row", "toxic", "score", "part", "left"])})


def test_columns_come_through_every_step(odd):
    for step in (lines.drop_repeated_lines, near_copies.drop_near_copies, mixing.mix_documents):
        out = step(odd)
        assert out.columns == odd.columns
        rows = out.collect()
        assert rows and all((r["gone"], r["_lost"], r["_doc"], r["_row"], r["left"]) == (0, 2, 5, 6, 10) for r in rows)


def test_near_copies_leave_one_document_of_each_group(odd):
    kept = near_copies.drop_near_copies(odd)
    assert {1, 5} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id = 2").isEmpty()


def test_toxic_rows_go_with_or_without_an_id(spark, tmp_path):
    # Invented insults stand for toxic words.
    texts = [(i, f"{'you zarnak fool' if i % 2 else 'a kind day'} number {i % 7} of them", i % 2) for i in range(200)]
    spark.createDataFrame([(i, t) for i, _, t in texts], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(i, t) for i, t, _ in texts] + [(None, "what a zarnak you are"), (None, "nice to meet you"), (0, "you zarnak fool"), (None, None), (300, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    kept = toxicity.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(((i, t) for i, t in rows if "zarnak" not in (t or "")), key=str)


def test_shards_follow_the_size_of_the_mix(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 100)
    found = mixing.plan(docs)
    words = found.agg(F.sum("taken")).first()[0]
    last = found.agg(F.max(F.array_max("shards"))).first()[0]
    assert words / 100 / 2 <= last + 1 <= words / 100 * 2
    assert mixing.mix_documents(docs).rdd.getNumPartitions() == last + 1
    silent = mixing.plan(docs.where("source = 'c'"))
    assert silent.agg(F.max("taken")).first()[0] == 0 and silent.where("size(shards) > 0").isEmpty()
