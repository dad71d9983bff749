"""The whole pipeline over documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from pushlens.llm.storage import fresh_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("an", "e", "ilo", "ora", "umé", "in", "os")]
NOTICE = "All of this was written for readers of our pages and nobody else"


def written(spark, rows):
    folder = fresh_folder(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def text(draw: random.Random, n: int = 80) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def test_from_documents_to_sequences(spark):
    draw = random.Random(4)
    bodies = [text(draw) for _ in range(40)]
    texts = [f"{NOTICE}\n{body}" for body in bodies]
    texts += [texts[0], texts[1].replace("an ", "e ", 1)]  # an exact and an edited copy
    texts += [None, "", "too short", "again " * 200]  # what the quality rules reject
    rows = [(i, t, ["en", None][i % 7 == 0], ["web", "books", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark_docs, folder = spark.createDataFrame(rows, SCHEMA), written(spark, rows)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        spark_docs = corpus_pipeline.stored(stage(spark, spark_docs, folder), "test-stage")
        assert spark_docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        kept[name] = {r.doc_id: r.text for r in spark_docs.collect()}
    assert set(kept["quality rules"]) == set(range(42))
    assert all(kept["line dedup"][i] == bodies[i] for i in range(2, 40))
    assert set(kept["near-duplicate removal"]) == set(range(40))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(kept["source mixing"]) <= set(range(40))
    assert len(kept["source mixing"]) > 20
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= corpus_pipeline.CONTEXT


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (1, None, None, None, None), (None, "", "en", "web", 0)]])
def test_nothing_worth_keeping(spark, rows):
    assert corpus_pipeline.run(spark, written(spark, rows)).collect() == []
