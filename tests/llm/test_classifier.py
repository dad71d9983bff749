"""The quality classifier on made-up texts: held-out accuracy, odd texts and labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pushlens.llm.classifier import quality_scores, trained

WORDS = [a + b for a in "bcdfglmnprst" for b in ("an", "e", "ilo", "ora", "umé", "in", "os")]


def text(draw: random.Random, good: bool) -> str:
    words = [draw.choice(WORDS) for _ in range(draw.randint(30, 120))]
    if good:
        return " ".join(words)
    return " ".join(w + "!!" for w in words) if draw.random() < 0.5 else " ".join(w for w in words[:20] for _ in range(6))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(2)
    kinds = [draw.random() < 0.7 for _ in range(900)]
    odd = [(900, None), (901, ""), (902, " \n"), (903, "word"), (904, "日本語 🎉"), (905, "long words " * 40_000), (None, "no id")]
    rows = [(i, text(draw, good), 0) for i, good in enumerate(kinds)] + [(i, t, 0) for i, t in [*odd, odd[3]]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int").repartition(4)
    return docs, kinds


def test_tells_good_from_bad_texts_that_it_was_not_shown(spark, corpus):
    docs, kinds = corpus
    labels = [(i, int(good), "x") for i, good in enumerate(kinds) if i % 5] + [(3, None, "x"), (5, 7, "x"), (901, 1, "x"), (None, 0, "x")]
    found = quality_scores(docs, "doc_id", spark.createDataFrame(labels, "doc_id int, good int, text string"), "good").collect()
    assert len(found) == 908 and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[900] == scores[901] == scores[902]
    held_out = [i for i in range(900) if i % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == kinds[i] for i in held_out]) > 0.97
    # A probability means what it says: scores agree with how often the label is 1.
    assert abs(np.mean([scores[i] for i in held_out]) - np.mean([kinds[i] for i in held_out])) < 0.05


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_without_two_kinds_of_labels_all_score_alike(spark, labels, score):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame(labels, "doc_id int, good int")
    assert {r.score for r in quality_scores(docs, "doc_id", labels, "good").collect()} == {score}
    assert quality_scores(docs.limit(0), "doc_id", labels, "good").collect() == []


def test_temperature_admits_doubt_where_labels_are_random():
    draw = np.random.default_rng(1)
    features, labels = draw.normal(size=(600, 64)), (draw.random(600) < 0.5).astype(float)
    fresh = trained(features, labels).probabilities(draw.normal(size=(500, 64)))
    assert np.mean(np.abs(fresh - 0.5)) < 0.2
