"""Held-out accuracy on texts made for the test."""

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm.additive_quality import FEATURES, AdditiveModel, fit, keep_good, score_quality, text_features, train_quality


def made_text(rng, good):
    """Prose-like words, or words with made-up junk between them."""
    words = ["".join(rng.choice("abcdeilmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
    return " ".join(words) if good else " ".join(w + rng.choice(("***", "%%%", "")) for w in words)


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(9)
    rows = [(i, made_text(rng, i % 3 > 0), "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (700, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit(x[:2000], y[:2000])
    assert np.mean((model.chance(x[2000:]) >= 0.5) == y[2000:]) > 0.9


def test_features_and_models_of_nothing():
    assert text_features(pa.array([None, "", " "], pa.string())).tolist() == [[0.0] * len(FEATURES)] * 3
    assert AdditiveModel().chance(np.zeros((1, len(FEATURES)))).tolist() == [0.5]
    assert fit(np.zeros((2, 1)), np.ones(2)).chance(np.zeros((1, 1)))[0] > 0.9
