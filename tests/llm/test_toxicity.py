"""Held-out accuracy on made-up texts, and what a score may depend on."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peoplestar.llm.toxicity import score_toxicity, train, training_sample, word_ids


def _examples(seed: int, n: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(rng.randint(5, 300))]
        labels.append(int(i % 5 == 0))
        for _ in range(2 * labels[-1]):
            words.insert(rng.randint(0, len(words)), rng.choice(["ninny", "nitwit", "lout"]))
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model():
    texts, labels = _examples(1, 500)
    return train(texts, labels, ["en", None] * 250)


def test_held_out_accuracy(model):
    texts, labels = _examples(2, 500)
    predicted = np.concatenate([model.scores([word_ids(t)]) for t in texts]) >= 0.7
    assert (predicted == np.array(labels)).mean() > 0.95


def test_scores_do_not_depend_on_the_batch(model):
    ids = [word_ids(t) for t in _examples(3, 40)[0]] + [word_ids("")]
    assert np.allclose(model.scores(ids), [model.scores([x])[0] for x in ids])


def test_every_text_gets_a_score(model, documents, no_documents):
    rows = score_toxicity(documents, model).collect()
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    other = score_toxicity(documents.withColumn("lang", F.lit("zz")), model).collect()
    assert {(r["doc_id"], r["score"]) for r in rows} == {(r["doc_id"], r["score"]) for r in other}
    assert score_toxicity(no_documents, model).count() == 0


def test_labels_of_one_kind_give_every_text_the_same_score(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(3, None)], "doc_id long, toxic int")
    texts, toxic, langs = training_sample(documents, labels, F.col("doc_id") != 4, max_docs=10)
    assert len(texts) == len(toxic) == len(langs) == 10
    for known, share in (([0, 0], 0.25), ([1], 2 / 3), ([], 0.5)):
        rows = score_toxicity(documents, train(["a b"] * len(known), known, [None] * len(known))).collect()
        assert len(rows) == documents.count() and {round(r["score"], 6) for r in rows} == {round(share, 6)}
