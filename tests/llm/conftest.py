"""Documents made up for the tests, with the odd rows that corpora hold."""

from __future__ import annotations

import random

import pytest


def _prose(rng: random.Random, n: int) -> str:
    vocabulary = ["the", "of", "and", "to", "in", "river", "stone", "Garten", "École", "maß", "walks", "quiet", "over", "light"]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list:
    """NULL, empty, blank, short, long, repeated and nearly repeated texts."""
    rng = random.Random(5)
    passage, base = _prose(rng, 60), _prose(rng, 300)
    near = base.split(" ")
    near[40] = "changed"
    return [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), passage, _prose(rng, 80) + passage + _prose(rng, 50),
            passage + passage, "spam spam " * 200, "héé ## | | $ " * 40, "x" * 5000, _prose(rng, 20000), "\x0b\x0cA\x85b c\r\n\r\nd",
            *[_prose(rng, rng.randint(1, 200)) for _ in range(40)]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``texts`` with gaps in the other columns, and columns named like working columns."""
    rows = [(i, t, [None, "en", "de", "xx"][i % 4], ["b", "a", None, "a"][i % 4], "kept", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, n_words double").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
