"""Counts against a direct computation, and verdicts on clear cases."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from peoplestar.llm.quality import js_distance, judge, keep_good, language_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str | None) -> tuple:
    text = text or ""
    w, windows, repeated = WORD.findall(text), {}, set()
    for i in range(len(w) - 7):
        windows.setdefault(tuple(w[i:i + 8]), []).append(i)
    for at in windows.values():
        for i in at if len(at) > 1 else ():
            repeated.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rules(documents, texts):
    rows = judge(documents, language_references(documents)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, *_, n_repeat = expected = _counts(texts[r["row"]["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (n_words < 20 or 100 * n_repeat > 30 * n_words)
        assert not (r["kept"] and r["base_failed"])


def test_prose_stays_and_noise_goes(spark):
    rng, vocabulary = random.Random(4), "the the of and to in that for on river stone light house hill walk over under green day".split()
    good = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)]
    noise = [" | ".join(f"{c}{i}%" for c in "abcdefghijklmnopqrstuvwxyz" * 3) for i in range(3)]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + noise)], "doc_id long, text string, lang string")
    kept = keep_good(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_every_language_has_its_own_common_words(spark):
    # made-up languages in three scripts, a frequent one and two rare ones, and one of too few documents
    rng = random.Random(6)
    letters = {"aa": "abcdefgh", "bb": "абвгдежз", "cc": "αβγδεζηθ", "dd": "mnopqrst"}
    lexicon = {k: ["".join(rng.choices(v, k=rng.randint(2, 6))) for _ in range(60)] for k, v in letters.items()}
    prose = lambda k: " ".join(rng.choices(lexicon[k], weights=[40 / (1 + i) for i in range(60)], k=250))
    rows = [(prose(k), k) for k, n in (("aa", 200), ("bb", 30), ("cc", 30), ("dd", 3)) for _ in range(n)]
    salad = [(" ".join(rng.choices(lexicon[k][30:], k=250)), k) for k in ("bb", "cc")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + salad)], "doc_id long, text string, lang string")
    references = {r["ref_lang"]: r["common"] for r in language_references(table).collect()}
    assert references.keys() == {"aa", "bb", "cc"}
    assert all(len(words) == 8 and set(words) <= set(lexicon[k]) for k, words in references.items())
    assert {r["doc_id"] for r in keep_good(table).collect()} == set(range(len(rows)))


def test_distance(spark):
    d = lambda p, q: spark.range(1).select(js_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
    assert d([1.0, 0.0], [0.0, 1.0]) == pytest.approx(1)
    assert d([0.3, 0.7], [0.3, 0.7]) == pytest.approx(0)


def test_empty_table(no_documents):
    assert keep_good(no_documents).count() == 0
