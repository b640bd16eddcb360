"""Benchmark passages against a direct scan of all windows."""

from __future__ import annotations

import re

import pytest

from peoplestar.llm import decontaminate
from peoplestar.llm.decontaminate import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(texts: list, items: list) -> dict:
    grams = {}
    for item, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9)) if w else ():
            grams.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = {}
    for d, text in enumerate(texts):
        w, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in grams:
                    hit.update(range(i, i + n))
                    found |= grams[g]
        out[d] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


@pytest.fixture()
def items(texts):
    passage = texts[8]
    return [(1, passage), (2, passage.upper()), (30, "Two, WORDS!"), (4, None), (5, "?!"), (None, texts[5][:200]), (7, "never seen here at all"), (7, "spam")]


@pytest.mark.parametrize("held", [1_000_000, 0])
def test_report_matches_direct_scan(spark, documents, texts, items, held, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_NGRAMS", held)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination_report(documents, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == _expected(texts, items)
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in rows)
    left = drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert {r["doc_id"] for r in left.collect()} == {r["doc_id"] for r in rows if not r["contaminated"]}


def test_empty_tables(spark, documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(no_documents, nothing).count() == 0
    assert contamination_report(documents, nothing).where("contaminated").count() == 0


def test_rows_with_equal_or_missing_ids_are_judged_each_by_itself(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    benchmark = spark.createDataFrame([("item", passage)], "item_id string, text string")
    rows = [(None, f"start {passage} end"), (None, "clean words"), (5, passage), (5, "more clean words"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = contamination_report(docs, benchmark).select("doc_id", "n_words", "n_hit", "contaminated").collect()
    assert sorted(map(tuple, report), key=repr) == sorted(
        [(None, 14, 12, True), (None, 2, 0, False), (5, 12, 12, True), (5, 3, 0, False), (6, 0, 0, False)], key=repr)
    assert sorted(map(tuple, drop_contaminated(docs, benchmark).collect()), key=repr) == sorted([rows[1], rows[3], rows[4]], key=repr)
