"""Target shares, the flow between overlapping sources and the chosen documents."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from peoplestar.llm.mixing import capped_targets, min_cost_flow, mix, mixed_documents, words_by_pattern


def test_targets_by_hand():
    # c may not exceed 3 x 10; what it gives up is shared 5 : 2 by a and b
    assert capped_targets({"a": 700, "b": 290, "c": 10}, (5, 2, 1), 1000, 3) == pytest.approx({"c": 30, "a": 970 * 5 / 7, "b": 970 * 2 / 7})
    assert capped_targets({None: 50, "z": 50}, (5, 2, 1), 100, 3) == pytest.approx({"z": 100 * 5 / 7, None: 100 * 2 / 7})
    assert capped_targets({}, (5, 2, 1), 0, 3) == {}


def test_flow_prefers_cheap_arcs():
    arcs = [("s", "a", 5, 0), ("s", "b", 5, 2), ("a", "t", 4, 0), ("b", "t", 9, 0), ("a", "b", 9, 1)]
    assert min_cost_flow(arcs, "s", "t") == [5, 5, 4, 6, 1]


def test_shared_documents_go_where_text_is_short():
    # b has no text of its own, so the shared documents serve b, and a lives on its own text
    used = words_by_pattern({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 3)
    assert dict(used) == {("a",): 100, ("a", "b"): 100}
    # beyond the first pass both are repeated before either is read a third time
    used = words_by_pattern({("a",): 100, ("a", "b"): 100}, {"a": 300, "b": 100}, 3)
    assert dict(used) == {("a",): 200, ("a", "b"): 200}


def test_mix_meets_targets_and_repeats(documents, texts):
    rows = mix(documents).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken, largest, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["times"] <= 3
        key = r["source_size"]
        taken[key] = taken.get(key, 0) + r["size"] * r["times"]
        largest[key], target[key] = max(largest.get(key, 0), r["size"]), r["target"]
    assert len(target) == 3
    assert all(abs(taken[k] - target[k]) <= largest[k] / 2 + 1 for k in target)
    assert sorted(mix(documents.repartition(5)).collect()) == sorted(rows)


def test_mixed_rows_and_empty_table(documents, no_documents):
    times = {r["doc_id"]: r["times"] for r in mix(documents).collect() if r["times"]}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == times
    assert mix(no_documents).count() == 0


def test_rows_with_equal_or_no_ids_are_used_up_to_the_limit(spark):
    rows = [(None if i % 2 else 7, f"text {i} " * 20, "a" if i < 4 else "b") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = {r["text"]: r["count"] for r in mixed_documents(table).groupBy("text").count().collect()}
    # a is short of text, so all of it is used three times; b gives the rest
    assert all(uses[text] == 3 for _, text, source in rows if source == "a")
    assert max(uses.values()) == 3 and abs(sum(uses.values()) - 40) <= 1


def test_equal_rows_are_chosen_one_by_one(spark):
    table = spark.createDataFrame([(7, "the same few words", "a")] * 60 + [(i, "other words", "b") for i in range(100, 140)],
                                  "doc_id long, text string, source string")
    rows = mix(table).collect()
    for size in {r["source_size"] for r in rows}:
        own = [r for r in rows if r["source_size"] == size]
        assert abs(sum(r["size"] * r["times"] for r in own) - own[0]["target"]) <= 3
    assert sorted(mix(table.repartition(3)).collect()) == sorted(rows)


def test_overlapping_sources(documents):
    both = mix(documents, sources=F.array(F.lit("all"), F.coalesce("source", F.lit("none"))))
    assert both.count() == documents.count()
