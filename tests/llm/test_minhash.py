"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

from peoplestar.llm.components import connected_components
from peoplestar.llm.minhash import drop_near_duplicates, near_duplicates


def _sets(texts: list, n: int) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = {}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        out[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    return out


def expected_groups(sets: dict) -> dict:
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_groups_match_all_pairs(documents, texts):
    sets = _sets(texts, 4)
    rows = near_duplicates(documents, shingle=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected_groups(sets)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_pairs_that_share_a_template_with_many_others(spark):
    # made-up documents: a template of 700 words and 100 of their own, of which pairs have all but a few in common
    rng = random.Random(8)
    own = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    template, texts = own(700), []
    for _ in range(60):
        words = own(100)
        texts += [" ".join(template + words), " ".join(template + words[:20] + own(80))]
    texts += [" ".join(template + own(100)) for _ in range(300)]
    rng.shuffle(texts)
    sets = _sets(texts, 4)
    expected = expected_groups(sets)
    assert len(set(expected.values())) == len(texts) - 60
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(table, shingle=4).collect()} == expected


def test_one_document_of_each_group_stays_unchanged(documents, texts):
    left = drop_near_duplicates(documents, shingle=4)
    assert left.columns == documents.columns
    groups = expected_groups(_sets(texts, 4))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, g in groups.items() if i == g)


def test_one_row_stays_where_ids_are_equal_or_missing(spark):
    rows = [(7, "the same words in both rows"), (7, "the same words in both rows"), (7, "other words under this id"),
            (None, "a text without any id"), (None, "a text without any id"), (None, "the same words in both rows")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4).collect()
    assert sorted(r["text"] for r in left) == sorted({text for _, text in rows})
    listed = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in listed) == [
        (0, 0, False), (0, 0, True), (0, 0, True), (7, 0, False), (7, 0, False), (7, 7, True)]


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 9), (9, 7), (5, 5)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in rows} == {i: 100 for i in range(101, 161)} | {7: 3, 9: 3}
