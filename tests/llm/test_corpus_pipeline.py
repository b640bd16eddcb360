"""The corpus pipeline and the document queries over a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from peoplestar.llm import queries

WORDS = "the of and to in that for on river stone light house hill walk over under green day quiet garden".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose with copies, a benchmark passage, noise, and rows with equal or no ids."""
    rng = random.Random(3)
    prose = lambda n=150: " ".join(rng.choices(WORDS, k=n)) + f" {rng.getrandbits(60)}"
    item = " ".join(f"question{i}" for i in range(14))
    rows = [(i, prose(), "en", "ab"[i % 2]) for i in range(60)]
    rows += [(100, rows[0][1], "en", "a"), (101, rows[0][1] + " more", "en", "b"), (102, f"{prose()} {item} {prose()}", "en", "a"),
             (103, "## | " * 300, "en", "a"), (104, None, None, None), (105, "", "en", "a"), (106, "few words", "en", "a"),
             (7, prose(), "en", "a"), (None, prose(), "en", None), (None, prose(), "en", "b"), (None, rows[5][1], "en", "b")]
    folder = str(tmp_path_factory.mktemp("run-corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "cast(length(text) AS long) AS n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_every_stage_takes_effect(spark, corpus):
    folder, rows = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
        docs.write.parquet(out := f"{folder}/stage{len(left)}")
        docs = spark.read.parquet(out)
        left.append(sorted(r["text"] or "" for r in docs.collect()))
    prose = [t for _, t, *_ in rows if t and len(t.split()) > 100 and "#" not in t]
    assert left[0] == sorted(prose)
    # one of each text stays, and the text with a word more is one of the first document's copies
    assert set(left[1]) <= set(prose) and len(left[1]) == len(set(prose)) - 1
    assert left[2] == [t for t in left[1] if "question3" not in t]
    sizes = {t: len(t.split()) for t in left[2]}
    assert set(left[3]) <= set(left[2]) and abs(sum(sizes[t] for t in left[3]) - sum(sizes.values())) <= 3 * max(sizes.values())


def test_run_returns_the_token_records(spark, corpus):
    records = corpus_pipeline.run(spark, corpus[0]).orderBy("start").collect()
    assert len(records) > 50
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(records, records[1:]))


def test_digests_of_the_document_queries(spark, corpus):
    folder, rows = corpus
    unique = [r for r in rows if r[0] is not None and r[0] != 7]
    cut = {r["doc_id"]: r for r in queries.repeated_substrings(spark, folder).collect()}
    hits = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder).collect()}
    groups = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text, *_ in unique:
        text = text or ""
        assert cut[i]["n_bytes"] == len(text.encode())
        assert hits[i]["n_words"] == len(re.findall("[0-9a-z]+", text.lower()))
        assert (hits[i]["n_hit"], hits[i]["n_items"], hits[i]["contaminated"]) == ((14, 1, True) if i == 102 else (0, 0, False))
        assert hits[i]["items_sha256"] == sha("q1" if i == 102 else "")
    assert (cut[100]["n_removed"], cut[100]["n_spans"], cut[100]["kept_sha256"]) == (cut[100]["n_bytes"], 1, sha(""))
    assert (cut[101]["n_removed"], cut[101]["kept_sha256"]) == (cut[100]["n_bytes"], sha(" more"))
    assert cut[1]["n_removed"] == 0 and cut[1]["kept_sha256"] == sha(rows[1][1])
    assert groups[100]["component_id"] == groups[101]["component_id"] == 0 and groups[0]["kept"] and not groups[100]["kept"]


def test_token_records_hold_all_ids(spark, corpus):
    from tokenizers import Tokenizer

    folder, rows = corpus
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows if i is not None and i != 7}
    found = {r["doc_id"]: r for r in queries.token_records(spark, folder).collect()}
    for i, expected in ids.items():
        assert found[i]["n_tokens"] == len(expected)
        assert found[i]["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in expected))
