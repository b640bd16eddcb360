"""Alignment of two tokenizers against a plain reading, byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from peoplestar.llm import queries
from peoplestar.llm.alignment import ByteTokens, align_tokens, overlaps, tokenizers

#: Texts made up for the test: control strings, double spaces, rare letters, the mark for a space.
ODD = ["<s> hi</s> <|endoftext|>", " leading", "trailing ", "two  spaces\n\nand lines\t.", "漢字 と 🙂 ﬁne", "a▁b", "<0x41> \0", " ", "naïve café"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain(files, text):
    """(A ids, B ids, groups, links) with each token's end found by decoding it."""
    a_side, b_side = tokenizers(*files)
    if not text:
        return [], [], [], []
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = b_side.model.encode(text)
    a_bytes = [a_side.token_bytes[i] for i in a]
    b_bytes = [b_side.token_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], [], []
    ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (a_bytes, b_bytes)]
    groups, links, before = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        now = tuple(side.index(end) + 1 for side in ends)
        groups.append((a[before[0]:now[0]], b[before[1]:now[1]]))
        links.append((a[now[0] - 1], b[now[1] - 1]))
        before = now
    return a, b, groups, links


def test_overlaps_are_all_pairs_that_share_a_byte():
    a, b = np.array([2, 3, 7, 9]), np.array([1, 3, 4, 5, 9])
    span = lambda ends: [set(range(s, e)) for s, e in zip([0, *ends[:-1]], ends)]
    expected = {(i, j) for i, x in enumerate(span(a)) for j, y in enumerate(span(b)) if x & y}
    found = list(overlaps(a, b).itertuples(index=False, name=None))
    assert set(found) == expected and len(found) == len(expected)


def test_texts_are_encoded_whole(files, monkeypatch):
    side, seen = ByteTokens(files[0]), []
    encode = side.encoding.encode_ordinary
    monkeypatch.setattr(side.encoding, "encode_ordinary", lambda text: seen.append(text) or encode(text))
    texts = ["words that all differ", "and a few more of them"]
    found = side.ids(texts)
    assert seen == [" " + text for text in texts]
    assert side.covers(found, texts) == [True, True] and side.covers(found, texts[::-1]) == [False, False]


def test_groups_and_links(spark, files, texts):
    rows = [t for t in texts if len(t or "") < 5000] + ODD
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, a_ids int").repartition(3)
    found = {r["doc_id"]: r for r in align_tokens(table, *files).collect()}
    for i, text in enumerate(rows):
        a, b, groups, links = _plain(files, text)
        assert (found[i]["a_ids"], found[i]["b_ids"]) == (a, b), text
        assert [tuple(g) for g in found[i]["groups"]] == [(len(x), len(y)) for x, y in groups]
        assert [tuple(link) for link in found[i]["links"]] == links


def test_query_counts_links_over_all_documents(spark, files, texts, scratch_dir):
    rows = [(None if i % 7 == 3 else i // 2, t) for i, t in enumerate([t for t in texts if len(t or "") < 3000] + ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    plain = [(doc_id, *_plain(files, text)) for doc_id, text in rows]
    count = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = []
    for doc_id, a, b, groups, links in plain:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected.append((doc_id, len(a), len(b), len(groups), len(links), sum(count[link] == most[link[1]] for link in links),
                         sum(count[link] for link in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    found = [tuple(r) for r in queries.aligned_tokens(spark, scratch_dir).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_empty_table(no_documents, files):
    assert align_tokens(no_documents, *files).count() == 0
