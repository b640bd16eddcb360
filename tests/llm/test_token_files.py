"""Round trips of the token records, and counts from the length histogram."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from peoplestar.llm.encoding import encoder
from peoplestar.llm.token_counts import length_histogram, length_quantiles, totals_at
from peoplestar.llm.token_files import frame, read_token_files, unframe, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _ids(tokenizer_file: str, text: str | None) -> list[int]:
    return encoder(tokenizer_file).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_tokenizers_ids(tokenizer_file, texts):
    odd = ["a  b", " x", "x ", "\n y \n z\t q", "a\n b", "a \nb", "<|endoftext|> hi<|endoftext|>", "don't, ²a ª ⅷ. 漢字, \0 \0a", " , .", ",. , a,."]
    for text in odd + [t or "" for t in texts]:
        assert np.frombuffer(encoder(tokenizer_file).encode(text), "<u4").tolist() == _ids(tokenizer_file, text)


def test_files_read_back_in_order_and_shuffled(spark, documents, texts, tokenizer_file, scratch_dir):
    write_token_files(documents, f"{scratch_dir}/tokens", tokenizer_file)
    rows = {r["doc_id"]: r for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*_ids(tokenizer_file, text), 0]
        assert (rows[i]["start"], bytes(rows[i]["ids"])) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    shuffled = read_token_files(spark, f"{scratch_dir}/tokens", shuffle_seed=1).collect()
    assert {r["doc_id"]: r for r in shuffled} == rows and len(shuffled) == len(texts)


def test_missing_ids_read_back_as_missing(spark, tokenizer_file, scratch_dir):
    table = spark.createDataFrame([(3, "b"), (None, "a"), (None, "a")], "doc_id long, text string")
    write_token_files(table, f"{scratch_dir}/tokens", tokenizer_file)
    rows = read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 3]


def test_empty_table(spark, no_documents, tokenizer_file, scratch_dir):
    write_token_files(no_documents, f"{scratch_dir}/none", tokenizer_file)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert length_histogram(no_documents, tokenizer_file).count() == 0


def test_damage_is_noticed():
    record = frame(b"some data")
    assert unframe(record) == b"some data"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_histogram_answers_every_limit(documents, texts, tokenizer_file):
    lengths = [len(_ids(tokenizer_file, t)) for t in texts]
    rows = length_histogram(documents, tokenizer_file).collect()
    assert {r["limit"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["limit"]
        assert (r["documents"], r["longer"]) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert r["tokens_within"] == sum(n for n in lengths if n <= limit)
        assert r["truncated_total"] == sum(min(n, limit) for n in lengths)
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_limits_between_lengths_and_quantiles(spark):
    lengths = [0, 3, 3, 10, 10, 10, 50, 7000]
    rows = [(n, lengths.count(n), sum(m <= n for m in lengths) / len(lengths)) for n in sorted(set(lengths))]
    histogram = spark.createDataFrame(rows, "limit long, documents long, share_within double")
    limits = [1, 10, 4096, 9000]
    assert {r["limit"]: tuple(r)[1:] for r in totals_at(histogram, limits).collect()} == {
        n: (lengths.count(n), sum(m > n for m in lengths), sum(m for m in lengths if m <= n), sum(min(m, n) for m in lengths),
            sum(m <= n for m in lengths) / len(lengths)) for n in limits}
    found = {r["quantile"]: r["n_tokens"] for r in length_quantiles(histogram, [0, 0.3, 0.5, 0.75, 1]).collect()}
    assert found == {0: 0, 0.3: 3, 0.5: 10, 0.75: 10, 1: 7000}
