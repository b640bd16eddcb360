"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from peoplestar.llm import merkle, queries


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """(top, path of every leaf as (text before, text after))."""
    paths, members = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        for i, inside in enumerate(members):
            start = i - i % 8
            for leaf in inside:
                paths[leaf].append(("".join(level[start:i]), "".join(level[i + 1:start + 8])))
        members = [sum(members[i:i + 8], []) for i in range(0, len(level), 8)]
        level = [_hash(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def _proofs(rows):
    """Expected result for rows (doc_id, text, lang, source, n_chars) in any order."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [_tree([_leaf((r[0], r[3], r[2], r[4], r[1])) for r in group]) for group in groups]
    root, above = _tree([top for top, _ in trees])
    for group, (top, paths), rest in zip(groups, trees, above):
        for (doc_id, text, lang, source, n), path in zip(group, paths):
            lower = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = _leaf((doc_id, source, lang, n, lower if zlib.crc32(str(doc_id).encode()) % 3 == 0 else text))
            for before, after in path + rest:
                folded = _hash(before, folded, after)
            yield (doc_id, _leaf((doc_id, source, lang, n, text)), top, root, _hash(*[b + a for b, a in path + rest]), folded, folded == root)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "de": 9, None: 65, "": 1, "É": 2, "z": 64, "fr": 3, "es": 8, "it": 17, "nl": 1}])
def test_proofs_of_every_document(spark, scratch_dir, sizes):
    texts = ["Some Text", None, "", "plain", "ÄÖ A"]
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 3 - 50, texts[i % 5], lang, [None, "web"][i % 2], [7, None, 123][i % 3]) for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(5).write.parquet(
        f"{scratch_dir}/documents.parquet")
    found = sorted(map(tuple, queries.document_proofs(spark, scratch_dir).collect()))
    assert found == sorted(_proofs(rows))
    assert len(rows) < 9 or {r[-1] for r in found} == {True, False}


def test_repeated_missing_and_clashing(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "b", "x"), (1, "c", "y"), (1, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, tree string, lang string")
    proofs = merkle.merkle_manifest(table, columns=["doc_id", "tree"], group="lang", key="doc_id")
    checked = proofs.select("doc_id", (merkle.folded("leaf", "path") == proofs["root"]).alias("ok")).collect()
    assert len(checked) == 5 and all(r["ok"] for r in checked)
    assert merkle.merkle_manifest(table.where("false"), columns=["doc_id"], group="lang", key="doc_id").count() == 0
