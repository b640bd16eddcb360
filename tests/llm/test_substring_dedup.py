"""Removed passages against a direct search of all windows."""

from __future__ import annotations

import random

from peoplestar.llm.substring_dedup import remove_repeats, repeats


def _expected(texts: list, length: int) -> dict:
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_removes_every_repeated_window(documents, texts):
    rows = remove_repeats(documents, 100).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == _expected(texts, 100)
    for r in rows:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])


def test_rows_with_equal_or_no_ids_are_documents_of_their_own(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abcdefghij ", k=n))  # made-up text
    twice, passage, starts, other = word(300), word(150), [word(40), word(170)], word(250)
    rows = [(None, starts[0] + passage), (None, starts[1] + passage), (None, other), (7, twice), (7, twice), (7, word(200))]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    whole = sorted((i or 0, t) for i, t in rows)
    whole.remove((7, twice))
    assert (7, "") in kept
    kept.remove((7, ""))
    shortened = [k for k in kept if k not in whole]
    assert len(kept) == len(whole) and len(shortened) == 1 and shortened[0] in [(0, s) for s in starts]


def test_index_marks_all_but_the_first_of_equal_windows():
    rng = random.Random(3)
    for _ in range(60):
        length, base = rng.choice([18, 25]), [bytes(rng.choices(b"abc", k=rng.randint(5, 90))) for _ in range(5)]
        parts = [b"".join(rng.choices(base, k=rng.randint(1, 3))) for _ in range(rng.randint(1, 7))]
        seen, expected = set(), []
        for part in parts:
            for i in range(len(part)):
                window = part[i:i + length]
                expected.append(len(window) == length and window in seen)
                seen.add(window)
        assert repeats(parts, length).tolist() == expected


def test_empty_table(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_anchors_are_computed_and_shuffled_once(documents):
    plan = remove_repeats(documents)._jdf.queryExecution().executedPlan().toString()
    # one pass each to find the anchors, cut out the segments, index them and remove what repeats
    assert plan.count("MapInArrow") == 4, plan
