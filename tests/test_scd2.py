"""Slowly changing dimension operators against hand-computed cases and a
brute-force sequential application of updates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from peoplestar.operators.scd2 import apply_partial_updates, integrity_problems, refresh_from_snapshot

from .builders import D, rows_of

TRACKED = ["dept", "level", "income"]
CUR_SCHEMA = "k long, dept int, level int, income int, effective_start_date date"
UPD_SCHEMA = "k long, seq long, eff date, dept int, level int, income int"


def _apply(spark, current, updates, as_of="2025-12-31", chunk_rows=1_000_000):
    cur = spark.createDataFrame(current, CUR_SCHEMA)
    ups = spark.createDataFrame(updates, UPD_SCHEMA)
    out = apply_partial_updates(cur, ups, key="k", seq="seq", date="eff", tracked=TRACKED, as_of=as_of,
                                chunk_rows=chunk_rows)
    return rows_of(out, "k", "version_no", "dept", "level", "income", "effective_start_date",
                   "effective_end_date", "is_current")


def sequential(current, updates, as_of):
    """One update at a time, the way an operational system applies them."""
    out = []
    by_key = {}
    for u in sorted(updates, key=lambda u: u[1]):
        by_key.setdefault(u[0], []).append(u)
    for k, dept, level, income, start in current:
        state = {"dept": dept, "level": level, "income": income}
        versions = [[dict(state), start, None]]
        for _, _, eff, *vals in by_key.get(k, []):
            eff = eff or dt.date.fromisoformat(as_of)
            new = {a: (v if v is not None else state[a]) for a, v in zip(TRACKED, vals)}
            if all(v is None or v == state[a] for a, v in zip(TRACKED, vals)):
                continue
            prev_start = versions[-1][1]
            begin = eff if prev_start is None else max(eff, prev_start + dt.timedelta(days=1))
            versions[-1][2] = begin - dt.timedelta(days=1)
            versions.append([new, begin, None])
            state = new
        if len(versions) == 1:
            continue
        for i, (st, begin, end) in enumerate(versions):
            out.append((k, i + 1, st["dept"], st["level"], st["income"], begin, end,
                        1 if i == len(versions) - 1 else 0))
    return sorted(out, key=repr)


def test_two_same_day_changes_open_consecutive_days(spark):
    got = _apply(spark, [(1, 2, 2, 6000, D("2025-01-01"))],
                 [(1, 1, D("2025-03-01"), 1, None, None), (1, 2, D("2025-03-01"), None, 3, 7500)])
    assert got == [(1, 1, 2, 2, 6000, D("2025-01-01"), D("2025-02-28"), 0),
                   (1, 2, 1, 2, 6000, D("2025-03-01"), D("2025-03-01"), 0),
                   (1, 3, 1, 3, 7500, D("2025-03-02"), None, 1)]


def test_change_dated_before_start_moves_after_it(spark):
    got = _apply(spark, [(1, 2, 2, 6000, D("2025-01-01"))], [(1, 1, D("2024-06-01"), None, None, 6500)])
    assert got == [(1, 1, 2, 2, 6000, D("2025-01-01"), D("2025-01-01"), 0),
                   (1, 2, 2, 2, 6500, D("2025-01-02"), None, 1)]


def test_no_op_between_changes_is_skipped(spark):
    ups = [(1, 1, D("2025-02-01"), None, None, 20), (1, 2, D("2025-03-01"), None, None, 20),
           (1, 3, D("2025-04-01"), None, None, 30)]
    got = _apply(spark, [(1, 1, 1, 10, D("2025-01-01"))], ups)
    assert [r[4] for r in got] == [10, 20, 30]
    assert [r[7] for r in got] == [0, 0, 1]


def test_null_means_unchanged_and_only_no_ops_give_nothing(spark):
    got = _apply(spark, [(1, 1, 4, 10, D("2025-01-01")), (2, 1, 1, 10, D("2025-01-01"))],
                 [(1, 1, D("2025-02-01"), None, None, 20), (2, 2, D("2025-02-01"), 1, None, 10),
                  (2, 3, D("2025-02-02"), None, None, None)])
    assert got == [(1, 1, 1, 4, 10, D("2025-01-01"), D("2025-01-31"), 0),
                   (1, 2, 1, 4, 20, D("2025-02-01"), None, 1)]


def test_null_old_start_takes_effective_date(spark):
    got = _apply(spark, [(1, 1, 1, 10, None)], [(1, 1, D("2024-05-05"), 2, None, None)])
    assert got == [(1, 1, 1, 1, 10, None, D("2024-05-04"), 0), (1, 2, 2, 1, 10, D("2024-05-05"), None, 1)]


def test_null_effective_date_means_as_of(spark):
    got = _apply(spark, [(1, 1, 1, 10, D("2025-01-01"))], [(1, 1, None, 2, None, None)], as_of="2025-06-30")
    assert got[-1][5] == D("2025-06-30")


@pytest.mark.parametrize("chunk_rows,hot", [(1_000_000, 60), (7, 60), (25, 400), (1, 30)])
def test_matches_sequential_application_on_random_feeds(spark, chunk_rows, hot):
    rng = random.Random(7 + chunk_rows)
    current, updates, seq = [], [], 0
    for k in range(1, 41):
        start = None if k % 9 == 0 else D("2024-01-01") + dt.timedelta(days=rng.randint(0, 400))
        current.append((k, rng.randint(1, 3), rng.randint(1, 5), rng.choice([10, 20, 30]), start))
        # key 1 is hot: it receives many changes, several on one day and late ones
        for _ in range(hot if k == 1 else rng.randint(0, 6)):
            seq += 1
            eff = None if rng.random() < 0.05 else D("2023-06-01") + dt.timedelta(days=rng.randint(0, 900))
            vals = [rng.choice([None, None, 1, 2, 3]), rng.choice([None, 1, 2, 3, 4, 5]),
                    rng.choice([None, 10, 20, 30])]
            updates.append((k, seq, eff, *vals))
    rng.shuffle(updates)
    got = _apply(spark, current, updates, as_of="2025-12-31", chunk_rows=chunk_rows)
    assert got == sequential(current, updates, "2025-12-31")


def test_snapshot_refresh_closes_changed_and_opens_new(spark):
    versions = spark.createDataFrame([
        (1, 1, 1, 10, D("2023-01-01"), D("2024-12-31"), 0),
        (1, 2, 2, 20, D("2025-01-01"), None, 1),
        (2, 1, 1, 10, D("2025-01-01"), None, 1),
        (3, 1, 1, 10, D("2025-12-31"), None, 1)],
        "k long, vk long, dept int, income int, effective_start_date date, effective_end_date date, is_current int")
    snap = spark.createDataFrame([(1, 3, 20), (2, 1, 10), (3, 2, 10), (4, 1, 50)], "k long, dept int, income int")
    out, flags = refresh_from_snapshot(versions, snap, key="k", version_key="vk", tracked=["dept", "income"],
                                       as_of="2025-12-31")
    got = rows_of(out, "k", "dept", "income", "effective_start_date", "effective_end_date", "is_current")
    assert got == sorted([
        (1, 1, 10, D("2023-01-01"), D("2024-12-31"), 0), (1, 2, 20, D("2025-01-01"), D("2025-12-30"), 0),
        (1, 3, 20, D("2025-12-31"), None, 1), (2, 1, 10, D("2025-01-01"), None, 1),
        (3, 1, 10, D("2025-12-31"), D("2025-12-31"), 0), (3, 2, 10, D("2026-01-01"), None, 1),
        (4, 1, 50, D("2025-12-31"), None, 1)], key=repr)
    assert rows_of(flags, "k", "change") == [(1, "changed"), (2, "unchanged"), (3, "changed"), (4, "new")]


def test_integrity_problems(spark):
    hist = spark.createDataFrame([
        (1, 1, D("2023-01-01"), D("2024-12-31"), 0), (1, 2, D("2025-01-01"), None, 1),
        (2, 3, D("2023-01-01"), None, 1), (2, 4, D("2024-01-01"), None, 1),
        (3, 5, None, D("2022-01-01"), 0), (3, 6, D("2024-01-01"), D("2023-01-01"), 1)],
        "k long, hid long, effective_start_date date, effective_end_date date, is_current int")
    got = rows_of(integrity_problems(hist, key="k", tie="hid"), "k", "problems")
    assert got == [(2, ["many_current", "overlap"]),
                   (3, ["current_closed", "end_before_start", "null_start"])]
