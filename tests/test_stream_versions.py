"""The stateful processor of the change stream on random feeds, in random order and batches."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Row

from peoplestar.streaming import versions
from peoplestar.streaming.versions import NONE, GroupProcessor, VersionProcessor, follow


class _Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class _Map(dict):
    getValue, updateValue = dict.get, dict.__setitem__


class _Handle:
    getValueState = staticmethod(lambda name, schema: _Value())
    getMapState = staticmethod(lambda name, key, value: _Map())


def test_any_order_and_batches_give_the_versions_of_the_ordered_feed(monkeypatch):
    monkeypatch.setattr(versions, "BLOCK", 4)
    rng = random.Random(3)
    pick = lambda: rng.choice([NONE, 1, 2, 3])
    for _ in range(400):
        start, before = rng.choice([NONE, 50]), [1, 2, rng.choice([NONE, 3])]
        feed = [[i, rng.randint(0, 99), pick(), pick(), NONE] for i in rng.sample(range(40), rng.randint(0, 20))]
        expected = [[1, start, *before], *follow([1, start, *before], sorted(feed))]
        processor = VersionProcessor()
        processor.init(_Handle())
        processor.handleInitialState((7,), Row("start", "values_before")(start, before), None)
        rows = {}
        arriving = feed + rng.sample(feed, len(feed) // 3)
        rng.shuffle(arriving)
        while arriving:
            size = rng.randint(1, 6)
            batch, arriving = arriving[:size], arriving[size:]
            for out in processor.handleInputRows((7,), iter([Row("change_id", "day", "changed", "reason")(i, day, values, None)
                                                             for i, day, *values in batch]), None):
                rows[out.version_no] = out
        found = [rows[no] for no in sorted(rows) if not rows[no].removed]
        none = lambda values: [None if v == NONE else v for v in values]
        ends = [v[1] - 1 for v in expected[1:]] + [None]
        assert [[r.version_no, r.start, r.end, *r["values"]] for r in found] == (
            [[no, *none([day]), end, *none(values)] for (no, day, *values), end in zip(expected, ends)] if len(expected) > 1 else [])


def test_changes_of_unknown_people_are_rejected():
    processor = VersionProcessor()
    processor.init(_Handle())
    change = Row("change_id", "day", "changed", "reason")
    out = list(processor.handleInputRows((7,), iter([change(1, 5, [1], None), change(1, 5, [1], None), change(2, 5, [9], "unknown_department")]), None))
    assert [(r.change_id, r.reason) for r in out] == [(1, "unknown_employee"), (2, "unknown_employee")]


def test_employees_of_a_group_share_one_read_and_write_of_the_store(monkeypatch):
    monkeypatch.setattr(versions, "LARGE", 200)
    monkeypatch.setattr(versions, "BLOCK", 16)
    rng, feeds = random.Random(5), {}
    processor = GroupProcessor(2)
    processor.init(_Handle())
    processor.handleInitialState((0,), pd.DataFrame({"people": [[n for number in range(50) for n in (number, 10, 1, 2)]]}), None)
    uses = []
    for name in ("get", "update"):
        monkeypatch.setattr(processor.people, name, lambda *a, name=name, use=getattr(processor.people, name): (uses.append(name), use(*a))[1])
    rows = {}
    for batch in range(3):
        new = [(rng.choice([0, rng.randrange(51)]), i, None, rng.randint(0, 99), rng.choice([NONE, 1, 2]), rng.choice([NONE, 3])) for i in range(batch, 900, 3)]
        for number, i, _, *change in new:
            feeds.setdefault(number, []).append([i, *change])
        frame = pd.DataFrame(new, columns=["employee_number", "change_id", "reason", "day", "a", "b"]).astype({"reason": object})
        for out in processor.handleInputRows((0,), iter([frame[:100], frame[100:]]), None):
            rows |= {(r.employee_number, r.version_no): r for r in out.itertuples() if r.reason is None}
            assert {r.reason for r in out.itertuples() if r.employee_number == 50} <= {"unknown_employee"}
    assert uses == ["get", "update"] * 3
    assert processor.large  # the blocks with many changes
    expected = {(number, v[0]): (v[1], v[2:]) for number in range(50)
                for v in [[1, 10, 1, 2], *follow([1, 10, 1, 2], sorted(feeds[number]))]}
    assert {key: (r.start, r[6]) for key, r in rows.items() if not r.removed} == {
        key: v for key, v in expected.items() if (key[0], 2) in expected}
