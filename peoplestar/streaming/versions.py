"""Employee versions kept in streaming state.

The state of an employee holds the latest version and the changes applied so far, in
blocks by change id, each with the version that was current before it. Changes that
come in order touch the last block only. A change that comes late is put in its place,
and the versions are worked out anew from its block on; a repeated one is dropped
because its block knows it. So a micro-batch reads the state of its own employees,
and of those only what follows the earliest new change.

Employees with neighbouring numbers share one entry of the state store, since reading
and writing an entry takes far longer than the changes of one employee. Only blocks
with many changes have entries of their own.
"""

from __future__ import annotations

import itertools
import pickle
from array import array
from collections import defaultdict, namedtuple
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Stands for NULL among stored numbers: an unchanged value, an unknown start.
NONE = -(1 << 62)
#: Change ids per block.
BLOCK = 1 << 16
#: Employee numbers per entry of the state store.
GROUP = 256
#: Bytes of changes from which a block has an entry of its own.
LARGE = 1 << 16

#: What the processor emits: a version that was opened, closed or ``removed``, or a change with the ``reason`` of its reject.
OUTPUT = ("employee_number long, version_no int, removed boolean, start int, end int, values array<int>, "
          "change_id long, reason string")
Output = Row(*[field.split()[0] for field in OUTPUT.split(", ")])
Change = namedtuple("Change", "change_id day changed reason")


def follow(version: list[int], changes: list[list[int]]) -> list[list[int]]:
    """The versions that ``changes`` (id, day, values) open after ``version`` (number, start, values).

    A value of ``NONE`` stays as it is; a change that alters nothing opens no version."""
    opened = []
    for _, day, *values in changes:
        number, start, *before = version
        after = [old if new == NONE else new for old, new in zip(before, values)]
        if after != before:
            version = [number + 1, day if start == NONE else max(day, start + 1), *after]
            opened.append(version)
    return opened


def _packed(rows: list[list[int]]) -> bytes:
    return array("q", [n for row in rows for n in row]).tobytes()


def _rows(data: bytes, width: int) -> list[list[int]]:
    numbers = array("q", bytes(data)).tolist()
    return [numbers[i:i + width] for i in range(0, len(numbers), width)]


class VersionProcessor(StatefulProcessor):
    """Applies changes (``change_id``, ``day``, ``values``, ``reason`` to reject them) per employee.
    The initial state holds each employee's current version (``start``, ``values``)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "version binary, block long")
        self.blocks = handle.getMapState("blocks", "block long", "before binary, changes binary")

    def handleInitialState(self, key: Any, initialState: Any, timerValues: Any) -> None:
        self.latest.update((_packed([[1, initialState.start, *initialState.values_before]]), -1))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known = self.latest.exists()
        arrived: dict[int, array] = defaultdict(lambda: array("q"))
        rejected: dict[int, str] = {}
        for row in rows:
            if known and row.reason is None:
                arrived[row.change_id // BLOCK].extend((row.change_id, row.day, *row.changed))
            else:
                rejected[row.change_id] = row.reason if known else "unknown_employee"
        for change_id, reason in rejected.items():
            yield Output(key[0], None, None, None, None, None, change_id, reason)
        if arrived:
            yield from self._apply(key[0], arrived)

    def _apply(self, number: int, arrived: dict[int, array]) -> Iterator[Row]:
        """Works block by block, so that an employee with very many changes needs little memory."""
        data, last_block = self.latest.get()
        latest, = _rows(data, len(data) // 8)
        width = len(latest)
        stored = lambda block: self._block(block, width) if block <= last_block else None
        added = lambda block: {change[0]: change for change in _rows(arrived[block], width)} if block in arrived else {}
        first = next((block for block in sorted(arrived) if not added(block).keys() <= (stored(block) or (None, {}))[1].keys()), None)
        if first is None:
            return  # all of them were applied before
        later = [block for (block,) in self.blocks.keys()] if first < last_block else []
        ordered = sorted({block for block in (*arrived, *later) if block >= first})
        version = next((known[0] for known in map(stored, ordered) if known), latest)
        for block in ordered:
            changes = added(block) | (stored(block) or (None, {}))[1]
            changes = [change for _, change in sorted(changes.items())]
            self.blocks.updateValue((block,), (_packed([version]), _packed(changes)))
            for after in follow(version, changes):
                yield self._output(number, version, after[1] - 1)
                version = after
        self.latest.update((_packed([version]), max(last_block, ordered[-1])))

        count = version[0]
        if count > 1:
            yield self._output(number, version, None)
        for no in range(count + 1 if count > 1 else 1, latest[0] + 1 if latest[0] > 1 else 0):
            yield Output(number, no, True, None, None, None, None, None)

    @staticmethod
    def _output(number: int, version: list[int], end: int | None) -> Row:
        no, start, *values = version
        return Output(number, no, False, None if start == NONE else start, end, [None if v == NONE else v for v in values], None, None)

    def _block(self, block: int, width: int) -> tuple[list[int], dict[int, list[int]]] | None:
        stored = self.blocks.getValue((block,))
        if stored is None:
            return None
        return _rows(stored[0], width)[0], {change[0]: change for change in _rows(stored[1], width)}

    def close(self) -> None:
        pass


class EmployeeState:
    """State handle of one employee: ``record`` has the latest version and the blocks, with None for those in ``large``."""

    def __init__(self, number: int | None, record: list[Any], large: Any):
        self.number, self.record, self.large = number, record, large

    def getValueState(self, *_: Any) -> EmployeeState:
        return self

    getMapState = getValueState

    def exists(self) -> bool:
        return self.record[0] is not None

    def get(self) -> tuple[bytes, int]:
        return self.record[0]

    def update(self, value: tuple[bytes, int]) -> None:
        self.record[0] = value

    def keys(self) -> list[tuple[int]]:
        return [(block,) for block in self.record[1]]

    def getValue(self, key: tuple[int]) -> tuple[bytes, bytes] | None:
        stored = self.record[1].get(key[0])
        return self.large.getValue((self.number, *key)) if stored is None and key[0] in self.record[1] else stored

    def updateValue(self, key: tuple[int], value: tuple[bytes, bytes]) -> None:
        if len(value[1]) >= LARGE:
            self.large.updateValue((self.number, *key), value)
            value = None
        self.record[1][key[0]] = value


class GroupProcessor(StatefulProcessor):
    """Runs a :class:`VersionProcessor` for every employee of a group, on pandas frames of ``employee_number``,
    ``change_id``, ``reason``, ``day`` and one column per value. The initial state has one row per group:
    ``people``, with number, start and the ``width`` values of each employee after one another."""

    def __init__(self, width: int):
        self.width = width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.people = handle.getValueState("people", "records binary")
        self.large = handle.getMapState("large", "employee_number long, block long", "before binary, changes binary")

    def handleInitialState(self, key: Any, initialState: pd.DataFrame, timerValues: Any) -> None:
        people = _rows(array("q", initialState["people"].iloc[0]), self.width + 2)
        self.people.update((pickle.dumps({number: [(_packed([[1, *version]]), -1), {}] for number, *version in people}),))

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        stored = self.people.get()
        people = pickle.loads(bytes(stored[0])) if stored else {}
        out = self._versions(people, rows, timerValues)
        while part := list(itertools.islice(out, 10_000)):
            yield pd.DataFrame({name: pd.Series(column, dtype="object") for name, column in zip(Output, zip(*part))})
        if people:
            self.people.update((pickle.dumps(people),))

    def _versions(self, people: dict[int, list[Any]], rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[Row]:
        numbers: dict[int | None, array] = defaultdict(lambda: array("q"))
        rejected: dict[int | None, list[Change]] = defaultdict(list)
        for frame in rows:
            for number, change_id, reason, *change in zip(*[frame[c].tolist() for c in frame.columns if c != "group"]):
                if number in people and reason is None:
                    numbers[number].extend((change_id, *change))
                else:
                    rejected[number].append(Change(change_id, None, None, reason))
        for number in [*numbers, *(number for number in rejected if number not in numbers)]:
            accepted = numbers.pop(number, array("q"))
            changes = (Change(accepted[i], accepted[i + 1], accepted[i + 2:i + 2 + self.width], None)
                       for i in range(0, len(accepted), self.width + 2))
            one = VersionProcessor()
            one.init(EmployeeState(number, people.get(number, [None, {}]), self.large))
            yield from one.handleInputRows((number,), itertools.chain(rejected.get(number, []), changes), timerValues)

    def close(self) -> None:
        pass
