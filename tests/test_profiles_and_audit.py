"""Stored profiles, the audit trail and the search index against plain computations."""

from __future__ import annotations

import bisect

import pytest

from peoplestar import jobs
from peoplestar.plans import search_index
from peoplestar.sources import buckets
from peoplestar.sources.tables import read_table

from .builders import rows_of


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles_of_loads_and_of_both_together(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    found = {(r["load"], r["column_name"]): r for r in jobs.extract_profiles(spark, source, scratch_dir).collect()}
    loads = {t: read_table(spark, source, t).collect() for t in ("employee_staging", "history_extract")}
    columns = read_table(spark, source, "employee_staging").columns
    assert len(found) == 3 * len(columns)
    for load, rows in {**loads, "all": sum(loads.values(), [])}.items():
        for c in columns:
            values = [r[c] for r in rows if r[c] is not None]
            r = found[load, c]
            assert (r["row_count"], r["null_count"]) == (len(rows), len(rows) - len(values))
            assert abs(r["distinct_count"] - len(set(values))) <= 0.05 * len(set(values))
            if not values or isinstance(values[0], str):
                assert {r[n] for n in ("minimum", "q1", "median", "q3", "maximum")} == {None}
                continue
            ordered = sorted(values)
            assert (r["minimum"], r["maximum"]) == (ordered[0], ordered[-1])
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                assert r[name] in set(values)
                assert bisect.bisect_left(ordered, r[name]) <= (p + 0.01) * len(values)
                assert bisect.bisect_right(ordered, r[name]) >= (p - 0.01) * len(values)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_trail_lists_every_difference(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    sides = []
    for table in ("employee", "employee_snapshot"):
        people = {}
        for r in sorted(read_table(spark, source, table).collect(), key=lambda r: r["employee_id"]):
            people.setdefault(r["employee_number"], r)
        sides.append(people)
    before, after = sides
    text = lambda v: None if v is None else str(v)
    expected, counts = [], {"new": len(after.keys() - before.keys()), "gone": len(before.keys() - after.keys()), "changed": 0, "unchanged": 0}
    for n in before.keys() | after.keys():
        if n in before and n in after:
            changes = [(n, c, text(before[n][c]), text(after[n][c])) for c in before[n].asDict() if before[n][c] != after[n][c]]
            counts["changed" if changes else "unchanged"] += 1
            expected += changes
        else:
            expected.append((n, "employee_number", str(n) if n in before else None, str(n) if n in after else None))
    found = jobs.employee_audit_trail(spark, source, scratch_dir)
    assert rows_of(found, *found.columns) == sorted(expected, key=repr)
    reported = {r["kind"]: r["people"] for r in jobs.read_published(spark, scratch_dir, "people").collect()}
    assert {k: reported.get(k, 0) for k in counts} == counts


def test_indexed_search_equals_the_full_scan(spark, odd_dir, scratch_dir):
    employee = read_table(spark, odd_dir, "employee")
    number = str(employee.first()["employee_number"])
    for term in ("", "a", "an", "Ann", "ria l", "@", ".com", "zzzq", "%", number, number[:2], "é"):
        scanned = jobs.employee_directory(spark, odd_dir, term, limit=10_000)
        indexed = jobs.indexed_employee_directory(spark, odd_dir, term, limit=10_000, index_dir=scratch_dir)
        assert rows_of(indexed, *indexed.columns) == rows_of(scanned, *scanned.columns), term


def test_index_lists_a_text_once_per_letter(spark, scratch_dir):
    # a person made up for the test
    person = spark.createDataFrame([(1, 7, "Abcd", "Ef", "abcd@x.yz")], "employee_id long, employee_number long, first_name string, last_name string, email string")
    search_index.build(person, scratch_dir)
    found = [r["letters"] for r in buckets.read(spark, scratch_dir, "letters").collect()]
    texts = ["abcd", "ef", "abcd ef", "abcd@x.yz"]
    assert sorted(found) == sorted({"#7", *(text[i:i + 3] for text in texts for i in range(len(text)))})


def test_attrition_model_after_an_observed_write(spark, small_dir):
    from peoplestar.sources.files import stage_table
    stage_table(read_table(spark, small_dir, "department"), jobs.output_root(spark, "observed"), "department", counts={})
    assert jobs.attrition_model(spark, small_dir).count() > 0
