"""Changes written to a published warehouse: history rows, versions and the facts that point at them."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peoplestar import jobs
from peoplestar.operators.asof import timeline
from peoplestar.plans import maintenance
from peoplestar.plans.maintenance import updated_history
from peoplestar.sources.files import current_path, read_published
from peoplestar.sources.tables import read_table

from .builders import D, rows_of
from .test_streaming import TABLES

AS_OF = "2026-01-01"


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def applied(spark, request, tmp_path_factory):
    """(source, warehouse, versions that the changes give)."""
    source, folder = request.getfixturevalue(request.param), str(tmp_path_factory.mktemp("maintained"))
    jobs.publish_change_application(spark, source, folder, AS_OF).collect()
    return source, folder, jobs.scd2_apply_changes(spark, source, AS_OF).collect()


def _number_and_dates(r):
    return r["employee_number"], r["effective_start_date"], r["effective_end_date"], r["is_current"], r["monthly_income"], r["department_id"]


def test_history_has_one_open_row_per_changed_employee(spark, applied):
    source, folder, versions = applied
    before = {r["history_id"]: r for r in read_table(spark, source, "employee_history").collect()}
    rows = jobs.update_employee_history(spark, source, folder, AS_OF).collect()
    changed = {v["employee_number"]: v["effective_end_date"] for v in versions if v["version_no"] == 1}
    assert len({r["history_id"] for r in rows}) == len(rows)
    assert Counter(r["employee_number"] for r in rows if r["is_current"] == 1 and r["employee_number"] in changed) == Counter(changed.keys())
    opened = {r["employee_number"] for r in before.values() if r["is_current"] == 1}
    expected = []
    for v in versions:
        if v["version_no"] > 1:
            expected.append(_number_and_dates(v))
        elif v["employee_number"] not in opened:
            expected.append((v["employee_number"], min(D("2025-01-01"), v["effective_end_date"]), *_number_and_dates(v)[2:]))
    assert Counter(_number_and_dates(r) for r in rows if r["history_id"] not in before) == Counter(expected)
    for r in rows:
        old = before.get(r["history_id"])
        if old and old["is_current"] == 1 and r["employee_number"] in changed:
            old = old.asDict() | {"is_current": 0, "effective_end_date": changed[r["employee_number"]]}
        assert old is None or _number_and_dates(r) == _number_and_dates(old)
    assert before.keys() <= {r["history_id"] for r in rows}


def test_each_added_fact_points_at_its_version(spark, applied):
    source, folder, versions = applied
    facts = jobs.fact_employee_update(spark, source, folder, AS_OF).collect()
    first = {r["employee_number"]: r for r in jobs.build_fact_employee(spark, source).collect()}
    numbers = {r["employee_number"]: r["version_no"] for r in jobs.build_dim_employee(spark, source).where("is_current = 1").collect()}
    departments = {r[0] for r in read_table(spark, source, "department").select("department_id").collect()}
    changed = {v["employee_number"] for v in versions}
    found = Counter((r["employee_number"], r["version_no"], r["is_current"], r["department_id"], r["monthly_income"], r["date_key"])
                    for r in facts if r["date_key"] != 20251231 or r["version_no"] != numbers[r["employee_number"]])
    expected = Counter((v["employee_number"], numbers[v["employee_number"]] + v["version_no"] - 1, v["is_current"],
                        v["department_id"] if v["department_id"] in departments else None, v["monthly_income"],
                        int(f"{v['effective_start_date']:%Y%m%d}")) for v in versions if v["version_no"] > 1)
    assert found == expected
    assert len(facts) == len(first) + len([v for v in versions if v["version_no"] > 1])
    assert len({r["employee_fact_key"] for r in facts}) == len({r["employee_key"] for r in facts}) == len(facts)
    assert all(r["is_current"] == (r["employee_number"] not in changed) for r in facts
               if r["version_no"] == numbers[r["employee_number"]])
    assert all(r["performance_rating"] == first[r["employee_number"]]["performance_rating"] for r in facts)


def test_opened_versions_are_a_part_of_their_own(spark, applied):
    _, folder, versions = applied
    parts = current_path(spark, folder, "dim_employee").split(",")
    assert spark.read.parquet(parts[1]).count() == len([v for v in versions if v["version_no"] > 1])


def test_versions_after_all_reviews_are_not_swept(spark, monkeypatch):
    swept = []
    monkeypatch.setattr(maintenance, "timeline", lambda spans: swept.append(spans.count()) or timeline(spans))
    later = [(1, n, n, D("2030-01-01"), D("2030-01-01"), 0) for n in range(3, 300)]
    dim = spark.createDataFrame([(1, 1, 1, D("2023-01-01"), D("2024-12-31"), 0), (1, 2, 2, D("2025-01-01"), D("2029-12-31"), 0), *later],
                                "employee_number long, version_no int, department_id int, effective_start_date date, effective_end_date date, "
                                "is_current int").selectExpr("*", "version_no AS employee_key", "1 AS job_level", "1 AS monthly_income")
    facts = spark.createDataFrame([(1, 1, 20240505, 9), (2, 1, 20250505, 9), (3, 1, 20220101, 9)],
                                  "review_id long, employee_number long, date_key int, version_department_id int")
    assert rows_of(maintenance.attributed_again(facts, dim), "review_id", "version_no") == [(1, 1), (2, 2), (3, 299)]
    assert swept == [3]


def test_two_runs_equal_one_and_a_third_changes_nothing(spark, small_dir, scratch_dir):
    source, folder = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "warehouse")
    for t in TABLES:
        read_table(spark, small_dir, t).write.parquet(os.path.join(source, f"{t}.parquet"))
    changes = read_table(spark, small_dir, "employee_change")
    middle = changes.approxQuantile("change_id", [0.5], 0.01)[0]
    for part in (F.col("change_id") <= middle, F.col("change_id") > middle, F.col("change_id") < 40):
        changes.where(part).write.mode("append").parquet(os.path.join(source, "employee_change.parquet"))
        jobs.publish_change_application(spark, source, folder, AS_OF).collect()
    whole = os.path.join(scratch_dir, "whole")
    jobs.publish_change_application(spark, small_dir, whole, AS_OF).collect()
    columns = ["employee_number", "version_no", "department_id", "monthly_income", "effective_start_date", "effective_end_date", "is_current"]
    assert rows_of(read_published(spark, folder, "dim_employee"), *columns) == rows_of(read_published(spark, whole, "dim_employee"), *columns)
    columns.remove("version_no")
    assert rows_of(read_published(spark, folder, "employee_history"), *columns) == rows_of(read_published(spark, whole, "employee_history"), *columns)
    columns = ["employee_id", "monthly_income", "department_id"]
    assert rows_of(read_published(spark, folder, "employee"), *columns) == rows_of(read_published(spark, whole, "employee"), *columns)


def test_baseline_of_an_employee_without_open_history(spark):
    tracked = "department_id int, job_role_id int, education_field_id int, monthly_income int, job_level int, "
    dates = "effective_start_date date, effective_end_date date, is_current int"
    history = spark.createDataFrame([(7, 3, 1, 1, 1, 10, 1, D("2023-01-01"), D("2024-01-01"), 0)],
                                    "history_id long, employee_number long, " + tracked + dates)
    versions = spark.createDataFrame([(n, no, 1, 1, 1, 10 * no, 1, None if no == 1 else start, None if no == 2 else end, no - 1)
                                      for n, start, end in [(3, D("2024-05-05"), D("2024-05-04")), (4, D("2025-07-01"), D("2025-06-30"))]
                                      for no in (1, 2)], "employee_number long, version_no int, " + tracked + dates)
    last_id = spark.createDataFrame([(7,)], "_base long")
    got = rows_of(updated_history(history, versions, last_id), "history_id", "employee_number", "effective_start_date", "is_current")
    assert sorted(got) == [(7, 3, D("2023-01-01"), 0), (8, 3, D("2024-05-04"), 0), (9, 3, D("2024-05-05"), 1),
                           (10, 4, D("2025-01-01"), 0), (11, 4, D("2025-07-01"), 1)]


def test_hires_join_the_warehouse_once(spark, small_dir, scratch_dir):
    first = dict(rows_of(jobs.publish_onboarding(spark, small_dir, scratch_dir), "table_name", "row_count"))
    hires = {r["employee_number"]: r for r in jobs.onboard_employees(spark, small_dir, "2025-12-31").collect()}
    dim = read_published(spark, scratch_dir, "dim_employee")
    facts = read_published(spark, scratch_dir, "fact_employee")
    assert dim.count() == dim.select("employee_key").distinct().count() == first["dim_employee"]
    joined = facts.join(dim, ["employee_key", "employee_number"]).where("effective_start_date = DATE'2025-12-31'")
    assert {r["employee_number"] for r in joined.collect()} >= hires.keys() > set()
    assert facts.count() == facts.join(dim, "employee_key").count() == first["fact_employee"]
    assert dict(rows_of(jobs.publish_onboarding(spark, small_dir, scratch_dir), "table_name", "row_count")) == first


def test_review_batches_add_new_reviews_only(spark, small_dir, scratch_dir):
    counts = dict(rows_of(jobs.publish_review_batch(spark, small_dir, scratch_dir), "table_name", "row_count"))
    distinct = read_table(spark, small_dir, "review").select("review_id").distinct().count()
    assert counts["review"] + counts["review_rejects"] == distinct and 0 < counts["fact_review"] <= counts["review"]
    versions = read_published(spark, scratch_dir, "dim_employee").select("employee_key", "employee_number", "version_no")
    facts = read_published(spark, scratch_dir, "fact_review")
    assert facts.join(versions, ["employee_key", "employee_number", "version_no"]).count() == counts["fact_review"]
    assert dict(rows_of(jobs.publish_review_batch(spark, small_dir, scratch_dir), "table_name", "row_count")) == counts


def test_reviews_belong_to_the_version_valid_on_their_date(spark, applied):
    source, folder, versions = applied
    order = {}
    for v in sorted(jobs.build_dim_employee(spark, source).collect(), key=lambda v: v["version_no"]):
        order.setdefault(v["employee_number"], []).append(v)
    changed = {}
    for v in sorted(versions, key=lambda v: v["version_no"]):
        changed.setdefault(v["employee_number"], []).append(v)
    for number, mine in changed.items():
        order[number] = [v for v in order[number] if not v["is_current"]] + mine
    expected = []
    for r in jobs.build_fact_review(spark, source).collect():
        day = D("{:.4}-{:.2}-{:.2}".format(*(str(r["date_key"])[i:] for i in (0, 4, 6))))
        mine = order[r["employee_number"]]
        lasting = [v for v in mine if v["effective_end_date"] is None or day <= v["effective_end_date"]]
        valid = [v for v in lasting if v["effective_start_date"] and v["effective_start_date"] <= day]
        v = (valid or [v for v in lasting if v["effective_start_date"] is None] or mine)[-1]
        expected.append((r["review_id"], r["employee_number"], r["version_department_id"], v["department_id"], v["job_level"],
                         v["monthly_income"], v["is_current"], r["rating"]))
    found = jobs.reattribute_reviews(spark, source, folder, AS_OF)
    assert rows_of(found, *found.columns[:-1]) == sorted(expected, key=repr)
