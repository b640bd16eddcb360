"""Search, directory and listing parameters, checked against a brute-force
filter of the same rows in Python."""

from __future__ import annotations

from peoplestar import jobs
from peoplestar.sources.tables import read_table


def _employees(spark, folder):
    emp = read_table(spark, folder, "employee").distinct()
    dept = read_table(spark, folder, "department")
    role = read_table(spark, folder, "job_role")
    return [r.asDict() for r in emp.join(dept, "department_id").join(role, "job_role_id").collect()]


def _order(rows):
    return sorted(rows, key=lambda r: (-r["employee_number"], -r["employee_id"]))


def test_search_by_prefix_number_and_department(spark, small_dir):
    rows = _employees(spark, small_dir)
    some = rows[0]
    prefix = some["first_name"][:2].swapcase()
    want = _order([r for r in rows if any((r[c] or "").lower().startswith(prefix.lower())
                                          for c in ("first_name", "last_name"))])[:100]
    got = jobs.employee_search(spark, small_dir, term=f"  {prefix} ").collect()
    assert [r["employee_id"] for r in got] == [r["employee_id"] for r in want]
    got = jobs.employee_search(spark, small_dir, term=str(some["employee_number"])).collect()
    assert {r["employee_number"] for r in got} == {some["employee_number"]}
    dept = some["department_id"]
    got = jobs.employee_search(spark, small_dir, department_id=dept, limit=7).collect()
    assert [r["employee_id"] for r in got] == [r["employee_id"] for r in
                                               _order([r for r in rows if r["department_id"] == dept])[:7]]


def test_directory_contains_is_literal_and_hides_pay(spark, small_dir):
    rows = _employees(spark, small_dir)
    # wildcard-looking input made up for the test: it must match literally
    assert jobs.employee_directory(spark, small_dir, term="a%_'; DROP TABLE employee;--").count() == 0
    term = rows[3]["last_name"][1:4]
    full = lambda r: None if r["first_name"] is None or r["last_name"] is None else \
        f"{r['first_name']} {r['last_name']}"
    want = _order([r for r in rows if any(term.lower() in (v or "").lower() for v in
                                          (r["first_name"], r["last_name"], full(r), r["email"]))])[:200]
    got = jobs.employee_directory(spark, small_dir, term=term.upper())
    assert "monthly_income" not in got.columns and "age" not in got.columns
    assert [r["employee_id"] for r in got.collect()] == [r["employee_id"] for r in want]


def test_listing_filters_apply_before_the_limit(spark, small_dir):
    asg = read_table(spark, small_dir, "assignment").distinct()
    project_id = asg.groupBy("project_id").count().orderBy("count").first()["project_id"]
    got = jobs.assignment_listing(spark, small_dir, limit=5, project_id=project_id).collect()
    assert got and all(r["project_name"] is not None for r in got)
    ids = [r["assignment_id"] for r in got]
    assert ids == sorted(ids, reverse=True) and len(ids) <= 5
    number = read_table(spark, small_dir, "employee").first()["employee_number"]
    reviews = jobs.review_listing(spark, small_dir, employee_number=number).collect()
    assert all(r["employee_number"] == number for r in reviews)
