"""Batch change jobs and synthetic data generators: hand-computed cases and
statistical laws. Every row here is invented for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from peoplestar.plans import changes, quality, synth
from peoplestar.plans.analytics import changed_employees_per_month_approx, income_quartiles_by_department
from peoplestar.plans.warehouse import Warehouse
from peoplestar.sources.tables import read_table, schema_of

from .builders import D, employee, rows_of


def test_employee_rules_reject_one_bad_value_each(spark):
    # names and emails below are made up for the test
    good = employee(1, 1, first_name="Anne-Marie", last_name="O'Brien", email=" Ana.Lopez@Company.com ",
                    business_travel="Travel_Rarely", marital_status="Married")
    bad = [employee(i + 2, i + 2, **{col: value}) for i, (col, value) in enumerate([
        ("first_name", "A"), ("last_name", "Lopez2"), ("age", 17), ("gender", "female"), ("marital_status", None),
        ("business_travel", "Sometimes"), ("overtime", "Maybe"), ("job_level", 6), ("education", 0),
        ("monthly_income", 999), ("distance_from_home", 501), ("total_working_years", 51),
        ("num_companies_worked", 31), ("email", "not-an-email"), ("email", "x@localhost"), ("email", ""),
        ("department_id", None)])]
    rows = [tuple(r.get(f.name) for f in schema_of("employee").fields) for r in [good, *bad]]
    out = quality.validate_employees(spark.createDataFrame(rows, schema_of("employee")))
    got = {r["employee_id"]: r["reasons"] for r in out.collect()}
    assert got[1] == []
    assert [got[i + 2] for i in range(len(bad))] == [
        ["first_name"], ["last_name"], ["age"], ["gender"], ["marital_status"], ["business_travel"], ["overtime"],
        ["job_level"], ["education"], ["monthly_income"], ["distance_from_home"], ["total_working_years"],
        ["num_companies_worked"], ["email"], ["email"], ["email"], ["department_id"]]


def test_assign_batch_statuses_and_totals(spark):
    emp = spark.createDataFrame([(1, 11), (2, 12), (3, 11)], "employee_id long, employee_number long")
    proj = spark.createDataFrame([(1,), (2,)], "project_id long")
    batch = spark.createDataFrame([
        (1, 1, 1, D("2024-01-01"), "Dev", 60), (2, 3, 1, D("2024-01-01"), "Dev", 60),
        (3, 1, 2, D("2024-01-01"), "Dev", 50), (4, 9, 1, D("2024-01-01"), "Dev", 10),
        (5, 2, 7, D("2024-01-01"), "Dev", 10), (6, 2, 1, D("2024-01-01"), "Dev", 0),
        (6, 2, 1, D("2024-01-01"), "Dev", 0)], schema_of("assignment"))
    got = rows_of(changes.assign_batch(batch, emp, proj), "assignment_id", "status", "total_allocation",
                  "over_allocated")
    assert got == [(1, "accepted", 110, True), (2, "duplicate", None, None), (3, "accepted", 110, True),
                   (4, "unknown_employee", None, None), (5, "unknown_project", None, None),
                   (6, "bad_allocation", None, None)]


def test_link_accounts(spark):
    # logins, emails and employee numbers below are made up for the test
    users = spark.createDataFrame([
        (1, " Jus@Gmail.com", "Employee", "Jus", None, 1), (2, "claimed@x.com", "employee ", "Cl", None, 1),
        (3, "other@x.com", "Employee", "Ot", 500, 1), (4, "jus2@x.com", "Employee", "In", None, 0),
        (5, "hr@x.com", "HR", "Hr", None, 1), (6, "twin@x.com", "Employee", "T1", None, 1),
        (7, "twin@x.com", "Employee", "T2", None, 1), (8, "   ", "Employee", "Bl", None, 1),
        (9, "none@x.com", "Employee", "No", None, 1)],
        "user_id long, email string, role string, display_name string, employee_number long, is_active int")
    users = users.withColumn("created_at", F.current_timestamp())
    emps = spark.createDataFrame([(100026, "jus@gmail.com"), (500, "claimed@x.com"), (77, "hr@x.com"),
                                  (88, "twin@x.com"), (90, "jus2@x.com")], "employee_number long, email string")
    got = rows_of(changes.link_accounts(users, emps), "user_id", "linked_employee_number", "outcome")
    assert got == [(1, 100026, "linked"), (2, None, "ambiguous"), (3, 500, "already_linked"), (4, None, "none"),
                   (5, None, "none"), (6, None, "ambiguous"), (7, None, "ambiguous"), (8, None, "none"),
                   (9, None, "none")]


def test_delete_guarded(spark):
    emp = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 30)], "employee_id long, employee_number long")
    asg = spark.createDataFrame([(2,)], "employee_id long")
    rev = spark.createDataFrame([(1,)], "employee_id long")
    hist = spark.createDataFrame([(10,), (20,), (30,), (40,)], "employee_number long")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (9,)], "employee_id long")
    out = changes.delete_guarded(ids, emp, asg, rev)
    assert rows_of(out, "employee_id", "outcome") == [(1, "has_reviews"), (2, "has_assignments"), (3, "deleted"),
                                                      (9, "not_found")]
    remaining, history = changes.tables_after_delete(out, emp, hist)
    assert rows_of(remaining, "employee_id") == [(1,), (2,), (4,)]
    assert rows_of(history, "employee_number") == [(10,), (20,), (30,), (40,)]


def test_bootstrap_laws(spark, small_dir):
    base = read_table(spark, small_dir, "employee_staging")
    n = 5000
    out = synth.bootstrap_employees(base, n, seed=5)
    rows = out.select("employee_number", "first_name", "last_name", "email").collect()
    assert sorted(r[0] for r in rows) == list(range(1, n + 1))
    assert all(r[3] == f"{r[1].lower()}.{r[2].lower()}{r[0]}@company.com" for r in rows)
    again = synth.bootstrap_employees(base, n, seed=5)
    assert rows_of(out, "employee_number", "monthly_income") == rows_of(again, "employee_number", "monthly_income")
    attrs = [c for c in base.columns if c not in ("employee_number", "first_name", "last_name", "email")]
    size = base.count()
    row_hash = F.xxhash64(*attrs).alias("h")
    drawn = out.groupBy(row_hash).agg(F.count(F.lit(1)).alias("drawn"))
    copies = base.groupBy(row_hash).agg(F.count(F.lit(1)).alias("copies"))
    for r in copies.join(drawn, "h", "left").select("copies", "drawn").collect():
        p = r["copies"] / size
        assert abs((r["drawn"] or 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9


def test_seed_reviews_share_and_drift(spark):
    emps = spark.range(1, 20001).select(F.col("id").alias("employee_id"), F.lit(3).alias("performance_rating"))
    out = synth.seed_reviews(emps, seed=9)
    per_year = {r["y"]: r["c"] for r in out.groupBy(F.year("review_date").alias("y")).count()
                .withColumnRenamed("count", "c").collect()}
    for y in (2023, 2024, 2025):
        assert abs(per_year[y] / 20000 - 0.35) <= 0.01
    avg = {r["y"]: r["a"] for r in out.groupBy(F.year("review_date").alias("y")).agg(
        F.avg("rating").alias("a")).collect()}
    assert avg[2023] < avg[2025]
    assert out.where(~F.col("rating").between(1, 5)).count() == 0


def test_derive_history_laws(spark, small_dir):
    base = synth.with_file_order(read_table(spark, small_dir, "employee_staging"))
    dept = read_table(spark, small_dir, "department")
    out = synth.derive_history(base, dept, seed=3)
    numbers = base.select("employee_number").distinct().count()
    assert out.where("is_current = 0").count() == math.floor(0.10 * numbers)
    assert out.where("is_current = 1").count() == math.floor(0.10 * numbers)
    assert out.where("is_current = 0 AND monthly_income < 1000").count() == 0


def test_approximate_jobs_stay_within_their_bounds(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    approx = {r["month"]: r["approx_employees"] for r in changed_employees_per_month_approx(wh).collect()}
    changes_df = read_table(spark, small_dir, "employee_change").where("effective_date IS NOT NULL")
    exact = {r["m"]: r["n"] for r in changes_df.groupBy(F.trunc("effective_date", "month").alias("m"))
             .agg(F.countDistinct("employee_number").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    q = income_quartiles_by_department(wh).collect()
    cur = wh.current.where("monthly_income IS NOT NULL").select("department_name", "monthly_income").collect()
    for row in q:
        incomes = sorted(r[1] for r in cur if r[0] == row["department_name"])
        assert row["employees"] == len(incomes)
        for p, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            lo = sum(1 for x in incomes if x < v) / len(incomes)
            hi = sum(1 for x in incomes if x <= v) / len(incomes)
            assert lo - 0.01 <= p <= hi + 0.01
