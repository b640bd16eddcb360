"""Jobs whose output is not fixed row for row, checked against brute-force
computations over the same rows and against their stated laws."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from peoplestar import jobs
from peoplestar.plans import changes, operational, synth
from peoplestar.plans.warehouse import LOOKUPS
from peoplestar.sources.tables import read_table

from .builders import D


def test_profile_matches_pandas(spark, odd_dir):
    staging = read_table(spark, odd_dir, "employee_staging")
    pdf = staging.toPandas()
    prof = {(r["section"], r["column"], r["item"]): r["value"] for r in
            jobs.profile_employee_table(spark, odd_dir).collect()}
    assert prof[("shape", None, "rows")] == len(pdf)
    assert prof[("shape", None, "columns")] == len(pdf.columns)
    for c in pdf.columns:
        assert prof[("nulls", c, "null_count")] == int(pdf[c].isna().sum())
    for c in ("age", "monthly_income"):
        s = pdf[c].dropna()
        assert prof[("summary", c, "count")] == len(s)
        assert math.isclose(prof[("summary", c, "mean")], float(s.mean()), rel_tol=1e-9)
        assert prof[("summary", c, "min")] == float(s.min()) and prof[("summary", c, "max")] == float(s.max())
    counts = pdf["gender"].value_counts(dropna=False)
    for value, n in counts.items():
        key = ("values", "gender", None if value is None or value != value else value)
        assert prof[key] == n


def test_onboarding_numbers_new_hires_after_existing_ids(spark, small_dir):
    src_emp = read_table(spark, small_dir, "employee")
    out = changes.onboard_employees(read_table(spark, small_dir, "employee_staging"), src_emp,
                                    {d: read_table(spark, small_dir, d) for d in LOOKUPS}, "2025-12-31")
    hires = out["employee"].collect()
    known = {r[0] for r in src_emp.select("employee_number").distinct().collect()}
    top = src_emp.agg(F.max("employee_id")).first()[0]
    assert hires and all(h["employee_number"] not in known for h in hires)
    assert sorted(h["employee_id"] for h in hires) == list(range(top + 1, top + 1 + len(hires)))
    for h in hires:
        assert h["daily_rate"] == round(h["monthly_income"] / 22) and h["hourly_rate"] == round(h["monthly_income"] / 160)
        assert h["attrition"] == "No" and h["job_satisfaction"] == 3 and h["years_at_company"] == 0
    assert out["employee_history"].count() == len(hires)


def test_profile_bundle_counts_per_section(spark, small_dir):
    bundle = jobs.employee_profile_bundle(spark, small_dir)
    users = read_table(spark, small_dir, "app_user").where("employee_number IS NOT NULL")
    emp = read_table(spark, small_dir, "employee").dropDuplicates(["employee_id"])
    asg = read_table(spark, small_dir, "assignment").dropDuplicates(["assignment_id"])
    linked = users.join(emp.select("employee_id", "employee_number"), "employee_number")
    expected = linked.join(asg, "employee_id").count()
    got = bundle.where("section = 'project'").count()
    assert got == expected
    assert bundle.where("section = 'version'").select("user_id").distinct().count() <= users.count()


def test_history_extract_load_resolves_names_and_blank_ends(spark, small_dir):
    # an extract made up for the test
    rows = [(7, " Platform Engineering", "Software Developer", "applied sciences", 2, 5000, "2023-01-01", "", "1"),
            (8, "Field Sales", "nobody", None, 1, 4000, "2023-01-01", "2024-12-31", "0")]
    extract = spark.createDataFrame(rows, "employee_number long, department string, job_role string, "
                                          "education_field string, job_level int, monthly_income int, "
                                          "start_date string, end_date string, is_current string")
    out = operational.load_history_extract(extract, {d: read_table(spark, small_dir, d) for d in LOOKUPS})
    got = sorted(tuple(r) for r in out.select("employee_number", "department_id", "job_role_id",
                                              "education_field_id", "effective_end_date", "is_current").collect())
    assert got == [(7, None, 1, 1, None, 1), (8, 2, None, None, D("2024-12-31"), 0)]


def test_derive_history_halves_on_a_large_base(spark, small_dir, scratch_dir):
    base = synth.bootstrap_employees(read_table(spark, small_dir, "employee_staging"), 20000, seed=1)
    path = os.path.join(scratch_dir, "employee_staging.parquet")
    base.write.parquet(path)
    staged = synth.with_file_order(spark.read.parquet(path))
    out = synth.derive_history(staged, read_table(spark, small_dir, "department"), seed=2)
    pairs = (out.where("is_current = 0").alias("c").join(out.where("is_current = 1").alias("n"), "employee_number")
             .select(F.col("c.job_level").alias("old_level"), F.col("n.job_level").alias("level"),
                     F.col("c.department").alias("old_dept"), F.col("n.department").alias("dept"),
                     F.col("c.monthly_income").alias("old_income"), F.col("n.monthly_income").alias("income"))
             .collect())
    assert len(pairs) == 2000
    lowered = sum(1 for p in pairs if p["level"] is not None and p["level"] > 1 and p["old_level"] == p["level"] - 1)
    eligible = sum(1 for p in pairs if p["level"] is not None and p["level"] > 1)
    moved = sum(1 for p in pairs if (p["old_dept"] or "").lower() != (p["dept"] or "").lower())
    assert 0.45 <= lowered / eligible <= 0.55
    assert 0.45 <= moved / len(pairs) <= 0.55
    ok = [p for p in pairs if p["income"] is not None]
    assert all(max(1000, math.floor(p["income"] * 0.85)) <= p["old_income"]
               <= max(1000, math.floor(p["income"] * 0.95)) for p in ok)
