"""Extract files, the attrition model, the project stream and warehouse refreshes. All rows are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peoplestar import jobs
from peoplestar.plans import attrition_model as M
from peoplestar.plans import identity, planning
from peoplestar.sources.files import read_csv, read_published, write_csv
from peoplestar.sources.tables import read_table, schema_of
from peoplestar.streaming.ingest import ingest_projects

from .builders import D, employee, rows_of, write_source_tables

ODD_TEXT = ["  padded\t", 'says "hi", twice', "back\\slash\\", "two\nlines", "old\rmac", "win\r\ndows", "NA", "null", "Zoë", "#note",
            '"', ",", "'", " ", "\\\"", "", None]


def test_extract_files_keep_every_value(spark, scratch_dir):
    schema = schema_of("employee_staging")
    rows = [tuple(i if f.name == "employee_number" else text if f.dataType.simpleString() == "string" else None
                  for f in schema) for i, text in enumerate(ODD_TEXT)]
    path = os.path.join(scratch_dir, "csv")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = {r["employee_number"]: r for r in read_csv(spark, path, "employee_staging").collect()}
    assert {i: (r["email"], r["first_name"], r["attrition"]) for i, r in back.items()} == {
        i: (t or None,) * 3 for i, t in enumerate(ODD_TEXT)}


def test_extract_files_made_elsewhere(spark, scratch_dir):
    path = os.path.join(scratch_dir, "department.csv")
    with open(path, "w", newline="") as f:
        f.write('department_id,department_name\r\n1,Sales\r\nn/a,"R, D"\r\n3.0,\r\n4.5,x\r\n99999999999,y\r\n')
    assert [tuple(r) for r in read_csv(spark, path, "department").collect()] == [
        (1, "Sales"), (None, "R, D"), (3, None), (None, "x"), (None, "y")]


def test_attrition_model_learns_overtime_without_seeing_the_employee(spark, scratch_dir):
    people = [employee(i, i, attrition="Yes" if i % 10 < (6 if i % 2 else 2) else "No", overtime="Yes" if i % 2 else "No",
                       age=None if i % 7 == 0 else 20 + i % 40) for i in range(600)]
    table = spark.createDataFrame([tuple(p[f.name] for f in schema_of("employee")) for p in people], schema_of("employee"))
    scored, model = M.cross_scored(table)
    rows = {r["employee_number"]: r for r in scored.collect()}
    assert len(rows) == 600
    leavers = sum(r["attrition"] == "Yes" for r in rows.values()) / 600
    assert abs(sum(r["probability"] for r in rows.values()) / 600 - leavers) < 0.02
    mean = {odd: sum(r["probability"] for n, r in rows.items() if n % 2 == odd) / 300 for odd in (0, 1)}
    assert mean[1] - mean[0] > 0.1
    model.save(os.path.join(scratch_dir, "model"))
    saved = M.PipelineModel.load(os.path.join(scratch_dir, "model"))
    assert M.score(saved, M.model_inputs(table.limit(5))).count() == 5


def test_attrition_model_of_few_employees(spark):
    schema = schema_of("employee")
    assert M.cross_scored(spark.createDataFrame([], schema))[0].collect() == []
    one = spark.createDataFrame([tuple(employee(1, 1, attrition="No")[f.name] for f in schema)], schema)
    (row,) = M.cross_scored(one)[0].collect()
    assert 0 <= row["probability"] <= 1 and not math.isnan(row["probability"])


def test_attrition_model_hashes_each_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(age):
        read.add(1)
        return age

    people = [employee(i, i, attrition="Yes" if i % 3 else "No", age=20 + i % 40) for i in range(60)]
    table = spark.createDataFrame([tuple(p[f.name] for f in schema_of("employee")) for p in people], schema_of("employee"))
    M.fit(M.model_inputs(table).withColumn("age", counted("age")))
    assert read.value == 2 * 60  # for the buckets, and for the features


def test_standing_version_of_every_month(spark):
    rng = random.Random(4)
    versions = [(who, no, *sorted(rng.choices(range(150), k=2))) for who in range(40) for no in range(rng.randint(1, 6))]
    table = spark.createDataFrame(versions, "employee_number long, version_no int, first int, last int")
    expected = {}
    for who, no, first, last in versions:  # a later version replaces earlier ones
        expected |= {(who, month): no for month in range(first, last + 1)}
    rows = planning._standing(table, [F.desc("version_no")]).collect()
    found = [((r["employee_number"], month), r["version_no"]) for r in rows for month in range(r["first"], r["last"] + 1)]
    assert len(found) == len(expected) and dict(found) == expected


def test_month_report_needs_no_row_per_employee_and_month(spark, scratch_dir):
    write_source_tables(spark, scratch_dir, {"employee": [tuple(employee(1, 1)[f.name] for f in schema_of("employee"))]})
    plan = jobs.workforce_by_month(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(employee_number#\d+L?, month_end", plan)


def test_project_stream_adds_each_id_once_and_resumes(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")
    first = [(1, "  Alpha   One ", 1, D("2024-01-01"), None, "Active"), (2, "Beta", 99, D("2024-01-01"), None, "Active")]
    write_source_tables(spark, source, {"project": first})
    before = ingest_projects(spark, source, out).collect()
    assert [(r["project_id"], r["project_name"], r["department_name"]) for r in before] == [(1, "Alpha One", "Research")]
    again = [(1, "Renamed", 2, D("2024-01-01"), None, "Active"), (3, "Gamma", 2, D("2024-01-01"), None, "Active")]
    spark.createDataFrame(again, schema_of("project")).write.mode("append").parquet(f"{source}/project.parquet")
    after = {r["project_id"]: r for r in ingest_projects(spark, source, out).collect()}
    assert set(after) == {1, 3} and after[1] == before[0] and after[3]["project_key"] != after[1]["project_key"]
    rejects = spark.read.parquet(*[e.path for e in os.scandir(f"{out}/rejects")])
    assert [r["project_id"] for r in rejects.collect()] == [2]


def test_refresh_keeps_keys_and_a_second_run_changes_nothing(spark, odd_dir, scratch_dir):
    jobs.build_warehouse(spark, odd_dir, scratch_dir)
    report = {r["table_name"]: r for r in jobs.refresh_warehouse(spark, odd_dir, scratch_dir).collect()}
    assert len(report) == 9
    for name, r in report.items():
        assert r["kept_keys"] == (r["rows_before"] if name.startswith("Dim") else None)
    tables = {t: read_published(spark, scratch_dir, t) for t in ("dim_employee", "fact_employee", "fact_review", "fact_assignment")}
    cols = jobs.VERSION_OUT
    want = {tuple(r) for r in jobs.scd2_snapshot_refresh(spark, odd_dir).select(cols).collect()}
    assert {tuple(r) for r in tables["dim_employee"].select(cols).collect()} == want
    for fact in ("fact_employee", "fact_review", "fact_assignment"):
        assert tables[fact].join(tables["dim_employee"], ["employee_key", "employee_number"], "left_anti").count() == 0
        key = f"{fact.split('_')[1]}_fact_key"
        assert tables[fact].select(F.count_distinct(key) == F.count(key)).first()[0]
    jobs.refresh_warehouse(spark, odd_dir, scratch_dir)
    again = read_published(spark, scratch_dir, "dim_employee")
    assert again.exceptAll(tables["dim_employee"]).count() == 0 and again.count() == tables["dim_employee"].count()


def test_rebuild_keeps_keys_when_a_department_is_added(spark, scratch_dir):
    old, new, out = (os.path.join(scratch_dir, n) for n in ("old", "new", "warehouse"))
    write_source_tables(spark, old, {"department": [(1, "Research"), (3, "People")]})
    write_source_tables(spark, new, {"department": [(1, "Research"), (2, "Sales"), (3, "People")]})
    jobs.build_warehouse(spark, old, out)
    jobs.build_warehouse(spark, new, out)
    keys = {r["department_id"]: r["department_key"] for r in read_published(spark, out, "dim_department").collect()}
    assert keys == {1: 1, 3: 2, 2: 3}


def test_relief_leaves_no_one_over_and_no_one_free_in_a_group(spark, odd_dir):
    moves = jobs.relieve_overload(spark, odd_dir).collect()
    employees = {r["employee_number"]: r for r in jobs.clean_employees(spark, odd_dir).collect() if r["attrition"] != "Yes"}
    ids = {r["employee_id"]: r["employee_number"] for r in read_table(spark, odd_dir, "employee").collect()}
    accepted = jobs.assign_batch(spark, odd_dir).where("status = 'accepted'").select("assignment_id")
    rows = {r["assignment_id"]: r for r in read_table(spark, odd_dir, "assignment").join(accepted, "assignment_id").collect()}
    load, given = Counter(), Counter()
    for r in rows.values():
        load[ids[r["employee_id"]]] += r["allocation_percentage"]
    after, groups = Counter(load), {}
    group = lambda n: (employees[n]["department_id"], employees[n]["job_role_id"])
    for a, source, target, share in moves:
        assert share >= 1 and ids[rows[a]["employee_id"]] == source and group(source) == group(target)
        assert load[source] > 100 > load[target]
        given[a] += share
        after[source] -= share
        after[target] += share
        groups.setdefault(group(source), []).append((a, target))
    assert moves and all(share <= rows[a]["allocation_percentage"] for a, share in given.items())
    assert all(min(load[n], 100) <= after[n] <= max(load[n], 100) for n in employees)
    over, free = ({group(n) for n in employees if test(after[n])} for test in (lambda x: x > 100, lambda x: x < 100))
    assert not over & free
    for pairs in groups.values():
        assert len(set(pairs)) == len(pairs) < len({a for a, _ in pairs}) + len({t for _, t in pairs})


def test_pay_gap_overall_and_in_comparable_jobs(spark, odd_dir):
    people = [r for r in jobs.clean_employees(spark, odd_dir).collect()
              if r["gender"] in ("Female", "Male") and r["monthly_income"] is not None and r["attrition"] != "Yes"]

    def gap(rows):
        pay = {g: [r["monthly_income"] for r in rows if r["gender"] == g] for g in ("Female", "Male")}
        if not pay["Female"] or not pay["Male"] or not sum(pay["Male"]):
            return None
        women, men = (sum(p) / len(p) for p in pay.values())
        return 100 * (men - women) / men

    found = {r["department_id"]: r for r in jobs.gender_pay_gap(spark, odd_dir).collect()}
    assert found.keys() == {r["department_id"] for r in people}
    for department, r in found.items():
        mine = [p for p in people if p["department_id"] == department]
        sets = {}
        for p in mine:
            sets.setdefault((p["job_role_id"], p["job_level"]), []).append(p)
        gaps = [(gap(s), sum(p["gender"] == "Female" for p in s)) for s in sets.values() if gap(s) is not None]
        women = sum(n for _, n in gaps)
        assert (r["women"], r["comparable_women"]) == (sum(p["gender"] == "Female" for p in mine), women)
        assert r["gap"] == pytest.approx(gap(mine)) and r["adjusted_gap"] == (pytest.approx(sum(g * n for g, n in gaps) / women) if women else None)


def test_shared_emails_connect_numbers_over_any_chain(spark, odd_dir):
    emails = {}
    for table in identity.TABLES:
        for r in read_table(spark, odd_dir, table).collect():
            if r["employee_number"] is not None and (r["email"] or "").strip():
                emails.setdefault(r["employee_number"], set()).add(r["email"].strip().lower())
    holders, expected, seen = {}, [], set()
    for n, mine in emails.items():
        for e in mine:
            holders.setdefault(e, set()).add(n)
    for n in emails:
        group, todo = set(), [n]
        while todo and n not in seen:
            if (m := todo.pop()) not in group:
                group.add(m)
                todo += [h for e in emails[m] for h in holders[e]]
        seen |= group
        if len(group) > 1:
            expected += [(m, min(group), len(group), len(set().union(*[emails[g] for g in group]))) for m in group]
    assert rows_of(jobs.same_person_groups(spark, odd_dir), "employee_number", "person", "numbers", "emails") == sorted(expected, key=repr)
    chain = spark.createDataFrame([(n, f"{n + i}@example.com") for n in range(1, 300) for i in (0, 1)], "employee_number long, email string")
    assert {r["person"] for r in identity.smallest_connected(chain).collect()} == {1}
