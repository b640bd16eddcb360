"""Jobs over small hand-made tables with hand-computed answers (all rows are
invented for the tests)."""

from __future__ import annotations

import pytest

from peoplestar import jobs

from .builders import D, employee, rows_of, write_source_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    emps = [
        # all eight risk conditions true (department average is pulled up by employee 2)
        employee(1, 101, first_name="Risky", overtime="Yes", job_satisfaction=1, work_life_balance=1,
                 environment_satisfaction=2, years_since_last_promotion=6, distance_from_home=25,
                 monthly_income=1000, years_at_company=1, performance_rating=4),
        employee(2, 102, first_name="Rich", monthly_income=9000, performance_rating=4),
        # one unknown risk factor -> NULL score, band Low
        employee(3, 103, first_name="Unknown", overtime="Yes", job_satisfaction=None, work_life_balance=1,
                 environment_satisfaction=1, years_since_last_promotion=9, distance_from_home=30,
                 monthly_income=1000, years_at_company=0, department_id=2),
        employee(4, 104, first_name="Leaver", attrition=" yes", department_id=2, monthly_income=3000),
        # repeated copy and a re-keyed row of 101 (the smallest employee_id wins)
        employee(1, 101, first_name="Risky", overtime="Yes", job_satisfaction=1, work_life_balance=1,
                 environment_satisfaction=2, years_since_last_promotion=6, distance_from_home=25,
                 monthly_income=1000, years_at_company=1, performance_rating=4),
        employee(9, 101, first_name="Rekeyed"),
        employee(5, 105, first_name="Nodept", department_id=None),
    ]
    history = [(1, 101, 1, 1, 1, 900, 1, D("2023-01-01"), D("2024-12-31"), 0),
               (2, 101, 1, 1, 1, 1000, 2, D("2025-01-01"), None, 1)]
    projects = [(1, "Alpha", 1, D("2023-01-01"), None, "Active"), (2, "Beta", 1, D("2023-01-01"), None, "Active"),
                (3, "Gamma", 2, D("2023-01-01"), None, "Active")]
    assignments = [(1, 1, 1, D("2024-01-01"), "Dev", 60), (2, 1, 2, D("2024-01-01"), "Dev", 50),
                   (3, 2, 1, D("2024-01-01"), "Dev", 50)]
    reviews = [(1, 1, D("2023-06-01"), "2023 Annual", 4, "ok"), (2, 1, D("2025-06-01"), "2025 Annual", 3, "ok"),
               (3, 2, D("2023-06-01"), "2023 Annual", 5, "ok"), (4, 2, D("2025-06-01"), "2025 Annual", 5, "ok"),
               (5, 3, D("2025-02-01"), "2025 Annual", 4, "ok"), (6, 4, D("2023-03-01"), "2023 Annual", 2, None)]
    write_source_tables(spark, folder, {"employee": emps, "employee_history": history, "project": projects,
                                        "assignment": assignments, "review": reviews})
    return folder


def test_cleaning_keeps_smallest_id_and_drops_missing_ids(spark, shop):
    got = rows_of(jobs.clean_employees(spark, shop), "employee_number", "employee_id", "attrition")
    assert got == [(101, 1, "No"), (102, 2, "No"), (103, 3, "No"), (104, 4, "Yes")]


def test_risk_scores(spark, shop):
    got = rows_of(jobs.attrition_risk_scores(spark, shop), "employee_number", "risk_score", "risk_band")
    assert got == [(101, 8, "High"), (102, 0, "Low"), (103, None, "Low")]


def test_bottlenecks(spark, shop):
    got = rows_of(jobs.project_bottlenecks(spark, shop), "project_id", "team_size", "overloaded_members",
                  "pct_overloaded", "bottleneck_rank", "avg_allocation")
    assert got == [(1, 2, 1, 50.0, 1, 55.0), (2, 1, 1, 100.0, 2, 50.0), (3, 0, 0, None, 3, 0.0)]


def test_review_attribution_as_of_and_year_over_year(spark, shop):
    facts = rows_of(jobs.build_fact_review(spark, shop), "review_id", "version_no", "version_is_current")
    assert facts == [(1, 1, 0), (2, 2, 1), (3, 1, 1), (4, 1, 1), (5, 1, 1), (6, 1, 1)]
    yoy = rows_of(jobs.yoy_performance(spark, shop), "review_year", "department_name", "avg_rating", "yoy_change")
    assert yoy == [(2023, "Research", 4.5, None), (2023, "Sales", 2.0, None), (2025, "Research", 4.0, -0.5),
                   (2025, "Sales", 4.0, 2.0)]


def test_top_employees_dense_rank(spark, shop):
    got = rows_of(jobs.top_employees_by_department(spark, shop), "department_name", "dept_rank",
                  "employee_number", "avg_rating")
    assert got == [("Research", 1, 102, 5.0), ("Research", 2, 101, 3.5), ("Sales", 1, 103, 4.0),
                   ("Sales", 2, 104, 2.0)]


def test_warehouse_build_publishes_nine_tables(spark, shop, scratch_dir):
    got = dict(rows_of(jobs.build_warehouse(spark, shop, warehouse_dir=scratch_dir), "table_name", "row_count"))
    assert got["DimEmployee"] == 5 and got["FactEmployee"] == 4 and got["FactReview"] == 6
    assert got["DimDate"] == 1826 and got["DimProject"] == 3 and got["FactAssignment"] == 3
    assert spark.sql("SELECT count(*) FROM DimEmployee WHERE is_current = 1").first()[0] == 4
    from peoplestar.plans.views import run_sql
    avg = run_sql(spark, "SELECT avg(monthly_income) AS a FROM FactEmployee WHERE employee_number = :n",
                  {"n": 102})
    assert avg.schema["a"].dataType.typeName() == "double" and avg.first()["a"] == 9000.0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drop_reports_account_for_every_distinct_row(spark, request, folder):
    source = request.getfixturevalue(folder)
    reviews = spark.read.parquet(f"{source}/review.parquet").select("review_id").distinct().count()
    dropped = sum(r["rows"] for r in jobs.review_drop_report(spark, source).collect())
    assert jobs.build_fact_review(spark, source).count() + dropped == reviews
    assignments = spark.read.parquet(f"{source}/assignment.parquet").select("assignment_id").distinct().count()
    dropped = sum(r["rows"] for r in jobs.assignment_drop_report(spark, source).collect())
    assert jobs.build_fact_assignment(spark, source).count() + dropped == assignments


def test_pay_ranks_with_a_common_income_and_nulls(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pay"))
    incomes = [5000] * 20 + [7000, 7000, 3000, None, None, 9000] + [4000] * 5
    emps = [employee(i + 1, 100 + i, monthly_income=v, department_id=1 + (i % 2)) for i, v in enumerate(incomes)]
    write_source_tables(spark, folder, {"employee": emps})
    rank = {r[0]: r[1] for r in rows_of(jobs.pay_rank_in_department(spark, folder), "employee_number",
                                        "salary_rank")}
    pos = {r[0]: r[1] for r in rows_of(jobs.pay_row_number_in_department(spark, folder), "employee_number",
                                       "employee_number_within_department")}
    for dept in (1, 2):
        mine = [(100 + i, v) for i, v in enumerate(incomes) if 1 + (i % 2) == dept]
        ordered = sorted(mine, key=lambda e: (e[1] is None, -(e[1] or 0), e[0]))
        for p, (number, v) in enumerate(ordered, start=1):
            assert pos[number] == p
            higher = sum(1 for _, w in mine if w is not None and (v is None or w > v))
            assert rank[number] == higher + 1


def test_lookup_dimensions_rerun_as_upsert(spark, tmp_path_factory):
    from peoplestar.plans.warehouse import build_lookup_dimensions
    from peoplestar.sources.tables import Sources
    first_dir = str(tmp_path_factory.mktemp("lk1"))
    write_source_tables(spark, first_dir, {})
    before = build_lookup_dimensions(Sources(spark, first_dir))
    second_dir = str(tmp_path_factory.mktemp("lk2"))
    write_source_tables(spark, second_dir, {"department": [(3, None), (2, "Sales"), (9, "Legal")]})
    after = rows_of(build_lookup_dimensions(Sources(spark, second_dir), existing=before).where(
        "dimension = 'department'"), "surrogate_key", "natural_id", "name")
    # ids 1..3 keep keys 1..3 (id 3's name overwritten by NULL, id 1 kept as it was), id 9 gets a new key
    assert after == [(1, 1, "Research"), (2, 2, "Sales"), (3, 3, None), (4, 9, "Legal")]


def test_search_terms_beyond_any_number_match_nobody(spark, small_dir):
    assert jobs.employee_search(spark, small_dir, term="9" * 25).count() == 0
    assert jobs.employee_directory(spark, small_dir, term="9" * 25).count() == 0


def test_employee_keys_grow_with_versions_without_broadcasts(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = jobs.build_dim_employee(spark, small_dir).select("employee_number", "version_no", "employee_key").collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    rows.sort()
    assert all(a[2] < b[2] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
