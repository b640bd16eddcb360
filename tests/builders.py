"""Build small raw tables for tests. Every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from peoplestar.sources.tables import schema_of

D = dt.date.fromisoformat

LOOKUP_ROWS = {
    "department": [(1, "Research"), (2, "Sales"), (3, "People")],
    "job_role": [(1, "Engineer"), (2, "Seller"), (3, "Recruiter")],
    "education_field": [(1, "Science"), (2, "Arts")],
}

_EMPLOYEE_DEFAULTS = dict(
    first_name="Ana", last_name="Lopez", email=None, age=30, gender="Female", marital_status="Single",
    department_id=1, job_role_id=1, job_level=2, education=3, education_field_id=1, business_travel="Non-Travel",
    distance_from_home=5, daily_rate=100, hourly_rate=20, monthly_income=5000, monthly_rate=5000, overtime="No",
    job_satisfaction=3, environment_satisfaction=3, job_involvement=3, performance_rating=3,
    relationship_satisfaction=3, work_life_balance=3, percent_salary_hike=10, stock_option_level=0,
    total_working_years=5, years_at_company=3, years_in_current_role=2, years_since_last_promotion=1,
    years_with_current_manager=1, num_companies_worked=1, training_times_last_year=2, attrition="No")


def employee(employee_id: int, employee_number: int, **values) -> dict:
    row = dict(_EMPLOYEE_DEFAULTS)
    row.update(employee_id=employee_id, employee_number=employee_number)
    row.update(values)
    return row


def write_source_tables(spark: SparkSession, folder: str, tables: dict[str, list]) -> str:
    """Write each table as ``<folder>/<name>.parquet``; lookups default to
    LOOKUP_ROWS and every other raw table defaults to empty."""
    all_tables = {"department": LOOKUP_ROWS["department"], "job_role": LOOKUP_ROWS["job_role"],
                  "education_field": LOOKUP_ROWS["education_field"], "employee": [], "employee_staging": [],
                  "employee_history": [], "employee_change": [], "project": [], "assignment": [], "review": [],
                  "app_user": []}
    all_tables.update(tables)
    for name, rows in all_tables.items():
        schema = schema_of(name)
        if rows and isinstance(rows[0], dict):
            rows = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_of(df, *cols) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
