"""Typed readers of the raw workforce tables.

Every table is read with an explicit schema (never inferred), so a file with a
missing or retyped column fails at the scan instead of producing wrong joins
downstream. Parquet scans get projection and filter push-down from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_EMPLOYEE_MEASURES = (
    "age int, gender string, marital_status string, department_id int, job_role_id int, job_level int, "
    "education int, education_field_id int, business_travel string, distance_from_home int, daily_rate int, "
    "hourly_rate int, monthly_income int, monthly_rate int, overtime string, job_satisfaction int, "
    "environment_satisfaction int, job_involvement int, performance_rating int, relationship_satisfaction int, "
    "work_life_balance int, percent_salary_hike int, stock_option_level int, total_working_years int, "
    "years_at_company int, years_in_current_role int, years_since_last_promotion int, "
    "years_with_current_manager int, num_companies_worked int, training_times_last_year int, attrition string"
)

#: DDL schema of every raw table the jobs read.
SCHEMAS: dict[str, str] = {
    "department": "department_id int, department_name string",
    "job_role": "job_role_id int, job_role_name string",
    "education_field": "education_field_id int, education_field_name string",
    "employee": "employee_id bigint, employee_number bigint, first_name string, last_name string, email string, "
                + _EMPLOYEE_MEASURES,
    "employee_staging": (
        "age int, attrition string, business_travel string, daily_rate int, department string, "
        "distance_from_home int, education int, education_field string, employee_count int, "
        "employee_number bigint, environment_satisfaction int, gender string, hourly_rate int, "
        "job_involvement int, job_level int, job_role string, job_satisfaction int, marital_status string, "
        "monthly_income int, monthly_rate int, num_companies_worked int, over18 string, over_time string, "
        "percent_salary_hike int, performance_rating int, relationship_satisfaction int, standard_hours int, "
        "stock_option_level int, total_working_years int, training_times_last_year int, "
        "work_life_balance int, years_at_company int, years_in_current_role int, "
        "years_since_last_promotion int, years_with_curr_manager int, first_name string, last_name string, "
        "email string"),
    "employee_history": (
        "history_id bigint, employee_number bigint, department_id int, job_role_id int, "
        "education_field_id int, monthly_income int, job_level int, effective_start_date date, "
        "effective_end_date date, is_current int"),
    "employee_change": (
        "change_id bigint, employee_number bigint, department_id int, job_role_id int, job_level int, "
        "monthly_income int, education_field_id int, effective_date date, recorded_at timestamp, "
        "source string"),
    "project": "project_id bigint, project_name string, department_id int, start_date date, end_date date, "
               "status string",
    "assignment": "assignment_id bigint, employee_id bigint, project_id bigint, assigned_date date, role string, "
                  "allocation_percentage int",
    "review": "review_id bigint, employee_id bigint, review_date date, review_period string, rating int, "
              "comments string",
    "app_user": "user_id bigint, email string, role string, display_name string, employee_number bigint, "
                "is_active int, created_at timestamp",
    "delete_request": "request_id bigint, employee_id bigint, requested_on date, reason string",
    "assignment_event": "event_id bigint, assignment_id bigint, employee_id bigint, project_id bigint, action string, "
                        "allocation_percentage int, event_time timestamp",
}

#: The employee table as read on a later day.
SCHEMAS["employee_snapshot"] = SCHEMAS["employee"]
#: The HR system's history file: the staging columns, then the dates as text.
SCHEMAS["history_extract"] = SCHEMAS["employee_staging"] + ", start_date string, end_date string, is_current int"

#: Columns of the operational employee table, in table order.
EMPLOYEE_COLUMNS = [f.split()[0] for f in SCHEMAS["employee"].split(", ")]

def schema_of(name: str) -> StructType:
    """Spark schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the raw tables below one folder (``<dir>/<table>.parquet``).

    ``replaced`` names tables to read in place of others, such as a later day's
    employee table."""

    def __init__(self, spark: SparkSession, source_dir: str, replaced: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.replaced = replaced or {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, self.replaced.get(name, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
