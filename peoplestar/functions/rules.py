"""Entity rules as column expressions.

A rule set maps a rule name to a *failure* condition. ``reasons_column`` turns
it into one sorted ``array<string>`` of failed rule names per row, computed
inside the scan stage (no UDF, no per-row Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import collapse_ws, strip_ws

# Allowed values of the employee choice columns, compared case-sensitively after trimming.
GENDERS = ["Male", "Female"]
MARITAL_STATUSES = ["Single", "Married", "Divorced"]
TRAVEL_OPTIONS = ["Non-Travel", "Travel_Rarely", "Travel_Frequently"]
OVERTIME_OPTIONS = ["Yes", "No"]
PROJECT_STATUSES = ["Active", "Completed", "On Hold", "Delayed"]
ACCOUNT_ROLES = ["HR", "Manager", "Employee"]

# Text shapes (Java regular expressions; \p{L} is a letter of any script).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}$"
PERSON_NAME_PATTERN = r"^\p{L}+(?:[ '\-]\p{L}+)*$"
PROJECT_NAME_PATTERN = r"^(?=.*\p{L})[\p{L}\p{N}_ &().,'/:\-]{3,100}$"
ROLE_PATTERN = r"^(?=.*\p{L})[\p{L} &/\-]{2,50}$"


def fails(ok: Column) -> Column:
    """A rule fails when its condition is false or unknown (NULL)."""
    return F.coalesce(~ok, F.lit(True))


def between(c: Column | str, low: int, high: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return fails((col >= low) & (col <= high))


def choice(c: Column | str, options: list[str]) -> Column:
    """Value, trimmed and with inner white space collapsed, is one of ``options`` (case-sensitive)."""
    return fails(collapse_ws(c).isin(options))


def person_name(c: Column | str) -> Column:
    v = collapse_ws(c)
    return fails(v.rlike(PERSON_NAME_PATTERN) & (F.length(v) >= 2) & (F.length(v) <= 50))


def optional_email(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    v = F.lower(strip_ws(col))
    return col.isNotNull() & fails((F.length(v) <= 255) & v.rlike(EMAIL_PATTERN))


def reasons_column(rules: dict[str, Column]) -> Column:
    """Sorted names of failed rules; empty array when every rule passes."""
    names = sorted(rules)
    return F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())


EMPLOYEE_RULES = {
    "first_name": lambda: person_name("first_name"),
    "last_name": lambda: person_name("last_name"),
    "age": lambda: between("age", 18, 70),
    "gender": lambda: choice("gender", GENDERS),
    "marital_status": lambda: choice("marital_status", MARITAL_STATUSES),
    "business_travel": lambda: choice("business_travel", TRAVEL_OPTIONS),
    "overtime": lambda: choice("overtime", OVERTIME_OPTIONS),
    "job_level": lambda: between("job_level", 1, 5),
    "education": lambda: between("education", 1, 5),
    "department_id": lambda: between("department_id", 1, 1_000_000),
    "job_role_id": lambda: between("job_role_id", 1, 1_000_000),
    "education_field_id": lambda: between("education_field_id", 1, 1_000_000),
    "monthly_income": lambda: between("monthly_income", 1000, 1_000_000),
    "distance_from_home": lambda: between("distance_from_home", 0, 500),
    "total_working_years": lambda: between("total_working_years", 0, 50),
    "num_companies_worked": lambda: between("num_companies_worked", 0, 30),
    "email": lambda: optional_email("email"),
}


def employee_reasons() -> Column:
    return reasons_column({name: make() for name, make in EMPLOYEE_RULES.items()})


def project_reasons(department_known: Column) -> Column:
    name = collapse_ws("project_name")
    return reasons_column({
        "project_name": fails(name.rlike(PROJECT_NAME_PATTERN)),
        "start_date": F.col("start_date").isNull(),
        "end_date": fails(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))),
        "status": fails(F.col("status").isin(PROJECT_STATUSES)),
        "department_id": fails(F.col("department_id").isNotNull() & department_known),
    })


def review_reasons(last_date: str = "2027-12-31") -> Column:
    return reasons_column({
        "rating": between("rating", 1, 5),
        "review_date": fails(F.col("review_date") <= F.to_date(F.lit(last_date))),
        "comments": fails(F.col("comments").isNull() | (F.length(strip_ws("comments")) <= 500)),
    })


def assignment_reasons() -> Column:
    role = collapse_ws("role")
    return reasons_column({
        "role": fails(role.rlike(ROLE_PATTERN)),
        "allocation_percentage": between("allocation_percentage", 1, 100),
        "employee_id": fails(F.col("employee_id") >= 1),
    })


def account_reasons(clean_name: Column, clean_email: Column) -> Column:
    return reasons_column({
        "display_name": fails((F.length(clean_name) >= 2) & (F.length(clean_name) <= 150)),
        "email": fails((F.length(clean_email) >= 1) & (F.length(clean_email) <= 255)
                       & clean_email.rlike(EMAIL_PATTERN)),
    })
