"""Operational loads and listings over the raw (OLTP-side) tables.

Loads turn the HR extract into typed employee rows; listings answer the
lookups an HR application needs (project lists, newest assignments and
reviews, searches, directory, wide rows, version histories), for every row at
once rather than one request at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bankers_ratio, full_name, norm_key, row_label, strip_ws
from ..operators.asof import attribute_as_of
from ..operators.keys import number_within_groups, with_surrogate_key
from ..sources.tables import EMPLOYEE_COLUMNS
from .warehouse import LOOKUPS

# ------------------------------------------------------------------- loads

#: Staging column -> employee column, for the columns whose names differ.
STAGING_RENAMES = {"over_time": "overtime", "years_with_curr_manager": "years_with_current_manager"}
#: Staging name column of each lookup.
STAGING_LOOKUP_NAMES = {"department": "department", "job_role": "job_role", "education_field": "education_field"}


def resolve_lookup_names(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Add department_id, job_role_id, education_field_id by case-insensitive
    name match (white space significant); NULL when unmatched."""
    for dim, name_col in STAGING_LOOKUP_NAMES.items():
        id_col, lookup_name = LOOKUPS[dim]
        lk = lookups[dim].select(F.col(id_col).alias(f"_id_{dim}"), norm_key(lookup_name).alias(f"_k_{dim}"))
        # Names are unique ignoring case in a clean lookup; keep one id per key regardless.
        lk = lk.groupBy(f"_k_{dim}").agg(F.min(f"_id_{dim}").alias(f"_id_{dim}"))
        df = (df.join(lk, norm_key(name_col) == F.col(f"_k_{dim}"), "left")
              .withColumnRenamed(f"_id_{dim}", id_col).drop(f"_k_{dim}"))
    return df


def load_staging_employees(staging: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Typed employee rows from the HR extract, one per staging row, values as
    stored, overtime from ``over_time``, names resolved to lookup ids."""
    out = resolve_lookup_names(staging, lookups)
    for src, dst in STAGING_RENAMES.items():
        out = out.withColumnRenamed(src, dst)
    return out.drop("department", "job_role", "education_field", "employee_count", "over18", "standard_hours")


def repair_overtime_from_staging(employee: DataFrame, staging: DataFrame) -> DataFrame:
    """Overwrite overtime with the extract's value of the same employee number
    when all of the extract's rows for that number agree."""
    agreed = staging.groupBy("employee_number").agg(
        F.min("over_time").alias("_lo"), F.max("over_time").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.count("over_time").alias("_nn"))
    # All agree: one distinct value, and either no NULL or only NULLs.
    agreed = agreed.where(((F.col("_lo") == F.col("_hi")) & (F.col("_n") == F.col("_nn")))
                          | (F.col("_nn") == 0)).select("employee_number", F.col("_lo").alias("_ot"),
                                                        F.lit(True).alias("_has"))
    cols = employee.columns
    out = employee.join(agreed, "employee_number", "left")
    out = out.withColumn("overtime", F.when(F.col("_has"), F.col("_ot")).otherwise(F.col("overtime")))
    return out.select(*cols)


def load_history_extract(extract: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """History table rows from a history extract (staging columns plus
    start_date, end_date, is_current): names resolved to ids, history ids 1, 2,
    ... by employee and start. Dates are read as yyyy-mm-dd or dd/mm/yyyy;
    blank, impossible and other values become NULL."""
    out = resolve_lookup_names(extract, lookups)
    day = lambda c: F.coalesce(*[F.try_to_timestamp(strip_ws(F.col(c).cast("string")), F.lit(form)).cast("date")
                                 for form in ("yyyy-MM-dd", "dd/MM/yyyy")])
    out = out.select("employee_number", "department_id", "job_role_id", "education_field_id", "monthly_income", "job_level",
                     day("start_date").alias("effective_start_date"), day("end_date").alias("effective_end_date"),
                     F.col("is_current").cast("int").alias("is_current"))
    order = ["employee_number", "effective_start_date", "effective_end_date", *[c for c in out.columns[1:6]], "is_current"]
    return with_surrogate_key(out, order, "history_id").select("history_id", *out.columns)


# ---------------------------------------------------------------- listings


def lookup_lists(lookups: dict[str, DataFrame]) -> DataFrame:
    parts = [lookups[d].select(F.lit(d).alias("list"), F.col(i).alias("id"), F.col(n).alias("name"))
             for d, (i, n) in LOOKUPS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("list", "name", "id")


def projects_with_team_size(project: DataFrame, department: DataFrame, assignment: DataFrame,
                            status: str | None = None) -> DataFrame:
    teams = assignment.select("assignment_id", "project_id").distinct().groupBy("project_id").agg(
        F.count(F.lit(1)).alias("team_size"))
    rows = project if status is None else project.where(F.col("status") == status)
    return (rows.join(department, "department_id", "inner").join(teams, "project_id", "left")
            .select("project_id", "project_name", "department_name", "start_date", "end_date", "status",
                    F.coalesce("team_size", F.lit(0)).alias("team_size"))
            .orderBy(F.col("project_id").desc()))


def assignment_listing(assignment: DataFrame, employee: DataFrame, project: DataFrame, limit: int = 200,
                       project_id: int | None = None, employee_number: int | None = None) -> DataFrame:
    emp = employee.select("employee_id", "employee_number", "first_name", "last_name").distinct()
    rows = assignment.dropDuplicates(["assignment_id"])
    if project_id is not None:
        rows = rows.where(F.col("project_id") == project_id)
    if employee_number is not None:
        emp = emp.where(F.col("employee_number") == employee_number)
    return (rows.join(emp, "employee_id").join(project.select("project_id", "project_name"), "project_id")
            .select("assignment_id", "employee_number", full_name().alias("employee_name"), "project_name", "role",
                    "allocation_percentage", "assigned_date")
            .orderBy(F.col("assignment_id").desc()).limit(limit))


def review_listing(review: DataFrame, employee: DataFrame, limit: int = 100,
                   employee_number: int | None = None) -> DataFrame:
    emp = employee.select("employee_id", "employee_number", "first_name", "last_name").distinct()
    if employee_number is not None:
        emp = emp.where(F.col("employee_number") == employee_number)
    return (review.dropDuplicates(["review_id"]).join(emp, "employee_id")
            .select("review_id", "employee_number", full_name().alias("employee_name"), "review_date",
                    "review_period", "rating", "comments")
            .orderBy(F.col("review_date").desc_nulls_last(), F.col("review_id").desc()).limit(limit))


def employee_allocation(employee: DataFrame, assignment: DataFrame) -> DataFrame:
    """Total allocation per employee number over distinct assignments (0 if none)."""
    ids = employee.select("employee_id", "employee_number").distinct()
    per_id = assignment.select("assignment_id", "employee_id", "allocation_percentage").distinct() \
        .groupBy("employee_id").agg(F.sum(F.col("allocation_percentage").cast("long")).alias("_s"))
    per_number = ids.join(per_id, "employee_id", "left").groupBy("employee_number").agg(
        F.sum("_s").alias("_t"))
    return per_number.select("employee_number", F.coalesce("_t", F.lit(0)).cast("long").alias("total_allocation"))


def _with_names(employee: DataFrame, department: DataFrame, job_role: DataFrame) -> DataFrame:
    """Copies of a row count once; call it after filtering, which then reaches the scan."""
    return employee.dropDuplicates(["employee_id"]).join(department, "department_id").join(job_role, "job_role_id")


def _is_digits(term: str) -> bool:
    return term.isdigit() and term.isascii()


def _has_number(term: str) -> Column:
    """Rows of the employee whose number the digits spell; none if they exceed a 64-bit integer."""
    number = int(term)
    return F.col("employee_number") == F.lit(number) if number < 1 << 63 else F.lit(False)


def employee_search(employee: DataFrame, department: DataFrame, job_role: DataFrame, term: str = "",
                    department_id: int | None = None, limit: int = 100) -> DataFrame:
    """Exact number when the term is all digits, else case-insensitive name
    prefix; wildcards in the term are plain characters."""
    term = (term or "").strip()
    rows = employee
    if _is_digits(term):
        rows = rows.where(_has_number(term))
    elif term:
        t = F.lit(term.lower())
        rows = rows.where(F.startswith(F.lower("first_name"), t) | F.startswith(F.lower("last_name"), t))
    if department_id is not None:
        rows = rows.where(F.col("department_id") == department_id)
    return (_with_names(rows, department, job_role)
            .select("employee_id", "employee_number", "first_name", "last_name", "email", "department_name",
                        "job_role_name", "job_level", "monthly_income", "attrition")
            .orderBy(F.col("employee_number").desc(), F.col("employee_id").desc()).limit(limit))


def employee_directory(employee: DataFrame, department: DataFrame, job_role: DataFrame, term: str = "",
                       department_id: int | None = None, limit: int = 200) -> DataFrame:
    """Directory rows without sensitive columns; contains-match on names,
    full name and email (case-insensitive, literal), or exact number."""
    term = (term or "").strip()
    rows = employee
    if term:
        t = F.lit(term.lower())
        cond = (F.contains(F.lower("first_name"), t) | F.contains(F.lower("last_name"), t)
                | F.contains(F.lower(full_name()), t) | F.contains(F.lower("email"), t))
        cond = F.coalesce(cond, F.lit(False))
        if _is_digits(term):
            cond = cond | _has_number(term)
        rows = rows.where(cond)
    if department_id is not None:
        rows = rows.where(F.col("department_id") == department_id)
    status = F.when(F.col("attrition") == "Yes", "Left").otherwise("Active")
    return (_with_names(rows, department, job_role)
            .select("employee_id", "employee_number", "first_name", "last_name", "email", "department_name",
                        "job_role_name", "job_level", status.alias("employment_status"))
            .orderBy(F.col("employee_number").desc(), F.col("employee_id").desc()).limit(limit))


def employee_details(employee: DataFrame, lookups: dict[str, DataFrame],
                     employee_number: int | None = None) -> DataFrame:
    rows = employee if employee_number is None else employee.where(F.col("employee_number") == employee_number)
    rows = rows.dropDuplicates(["employee_id"])
    for dim, (id_col, _) in LOOKUPS.items():
        rows = rows.join(lookups[dim], id_col, "inner")
    return rows


def employee_version_history(versions: DataFrame) -> DataFrame:
    """Versions per employee, numbered by start (NULL starts last), then key
    order; an employee with very many versions is numbered across tasks."""
    order = [F.col("effective_start_date").asc_nulls_last(), F.col("version_no").asc()]
    numbered = number_within_groups(versions, ["employee_number"], order, "seq")
    return numbered.select("employee_number", "seq", "department_name", "job_role_name", "job_level",
                           "monthly_income", "effective_start_date", "effective_end_date", "is_current")


def employee_state_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """Tracked attributes of every employee on ``as_of`` (same rule as the
    review attribution), with ``fallback`` when the current version was used."""
    probes = versions.select("employee_number").distinct().withColumn("_probe_date", F.to_date(F.lit(as_of)))
    v = versions.select("employee_number", "version_no", "department_id", "job_role_id", "job_level",
                        "monthly_income", "education_field_id", "is_current", "effective_start_date",
                        "effective_end_date")
    out = attribute_as_of(probes, v, event_id="employee_number", key="employee_number",
                          event_date="_probe_date", version_key="version_no", keep_fallback_flag=True)
    return out.select("employee_number", "department_id", "job_role_id", "job_level", "monthly_income",
                      "education_field_id", "is_current", "fallback")


def project_durations(project: DataFrame, as_of: str) -> DataFrame:
    end = F.coalesce(F.col("end_date"), F.to_date(F.lit(as_of)))
    return project.select("project_id", F.datediff(end, F.col("start_date")).alias("duration_days"),
                          F.coalesce(F.col("status") == "Active", F.lit(False)).alias("is_active"))


def employee_pay_rates(employee: DataFrame) -> DataFrame:
    rows = employee.select("employee_id", "monthly_income").distinct()
    return rows.select("employee_id", bankers_ratio("monthly_income", 22).alias("daily_rate"),
                       bankers_ratio("monthly_income", 160).alias("hourly_rate"),
                       (F.col("monthly_income").cast("long") * 12).alias("annual_income"))


def employee_profile_bundle(wh) -> DataFrame:
    """Profile of every login linked to an employee, in long form: one row per
    (login, section, item) with sections details, project, review and
    version, so no employee's items are ever gathered into one value."""
    src = wh.src
    users = src.app_user.where(F.col("employee_number").isNotNull()).select("user_id", "employee_number")
    emp = src.employee.dropDuplicates(["employee_id"])
    people = (users.join(emp, "employee_number").join(src.department, "department_id", "left").join(src.job_role, "job_role_id", "left")
              .join(src.education_field, "education_field_id", "left"))
    fields = ["department_name", "job_role_name", "education_field_name", *[c for c in EMPLOYEE_COLUMNS if not c.endswith("_id")]]
    label = lambda name, value: F.struct(F.concat_ws(": ", F.lit(name), value).alias("label"), value.try_cast("int").alias("value"))
    shown = F.array(label("employee", row_label(full_name(), "employee_number")), *[label(c, F.col(c).cast("string")) for c in fields])
    details = people.select("user_id", "employee_number", F.lit("details").alias("section"), F.col("employee_id").alias("item_id"),
                            F.lit(None).cast("date").alias("item_date"), F.explode(shown).alias("field")).select("*", "field.*").drop("field")
    ids = emp.select("employee_id", "employee_number")
    projects = (users.join(ids, "employee_number").join(src.assignment.dropDuplicates(["assignment_id"]), "employee_id")
                .join(src.project.select("project_id", "project_name"), "project_id", "left")
                .select("user_id", "employee_number", F.lit("project").alias("section"),
                        F.col("assignment_id").alias("item_id"), F.col("assigned_date").alias("item_date"),
                        F.concat_ws(" | ", "project_name", "role").alias("label"),
                        F.col("allocation_percentage").alias("value")))
    reviews = (users.join(ids, "employee_number").join(src.review.dropDuplicates(["review_id"]), "employee_id")
               .select("user_id", "employee_number", F.lit("review").alias("section"),
                       F.col("review_id").alias("item_id"), F.col("review_date").alias("item_date"),
                       F.concat_ws(" | ", "review_period", "comments").alias("label"),
                       F.col("rating").alias("value")))
    versions = (users.join(wh.versions, "employee_number")
                .select("user_id", "employee_number", F.lit("version").alias("section"),
                        F.col("version_no").cast("long").alias("item_id"),
                        F.col("effective_start_date").alias("item_date"),
                        F.concat_ws(" | ", "department_name", "job_role_name").alias("label"),
                        F.col("monthly_income").alias("value")))
    return details.unionByName(projects).unionByName(reviews).unionByName(versions)
