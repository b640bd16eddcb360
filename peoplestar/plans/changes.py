"""Batch application of operational changes.

Each job is a pure function from tables to (new rows, rejects): a batch of
projects, assignments, reviews, account links, deletions, new hires or
attribute changes is checked as a whole with joins and windows; bad rows go
to rejects with a reason instead of failing the batch. Writing the results is
a separate, final step (see ``jobs``), so a failed batch publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bankers_ratio, collapse_ws, date_key, in_date_range, is_blank, rating_label, strip_ws
from ..functions.rules import between
from ..operators.asof import attribute_as_of
from ..operators.keys import max_key, with_surrogate_key
from ..operators.scd2 import apply_partial_updates, refresh_from_snapshot
from ..operators.upsert import insert_ignore
from ..sources.tables import EMPLOYEE_COLUMNS
from .operational import load_staging_employees
from .quality import validate_employees, validate_projects, validate_reviews
from .warehouse import LOOKUPS, TRACKED_SNAPSHOT, TRACKED_UPDATES, Warehouse, clean_employees

# ---------------------------------------------------------------- projects


def add_projects(batch: DataFrame, department: DataFrame, dim_project: DataFrame | None = None) -> DataFrame:
    """Validate a project batch; accepted projects get a clean name; new ids
    go into the dimension (insert-ignore)."""
    checked = validate_projects(batch, department)
    out = checked.withColumn("accepted", F.col("valid")).withColumn(
        "project_name", F.when(F.col("accepted"), collapse_ws("project_name")).otherwise(F.col("project_name")))
    if dim_project is None:
        return out.withColumn("in_dimension", F.col("accepted"))
    known = dim_project.select("project_id").distinct().withColumn("_known", F.lit(True))
    return (out.join(known, "project_id", "left")
            .withColumn("in_dimension", F.col("accepted") & F.col("_known").isNull()).drop("_known"))


def new_dimension_projects(added: DataFrame, department: DataFrame, dim_project: DataFrame) -> DataFrame:
    """Dimension rows to append for accepted projects new to the dimension."""
    rows = (added.where("in_dimension").join(department, "department_id", "left")
            .select("project_id", "project_name", "department_id", "department_name", "start_date", "end_date",
                    "status"))
    rows = insert_ignore(rows, ["project_id"], dim_project)
    return with_surrogate_key(rows, ["project_id"], "project_key", max_key(dim_project, "project_key"))


# ------------------------------------------------------------- assignments


def assign_batch(batch: DataFrame, employee: DataFrame, project: DataFrame) -> DataFrame:
    """Status per distinct assignment and the accepted total per employee."""
    rows = batch.distinct()
    ids = employee.select("employee_id", "employee_number").distinct().withColumn("_emp", F.lit(True))
    projects = project.select("project_id").distinct().withColumn("_proj", F.lit(True))
    tagged = rows.join(ids, "employee_id", "left").join(projects, "project_id", "left")
    bad_alloc = between("allocation_percentage", 1, 100)
    status = (F.when(bad_alloc, "bad_allocation").when(F.col("_emp").isNull(), "unknown_employee")
              .when(F.col("_proj").isNull(), "unknown_project"))
    tagged = tagged.withColumn("_pre", status)
    # Among rows passing the checks, the smallest id of each (person, project)
    # pair is accepted: a partial aggregation per pair, joined back, so a pair
    # repeated very often never lands in one task.
    ok = tagged.where(F.col("_pre").isNull())
    first = ok.groupBy("employee_number", "project_id").agg(F.min("assignment_id").alias("_first"))
    ok = ok.join(first, ["employee_number", "project_id"]).withColumn(
        "status", F.when(F.col("assignment_id") == F.col("_first"), "accepted").otherwise("duplicate")).drop("_first")
    rejected = tagged.where(F.col("_pre").isNotNull()).withColumn("status", F.col("_pre"))
    allrows = ok.unionByName(rejected).drop("_pre")
    totals = allrows.where(F.col("status") == "accepted").groupBy("employee_number").agg(
        F.sum(F.col("allocation_percentage").cast("long")).alias("_total"))
    out = allrows.join(totals, "employee_number", "left")
    total = F.when(F.col("status") == "accepted", F.col("_total"))
    return out.withColumn("total_allocation", total).withColumn(
        "over_allocated", F.col("total_allocation") > 100).drop("_total", "_emp", "_proj")


# ---------------------------------------------------------------- accounts


def link_accounts(app_user: DataFrame, employee: DataFrame) -> DataFrame:
    """Link each eligible, unlinked login to the one employee with the same
    email (trimmed, lower-cased) unless the number is claimed by another login."""
    email_key = F.when(is_blank("email"), None).otherwise(F.lower(strip_ws("email")))
    users = app_user.withColumn("_key", email_key).withColumn(
        "_eligible", (F.col("is_active") == 1) & (F.lower(strip_ws("role")) == "employee"))
    emp = (employee.select("employee_number", email_key.alias("_key")).where(F.col("_key").isNotNull())
           .distinct())
    seekers = users.where(F.col("_eligible") & F.col("employee_number").isNull() & F.col("_key").isNotNull())
    cand = seekers.select("user_id", "_key").join(emp, "_key").select("user_id", "employee_number").distinct()
    per_user = cand.groupBy("user_id").agg(F.count(F.lit(1)).alias("_matches"),
                                           F.min("employee_number").alias("_number"))
    claimants = cand.groupBy("employee_number").agg(F.count(F.lit(1)).alias("_claimants"))
    linked_numbers = (app_user.where(F.col("employee_number").isNotNull()).select("employee_number").distinct()
                      .withColumn("_taken", F.lit(True)))
    decided = (per_user.join(claimants.withColumnRenamed("employee_number", "_number"), "_number", "left")
               .join(linked_numbers.withColumnRenamed("employee_number", "_number"), "_number", "left"))
    decided = decided.withColumn(
        "_outcome", F.when((F.col("_matches") == 1) & F.col("_taken").isNull() & (F.col("_claimants") == 1),
                           "linked").otherwise("ambiguous"))
    out = users.join(decided.select("user_id", "_number", "_outcome"), "user_id", "left")
    outcome = (F.when(~F.col("_eligible"), "none").when(F.col("employee_number").isNotNull(), "already_linked")
               .when(F.col("_outcome").isNotNull(), F.col("_outcome")).otherwise("none"))
    number = (F.when(~F.col("_eligible"), None).when(F.col("employee_number").isNotNull(), F.col("employee_number"))
              .when(F.col("_outcome") == "linked", F.col("_number")))
    return out.select(*app_user.columns, number.cast("long").alias("linked_employee_number"),
                      outcome.alias("outcome"))


def apply_links(linked: DataFrame, app_user: DataFrame) -> DataFrame:
    """app_user with employee_number filled for new links."""
    new = linked.select("user_id", F.when(F.col("outcome") == "linked", F.col("linked_employee_number"))
                        .alias("_new"))
    return (app_user.join(new, "user_id", "left")
            .withColumn("employee_number", F.coalesce("employee_number", "_new")).select(*app_user.columns))


# ----------------------------------------------------------------- reviews


def add_reviews(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Accept reviews of known employees passing the rules; fill default
    comments and the period; attribute to the version valid on the date."""
    checked = validate_reviews(batch)
    ids = wh.employee_numbers.withColumn("_emp", F.lit(True))
    tagged = checked.join(ids, "employee_id", "left")
    status = F.when(F.col("_emp").isNull(), "unknown_employee").when(~F.col("valid"), "invalid").otherwise(
        "accepted")
    tagged = tagged.withColumn("status", status)
    acc = F.col("status") == "accepted"
    comment = F.when(is_blank("comments"), rating_label("rating")).otherwise(strip_ws("comments"))
    tagged = tagged.withColumn("_comments", F.when(acc, comment)).withColumn(
        "_period", F.when(acc, F.concat(F.year("review_date").cast("string"), F.lit(" Annual"))))
    versions = wh.versions.select("employee_number", "version_no", F.col("department_id").alias("_vdept"),
                                  "effective_start_date", "effective_end_date", "is_current")
    accepted = tagged.where(acc).select("review_id", "employee_number", "review_date")
    attributed = attribute_as_of(accepted, versions, event_id="review_id", key="employee_number",
                                 event_date="review_date", version_key="version_no")
    out = tagged.join(attributed.select("review_id", "_vdept"), "review_id", "left")
    return out.select("review_id", "employee_id", "employee_number", "review_date", "rating", "status",
                      F.col("_comments").alias("comments"), F.col("_period").alias("review_period"),
                      F.col("_vdept").cast("int").alias("version_department_id"), "reasons")


REVIEW_FACT_COLUMNS = ["review_id", "employee_number", "date_key", "version_no", "version_department_id",
                       "version_is_current", "review_period", "rating", "comments"]


def review_fact_batch(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """The review fact rows (as-of attribution) of one batch of raw reviews."""
    start, end = wh.calendar
    rows = (reviews.dropDuplicates(["review_id"]).where(in_date_range("review_date", start, end))
            .join(wh.employee_numbers, "employee_id", "inner"))
    versions = wh.versions.select("employee_number", "version_no", *wh.keys,
                                  F.col("department_id").alias("version_department_id"),
                                  F.col("is_current").alias("version_is_current"), "effective_start_date",
                                  "effective_end_date", "is_current")
    out = attribute_as_of(rows, versions, event_id="review_id", key="employee_number", event_date="review_date",
                          version_key="version_no")
    return out.withColumn("date_key", date_key("review_date")).select(*wh.keys, *REVIEW_FACT_COLUMNS)


# --------------------------------------------------------------- deletion


def delete_guarded(candidates: DataFrame, employee: DataFrame, assignment: DataFrame,
                   review: DataFrame) -> DataFrame:
    """Outcome per listed employee_id: not_found, has_reviews, has_assignments or deleted."""
    ids = candidates.select("employee_id").distinct()
    known = employee.select("employee_id").distinct().withColumn("_found", F.lit(True))
    reviewed = review.select("employee_id").distinct().withColumn("_rev", F.lit(True))
    assigned = assignment.select("employee_id").distinct().withColumn("_asg", F.lit(True))
    t = ids.join(known, "employee_id", "left").join(reviewed, "employee_id", "left").join(
        assigned, "employee_id", "left")
    outcome = (F.when(F.col("_found").isNull(), "not_found").when(F.col("_rev").isNotNull(), "has_reviews")
               .when(F.col("_asg").isNotNull(), "has_assignments").otherwise("deleted"))
    return t.select("employee_id", outcome.alias("outcome"))


def vanished_numbers(outcomes: DataFrame, employee: DataFrame) -> DataFrame:
    """Employee numbers that no row is left of after the deletion."""
    deleted = outcomes.where(F.col("outcome") == "deleted").select("employee_id")
    remaining = employee.join(deleted, "employee_id", "left_anti")
    return (employee.join(deleted, "employee_id", "left_semi").select("employee_number").distinct()
            .join(remaining.select("employee_number").distinct(), "employee_number", "left_anti"))


def tables_after_delete(outcomes: DataFrame, employee: DataFrame,
                        history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(employee, history) without deleted rows; history goes only when no
    remaining employee row carries the same number."""
    deleted = outcomes.where(F.col("outcome") == "deleted").select("employee_id")
    return (employee.join(deleted, "employee_id", "left_anti"),
            history.join(vanished_numbers(outcomes, employee), "employee_number", "left_anti"))


# ------------------------------------------------------------- onboarding

#: Neutral defaults for survey-style columns of a new hire.
NEW_HIRE_DEFAULTS = {
    "job_satisfaction": 3, "environment_satisfaction": 3, "job_involvement": 3, "performance_rating": 3,
    "relationship_satisfaction": 3, "work_life_balance": 3, "percent_salary_hike": 0, "stock_option_level": 0,
    "years_at_company": 0, "years_in_current_role": 0, "years_since_last_promotion": 0,
    "years_with_current_manager": 0, "training_times_last_year": 0,
}


def onboard_employees(staging: DataFrame, employee: DataFrame, lookups: dict[str, DataFrame],
                      as_of: str) -> dict[str, DataFrame]:
    """New hires from the extract: people whose number is not yet employed,
    first staging row per number, validated; accepted hires get new employee
    ids, derived pay rates and survey defaults, a current history row and
    dimension and fact rows starting ``as_of``. Returns the new rows of every
    table plus ``rejects`` with reasons."""
    loaded = load_staging_employees(staging, lookups)
    loaded = loaded.join(employee.select("employee_number").distinct(), "employee_number", "left_anti")
    first = Window.partitionBy("employee_number").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("email", "first_name", "last_name", "age")])
    hires = loaded.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    hires = hires.withColumn("employee_id", F.lit(None).cast("long"))
    checked = validate_employees(hires)
    valid = checked.where("valid").drop("valid", "reasons", "employee_id")
    income = F.col("monthly_income")
    valid = valid.withColumns({
        "email": F.lower(strip_ws("email")), "first_name": collapse_ws("first_name"),
        "last_name": collapse_ws("last_name"), "daily_rate": bankers_ratio(income, 22).cast("int"),
        "hourly_rate": bankers_ratio(income, 160).cast("int"), "monthly_rate": income, "attrition": F.lit("No"),
        **{c: F.lit(v) for c, v in NEW_HIRE_DEFAULTS.items()}})
    new_employees = with_surrogate_key(valid, ["employee_number"], "employee_id",
                                       max_key(employee, "employee_id")).select(*EMPLOYEE_COLUMNS)
    start = F.to_date(F.lit(as_of))
    history = new_employees.select("employee_number", "department_id", "job_role_id", "education_field_id",
                                   "monthly_income", "job_level", start.alias("effective_start_date"),
                                   F.lit(None).cast("date").alias("effective_end_date"),
                                   F.lit(1).alias("is_current"))
    return {"employee": new_employees, "employee_history": history,
            "rejects": checked.where("NOT valid").select("employee_number", "reasons")}


# ------------------------------------------------------------------- SCD2


def scd2_snapshot_refresh(wh: Warehouse, snapshot: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(versions after comparing a later day's employee table, change counts per
    kind). Versions keep their numbers; a new one takes the employee's next."""
    versions = wh.versions.select("employee_number", "version_no", *TRACKED_SNAPSHOT, "effective_start_date",
                                  "effective_end_date", "is_current")
    refreshed, flags = refresh_from_snapshot(versions, clean_employees(snapshot), key="employee_number", version_key="version_no",
                                             tracked=TRACKED_SNAPSHOT, as_of=as_of)
    last = F.coalesce(F.max("version_no").over(Window.partitionBy("employee_number")), F.lit(0))
    out = refreshed.select("employee_number", F.coalesce("version_no", last + 1).cast("int").alias("version_no"), *TRACKED_SNAPSHOT,
                          "effective_start_date", "effective_end_date", "is_current")
    counts = flags.groupBy("change").agg(F.count(F.lit(1)).alias("employees"))
    return out, counts


def unknown_lookup(wh: Warehouse, changes: DataFrame, tracked: list[str]) -> tuple[DataFrame, Column]:
    """``changes`` joined with the lookups, and the ``unknown_...`` reason of those whose tracked id has no lookup row."""
    reason, out = F.lit(None).cast("string"), changes
    for dim, (id_col, _) in reversed(LOOKUPS.items()):
        if id_col in tracked:
            ids = wh.lookups[dim].select(F.col(id_col).alias(f"_ok_{dim}")).distinct()
            out = out.join(ids, F.col(id_col) == F.col(f"_ok_{dim}"), "left")
            reason = F.when(F.col(id_col).isNotNull() & F.col(f"_ok_{dim}").isNull(), F.lit(f"unknown_{dim}")).otherwise(reason)
    return out, reason


def change_rejects(wh: Warehouse, changes: DataFrame, tracked: list[str]) -> DataFrame:
    """Changes tagged with a reject ``reason`` (NULL when accepted)."""
    cur = wh.current.select("employee_number").withColumn("_known", F.lit(True))
    tagged, unknown = unknown_lookup(wh, changes.join(cur, "employee_number", "left"), tracked)
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_employee")).otherwise(unknown)
    return tagged.withColumn("reason", reason).drop("_known", *[f"_ok_{d}" for d in LOOKUPS])


def scd2_apply_changes(wh: Warehouse, changes: DataFrame, as_of: str, tracked: list[str] | None = None,
                       current: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply a change feed as partial updates in change_id order.

    Returns ``versions`` (per changed employee: the old current version as
    version 1, closed, and the new versions) and ``rejects`` (with reason)."""
    tracked = list(tracked or TRACKED_UPDATES)
    distinct = changes.select("change_id", "employee_number", *TRACKED_SNAPSHOT, "effective_date").distinct()
    tagged = change_rejects(wh, distinct, tracked)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    if current is None:
        current = wh.current.select("employee_number", *TRACKED_SNAPSHOT, "effective_start_date")
    carry = [c for c in TRACKED_SNAPSHOT if c not in tracked]
    versions = apply_partial_updates(current, accepted, key="employee_number", seq="change_id",
                                     date="effective_date", tracked=tracked, as_of=as_of, carry=carry)
    versions = versions.select("employee_number", "version_no", *TRACKED_SNAPSHOT, "effective_start_date",
                               "effective_end_date", "is_current", "opened_by")
    rejects = tagged.where(F.col("reason").isNotNull()).select("change_id", "employee_number", "reason")
    return {"versions": versions, "rejects": rejects}
