"""Job entry points: one function per named job, each taking
``(spark, source_dir, **parameters)`` and returning a DataFrame.

``source_dir`` holds the raw tables as ``<source_dir>/<table>.parquet``.
Jobs that publish tables or keep stream state write below the output root:
the ``peoplestar.output.dir`` setting, else a ``peoplestar`` folder next to
the shared checkpoint folder (``spark.checkpoint.dir``); every run writes to a
fresh sub-folder.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import analytics as A
from .plans import attrition_model as M
from .plans import audit as AU
from .plans import batches as B
from .plans import changes as C
from .plans import identity as ID
from .plans import maintenance as MT
from .plans import operational as O
from .plans import planning as P
from .plans import profiles as PR
from .plans import quality as Q
from .plans import refresh as R
from .plans import search_index as IX
from .plans import synth as S
from .plans.views import register_views, view_row_counts
from .plans import warehouse as W
from .plans.warehouse import LOOKUPS, TABLE_NAMES, TRACKED_UPDATES, Warehouse
from .session import checkpoint_dir, reliable_checkpoint
from .sources.files import current_path, read_csv, read_published, write_tables
from .sources.tables import Sources
from .streaming import ingest as ST
from .streaming.project_load import ingest_project_load

#: Default business dates of jobs that take a date parameter.
DEFAULT_AS_OF = "2025-12-31"
DEFAULT_SNAPSHOT = "2025-12-31"
DEFAULT_SEED = 42

VERSION_OUT = ["employee_number", "version_no", "department_id", "job_role_id", "job_level", "monthly_income",
               "education_field_id", "effective_start_date", "effective_end_date", "is_current"]


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    root = spark.conf.get("peoplestar.output.dir", None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            checkpoint_dir(spark)  # raises with a clear message when unset
            ckpt = spark.sparkContext.getCheckpointDir()
        root = os.path.join(ckpt.rstrip("/"), "peoplestar")
    return os.path.join(root, job, f"run-{uuid.uuid4().hex[:12]}")


def _wh(spark: SparkSession, source_dir: str, **kw) -> Warehouse:
    """The warehouse the analytics read: derived from the raw tables, or,
    when ``peoplestar.warehouse.published`` names the folder of a published
    build, served from those tables."""
    published = spark.conf.get("peoplestar.warehouse.published", None)
    if published:
        return W.PublishedWarehouse(spark, source_dir, published, **kw)
    return Warehouse(spark, source_dir, **kw)


# ------------------------------------------------------------ loads & cleaning


def load_staging_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed employee rows from the HR extract, lookup names resolved to ids (case-insensitive)."""
    src = Sources(spark, source_dir)
    out = O.load_staging_employees(src.employee_staging, {d: src.table(d) for d in LOOKUPS})
    return out.select("employee_number", "first_name", "last_name", "email", "age", "gender", "marital_status",
                      "department_id", "job_role_id", "job_level", "education_field_id", "monthly_income",
                      "overtime", "attrition")


def clean_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The operational employee table cleaned: trimmed, re-cased flags, one row per number, mandatory ids present."""
    wh = _wh(spark, source_dir)
    return wh.clean


def clean_employees_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows cleaning removed as duplicates and for missing lookup ids."""
    return W.cleaning_report(Sources(spark, source_dir).employee)


def validate_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee row with the sorted names of the entity rules it fails."""
    return Q.validate_employees(Sources(spark, source_dir).employee).select(
        "employee_id", "employee_number", "valid", "reasons")


def repair_overtime_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee table with overtime taken from the HR extract where its rows agree."""
    src = Sources(spark, source_dir)
    return O.repair_overtime_from_staging(src.employee, src.employee_staging)


# ----------------------------------------------------------------- warehouse


def build_lookup_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department, job role and education field dimensions with surrogate keys (upsert-ready)."""
    return W.build_lookup_dimensions(Sources(spark, source_dir))


def build_dim_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """The project dimension with department names and surrogate keys."""
    src = Sources(spark, source_dir)
    return W.build_dim_project(src.project, src.department)


def build_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee version (closed history plus current) with surrogate keys and names."""
    wh = Warehouse(spark, source_dir)
    return W.build_dim_employee(wh.versions).select(
        "employee_key", "employee_number", "version_no", "department_id", "department_name", "job_role_id",
        "job_role_name", "education_field_id", "education_field_name", "job_level", "monthly_income",
        "effective_start_date", "effective_end_date", "is_current", "first_name", "last_name", "age", "gender",
        "marital_status", "education", "business_travel", "distance_from_home", "overtime", "attrition",
        "job_satisfaction", "environment_satisfaction", "performance_rating", "work_life_balance",
        "years_at_company", "years_since_last_promotion")


def build_fact_employee(spark: SparkSession, source_dir: str, snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The snapshot fact of current employees with dimension keys and the snapshot date key."""
    wh = Warehouse(spark, source_dir, snapshot_date=snapshot_date)
    dims = {f"dim_{d}": W.lookup_dimension(wh.lookups[d], *columns, f"{d}_key") for d, columns in LOOKUPS.items()}
    return wh.fact_employee({**dims, "dim_employee": wh.keyed_versions()})


def build_fact_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assignment fact resolved to current employee versions, projects and dates."""
    wh = Warehouse(spark, source_dir)
    return wh.fact_assignment({"dim_employee": wh.keyed_versions(),
                               "dim_project": W.build_dim_project(wh.src.project, wh.lookups["department"])})


def build_fact_review(spark: SparkSession, source_dir: str, attribution: str = "as_of") -> DataFrame:
    """The review fact, each review attributed to the employee version valid on its date."""
    wh = _wh(spark, source_dir)
    return wh.review_facts(attribution).select(
        "review_id", "employee_number", "date_key", "version_no", "version_department_id", "version_is_current",
        "review_period", "rating", "comments")


def review_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews left out of the review fact, counted by reason."""
    return _wh(spark, source_dir).review_drop_report()


def assignment_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments left out of the assignment fact, counted by reason."""
    return _wh(spark, source_dir).assignment_drop_report()


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                    snapshot_date: str = DEFAULT_SNAPSHOT,
                    calendar: tuple[str, str] = ("2023-01-01", "2027-12-31")) -> DataFrame:
    """Build and publish the nine warehouse tables, register them as views, and
    report their row counts. A folder built before keeps its dimension keys."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    wh = Warehouse(spark, source_dir, snapshot_date=snapshot_date, calendar=calendar)
    existing = {t: read_published(spark, warehouse_dir, t) for t in TABLE_NAMES
                if t.startswith("dim_") and current_path(spark, warehouse_dir, t)}
    counts = wh.publish(warehouse_dir, existing)
    register_views(spark, warehouse_dir)
    # Row counts were observed while writing: the report needs no second pass.
    rows = [(name, counts[t]) for t, name in TABLE_NAMES.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      as_of: str = "2026-01-01") -> DataFrame:
    """Bring a published warehouse (built first where there is none) up to a
    later day's employee table; every dimension row keeps its key."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    if current_path(spark, warehouse_dir, "dim_employee") is None:
        build_warehouse(spark, source_dir, warehouse_dir)
    before = {t: read_published(spark, warehouse_dir, t) for t in TABLE_NAMES}
    R.RefreshedWarehouse(spark, source_dir, before["dim_employee"], as_of).publish(warehouse_dir, before)
    register_views(spark, warehouse_dir)
    return R.refresh_report(before, {t: read_published(spark, warehouse_dir, t) for t in TABLE_NAMES})


def register_sql_views(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and publish the warehouse, register its nine views and count their rows through SQL."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    build_warehouse(spark, source_dir, warehouse_dir)
    return view_row_counts(spark)


# --------------------------------------------------------------------- SCD2


def scd2_snapshot_refresh(spark: SparkSession, source_dir: str, as_of: str = "2026-01-01", out_dir: str | None = None) -> DataFrame:
    """Employee versions after comparing a later day's employee table with the current versions;
    the numbers of new, changed and unchanged employees are published beside them."""
    out_dir, wh = out_dir or output_root(spark, "snapshot"), _wh(spark, source_dir)
    versions, counts = C.scd2_snapshot_refresh(wh, wh.src.employee_snapshot, as_of)
    write_tables({"employee_versions": versions.select(*VERSION_OUT), "change_counts": counts}, out_dir)
    return read_published(spark, out_dir, "employee_versions")


def load_extract_files(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The HR extract loaded from CSV files into a published, typed staging table."""
    out_dir = out_dir or output_root(spark, "staging")
    write_tables({"employee_staging": read_csv(spark, csv_dir, "employee_staging")}, out_dir)
    return read_published(spark, out_dir, "employee_staging")


def load_history_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """History table rows from the HR system's history file."""
    src = Sources(spark, source_dir)
    return O.load_history_extract(src.history_extract, {d: src.table(d) for d in W.LOOKUPS})


def scd2_apply_changes(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                       tracked: list[str] | None = None) -> DataFrame:
    """Employee versions after applying the change feed as ordered partial updates."""
    wh = _wh(spark, source_dir)
    out = C.scd2_apply_changes(wh, wh.src.employee_change, as_of, tracked or TRACKED_UPDATES)
    return out["versions"].select(*VERSION_OUT)


def scd2_change_rejects(spark: SparkSession, source_dir: str, tracked: list[str] | None = None) -> DataFrame:
    """Changes of the feed rejected by the change application, with the reason."""
    wh = _wh(spark, source_dir)
    changes = wh.src.employee_change.select("change_id", "employee_number", *W.TRACKED_SNAPSHOT, "effective_date").distinct()
    tagged = C.change_rejects(wh, changes, tracked or TRACKED_UPDATES)
    return tagged.where(F.col("reason").isNotNull()).select("change_id", "employee_number", "reason")


def publish_change_application(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                               as_of: str = "2026-01-01", tracked: list[str] | None = None) -> DataFrame:
    """Bring a published warehouse (built first where there is none) and the operational
    employee and history tables up to date after the change feed; returns row counts.
    A change is applied once, however often the job runs."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    MT.apply_change_feed(MT.MaintainedWarehouse(spark, source_dir, warehouse_dir), as_of, tracked)
    return _row_counts(spark, warehouse_dir, ["dim_employee", "fact_employee", "employee_history", "employee", "applied_change",
                                              "change_rejects"])


def update_employee_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                            as_of: str = "2026-01-01") -> DataFrame:
    """The history table after the change feed: open rows closed, missing baselines stored, a row per new version."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    publish_change_application(spark, source_dir, warehouse_dir, as_of)
    return read_published(spark, warehouse_dir, "employee_history").select("history_id", *MT.HISTORY_COLUMNS)


def fact_employee_update(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         as_of: str = "2026-01-01") -> DataFrame:
    """The employee fact after the change feed: a further row for every version opened, with the version it points at."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    publish_change_application(spark, source_dir, warehouse_dir, as_of)
    first = ["employee_number", "version_no", "is_current", "department_id", "date_key", "monthly_income", "job_level",
             "performance_rating", "attrition"]
    facts = MT.employee_fact_versions(spark, warehouse_dir)
    return facts.select(*first, *[c for c in facts.columns if c not in first])


def publish_onboarding(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add the new hires of the extract to a published warehouse (built first where there is
    none) and its employee and history tables; returns row counts."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    MT.onboard(MT.MaintainedWarehouse(spark, source_dir, warehouse_dir), as_of)
    return _row_counts(spark, warehouse_dir, ["employee", "employee_history", "dim_employee", "fact_employee", "hire_rejects"])


def reattribute_reviews(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                        as_of: str = "2026-01-01") -> DataFrame:
    """The review fact corrected after the change feed: each review belongs to the version valid on its date."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    MT.apply_change_feed(MT.MaintainedWarehouse(spark, source_dir, warehouse_dir), as_of)
    MT.correct_review_fact(MT.MaintainedWarehouse(spark, source_dir, warehouse_dir), Warehouse(spark, source_dir))
    return read_published(spark, warehouse_dir, "fact_review").select(
        "review_id", "employee_number", F.col("previous_department_id").alias("old_department_id"),
        F.col("version_department_id").alias("department_id"), "job_level", "monthly_income",
        F.col("version_is_current").alias("is_current"), "rating", "employee_key")


def _publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    write_tables(tables, out_dir)
    return _row_counts(spark, out_dir, list(tables))


def _row_counts(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [
        read_published(spark, out_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables if current_path(spark, out_dir, t)])


def scd2_apply_changes_stream(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """The change feed applied as a stream; the same versions as the batch job."""
    out_dir = out_dir or output_root(spark, "scd2_stream")
    return ST.apply_changes_stream(spark, source_dir, out_dir, as_of).select(*VERSION_OUT)


def review_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews streamed into the review fact, once per review id."""
    out_dir = out_dir or output_root(spark, "review_stream")
    return ST.ingest_reviews(spark, source_dir, out_dir).select(*C.REVIEW_FACT_COLUMNS)


def assignment_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assignments streamed into the assignment fact, once per assignment id."""
    out_dir = out_dir or output_root(spark, "assignment_stream")
    return ST.ingest_assignments(spark, source_dir, out_dir).select(*ST.ASSIGNMENT_FACT_COLUMNS)


def project_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Projects streamed into the project dimension; known ids are never touched."""
    out_dir = out_dir or output_root(spark, "project_stream")
    return ST.ingest_projects(spark, source_dir, out_dir).select(*ST.PROJECT_COLUMNS)


def project_load_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team size, load and overloaded members of every project after the streamed assignment events."""
    return ingest_project_load(spark, source_dir, out_dir or output_root(spark, "project_load"))


def new_employee_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """New hires streamed from the HR extract, once per employee number."""
    out_dir = out_dir or output_root(spark, "new_employee_stream")
    return ST.ingest_new_employees(spark, source_dir, out_dir, _wh(spark, source_dir)).select(*ST.NEW_EMPLOYEE_COLUMNS)


def employee_state_as_of(spark: SparkSession, source_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Each employee's tracked attributes on a date, from the version valid that day."""
    return O.employee_state_as_of(_wh(spark, source_dir).versions, as_of)


# ---------------------------------------------------------- batch changes


def add_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """A project batch validated; accepted projects and whether they enter the dimension."""
    src = Sources(spark, source_dir)
    return C.add_projects(src.project, src.department).select("project_id", "project_name", "accepted",
                                                              "in_dimension")


def assign_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """An assignment batch with a status per row and accepted totals per employee."""
    src = Sources(spark, source_dir)
    return C.assign_batch(src.assignment, src.employee, src.project).select(
        "assignment_id", "status", "total_allocation", "over_allocated")


def link_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each login linked to the single employee with the same email, or why not."""
    src = Sources(spark, source_dir)
    return C.link_accounts(src.app_user, src.employee).select("user_id", "linked_employee_number", "outcome")


def add_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """A review batch with statuses, default comments, periods and version departments."""
    wh = _wh(spark, source_dir)
    return C.add_reviews(wh, wh.src.review).select("review_id", "status", "comments", "review_period",
                                                   "version_department_id")


def publish_review_batch(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Accept the reviews that a published warehouse (built first where there is none) lacks
    and add them and their fact rows; returns row counts."""
    warehouse_dir = warehouse_dir or output_root(spark, "warehouse")
    MT.add_review_batch(MT.MaintainedWarehouse(spark, source_dir, warehouse_dir))
    return _row_counts(spark, warehouse_dir, ["review", "fact_review", "review_rejects"])


def _batch(spark: SparkSession, source_dir: str, tables_dir: str | None, run: Callable[[B.Operations], None], tables: list[str]) -> DataFrame:
    tables_dir = tables_dir or output_root(spark, "operations")
    run(B.Operations(spark, source_dir, tables_dir))
    return _row_counts(spark, tables_dir, tables)


def publish_deletions(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Delete the requested employees that nothing refers to, history included; returns row counts."""
    return _batch(spark, source_dir, tables_dir, B.Operations.delete_requested, ["employee", "employee_history", "delete_outcomes"])


def publish_assignment_batch(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Store the accepted assignments of a batch and its rejects; returns row counts."""
    return _batch(spark, source_dir, tables_dir, B.Operations.assign, ["accepted_assignment", "assignment_rejects"])


def publish_project_batch(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Store the accepted projects of a batch, its rejects and the extended project dimension; returns row counts."""
    return _batch(spark, source_dir, tables_dir, B.Operations.add_projects, ["accepted_project", "project_rejects", "dim_project"])


def publish_account_links(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Store the logins with the employee numbers they are newly linked to; returns row counts."""
    return _batch(spark, source_dir, tables_dir, B.Operations.link_accounts, ["app_user", "link_outcomes"])


def publish_staging_load(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Store the employees loaded from the HR extract, valid and rejected ones apart; returns row counts."""
    return _batch(spark, source_dir, tables_dir, B.Operations.load_staging, ["loaded_employee", "employee_rejects"])


def delete_guarded_employees(spark: SparkSession, source_dir: str, employee_ids: list[int]) -> DataFrame:
    """Outcome of deleting each listed employee id: only those without reviews or assignments go."""
    src = Sources(spark, source_dir)
    ids = spark.createDataFrame([(int(i),) for i in employee_ids], "employee_id bigint")
    return C.delete_guarded(ids, src.employee, src.assignment, src.review)


def onboard_employees(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New hires from the HR extract as employee rows with derived pay and defaults."""
    src = Sources(spark, source_dir)
    out = C.onboard_employees(src.employee_staging, src.employee, {d: src.table(d) for d in LOOKUPS}, as_of)
    return out["employee"]


# ---------------------------------------------------------------- analytics


def warehouse_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the warehouse in one row."""
    return A.warehouse_kpis(_wh(spark, source_dir))


def departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department names in name order, for filters and pickers."""
    return A.departments(_wh(spark, source_dir))


def review_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years that have reviews in the review fact."""
    return A.review_years(_wh(spark, source_dir))


def yoy_performance(spark: SparkSession, source_dir: str, department: str | None = None) -> DataFrame:
    """Average rating per year and department with the change from the previous year row."""
    return A.yoy_performance(_wh(spark, source_dir), department)


def top_employees_by_department(spark: SparkSession, source_dir: str, top_n: int = 5, year: int | None = None,
                                department: str | None = None) -> DataFrame:
    """Top performers per current department by average rating (dense rank, ties kept)."""
    return A.top_employees_by_department(_wh(spark, source_dir), top_n, year, department)


def attrition_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per department of current versions."""
    return A.attrition_by_group(_wh(spark, source_dir), "Department")


def attrition_by_job_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per job role of current versions."""
    return A.attrition_by_group(_wh(spark, source_dir), "Job role")


def attrition_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-based attrition risk score and band of every current employee still here."""
    return A.attrition_risk_scores(_wh(spark, source_dir))


def attrition_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored employees per department and risk band."""
    return A.attrition_risk_summary(_wh(spark, source_dir))


def attrition_risk_top(spark: SparkSession, source_dir: str, limit: int = 25,
                       department: str | None = None) -> DataFrame:
    """The highest-risk employees still here, optionally within one department."""
    return A.attrition_risk_top(_wh(spark, source_dir), limit, department)


def project_bottlenecks(spark: SparkSession, source_dir: str, department: str | None = None) -> DataFrame:
    """Team size, load and overloaded members per project with a global bottleneck rank."""
    return A.project_bottlenecks(_wh(spark, source_dir), department)


def overallocated_employees(spark: SparkSession, source_dir: str, limit: int = 25) -> DataFrame:
    """Employees whose assignments add up to more than 100 percent."""
    return A.overallocated_employees(_wh(spark, source_dir), limit)


def attrition_by_department_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attrition count and rate per department from the employee snapshot fact."""
    return A.attrition_by_department_fact(_wh(spark, source_dir))


def salary_by_job_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and income statistics per job role of current employees."""
    return A.salary_by_job_role(_wh(spark, source_dir))


def performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount, income and satisfaction per department and performance rating."""
    return A.performance_summary(_wh(spark, source_dir))


def above_average_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current employees earning more than the average of all current employees."""
    return A.above_average_income(_wh(spark, source_dir))


def departments_above_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments whose average income exceeds the overall average."""
    return A.departments_above_overall(_wh(spark, source_dir))


def latest_review_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest review of each current employee version."""
    return A.latest_review_per_employee(_wh(spark, source_dir))


def pay_rank_in_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current employee's income rank within the department."""
    return A.pay_rank_in_department(_wh(spark, source_dir))


def pay_row_number_in_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current employee's income position 1..n within the department."""
    return A.pay_row_number_in_department(_wh(spark, source_dir))


def department_average_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current employee's income beside the department average."""
    return A.department_average_income(_wh(spark, source_dir))


def income_gap_to_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current employee's income minus the department average."""
    return A.income_gap_to_department(_wh(spark, source_dir))


def running_average_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running average of income over all current employees from lowest to highest."""
    return A.running_average_income(_wh(spark, source_dir))


def income_quartiles_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate income quartiles with exact counts and extremes per department."""
    return A.income_quartiles_by_department(_wh(spark, source_dir))


def changed_employees_per_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes and approximate distinct changed employees per month."""
    return A.changed_employees_per_month_approx(_wh(spark, source_dir))


def workforce_by_month(spark: SparkSession, source_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Headcount, payroll and transfers per department at each month end."""
    wh = _wh(spark, source_dir)
    return P.workforce_by_month(wh, wh.src.employee_change, as_of)


def project_capacity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working time taken by projects and time free, per department and month end."""
    return P.project_capacity_by_month(_wh(spark, source_dir))


def relieve_overload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proposed moves of working time from overallocated people to colleagues who have time."""
    return P.relieve_overload(_wh(spark, source_dir))


def gender_pay_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay gap between men and women per department, overall and in comparable jobs."""
    return P.gender_pay_gap(_wh(spark, source_dir)).select("department_id", "women", "men", "gap", "comparable_women", "adjusted_gap")


def same_person_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee numbers that belong to one person, through the email addresses they share."""
    return ID.same_person_groups(Sources(spark, source_dir))


def attrition_model(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each current employee's probability of leaving; the fitted model is saved to score others."""
    scored, model = M.cross_scored(_wh(spark, source_dir).current)
    model.save(out_dir or output_root(spark, "attrition_model"))
    return scored


# ----------------------------------------------------------------- listings


def _lookups(src: Sources) -> dict[str, DataFrame]:
    return {d: src.table(d) for d in LOOKUPS}


def lookup_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted id and name lists of the three lookups."""
    return O.lookup_lists(_lookups(Sources(spark, source_dir)))


def projects_with_team_size(spark: SparkSession, source_dir: str, status: str | None = None) -> DataFrame:
    """Projects with department names and team sizes, optionally for one status."""
    src = Sources(spark, source_dir)
    return O.projects_with_team_size(src.project, src.department, src.assignment, status)


def assignment_listing(spark: SparkSession, source_dir: str, limit: int = 200, project_id: int | None = None,
                       employee_number: int | None = None) -> DataFrame:
    """Newest assignments with names, optionally for one project or employee."""
    src = Sources(spark, source_dir)
    return O.assignment_listing(src.assignment, src.employee, src.project, limit, project_id, employee_number)


def review_listing(spark: SparkSession, source_dir: str, limit: int = 100,
                   employee_number: int | None = None) -> DataFrame:
    """Newest reviews with employee names, optionally for one employee."""
    src = Sources(spark, source_dir)
    return O.review_listing(src.review, src.employee, limit, employee_number)


def employee_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total allocation of every employee number across its assignments."""
    src = Sources(spark, source_dir)
    return O.employee_allocation(src.employee, src.assignment)


def employee_search(spark: SparkSession, source_dir: str, term: str = "", department_id: int | None = None,
                    limit: int = 100) -> DataFrame:
    """Employees by exact number or name prefix, optionally within a department."""
    src = Sources(spark, source_dir)
    return O.employee_search(src.employee, src.department, src.job_role, term, department_id, limit)


def employee_directory(spark: SparkSession, source_dir: str, term: str = "", department_id: int | None = None,
                       limit: int = 200) -> DataFrame:
    """Directory search without sensitive columns, with employment status."""
    src = Sources(spark, source_dir)
    return O.employee_directory(src.employee, src.department, src.job_role, term, department_id, limit)


def indexed_employee_directory(spark: SparkSession, source_dir: str, term: str = "ann", department_id: int | None = None,
                               limit: int = 200, index_dir: str | None = None) -> DataFrame:
    """The directory search through an index of letters (built first where there is none), which reads matching parts only."""
    index_dir, src = index_dir or output_root(spark, "search_index"), Sources(spark, source_dir)
    if current_path(spark, index_dir, "letters") is None:
        IX.build(src.employee, index_dir)
    return O.employee_directory(IX.candidates(spark, index_dir, term), src.department, src.job_role, term, department_id, limit)


def employee_details(spark: SparkSession, source_dir: str, employee_number: int | None = None) -> DataFrame:
    """Wide employee rows with department, job role and education field names."""
    src = Sources(spark, source_dir)
    out = O.employee_details(src.employee, _lookups(src), employee_number)
    first = ["employee_id", "employee_number", "first_name", "last_name", "department_name", "job_role_name",
             "education_field_name", "monthly_income"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def employee_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of each employee, ordered by start with open starts last."""
    return O.employee_version_history(_wh(spark, source_dir).versions)


def employee_profile_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Details, projects, reviews and versions of every linked login, one row per item."""
    return O.employee_profile_bundle(_wh(spark, source_dir))


def project_durations(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Duration in days and active flag of every project, open ones measured to a date."""
    return O.project_durations(Sources(spark, source_dir).project, as_of)


def employee_pay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, hourly and annual pay of every employee from monthly income."""
    return O.employee_pay_rates(Sources(spark, source_dir).employee)


# ------------------------------------------------------------------ quality


def validate_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every project with the sorted names of the rules it fails."""
    src = Sources(spark, source_dir)
    return Q.validate_projects(src.project, src.department).select("project_id", "valid", "reasons")


def validate_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct review with the sorted names of the rules it fails."""
    return Q.validate_reviews(Sources(spark, source_dir).review).select("review_id", "valid", "reasons")


def validate_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct assignment with the sorted names of the rules it fails."""
    return Q.validate_assignments(Sources(spark, source_dir).assignment).select("assignment_id", "valid",
                                                                                "reasons")


def validate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login with its cleaned name and email and the rules it fails."""
    return Q.validate_accounts(Sources(spark, source_dir).app_user).select(
        "user_id", "clean_name", "clean_email", "valid", "reasons")


def profile_employee_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A long-format profile of the HR extract: shape, types, nulls, summaries, value counts."""
    return Q.profile_table(Sources(spark, source_dir).employee_staging)


def extract_profiles(spark: SparkSession, source_dir: str, profile_dir: str | None = None) -> DataFrame:
    """Profiles of the HR extract and the history file, each read once however often the job runs, and of both together."""
    profile_dir, src = profile_dir or output_root(spark, "profiles"), Sources(spark, source_dir)
    columns = src.employee_staging.columns
    for load in ("employee_staging", "history_extract"):
        if current_path(spark, profile_dir, load) is None:
            write_tables({load: PR.profile(src.table(load).select(*columns), load)}, profile_dir)
    loads = read_published(spark, profile_dir, "employee_staging").unionByName(read_published(spark, profile_dir, "history_extract"))
    return PR.readable(loads.unionByName(PR.combined(loads)))


def employee_audit_trail(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every value that changed between two loads of the employee table, and who is new or gone;
    the numbers of new, changed, unchanged and gone people are published beside it."""
    report_dir, src = report_dir or output_root(spark, "audit"), Sources(spark, source_dir)
    before, after = AU.one_per_number(src.employee), AU.one_per_number(src.employee_snapshot)
    people = reliable_checkpoint(AU.changed_people(before, after))
    write_tables({"changes": AU.value_changes(people, before.columns), "people": AU.people_counts(before, after, people)}, report_dir)
    return read_published(spark, report_dir, "changes")


def dataset_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row sanity check of the HR extract and the history table."""
    src = Sources(spark, source_dir)
    return Q.dataset_check(src.employee_staging, src.employee_history)


def column_presence_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and non-NULL counts of key columns of the HR extract."""
    return Q.column_presence_counts(Sources(spark, source_dir).employee_staging)


def unmatched_lookup_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract names matching no lookup row, with their row counts."""
    src = Sources(spark, source_dir)
    return Q.unmatched_lookup_names(src.employee_staging, _lookups(src))


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee rows whose lookup ids match no lookup row, per lookup."""
    src = Sources(spark, source_dir)
    return Q.orphan_foreign_keys(src.employee, _lookups(src))


def multiple_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with more than one current history row."""
    return Q.multiple_current_versions(Sources(spark, source_dir).employee_history)


def history_employee_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current history rows disagreeing with the employee row of the same number."""
    src = Sources(spark, source_dir)
    return Q.history_employee_mismatch(src.employee_history, src.employee)


def employees_without_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees in the history with and without a current row."""
    return Q.employees_without_current_version(Sources(spark, source_dir).employee_history)


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose history breaks the slowly-changing rules, with the problems."""
    return Q.scd2_integrity_check(Sources(spark, source_dir).employee_history)


# -------------------------------------------------------------------- synth


def bootstrap_employees(spark: SparkSession, source_dir: str, n: int | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Scale the extract up; by default to ten times its row count."""
    src = Sources(spark, source_dir)
    base = src.employee_staging
    if n is None:
        n = 10 * base.count()
    return S.bootstrap_employees(base, n, seed)


def derive_history(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Back-dated history for a tenth of the extract's employees: a closed older version and a current one."""
    src = Sources(spark, source_dir)
    return S.derive_history(S.with_file_order(src.employee_staging), src.department, seed)


def seed_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deterministic demo assignments on skewed projects for employees without any."""
    src = Sources(spark, source_dir)
    return S.seed_assignments(src.employee, src.job_role, src.project, src.assignment)


def seed_reviews(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded annual reviews for about 35% of employees per year, rating near the performance rating."""
    return S.seed_reviews(Sources(spark, source_dir).employee, seed)

