"""Keeping a published warehouse up to date from batches of changes.

Every batch reads the published tables, adds to them and publishes all of its results
together, so that keys go on where the published ones end and a fact row always
finds the version it was made for. What a batch has used is remembered, so a repeated
run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import attribute_by_timeline, timeline
from ..operators.keys import max_key, with_surrogate_key
from ..operators.upsert import insert_ignore
from ..session import reliable_checkpoint
from ..sources import buckets
from ..sources.files import current_path, publish, read_published, stage_beside, stage_table, stage_tables
from ..sources.tables import Sources
from .changes import REVIEW_FACT_COLUMNS, add_reviews, onboard_employees, review_fact_batch, scd2_apply_changes
from .warehouse import (LOOKUPS, TRACKED_SNAPSHOT, PublishedWarehouse, Warehouse, attach_lookup_names, calendar_rows,
                        employee_facts)

#: Start of the baseline row written for an employee without an open history row.
BASELINE_START = "2025-01-01"
HISTORY_BUCKETS = 32
HISTORY_COLUMNS = ["employee_number", "department_id", "job_role_id", "education_field_id", "monthly_income", "job_level",
                   "effective_start_date", "effective_end_date", "is_current"]


class MaintainedWarehouse(PublishedWarehouse):
    """A published warehouse with the operational tables that its changes are written to.
    What is not published yet is built from the raw tables first."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str):
        super().__init__(spark, source_dir, warehouse_dir)
        staged, raw = {}, Sources(spark, source_dir)
        if current_path(spark, warehouse_dir, "fact_employee") is None:
            first = Warehouse(spark, source_dir)
            staged = stage_tables(first.dimension_tables(), warehouse_dir)
            dims = {name: spark.read.parquet(path) for name, path in staged.items()}
            staged |= stage_tables({"fact_employee": first.fact_employee(dims)}, warehouse_dir)
        if current_path(spark, warehouse_dir, "employee_history") is None:
            staged["employee_history"] = ",".join(buckets.stage(raw.employee_history, warehouse_dir, "employee_history",
                                                                "employee_number", HISTORY_BUCKETS))
            staged |= stage_tables({"employee": raw.employee}, warehouse_dir)
        if staged:
            publish(spark, warehouse_dir, staged)

    def unused(self, rows: DataFrame, key: str, table: str) -> DataFrame:
        """``rows`` whose ``key`` is not in the published ``table``."""
        if current_path(self.spark, self.warehouse_dir, table) is None:
            return rows
        return rows.join(self._table(table).select(key), key, "left_anti")

    def also(self, rows: DataFrame, table: str) -> str:
        return stage_beside(rows, self.warehouse_dir, table)


def opened_versions(dim: DataFrame, versions: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows, with keys of their own, for the versions (number 2 and up) that follow an
    employee's current row of ``dim`` (number 1). What isn't tracked stays as in that row."""
    changing = {*TRACKED_SNAPSHOT, "employee_key", "version_no", "effective_start_date", "effective_end_date", "is_current",
                "history_id", *[name for _, name in LOOKUPS.values()]}
    lasting = dim.where("is_current = 1").select(F.col("version_no").alias("base_no"), *[c for c in dim.columns if c not in changing])
    # Keys come first: only the few tracked columns are sorted for them.
    keyed = with_surrogate_key(versions.where("version_no > 1"), ["employee_number", "version_no"], "employee_key", max_key(dim, "employee_key"))
    rows = keyed.join(lasting, "employee_number")
    rows = rows.withColumn("version_no", (F.col("base_no") + F.col("version_no") - 1).cast("int")).drop("base_no")
    return attach_lookup_names(rows, lookups)


def with_closed(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """``rows`` with the open ones of changed employees closed on the last day of version 1."""
    closing = versions.where("version_no = 1").select("employee_number", F.col("effective_end_date").alias("closed_on"))
    closed = (F.col("is_current") == 1) & F.col("closed_on").isNotNull()
    now = {"effective_end_date": F.when(closed, F.col("closed_on")).otherwise(F.col("effective_end_date")),
           "is_current": F.when(closed, 0).otherwise(F.col("is_current"))}
    return rows.join(closing, "employee_number", "left").select(*[now[c].alias(c) if c in now else c for c in rows.columns])


def updated_history(history: DataFrame, versions: DataFrame, last_id: DataFrame) -> DataFrame:
    """History rows after a change: open rows closed, a baseline where an employee had none,
    and one row per new version. Added rows get ids after ``last_id``."""
    known = history.where("is_current = 1").select("employee_number").distinct()
    first = versions.where("version_no = 1")
    baseline = first.join(known, "employee_number", "left_anti").withColumn(
        "effective_start_date", F.least(F.to_date(F.lit(BASELINE_START)), F.col("effective_end_date")))
    added = baseline.unionByName(versions.where("version_no > 1"))
    added = with_surrogate_key(added, ["employee_number", "version_no"], "history_id", last_id)
    return with_closed(history, versions).unionByName(added.select("history_id", *HISTORY_COLUMNS))


def updated_employees(employee: DataFrame, versions: DataFrame) -> DataFrame:
    """The employee table with the tracked values of every changed employee's last version."""
    state = versions.where("is_current = 1").select("employee_number", F.struct(*TRACKED_SNAPSHOT).alias("state"))
    current = lambda c: F.when(F.col("state").isNotNull(), F.col("state")[c]).otherwise(F.col(c)).alias(c)
    return employee.join(state, "employee_number", "left").select(*[current(c) if c in TRACKED_SNAPSHOT else c for c in employee.columns])


def added_facts(wh: MaintainedWarehouse, opened: DataFrame) -> DataFrame:
    """One employee fact row, dated on its start, for each opened version. Its key is as far
    above the last published one as the version's key is above that of the dimension."""
    dims = {f"dim_{dim}": wh._table(f"dim_{dim}") for dim in LOOKUPS}
    rows = employee_facts(opened, dims, F.col("effective_start_date")).drop("employee_fact_key")
    last = max_key(wh._table("fact_employee"), "employee_fact_key").crossJoin(max_key(wh.versions, "employee_key").toDF("_version"))
    return rows.crossJoin(F.broadcast(last)).select((F.col("_base") + F.col("employee_key") - F.col("_version")).alias("employee_fact_key"), *rows.columns)


def extended_calendar(dim_date: DataFrame, days: Column, rows: DataFrame) -> DataFrame:
    """The calendar with the days of ``rows`` that it lacks."""
    return dim_date.unionByName(insert_ignore(calendar_rows(rows.select(days.alias("full_date")).distinct()), ["date_key"], dim_date))


def apply_change_feed(wh: MaintainedWarehouse, as_of: str, tracked: list[str] | None = None) -> None:
    """Apply the changes not applied before and publish the employee dimension and fact, the
    history and employee tables, the rejected changes and the ids of the applied ones together."""
    root = wh.warehouse_dir
    changes = wh.unused(wh.src.employee_change, "change_id", "applied_change")
    applied = scd2_apply_changes(wh, changes, as_of, tracked)
    rejects = reliable_checkpoint(applied["rejects"])
    accepted = changes.select("change_id").distinct().join(rejects.select("change_id"), "change_id", "left_anti")
    accepted = reliable_checkpoint(accepted)
    if accepted.isEmpty():
        return
    versions = reliable_checkpoint(applied["versions"].drop("opened_by"))

    dim = wh.versions
    # The opened versions are written once, as a part of the new dimension; the other tables read them there.
    opened = opened_versions(dim, versions, wh.lookups)
    added = stage_table(opened.select(*[(F.col(f.name) if f.name in opened.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                        for f in dim.schema]), root, "dim_employee")
    opened = wh.spark.read.schema(dim.schema).parquet(added)
    last_id = max_key(wh._table("employee_history"), "history_id")
    history = buckets.merged(wh.spark, root, "employee_history", "employee_number", HISTORY_BUCKETS, versions,
                             lambda rows: updated_history(rows, versions, last_id))
    days = extended_calendar(wh._table("dim_date"), F.col("effective_start_date"), opened)
    staged = stage_tables({"dim_employee": with_closed(dim, versions), "dim_date": days, "employee": updated_employees(wh._table("employee"), versions),
                           "change_rejects": rejects}, root)
    staged["dim_employee"] += f",{added}"
    publish(wh.spark, root, staged | {"employee_history": history, "fact_employee": wh.also(added_facts(wh, opened), "fact_employee"),
                                      "applied_change": wh.also(accepted, "applied_change")})


def onboard(wh: MaintainedWarehouse, as_of: str) -> None:
    """Add the new hires of the HR extract to the employee and history tables, the employee dimension
    and the employee fact, all starting ``as_of``, and store the rejected ones with their reasons."""
    root, employee, dim = wh.warehouse_dir, wh._table("employee"), wh.versions
    found = onboard_employees(wh.src.employee_staging, employee, wh.lookups, as_of)
    hires = reliable_checkpoint(found["employee"])
    start = {"effective_start_date": F.to_date(F.lit(as_of)), "effective_end_date": F.lit(None).cast("date"), "is_current": F.lit(1)}
    rows = attach_lookup_names(hires.drop("employee_id", "email"), wh.lookups).withColumns(start | {"version_no": F.lit(1)})
    opened = reliable_checkpoint(with_surrogate_key(rows, ["employee_number"], "employee_key", max_key(dim, "employee_key")))
    history = with_surrogate_key(hires.withColumns(start), ["employee_number"], "history_id",
                                 max_key(wh._table("employee_history"), "history_id")).select("history_id", *HISTORY_COLUMNS)
    histories = [current_path(wh.spark, root, "employee_history"),
                 *buckets.stage(history, root, "employee_history", "employee_number", HISTORY_BUCKETS)]
    days = extended_calendar(wh._table("dim_date"), F.col("effective_start_date"), opened)
    staged = stage_tables({"dim_date": days, "hire_rejects": found["rejects"]}, root)
    publish(wh.spark, root, staged | {
        "employee": wh.also(hires, "employee"), "employee_history": ",".join(histories), "dim_employee": wh.also(
            opened.select(*[c for c in dim.columns if c in opened.columns]), "dim_employee"),
        "fact_employee": wh.also(added_facts(wh, opened), "fact_employee")})


def add_review_batch(wh: MaintainedWarehouse) -> None:
    """Accept the reviews that are not in the warehouse yet and publish them, their fact rows
    with the key of the version valid on the review's date, and the rejects together."""
    checked = add_reviews(wh, wh.unused(wh.unused(wh.src.review, "review_id", "review"), "review_id", "fact_review"))
    checked = reliable_checkpoint(checked)
    accepted = checked.where("status = 'accepted'").drop("status", "reasons", "employee_number")
    facts = review_fact_batch(wh, accepted.drop("version_department_id"))
    base = max_key(wh._table("fact_review"), "review_fact_key") if current_path(wh.spark, wh.warehouse_dir, "fact_review") else 0
    facts = with_surrogate_key(facts, ["review_id"], "review_fact_key", base)
    rejects = stage_tables({"review_rejects": checked.where("status <> 'accepted'")}, wh.warehouse_dir)
    publish(wh.spark, wh.warehouse_dir, rejects | {"review": wh.also(accepted, "review"), "fact_review": wh.also(facts, "fact_review")})


def attributed_again(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Review facts with the version of ``dim`` that each belongs to by its date: the last valid one,
    else the last one without a start that had not ended, else the last of all."""
    level = 1 << 40
    dated = facts.withColumn("reviewed_on", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    # A version that lies outside the days of all reviews is valid on none; an employee may have very many of them.
    days = dated.agg(F.unix_date(F.min("reviewed_on")).alias("first"), F.unix_date(F.max("reviewed_on")).alias("last"))
    start, end = F.unix_date("effective_start_date"), F.unix_date("effective_end_date")
    rank = F.col("version_no").cast("long") + F.when(start.isNull(), level).otherwise(2 * level)
    valid = dim.select(F.col("employee_number").alias("key"), start.alias("start"), end.alias("end"), rank.alias("rank"))
    valid = valid.join(F.broadcast(days), F.coalesce(F.col("start") <= F.col("last"), F.lit(True)) & F.coalesce(F.col("end") >= F.col("first"), F.lit(True)))
    latest = dim.groupBy(F.col("employee_number").alias("key")).agg(F.max("version_no").cast("long").alias("rank"))
    spans = valid.drop("first", "last").unionByName(latest, allowMissingColumns=True)
    found = attribute_by_timeline(dated, timeline(spans), key="employee_number", event_date="reviewed_on", rank="rank")
    versions = dim.select("employee_number", "version_no", "employee_key", F.col("department_id").alias("version_department_id"),
                          "job_level", "monthly_income", F.col("is_current").alias("version_is_current"))
    changing = ["version_no", "employee_key", "version_is_current", "reviewed_on", "previous_department_id"]
    return (found.drop(*changing).withColumnRenamed("version_department_id", "previous_department_id")
            .withColumn("version_no", (F.col("rank") % level).cast("int")).drop("rank").join(versions, ["employee_number", "version_no"]))


def correct_review_fact(wh: MaintainedWarehouse, first: Warehouse) -> None:
    """Publish the review fact attributed again to the versions of the employee dimension; where
    there is none, the reviews are those of ``first``, the warehouse before any change."""
    if current_path(wh.spark, wh.warehouse_dir, "fact_review"):
        facts = wh._table("fact_review")
    else:
        facts = reliable_checkpoint(
            first.review_facts().select("review_id", *REVIEW_FACT_COLUMNS[1:], F.monotonically_increasing_id().alias("review_fact_key")))
    publish(wh.spark, wh.warehouse_dir, stage_tables({"fact_review": attributed_again(facts, wh.versions)}, wh.warehouse_dir))


def employee_fact_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The employee fact with the number and state of the version each row points at, and the
    department that its key stands for."""
    dim = read_published(spark, warehouse_dir, "dim_employee").select("employee_key", "version_no", "is_current")
    departments = read_published(spark, warehouse_dir, "dim_department").select("department_key", "department_id")
    facts = read_published(spark, warehouse_dir, "fact_employee")
    return facts.join(dim, "employee_key").join(departments, "department_key", "left")
