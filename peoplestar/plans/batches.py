"""Batches of operational changes written to published tables.

A batch is checked against the tables as they were last published, or the raw ones
where nothing is published yet. What it accepts, what it rejects and the tables it
changes are published together. Rows that an earlier batch accepted are not new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from ..sources import buckets
from ..sources.files import current_path, publish, read_published, stage_beside, stage_table, stage_tables
from ..sources.tables import Sources
from . import changes
from .maintenance import HISTORY_BUCKETS
from .operational import load_staging_employees
from .quality import split_valid, validate_employees
from .warehouse import LOOKUPS, build_dim_project


class Operations:
    """The operational tables below one output folder, which may be that of a warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.src, self.root = spark, Sources(spark, source_dir), root

    def published(self, name: str) -> bool:
        return current_path(self.spark, self.root, name) is not None

    def table(self, name: str) -> DataFrame:
        return read_published(self.spark, self.root, name) if self.published(name) else self.src.table(name)

    def delete_requested(self) -> None:
        """Delete the employees that are requested to go and have neither reviews nor assignments,
        with their history; the warehouse keeps its rows."""
        employee = self.table("employee")
        outcomes = reliable_checkpoint(changes.delete_guarded(self.src.delete_request, employee, self.table("assignment"), self.table("review")))
        gone = reliable_checkpoint(changes.vanished_numbers(outcomes, employee))
        remaining, history = changes.tables_after_delete(outcomes, employee, self.table("employee_history"))
        if self.published("employee_history"):
            folders = buckets.merged(self.spark, self.root, "employee_history", "employee_number", HISTORY_BUCKETS, gone,
                                     lambda rows: rows.join(gone, "employee_number", "left_anti").select(rows.columns))
        else:
            folders = ",".join(buckets.stage(history, self.root, "employee_history", "employee_number", HISTORY_BUCKETS))
        publish(self.spark, self.root, stage_tables({"employee": remaining, "delete_outcomes": outcomes}, self.root) | {"employee_history": folders})

    def assign(self) -> None:
        """Accept assignments, also checked against those accepted before."""
        accepted = read_published(self.spark, self.root, "accepted_assignment") if self.published("accepted_assignment") else self.src.assignment.limit(0)
        batch = self.src.assignment.join(accepted.select("assignment_id"), "assignment_id", "left_anti")
        checked = changes.assign_batch(accepted.select(*batch.columns).unionByName(batch), self.table("employee"), self.table("project"))
        checked = reliable_checkpoint(checked.join(batch.select("assignment_id").distinct(), "assignment_id", "left_semi"))
        rejects = stage_table(checked.where("status <> 'accepted'"), self.root, "assignment_rejects")
        publish(self.spark, self.root, {"assignment_rejects": rejects, "accepted_assignment": stage_beside(
            checked.where("status = 'accepted'").select(*batch.columns), self.root, "accepted_assignment")})

    def add_projects(self) -> None:
        """Accept valid projects and add the unknown ones to the project dimension."""
        dimension = (read_published(self.spark, self.root, "dim_project") if self.published("dim_project")
                     else build_dim_project(self.src.project.limit(0), self.src.department))
        checked = reliable_checkpoint(changes.add_projects(self.src.project, self.src.department, dimension))
        new = changes.new_dimension_projects(checked, self.src.department, dimension).select(*dimension.columns)
        staged = stage_tables({"accepted_project": checked.where("accepted").select(*self.src.project.columns),
                               "project_rejects": checked.where("NOT accepted").select("project_id", "project_name", "reasons")}, self.root)
        publish(self.spark, self.root, staged | {"dim_project": stage_beside(new, self.root, "dim_project")})

    def link_accounts(self) -> None:
        """Store the employee number of every newly linked login."""
        users = self.table("app_user")
        linked = reliable_checkpoint(changes.link_accounts(users, self.table("employee")))
        publish(self.spark, self.root, stage_tables({"app_user": changes.apply_links(linked, users), "link_outcomes": linked.select(
            "user_id", "linked_employee_number", "outcome")}, self.root))

    def load_staging(self) -> None:
        """Load the HR extract into typed employee rows and store valid and rejected ones apart."""
        loaded = load_staging_employees(self.src.employee_staging, {d: self.src.table(d) for d in LOOKUPS})
        checked = reliable_checkpoint(validate_employees(loaded.withColumn("employee_id", F.lit(None).cast("long"))).drop("employee_id"))
        valid, rejected = split_valid(checked)
        publish(self.spark, self.root, stage_tables({"loaded_employee": valid.drop("valid", "reasons"), "employee_rejects": rejected.drop("valid")}, self.root))
