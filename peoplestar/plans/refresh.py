"""Scheduled refresh of a published warehouse from a later day's employee table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import max_key, with_surrogate_key
from ..session import reliable_checkpoint
from ..sources.tables import Sources
from .changes import scd2_snapshot_refresh
from .warehouse import LOOKUPS, TABLE_NAMES, TRACKED_SNAPSHOT, VERSION_COLUMNS, Warehouse, attach_lookup_names

#: What identifies a row of each dimension beside its surrogate key.
NATURAL_KEYS = {f"dim_{dim}": (f"{dim}_key", [id_col]) for dim, (id_col, _) in LOOKUPS.items()} | {
    "dim_project": ("project_key", ["project_id"]), "dim_date": ("date_key", ["full_date"]),
    "dim_employee": ("employee_key", ["employee_number", "version_no"])}


class RefreshedWarehouse(Warehouse):
    """The warehouse after comparing its employee dimension with today's employees.

    Versions keep their keys; a changed employee's current version closes and a
    new one opens. The facts hold today's clean employees only."""

    def __init__(self, spark: SparkSession, source_dir: str, dim_employee: DataFrame, as_of: str):
        super().__init__(spark, source_dir, snapshot_date=as_of)
        self.src = Sources(spark, source_dir, replaced={"employee": "employee_snapshot"})
        self.use_versions(dim_employee)

    def keyed_versions(self) -> DataFrame:
        before, same = self.versions, ["employee_number", "version_no"]
        after = reliable_checkpoint(scd2_snapshot_refresh(self, self.src.employee, self.snapshot_date)[0])
        names = [name for _, name in LOOKUPS.values()]
        kept = before.drop(*TRACKED_SNAPSHOT, *VERSION_COLUMNS, *names).join(after, same)
        # Keys come first: only the few tracked columns are sorted for them.
        opened = with_surrogate_key(after.join(before.select(*same), same, "left_anti"), same, "employee_key", max_key(before, "employee_key"))
        opened = opened.join(self.clean.drop("employee_id", "email", *TRACKED_SNAPSHOT), "employee_number")
        return attach_lookup_names(kept.unionByName(opened, allowMissingColumns=True), self.lookups).select(before.columns)

    @cached_property
    def employee_numbers(self) -> DataFrame:
        ids = self.src.employee.select("employee_id", "employee_number").distinct()
        return ids.join(self.clean.select("employee_number"), "employee_number", "left_semi")

    @property
    def snapshot_rows(self) -> DataFrame:
        return self.clean.join(self.current.select("employee_number", "employee_key"), "employee_number")


def refresh_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table before and after, and how many dimension rows kept their key."""
    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    parts = []
    for table, shown in TABLE_NAMES.items():
        part = rows(before[table], "rows_before").crossJoin(rows(after[table], "rows_after"))
        if table in NATURAL_KEYS:
            key, natural = NATURAL_KEYS[table]
            part = part.crossJoin(rows(before[table].join(after[table].select(key, *natural), [key, *natural], "left_semi"),
                                       "kept_keys"))
        else:
            part = part.withColumn("kept_keys", F.lit(None).cast("long"))
        parts.append(part.select(F.lit(shown).alias("table_name"), "rows_before", "rows_after", "kept_keys"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
