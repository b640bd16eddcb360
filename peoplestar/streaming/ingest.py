"""Structured Streaming ingest into the warehouse.

All jobs read a table as a file stream, process each micro-batch with
``foreachBatch`` and publish idempotently:

* every micro-batch writes its rows into a new folder named after its batch
  id and the attempt (a replay after a failure writes a new attempt; readers
  take the latest complete attempt of every batch), and records the batch id
  in every row;
* rows already seen (review id, assignment id) are dropped by the stream's
  own de-duplication state, kept in the checkpoint (use the RocksDB state
  store for large streams); so are the versions and applied changes of each
  employee, so that replays and restarts add nothing twice;
* progress is kept in the query checkpoint, so a restarted query resumes
  after the last committed batch.

The final table is the union of the batch folders.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.columns import date_key, in_date_range
from ..operators.keys import max_key, with_surrogate_key
from ..sources import fs
from ..sources.tables import read_table, schema_of, table_path
from ..plans.changes import REVIEW_FACT_COLUMNS, add_projects, new_dimension_projects, review_fact_batch, unknown_lookup
from ..plans.operational import load_staging_employees
from ..plans.warehouse import LOOKUPS, TRACKED_SNAPSHOT, TRACKED_UPDATES, Warehouse
from .versions import GROUP, NONE, OUTPUT, GroupProcessor

BATCH_COL = "batch_id"


def _with_batch(schema: StructType) -> StructType:
    """A copy of ``schema`` with the batch id column added."""
    return StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())])


def _batches_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/batches"


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Rows of every committed micro-batch; when a batch was written more
    than once (a replay after a failure), only its latest complete attempt."""
    latest: dict[str, str] = {}
    for folder in fs.list_dirs(spark, _batches_dir(out_dir)):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if not name.startswith("batch-") or not fs.exists(spark, f"{folder}/_SUCCESS"):
            continue
        batch = name.split("-")[1]
        if batch not in latest or folder > latest[batch]:
            latest[batch] = folder
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*latest.values())


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one attempt of a micro-batch into its own new folder."""
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{_batches_dir(out_dir)}/batch-{batch_id:012d}-{stamp}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)


def _write_side(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Write a side output of one micro-batch attempt (rejects, drop counts,
    dimension or fact rows) into its own new folder."""
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
        f"{out_dir.rstrip('/')}/{name}/batch-{batch_id:012d}-{stamp}")


def file_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<table>.parquet`` below
    ``source_dir``, a single file or a folder of part files)."""
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` over every available micro-batch.
    The batch is persisted while the handler writes its several outputs, so
    the micro-batch (and any stateful step in it) is computed once."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    q = (stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------------ reviews

def ingest_reviews(spark: SparkSession, source_dir: str, out_dir: str, wh: Warehouse | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Stream the review table into the review fact, idempotent by review id."""
    wh = wh or Warehouse(spark, source_dir)
    schema = _with_batch(review_fact_batch(wh, spark.createDataFrame([], schema_of("review"))).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(review_fact_batch(wh, batch), out_dir, batch_id)
        _write_side(wh.review_drop_report(batch), out_dir, "drops", batch_id)

    # Stateful de-duplication: every review id passes once over the stream's life.
    stream = file_stream(spark, source_dir, "review", max_files).dropDuplicates(["review_id"])
    run_stream(stream, handle, f"{out_dir.rstrip('/')}/_checkpoint")
    return read_batches(spark, out_dir, schema)


# -------------------------------------------------------------- assignments

ASSIGNMENT_FACT_COLUMNS = ["assignment_id", "employee_number", "project_id", "date_key", "role",
                           "allocation_percentage"]


def assignment_fact_batch(wh: Warehouse, rows: DataFrame) -> DataFrame:
    start, end = wh.calendar
    current = wh.current.select("employee_number")
    projects = wh.src.project.select("project_id").distinct()
    return (rows.dropDuplicates(["assignment_id"]).where(in_date_range("assigned_date", start, end))
            .join(wh.employee_numbers, "employee_id", "inner").join(current, "employee_number", "inner")
            .join(projects, "project_id", "inner").withColumn("date_key", date_key("assigned_date"))
            .select(*ASSIGNMENT_FACT_COLUMNS))


def ingest_assignments(spark: SparkSession, source_dir: str, out_dir: str, wh: Warehouse | None = None,
                       max_files: int | None = None) -> DataFrame:
    wh = wh or Warehouse(spark, source_dir)
    schema = _with_batch(assignment_fact_batch(wh, spark.createDataFrame([], schema_of("assignment"))).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(assignment_fact_batch(wh, batch), out_dir, batch_id)
        _write_side(wh.assignment_drop_report(batch), out_dir, "drops", batch_id)

    stream = file_stream(spark, source_dir, "assignment", max_files).dropDuplicates(["assignment_id"])
    run_stream(stream, handle, f"{out_dir.rstrip('/')}/_checkpoint")
    return read_batches(spark, out_dir, schema)


# ----------------------------------------------------------------- projects

PROJECT_COLUMNS = ["project_key", "project_id", "project_name", "department_id", "department_name", "start_date",
                   "end_date", "status"]


def ingest_projects(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the project table into the project dimension.

    Valid projects with an unknown id are added; those in the dimension are
    never touched. Rows of one id in the same micro-batch count as one: the
    least by their values. Invalid rows go to ``rejects`` with the reasons."""
    department = read_table(spark, source_dir, "department")
    stream = file_stream(spark, source_dir, "project", max_files)
    schema = StructType.fromDDL("project_key bigint, project_id bigint, project_name string, department_id int, "
                                "department_name string, start_date date, end_date date, status string, batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch starts from what the batches before it had added
        dimension = read_batches(spark, out_dir, schema).where(F.col(BATCH_COL) < batch_id)
        checked = add_projects(batch, department, dimension)
        one = (checked.groupBy("project_id", "in_dimension")
               .agg(F.min(F.struct("project_name", "department_id", "start_date", "end_date", "status")).alias("p"))
               .select("project_id", "in_dimension", "p.*"))
        _write_batch(new_dimension_projects(one, department, dimension).select(*PROJECT_COLUMNS), out_dir, batch_id)
        _write_side(checked.where("NOT accepted").select("project_id", "project_name", "reasons"), out_dir, "rejects",
                    batch_id)

    run_stream(stream, handle, f"{out_dir.rstrip('/')}/_checkpoint")
    return read_batches(spark, out_dir, schema)


# ------------------------------------------------------------ new employees

NEW_EMPLOYEE_COLUMNS = ["employee_number", "department_id", "job_role_id", "education_field_id"]


def new_employee_versions(loaded: DataFrame, lookups: dict[str, DataFrame], as_of: str) -> DataFrame:
    """First, open version of each newly inserted employee, with lookup names."""
    out = loaded
    for dim, (id_col, name_col) in LOOKUPS.items():
        out = out.join(lookups[dim].select(id_col, name_col), id_col, "left")
    return out.withColumns({"version_no": F.lit(1), "effective_start_date": F.to_date(F.lit(as_of)),
                            "effective_end_date": F.lit(None).cast("date"), "is_current": F.lit(1)})


def first_read(rows: DataFrame, inserted: DataFrame) -> DataFrame:
    """The first row read (file path, then row index) of each employee number that isn't in ``inserted``."""
    columns = [c for c in rows.columns if c not in ("_file", "_row")]
    first = rows.groupBy("employee_number").agg(F.min_by(F.struct(*columns), F.struct("_file", "_row")).alias("first")).select("first.*")
    before = inserted.select(F.col("employee_number").alias("_inserted"))
    return first.join(before, F.col("employee_number").eqNullSafe(F.col("_inserted")), "left_anti")


def ingest_new_employees(spark: SparkSession, source_dir: str, out_dir: str, wh: Warehouse | None = None,
                         max_files: int | None = None, as_of: str = "2025-12-31") -> DataFrame:
    """Stream the HR extract; insert people whose number is in neither the
    employee table nor an earlier insert (first row read wins), opening one
    current dimension version and one snapshot fact row per new employee.
    Versions and facts share keys, which go on from ``wh``'s and the batches before."""
    wh = wh or Warehouse(spark, source_dir)
    lookups = wh.lookups
    known = wh.src.employee.select("employee_number").distinct()
    last_key = max_key(wh.versions, "employee_key").first()[0] if wh.keys else 0
    empty = load_staging_employees(spark.createDataFrame([], schema_of("employee_staging")), lookups)
    schema = _with_batch(empty.schema)
    stream = file_stream(spark, source_dir, "employee_staging", max_files).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    loaded = load_staging_employees(stream, lookups).join(known, "employee_number", "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, out_dir, schema).where(F.col(BATCH_COL) < batch_id)
        earlier = before.count()
        _write_batch(first_read(batch, before).select(*empty.columns), out_dir, batch_id)
        inserted = read_batches(spark, out_dir, schema).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        opened = with_surrogate_key(new_employee_versions(inserted, lookups, as_of), ["employee_number"], "employee_key",
                                    last_key + earlier)
        _write_side(opened, out_dir, "dim_employee", batch_id)
        _write_side(opened.withColumn("date_key", date_key("effective_start_date")), out_dir, "fact_employee",
                    batch_id)

    run_stream(loaded, handle, f"{out_dir.rstrip('/')}/_checkpoint")
    return read_batches(spark, out_dir, schema)


# ---------------------------------------------------------------- SCD2 feed

VERSION_COLUMNS = ["employee_number", "version_no", *TRACKED_SNAPSHOT, "effective_start_date",
                   "effective_end_date", "is_current"]

#: Streams with a stateful processor keep their state in RocksDB.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for the queries started inside the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def apply_changes_stream(spark: SparkSession, source_dir: str, out_dir: str, as_of: str,
                         tracked: list[str] | None = None, wh: Warehouse | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Apply the change feed as a stream, whatever order and batches it comes in.

    Each employee's versions and applied changes are streaming state, which starts
    from the current versions; see :mod:`.versions`. A micro-batch writes the versions
    it opened, closed or took back, with its id, and the rejected changes."""
    wh = wh or Warehouse(spark, source_dir)
    tracked = list(tracked or TRACKED_UPDATES)
    none = F.lit(NONE)
    values = lambda columns: F.array(*[F.coalesce(F.col(c).cast("long"), none) if c in columns else none for c in TRACKED_SNAPSHOT])
    changes, reason = unknown_lookup(wh, file_stream(spark, source_dir, "employee_change", max_files), tracked)
    group = F.floor(F.col("employee_number") / GROUP).alias("group")
    changes = changes.select(
        group, F.coalesce("employee_number", none).alias("employee_number"), "change_id", reason.alias("reason"),
        F.unix_date(F.coalesce("effective_date", F.to_date(F.lit(as_of)))).cast("long").alias("day"),
        *[values(tracked)[i].alias(c) for i, c in enumerate(TRACKED_SNAPSHOT)])
    start = F.coalesce(F.unix_date("effective_start_date").cast("long"), none)
    person = F.concat(F.array(F.col("employee_number"), start), values(TRACKED_SNAPSHOT))
    current = wh.current.where("employee_number IS NOT NULL").groupBy(group).agg(F.flatten(F.collect_list(person)).alias("people"))
    updates = changes.groupBy("group").transformWithStateInPandas(GroupProcessor(len(TRACKED_SNAPSHOT)), OUTPUT, "Update", "None", current.groupBy("group"))
    schema = StructType.fromDDL("employee_number long, version_no int, removed boolean, start int, end int, values array<int>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where("reason IS NULL").select(schema.names), out_dir, batch_id)
        _write_side(batch.where("reason IS NOT NULL").select("change_id", F.nullif("employee_number", none).alias("employee_number"), "reason"), out_dir, "rejects", batch_id)

    with session_settings(spark, STATE_STORE):
        run_stream(updates, handle, f"{out_dir.rstrip('/')}/_checkpoint")
    latest = (read_batches(spark, out_dir, _with_batch(schema)).groupBy("employee_number", "version_no")
              .agg(F.max_by(F.struct("removed", "start", "end", "values"), BATCH_COL).alias("v")).where("NOT v.removed"))
    return latest.select(
        "employee_number", "version_no", *[F.col("v.values")[i].alias(c) for i, c in enumerate(TRACKED_SNAPSHOT)],
        F.date_from_unix_date("v.start").alias("effective_start_date"), F.date_from_unix_date("v.end").alias("effective_end_date"),
        F.when(F.col("v.end").isNull(), 1).otherwise(0).alias("is_current"))
