"""Team size and load of every project, kept up to date from assignment events.

Three published tables are carried along: the latest state of each assignment, what
every person gives to each project, and the totals per project. A micro-batch finds the
assignments that its events really alter, works out the load of the people concerned
before and after, and adds the difference to the totals. The tables are published
together. An assignment remembers its latest event, so late and repeated events, and
batches that run again after a failure, count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import strip_ws
from ..session import reliable_checkpoint
from ..sources import buckets
from ..sources.files import current_path, publish, read_published, stage_tables
from ..sources.tables import Sources
from .ingest import file_stream, run_stream

BUCKETS = 32
#: Assignments that were there before any event.
NO_EVENT = -(1 << 62)
STATE = "assignment_id long, event_id long, employee_id long, project_id long, allocation long, in_place boolean"
PERSON = "employee_number long, project_id long, members long, allocation long"
TOTALS = ["team_size", "total_allocation", "overloaded_members"]


def project_totals(person_load: DataFrame) -> DataFrame:
    """Members, their allocation and the members with more than 100 percent in total, per project."""
    whole = person_load.groupBy("employee_number").agg(F.sum("allocation").alias("whole"))
    overloaded = F.when(F.col("whole") > 100, F.col("members")).otherwise(0)
    return person_load.join(whole, "employee_number").groupBy("project_id").agg(
        F.sum("members").alias("team_size"), F.sum("allocation").alias("total_allocation"), F.sum(overloaded).alias("overloaded_members"))


def apply_events(spark: SparkSession, root: str, events: DataFrame, employee: DataFrame) -> None:
    """Bring the published tables up to date with ``events`` (the columns of ``STATE``)."""
    fields = ["employee_id", "project_id", "allocation", "in_place"]
    latest = events.groupBy("assignment_id").agg(F.max("event_id").alias("event_id"), F.max_by(F.struct(*fields), "event_id").alias("now"))
    stored = buckets.read(spark, root, "assignments", latest.select(buckets.bucket_of("assignment_id", BUCKETS)))
    stored = stored.select("assignment_id", F.col("event_id").alias("known"), F.struct(*fields).alias("was"))
    changed = reliable_checkpoint(latest.join(stored, "assignment_id", "left").where("known IS NULL OR event_id > known"))
    if changed.isEmpty():
        return
    move = lambda side, sign: F.when(F.col(side)["in_place"], F.struct(
        F.col(side)["employee_id"].alias("employee_id"), F.col(side)["project_id"].alias("project_id"),
        F.lit(sign).cast("long").alias("members"), (F.col(side)["allocation"] * sign).alias("allocation")))
    moves = changed.select(F.explode(F.array_compact(F.array(move("was", -1), move("now", 1)))).alias("move")).select("move.*")
    added = moves.join(employee.select("employee_id", "employee_number").distinct(), "employee_id").drop("employee_id")
    added = reliable_checkpoint(added.groupBy("employee_number", "project_id").agg(*[F.sum(c).alias(c) for c in ("members", "allocation")])
                                .where("members <> 0 OR allocation <> 0"))

    people = added.select("employee_number").distinct()
    before = buckets.read(spark, root, "people", people.select(buckets.bucket_of("employee_number", BUCKETS))).join(people, "employee_number", "left_semi")
    after = reliable_checkpoint(before.unionByName(added).groupBy("employee_number", "project_id").agg(
        *[F.sum(c).alias(c) for c in ("members", "allocation")]).where("members > 0"))
    gone = project_totals(before).select("project_id", *[(-F.col(c)).alias(c) for c in TOTALS])
    totals = (read_published(spark, root, "totals").unionByName(gone).unionByName(project_totals(after))
              .groupBy("project_id").agg(*[F.sum(c).alias(c) for c in TOTALS]))
    publish(spark, root, stage_tables({"totals": totals}, root) | {
        "assignments": buckets.merged(spark, root, "assignments", "assignment_id", BUCKETS, changed, lambda rows: rows.join(
            changed, "assignment_id", "left_anti").unionByName(changed.select("assignment_id", "event_id", "now.*"))),
        "people": buckets.merged(spark, root, "people", "employee_number", BUCKETS, people, lambda rows: rows.join(
            people, "employee_number", "left_anti").unionByName(after))})


def ingest_project_load(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the assignment events, starting from the assignments as they are, and return every
    project with its totals after them."""
    src, root = Sources(spark, source_dir), f"{out_dir.rstrip('/')}/tables"
    allocation = F.coalesce(F.col("allocation_percentage").cast("long"), F.lit(0)).alias("allocation")
    if current_path(spark, root, "totals") is None:
        tables = {"assignments": (STATE, "assignment_id"), "people": (PERSON, "employee_number")}
        empty = {name: ",".join(buckets.stage(spark.createDataFrame([], schema), root, name, key, BUCKETS)) for name, (schema, key) in tables.items()}
        none = spark.createDataFrame([], "project_id long, " + ", ".join(f"{c} long" for c in TOTALS))
        publish(spark, root, empty | stage_tables({"totals": none}, root))
    first = src.assignment.select("assignment_id", F.lit(NO_EVENT).alias("event_id"), "employee_id", "project_id", allocation, F.lit(True).alias("in_place"))
    apply_events(spark, root, first, src.employee)  # changes nothing where it was done before

    def handle(batch: DataFrame, batch_id: int) -> None:
        in_place = F.lower(strip_ws("action")) != "end"
        apply_events(spark, root, batch.select("assignment_id", "event_id", "employee_id", "project_id", allocation, in_place.alias("in_place")), src.employee)

    run_stream(file_stream(spark, source_dir, "assignment_event", max_files), handle, f"{out_dir.rstrip('/')}/_checkpoint")
    totals = read_published(spark, root, "totals")
    return src.project.select("project_id").join(totals, "project_id", "left").select(
        "project_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in TOTALS])
