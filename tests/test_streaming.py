"""Streaming ingest equals the batch jobs, over several micro-batches, and a
restart or a replayed run adds nothing twice."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from peoplestar import jobs
from peoplestar.plans.warehouse import Warehouse
from peoplestar.sources.tables import read_table
from peoplestar.streaming import ingest
from peoplestar.streaming.project_load import ingest_project_load

from .builders import rows_of

TABLES = ["department", "job_role", "education_field", "employee", "employee_staging", "employee_history",
          "project"]


def split_source(spark, source_dir: str, folder: str, table: str, order: str, parts: int) -> str:
    """Copy the small tables and split ``table`` into ``parts`` files by ``order``."""
    for t in TABLES:
        read_table(spark, source_dir, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    df = read_table(spark, source_dir, table)
    df = df.withColumn("_part", F.ntile(parts).over(_window(order)))
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder


def _window(order: str):
    from pyspark.sql import Window
    return Window.orderBy(order)


def test_review_stream_equals_batch_and_is_idempotent(spark, small_dir, scratch_dir):
    src = split_source(spark, small_dir, os.path.join(scratch_dir, "src"), "review", "review_id", 3)
    out = os.path.join(scratch_dir, "out")
    wh = Warehouse(spark, small_dir)
    streamed = ingest.ingest_reviews(spark, src, out, wh=wh, max_files=1)
    cols = ingest.REVIEW_FACT_COLUMNS
    batch = jobs.build_fact_review(spark, small_dir)
    assert rows_of(streamed, *cols) == rows_of(batch, *cols)
    assert streamed.select("batch_id").distinct().count() == 3
    again = ingest.ingest_reviews(spark, src, out, wh=wh, max_files=1)
    assert again.count() == batch.count()
    # a late file repeating reviews already ingested adds nothing after a restart
    read_table(spark, small_dir, "review").limit(20).coalesce(1).write.mode("append").parquet(
        os.path.join(src, "review.parquet"))
    late = ingest.ingest_reviews(spark, src, out, wh=wh, max_files=1)
    assert rows_of(late, *cols) == rows_of(batch, *cols)


def test_assignment_stream_equals_batch(spark, small_dir, scratch_dir):
    src = split_source(spark, small_dir, os.path.join(scratch_dir, "src"), "assignment", "assignment_id", 2)
    out = os.path.join(scratch_dir, "out")
    streamed = ingest.ingest_assignments(spark, src, out, wh=Warehouse(spark, small_dir), max_files=1)
    cols = ingest.ASSIGNMENT_FACT_COLUMNS
    assert rows_of(streamed, *cols) == rows_of(jobs.build_fact_assignment(spark, small_dir), *cols)


def test_change_stream_equals_batch_over_batches_and_replays(spark, small_dir, scratch_dir):
    src = split_source(spark, small_dir, os.path.join(scratch_dir, "src"), "employee_change", "change_id", 4)
    out = os.path.join(scratch_dir, "out")
    wh = Warehouse(spark, small_dir)
    streamed = ingest.apply_changes_stream(spark, src, out, "2025-12-31", wh=wh, max_files=1)
    cols = jobs.VERSION_OUT
    batch = jobs.scd2_apply_changes(spark, small_dir)
    assert rows_of(streamed, *cols) == rows_of(batch, *cols)
    # a restart from the checkpoint finds no new files and changes nothing
    again = ingest.apply_changes_stream(spark, src, out, "2025-12-31", wh=wh, max_files=1)
    assert rows_of(again, *cols) == rows_of(batch, *cols)


def test_new_employee_stream_inserts_each_number_once(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    streamed = ingest.ingest_new_employees(spark, small_dir, out)
    staging = read_table(spark, small_dir, "employee_staging")
    known = read_table(spark, small_dir, "employee").select("employee_number")
    expected = staging.select("employee_number").distinct().join(known, "employee_number", "left_anti")
    assert rows_of(streamed, "employee_number") == rows_of(expected, "employee_number")


def test_new_employee_stream_keeps_first_row_and_survives_restart(spark, small_dir, scratch_dir):
    src = split_source(spark, small_dir, os.path.join(scratch_dir, "src"), "employee_staging", "employee_number", 2)
    out = os.path.join(scratch_dir, "out")
    wh = Warehouse(spark, small_dir)
    first = ingest.ingest_new_employees(spark, src, out, wh=wh, max_files=1)
    # a late file repeating new hires with other values must not add or change anything
    staging = read_table(spark, small_dir, "employee_staging")
    late = staging.withColumn("department", F.lit("Nowhere"))
    late.coalesce(1).write.mode("append").parquet(os.path.join(src, "employee_staging.parquet"))
    again = ingest.ingest_new_employees(spark, src, out, wh=wh, max_files=1)
    cols = ingest.NEW_EMPLOYEE_COLUMNS
    assert rows_of(again, *cols) == rows_of(first, *cols)


def test_change_stream_takes_files_in_any_order(spark, small_dir, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for t in TABLES:
        read_table(spark, small_dir, t).write.parquet(os.path.join(src, f"{t}.parquet"))
    changes = read_table(spark, small_dir, "employee_change")
    middle = changes.approxQuantile("change_id", [0.5], 0.01)[0]
    wh = Warehouse(spark, small_dir)
    # the later half arrives first; the earlier half repeats some of it
    for part in (F.col("change_id") > middle, F.col("change_id") <= middle + 20):
        changes.where(part).coalesce(1).write.mode("append").parquet(os.path.join(src, "employee_change.parquet"))
        streamed = ingest.apply_changes_stream(spark, src, out, "2025-12-31", wh=wh)
    assert rows_of(streamed, *jobs.VERSION_OUT) == rows_of(jobs.scd2_apply_changes(spark, small_dir), *jobs.VERSION_OUT)


def test_project_load_after_events_in_any_order(spark, odd_dir, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for t in ("employee", "assignment", "project"):
        read_table(spark, odd_dir, t).write.parquet(os.path.join(src, f"{t}.parquet"))
    events = read_table(spark, odd_dir, "assignment_event")
    middle = events.approxQuantile("event_id", [0.5], 0.01)[0]
    for part in (F.col("event_id") > middle, F.col("event_id") <= middle + 9):  # the later half comes first
        events.where(part).coalesce(1).write.mode("append").parquet(os.path.join(src, "assignment_event.parquet"))
        found = ingest_project_load(spark, src, out)

    numbers = {r["employee_id"]: r["employee_number"] for r in read_table(spark, odd_dir, "employee").collect()}
    state = {r["assignment_id"]: r for r in read_table(spark, odd_dir, "assignment").collect()}
    for r in sorted(events.collect(), key=lambda r: r["event_id"]):
        state[r["assignment_id"]] = None if r["action"].strip().lower() == "end" else r
    members = [(r["project_id"], numbers[r["employee_id"]], r["allocation_percentage"] or 0) for r in state.values()
               if r and r["employee_id"] in numbers]
    whole = Counter()
    for _, number, share in members:
        whole[number] += share
    expected = []
    for r in read_table(spark, odd_dir, "project").collect():
        team = [(number, share) for project, number, share in members if project == r["project_id"]]
        expected.append((r["project_id"], len(team), sum(share for _, share in team), sum(whole[n] > 100 for n, _ in team)))
    assert rows_of(found, *found.columns) == sorted(expected, key=repr)


def test_first_row_read_of_each_new_number_counts(spark):
    rows = spark.createDataFrame([(1, "b", "f2", 0), (1, "a", "f1", 7), (1, "c", "f1", 9), (2, "d", "f1", 1), (None, "e", "f1", 2)],
                                 "employee_number long, last_name string, _file string, _row long")
    found = ingest.first_read(rows, rows.where("employee_number = 2"))
    assert rows_of(found, *found.columns) == sorted([(1, "a"), (None, "e")], key=repr)
    assert ingest.first_read(rows, rows).isEmpty()
