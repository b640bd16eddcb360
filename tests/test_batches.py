"""Batch jobs store what they accept, what they reject and the tables they change."""

from __future__ import annotations

from peoplestar import jobs
from peoplestar.plans import changes
from peoplestar.sources.files import read_published
from peoplestar.sources.tables import read_table

from .builders import rows_of


def _counts(df):
    return dict(rows_of(df, "table_name", "row_count"))


def test_deleted_employees_are_gone_with_their_history(spark, odd_dir, scratch_dir):
    employee, history = read_table(spark, odd_dir, "employee").collect(), read_table(spark, odd_dir, "employee_history").collect()
    busy = {r[0] for t in ("review", "assignment") for r in read_table(spark, odd_dir, t).select("employee_id").collect()}
    requested = {r["employee_id"] for r in read_table(spark, odd_dir, "delete_request").collect()}
    remaining = [r for r in employee if r["employee_id"] not in requested - busy]
    left, known = {r["employee_number"] for r in remaining}, {r["employee_number"] for r in employee}
    kept = sorted(r["history_id"] for r in history if r["employee_number"] in left or r["employee_number"] not in known)
    for _ in range(2):  # a second run finds nobody to delete
        counts = _counts(jobs.publish_deletions(spark, odd_dir, scratch_dir))
        assert counts["employee"] == len(remaining) < len(employee) and counts["delete_outcomes"] == len(requested)
        assert sorted(r["history_id"] for r in read_published(spark, scratch_dir, "employee_history").collect()) == kept


def test_assignments_are_accepted_once(spark, odd_dir, scratch_dir):
    status = {r["assignment_id"]: r["status"] for r in jobs.assign_batch(spark, odd_dir).collect()}
    accepted = sorted(i for i, s in status.items() if s == "accepted")
    for _ in range(2):
        counts = _counts(jobs.publish_assignment_batch(spark, odd_dir, scratch_dir))
        assert sorted(r["assignment_id"] for r in read_published(spark, scratch_dir, "accepted_assignment").collect()) == accepted
        assert counts["assignment_rejects"] == len(status) - len(accepted)


def test_projects_enter_the_dimension_once(spark, odd_dir, scratch_dir):
    first = _counts(jobs.publish_project_batch(spark, odd_dir, scratch_dir))
    assert first["dim_project"] == jobs.add_projects(spark, odd_dir).where("in_dimension").select("project_id").distinct().count() > 0
    assert _counts(jobs.publish_project_batch(spark, odd_dir, scratch_dir)) == first
    keys = read_published(spark, scratch_dir, "dim_project").select("project_key")
    assert keys.distinct().count() == first["dim_project"]


def test_links_are_stored(spark, odd_dir, scratch_dir):
    linked = {r["user_id"]: r["linked_employee_number"] for r in jobs.link_accounts(spark, odd_dir).where("outcome = 'linked'").collect()}
    jobs.publish_account_links(spark, odd_dir, scratch_dir).collect()
    before = {r["user_id"]: r["employee_number"] for r in read_table(spark, odd_dir, "app_user").collect()}
    after = {r["user_id"]: r["employee_number"] for r in read_published(spark, scratch_dir, "app_user").collect()}
    assert after == before | linked
    again = changes.link_accounts(read_published(spark, scratch_dir, "app_user"), read_table(spark, odd_dir, "employee"))
    assert again.where("outcome = 'linked'").count() == 0


def test_loaded_employees_are_split_by_validity(spark, odd_dir, scratch_dir):
    counts = _counts(jobs.publish_staging_load(spark, odd_dir, scratch_dir))
    assert counts["loaded_employee"] + counts["employee_rejects"] == jobs.load_staging_employees(spark, odd_dir).count()
    assert read_published(spark, scratch_dir, "employee_rejects").where("size(reasons) = 0").count() == 0
