"""Analytics served from a published build equal the same analytics derived
from the raw tables."""

from __future__ import annotations

import pytest

from peoplestar import jobs
from peoplestar.plans import analytics as A
from peoplestar.plans.warehouse import PublishedWarehouse, Warehouse

from .compare import normalise

ANALYTICS = ["warehouse_kpis", "review_years", "yoy_performance", "top_employees_by_department",
             "attrition_risk_scores", "project_bottlenecks", "overallocated_employees", "latest_review_per_employee",
             "pay_rank_in_department", "running_average_income", "salary_by_job_role", "departments_above_overall"]


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    jobs.build_warehouse(spark, odd_dir, warehouse_dir=folder).collect()
    return PublishedWarehouse(spark, odd_dir, folder)


@pytest.mark.parametrize("name", ANALYTICS)
def test_published_equals_raw(spark, odd_dir, published, name):
    fn = getattr(A, name)
    raw = fn(Warehouse(spark, odd_dir))
    served = fn(published)
    cols = raw.columns
    assert normalise(served.select(*cols).collect()) == normalise(raw.collect())
