"""Analytics over the warehouse: KPIs, year-over-year performance, top
performers, attrition and risk scoring, project load, pay analytics.

Each function takes a :class:`Warehouse` (lazy star schema) plus optional
parameters and returns a DataFrame. Averages and rates are rounded exactly,
half away from zero, from integer sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import full_name, round_ratio
from ..operators.keys import number_within_groups
from ..operators.scan import running_average
from .warehouse import Warehouse

# ---------------------------------------------------------------- headline


def warehouse_kpis(wh: Warehouse) -> DataFrame:
    """One row: current employees, past versions, attrition rate (1 dp),
    average income (0 dp), review fact rows and project dimension rows."""
    v = wh.versions.agg(
        F.sum((F.col("is_current") == 1).cast("long")).alias("current_employees"),
        F.sum((F.col("is_current") == 0).cast("long")).alias("past_versions"),
        F.sum(((F.col("is_current") == 1) & (F.col("attrition") == "Yes")).cast("long")).alias("_leavers"),
        F.sum(F.when(F.col("is_current") == 1, F.col("monthly_income").cast("long"))).alias("_income"),
        F.count(F.when(F.col("is_current") == 1, F.col("monthly_income"))).alias("_incomes"))
    reviews = wh.review_facts().agg(F.count(F.lit(1)).alias("reviews"))
    projects = wh.src.project.agg(F.count(F.lit(1)).alias("projects"))
    return v.crossJoin(reviews).crossJoin(projects).select(
        F.coalesce("current_employees", F.lit(0)).cast("long").alias("current_employees"),
        F.coalesce("past_versions", F.lit(0)).cast("long").alias("past_versions"),
        round_ratio(F.col("_leavers") * 100, "current_employees", 1).alias("attrition_rate"),
        round_ratio("_income", "_incomes", 0).alias("avg_income"),
        "reviews", "projects")


def review_years(wh: Warehouse) -> DataFrame:
    return wh.review_facts().select(F.year("review_date").alias("review_year")).distinct()


def departments(wh: Warehouse) -> DataFrame:
    return wh.lookups["department"].select("department_name").orderBy("department_name")


# ----------------------------------------------------------------- reviews


def yoy_performance(wh: Warehouse, department: str | None = None) -> DataFrame:
    """Average rating per (year, attributed department) and the change from
    the department's previous existing year."""
    facts = wh.review_facts("as_of")
    if department is not None:
        facts = facts.where(F.col("version_department_name") == department)
    per_year = facts.groupBy(F.year("review_date").alias("review_year"),
                             F.col("version_department_name").alias("department_name")).agg(
        F.sum(F.col("rating").cast("long")).alias("_sum"), F.count("rating").alias("_n"),
        F.count(F.lit(1)).alias("reviews"))
    per_year = per_year.withColumn("avg_rating", round_ratio("_sum", "_n", 3))
    # Small (years x departments) result: the window partitions by department.
    w = Window.partitionBy("department_name").orderBy("review_year")
    change = (F.col("avg_rating").cast("decimal(20,3)") - F.lag("avg_rating").over(w).cast("decimal(20,3)"))
    return per_year.select("review_year", "department_name", "avg_rating", "reviews",
                           F.round(change, 3).cast("double").alias("yoy_change"))


def top_employees_by_department(wh: Warehouse, top_n: int = 5, year: int | None = None,
                                department: str | None = None) -> DataFrame:
    """Dense-ranked top performers per current department (ties kept)."""
    facts = wh.review_facts("as_of").select("employee_number", "review_date", "rating")
    if year is not None:
        facts = facts.where(F.year("review_date") == year)
    cur = wh.current.select("employee_number", "department_name", "job_role_name", "first_name", "last_name",
                            "performance_rating", "monthly_income")
    if department is not None:
        cur = cur.where(F.col("department_name") == department)
    per_emp = facts.groupBy("employee_number").agg(
        F.sum(F.col("rating").cast("long")).alias("_sum"), F.count("rating").alias("_n"),
        F.count(F.lit(1)).alias("review_count"))
    joined = per_emp.join(cur, "employee_number").withColumn("avg_rating", round_ratio("_sum", "_n", 2))
    w = Window.partitionBy("department_name").orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("review_count").desc_nulls_last(),
        F.col("performance_rating").desc_nulls_last(), F.col("monthly_income").desc_nulls_last())
    ranked = joined.withColumn("dept_rank", F.dense_rank().over(w)).where(F.col("dept_rank") <= top_n)
    out = ranked.select("department_name", F.col("dept_rank").cast("int"), "employee_number",
                        full_name().alias("employee_name"), "job_role_name", "avg_rating", "review_count",
                        "monthly_income")
    return out


def latest_review_per_employee(wh: Warehouse) -> DataFrame:
    """Newest review of each version, kept when the version is current."""
    facts = wh.review_facts("as_of")
    w = Window.partitionBy("employee_number", "version_no").orderBy(F.col("date_key").desc(),
                                                                     F.col("review_id").desc())
    latest = (facts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .where(F.col("version_is_current") == 1))
    names = wh.current.select("employee_number", "first_name", "last_name")
    return latest.join(names, "employee_number").select(
        "employee_number", full_name().alias("employee_name"), "review_id", "review_period", "rating", "comments")


# --------------------------------------------------------------- attrition


def attrition_by_group(wh: Warehouse, group: str = "Department") -> DataFrame:
    """Headcount, leavers and attrition rate per department or job role of
    the current versions; any other grouping is an error."""
    columns = {"department": "department_name", "job role": "job_role_name", "job_role": "job_role_name"}
    key = columns.get(group.strip().lower())
    if key is None:
        raise ValueError(f"unsupported grouping {group!r}: use 'Department' or 'Job role'")
    agg = wh.current.groupBy(F.col(key).alias("grp")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum((F.col("attrition") == "Yes").cast("long")).alias("leavers"))
    return agg.select("grp", "employees", F.coalesce("leavers", F.lit(0)).alias("leavers"),
                      round_ratio(F.coalesce("leavers", F.lit(0)) * 100, "employees", 2).alias("attrition_rate"))


#: Risk rules: one point each; the score is NULL when any condition is unknown.
RISK_BANDS = ("High", "Medium", "Low")


def attrition_risk_scores(wh: Warehouse, null_as_zero: bool = False) -> DataFrame:
    """Score 0..8 and band for every current employee who has not left."""
    cur = wh.current
    dept_avg = cur.groupBy("department_name").agg(
        F.sum(F.col("monthly_income").cast("long")).alias("_dsum"), F.count("monthly_income").alias("_dn"))
    scored = cur.where((F.col("attrition") == "No") & F.col("department_name").isNotNull()).join(
        dept_avg, "department_name", "left")
    # income < 0.8 * sum / n  <=>  5 * income * n < 4 * sum  (exact, integer arithmetic)
    low_pay = (F.col("monthly_income").cast("decimal(38,0)") * 5 * F.col("_dn")
               < F.col("_dsum").cast("decimal(38,0)") * 4)
    low_pay = F.when(F.col("_dn") > 0, low_pay)
    rules = [
        F.col("overtime") == "Yes",
        F.col("job_satisfaction") <= 2,
        F.col("work_life_balance") <= 2,
        F.col("environment_satisfaction") <= 2,
        F.col("years_since_last_promotion") >= 5,
        F.col("distance_from_home") >= 20,
        low_pay,
        F.col("years_at_company") <= 2,
    ]
    points = [r.cast("int") for r in rules]
    if null_as_zero:
        points = [F.coalesce(p, F.lit(0)) for p in points]
    score = points[0]
    for p in points[1:]:
        score = score + p
    band = F.when(score >= 5, "High").when(score >= 3, "Medium").otherwise("Low")
    return scored.select("employee_number", full_name().alias("employee_name"), "department_name",
                         "job_role_name", "monthly_income", score.cast("int").alias("risk_score"),
                         band.alias("risk_band"))


def attrition_risk_summary(wh: Warehouse) -> DataFrame:
    """Scored employees per (department, band), shown by department then
    High, Medium, Low."""
    counts = attrition_risk_scores(wh).groupBy("department_name", "risk_band").agg(
        F.count(F.lit(1)).alias("employees"))
    return counts.orderBy("department_name", risk_band_order())


def risk_band_order(c: str = "risk_band"):
    """Display order High, Medium, Low."""
    return F.array_position(F.array(*[F.lit(b) for b in RISK_BANDS]), F.col(c))


def attrition_risk_top(wh: Warehouse, limit: int = 25, department: str | None = None) -> DataFrame:
    """Highest-risk employees still here; department filter after scoring."""
    scores = attrition_risk_scores(wh)
    if department is not None:
        scores = scores.where(F.col("department_name") == department)
    return scores.orderBy(F.col("risk_score").desc_nulls_last(), F.col("monthly_income").asc_nulls_first(),
                          F.col("employee_number").asc()).limit(limit)


# ---------------------------------------------------------------- projects


def person_totals(wh: Warehouse) -> DataFrame:
    """Sum of allocation over all assignment fact rows of each employee number."""
    return wh.assignment_facts.groupBy("employee_number").agg(
        F.sum(F.col("allocation_percentage").cast("long")).alias("person_total"),
        F.count(F.lit(1)).alias("projects"))


def project_bottlenecks(wh: Warehouse, department: str | None = None) -> DataFrame:
    """Team size, average allocation, overloaded members and a global rank."""
    facts = wh.assignment_facts.select("employee_number", "project_id", "allocation_percentage")
    loaded = facts.join(person_totals(wh).select("employee_number", "person_total"), "employee_number")
    per_project = loaded.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.sum(F.col("allocation_percentage").cast("long")).alias("_asum"),
        F.count("allocation_percentage").alias("_an"),
        F.sum((F.col("person_total") > 100).cast("long")).alias("overloaded_members"))
    projects = wh.project_rows.select("project_id", "project_name", "department_name", "status")
    out = projects.join(per_project, "project_id", "left").select(
        "project_id", "project_name", "department_name", "status",
        F.coalesce("team_size", F.lit(0)).alias("team_size"),
        F.coalesce(round_ratio("_asum", "_an", 1), F.lit(0.0)).alias("avg_allocation"),
        F.coalesce("overloaded_members", F.lit(0)).alias("overloaded_members"))
    out = out.withColumn("pct_overloaded", round_ratio(F.col("overloaded_members") * 100, "team_size", 1))
    out = with_global_rank(out, ["overloaded_members", "team_size"], "bottleneck_rank")
    if department is not None:
        out = out.where(F.col("department_name") == department)
    return out.select("project_id", "project_name", "department_name", "status", "team_size", "avg_allocation",
                      "overloaded_members", "pct_overloaded", "bottleneck_rank")


def with_global_rank(df: DataFrame, desc_cols: list[str], rank_col: str) -> DataFrame:
    """``rank()`` over the whole table by ``desc_cols`` descending (gaps after
    ties), without moving every row into one task: rows are counted per
    distinct value tuple, the ranks come from a running sum over those counts
    (one row per distinct tuple), and are joined back on the tuple."""
    hist = df.groupBy(*desc_cols).agg(F.count(F.lit(1)).alias("_same"))
    before = Window.orderBy(*[F.col(c).desc() for c in desc_cols]).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(rank_col, (F.coalesce(F.sum("_same").over(before), F.lit(0)) + 1).cast("int"))
    h = hist.select(*[F.col(c).alias(f"_r_{c}") for c in desc_cols], rank_col)
    cond = None
    for c in desc_cols:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    return df.join(h, cond).drop(*[f"_r_{c}" for c in desc_cols])


def overallocated_employees(wh: Warehouse, limit: int = 25) -> DataFrame:
    totals = wh.assignment_facts.groupBy("employee_number").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum(F.col("allocation_percentage").cast("long")).alias("total_allocation"))
    cur = wh.current.select("employee_number", "first_name", "last_name", "department_name")
    return (totals.where(F.col("total_allocation") > 100).join(cur, "employee_number")
            .select("employee_number", full_name().alias("employee_name"), "department_name", "projects",
                    "total_allocation")
            .orderBy(F.col("total_allocation").desc(), F.col("employee_number").asc()).limit(limit))


# ------------------------------------------------------- employee snapshot fact


def fact_with_department(wh: Warehouse) -> DataFrame:
    """Employee fact rows of current versions with a department row."""
    cur = wh.current
    return cur.join(wh.lookups["department"].select("department_id"), "department_id", "left_semi")


def attrition_by_department_fact(wh: Warehouse) -> DataFrame:
    agg = fact_with_department(wh).groupBy("department_name").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count(F.when(F.col("attrition") == "Yes", 1)).alias("attrition_count"))
    return agg.select("department_name", "total_employees", "attrition_count",
                      round_ratio(F.col("attrition_count") * 100, "total_employees", 2).alias("attrition_rate"))


def salary_by_job_role(wh: Warehouse) -> DataFrame:
    rows = wh.current.join(wh.lookups["job_role"].select("job_role_id"), "job_role_id", "left_semi")
    agg = rows.groupBy("job_role_name").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(F.col("monthly_income").cast("long")).alias("_s"), F.count("monthly_income").alias("_n"),
        F.min("monthly_income").alias("minimum_monthly_income"),
        F.max("monthly_income").alias("maximum_monthly_income"))
    return agg.select("job_role_name", "employee_count", round_ratio("_s", "_n", 2).alias("average_monthly_income"),
                      "minimum_monthly_income", "maximum_monthly_income")


def performance_summary(wh: Warehouse) -> DataFrame:
    agg = fact_with_department(wh).groupBy("department_name", "performance_rating").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(F.col("monthly_income").cast("long")).alias("_is"), F.count("monthly_income").alias("_in"),
        F.sum(F.col("job_satisfaction").cast("long")).alias("_ss"), F.count("job_satisfaction").alias("_sn"))
    return agg.select("department_name", "performance_rating", "employee_count",
                      round_ratio("_is", "_in", 2).alias("average_monthly_income"),
                      round_ratio("_ss", "_sn", 2).alias("average_job_satisfaction"))


def above_average_income(wh: Warehouse) -> DataFrame:
    cur = wh.current
    overall = cur.agg(F.sum(F.col("monthly_income").cast("long")).alias("_s"),
                      F.count("monthly_income").alias("_n"))
    # income > s / n  <=>  income * n > s   (n > 0)
    above = (F.col("monthly_income").cast("decimal(38,0)") * F.col("_n")) > F.col("_s").cast("decimal(38,0)")
    return (cur.crossJoin(F.broadcast(overall)).where((F.col("_n") > 0) & above)
            .select("employee_number", full_name().alias("employee_name"), "monthly_income")
            .orderBy(F.col("monthly_income").desc(), F.col("employee_number")))


def departments_above_overall(wh: Warehouse) -> DataFrame:
    facts = wh.current
    overall = facts.agg(F.sum(F.col("monthly_income").cast("long")).alias("_os"),
                        F.count("monthly_income").alias("_on"))
    per_dept = fact_with_department(wh).groupBy("department_name").agg(
        F.sum(F.col("monthly_income").cast("long")).alias("_ds"), F.count("monthly_income").alias("_dn"))
    above = (F.col("_ds").cast("decimal(38,0)") * F.col("_on")) > (F.col("_os").cast("decimal(38,0)") * F.col("_dn"))
    return (per_dept.crossJoin(F.broadcast(overall)).where((F.col("_dn") > 0) & (F.col("_on") > 0) & above)
            .select("department_name", round_ratio("_ds", "_dn", 2).alias("average_department_income"),
                    round_ratio("_os", "_on", 2).alias("overall_average_income")))


# ------------------------------------------------------------------ pay


def _pay_rows(wh: Warehouse) -> DataFrame:
    return fact_with_department(wh).select("employee_number", "first_name", "last_name", "department_name",
                                           "monthly_income")


def _pay_positions(wh: Warehouse) -> DataFrame:
    """Current employees with a department, with their position (``_pos``)
    and rank (``_rank``) within the department by income, highest first and
    NULL last, ties numbered by employee number. Computed from one dense
    numbering over range partitions, so neither a large department nor a
    very common income is one task's work."""
    order = [F.col("monthly_income").desc_nulls_last(), F.col("employee_number").asc()]
    return number_within_groups(_pay_rows(wh), ["department_name"], order, "_pos", "_rank", ["monthly_income"])


def pay_rank_in_department(wh: Warehouse) -> DataFrame:
    """Rank = 1 + rows of the department with a higher income (NULL incomes last)."""
    return _pay_positions(wh).select("employee_number", full_name().alias("employee_name"), "department_name",
                                     "monthly_income", F.col("_rank").alias("salary_rank"))


def pay_row_number_in_department(wh: Warehouse) -> DataFrame:
    """Position 1..n within the department by income, ties by employee number."""
    return _pay_positions(wh).select("employee_number", full_name().alias("employee_name"), "department_name",
                                     "monthly_income", F.col("_pos").alias("employee_number_within_department"))


def _with_department_sums(wh: Warehouse) -> DataFrame:
    rows = _pay_rows(wh)
    sums = rows.groupBy("department_name").agg(F.sum(F.col("monthly_income").cast("long")).alias("_ds"),
                                               F.count("monthly_income").alias("_dn"))
    # Department-grain aggregate joined back: no window holds a whole department.
    return rows.join(sums, "department_name")


def department_average_income(wh: Warehouse) -> DataFrame:
    return _with_department_sums(wh).select(
        "employee_number", full_name().alias("employee_name"), "department_name", "monthly_income",
        round_ratio("_ds", "_dn", 2).alias("department_average_income"))


def income_gap_to_department(wh: Warehouse) -> DataFrame:
    rows = _with_department_sums(wh)
    # income - s/n = (income * n - s) / n
    num = F.col("monthly_income").cast("decimal(38,0)") * F.col("_dn") - F.col("_ds").cast("decimal(38,0)")
    return rows.select("employee_number", "department_name", "monthly_income",
                       F.when(F.col("monthly_income").isNotNull(), round_ratio(num, "_dn", 2))
                       .alias("difference_from_department_average"))


def running_average_income(wh: Warehouse) -> DataFrame:
    rows = wh.current.select("employee_number", "monthly_income")
    order = [F.col("monthly_income").asc_nulls_first(), F.col("employee_number").asc()]
    out = running_average(rows, "monthly_income", order, position_col="position",
                          average_col="running_average_income", digits=2)
    return out.select("employee_number", "monthly_income", F.col("position").cast("long"),
                      "running_average_income")


def income_quartiles_by_department(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75 (rank error well below 1%) with exact counts and extremes."""
    rows = wh.current.where(F.col("monthly_income").isNotNull())
    q = F.percentile_approx("monthly_income", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("department_name").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"),
                                              F.min("monthly_income").alias("min_income"),
                                              F.max("monthly_income").alias("max_income"))
    return agg.select("department_name", "employees", F.col("_q")[0].cast("int").alias("p25"),
                      F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75"),
                      "min_income", "max_income")


def changed_employees_per_month_approx(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    changes = wh.src.employee_change.select("change_id", "employee_number", "effective_date").distinct()
    changes = changes.where(F.col("effective_date").isNotNull())
    return changes.groupBy(F.trunc("effective_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("employee_number", rsd).alias("approx_employees"))
