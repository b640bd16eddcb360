"""Workforce planning: month-end figures per department.

Versions and assignments are intervals. Assignments are expanded to the month
ends they cover (a few dozen at most). Versions are counted by the first and last
month they stand for, and only these counts are expanded, so that no employee
takes a row for every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.scan import running_total
from .changes import assign_batch, scd2_apply_changes
from .warehouse import Warehouse

#: First and last month of the reports.
MONTHS = ("2023-01-01", "2025-12-01")


def month_ends(months: tuple[str, str]) -> Column:
    """Array of the last days of ``months``."""
    first, last = (F.to_date(F.lit(m)) for m in months)
    starts = F.sequence(first, last, F.expr("interval 1 month"))
    return F.transform(starts, lambda m: F.last_day(m))


def _covered(days: Column, start: Column, end: Column) -> Column:
    """The ``days`` of an interval; a NULL start or end leaves that side open."""
    return F.filter(days, lambda d: (start.isNull() | (start <= d)) & (end.isNull() | (d <= end)))


#: Months that are marked together, one bit each.
_STRETCH = 60


def _standing(versions: DataFrame, order: list[Column]) -> DataFrame:
    """``versions`` with the runs of months, ``first`` to ``last``, for which each is the one of its
    employee that counts: of those covering a month, the first in ``order``."""
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)
    has = lambda bits, n: (n >= 0) & (F.call_function("shiftright", bits, F.greatest(n, F.lit(0))).bitwiseAND(F.lit(1)) == 1)
    base = F.col("stretch") * _STRETCH
    parts = (versions.withColumn("stretch", F.explode(F.sequence(*[F.floor(F.col(c) / _STRETCH).cast("int") for c in ("first", "last")])))
             .withColumn("first", F.greatest("first", base) - base).withColumn("last", F.least("last", base + _STRETCH - 1) - base)
             .withColumn("covered", bit(F.col("last") + 1) - bit(F.col("first"))))
    before = Window.partitionBy("employee_number", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("covered").over(before), F.lit(0).cast("long"))
    own = (parts.repartition("employee_number").withColumn("own", F.col("covered").bitwiseAND(F.bitwise_not(taken)))
           .where("own != 0"))
    months = F.sequence("first", "last")
    edges = lambda step: F.filter(months, lambda n: has(F.col("own"), n) & ~has(F.col("own"), n + step))
    runs = (F.when(F.col("own") == F.col("covered"), F.array(F.struct(F.col("first").alias("a"), F.col("last").alias("b"))))
            .otherwise(F.arrays_zip(edges(-1).alias("a"), edges(1).alias("b"))))
    return (own.withColumn("run", F.explode(runs)).withColumn("first", base + F.col("run.a"))
            .withColumn("last", base + F.col("run.b")).drop("run", "own", "covered", "stretch"))


def workforce_by_month(wh: Warehouse, changes: DataFrame, as_of: str,
                       months: tuple[str, str] = MONTHS) -> DataFrame:
    """Headcount, payroll and transfers per department at each month end.

    The closed versions of the dimension come first, then what the change feed
    makes of the current one. Of the versions covering a day the last counts;
    one without a start counts only where no other covers the day."""
    columns = ["employee_number", "version_no", "department_id", "monthly_income", "effective_start_date",
               "effective_end_date"]
    applied = scd2_apply_changes(wh, changes, as_of)["versions"].select(*columns)
    # The versions made of a current one cover all of its days, and come after it.
    versions = (wh.versions.select(*columns, F.when(F.col("is_current") == 1, 1).otherwise(0).alias("_later"))
                .unionByName(applied.withColumn("_later", F.lit(2))))
    # Months are numbered from the one before the report, which only tells who moved.
    number = lambda day: F.year(day) * 12 + F.month(day)
    zero, final = number(F.to_date(F.lit(months[0]))) - 1, number(F.to_date(F.lit(months[1])))
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    ended = number(end) - F.when(end < F.last_day(end), 1).otherwise(0)
    covering = (versions.withColumn("first", F.greatest(number(start) - zero, F.lit(0)))
                .withColumn("last", F.least(ended - zero, final - zero)).where("first <= last")
                .withColumn("_dated", start.isNotNull()).drop("effective_start_date", "effective_end_date"))
    standing = _standing(covering, [F.desc("_dated"), F.desc("_later"), F.desc("version_no")])
    by_month = Window.partitionBy("employee_number").orderBy("first")
    moved = ((F.lag("last").over(by_month) == F.col("first") - 1)
             & ~F.lag("department_id").over(by_month).eqNullSafe(F.col("department_id")))
    counts = (standing.withColumn("_moved", moved).groupBy("first", "last", "department_id")
              .agg(F.count(F.lit(1)).alias("headcount"), F.sum(F.coalesce("monthly_income", F.lit(0)).cast("long")).alias("payroll"),
                   F.count_if("_moved").alias("moved_in")))
    out = (counts.withColumn("month", F.explode(F.sequence("first", "last"))).where("month > 0")
           .withColumn("month_end", F.last_day(F.add_months(F.to_date(F.lit(months[0])), F.col("month") - 1)))
           .groupBy("month_end", "department_id")
           .agg(F.sum("headcount").alias("headcount"), F.sum("payroll").alias("payroll"),
                F.sum(F.when(F.col("month") == F.col("first"), F.col("moved_in")).otherwise(0)).alias("moved_in")))
    return out.join(wh.lookups["department"], "department_id", "left").select(
        "month_end", "department_id", "department_name", "headcount", "payroll", "moved_in")


def project_capacity_by_month(wh: Warehouse, months: tuple[str, str] = MONTHS) -> DataFrame:
    """Working time that projects take, and what is free, per department and month end.

    Staff are the clean employees who have not left. Accepted assignments run
    until their project ends; one without a date never runs."""
    staff = (wh.clean.where(~F.col("attrition").eqNullSafe("Yes")).select("employee_number", "department_id"))
    ends = wh.src.project.select("project_id", "end_date")
    accepted = (assign_batch(wh.src.assignment, wh.src.employee, wh.src.project)
                .where((F.col("status") == "accepted") & F.col("assigned_date").isNotNull()))
    load = (accepted.select("employee_number", "project_id", "assigned_date", "allocation_percentage")
            .join(ends, "project_id").join(staff, "employee_number")
            .withColumn("month_end", F.explode(_covered(month_ends(months), F.col("assigned_date"), F.col("end_date"))))
            .groupBy("employee_number", "department_id", "month_end")
            .agg(F.sum(F.col("allocation_percentage").cast("long")).alias("load")))
    taken = load.groupBy("month_end", "department_id").agg(
        F.sum("load").alias("allocated"), F.sum(F.least("load", F.lit(100))).alias("_used"),
        F.count_if(F.col("load") > 100).alias("overallocated"))
    sizes = (staff.groupBy("department_id").agg(F.count(F.lit(1)).alias("employees"))
             .withColumn("month_end", F.explode(month_ends(months))))
    out = (sizes.join(taken, ["month_end", "department_id"], "left")
           .join(wh.lookups["department"], "department_id", "left")
           .fillna(0, ["allocated", "_used", "overallocated"]))
    return out.select("month_end", "department_id", "department_name", "employees", "allocated",
                      (100 * F.col("employees") - F.col("_used")).alias("free"), "overallocated")


def relieve_overload(wh: Warehouse) -> DataFrame:
    """Moves of working time from people with more than 100 percent to colleagues of the same
    department and job role with less, until a group has only one kind left.

    The surplus of a group's assignments is laid end to end, and so is the free time of its
    people; where two pieces lie side by side, one is handed to the other. No piece is longer
    than 100 points, so those of a stretch of 100 points meet in a join on that stretch."""
    group = ["department_id", "job_role_id"]
    staff = wh.clean.where(~F.col("attrition").eqNullSafe("Yes")).select("employee_number", *group)
    accepted = (assign_batch(wh.src.assignment, wh.src.employee, wh.src.project).where("status = 'accepted'")
                .select("assignment_id", "employee_number", F.col("allocation_percentage").cast("long").alias("share"), "total_allocation"))
    earlier = Window.partitionBy("employee_number").orderBy("assignment_id").rowsBetween(Window.unboundedPreceding, -1)
    surplus = F.col("total_allocation") - 100 - F.coalesce(F.sum("share").over(earlier), F.lit(0))
    given = (accepted.where("total_allocation > 100").withColumn("length", F.least("share", surplus)).where("length > 0")
             .join(staff, "employee_number").select(*group, "assignment_id", F.col("employee_number").alias("from_employee_number"), "length"))
    loads = accepted.select("employee_number", "total_allocation").distinct()
    free = (staff.join(loads, "employee_number", "left").withColumn("length", 100 - F.coalesce("total_allocation", F.lit(0)))
            .where("length > 0").select(*group, F.col("employee_number").alias("to_employee_number"), "length"))

    def laid(pieces: DataFrame, order: str, side: str) -> DataFrame:
        placed = running_total(pieces, "length", group, [order], f"{side}_start").withColumn(f"{side}_end", F.col(f"{side}_start") + F.col("length"))
        stretches = F.sequence(F.floor(F.col(f"{side}_start") / 100), F.floor((F.col(f"{side}_end") - 1) / 100))
        return placed.drop("length").withColumn("stretch", F.explode(stretches))

    start, end = F.greatest("given_start", "free_start"), F.least("given_end", "free_end")
    pairs = laid(given, "assignment_id", "given").join(laid(free, "to_employee_number", "free"), [*group, "stretch"])
    return pairs.where((start < end) & (F.floor(start / 100) == F.col("stretch"))).select(
        "assignment_id", "from_employee_number", "to_employee_number", (end - start).cast("int").alias("percentage"))


def gender_pay_gap(wh: Warehouse) -> DataFrame:
    """Pay gap between men and women in percent of the men's average, per department and
    among people of the same job role and level, weighted by the women there."""
    people = wh.clean.where(F.col("gender").isin("Female", "Male") & F.col("monthly_income").isNotNull()
                            & ~F.col("attrition").eqNullSafe("Yes"))
    sides = {"women": F.col("gender") == "Female", "men": F.col("gender") == "Male"}
    jobs = people.groupBy("department_id", "job_role_id", "job_level").agg(
        *[F.count_if(who).alias(side) for side, who in sides.items()],
        *[F.coalesce(F.sum(F.when(who, F.col("monthly_income").cast("long"))), F.lit(0)).alias(f"{side}_pay") for side, who in sides.items()])

    def gap(women: str, women_pay: str, men: str, men_pay: str) -> Column:
        his, hers = F.try_divide(men_pay, men), F.try_divide(women_pay, women)
        return F.try_divide(100 * (his - hers), his)

    jobs = jobs.withColumn("job_gap", gap("women", "women_pay", "men", "men_pay"))
    compared = F.when(F.col("job_gap").isNotNull(), F.col("women"))
    totals = jobs.groupBy("department_id").agg(
        *[F.sum(c).alias(c) for c in ("women", "women_pay", "men", "men_pay")], F.coalesce(F.sum(compared), F.lit(0)).alias("comparable_women"),
        F.sum(F.col("job_gap") * compared).alias("weighted"))
    return totals.select("department_id", "women", "men", gap("women", "women_pay", "men", "men_pay").alias("gap"), "comparable_women",
                         F.try_divide("weighted", "comparable_women").alias("adjusted_gap"))
