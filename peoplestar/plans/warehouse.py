"""Warehouse build: cleaning, dimensions (with SCD2 employee history) and facts.

The star schema:

* ``dim_department``, ``dim_job_role``, ``dim_education_field``: lookups with
  surrogate keys, maintained as upserts;
* ``dim_project``: projects with their department name;
* ``dim_date``: one row per calendar day, ``date_key`` = yyyymmdd;
* ``dim_employee``: every version of every employee (closed versions from the
  history table, one current version per clean employee);
* ``fact_employee``: snapshot of current employees with dimension keys;
* ``fact_assignment`` and ``fact_review``: assignments and reviews resolved to
  employee versions (reviews as of their date).

Everything is a lazy DataFrame; ``Warehouse.publish`` writes the nine tables,
dimensions first, and makes them current only after all have been written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import date_key, in_date_range, strip_ws, title_case
from ..operators.asof import attribute_as_of
from ..operators.keys import with_partition_keys
from ..operators.upsert import insert_ignore, upsert_dimension
from ..sources.files import publish, read_published, stage_tables
from ..sources.tables import EMPLOYEE_COLUMNS, Sources

#: Text columns trimmed by cleaning, and the subset that is title-cased.
TRIMMED = ["first_name", "last_name", "gender", "marital_status", "overtime", "attrition"]
TITLE_CASED = ["gender", "marital_status", "overtime", "attrition"]
MANDATORY_IDS = ["department_id", "job_role_id", "education_field_id"]

#: Lookup tables: name -> (id column, name column).
LOOKUPS = {
    "department": ("department_id", "department_name"),
    "job_role": ("job_role_id", "job_role_name"),
    "education_field": ("education_field_id", "education_field_name"),
}

#: Attributes whose change opens a new employee version.
TRACKED_SNAPSHOT = ["department_id", "job_role_id", "job_level", "monthly_income", "education_field_id"]
TRACKED_UPDATES = ["department_id", "job_role_id", "job_level", "monthly_income"]

#: Default calendar of the warehouse; facts dated outside are dropped.
CALENDAR = ("2023-01-01", "2027-12-31")

#: Measures of the employee snapshot fact.
FACT_MEASURES = [
    "monthly_income", "daily_rate", "hourly_rate", "job_satisfaction", "environment_satisfaction",
    "job_involvement", "performance_rating", "relationship_satisfaction", "work_life_balance",
    "percent_salary_hike", "stock_option_level", "total_working_years", "years_at_company",
    "years_in_current_role", "years_since_last_promotion", "years_with_current_manager",
    "num_companies_worked", "training_times_last_year",
]
FACT_EXTRA = ["job_level", "distance_from_home"]

VERSION_COLUMNS = ["effective_start_date", "effective_end_date", "is_current"]

# ------------------------------------------------------------------ cleaning


def trim_and_recase(employee: DataFrame) -> DataFrame:
    """Trim the text columns and title-case the flag columns (NULL stays NULL)."""
    out = employee.withColumns({c: strip_ws(c) for c in TRIMMED})
    return out.withColumns({c: title_case(c) for c in TITLE_CASED})


def _one_per_number(employee: DataFrame) -> DataFrame:
    # Top-1 per key: Spark plans a partial WindowGroupLimit before the shuffle,
    # so repeated rows of a hot employee number are reduced map-side.
    w = Window.partitionBy("employee_number").orderBy("employee_id")
    return employee.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def clean_employees(employee: DataFrame) -> DataFrame:
    """One row per employee number: trimmed and re-cased, the row with the
    smallest employee_id, dropped when a mandatory lookup id is NULL."""
    deduped = _one_per_number(trim_and_recase(employee))
    cond = F.lit(True)
    for c in MANDATORY_IDS:
        cond = cond & F.col(c).isNotNull()
    return deduped.where(cond)


def cleaning_report(employee: DataFrame) -> DataFrame:
    """One row: input rows, duplicate rows removed, rows removed for missing ids, output rows."""
    deduped = _one_per_number(trim_and_recase(employee))
    missing = F.lit(False)
    for c in MANDATORY_IDS:
        missing = missing | F.col(c).isNull()
    kept = deduped.agg(F.count(F.lit(1)).alias("numbers"), F.sum(missing.cast("long")).alias("missing_ids"))
    total = employee.agg(F.count(F.lit(1)).alias("rows_in"))
    return total.crossJoin(kept).select(
        "rows_in", (F.col("rows_in") - F.col("numbers")).alias("duplicates_removed"),
        F.coalesce(F.col("missing_ids"), F.lit(0)).alias("missing_ids_removed"),
        (F.col("numbers") - F.coalesce(F.col("missing_ids"), F.lit(0))).alias("rows_out"))


# ----------------------------------------------------------------- dimensions


def lookup_dimension(lookup: DataFrame, id_col: str, name_col: str, key_col: str,
                     existing: DataFrame | None = None) -> DataFrame:
    """Keyed lookup dimension (key, id, name), re-runnable as an upsert."""
    return upsert_dimension(lookup, [id_col], key_col, [name_col], existing, small=True)


def build_lookup_dimensions(src: Sources, existing: DataFrame | None = None) -> DataFrame:
    """The three lookup dimensions stacked: dimension, surrogate_key, natural_id, name."""
    parts = []
    for dim, (id_col, name_col) in LOOKUPS.items():
        prior = None
        if existing is not None:
            prior = existing.where(F.col("dimension") == dim).select(
                F.col("surrogate_key"), F.col("natural_id").alias(id_col), F.col("name").alias(name_col))
        keyed = lookup_dimension(src.table(dim), id_col, name_col, "surrogate_key", prior)
        parts.append(keyed.select(F.lit(dim).alias("dimension"), "surrogate_key",
                                  F.col(id_col).alias("natural_id"), F.col(name_col).alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_with_department(project: DataFrame, department: DataFrame) -> DataFrame:
    return project.join(department, "department_id", "left").select(
        "project_id", "project_name", "department_id", "department_name", "start_date", "end_date", "status")


def build_dim_project(project: DataFrame, department: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Projects with department name (NULL when unknown) and a surrogate key."""
    src = project_with_department(project, department)
    attrs = ["project_name", "department_id", "department_name", "start_date", "end_date", "status"]
    return upsert_dimension(src, ["project_id"], "project_key", attrs, existing)


def build_dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day of [start, end]: date_key, full_date, year, quarter,
    month, month_name, day, day_name."""
    n = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    dates = spark.range(0, max(n, 0)).select(F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
                                             .alias("full_date"))
    return calendar_rows(dates)


def calendar_rows(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return dates.select(date_key(d).alias("date_key"), d, F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
                        F.dayofmonth(d).alias("day"), F.date_format(d, "EEEE").alias("day_name"))


def extend_dim_date(dim_date: DataFrame, day: str) -> DataFrame:
    """Add ``day`` to the calendar when it is missing (insert-ignore)."""
    one = calendar_rows(dim_date.sparkSession.range(1).select(F.to_date(F.lit(day)).alias("full_date")))
    return dim_date.unionByName(insert_ignore(one, ["date_key"], dim_date))


def employee_versions(clean: DataFrame, history: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Every version of every clean employee, numbered 1..n (no surrogate key).

    Closed versions: history rows with is_current = 0 of a clean employee,
    tracked values from history and every other attribute from the employee.
    Current version: the clean employee row, starting on the start of its
    current history row (greatest history_id; NULL when none).

    Plan: the history is reduced to its closed rows plus one marker row per
    employee carrying the current start (a partial aggregation), and the
    clean employees are joined to it once; both the join and the numbering
    window reuse the employee-number partitioning of the cleaning step."""
    hist = history.select("history_id", "employee_number", *TRACKED_SNAPSHOT, "effective_start_date",
                          "effective_end_date", "is_current")
    closed = hist.where(F.col("is_current") == 0).select(
        "employee_number", "history_id", *[F.col(a).alias(f"_h_{a}") for a in TRACKED_SNAPSHOT],
        "effective_start_date", "effective_end_date", F.lit(0).alias("_kind"))
    marker = hist.groupBy("employee_number").agg(
        F.max_by("effective_start_date", F.when(F.col("is_current") == 1, F.col("history_id")))
        .alias("effective_start_date"))
    marker = marker.select(
        "employee_number", F.lit(None).cast("long").alias("history_id"),
        *[F.lit(None).cast("int").alias(f"_h_{a}") for a in TRACKED_SNAPSHOT],
        "effective_start_date", F.lit(None).cast("date").alias("effective_end_date"), F.lit(1).alias("_kind"))
    attrs = [c for c in EMPLOYEE_COLUMNS if c not in ("employee_id", "email")]
    joined = clean.select(*attrs).join(closed.unionByName(marker), "employee_number", "left")
    is_closed = F.coalesce(F.col("_kind"), F.lit(1)) == 0
    versions = joined.select(
        *[F.when(is_closed, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) if c in TRACKED_SNAPSHOT else c
          for c in attrs],
        "effective_start_date", "effective_end_date",
        F.when(is_closed, 0).otherwise(1).alias("is_current"), "history_id")
    order = Window.partitionBy("employee_number").orderBy(
        F.col("is_current"), F.col("effective_start_date").asc_nulls_first(), F.col("history_id"))
    versions = versions.withColumn("version_no", F.row_number().over(order))
    return attach_lookup_names(versions, lookups)


def attach_lookup_names(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join the three lookup names by id (lookups are small: planned as
    broadcast joins from their measured size)."""
    for dim, (id_col, name_col) in LOOKUPS.items():
        df = df.join(lookups[dim].select(id_col, name_col), id_col, "left")
    return df


def build_dim_employee(versions: DataFrame) -> DataFrame:
    """Versions with a surrogate ``employee_key`` increasing with version_no.

    The versions are brought together by employee number, whatever joins came
    before, and keys are assigned partition by partition after a local sort, so
    an employee's keys grow with its versions."""
    local = versions.repartition("employee_number").sortWithinPartitions("employee_number", "version_no")
    return with_partition_keys(local, "employee_key")


# ---------------------------------------------------------------------- facts


def _row_key(name: str) -> Column:
    """A unique key of each fact row; nothing refers to it, so it may have gaps."""
    return (F.monotonically_increasing_id() + 1).alias(name)


def employee_facts(rows: DataFrame, dims: dict[str, DataFrame], day: Column) -> DataFrame:
    """Employee fact rows of keyed employee versions, dated on ``day``, with the keys of the dimensions ``dims``."""
    rows = rows.withColumn("date_key", date_key(day))
    for dim, (id_col, _) in LOOKUPS.items():
        rows = rows.join(dims[f"dim_{dim}"].select(id_col, f"{dim}_key"), id_col, "left")
    return rows.select(_row_key("employee_fact_key"), "employee_key", "employee_number", "department_key", "job_role_key",
                       "education_field_key", "date_key", *FACT_EXTRA, *FACT_MEASURES, "attrition")


class Warehouse:
    """Lazy star schema over one folder of raw tables.

    Every property is a DataFrame plan; nothing runs until an action. Version
    identity inside the plans is (employee_number, version_no); surrogate
    keys are only assigned for the published tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str, calendar: tuple[str, str] = CALENDAR,
                 snapshot_date: str = "2025-12-31"):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.calendar = calendar
        self.snapshot_date = snapshot_date

    # raw inputs -------------------------------------------------------------
    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return {name: self.src.table(name) for name in LOOKUPS}

    @cached_property
    def employee_rows(self) -> DataFrame:
        """Employee table with repeated copies removed (copies share employee_id)."""
        return self.src.employee.dropDuplicates(["employee_id"])

    @cached_property
    def employee_numbers(self) -> DataFrame:
        """employee_id -> employee_number of every employee row."""
        return self.src.employee.select("employee_id", "employee_number").distinct()

    # dimensions -------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return clean_employees(self.src.employee)

    @cached_property
    def versions(self) -> DataFrame:
        return employee_versions(self.clean, self.src.employee_history, self.lookups)

    @cached_property
    def current(self) -> DataFrame:
        return self.versions.where(F.col("is_current") == 1)

    @property
    def keys(self) -> list[str]:
        """The surrogate key column of the versions, once they have one."""
        return [c for c in self.versions.columns if c == "employee_key"]

    @cached_property
    def project_rows(self) -> DataFrame:
        return project_with_department(self.src.project, self.lookups["department"])

    # facts ------------------------------------------------------------------
    def review_facts(self, attribution: str = "as_of") -> DataFrame:
        """Distinct reviews dated in the calendar, of clean employees, each with
        the version it is attributed to."""
        start, end = self.calendar
        reviews = (self.src.review.where(in_date_range("review_date", start, end)).dropDuplicates(["review_id"])
                   .join(self.employee_numbers, "employee_id", "inner"))
        versions = self.versions.select(
            "employee_number", "version_no", *self.keys, F.col("department_id").alias("version_department_id"),
            F.col("department_name").alias("version_department_name"),
            F.col("is_current").alias("version_is_current"), "effective_start_date", "effective_end_date",
            F.col("is_current"))
        out = attribute_as_of(reviews, versions, event_id="review_id", key="employee_number",
                              event_date="review_date", version_key="version_no", mode=attribution)
        return out.withColumn("date_key", date_key("review_date")).drop(
            "effective_start_date", "effective_end_date", "is_current")

    def review_drop_report(self, reviews: DataFrame | None = None) -> DataFrame:
        """Distinct reviews dropped from the fact, by reason (of the review
        table, or of a given batch of review rows)."""
        start, end = self.calendar
        reviews = (reviews if reviews is not None else self.src.review).select(
            "review_id", "employee_id", "review_date").distinct()
        clean_numbers = self.clean.select("employee_number", F.lit(True).alias("_clean"))
        tagged = (reviews.join(self.employee_numbers, "employee_id", "left")
                  .join(clean_numbers, "employee_number", "left")
                  .withColumn("reason", F.when(~in_date_range("review_date", start, end), F.lit("date_outside"))
                              .when(F.col("employee_number").isNull(), F.lit("unknown_employee"))
                              .when(F.col("_clean").isNull(), F.lit("not_clean_employee"))))
        return tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))

    @cached_property
    def assignment_facts(self) -> DataFrame:
        """Distinct assignments of clean employees on existing projects, dated in
        the calendar, with the employee number and date key."""
        start, end = self.calendar
        current = self.current.select("employee_number", *self.keys)
        projects = self.src.project.select("project_id").distinct()
        return (self.src.assignment.where(in_date_range("assigned_date", start, end))
                .dropDuplicates(["assignment_id"])
                .join(self.employee_numbers, "employee_id", "inner")
                .join(current, "employee_number", "inner")
                .join(projects, "project_id", "inner")
                .withColumn("date_key", date_key("assigned_date")))

    def assignment_drop_report(self, rows: DataFrame | None = None) -> DataFrame:
        """Distinct assignments dropped from the fact, by reason (of the
        assignment table, or of a given batch of assignment rows)."""
        start, end = self.calendar
        rows = (rows if rows is not None else self.src.assignment).select(
            "assignment_id", "employee_id", "project_id", "assigned_date").distinct()
        current = self.current.select("employee_number", F.lit(True).alias("_clean"))
        projects = self.src.project.select("project_id", F.lit(True).alias("_project")).distinct()
        tagged = (rows.join(self.employee_numbers, "employee_id", "left")
                  .join(current, "employee_number", "left").join(projects, "project_id", "left")
                  .withColumn("reason", F.when(F.col("employee_number").isNull(), F.lit("unknown_employee"))
                              .when(F.col("_clean").isNull(), F.lit("not_clean_employee"))
                              .when(F.col("_project").isNull(), F.lit("unknown_project"))
                              .when(~in_date_range("assigned_date", start, end), F.lit("date_outside"))))
        return tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))

    # published build ----------------------------------------------------------
    def dimension_tables(self, existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """The six dimensions. Lookup rows, projects and days that ``existing``
        (the last published tables) already holds keep their keys."""
        existing = existing or {}
        dims = {f"dim_{dim}": lookup_dimension(self.src.table(dim), id_col, name_col, f"{dim}_key",
                                               existing.get(f"dim_{dim}"))
                for dim, (id_col, name_col) in LOOKUPS.items()}
        days = build_dim_date(self.spark, *self.calendar)
        if "dim_date" in existing:
            days = existing["dim_date"].unionByName(insert_ignore(days, ["date_key"], existing["dim_date"]))
        dims["dim_date"] = extend_dim_date(days, self.snapshot_date)
        with ThreadPoolExecutor(2) as pool:  # both run jobs to number their rows
            project = pool.submit(build_dim_project, self.src.project, self.lookups["department"],
                                  existing.get("dim_project"))
            employee = pool.submit(self.keyed_versions)
            return {**dims, "dim_project": project.result(), "dim_employee": employee.result()}

    def keyed_versions(self) -> DataFrame:
        """The employee dimension with its surrogate keys."""
        return build_dim_employee(self.versions)

    @property
    def snapshot_rows(self) -> DataFrame:
        """The employees of the snapshot fact, with the key of their current version."""
        return self.current

    def fact_employee(self, dims: dict[str, DataFrame]) -> DataFrame:
        """Snapshot fact with the keys of the finished dimensions ``dims``."""
        self.use_versions(dims["dim_employee"])
        return employee_facts(self.snapshot_rows, dims, F.to_date(F.lit(self.snapshot_date)))

    def fact_assignment(self, dims: dict[str, DataFrame]) -> DataFrame:
        """Assignment fact with the keys of the finished dimensions ``dims``."""
        self.use_versions(dims["dim_employee"])
        return self.assignment_facts.join(dims["dim_project"].select("project_id", "project_key"), "project_id").select(
            _row_key("assignment_fact_key"), "employee_key", "project_key", "date_key", "assignment_id",
            "employee_number", "project_id", "role", "allocation_percentage")

    def fact_review(self, dims: dict[str, DataFrame]) -> DataFrame:
        """Review fact with the keys of the finished dimensions ``dims``."""
        self.use_versions(dims["dim_employee"])
        return self.review_facts("as_of").select(
            _row_key("review_fact_key"), "employee_key", "date_key", "review_id", "employee_number", "version_no",
            "version_department_id", "version_is_current", "review_period", "rating", "comments")

    def publish(self, warehouse_dir: str, existing: dict[str, DataFrame] | None = None) -> dict[str, int]:
        """Write the dimensions, then the facts that point at them, and make all
        nine tables current together; returns their row counts."""
        counts: dict[str, int] = {}
        staged = stage_tables(self.dimension_tables(existing), warehouse_dir, counts=counts)
        dims = {name: self.spark.read.parquet(path) for name, path in staged.items()}
        facts = {"fact_employee": self.fact_employee(dims), "fact_assignment": self.fact_assignment(dims),
                 "fact_review": self.fact_review(dims)}
        publish(self.spark, warehouse_dir, staged | stage_tables(facts, warehouse_dir, counts=counts))
        return counts

    def use_versions(self, versions: DataFrame) -> None:
        """Serve every later plan from ``versions`` (for example a materialised,
        keyed copy) instead of re-deriving them from the raw tables."""
        self.__dict__["versions"] = versions
        self.__dict__.pop("current", None)
        self.__dict__.pop("assignment_facts", None)


#: Report names of the published tables, in build order.
TABLE_NAMES = {
    "dim_department": "DimDepartment", "dim_job_role": "DimJobRole", "dim_education_field": "DimEducationField",
    "dim_project": "DimProject", "dim_date": "DimDate", "dim_employee": "DimEmployee",
    "fact_employee": "FactEmployee", "fact_assignment": "FactAssignment", "fact_review": "FactReview",
}


class PublishedWarehouse(Warehouse):
    """The same analytics surface served from a published build.

    Versions, facts and the project dimension are read from the tables
    ``build_warehouse`` published under ``warehouse_dir`` (column-pruned
    Parquet scans) instead of being derived again from the raw tables; every
    analytics function accepts this object in place of :class:`Warehouse`.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str,
                 calendar: tuple[str, str] = CALENDAR, snapshot_date: str = "2025-12-31"):
        super().__init__(spark, source_dir, calendar, snapshot_date)
        self.warehouse_dir = warehouse_dir

    def _table(self, name: str) -> DataFrame:
        return read_published(self.spark, self.warehouse_dir, name)

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return {dim: self._table(f"dim_{dim}").drop(f"{dim}_key") for dim in LOOKUPS}

    @cached_property
    def versions(self) -> DataFrame:
        return self._table("dim_employee")

    @cached_property
    def project_rows(self) -> DataFrame:
        return self._table("dim_project").drop("project_key")

    def review_facts(self, attribution: str = "as_of") -> DataFrame:
        if attribution != "as_of":
            return super().review_facts(attribution)
        facts = self._table("fact_review")
        day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
        names = self.lookups["department"].select(F.col("department_id").alias("version_department_id"),
                                                  F.col("department_name").alias("version_department_name"))
        raw = self.src.review.select("review_id", "employee_id").distinct()
        return (facts.withColumn("review_date", day).join(names, "version_department_id", "left")
                .join(raw, "review_id", "left"))

    @cached_property
    def assignment_facts(self) -> DataFrame:
        facts = self._table("fact_assignment")
        raw = self.src.assignment.select("assignment_id", "employee_id", "assigned_date").distinct()
        return facts.join(raw, "assignment_id", "left")
