"""Data quality: entity validation with reasons, referential checks, history
checks and table profiles. Every check is one or two aggregations over whole
tables; nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import collapse_ws, norm_key, strip_ws
from ..functions.rules import (account_reasons, assignment_reasons, employee_reasons, project_reasons,
                               review_reasons)
from ..operators.scd2 import integrity_problems
from .warehouse import LOOKUPS

# ------------------------------------------------------------- validation


def validate_employees(employee: DataFrame) -> DataFrame:
    """Every employee row with ``valid`` and the sorted failed rule names."""
    out = employee.withColumn("reasons", employee_reasons())
    return out.withColumn("valid", F.size("reasons") == 0)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reasons)."""
    return checked.where("valid"), checked.where("NOT valid")


def validate_projects(project: DataFrame, department: DataFrame) -> DataFrame:
    known = department.select("department_id").distinct().withColumn("_dept_known", F.lit(True))
    checked = project.join(known, "department_id", "left")
    checked = checked.withColumn("reasons", project_reasons(F.coalesce(F.col("_dept_known"), F.lit(False))))
    return checked.drop("_dept_known").withColumn("valid", F.size("reasons") == 0)


def validate_reviews(review: DataFrame) -> DataFrame:
    checked = review.dropDuplicates(["review_id"]).withColumn("reasons", review_reasons())
    return checked.withColumn("valid", F.size("reasons") == 0)


def validate_assignments(assignment: DataFrame) -> DataFrame:
    checked = assignment.dropDuplicates(["assignment_id"]).withColumn("reasons", assignment_reasons())
    return checked.withColumn("valid", F.size("reasons") == 0)


def validate_accounts(app_user: DataFrame) -> DataFrame:
    clean_name = collapse_ws("display_name")
    clean_email = F.lower(strip_ws("email"))
    out = app_user.withColumn("clean_name", clean_name).withColumn("clean_email", clean_email)
    out = out.withColumn("reasons", account_reasons(F.col("clean_name"), F.col("clean_email")))
    return out.withColumn("valid", F.size("reasons") == 0)


# ------------------------------------------------------------ referential


def unmatched_lookup_names(staging: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL staging names matching no lookup name (case-insensitive,
    white space significant), with the number of staging rows carrying each."""
    columns = {"department": "department", "job_role": "job_role", "education_field": "education_field"}
    parts = []
    for dim, col in columns.items():
        _, name_col = LOOKUPS[dim]
        names = lookups[dim].select(norm_key(name_col).alias("_k")).distinct()
        counted = staging.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(
            F.count(F.lit(1)).alias("rows"))
        miss = counted.join(names, norm_key("name") == F.col("_k"), "left_anti")
        parts.append(miss.select(F.lit(dim).alias("lookup"), "name", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_foreign_keys(employee: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Employee rows (copies once) whose lookup ids match no lookup row."""
    rows = employee.select("employee_id", *[LOOKUPS[d][0] for d in LOOKUPS]).distinct()
    for dim, (id_col, _) in LOOKUPS.items():
        rows = rows.join(lookups[dim].select(id_col).distinct().withColumn(f"_ok_{dim}", F.lit(True)),
                         id_col, "left")
    return rows.agg(*[F.sum(F.col(f"_ok_{d}").isNull().cast("long")).alias(out) for d, out in
                      (("department", "invalid_departments"), ("job_role", "invalid_job_roles"),
                       ("education_field", "invalid_education_fields"))]).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
          ("invalid_departments", "invalid_job_roles", "invalid_education_fields")])


# --------------------------------------------------------------- history


def multiple_current_versions(history: DataFrame) -> DataFrame:
    return (history.where(F.col("is_current") == 1).groupBy("employee_number")
            .agg(F.count(F.lit(1)).alias("current_records")).where(F.col("current_records") > 1))


def history_employee_mismatch(history: DataFrame, employee: DataFrame) -> DataFrame:
    """Pairs (current history row, employee row of the same number) whose
    tracked values differ with both sides non-NULL."""
    tracked = ["department_id", "job_role_id", "education_field_id", "monthly_income", "job_level"]
    h = history.where(F.col("is_current") == 1).select("employee_number", *[F.col(c).alias(f"_h_{c}")
                                                                             for c in tracked])
    e = employee.select("employee_id", "employee_number", *tracked).distinct()
    differs = F.lit(False)
    for c in tracked:
        differs = differs | F.coalesce(F.col(c) != F.col(f"_h_{c}"), F.lit(False))
    return h.join(e, "employee_number").agg(F.sum(differs.cast("long")).alias("mismatched_current_records")) \
        .select(F.coalesce("mismatched_current_records", F.lit(0)).alias("mismatched_current_records"))


def employees_without_current_version(history: DataFrame) -> DataFrame:
    per = history.groupBy("employee_number").agg(F.max((F.col("is_current") == 1).cast("int")).alias("_has"))
    return per.agg(F.sum(F.coalesce(F.col("_has"), F.lit(0)).cast("long")).alias("employees_with_current_record"),
                   F.sum((F.coalesce(F.col("_has"), F.lit(0)) == 0).cast("long"))
                   .alias("employees_without_current_record")).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("employees_with_current_record",
                                                           "employees_without_current_record")])


def scd2_integrity_check(history: DataFrame) -> DataFrame:
    return integrity_problems(history, key="employee_number", tie="history_id")


# --------------------------------------------------------------- profiles


def column_presence_counts(staging: DataFrame) -> DataFrame:
    cols = {"employee_number": "employee_number", "first_name": "first_name", "last_name": "last_name",
            "age": "age", "job_role": "job_role", "department": "department"}
    return staging.agg(F.count(F.lit(1)).alias("total_records"),
                       *[F.count(c).alias(f"{name}_present") for name, c in cols.items()])


def _null_cells(df: DataFrame) -> F.Column:
    total = F.lit(0).cast("long")
    for c in df.columns:
        total = total + F.col(c).isNull().cast("long")
    return total


def dataset_check(staging: DataFrame, history: DataFrame) -> DataFrame:
    s = staging.agg(F.count(F.lit(1)).alias("employee_rows"),
                    F.countDistinct("employee_number").alias("_numbers"),
                    F.sum(_null_cells(staging)).alias("employee_missing_values"))
    h = history.agg(F.count(F.lit(1)).alias("history_rows"),
                    F.sum((F.col("is_current") == 1).cast("long")).alias("current_records"),
                    F.sum((F.col("is_current") == 0).cast("long")).alias("historical_records"),
                    F.countDistinct("employee_number").alias("employees_with_history"),
                    F.sum(_null_cells(history)).alias("history_missing_values"))
    out = s.crossJoin(h)
    return out.select(
        "employee_rows", (F.col("employee_rows") - F.col("_numbers")).alias("duplicate_employee_numbers"),
        F.coalesce("employee_missing_values", F.lit(0)).alias("employee_missing_values"), "history_rows",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("current_records", "historical_records")],
        "employees_with_history",
        F.coalesce("history_missing_values", F.lit(0)).alias("history_missing_values"))


#: Categorical columns whose value counts the profile reports.
PROFILE_CATEGORICAL = ["attrition", "business_travel", "department", "education_field", "gender", "job_role",
                       "marital_status", "over_time"]


def profile_table(df: DataFrame, categorical: list[str] | None = None) -> DataFrame:
    """Long-format profile of a table: one row per (section, column, item).

    Sections: ``shape`` (rows, columns), ``type`` (declared type per column),
    ``nulls`` (NULL count per column), ``summary`` (count, mean, stddev, min,
    quartiles, max of numeric columns) and ``values`` (value counts of the
    categorical columns). All statistics come from two aggregation passes.
    """
    categorical = [c for c in (categorical or PROFILE_CATEGORICAL) if c in df.columns]
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n__{c}"))
    for c in numeric:
        aggs += [F.count(c).alias(f"c__{c}"), F.avg(c).alias(f"m__{c}"), F.stddev(c).alias(f"s__{c}"),
                 F.min(c).cast("double").alias(f"lo__{c}"), F.max(c).cast("double").alias(f"hi__{c}"),
                 F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(f"q__{c}")]
    one = df.agg(*aggs)
    def item(section: str, column: str | None, name: str, value) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(column).cast("string").alias("column"),
                        F.lit(name).alias("item"), value.cast("double").alias("value"))

    items = [item("shape", None, "rows", F.col("_rows")),
             item("shape", None, "columns", F.lit(float(len(df.columns))))]
    for c in df.columns:
        items.append(item("nulls", c, "null_count", F.col(f"n__{c}")))
    for c in numeric:
        items += [item("summary", c, "count", F.col(f"c__{c}")), item("summary", c, "mean", F.col(f"m__{c}")),
                  item("summary", c, "std", F.col(f"s__{c}")), item("summary", c, "min", F.col(f"lo__{c}")),
                  item("summary", c, "25%", F.col(f"q__{c}")[0]), item("summary", c, "50%", F.col(f"q__{c}")[1]),
                  item("summary", c, "75%", F.col(f"q__{c}")[2]), item("summary", c, "max", F.col(f"hi__{c}"))]
    stats = one.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    types = spark.createDataFrame([("type", f.name, f.dataType.simpleString(), None) for f in df.schema.fields],
                                  "section string, column string, item string, value double")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("item")) for c in categorical])
    values = (df.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).cast("double").alias("value"))
              .select(F.lit("values").alias("section"), "pair.column", "pair.item", "value"))
    return stats.unionByName(types).unionByName(values)
