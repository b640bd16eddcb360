"""Synthetic scale-up of workforce data, fully distributed and seeded.

Random draws are seeded hashes of (seed, row key, purpose), so every task can
compute its rows independently, re-runs and retried tasks give identical rows,
and no driver-side random state or collected sample is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import rating_label
from ..operators.keys import with_surrogate_key

#: Invented given names and family names for synthetic people.
FIRST_NAMES = ["Ada", "Bruno", "Chidi", "Dalia", "Emil", "Farah", "Goran", "Hana", "Ivo", "Jana", "Kofi", "Lena",
               "Mateo", "Nora", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tara", "Umar", "Vera", "Wen", "Yara"]
LAST_NAMES = ["Abara", "Berg", "Costa", "Dubois", "Eklund", "Fischer", "Garcia", "Haddad", "Ito", "Jensen",
              "Kowal", "Larsen", "Moreau", "Nakamura", "Okafor", "Petrov", "Quist", "Rossi", "Sato", "Tanaka",
              "Unger", "Varga", "Weber", "Young"]


def uniform(seed: int, *parts: Column | str | int) -> Column:
    """Deterministic uniform draw in [0, 1) from a seed and row values."""
    cols = [F.lit(seed)] + [F.lit(p) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p)
                            for p in parts]
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _pick(values: list[str], draw: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw * len(values)) + 1).cast("int"))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_order`` (file path, row index) to a direct Parquet scan."""
    return df.withColumn("_file_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def bootstrap_employees(base: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` synthetic employees numbered 1..n, each a uniform draw (with
    replacement) of a base row, with invented names and a derived email."""
    cols = [c for c in base.columns if c not in ("employee_number", "first_name", "last_name", "email")]
    order = [F.xxhash64(*[F.col(c) for c in base.columns]), *cols]
    indexed = with_surrogate_key(base.select(*cols), order, "_base_idx")
    size = indexed.agg(F.count(F.lit(1)).alias("_size"))
    rows = base.sparkSession.range(1, n + 1).select(F.col("id").alias("employee_number"))
    rows = rows.crossJoin(F.broadcast(size)).withColumn(
        "_base_idx", (F.floor(uniform(seed, "employee_number", 1) * F.col("_size")) + 1).cast("long"))
    first = _pick(FIRST_NAMES, uniform(seed, "employee_number", 2))
    last = _pick(LAST_NAMES, uniform(seed, "employee_number", 3))
    out = rows.join(indexed, "_base_idx").withColumn("first_name", first).withColumn("last_name", last)
    email = F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"),
                     F.col("employee_number").cast("string"), F.lit("@company.com"))
    return out.withColumn("email", email).select("employee_number", "first_name", "last_name", "email", *cols)


def derive_history(base: DataFrame, department: DataFrame, seed: int) -> DataFrame:
    """Back-date floor(10%) of the employees: a closed 2023-01-01..2024-12-31
    version with lower pay and, for about half, a lower level or another
    department, plus a current version from 2025-01-01.

    ``base`` is the extract with ``_file_order`` (see :func:`with_file_order`);
    the first row of every employee number in file order is used."""
    firsts = base.groupBy("employee_number").agg(F.min_by(F.struct(*[c for c in base.columns
                                                                     if c != "_file_order"]),
                                                          F.col("_file_order")).alias("r")).select("r.*")
    ranked = with_surrogate_key(firsts, [uniform(seed, "employee_number", 11), "employee_number"], "_draw")
    total = firsts.agg(F.floor(F.count(F.lit(1)) * 0.10).cast("long").alias("_k"))
    chosen = ranked.crossJoin(F.broadcast(total)).where(F.col("_draw") <= F.col("_k")).drop("_draw", "_k")
    names = department.agg(F.sort_array(F.collect_list("department_name")).alias("_names"))
    chosen = chosen.crossJoin(F.broadcast(names))
    others = F.filter("_names", lambda x: F.lower(x) != F.lower(F.coalesce(F.col("department"), F.lit(""))))
    factor = F.lit(0.85) + uniform(seed, "employee_number", 12) * 0.10
    lower_level = uniform(seed, "employee_number", 13) < 0.5
    move = (uniform(seed, "employee_number", 14) < 0.5) & (F.size(others) > 0)
    other = F.element_at(others, (F.floor(uniform(seed, "employee_number", 15) * F.size(others)) + 1).cast("int"))
    closed = chosen.select(
        "employee_number", F.when(move, other).otherwise(F.col("department")).alias("department"),
        F.when(lower_level & F.col("job_level").isNotNull(), F.greatest(F.lit(1), F.col("job_level") - 1)).otherwise(F.col("job_level"))
        .alias("job_level"),
        F.when(F.col("monthly_income").isNotNull(), F.greatest(F.lit(1000), F.floor(F.col("monthly_income") * factor).cast("int")))
        .alias("monthly_income"),
        F.to_date(F.lit("2023-01-01")).alias("start_date"), F.to_date(F.lit("2024-12-31")).alias("end_date"),
        F.lit(0).alias("is_current"))
    current = chosen.select("employee_number", "department", "job_level", "monthly_income",
                            F.to_date(F.lit("2025-01-01")).alias("start_date"),
                            F.lit(None).cast("date").alias("end_date"), F.lit(1).alias("is_current"))
    return closed.unionByName(current)


#: Allocation choices of the two seeding passes.
PASS1_ALLOCATIONS = [20, 40, 50, 60, 80, 100]
PASS2_ALLOCATIONS = [30, 40, 50, 60]


def seed_assignments(employee: DataFrame, job_role: DataFrame, project: DataFrame,
                     assignment: DataFrame) -> DataFrame:
    """Deterministic demo assignments: one employee in five on a skewed
    project (rank ``1 + floor(cnt * u^2)``), one in fifteen on a second."""
    emps = employee.select("employee_id", "job_role_id").distinct().join(job_role, "job_role_id").select(
        "employee_id", F.col("job_role_name").alias("role"))
    numbered = with_surrogate_key(project.select("project_id", "start_date"), ["project_id"], "rn")
    cnt = project.agg(F.count(F.lit(1)).alias("_cnt"))
    eid = F.col("employee_id")
    u = F.pmod(F.pmod(eid, 1000) * 761, 1000).cast("double") / 1000.0
    assigned = assignment.select("employee_id").distinct()
    p1 = (emps.where(F.pmod(eid, 5) == 0).join(assigned, "employee_id", "left_anti")
          .crossJoin(F.broadcast(cnt))
          .withColumn("rn", F.least(F.col("_cnt"), (F.floor(F.col("_cnt") * u * u) + 1).cast("long"))))
    p1 = p1.join(numbered, "rn").select(
        "employee_id", "project_id",
        F.date_add(F.greatest(F.col("start_date"), F.to_date(F.lit("2023-01-01"))),
                   F.pmod(eid, 60).cast("int")).alias("assigned_date"), "role",
        F.element_at(F.array(*[F.lit(a) for a in PASS1_ALLOCATIONS]),
                     (F.pmod(eid * 7, len(PASS1_ALLOCATIONS)) + 1).cast("int")).alias("allocation_percentage"))
    p2 = (emps.where(F.pmod(eid, 15) == 0).crossJoin(F.broadcast(cnt))
          .withColumn("rn", (F.pmod(eid + 11, F.col("_cnt")) + 1).cast("long")))
    p2 = p2.join(numbered, "rn").select(
        "employee_id", "project_id",
        F.date_add(F.greatest(F.col("start_date"), F.to_date(F.lit("2023-06-01"))),
                   F.pmod(eid, 90).cast("int")).alias("assigned_date"), "role",
        F.element_at(F.array(*[F.lit(a) for a in PASS2_ALLOCATIONS]),
                     (F.pmod(eid * 3, len(PASS2_ALLOCATIONS)) + 1).cast("int")).alias("allocation_percentage"))
    existing = assignment.select("employee_id", "project_id").unionByName(
        p1.select("employee_id", "project_id")).distinct()
    p2 = p2.join(existing, ["employee_id", "project_id"], "left_anti")
    return p1.unionByName(p2)


def seed_reviews(employee: DataFrame, seed: int, years: tuple[int, ...] = (2023, 2024, 2025),
                 share: float = 0.35) -> DataFrame:
    """Annual reviews for about ``share`` of employees per year, rating near
    the performance rating with an upward drift growing by year."""
    emps = employee.select("employee_id", "performance_rating").distinct()
    emps = emps.groupBy("employee_id").agg(F.min("performance_rating").alias("performance_rating"))
    rows = emps.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    picked = rows.where(uniform(seed, "employee_id", "year", 21) < share)
    d = F.floor(uniform(seed, "employee_id", "year", 22) * 3).cast("int") - 1
    b = (uniform(seed, "employee_id", "year", 23) < (F.col("year") - 2022) * 0.06).cast("int")
    p = F.coalesce(F.col("performance_rating"), F.lit(3))
    rating = F.least(F.lit(5), F.greatest(F.lit(1), p + d + b))
    out = picked.select("employee_id", F.make_date("year", F.lit(12), F.lit(15)).alias("review_date"),
                        F.concat(F.col("year").cast("string"), F.lit(" Annual")).alias("review_period"),
                        rating.cast("int").alias("rating"))
    return out.withColumn("comments", rating_label("rating"))
