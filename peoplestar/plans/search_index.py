"""Directory search through an inverted index.

The index lists, for every three letters in a row (fewer at the end of a text), the employees
whose names or email hold them, in buckets by the first two. A search reads the buckets of its
term's letters, then those of the employees that have them all, and the search itself runs on
these rows only; so its result is that of a search over the whole table. A single letter
is in nearly every row, so it is searched for in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_name
from ..sources import buckets
from ..sources.files import publish

BUCKETS = 64
LENGTH = 3


def _start(letters: Column) -> Column:
    """What an entry's bucket goes by: its first two letters, or a whole employee number."""
    return F.when(F.startswith(letters, F.lit("#")), letters).otherwise(F.substring(letters, 1, 2))


def build(employee: DataFrame, root: str) -> None:
    """Write the index and the employee rows it leads to, and publish both together."""
    texts = F.array_compact(F.array(*[F.lower(c) for c in (F.col("first_name"), F.col("last_name"), full_name(), F.col("email"))]))
    runs = lambda text: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substring(text, i, LENGTH))
    letters = F.array_distinct(F.flatten(F.transform(texts, runs)))
    number = F.concat(F.lit("#"), F.col("employee_number").cast("string"))
    entries = employee.select("employee_id", F.explode(F.array_union(letters, F.array(number))).alias("letters"))
    entries = entries.withColumn("start", _start(F.col("letters")))
    publish(employee.sparkSession, root, {
        "letters": ",".join(buckets.stage(entries, root, "letters", "start", BUCKETS)),
        "employee": ",".join(buckets.stage(employee.distinct(), root, "employee", "employee_id", BUCKETS))})


def candidates(spark: SparkSession, root: str, term: str) -> DataFrame:
    """Employee rows that may match a term, among them all that do; every row for a term of one letter or none."""
    term = (term or "").strip().lower()
    if len(term) < 2:
        return buckets.read(spark, root, "employee")
    size = min(len(term), LENGTH)
    runs = sorted({term[i:i + size] for i in range(len(term) - size + 1)})
    wanted = spark.createDataFrame([(run,) for run in [*runs, f"#{term}"]], "letters string")
    entries = buckets.read(spark, root, "letters", wanted.select(_start(F.col("letters")).alias("start")).select(buckets.bucket_of("start", BUCKETS)))
    run, number = F.substring("letters", 1, size), F.col("letters") == f"#{term}"
    entries = entries.where(run.isin(*runs) | number)
    whole = (F.size(F.collect_set(F.when(~F.startswith("letters", F.lit("#")), run))) == len(runs)) | F.bool_or(number)
    found = entries.groupBy("employee_id").agg(whole.alias("whole")).where("whole").select("employee_id")
    rows = buckets.read(spark, root, "employee", found.select(buckets.bucket_of("employee_id", BUCKETS)))
    return rows.join(found, "employee_id", "left_semi")
