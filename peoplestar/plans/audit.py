"""Audit trail between two loads of the employee table."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.buckets import bucket_of

KEY = "employee_number"
#: Groups of people whose checksums are compared before any row is.
GROUPS = 4096


def one_per_number(employee: DataFrame) -> DataFrame:
    """The row with the smallest ``employee_id`` of every number."""
    return employee.groupBy(KEY).agg(F.min_by(F.struct(*employee.columns), "employee_id").alias("row")).select("row.*")


def group_checksums(people: DataFrame) -> DataFrame:
    """A checksum for each group of people; equal ones need no further comparison."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in people.columns]
    row = F.xxhash64(*values)  # in halves, so that sums don't overflow
    return people.groupBy(bucket_of(KEY, GROUPS).alias("group")).agg(
        F.sum(row.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"), F.sum(F.shiftright(row, 32)).alias("high"), F.count("*").alias("people"))


def changed_people(before: DataFrame, after: DataFrame) -> DataFrame:
    """``before`` and ``after`` of everyone who differs, is new or is gone (then one is NULL)."""
    same = group_checksums(before).join(group_checksums(after), ["group", "low", "high", "people"]).select("group")
    side = lambda df, name: (df.withColumn("group", bucket_of(KEY, GROUPS)).join(F.broadcast(same), "group", "left_anti")  # at most GROUPS rows
                             .select(KEY, F.struct(*before.columns).alias(name)))
    joined = side(before, "before").join(side(after, "after"), KEY, "full")
    return joined.where(~F.col("before").eqNullSafe(F.col("after")))


def value_changes(people: DataFrame, columns: list[str]) -> DataFrame:
    """One row per changed value; a single row for a person who is new or gone."""
    def change(column: str, old: Column, new: Column, applies: Column) -> Column:
        return F.when(applies, F.struct(F.lit(column).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    before, after = F.col("before"), F.col("after")
    both = before.isNotNull() & after.isNotNull()
    changes = [change(c, before[c], after[c], both & ~before[c].eqNullSafe(after[c])) for c in columns if c != KEY]
    changes.append(change(KEY, before[KEY], after[KEY], ~both))
    return people.select(KEY, F.explode(F.array_compact(F.array(*changes))).alias("change")).select(KEY, "change.*")


def people_counts(before: DataFrame, after: DataFrame, people: DataFrame) -> DataFrame:
    """How many people are new, changed, unchanged and gone."""
    kind = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("changed")
    counts = people.groupBy(kind.alias("kind")).agg(F.count("*").alias("people"))
    differing = people.agg(F.count("before").alias("n"))
    same = before.agg(F.count("*").alias("all")).crossJoin(differing).select(F.lit("unchanged").alias("kind"), (F.col("all") - F.col("n")).alias("people"))
    return functools.reduce(DataFrame.unionByName, [counts, same])
