"""Profiles of table loads that can be stored and combined.

A load is read once. Beside exact counts, its profile holds two sketches per column,
of the distinct values and of their order, which can be merged: later questions about
several loads together need the stored profiles only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: Sketch sizes: distinct counts stay within about 2 percent, shares of smaller values within 0.5 points.
DISTINCT_SIZE, ORDER_SIZE = 14, 800
SHARES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def profile(df: DataFrame, load: str) -> DataFrame:
    """One row per column of a load: exact counts and limits, and sketches to combine. All
    columns are summarised in one pass, without moving any row."""
    def column(name: str, whole_number: bool) -> Column:
        number = F.col(name).cast("long") if whole_number else F.lit(None).cast("long")
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(name).isNull()).alias("null_count"),
                        F.hll_sketch_agg(F.col(name).cast("string"), DISTINCT_SIZE).alias("distinct_values"), F.min(number).alias("minimum"),
                        F.max(number).alias("maximum"), (F.kll_sketch_agg_bigint(number, ORDER_SIZE) if whole_number
                                                         else F.lit(None).cast("binary")).alias("ordered_values"))

    columns = F.array(*[column(f.name, isinstance(f.dataType, IntegralType)) for f in df.schema])
    return df.agg(columns.alias("columns")).select(F.lit(load).alias("load"), F.explode("columns").alias("c")).select("load", "c.*")


def combined(profiles: DataFrame, load: str = "all") -> DataFrame:
    """The profile of several loads together, from theirs alone."""
    return profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("distinct_values").alias("distinct_values"),
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        F.kll_merge_agg_bigint("ordered_values", ORDER_SIZE).alias("ordered_values")).select(F.lit(load).alias("load"), "*")


def readable(profiles: DataFrame) -> DataFrame:
    """Profiles with estimates in place of the sketches."""
    known = F.col("minimum").isNotNull()
    quantile = lambda share: F.when(known, F.kll_sketch_get_quantile_bigint("ordered_values", F.lit(share)))
    return profiles.select("load", "column_name", "row_count", "null_count", F.hll_sketch_estimate("distinct_values").alias("distinct_count"),
                           "minimum", *[quantile(share).alias(name) for name, share in SHARES.items()], "maximum")
