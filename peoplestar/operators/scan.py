"""Global prefix scans (running totals over a whole table) without funnelling
every row into one task.

An unpartitioned running window sends the whole input to a single partition.
Here the rows are range-partitioned on the scan order, checkpointed (so the
sampled boundaries are fixed), summarised per partition, and each partition
receives the totals of all partitions before it from a table with one row per
partition. The running window then runs per partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_ratio
from ..session import reliable_checkpoint

_PID = "_scan_pid"


def running_average(df: DataFrame, value: str, order: list[Column], *, position_col: str = "position",
                    average_col: str = "running_average", digits: int = 2,
                    partitions: int | None = None) -> DataFrame:
    """Add 1-based ``position`` and the rounded running average of non-NULL
    ``value`` over rows 1..position of the total ``order`` (NULL while no
    value has been seen). Rounding is exact, half away from zero."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    per_part = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"),
                                        F.sum(F.col(value).cast("long")).alias("_sum"),
                                        F.count(value).alias("_cnt"))
    # One row per partition: a bounded, broadcastable carry-in table.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(
        _PID,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum0"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt0"))
    local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (ranged.join(F.broadcast(carry), _PID)
               .withColumn(position_col, F.col("_rows0") + F.row_number().over(
                   Window.partitionBy(_PID).orderBy(*order)))
               .withColumn("_rsum", F.col("_sum0") + F.coalesce(F.sum(F.col(value).cast("long")).over(local),
                                                                 F.lit(0)))
               .withColumn("_rcnt", F.col("_cnt0") + F.count(value).over(local)))
    return (scanned.withColumn(average_col, round_ratio("_rsum", "_rcnt", digits))
            .drop(_PID, "_rows0", "_sum0", "_cnt0", "_rsum", "_rcnt"))


def running_total(df: DataFrame, value: str, group: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows of the same ``group`` (without NULLs)
    that come before in ``order``. A group may hold any share of all rows."""
    keys = [*group, *order]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = reliable_checkpoint(df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()))
    sums = ranged.groupBy(_PID).agg(F.sum(value).alias("_sum"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carry = sums.select(_PID, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    local = Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.withColumn("_before", F.coalesce(F.sum(value).over(local), F.lit(0)))
              .join(F.broadcast(carry), _PID).withColumn("_before", F.col("_before") + F.col("_carry")))
    first = totals.groupBy(*group).agg(F.min("_before").alias("_first"))
    return totals.join(first, group).withColumn(out, F.col("_before") - F.col("_first")).drop(_PID, "_before", "_carry", "_first")
