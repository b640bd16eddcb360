"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the key order, each partition counts
its rows, a prefix over the (at most ``partitions``) counts gives each
partition its offset, and a row's key is offset + its index inside the
partition. The range-partitioned data is checkpointed once so both passes see
the same partition boundaries, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_PID = "_sk_pid"
_MID = "_sk_mid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_surrogate_key(df: DataFrame, order: list[Column | str], key_col: str,
                       start_after: int | DataFrame = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = 1, 2, ... (plus ``start_after``) following ``order``.

    ``start_after`` is an int or a one-row DataFrame with a single ``_base``
    column (for example the largest key already present in a dimension).
    The order must be total (add a unique column as the last tie-break).
    """
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    return _number_partitions(reliable_checkpoint(ranged), key_col, start_after)


def with_partition_keys(df: DataFrame, key_col: str, start_after: int | DataFrame = 0) -> DataFrame:
    """Add dense keys 1, 2, ... (plus ``start_after``) following the current
    partitions and the row order inside them, without a new shuffle.

    Use it after the data is already partitioned and sorted the way keys
    should grow locally (for example every employee's versions together and in
    version order); keys then increase within each group but not across
    partitions. The input is checkpointed once so both passes see the same
    partitions."""
    ranged = df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    return _number_partitions(reliable_checkpoint(ranged), key_col, start_after)


def _number_partitions(ranged: DataFrame, key_col: str, start_after: int | DataFrame) -> DataFrame:
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_sk_n"))
    # At most one row per partition, so this window is bounded by design.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_off"))
    if isinstance(start_after, DataFrame):
        base = start_after.select(F.coalesce(F.col("_base").cast("long"), F.lit(0)).alias("_sk_base"))
        offsets = offsets.crossJoin(F.broadcast(base))
    else:
        offsets = offsets.withColumn("_sk_base", F.lit(int(start_after)).cast("long"))
    index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(key_col, (F.col("_sk_base") + F.col("_sk_off") + index + 1).cast("long"))
            .drop(_PID, _MID, "_sk_off", "_sk_base"))


def with_small_key(df: DataFrame, order: list[Column | str], key_col: str, start_after: int | DataFrame = 0,
                   ) -> DataFrame:
    """Dense keys for inputs with a fixed, small size (lookup tables): one
    ordered window on a single partition, no checkpoint."""
    w = Window.orderBy(*order)
    out = df.withColumn(key_col, F.row_number().over(w).cast("long"))
    if isinstance(start_after, DataFrame):
        base = start_after.select(F.coalesce(F.col("_base").cast("long"), F.lit(0)).alias("_sk_base"))
        return out.crossJoin(F.broadcast(base)).withColumn(key_col, F.col(key_col) + F.col("_sk_base")) \
            .drop("_sk_base")
    return out.withColumn(key_col, F.col(key_col) + F.lit(int(start_after)))


def max_key(df: DataFrame, key_col: str) -> DataFrame:
    """One-row DataFrame ``_base`` = largest key in ``df`` (0 when empty)."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("_base"))


def number_within_groups(df: DataFrame, groups: list[str], order: list[Column], out: str,
                         rank_out: str | None = None, rank_by: list[str] | None = None) -> DataFrame:
    """``row_number()`` (and optionally ``rank()``) within ``groups`` by
    ``order`` without a window per group, so a group holding a large share
    of all rows is not one task's work.

    All rows are numbered densely in (groups, order) order over range
    partitions; a row's number within its group is its position minus the
    group's first position plus one. The rank is the first position of the
    row's (groups, ``rank_by``) tie group, found the same way by aggregation.
    Group and tie columns are matched null-safely."""
    order_all = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    numbered = with_surrogate_key(df, order_all, "_nw_pos")

    def first_of(cols: list[str], name: str) -> DataFrame:
        return numbered.groupBy(*[F.col(c).alias(f"_nw_{name}_{c}") for c in cols]).agg(
            F.min("_nw_pos").alias(f"_nw_{name}"))

    def match(cols: list[str], name: str):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_nw_{name}_{c}"))
        return cond

    result = numbered.join(first_of(groups, "g"), match(groups, "g"))
    result = result.withColumn(out, (F.col("_nw_pos") - F.col("_nw_g") + 1).cast("int"))
    if rank_out:
        ties = groups + list(rank_by or [])
        result = result.join(first_of(ties, "t"), match(ties, "t"))
        result = result.withColumn(rank_out, (F.col("_nw_t") - F.col("_nw_g") + 1).cast("int"))
    return result.drop(*[c for c in result.columns if c.startswith("_nw_")])
