"""Published tables in hash buckets of a key, of which an update rewrites only those
that hold a changed key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from .files import current_path, new_folder

BUCKET = "key_bucket"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def stage(df: DataFrame, root: str, name: str, key: str, buckets: int) -> list[str]:
    """Write ``df`` unpublished; returns a folder for each bucket that has rows."""
    path = new_folder(root, name)
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(4))  # a frequent key is written by several tasks
    (df.withColumn(BUCKET, bucket_of(key, buckets)).repartition(BUCKET, spread)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))
    folders = [p for p in fs.list_dirs(df.sparkSession, path) if f"/{BUCKET}=" in p]
    if folders:
        return folders
    empty = f"{path}/{BUCKET}=0"  # keeps the columns of a table without rows
    df.limit(0).write.parquet(empty)
    return [empty]


def _touched(spark: SparkSession, root: str, name: str, numbers: DataFrame) -> tuple[list[str], list[str]]:
    """The published folders of the buckets in ``numbers`` (one column), and the others."""
    wanted = {r[0] for r in numbers.distinct().collect()}  # at most one row per bucket
    folders = current_path(spark, root, name).split(",")
    mine = [p for p in folders if int(p.rstrip("/").rsplit("=", 1)[1]) in wanted]
    return mine, [p for p in folders if p not in mine]


def read(spark: SparkSession, root: str, name: str, numbers: DataFrame | None = None) -> DataFrame:
    """The published table, or only its buckets with the given numbers (one column)."""
    mine, others = ([], current_path(spark, root, name).split(",")) if numbers is None else _touched(spark, root, name, numbers)
    if numbers is None:
        return spark.read.parquet(*others)
    return spark.read.parquet(*mine) if mine else spark.read.parquet(others[0]).limit(0)


def merged(spark: SparkSession, root: str, name: str, key: str, buckets: int, changes: DataFrame,
           merge: Callable[[DataFrame], DataFrame]) -> str:
    """Rewrite the buckets of the published table that hold a key of ``changes`` as ``merge`` of
    their rows; returns the table's folders, rewritten and untouched ones, for publishing."""
    numbers = changes.select(bucket_of(key, buckets))
    if numbers.isEmpty():
        return current_path(spark, root, name)
    _, others = _touched(spark, root, name, numbers)
    return ",".join([*others, *stage(merge(read(spark, root, name, numbers)), root, name, key, buckets)])
