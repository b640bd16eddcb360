"""Dimension upserts as joins (no MERGE needed on plain Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import max_key, with_small_key, with_surrogate_key


def upsert_dimension(source: DataFrame, natural: list[str], key_col: str, attrs: list[str],
                     existing: DataFrame | None = None, partitions: int | None = None,
                     small: bool = False) -> DataFrame:
    """Insert-or-overwrite ``source`` rows into a keyed dimension.

    Rows whose natural key exists keep their surrogate key and take every
    attribute from the source (a NULL in the source overwrites too). New
    natural keys get keys larger than every existing key, in natural-key
    order. Existing rows missing from the source stay unchanged. ``small``
    marks a source of fixed, small size (a lookup table): keys then come from
    one ordered window instead of the distributed key assignment.
    """

    def keyed(rows: DataFrame, start_after) -> DataFrame:
        if small:
            return with_small_key(rows, list(natural), key_col, start_after)
        return with_surrogate_key(rows, list(natural), key_col, start_after, partitions)

    src =source.select(*natural, *attrs).withColumn("_in_src", F.lit(True))
    if existing is None:
        return keyed(src.drop("_in_src"), 0).select(key_col, *natural, *attrs)
    old = existing.select(key_col, *natural, *[F.col(a).alias(f"_old_{a}") for a in attrs])
    merged = old.join(src, natural, "full_outer")
    updated = (merged.where(F.col(key_col).isNotNull())
               .select(key_col, *natural,
                       *[F.when(F.col("_in_src"), F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a)
                         for a in attrs]))
    fresh = merged.where(F.col(key_col).isNull()).select(*natural, *attrs)
    fresh = keyed(fresh, max_key(existing, key_col))
    return updated.unionByName(fresh.select(key_col, *natural, *attrs))


def insert_ignore(source: DataFrame, natural: list[str], existing: DataFrame) -> DataFrame:
    """Rows of ``source`` whose natural key is not yet in ``existing``."""
    return source.join(existing.select(*natural).distinct(), natural, "left_anti")
