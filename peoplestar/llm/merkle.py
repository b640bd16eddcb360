"""Merkle manifest of a dataset: one digest that stands for all rows, and for every
row the proof that it belongs to it.

Each group of rows (such as a language) has a tree of its own, whose leaves are in
order; ``FANOUT`` neighbours share a parent, the digest of theirs one after the other.
The tops of these trees are the leaves of a last tree. On every level, lag and lead
columns at fixed offsets, masked by a node's place in its run and the run's length,
give a node its siblings, and the first node of a run hashes the parent. Windows
cover some hundred runs each, however large a group is.

Defined cases: NULL values have a mark of their own; a NULL group comes first; rows
with equal or NULL keys are ordered by their digests; further columns don't
count; a single row is its own top; an empty table has no rows and no root.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.keys import with_surrogate_key
from ..session import reliable_checkpoint

FANOUT = 8
#: Runs that share a window.
RUNS = 256

PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """Hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: per value its length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [c.cast(StringType()) for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` each one in its run."""
    slot = F.col("at") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("at") + slot)
    near = Window.partitionBy("tree", F.floor(F.col("at") / (FANOUT * RUNS))).orderBy("at")
    lag = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(FANOUT - 1, 0, -1)]
    lead = [F.when(slot + k < run, F.lead("digest", k).over(near)) for k in range(1, FANOUT)]
    return nodes.select("*", F.concat_ws("", *lag).alias("before"), F.concat_ws("", *lead).alias("after"))


def _parents(nodes: DataFrame) -> DataFrame:
    firsts = _siblings(nodes.select("tree", "at", "size", "digest").where("size > 1")).where(F.col("at") % FANOUT == 0)
    return firsts.select("tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
                         digest("digest", "after").alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` (``tree``, place ``at`` in it from 0, ``size`` of the tree, ``digest`` and
    any more), then the nodes of each level above; a tree's last level has one."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(reliable_checkpoint(_parents(levels[-1])))
        size = -(-size // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [n.where("size = 1").select("tree", "digest") for n in levels])


def _proven(levels: list[DataFrame]) -> DataFrame:
    """The leaves with the ``top`` of their tree and the ``path`` of siblings up to it."""
    nothing = F.array().cast(PATH)
    proven = levels[-1].select("*", F.col("digest").alias("top"), nothing.alias("path"))
    for level in reversed(levels[:-1]):
        above = proven.select("tree", F.col("at").alias("parent"), F.col("top").alias("above_top"), F.col("path").alias("above_path"))
        joined = _siblings(level).withColumn("parent", F.floor(F.col("at") / FANOUT)).join(above, ["tree", "parent"], "left")
        path = F.when(F.col("size") > 1, F.concat(F.array(F.struct("before", "after")), "above_path")).otherwise(nothing)
        proven = joined.select(*level.columns, F.when(F.col("size") > 1, F.col("above_top")).otherwise(F.col("digest")).alias("top"),
                               path.alias("path"))
    return proven


def merkle_manifest(docs: DataFrame, *, columns: list[str], group: str, key: str, **carried: Column) -> DataFrame:
    """Per row of ``docs``: its ``key``, its digest over ``columns`` (``leaf``), the top of its
    group's tree (``subroot``), the ``root`` of all, the ``path`` of siblings from the leaf to
    the root, and the columns ``carried``, computed from ``docs``."""
    # Parts and orders the rows that have no key of their own.
    spread = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    rows = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
                       spread.alias("spread"), F.struct(F.lit(None).alias("none"), *[c.alias(n) for n, c in carried.items()]).alias("carried"))
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), "spread"]
    placed = with_surrogate_key(rows, order, "place")
    trees = placed.groupBy(F.col("group").alias("name")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    leaves = (placed.join(trees, F.col("group").eqNullSafe(F.col("name")))
              .select("tree", (F.col("place") - F.col("tree")).alias("at"), "size", "digest", "key", "carried"))
    levels = _levels(leaves)
    tops = with_surrogate_key(_tops(levels), ["tree"], "place")
    last = _proven(_levels(tops.crossJoin(tops.agg(F.count("*").alias("size"))).select(
        F.lit(0).alias("tree"), (F.col("place") - 1).alias("at"), "size", "digest", F.col("tree").alias("of"))))
    last = last.select("of", F.col("top").alias("root"), F.col("path").alias("rest"))
    return _proven(levels).join(last, F.col("tree") == F.col("of")).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "rest").alias("path"), *[F.col("carried")[n].alias(n) for n in carried])


def siblings_digest(path: Column | str) -> Column:
    """Digest of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and its path lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda below, step: digest(step["before"], below, step["after"]))
