"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. One-permutation hashing gives it a
signature with a single hash of each shingle: the hash picks a bin and the
smallest value in each bin counts; empty bins borrow from bins that a hash of
(bin, attempt) names (optimal densification). Bands of the signature are bucket
keys. Within a bucket documents are first compared with its smallest and its
largest id, two stars of candidate edges instead of all pairs. The similarity of
each candidate is computed on the full sets.

Where a bucket then still spans several groups, two of its members may be alike
though neither is like a center, as happens when many documents share a long
template. Such members are joined on their rarest shingles: sets that are similar
enough must share one of the first few in any common order, and how few follows
from their sizes. A template's shingles are frequent and come too late to count.

Defined cases: a text of fewer words than a shingle is one shingle of all its
words; NULL texts and texts without words have an empty set and no links;
equal sets are linked whatever their number; rows with equal or NULL ids are
documents of their own, of which the first by id (NULL first) and text is kept;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import ascii_lower, has_own_ids, let, numbered, stored, whole, window_hashes, words

BINS, ROWS = 128, 4  # 32 bands of 4: a pair at similarity 0.8 shares no band once in 20 million times
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_set(text: str, length: int) -> Column:
    """Distinct hashes of all runs of ``length`` words."""
    def distinct(tokens: Column) -> Column:
        whole_text = F.array(F.xxhash64(tokens))
        return F.when(F.size(tokens) >= length, F.array_distinct(window_hashes(tokens, length))).when(
            F.size(tokens) > 0, whole_text).otherwise(F.array().cast("array<bigint>"))

    return let(words(ascii_lower(whole(text))), distinct)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One row of BINS minima for each of the (non-empty) sets laid end to end in ``shingles``."""
    h = _mix(shingles.astype(np.uint64))
    cell = np.repeat(np.arange(len(lengths)) * BINS, lengths) + (h % np.uint64(BINS)).astype(np.int64)
    own = np.full(len(lengths) * BINS, _EMPTY)
    np.minimum.at(own, cell, h // np.uint64(BINS))
    own = own.reshape(-1, BINS)
    full, attempt = own.copy(), 0
    while (rows := np.flatnonzero((full == _EMPTY).any(axis=1))).size:
        attempt += 1
        donor = (_mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        full[rows] = np.where(full[rows] == _EMPTY, own[rows][:, donor], full[rows])
    return full


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        lengths = np.diff(lists.offsets.to_numpy())
        keys = np.zeros((len(lengths), BINS // ROWS), dtype=np.uint64)
        if (lengths > 0).any():
            for part in signatures(lists.flatten().to_numpy(), lengths[lengths > 0]).reshape(-1, BINS // ROWS, ROWS).transpose(2, 0, 1):
                keys[lengths > 0] = _mix(keys[lengths > 0] * np.uint64(31) + part)
            keys += np.arange(BINS // ROWS, dtype=np.uint64)
        flat = pa.array(keys.view(np.int64).ravel())
        ends = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * (BINS // ROWS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths.astype(np.int64)), batch.column("same"), pa.ListArray.from_arrays(ends, flat)],
            ["doc_id", "n_shingles", "same", "bands"])


def _compared(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    named = lambda k: sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}"))
    sized = edges.join(named("a"), "a").join(named("b"), "b").select(
        "a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"),
        (F.size("set_a") + F.size("set_b")).alias("sum"))
    return sized.where(100 * F.col("common") >= percent * (F.col("sum") - F.col("common"))).select("a", "b")


def _overlooked(crowded: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The similar pairs (a, b) of different ``groups`` among documents whose ``crowded`` buckets span several."""
    def grouped(df: DataFrame, k: str) -> DataFrame:
        own = groups.select(F.col("id").alias(k), F.col("component").alias(f"group_{k}"))
        return df.join(own, k, "left").withColumn(f"group_{k}", F.coalesce(f"group_{k}", k))

    members = grouped(crowded.select(F.col("doc_id").alias("a"), "bucket"), "a")
    spanning = members.groupBy("bucket").agg(F.min("group_a").alias("low"), F.max("group_a").alias("high")).where("low < high")
    beside = members.join(spanning, "bucket", "left_semi").select(F.col("a").alias("doc_id")).distinct()
    open_sets = grouped(sets.join(beside, "doc_id", "left_semi").withColumnRenamed("doc_id", "a"), "a")
    shingles = open_sets.select("a", "group_a", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))

    # The common order: shingles that occur in one group only, which link nothing, then the others from rare to frequent.
    shared = (shingles.groupBy("shingle").agg(F.count("*").alias("documents"), F.min("group_a").alias("low"), F.max("group_a").alias("high"))
              .where("low < high").select("shingle", "documents"))
    ordered = (shingles.join(shared, "shingle").groupBy("a", "group_a", "n")
               .agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("shared"))
               .where(100 * F.size("shared") >= percent * F.col("n")))  # a similar set has that many in common

    # Sets of n and m shingles are similar if they share `least_common`, so one of these is among the first
    # n - least_common + 1 of the one set and the first m - least_common + 1 of the other. Sizes within 1 % form a class.
    least_common = lambda n, m: F.ceil(percent * (n + m) / F.lit(100 + percent) - 1e-6)
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(1.01))).cast("int")
    n, smallest = F.col("n"), F.ceil(F.col("n") * percent / 100 - 1e-6)
    classes = F.sequence(size_class(smallest), size_class(F.floor(n * 100 / percent + 1e-6)))
    first = ordered.select("a", "group_a", "n", "shared", size_class(n).alias("own"), F.explode(classes).alias("other"))
    reach = n - least_common(n, F.greatest(smallest, F.ceil(F.pow(F.lit(1.01), "other") - 1e-3))) + 1
    unshared = n - F.size("shared")
    first = first.where(reach > unshared).select(
        "a", "group_a", "n", "own", "other", unshared.alias("unshared"),
        F.posexplode(F.slice("shared", F.lit(1), (reach - unshared).cast("int"))).alias("at", "entry"))
    first = first.select("a", "group_a", "n", "own", "other", (F.col("unshared") + F.col("at")).alias("before"), F.col("entry.shingle").alias("shingle"))
    x, y = first.where("own <= other").alias("x"), first.where("own >= other").alias("y")
    within = lambda s: F.col(f"{s}.before") <= F.col(f"{s}.n") - least_common(F.col("x.n"), F.col("y.n"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.own") == F.col("y.other")) & (F.col("x.other") == F.col("y.own"))
                   & (F.col("x.group_a") != F.col("y.group_a")) & within("x") & within("y"))
    pairs = pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()
    return _compared(pairs, sets, percent)


def _groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicates`` of documents with unique ids."""
    with_sets = lambda df: df.select("doc_id", shingle_set("text", shingle).alias("shingles"))
    sets = with_sets(docs)
    keyed = sets.select("*", F.xxhash64(F.array_sort("shingles")).alias("same")).mapInArrow(
        _bands, "doc_id long, n_shingles long, same long, bands array<long>")
    keyed = stored(keyed)

    # Equal sets need one member in the buckets only.
    full = keyed.where("n_shingles > 0")
    classes = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = full.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                         F.count("*").alias("members")).where("low < high")
    met = stored(buckets.join(ends, "bucket"))
    stars = met.select("doc_id", F.explode(F.array("low", "high")).alias("center"))
    stars = stored(stars.where("doc_id != center").select(
        F.least("doc_id", "center").alias("a"), F.greatest("doc_id", "center").alias("b")).distinct())
    # A text takes less room than its shingles, so these are made after the documents without a candidate are gone.
    wanted = stored(stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    candidates = stored(with_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")))
    groups = connected_components(_compared(stars, candidates, percent))
    overlooked = stored(_overlooked(met.where("members > 2"), candidates, groups, percent))
    if not overlooked.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(overlooked))

    named = classes.join(groups, classes["first_id"] == groups["id"], "left").select(
        "same", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    found = keyed.select("doc_id", "n_shingles", "same").join(named, ["same", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id among the near
    duplicates that links reach) and ``kept`` (true for that one document).

    ``shingle`` is the number of words in a shingle (5), ``percent`` the least share
    of two sets' union that both must hold (80)."""
    if has_own_ids(docs):
        return _groups(docs, **options)
    rows = numbered(docs.select("doc_id", "text"))
    groups = _groups(rows.select(F.col("row_id").alias("doc_id"), "row.text"), **options).withColumnRenamed("doc_id", "row_id")
    named = lambda key, name: rows.select(F.col("row_id").alias(key), F.col("row.doc_id").alias(name))
    return (groups.withColumnRenamed("component_id", "first_row").join(named("row_id", "doc_id"), "row_id")
            .join(named("first_row", "component_id"), "first_row").select("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were;
    rows with equal or NULL ids are documents of their own."""
    rows = numbered(docs)
    groups = _groups(rows.select(F.col("row_id").alias("doc_id"), F.col("row.text").alias("text")), **options)
    gone = stored(groups.where("not kept").select(F.col("doc_id").alias("gone_id")))
    return rows.join(gone, F.col("row_id") == F.col("gone_id"), "left_anti").select("row.*")
