"""Benchmark decontamination: find test passages in training documents.

The n-grams of the benchmark, normalised to lower-case words, form a hash set
that every executor holds. The words of each document are scanned as windows
and looked up in it; a hit is an exact match of the whole window. Documents
with hits can be reported with the share of words hit, or removed.

Defined cases: NULL and empty texts have no words; a benchmark item shorter
than a window is one window of all its words; an item that occurs in several
rows counts once per item id, and one without an id marks words but is not
listed; an empty benchmark leaves every document clean; documents with equal or
NULL ids are judged each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import ascii_lower, let, numbered, whole, window_hashes, words

#: Everything but digits, letters a-z and characters beyond ASCII separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows are looked up by the hash of so many first words, then compared word by word.
KEY_WORDS = 4

#: N-grams that each executor may hold in memory; a larger benchmark is joined by shuffle.
BROADCAST_NGRAMS = 1_000_000


def benchmark_words(text: str | Column) -> Column:
    return words(ascii_lower(whole(text)), WORD_GAP)


def benchmark_ngrams(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``gram`` (an array of words), its ``length`` and the ``items`` that hold it."""
    df = benchmark.select(F.col("item_id").cast("string").alias("item"), benchmark_words("text").alias("tokens"))
    grams = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - (n - 1), F.lit(1))), lambda i: F.slice(t, i, n))
    return (df.where(F.size("tokens") > 0).select("item", F.explode(let(F.col("tokens"), grams)).alias("gram"))
            .groupBy("gram").agg(F.collect_set("item").alias("items"))
            .select("gram", F.size("gram").alias("length"), "items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Of documents with a ``row_id`` and a ``text``, those that hold a window of the benchmark:
    ``row_id``, ``n_hit`` words inside any hit and the sorted ``items`` hit."""
    ngrams = benchmark_ngrams(benchmark, n)
    sizes = {r["length"]: r["count"] for r in ngrams.groupBy("length").count().collect()}  # at most n rows
    small = sum(sizes.values()) <= BROADCAST_NGRAMS
    starts = sorted({min(k, KEY_WORDS) for k in sizes}) or [KEY_WORDS]
    key = F.coalesce(*[F.when(F.least("length", F.lit(KEY_WORDS)) == k, F.get(window_hashes(F.col("gram"), k), F.lit(0)))
                       for k in starts])
    ngrams = ngrams.select("*", key.alias("key"))
    windows = lambda t: F.flatten(F.array(*[F.transform(window_hashes(t, k), lambda h, i: F.struct(
        h.alias("key"), (i + 1).alias("start"), *([] if small else [F.slice(t, i + 1, n).alias("words")]))) for k in starts]))
    spread = docs.select("row_id", benchmark_words("text").alias("tokens"))
    spread = spread.select("*", let(F.col("tokens"), windows).alias("windows"))
    if small:
        # The text's words stay beside its windows, which are looked up before any row is copied.
        spread, ngrams = spread.select("row_id", "tokens", F.explode_outer("windows").alias("w")), F.broadcast(ngrams)
        own = F.slice("tokens", F.col("w.start"), F.col("length"))
    else:
        # Windows that are shuffled to the n-grams take their own words along.
        spread = spread.select("row_id", F.explode("windows").alias("w"))
        own = F.slice("w.words", F.lit(1), F.col("length"))
    found = (spread.join(ngrams, (F.col("w.key") == F.col("key")) & (own == F.col("gram")))
             .select("row_id", F.col("w.start").alias("start"), "length", "items"))
    hits = found.groupBy("row_id").agg(
        F.collect_set(F.struct("start", "length")).alias("at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.flatten(F.transform("at", lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    return hits.select("row_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """One row per document: its words, the words hit and the items they come from."""
    rows = numbered(docs.select("doc_id", "text")).select("row_id", "row.doc_id", "row.text")
    hits = find_hits(rows, benchmark, n)
    either_case = WORD_GAP.replace(r"\x60", r"\x40\x5B-\x60")  # counts words without lower-casing them
    sized = rows.select("row_id", "doc_id", F.size(words(whole("text"), either_case)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return sized.join(hits, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents without any benchmark window, with their columns as they were."""
    rows = numbered(docs)
    hits = find_hits(rows.select("row_id", "row.text"), benchmark, n).select("row_id")
    return rows.join(hits, "row_id", "left_anti").select("row.*")
