"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import with_surrogate_key
from ..session import checkpoint_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def whole(text: Column | str) -> Column:
    """The text itself, or the empty string for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column, gap: str = WORD_GAP) -> Column:
    """The words of ``text`` in order: the non-empty pieces between gaps."""
    return F.array_remove(F.split(text, gap), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter keeps its case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with all of its columns in one struct ``row`` beside the given
    columns, so that working columns never clash with the table's own."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                     *[c.alias(name) for name, c in columns.items()])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back. Spark then knows its size, so that
    joins send a small table to every task and shuffle only for a large one."""
    out = f"{checkpoint_dir(df.sparkSession)}/tables-{uuid.uuid4().hex}"
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` that no other row has."""
    return docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty()


def numbered(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` packed, with a number ``row_id`` that is each row's own and ascends with
    ``doc_id`` (NULL first): ``doc_id`` itself where it is unique and never NULL.
    Otherwise rows are counted, those of one id in an order fixed by their text, so
    that the same rows get the same numbers again."""
    if has_own_ids(docs):
        # A key that can never be NULL lets all kinds of joins share one shuffle.
        return packed(docs, row_id=F.coalesce(docs["doc_id"], F.lit(0)).cast("long"), **columns)
    # Rows equal in both may stand in any order; their place lets several tasks share them.
    rows = packed(docs, place=F.monotonically_increasing_id(), **columns).withColumn("text_hash", F.xxhash64("row.text"))
    return with_surrogate_key(rows, ["row.doc_id", "text_hash", "place"], "row_id").drop("place", "text_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body``
    uses it inside the lambda of another array function."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(tokens: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` words (none in a shorter text)."""
    def runs(h: Column) -> Column:
        each = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, length)]))
        return F.slice(each, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(0)))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), runs)
