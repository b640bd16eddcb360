"""Token totals for every context limit, from one histogram of document lengths.

Documents are counted by encoded length, which leaves at most one row per
distinct length however many documents there are. Sums over the longer lengths
then answer, for each limit: how many documents exceed it, how many tokens
remain when every document is cut there, and which share of documents fits. Any
other limit, and any quantile of the lengths, is answered from the same rows.

Defined cases: NULL and empty texts have length 0; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import encoder
from .text import whole


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens`` of each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(codec.encode(t.as_py())) // 4 for t in batch.column(0)], pa.int64())],
                                             ["n_tokens"])

    return docs.select(whole("text").alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each length that occurs, as a context ``limit``: the ``documents`` of that length,
    the documents ``longer``, the tokens in texts up to the limit (``tokens_within``), the
    ``truncated_total`` when longer texts are cut, and the ``share_within`` of documents."""
    counts = token_lengths(docs, tokenizer_file).groupBy(F.col("n_tokens").alias("limit")).agg(F.count("*").alias("documents"))
    upto = Window.orderBy("limit")  # one row per distinct length
    longer = F.sum("documents").over(Window.partitionBy()) - F.sum("documents").over(upto)
    sums = counts.select("limit", "documents", longer.alias("longer"),
                         F.sum(F.col("limit") * F.col("documents")).over(upto).alias("tokens_within"),
                         (F.sum("documents").over(upto) / F.sum("documents").over(Window.partitionBy())).alias("share_within"))
    return sums.select("limit", "documents", "longer", "tokens_within",
                       (F.col("tokens_within") + F.col("limit") * F.col("longer")).alias("truncated_total"), "share_within")


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The columns of ``length_histogram``, from its rows, for any context ``limits``."""
    asked = F.broadcast(histogram.sparkSession.createDataFrame([(n,) for n in sorted(set(limits))], "asked long"))
    length, documents, fits = F.col("limit"), F.col("documents"), F.col("limit") <= F.col("asked")
    total = lambda value, where: F.sum(F.when(where, value).otherwise(0))
    return histogram.crossJoin(asked).groupBy("asked").agg(
        total(documents, length == F.col("asked")).alias("documents"), total(documents, ~fits).alias("longer"),
        total(length * documents, fits).alias("tokens_within"), F.sum(F.least(length, "asked") * documents).alias("truncated_total"),
        (total(documents, fits) / F.sum(documents)).alias("share_within")).withColumnRenamed("asked", "limit")


def length_quantiles(histogram: DataFrame, quantiles: list[float]) -> DataFrame:
    """For each of the ``quantiles`` (0 to 1), the least length ``n_tokens`` that at least this share of documents fits in."""
    asked = F.broadcast(histogram.sparkSession.createDataFrame([(float(q),) for q in sorted(set(quantiles))], "quantile double"))
    return (histogram.crossJoin(asked).where(F.col("share_within") >= F.col("quantile"))
            .groupBy("quantile").agg(F.min("limit").alias("n_tokens")))
