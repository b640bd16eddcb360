"""The operators applied to a folder of Parquet tables, each a function of
(spark, folder) that covers the whole table and returns one row per document
(or conversation, file, length)."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import (alignment, chat, decontaminate, html_text, licenses, merkle, minhash, mixing, quality, substring_dedup, token_counts,
               token_files, toxicity)
from .text import ascii_lower, read


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    return substring_dedup.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item."""
    report = decontaminate.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used to mix the sources 5 : 2 : 1, repeating."""
    mix = mixing.mix(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations, then read turns and loss text back from the output."""
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()

    def read_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = frame["formatted"].map(chat.read_instruct)
            loss = [[chat.unescape(text[a:b]) for a, b in spans] for text, spans in zip(frame["formatted"], frame["loss"])]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "n_turns": turns.map(len),
                "turns_sha256": [digest(f"{role}\n{text}\n" for role, text in t) for t in turns],
                "loss_chars": [sum(map(len, t)) for t in loss], "loss_sha256": [digest(t) for t in loss],
                "formatted_chars": frame["formatted"].map(len)})

    return chat.format_conversations(conversations).mapInPandas(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier that learns from two thirds of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.train(*toxicity.training_sample(docs, labels, ~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "flagged")


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return token_counts.length_histogram(read(spark, folder, "documents"), tokenizer_file())


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records to the shared folder and read them back."""
    out = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, folder, "documents"), out, tokenizer_file())
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles."""
    return minhash.near_duplicates(read(spark, folder, "documents"), shingle=4)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, folder, "documents")
    judged = quality.judge(docs, quality.language_references(docs))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


@functools.lru_cache(maxsize=4)
def _numbers(size: int) -> np.ndarray:
    """The numbers below ``size`` in decimal, before each of the marks that may follow an id,
    as ASCII filled up with zero bytes."""
    return np.array([f"{i}{mark}" for mark in (",", "|", ",", ";") for i in range(size)], dtype=np.bytes_)


def groups_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of aligned tokens and the digest of their groups, written as ``a1,a2|b1;a3|b2,b3``."""
    for batch in batches:
        a, b, groups = (batch.column(n) for n in ("a_ids", "b_ids", "groups"))
        ids = [side.flatten().to_numpy() for side in (a, b)]
        sizes = [groups.flatten().field(n).to_numpy() for n in (0, 1)]
        size = 1 << int(max((i.max(initial=0) for i in ids))).bit_length()
        written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        before = [np.cumsum(n) - n for n in sizes]
        for side, other_before in enumerate((before[1], before[0] + sizes[0])):
            at = np.arange(len(ids[side])) + np.repeat(other_before, sizes[side])
            last = np.zeros(len(at), np.int64)
            last[before[side] + sizes[side] - 1] = 1
            written[at] = ids[side] + (2 * side + last) * size
        words = _numbers(size)[written]
        counts = [np.asarray(side.value_lengths()) for side in (a, b, groups)]
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        texts = (words[start:end].tobytes().translate(None, b"\0")[:-1] for start, end in zip([0, *ends], ends))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(n.astype(np.int64)) for n in counts],
             pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts], pa.string()), batch.column("links")],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how usual its links are."""
    files = tokenizer_file(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digests = lambda batches: groups_digests(alignment.aligned_batches(batches, *files))
    out = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"  # read twice: to count the links, then to look them up
    alignment.texts_with_ids(read(spark, folder, "documents")).mapInArrow(
        digests, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int>>"
    ).select(F.monotonically_increasing_id().alias("row_id"), "*", F.size("links").cast("long").alias("n_links")
             ).write.option("compression", "zstd").parquet(out)
    linked = spark.read.parquet(out)
    support = alignment.link_support(linked, alignment.link_counts(linked))
    return linked.join(support, "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, checked against rows of which a third was tampered with."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(tampered, merkle.row_digest([ascii_lower(F.col(c)) if c == "text" else F.col(c) for c in columns]))
    proofs = merkle.merkle_manifest(read(spark, folder, "documents"), columns=columns, group="lang", key="doc_id", found=found)
    folded = merkle.folded(F.coalesce("found", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest("path").alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
