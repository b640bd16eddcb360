"""Prepare a training corpus: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept; its result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.llm import decontaminate, minhash, mixing, quality, token_files
from peoplestar.llm.queries import tokenizer_file
from peoplestar.llm.text import read
from peoplestar.session import checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at the weights 5 : 2 : 1, repeating; a document may occur up to three times."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token records of the mix in the shared folder: where each document starts and how long it is."""
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, out, tokenizer_file())
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.lit(out).alias("folder"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result of the last one."""
    docs, out = read(spark, folder, "documents"), f"{checkpoint_dir(spark)}/stages-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
