"""Token ids in length-delimited binary records with a separate offset index.

Each shard holds a range of ``doc_id`` as two files. In the record file every
document is framed as: length of the data (unsigned 64-bit), checksum of that
length, data, checksum of the data. The data is the ``doc_id`` (signed 64-bit)
and the ids as unsigned 16-bit integers, or 32-bit ones where the vocabulary
needs them. Checksums are CRC-32, rotated and offset ("masked") so that a
record holding other records stays unambiguous. All numbers are little-endian.
The index file has one fixed-size entry per document, so that a reader can
fetch documents in any order. A manifest table names the files of the finished
tasks only; what a lost or repeated task leaves behind is never read.

Defined cases: NULL and empty texts hold the end id only; documents with equal
ids follow one another; a NULL id comes first, is stored as the lowest 64-bit
number and read back as NULL; an empty table gives no shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import encoder
from .text import whole

INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8")])
MANIFEST = "shard int, name string, id_bytes int, documents long, tokens long"
BATCH_BYTES = 8 << 20
#: Stands for a NULL id in the files.
NO_ID = -(1 << 63)


def _files(folder: str) -> tuple[FileSystem, str]:
    """The file system of a shared folder, for use inside tasks."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


def _masked(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join((length, _masked(length), data, _masked(data)))


def unframe(record: bytes) -> bytes:
    """The data of one whole record; raises ValueError if anything in it has changed."""
    length, data = record[:8], record[12:-4]
    if record[8:12] != _masked(length) or int.from_bytes(length, "little") != len(data) or record[-4:] != _masked(data):
        raise ValueError("damaged token record")
    return data


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0) -> None:
    """Encode every text and write shards, in ascending order of ``doc_id``, to the shared ``folder``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        codec, (files, path) = encoder(tokenizer_file), _files(folder)
        kind = "<u2" if codec.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        at = documents = tokens = 0
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{name}.records") as records, files.open_output_stream(f"{path}/{name}.index") as index:
            def add(batch: pa.RecordBatch) -> None:
                nonlocal at, documents, tokens
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(np.frombuffer(codec.encode(text.as_py()), "<u4"), np.uint32(end_id))
                    record = frame(doc_id.to_bytes(8, "little", signed=True) + ids.astype(kind).tobytes())
                    records.write(record)
                    index.write(np.array((doc_id, at, len(record)), INDEX).tobytes())
                    at, documents, tokens = at + len(record), documents + 1, tokens + len(ids)

            add(first)
            for batch in batches:
                add(batch)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "id_bytes": int(kind[-1]), "documents": documents, "tokens": tokens}],
                                         pa.schema([("shard", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()),
                                                    ("documents", pa.int64()), ("tokens", pa.int64())]))

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The place of a row lets documents that share an id, or have none, fill several shards.
    placed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), whole("text").alias("text"), F.monotonically_increasing_id().alias("place"))
    ordered = placed.repartitionByRange(shards, "doc_id", "place").sortWithinPartitions("doc_id", "place")
    ordered.select("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, *, shuffle_seed: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit,
    little-endian) of each document, in order or, with a seed, shuffled within its shard."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_stream(f"{path}/{shard['name']}.index") as f:
                index = np.frombuffer(f.read(), INDEX)
            tokens = (index["size"].astype(np.int64) - 24) // shard["id_bytes"]
            starts = shard["before"] + np.cumsum(tokens) - tokens
            order = np.arange(len(index))
            if shuffle_seed is not None:
                np.random.default_rng((shuffle_seed, shard["shard"])).shuffle(order)
            with files.open_input_file(f"{path}/{shard['name']}.records") as records:
                rows, held = [], 0
                for i in order:
                    data = unframe(records.read_at(int(index["size"][i]), int(index["offset"][i])))
                    ids = np.frombuffer(data, f"<u{shard['id_bytes']}", offset=8).astype("<u4").tobytes()
                    rows.append((int.from_bytes(data[:8], "little", signed=True), int(starts[i]), ids))
                    held += len(ids)
                    if held > BATCH_BYTES or i == order[-1]:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                                         ["doc_id", "start", "ids"])
                        rows, held = [], 0

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")  # one row per shard
    shards = manifest.select("*", before.alias("before")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
    return shards.mapInArrow(read, "doc_id long, start long, ids binary").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
