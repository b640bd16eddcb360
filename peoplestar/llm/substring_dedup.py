"""Remove passages that already occur earlier in the corpus, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
(in a document of smaller id, or earlier in the same one). The strings are found
with a run-length index, built for many small parts of the corpus at once:

1. The window of ``length`` bytes at each position has an anchor, its 16 bytes of
   least hash. Equal windows have equal anchors, so text is cut into segments of
   windows with the same anchor, and only anchors seen twice are followed up.
2. The segments of such anchors are brought together by anchor and indexed in
   batches: a Burrows-Wheeler transform in runs, with the match lengths sampled
   at run ends. Within a run, the match of the position before is one longer, so
   streaming over the text from the samples gives all matching statistics.
3. Windows that match over their whole length form classes; all but the earliest
   of each class are marked, and each document's marks are cut out.

Defined cases: NULL and empty texts lose nothing; texts shorter than ``length``
neither; a NULL id comes first; rows with equal or NULL ids are documents of
their own, in an order that is fixed by their text; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import numbered, whole

ANCHOR = 16
#: Bytes of segments indexed together; a task holds a few times as much.
INDEX_BYTES = 1 << 19


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each segment of ``text``.

    40 bits of the hash are kept: other anchors that share them only meet in the index for nothing."""
    if len(text) < length:
        return (np.empty(0, np.uint64),) * 3
    raw = np.frombuffer(text + bytes(8), np.uint8)
    eight = np.ndarray(len(text) - 7 + 1, "<u8", raw, strides=(1,))
    anchors = _mix(eight[:len(text) - ANCHOR + 1] ^ _mix(eight[8:len(text) - ANCHOR + 9]))
    # the least hash within reach, then its place, in one number; reach doubles up to the window
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    reach, width = 1, length - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return anchors[place[starts]] & np.uint64(0xFFFFFFFFFF), starts, np.diff(np.append(starts, len(place)))


def suffix_order(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Start of every suffix in lexicographic order, and (length, ranks of the suffixes by as many
    symbols) for doubling lengths. A suffix ends with its segment, ``left`` symbols on; equal ones
    keep their order."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        ahead = np.append(text[k:], np.zeros(k, text.dtype)).astype(np.uint64)
        key = (key << np.uint64(9)) | np.where(left > k, ahead, np.uint64(0))
    order, open_, known, levels = np.argsort(key), np.arange(n), 7, []
    key, ranks = key[order], np.zeros(n, np.uint64)
    while True:
        # `open_` are the places in the order whose suffixes were sorted again, by `key`; a rank is the first place of equal ones, from 1
        new = np.append(True, key[1:] != key[:-1])
        ranks[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0)).astype(np.uint64) + np.uint64(1)
        levels.append((known, ranks.copy()))
        open_ = open_[~(new & np.append(new[1:], True))]
        if not len(open_):
            return order, levels
        again = order[open_]
        if known >= left.max():
            order[open_] = again[np.argsort((ranks[again] << np.uint64(32)) | again.astype(np.uint64))]
            return order, levels
        ahead = np.where(left[again] > known, ranks[np.minimum(again + known, n - 1)], np.uint64(0))
        key = (ranks[again] << np.uint64(32)) | ahead
        by_key = np.argsort(key)
        order[open_], key = again[by_key], key[by_key]
        known *= 2


def repeats(parts: list[bytes], length: int) -> np.ndarray:
    """For each byte of the ``parts`` laid end to end: does a string of ``length`` bytes start
    there, within its part, that also starts earlier?"""
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.uint16) + 1
    text[ends - 1] = 0
    left = np.repeat(ends, sizes) - np.arange(len(text))  # symbols to the end of the part, its end mark included
    order, levels = suffix_order(text, left)
    # the transform, in runs of equal symbols; an end mark is always a run of its own
    before = text[order - 1]
    head = np.append(True, (before[1:] != before[:-1]) | (before[1:] == 0))
    at, other = order[head][1:], order[np.flatnonzero(head)[1:] - 1]
    # match lengths at the run ends: by ranks in falling steps, then symbol by symbol; neither part's end mark counts
    most, sampled = np.minimum(left[at], left[other]) - 1, np.zeros(len(at), np.int64)
    for step, ranks in [*reversed(levels), *[(1, text)] * 6]:
        same = (sampled < most) & (ranks[np.minimum(at + sampled, len(text) - 1)] == ranks[np.minimum(other + sampled, len(text) - 1)])
        sampled[same] += step
    sampled = np.minimum(sampled, most)
    # Samples belong to suffixes; the one before a suffix inside a run matches one symbol more.
    reach = np.full(len(text), -1, np.int64)
    reach[at] = at + sampled
    reach[order[0]] = order[0]
    match = np.maximum.accumulate(reach) - np.arange(len(text))
    # classes of suffixes that share `length` symbols are neighbours in the order
    opens = np.flatnonzero(np.append(True, match[order[1:]] < length))
    first = np.minimum.reduceat(order, opens)
    marked = np.zeros(len(text), bool)
    marked[order] = np.repeat(first, np.diff(np.append(opens, len(order)))) != order
    return np.delete(marked & (left > length), ends - 1)


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = [segments(t.as_py().encode(), length)[0] for t in part.column(1)]
                sizes = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), sizes)), pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                     pa.array(np.concatenate(keys).view(np.int64))], ["row_id", "segment", "anchor"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(start, 500).to_pylist():
                    text, wanted = row["text"].encode(), row["segments"]
                    rows += [(anchor, row["row_id"], first, text[first:first + windows + length - 1])
                             for anchor, first, windows in zip(*(c[wanted].tolist() for c in segments(text, length)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["anchor", "row_id", "first", "part"])
    return run


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int32(), pa.int32()))],
                                      ["row_id", "start", "end"])


def _indexed(parts: list[tuple], length: int) -> list[tuple]:
    """Spans of ``parts`` (document, first byte, bytes) that an earlier part holds."""
    found, at, spans = repeats([part for *_, part in parts], length), 0, []
    for row_id, first, part in parts:
        own = np.flatnonzero(found[at:at + len(part)])
        at += len(part)
        if len(own):
            breaks = np.flatnonzero(np.diff(own) > 1)
            spans += [(row_id, first + int(a), first + int(b) + length)
                      for a, b in zip(own[np.append(0, breaks + 1)], own[np.append(breaks, len(own) - 1)])]
    return spans


def _mark(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen, waiting, held = None, {}, [], 0
        for batch in batches:
            spans = []
            for own, row_id, first, part in zip(*(c.to_pylist() for c in batch.columns)):
                if own != anchor:
                    # a segment that is the only one of its anchor has nothing to match
                    if len(seen) > 1:
                        waiting += [(*where, text) for text, where in seen.items()]
                        held += sum(map(len, seen))
                    if held > INDEX_BYTES:
                        spans += _indexed(waiting, length)
                        waiting, held = [], 0
                    anchor, seen = own, {}
                if part in seen:  # repeats a segment as a whole
                    spans.append((row_id, first, first + len(part)))
                else:
                    seen[part] = row_id, first
            yield _spans(spans)
        waiting += [(*where, text) for text, where in seen.items()]
        if waiting:
            yield _spans(_indexed(waiting, length))
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text, kept, at, merged = row["text"].encode(), [], 0, []
            for s in sorted((s["start"], s["end"]) for s in row["spans"] or []):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append(list(s))
            for start, end in merged:
                kept.append(text[at:start])
                at = end
            kept = b"".join([*kept, text[at:]])
            out.append((row["doc_id"], len(text), kept, [{"start": a, "end": b} for a, b in merged]))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.list_(span)))],
                                         ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, the bytes ``kept`` and the spans ``removed`` of every document."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins below share one shuffle of the texts.
    texts = numbered(docs.select("doc_id", "text")).select("row_id", "row.doc_id", whole("row.text").alias("text"))
    anchors = texts.select("row_id", "text").mapInArrow(_anchors(length), "row_id long, segment int, anchor long").repartition(n, "anchor")
    twice = anchors.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("count > 1")
    # Lists are made after the shuffle: before it they would hold one entry each, and take more room than plain rows.
    wanted = twice.select("row_id", "segment").repartition("row_id").groupBy("row_id").agg(F.collect_list("segment").alias("segments"))
    parts = texts.join(wanted, "row_id").mapInArrow(_cut(length), "anchor long, row_id long, first int, part binary")
    spans = (parts.repartition(n, "anchor").sortWithinPartitions("anchor", "row_id", "first")
             .mapInArrow(_mark(length), "row_id long, start int, end int"))
    found = spans.repartition("row_id").groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(found, "row_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")
