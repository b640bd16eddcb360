"""As-of attribution of events to slowly changing versions.

An event (a review, an assignment, a date probe) belongs to the version of its
key that was valid on its date. Versions may overlap, leave gaps or lack a
start; each is a span with a rank, and the highest rank of a day counts.

Plan: the spans of each key are swept once in order of their starts and
flattened into a timeline, which names one version from each day on. Timeline
and events are then sorted together by key and date, and every event takes the
last entry before it. So the work grows with the number of versions plus the
number of events, also for a key that has very many of both.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stand for a span without a start or an end.
FIRST_DAY, LAST_DAY = -(1 << 40), 1 << 40


def flatten(spans: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int | None]]:
    """(day, rank) from each day on which the highest rank changes, of (start, end, rank)
    in order of their starts; the rank is None where no span covers the day."""
    active: list[tuple[int, int]] = []

    def changes() -> Iterator[tuple[int, int | None]]:
        for start, end, rank in itertools.chain(spans, [(LAST_DAY + 1, LAST_DAY, 0)]):
            while active and active[0][1] < start:
                day = active[0][1] + 1
                while active and active[0][1] < day:
                    heapq.heappop(active)
                yield day, -active[0][0] if active else None
            heapq.heappush(active, (-rank, end))
            yield start, -active[0][0]

    before = None
    for change in changes():
        if before and before[0] < change[0]:
            yield before  # the last one of its day
        before = change


def _flatten_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    found = ((key, day, rank) for key, group in itertools.groupby(rows, lambda row: row[0])
             for day, rank in flatten(row[1:] for row in group))
    while part := list(itertools.islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["key", "day", "rank"])


def timeline(spans: DataFrame) -> DataFrame:
    """``key``, ``day`` and the highest ``rank`` from that day on, for spans with ``key``,
    ``start`` and ``end`` (days since 1970, NULL where open) and ``rank``."""
    rows = spans.select(F.col("key").cast("long"), F.coalesce(F.col("start").cast("long"), F.lit(FIRST_DAY)).alias("start"),
                        F.coalesce(F.col("end").cast("long"), F.lit(LAST_DAY)).alias("end"), F.col("rank").cast("long"))
    rows = rows.where("start <= end").repartition("key").sortWithinPartitions("key", "start")
    return rows.mapInArrow(_flatten_keys, "key long, day long, rank long")


def attribute_by_timeline(events: DataFrame, line: DataFrame, *, key: str, event_date: str, rank: str) -> DataFrame:
    """``events`` (with a date) with the ``rank`` that their key's timeline names for the day;
    events of keys without a timeline are dropped."""
    rows = events.select(F.col(key).cast("long").alias("key"), F.unix_date(event_date).cast("long").alias("day"),
                         F.lit(None).cast("long").alias("rank"), F.struct(*events.columns).alias("event"))
    both = rows.unionByName(line, allowMissingColumns=True)
    upto = Window.partitionBy("key").orderBy("day", F.col("event").isNotNull())
    carried = F.last(F.when(F.col("event").isNull(), F.struct("rank")), ignorenulls=True).over(upto)
    found = both.withColumn("found", carried["rank"]).where("event IS NOT NULL AND found IS NOT NULL")
    return found.select("event.*", F.col("found").alias(rank))


def attribute_as_of(events: DataFrame, versions: DataFrame, *, event_id: str, key: str, event_date: str,
                    version_key: str = "employee_key", start: str = "effective_start_date",
                    end: str = "effective_end_date", current: str = "is_current",
                    mode: str = "as_of", null_start_open: bool = False,
                    keep_fallback_flag: bool = False) -> DataFrame:
    """Join each event to one version of its key: the one valid on its date with the highest
    ``version_key`` (a NULL start never matches unless ``null_start_open``), else the current
    one. Events without either, or without a date, are dropped. Version columns other than ``key`` must not
    clash with event columns."""
    if mode not in ("as_of", "current"):
        raise ValueError("mode must be 'as_of' or 'current'")
    v = versions.withColumnRenamed(key, "_v_key")
    if mode == "current":
        out = events.join(v.where(F.col(current) == 1), F.col(key) == F.col("_v_key"), "inner")
        return (out.withColumn("fallback", F.lit(False)) if keep_fallback_flag else out).drop("_v_key")

    def span(first: Column, last: Column, fallback: int) -> Column:
        # Even ranks are current versions on days on which none is valid.
        rank = F.col(version_key).cast("long") * 2 + F.lit(1 - fallback) - F.lit(fallback << 50)
        return F.struct(F.unix_date(first).alias("start"), F.unix_date(last).alias("end"), rank.alias("rank"))

    day = F.lit(None).cast("date")
    valid = F.when(F.lit(null_start_open) | F.col(start).isNotNull(), span(F.col(start), F.col(end), 0))
    spans = v.select(F.col("_v_key").alias("key"), F.explode(F.array_compact(F.array(
        valid, F.when(F.col(current) == 1, span(day, day, 1))))).alias("span")).select("key", "span.*")
    found = attribute_by_timeline(events.where(F.col(event_date).isNotNull()), timeline(spans), key=key, event_date=event_date, rank="_rank")
    fallback = F.col("_rank") % 2 == 0
    number = F.when(fallback, F.col("_rank") + F.lit(1 << 50)).otherwise(F.col("_rank") - 1) / 2
    found = found.withColumns({"fallback": fallback, "_number": number.cast("long")}).drop("_rank")
    out = found.join(v, (F.col(key) == F.col("_v_key")) & (F.col("_number") == F.col(version_key).cast("long")))
    return out.drop("_number", "_v_key", *([] if keep_fallback_flag else ["fallback"]))
