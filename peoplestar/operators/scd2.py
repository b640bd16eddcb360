"""Slowly changing dimension (type 2) operators, set-based.

``apply_partial_updates`` applies many updates per key in one pass, exactly as
if they had been applied one at a time in arrival order:

* the state after update *i* is, per attribute, the last non-NULL value among
  the current version and updates 1..i (NULL means "not changing");
* update *i* is real when some non-NULL value differs, null-safely, from the
  state before it; no-ops vanish without affecting later steps;
* real update *m* starts on ``max(date_m, start_{m-1} + 1)``; unrolled, that
  is ``m + max over j <= m of (date_j - j)`` with the old start as ``j = 0``
  (left out when NULL), a running maximum;
* every version ends the day before the next one starts; the last is open.

Every step is a prefix scan (last non-NULL value, running count, running
maximum) per key, all over one shuffle of the rows by key. A single key may own a
large share of all updates: keys with more than ``chunk_rows`` updates (found by one
partial aggregation, at most total / ``chunk_rows``) are cut into arrival-ordered
chunks of about that many. Chunks are scanned in parallel, and chunk summaries (one
row per chunk) give every chunk the carry-in of the chunks before it and the first
start of the chunk after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"

_PID = "_chunk"
_BEFORE = (Window.unboundedPreceding, -1)


def apply_partial_updates(current: DataFrame, updates: DataFrame, *, key: str, seq: str, date: str,
                          tracked: list[str], as_of: str, carry: list[str] | None = None,
                          start: str = START, chunk_rows: int = 100_000) -> DataFrame:
    """Versions of every key that received at least one real update.

    ``current``: one row per key with ``key``, ``tracked``, ``carry`` and
    ``start``. ``updates``: ``key``, ``seq`` (arrival order, unique), ``date``
    (NULL = ``as_of``) and ``tracked`` (NULL = unchanged); unknown keys must
    already be removed. Output: ``key``, ``version_no`` (1 = the old current
    version, now closed), tracked and carried columns, start, end,
    ``is_current`` and ``opened_by`` (the ``seq`` that opened the version).
    """
    carry = [c for c in (carry or []) if c not in tracked]
    scanned = tracked + carry
    as_of_day = F.to_date(F.lit(as_of))
    lowest = F.lit(-(2 ** 63)).cast("long")
    base = current.select(key, F.lit(0).alias("_kind"), lowest.alias("_o"), F.lit(None).cast("long").alias("_seq"),
                          F.col(start).alias("_date"), *[F.col(a).alias(f"_in_{a}") for a in scanned])
    ups = updates.select(key, F.lit(1).alias("_kind"), F.col(seq).cast("long").alias("_o"),
                         F.col(seq).cast("long").alias("_seq"), F.coalesce(F.col(date), as_of_day).alias("_date"),
                         *[F.col(a).alias(f"_in_{a}") for a in tracked],
                         *[F.lit(None).alias(f"_in_{c}") for c in carry])
    # The inputs are read once: every later branch scans this materialised copy.
    rows = reliable_checkpoint(base.unionByName(ups))
    # Keys with more than chunk_rows updates: at most total / chunk_rows of them.
    hot = reliable_checkpoint(
        rows.where(F.col("_kind") == 1).groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_lo"), F.max("_o").alias("_hi"))
        .where(F.col("_n") > chunk_rows)
        .withColumn("_pieces", F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("long")))
    columns = [key, (F.col("_m") + 1).cast("int").alias("version_no"), *tracked, *carry, start, END, CURRENT,
               F.col("_seq").alias("opened_by")]
    if hot.isEmpty():
        return _dated(_real(rows, [key], tracked, carry), [key], start).select(*columns)
    whole = _dated(_real(rows.join(F.broadcast(hot.select(key)), key, "left_anti"), [key], tracked, carry), [key], start)
    return whole.select(*columns).unionByName(_in_chunks(rows, hot, key, tracked, carry, start).select(*columns))


def _real(rows: DataFrame, chunk: list[str], tracked: list[str], carry: list[str]) -> DataFrame:
    """The rows that change something, with the state after each and their ``_rank`` in the
    ``chunk``. ``_ci_`` columns, where there are any, hold the state before the chunk."""
    order = Window.partitionBy(*chunk).orderBy("_o")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [c for c in rows.columns if c.startswith("_ci_")]
    before = lambda a: F.col(f"_ci_{a}") if carried else F.lit(None)
    state = rows.select(
        *chunk, "_kind", "_o", "_seq", "_date", *[f"_in_{a}" for a in tracked], *carried,
        *[F.coalesce(F.last(f"_in_{a}", ignorenulls=True).over(upto), before(a)).alias(a) for a in tracked + carry],
        (F.row_number().over(order) == 1).alias("_first"))
    real = F.col("_kind") == 0
    for a in tracked:
        was = F.when(F.col("_first"), before(a)).otherwise(F.lag(a).over(order))
        real = real | (F.col(f"_in_{a}").isNotNull() & ~F.col(f"_in_{a}").eqNullSafe(was))
    kept = state.withColumn("_keep", real).where("_keep").select(*chunk, "_kind", "_o", "_seq", "_date", *tracked, *carry)
    return kept.withColumn("_rank", F.row_number().over(order))


def _dated(kept: DataFrame, chunk: list[str], start: str) -> DataFrame:
    """The rows of keys with a real update, with their number ``_m`` (0 = the old version) and dates.
    ``_ck``, ``_cr`` and ``_next_start``, where there are any, are what the other chunks add."""
    order = Window.partitionBy(*chunk).orderBy("_o")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runmax = F.max(F.unix_date("_date") - F.col("_rank")).over(upto) + 1
    m, following = F.col("_rank") - 1, F.lead(start).over(order)
    if "_ck" in kept.columns:
        m, runmax = F.col("_ck") + m, F.greatest(F.col("_cr"), runmax - F.col("_ck"))
        following = F.coalesce(following, F.date_from_unix_date(F.col("_next_start")))
    begin = F.when(F.col("_kind") == 0, F.col("_date")).otherwise(F.date_from_unix_date((m + runmax).cast("int")))
    out = kept.withColumn("_m", m).withColumn(start, begin).withColumn("_following", following)
    return (out.where("_m > 0 OR _following IS NOT NULL")
            .withColumn(END, F.date_sub("_following", 1)).withColumn(CURRENT, F.when(F.col("_following").isNull(), 1).otherwise(0)))


def _in_chunks(rows: DataFrame, hot: DataFrame, key: str, tracked: list[str], carry: list[str], start: str) -> DataFrame:
    """The dated rows of the ``hot`` keys. Their current version is chunk 0 and their
    updates are cut into contiguous arrival ranges 1..pieces."""
    share = (F.col("_o") - F.col("_lo")).cast("double") / (F.col("_hi") - F.col("_lo") + 1).cast("double")
    piece = F.floor(share * F.col("_pieces")).cast("long") + 1
    ranged = (rows.join(F.broadcast(hot), key)
              .withColumn(_PID, F.when(F.col("_kind") == 1, piece).otherwise(F.lit(0).cast("long")))
              .drop("_n", "_lo", "_hi", "_pieces"))
    chunk, per_key = [_PID, key], Window.partitionBy(key).orderBy(_PID)

    # 1. The state before each chunk: the last non-NULL value per attribute of earlier ones.
    last_in_chunk = ranged.groupBy(*chunk).agg(
        *[F.max_by(f"_in_{a}", F.when(F.col(f"_in_{a}").isNotNull(), F.col("_o"))).alias(f"_cl_{a}") for a in tracked + carry])
    state = last_in_chunk.select(
        *chunk, *[F.last(f"_cl_{a}", ignorenulls=True).over(per_key.rowsBetween(*_BEFORE)).alias(f"_ci_{a}") for a in tracked + carry])
    # Both the chunk summaries and the final pass read the kept rows: materialise them once.
    kept = reliable_checkpoint(_real(ranged.join(F.broadcast(state), chunk), chunk, tracked, carry))

    # 2. What each chunk's numbers and starts take from the others: running count and running max of (date - m).
    summary = kept.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_kc"), F.max(F.unix_date("_date") - F.col("_rank")).alias("_ms"), F.min_by("_date", "_o").alias("_fd"))
    summary = summary.withColumn("_ck", F.coalesce(F.sum("_kc").over(per_key.rowsBetween(*_BEFORE)), F.lit(0)))
    summary = summary.withColumn("_cr", F.max(F.col("_ms") - F.col("_ck") + 1).over(per_key.rowsBetween(*_BEFORE)))
    summary = summary.withColumn("_first_start", F.col("_ck") + F.greatest(F.col("_cr"), F.unix_date("_fd") - F.col("_ck")))
    following = F.first("_first_start", ignorenulls=True).over(per_key.rowsBetween(1, Window.unboundedFollowing))
    return _dated(kept.join(F.broadcast(summary.select(*chunk, "_ck", "_cr", following.alias("_next_start"))), chunk), chunk, start)


def refresh_from_snapshot(versions: DataFrame, snapshot: DataFrame, *, key: str, version_key: str,
                          tracked: list[str], as_of: str, start: str = START) -> tuple[DataFrame, DataFrame]:
    """Compare a full snapshot with the current versions.

    Unchanged keys keep their versions; a changed key's current version closes
    the day before the new one opens (on ``as_of``, or old start + 1 day when
    ``as_of`` is not after it); keys new to the dimension get one open
    version from ``as_of``; keys absent from the snapshot are left alone.
    Returns (new_version_rows, changed_flags) where the first holds every
    version after the refresh without keys for new rows (``version_key`` NULL)
    and the second one row per snapshot key with ``change`` in
    new / changed / unchanged.
    """
    as_of_day = F.to_date(F.lit(as_of))
    cur = versions.where(F.col(CURRENT) == 1).select(
        key, version_key, F.col(start).alias("_old_start"), *[F.col(a).alias(f"_old_{a}") for a in tracked])
    known = versions.select(key).distinct().withColumn("_known", F.lit(True))
    snap = snapshot.select(key, *tracked).withColumn("_in_snap", F.lit(True))
    same = F.lit(True)
    for a in tracked:
        same = same & F.col(a).eqNullSafe(F.col(f"_old_{a}"))
    cmp = (snap.join(cur, key, "left").join(known, key, "left")
           .withColumn("change", F.when(F.col(version_key).isNull(), F.lit("new"))
                       .when(same, F.lit("unchanged")).otherwise(F.lit("changed"))))
    cmp = cmp.withColumn("_new_start", F.when(F.col("_old_start").isNull() | (as_of_day > F.col("_old_start")),
                                              as_of_day).otherwise(F.date_add(F.col("_old_start"), 1)))
    changed = cmp.where(F.col("change") == "changed")
    # Versions: untouched rows, the closed former current rows, and new open rows.
    closing = changed.select(key, version_key, F.date_sub(F.col("_new_start"), 1).alias("_close_end"))
    kept = (versions.join(closing, [key, version_key], "left")
            .withColumn(END, F.when(F.col("_close_end").isNotNull(), F.col("_close_end")).otherwise(F.col(END)))
            .withColumn(CURRENT, F.when(F.col("_close_end").isNotNull(), 0).otherwise(F.col(CURRENT)))
            .drop("_close_end"))
    opened = (cmp.where(F.col("change").isin("new", "changed"))
              .select(key, *tracked,
                      F.when(F.col("change") == "new", as_of_day).otherwise(F.col("_new_start")).alias(start),
                      F.lit(None).cast("date").alias(END), F.lit(1).alias(CURRENT),
                      F.lit(None).cast("long").alias(version_key)))
    cols = [key, version_key, *tracked, start, END, CURRENT]
    result = kept.select(*cols).unionByName(opened.select(*cols))
    return result, cmp.select(key, "change")


def integrity_problems(versions: DataFrame, *, key: str, tie: str, start: str = START, end: str = END,
                       current: str = CURRENT) -> DataFrame:
    """Keys whose versions break the SCD2 rules, with a sorted array of problems:
    no_current, many_current, open_not_current, current_closed,
    end_before_start, overlap, null_start."""
    ordered = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first(), F.col(tie))
    nxt = F.lead(start).over(ordered)
    row = versions.select(
        key,
        (F.col(current) == 1).cast("int").alias("_cur"),
        (F.col(end).isNull() & (F.coalesce(F.col(current), F.lit(0)) != 1)).alias("_open_not_current"),
        ((F.col(current) == 1) & F.col(end).isNotNull()).alias("_current_closed"),
        F.coalesce(F.col(end) < F.col(start), F.lit(False)).alias("_end_before_start"),
        F.coalesce(nxt.isNotNull() & (F.col(end).isNull() | (F.col(end) >= nxt)), F.lit(False))
        .alias("_overlap"),
        F.col(start).isNull().alias("_null_start"))
    agg = row.groupBy(key).agg(
        F.sum("_cur").alias("_currents"),
        F.max(F.col("_open_not_current").cast("int")).alias("open_not_current"),
        F.max(F.col("_current_closed").cast("int")).alias("current_closed"),
        F.max(F.col("_end_before_start").cast("int")).alias("end_before_start"),
        F.max(F.col("_overlap").cast("int")).alias("overlap"),
        F.max(F.col("_null_start").cast("int")).alias("null_start"))
    checks: dict[str, Column] = {
        "current_closed": F.col("current_closed") == 1,
        "end_before_start": F.col("end_before_start") == 1,
        "many_current": F.col("_currents") > 1,
        "no_current": F.coalesce(F.col("_currents"), F.lit(0)) == 0,
        "null_start": F.col("null_start") == 1,
        "open_not_current": F.col("open_not_current") == 1,
        "overlap": F.col("overlap") == 1,
    }
    names = sorted(checks)
    problems = F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return agg.select(key, problems.alias("problems")).where(F.size("problems") > 0)
