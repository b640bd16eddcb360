"""Mix document sources to target weights.

A document may belong to several sources (``sources``, an array). Documents
with the same membership pattern are interchangeable for the quotas, so Spark
aggregates their words by pattern, and a min-cost flow over that small network
decides how many words each pattern gives to each source. Repeating a document
costs more with every pass, so the flow repeats text only when fresh text has
run out. The documents of a partly used pass are then chosen by a seeded hash.

Defined cases: NULL texts have no words and are never repeated; NULL or empty
memberships form the source NULL, ordered last; repeated rows and rows without
an id are documents of their own, each chosen by itself; an empty table gives an
empty mix.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .text import numbered, whole, words

#: Plans of at most so many patterns are held by every executor; a longer one is joined by shuffle.
BROADCAST_PATTERNS = 100_000


def capped_targets(sizes: dict, weights: tuple[int, ...], total: int, max_passes: int) -> dict:
    """Share ``total`` words by weight (repeating over the sources in code point
    order, NULL last). No target exceeds ``max_passes`` times its source; what
    is cut off is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    open_, targets = {s: weights[i % len(weights)] for i, s in enumerate(order)}, {}
    while open_:
        left, parts = total - sum(targets.values()), sum(open_.values())
        full = [s for s, w in open_.items() if left * w / parts > max_passes * sizes[s]]
        if not full:
            return targets | {s: left * w / parts for s, w in open_.items()}
        targets |= {s: float(max_passes * sizes[s]) for s in full}
        open_ = {s: w for s, w in open_.items() if s not in targets}
    return targets


def min_cost_flow(arcs: list[tuple], start, end) -> list[int]:
    """Flow on each (from, to, capacity, cost) arc of a maximal flow of least
    cost, by successive shortest paths."""
    to, room, cost, out = [], [], [], defaultdict(list)
    for a, b, capacity, price in arcs:  # arc 2i and its reverse 2i + 1
        for x, y, c, w in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(w)
    while True:
        best, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] and best[x] + cost[e] < best.get(to[e], float("inf")):
                    best[to[e]], via[to[e]] = best[x] + cost[e], e
                    queue.append(to[e])
        if end not in via:
            return [room[2 * i + 1] for i in range(len(arcs))]
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = to[via[x] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def words_by_pattern(patterns: dict[tuple, int], targets: dict, max_passes: int) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources reach their targets;
    each pass over a pattern costs more than the one before."""
    arcs = [("start", ("from", p), n, k) for p, n in patterns.items() for k in range(max_passes)]
    n_passes = len(arcs)
    arcs += [(("from", p), ("to", s), max_passes * n, 0) for p, n in patterns.items() for s in p]
    arcs += [(("to", s), "end", round(t), 0) for s, t in targets.items()]
    used = defaultdict(int)
    for (_, (_, pattern), _, _), flow in zip(arcs[:n_passes], min_cost_flow(arcs, "start", "end")):
        used[pattern] += flow
    return used


def _planned(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), *, sources: Column | None = None, max_passes: int = 3,
             seed: int = 42) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], DataFrame]:
    """The size of every document, a function that adds ``times``, ``source_size`` and
    ``target`` to rows with a ``key`` and a ``draw``, and the packed documents with these two."""
    member = F.array_sort(F.array_distinct(F.array("source") if sources is None else sources))
    none = F.array(F.lit(None).cast("string"))
    pattern = F.when(F.size(member) > 0, member).otherwise(none)
    # A text key, since joins do not match NULL sources.
    placed = numbered(docs, pattern=pattern, key=F.to_json(F.struct(pattern.alias("pattern"))))
    placed = placed.withColumn("draw", F.xxhash64(F.lit(seed), "row_id"))
    sized = reliable_checkpoint(placed.select("row.doc_id", "pattern", F.size(words(whole("row.text"))).cast("long").alias("size"), "key", "draw"))

    # One row per combination of sources that occurs, however many documents there are.
    rows = sized.groupBy("key").agg(F.first("pattern").alias("pattern"), F.sum("size").alias("size")).collect()
    patterns = {tuple(r["pattern"]): r["size"] for r in rows}
    sizes = defaultdict(int)
    for p, n in patterns.items():
        for s in p:
            sizes[s] += n
    targets = capped_targets(sizes, weights, sum(patterns.values()), max_passes)
    used = words_by_pattern(patterns, targets, max_passes)
    plan = docs.sparkSession.createDataFrame(
        [(r["key"], sizes[r["pattern"][0]], float(targets[r["pattern"][0]]),
          *divmod(used[tuple(r["pattern"])], max(r["size"], 1))) for r in rows],
        "key string, source_size long, target double, passes long, rest long")
    small = F.broadcast if len(rows) <= BROADCAST_PATTERNS else lambda df: df

    # The last pass uses the documents of the lowest draws. The 65,536 ranges of the draw are
    # summed first, so that only the range that the quota cuts is ordered document by document.
    by_range = (sized.groupBy("key", F.shiftright("draw", 48).alias("range")).agg(F.sum("size").alias("words"))
                .join(small(plan.select("key", "rest")), "key")
                .select("*", F.sum("words").over(Window.partitionBy("key").orderBy("range")).alias("upto")))
    cut = by_range.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
    cut = cut.select("key", "range", "rest", (F.col("upto") - F.col("words")).alias("before"))
    inside = (sized.join(small(cut), "key").where(F.shiftright("draw", 48) == F.col("range"))
              .select("*", F.sum("size").over(Window.partitionBy("key").orderBy("draw")).alias("upto")))
    near = F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("rest")
    last = inside.groupBy("key").agg(F.coalesce(F.max(F.when(near, F.col("draw"))),
                                                F.shiftleft(F.first("range"), 48) - 1).alias("last_draw"))
    times = F.col("passes") + F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return sized, lambda df: df.join(small(plan), "key").join(small(last), "key", "left").withColumn("times", times), placed


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), **options) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, how many ``times`` the
    mix uses it, and the ``source_size`` and ``target`` of its first source.

    ``sources`` is an array column; by default the document's one ``source``."""
    sized, with_times, _ = _planned(docs, weights, **options)
    return with_times(sized).select("doc_id", "size", "source_size", "target", "times")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), **options) -> DataFrame:
    """The mix itself: each document as often as it is used, with its columns as they were."""
    _, with_times, placed = _planned(docs, weights, **options)
    used = with_times(placed.select("row", "key", "draw")).where("times > 0")
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
