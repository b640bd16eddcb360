"""Generic operators: as-of attribution, surrogate keys, upserts, running
averages and exact rounding, against hand-computed and brute-force answers."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from peoplestar.functions.columns import round_ratio
from peoplestar.operators.asof import FIRST_DAY, LAST_DAY, attribute_as_of, flatten
from peoplestar.operators.keys import with_surrogate_key
from peoplestar.operators.scan import running_average
from peoplestar.operators.upsert import upsert_dimension

from .builders import D, rows_of

VERSIONS = "k long, vk long, effective_start_date date, effective_end_date date, is_current int"


def _asof(spark, versions, events, **kw):
    v = spark.createDataFrame(versions, VERSIONS)
    e = spark.createDataFrame(events, "eid long, k long, d date")
    out = attribute_as_of(e, v, event_id="eid", key="k", event_date="d", version_key="vk", **kw)
    return rows_of(out, "eid", "vk")


def test_as_of_picks_valid_version_and_falls_back_to_current(spark):
    versions = [(1, 1, D("2023-01-01"), D("2024-12-31"), 0), (1, 2, D("2025-01-01"), None, 1)]
    events = [(10, 1, D("2024-06-01")), (11, 1, D("2025-06-01")), (12, 1, D("2020-01-01")), (13, 2, D("2024-01-01"))]
    assert _asof(spark, versions, events) == [(10, 1), (11, 2), (12, 2)]


def test_as_of_null_start_never_matches_unless_open(spark):
    versions = [(1, 1, None, D("2024-12-31"), 0), (1, 2, D("2025-01-01"), None, 1)]
    events = [(10, 1, D("2024-06-01"))]
    assert _asof(spark, versions, events) == [(10, 2)]
    assert _asof(spark, versions, events, null_start_open=True) == [(10, 1)]


def test_as_of_overlap_takes_highest_key_and_current_mode(spark):
    versions = [(1, 1, D("2023-01-01"), None, 0), (1, 2, D("2023-06-01"), D("2023-12-31"), 0),
                (1, 3, D("2024-01-01"), None, 1)]
    events = [(10, 1, D("2023-07-01"))]
    assert _asof(spark, versions, events) == [(10, 2)]
    assert _asof(spark, versions, events, mode="current") == [(10, 3)]


def test_flattened_spans_name_the_highest_rank_of_every_day():
    rng = random.Random(9)
    for _ in range(300):
        spans = sorted((rng.choice([FIRST_DAY, rng.randint(0, 30)]), rng.choice([LAST_DAY, rng.randint(0, 40)]), rank) for rank in range(rng.randint(0, 8)))
        spans = [s for s in spans if s[0] <= s[1]]
        line = list(flatten(spans))
        assert [day for day, _ in line] == sorted({day for day, _ in line})
        for day in (FIRST_DAY, *range(-1, 42), LAST_DAY):
            expected = max((rank for start, end, rank in spans if start <= day <= end), default=None)
            assert next((rank for since, rank in reversed(line) if since <= day), None) == expected


def test_many_versions_and_events_of_one_key(spark):
    day = D("2000-01-01").toordinal()
    versions = spark.range(10_000).selectExpr("1L AS k", "id + 1 AS vk", "date_add(DATE'2000-01-01', CAST(id AS int)) AS effective_start_date",
                                              "date_add(DATE'2000-01-01', CAST(id + 5 AS int)) AS effective_end_date", "CAST(id = 9999 AS int) AS is_current")
    events = spark.range(10_000).selectExpr("id AS eid", "1L AS k", "date_add(DATE'2000-01-01', CAST(id AS int)) AS d")
    found = attribute_as_of(events, versions, event_id="eid", key="k", event_date="d", version_key="vk").collect()
    assert len(found) == 10_000 and all(r["vk"] == r["d"].toordinal() - day + 1 for r in found)


def test_surrogate_keys_are_dense_ordered_and_start_after_base(spark):
    rng = random.Random(3)
    values = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(values, "a int, b int")
    out = with_surrogate_key(df, ["a", "b"], "key", 100, partitions=7)
    got = [(r["a"], r["b"], r["key"]) for r in out.orderBy("key").collect()]
    assert [k for _, _, k in got] == list(range(101, 601))
    assert [(a, b) for a, b, _ in got] == sorted(values)


def test_upsert_keeps_keys_overwrites_and_appends(spark):
    existing = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], "sk long, id int, name string")
    source = spark.createDataFrame([(20, None), (40, "d"), (10, "A")], "id int, name string")
    out = upsert_dimension(source, ["id"], "sk", ["name"], existing)
    assert rows_of(out, "sk", "id", "name") == [(1, 10, "A"), (2, 20, None), (3, 30, "c"), (4, 40, "d")]


def _exact(num: int, den: int, k: int) -> float | None:
    if den == 0:
        return None
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
    return float(q)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1, 8, 2), (-1, 8, 2), (5, 2, 0), (-5, 2, 0), (2675, 1000, 2), (1, 3, 3), (7, 0, 1),
             (123456789012, 7, 2), (-2, 3, 1), (1, 200, 2)]
    df = spark.createDataFrame(cases, "n long, d long, k int")
    for k in sorted({c[2] for c in cases}):
        got = {(r["n"], r["d"]): r["v"] for r in
               df.where(F.col("k") == k).select("n", "d", round_ratio("n", "d", k).alias("v")).collect()}
        for n, d, kk in cases:
            if kk == k:
                assert got[(n, d)] == _exact(n, d, k), (n, d, k)


def test_running_average_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, rng.randint(1000, 1050)])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, v int")
    out = running_average(df, "v", [F.col("v").asc_nulls_first(), F.col("id").asc()], partitions=5)
    got = {r["id"]: (r["position"], r["running_average"]) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    s = c = 0
    for pos, (i, v) in enumerate(ordered, start=1):
        if v is not None:
            s, c = s + v, c + 1
        assert got[i] == (pos, _exact(s, c, 2) if c else None)


def test_partition_keys_are_dense_and_follow_local_order(spark):
    from peoplestar.operators.keys import with_partition_keys
    df = spark.range(0, 300).select((F.col("id") % 7).alias("g"), F.col("id")).repartition(5, "g") \
        .sortWithinPartitions("g", "id")
    rows = with_partition_keys(df, "k", start_after=10).collect()
    keys = sorted(r["k"] for r in rows)
    assert keys == list(range(11, 311))
    by_group = {}
    for r in sorted(rows, key=lambda r: r["k"]):
        by_group.setdefault(r["g"], []).append(r["id"])
    assert all(ids == sorted(ids) for ids in by_group.values())


def test_number_within_groups_matches_brute_force(spark):
    from peoplestar.operators.keys import number_within_groups
    rng = random.Random(5)
    # one group holds most rows, with many equal values
    rows = [(rng.choice(["a"] * 8 + ["b", None]), rng.choice([None, 1, 2, 2, 2, 3]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    out = number_within_groups(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], "pos", "rnk", ["v"])
    got = {r["id"]: (r["pos"], r["rnk"]) for r in out.collect()}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for p, (_, v, i) in enumerate(members, start=1):
            higher = sum(1 for _, w, _ in members if w is not None and (v is None or w > v))
            ties_before = sum(1 for _, w, _ in members if w is None) if v is None else 0
            expected_rank = higher + 1 if v is not None else len(members) - ties_before + 1
            assert got[i] == (p, expected_rank)
