"""Operators checked against brute force on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from repdesk.operators import dedupe, joins
from repdesk.operators.graph import connected_components, resolve_chains
from repdesk.operators.ranking import lower_median, positions_in_groups
from repdesk.operators.sessions import gap_sessions
from repdesk.plans import baskets, documents
from repdesk.plans.common import distinct_lines


def test_positions_match_row_number(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = {r["id"]: r["pos"] for r in positions_in_groups(
        df, ["g"], [F.col("v").desc(), F.col("id")]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members, 1):
            want[r[2]] = i
    assert got == want


def test_positions_without_groups(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000).repartition(5)
    got = sorted((r["v"], r["pos"]) for r in positions_in_groups(df, [], [F.col("v")]).collect())
    assert [p for _, p in got] == list(range(1, 1001))


def test_lower_median_even_and_odd(spark):
    rows = [("x", v, i) for i, v in enumerate([5, 1, 3, 2])] + [("y", v, 10 + i) for i, v in enumerate([9, 7, 8])]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r["g"]: r["median"] for r in lower_median(df, ["g"], "v", "id").collect()}
    assert got == {"x": 2, "y": 8}


def _brute_sessions(events, gap):
    out = {}
    for key in {e[0] for e in events}:
        ev = sorted([e for e in events if e[0] == key], key=lambda e: (e[1], e[2]))
        sessions, prev = [], None
        for e in ev:
            if prev is None or (e[1] - prev).total_seconds() > gap:
                sessions.append([e])
            else:
                sessions[-1].append(e)
            prev = e[1]
        out[key] = [(s[0][1], s[-1][1], len(s)) for s in sessions]
    return out


def test_gap_sessions_cross_midnight_and_exact_gap(spark):
    base = dt.datetime(2025, 3, 1, 23, 0)
    # made-up activity times: a 30-minute gap continues, 30m01s splits, a
    # session runs across midnight, and two events share an instant
    offs = [0, 30 * 60, 60 * 60, 90 * 60 + 1, 100 * 60, 100 * 60, 10 * 3600]
    events = [(1, base + dt.timedelta(seconds=s), i) for i, s in enumerate(offs)]
    rnd = random.Random(3)
    for i in range(300):
        events.append((2, base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400)), 100 + i))
    df = spark.createDataFrame(events, "k long, ts timestamp, id int")
    got = gap_sessions(df, "k", "ts", "id", 30 * 60, {"n2": F.count(F.lit(1))})
    res = {}
    for r in got.orderBy("k", "session_no").collect():
        res.setdefault(r["k"], []).append((r["session_start"], r["session_end"], r["events"]))
        assert r["n2"] == r["events"]
    assert res == _brute_sessions(events, 30 * 60)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 300), f"t{rnd.randint(1, 250)}") for _ in range(500)]
    edges += [(i, f"chain{i // 2}") for i in range(400, 480)]  # long path
    edges += [(i, f"chain{(i + 1) // 2}") for i in range(400, 480)]
    df = spark.createDataFrame(edges, "member long, token string")
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    by_token = {}
    for m, t in edges:
        by_token.setdefault(t, []).append(m)
    pairs = [(ms[0], m) for ms in by_token.values() for m in ms]
    uf = _union_find(pairs)
    comp_min = {}
    for m, root in uf.items():
        comp_min[root] = min(comp_min.get(root, m), m)
    assert got == {m: comp_min[uf[m]] for m in uf}


def test_resolve_chains_with_loop_and_unknown(spark):
    # 1 -> 2 -> 3 -> 1 loops; 4 -> 1 enters it; 5 -> 99 leaves the known ids; 6 has none
    rows = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 99), (6, None)]
    df = spark.createDataFrame(rows, "id long, parent long")
    got = {r["id"]: (r["path"], r["stop"], r["loop_at"]) for r in resolve_chains(df, "id", "parent").collect()}
    assert got[1] == ([1, 2, 3], "loop", 0)
    assert got[4] == ([4, 1, 2, 3], "loop", 1)
    assert got[5] == ([5], "end", None)
    assert got[6] == ([6], "end", None)


def test_next_event_within_edges(spark):
    from repdesk.operators.asof import next_event_within
    base = dt.datetime(2025, 5, 1)
    h = dt.timedelta(hours=24)
    # made-up leads and purchases: same instant, exactly at the horizon,
    # just past it, and a purchase only in the following time bucket
    left = [(1, "a", base), (2, "a", base + dt.timedelta(hours=1)), (3, "b", base),
            (4, "c", base), (5, "d", base + dt.timedelta(hours=23)), (6, None, base)]
    right = [("a", base), ("b", base + h), ("c", base + h + dt.timedelta(microseconds=1)),
             ("d", base + dt.timedelta(hours=30)), ("d", base + dt.timedelta(hours=70))]
    rnd = random.Random(9)
    for i in range(200):
        k = rnd.choice("efg")
        left.append((100 + i, k, base + dt.timedelta(minutes=rnd.randint(0, 10000))))
    for i in range(150):
        right.append((rnd.choice("efg"), base + dt.timedelta(minutes=rnd.randint(0, 10000))))
    L = spark.createDataFrame(left, "id int, k string, t timestamp")
    R = spark.createDataFrame(right, "k string, t2 timestamp")
    got = {r["id"]: r["next_at"] for r in next_event_within(L, R, "k", "t", "t2", int(h.total_seconds() * 1e6)).collect()}
    want = {}
    for i, k, t in left:
        c = [t2 for k2, t2 in right if k2 == k and t <= t2 <= t + h]
        want[i] = min(c) if c else None
    assert got == want


def test_next_event_after_ties(spark):
    from repdesk.operators.asof import next_event_after
    base = dt.datetime(2025, 6, 1, 9)
    h = dt.timedelta(hours=72)
    rnd = random.Random(11)
    # made-up activities: several share instants, some sit exactly 72 hours apart
    ev = []
    for i in range(300):
        k = rnd.choice([1, 2, 3])
        t = base + dt.timedelta(hours=rnd.choice([0, 1, 72, 73]) + rnd.randint(0, 200))
        ev.append((k, t, i, rnd.randint(1, 5)))
    ev.append((4, base, 1000, 1))
    ev.append((4, base + h, 1001, 2))
    ev.append((4, base + h, 999, 3))
    df = spark.createDataFrame(ev, "k long, t timestamp, id long, rep long")
    got = {r["id"]: (r["n"]["id"] if r["n"] else None) for r in next_event_after(
        df.select("id", "k", "t"), df, "k", "t", "t", int(h.total_seconds() * 1e6), ["id"], "id", "n").collect()}
    want = {}
    for k, t, i, _ in ev:
        c = sorted((t2, i2) for k2, t2, i2, _ in ev if k2 == k and t < t2 <= t + h)
        want[i] = c[0][1] if c else None
    assert got == want


def test_prev_event_any_across_buckets(spark):
    from repdesk.operators.asof import prev_event_any
    base = dt.datetime(2025, 1, 1)
    rnd = random.Random(13)
    # made-up versions and documents; versions can be far older than the
    # document, share instants, and some documents precede every version
    right = [(rnd.choice([1, 2, 3]), base + dt.timedelta(hours=rnd.randint(0, 2000)), i, f"s{i}")
             for i in range(120)]
    right += [(4, base, 5000, "x"), (4, base, 5001, "y")]
    left = [(100 + i, rnd.choice([1, 2, 3, 4, 5]), base + dt.timedelta(hours=rnd.randint(-100, 2500)))
            for i in range(300)]
    R = spark.createDataFrame(right, "k long, ts timestamp, lsn long, seg string")
    L = spark.createDataFrame(left, "id long, k long, t timestamp")
    got = {r["id"]: (r["p"]["seg"] if r["p"] else None)
           for r in prev_event_any(L, R, "k", "t", "ts", ["seg"], "lsn",
                                   bucket_us=50 * 3_600_000_000, out="p").collect()}
    want = {}
    for i, k, t in left:
        c = sorted((ts, lsn, s) for k2, ts, lsn, s in right if k2 == k and ts <= t)
        want[i] = c[-1][2] if c else None
    assert got == want


def test_bounded_broadcast_falls_back(spark, capsys):
    from repdesk.operators.joins import bounded_broadcast, has_at_most
    small, big = spark.range(10), spark.range(1000)
    assert has_at_most(small, 10) and not has_at_most(big, 999)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(5000).withColumnRenamed("id", "k")
        for side, hinted in ((small, True), (big, False)):
            capsys.readouterr()
            fact.join(bounded_broadcast(side.withColumnRenamed("id", "k"), 100), "k").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == hinted
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_values_with_hot_and_null_keys(spark, how):
    """One key with a third of the rows, many rare ones, some without a value, and nulls."""
    keys = [7] * 1500 + list(range(100, 3000)) + [None] * 5
    rows = spark.createDataFrame(list(enumerate(keys)), "i int, k int")
    values = spark.createDataFrame([(k, f"v{k}") for k in (7, *range(100, 3000, 2))], "k int, v string")
    found = {(r.i, r.k, r.v) for r in joins.join_values(rows, values, "k", how).collect()}
    held = {k for k in keys if k == 7 or k and k % 2 == 0}
    assert found == {(i, k, f"v{k}" if k in held else None) for i, k in enumerate(keys) if how == "left" or k in held}


def test_join_values_of_empty_tables(spark):
    none = spark.createDataFrame([], "k int, v string")
    assert joins.join_values(none.select("k"), none, "k").isEmpty()


def test_tasks_get_no_more_lines_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1000, raising=False)
    lines = spark.range(40_000).selectExpr("id div 4 invoice_id", "int(id % 2) line_no", "1L product_id", "1.000 qty", "2.00 unit_price", "0.00 discount_pct", "0.19 tax_rate")
    sizes = [r["count"] for r in distinct_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1000


def test_tasks_check_no_more_lines_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1000)
    lines = spark.range(40_000).selectExpr("id div 4 invoice_id", "int(id % 2) line_no", "1L product_id", "1.000 qty", "2.00 unit_price", "0.00 discount_pct", "0.19 tax_rate")
    heads = spark.range(10_000).selectExpr("id invoice_id", "'FAC' doc_type", "1 branch_id", "1L account_id", "1L rep_id", "timestamp'2026-01-01' issued_at", "'issued' status")
    checked = documents._checked_lines(heads, lines, spark.range(1, 2).withColumnRenamed("id", "product_id"))
    sizes = [r["count"] for r in checked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1000


def test_tasks_pair_no_more_products_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1000)
    items = spark.range(40_000).selectExpr("id div 4 invoice_id", "id % 4 product_id")
    sizes = [r["count"] for r in baskets.bought_together(items, 40_000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 3000
