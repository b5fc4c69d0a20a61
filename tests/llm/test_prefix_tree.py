"""The tree of common beginnings against a plain recursive count."""

import hashlib
import random

from repdesk.llm import prefix_tree as pt
from repdesk.llm.prefix_tree import list_positions, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(rows, others=()):
    talks = {c: [] for c in others}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
        ends.setdefault(tuple(said), []).append(c)
    out = {}
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves = sum(out[k][4] for k in below) or 1
        saved = sum(out[k][5] for k in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(below), leaves, saved, len(members[node]), digest)
    return sorted(out.values(), key=str)


def made_up_turns(seed, n):
    """Invented chats of few different turns, so that many begin alike, and odd rows."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for t in range(rng.choice([1, 2, 3, 5, 30])):
            rows.append((c * 3 - 20, t, ("user", "assistant")[t % 2], rng.choice(["a", "bé😀", "", "long " * 30]) if t < 4 else str(rng.random()), "x"))
    rows += [(1000, t, "user", "a", "x") for t in range(400)] + [(1001, t, "user", "a", "x") for t in range(400)]
    rows += [(2000, None, "user", "first", "x"), (2000, -1, "user", "a", "x"), (2001, None, None, None, "x"), (None, 1, "user", "a", "x"),
             (2002, 1, "b", "x", "x"), (2002, 1, "a", "y", "x"), (2003, 1, "a", "y", "x"), (2003, 1, "a", "y", "x")]
    rng.shuffle(rows)
    return rows


def columns(df):
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_children, r.n_leaves, r.saved_tokens, r.n_convs, r.ends_sha256) for r in df.collect()), key=str)


def test_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(pt, "FEW_ARCS", 300)
    monkeypatch.setattr(pt, "ARC_BLOCK", 100)
    rows = made_up_turns(4, 120)
    silent = spark.createDataFrame([(5000,), (-50,), (1000,), (None,)], "conv_id long")
    assert columns(prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(6), silent)) == brute_force(rows, (5000, -50))


def test_empty_table_and_silent_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).collect() == []
    assert columns(prefix_tree(empty, spark.createDataFrame([(7,), (6,)], "conv_id long"))) == brute_force([], (6, 7))


def test_ids_of_many_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(pt, "IDS_PER_ROW", 7)
    rows = [(c, 0, "user", "same", "x") for c in range(95, 205)]
    assert columns(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_positions_of_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr(pt, "FEW_ARCS", 10)
    order = random.Random(1).sample(range(10_000), 500)
    rows = [(a, order[i - 1] if i else None, order[i + 1] if i < 499 else None) for i, a in enumerate(order)]
    got = {r.arc: r.position for r in list_positions(spark.createDataFrame(rows, "arc long, before long, after long")).collect()}
    assert got == {a: i for i, a in enumerate(order)}
