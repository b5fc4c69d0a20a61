"""Hard negatives against a plain search of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from repdesk.llm import hard_negatives as hn
from repdesk.llm.hard_negatives import cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, window string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, q) in rows.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(q, v)), i, k) for i, (k, v) in rows.items() if i != a and len(v) == len(q))
            for ps, p, _ in [x for x in scored if x[2] == label][:positives]:
                fits = [x for x in scored if x[2] != label and 30 * -ps <= 100 * -x[0] <= 90 * -ps][:negatives]
                out |= {(a, p, r + 1, i, -ps, -s) for r, (s, i, _) in enumerate(fits)}
    return out


def made_up_vectors(seed, n, dim=8):
    """Invented vectors: groups around shared directions, of different lengths, with copies and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    x = (centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dim)) * rng.choice([0, 0.05, 0.6], (n, 1))) * rng.choice([0.1, 0.3, 1.0], (n, 1))
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x.astype(np.float32), rng.integers(0, 4, n)))]
    odd = [(None, 1), ([], 1), ([None] * dim, 1), ([float("nan")] * dim, 1), ([float("inf")] * dim, 1), ([0.5] * dim, None), ([0.0] * dim, 1), ([0.5] * 3, 1), ([0.5] * 3, 2), ([0.4] * 3, 1)]
    return rows + [(n + i, v, k, "x") for i, (v, k) in enumerate(odd)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "TREE_ROWS", 40)
    monkeypatch.setattr(hn, "PIVOTS", 5)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(hn, "OPENED", 2)
    rows = made_up_vectors(3, 700)
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0).collect()]
    want = brute_force(rows, lambda i: i % 9 == 0)
    assert len(got) == len(want) > 500 and set(got) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives(alone, F.lit(True)).collect() == []
    assert hard_negatives(alone, F.lit(False)).collect() == []


def test_radius_covers_all_rows_below():
    x = np.random.default_rng(0).normal(size=(300, 5))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[100:140] = x[0]
    order, first, last, radius = cover_tree(x, 1.0)
    assert sorted(order) == list(range(300))
    below = {n: [n] for n in range(300)}
    for n in range(299, -1, -1):
        for c in range(first[n], last[n]):
            below[n] += below[c]
        assert np.linalg.norm(x[order[below[n]]] - x[order[n]], axis=1).max() <= radius[n] + 1e-6
    assert len(below[0]) == 300
