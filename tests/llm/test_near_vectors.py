"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from repdesk.llm import near_vectors as nv
from repdesk.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, component string"


def brute_force(rows, cosine):
    out = {i: [0, i] for i, *_ in rows}
    good = [(i, np.array(v, float), k) for i, v, k, _ in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    scaled = {i: v / abs(v).max() for i, v, _ in good}
    unit = {i: v / np.linalg.norm(v) for i, v in scaled.items()}
    links = [(a, b) for a, v, k in good for b, w, m in good if a < b and k == m and len(v) == len(w) and unit[a] @ unit[b] >= cosine]
    for a, b in links:
        out[a][0] += 1
        out[b][0] += 1
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(out[a][1], out[b][1])
            changed |= out[a][1] != least or out[b][1] != least
            out[a][1] = out[b][1] = least
    return {i: (n, c, i == c) for i, (n, c) in out.items()}


def made_up_vectors(seed, dim=24):
    """Invented vectors: loose chains, tight groups with and without close neighbours, copies and odd rows."""
    rng = np.random.default_rng(seed)
    spread = lambda centre, n, s: centre + rng.normal(size=(n, dim)) * s / np.sqrt(dim)
    unit = lambda: (lambda v: v / np.linalg.norm(v))(rng.normal(size=dim))
    c = unit()
    near = c + 0.25 * unit()
    parts = [rng.normal(size=(300, dim)), spread(c, 60, 0.01), spread(near, 60, 0.01), np.repeat(unit()[None], 50, 0),
             spread(unit(), 120, 0.3), spread(unit(), 40, 0.1) * 7, np.array([np.cos(t) * np.eye(dim)[0] + np.sin(t) * np.eye(dim)[1] for t in np.arange(0, 3, 0.25)])]
    x = np.concatenate(parts)
    label = np.concatenate([np.full(len(p), i % 2) for i, p in enumerate(parts)])
    label[:300] = rng.integers(0, 3, 300)
    order = rng.permutation(len(x))
    rows = [(i, x[k].tolist(), int(label[k]), "x") for i, k in enumerate(order)]
    odd = [(None, 1), ([], 1), ([0.0] * dim, 1), ([0.0] * dim, 1), ([None] * dim, 1), ([float("nan")] * dim, 1), ([1e200] * dim, 1), ([2e200] * dim, 1), ([1.0] * 3, 1), ([2.0] * 3, 1), ([1.0] * 3, None)]
    return rows + [(len(rows) + i, v, k, "x") for i, (v, k) in enumerate(odd)]


def check(spark, rows, cosine=0.93):
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), cosine).collect()}
    want = brute_force(rows, cosine)
    assert got == want and len({c for _, c, _ in want.values()}) < len(want) - 100


def test_matches_brute_force(spark):
    check(spark, made_up_vectors(1))


def test_blocks_and_buckets_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK", 20)
    monkeypatch.setattr(nv, "BUCKET", 16)
    monkeypatch.setattr(nv, "SAMPLE", 40)
    check(spark, made_up_vectors(2))


def test_empty_table_and_rows_without_id(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0], 1, "x"), (3, [1.0], 1, "x"), (3, [1.0], 1, "x"), (4, [2.0], 1, "x")]
    got = sorted((r.vec_id or 0, r.n_links, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, True), (3, 1, True), (3, 1, True), (4, 1, False)]
