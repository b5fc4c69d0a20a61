"""Hard negatives for contrastive training, by cover trees over the candidates.

For each anchor, the positives are the rows of its own label with the highest
inner products, and the hard negatives of a positive are the best rows of
other labels whose score lies in a window below the positive's.

Candidates get one more component that gives all of them the same norm, so
an inner product depends on the distance to a candidate alone. Rows near the
same pivot are built into cover trees of bounded size: each node is a row and
knows the radius that covers all rows below it. That radius bounds every
inner product below the node. A search opens the nodes with the highest bounds
first, skips those that can't hold a row of any window still open, and scores
the rest exactly.

Trees are built once and stored. Anchors meet them in blocks: a unit of work
is a block of anchors with some trees, and returns the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repdesk.llm.near_duplicates import whole_groups
from repdesk.llm.vectors import matrix, rank_in_runs, runs, usable_vectors
from repdesk.session import materialize

PIVOTS = 256              # rows, chosen by hash, around which trees are built
TREE_ROWS = 2048          # rows of a tree, about
TREES_PER_UNIT = 8
ANCHOR_BLOCK = 1024       # anchors of a block, about
SHRINK = 1.5              # a level's covering radius is this much smaller than that of the level above
OPENED = 16               # nodes that an anchor opens at a time

TREE = "dim int, tree long, ids array<long>, labels array<long>, vectors array<double>, first array<int>, last array<int>, radius array<double>, norm double"


def cover_tree(points: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A cover tree of points that all have length ``norm``.

    Returns the order of its nodes, in which the children of a node stand
    together; the first and the last child (excluded) of each node; and its
    radius: the largest distance to a row below it.
    """
    n = len(points)
    apart = lambda i, js: np.sqrt(np.maximum(2 * norm * norm - 2 * (points[js] @ points[i]), 0))
    children: list[list[int]] = [[] for _ in range(n)]
    radius = np.zeros(n)
    rest = np.arange(1, n)
    todo = [(0, rest, apart(0, rest))] if n > 1 else []
    while todo:
        top, below, away = todo.pop()
        radius[top] = away.max()
        while len(below):
            cover = away.max() / SHRINK
            if cover <= 1e-9 * norm:
                children[top] += below.tolist()
                break
            near = away <= cover
            far = below[~near]
            below, away = below[near], away[near]
            while len(far):
                child, far = far[0], far[1:]
                d = apart(child, far)
                inside = d <= cover
                children[top].append(int(child))
                if inside.any():
                    todo.append((int(child), far[inside], d[inside]))
                far = far[~inside]
    order, first, last = [0], np.zeros(n, np.int32), np.zeros(n, np.int32)
    for at in range(n):
        first[at] = len(order)
        order += children[order[at]]
        last[at] = len(order)
    order = np.array(order)
    return order, first, last, radius[order]


def _trees(norms: dict[int, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            tree, dim = table.column(0).to_numpy(), table.column(1).to_numpy()
            for a, b in runs(tree, dim):
                part, norm = table.slice(a, b - a), norms[int(dim[a])]
                x = matrix(part.column(4))
                full = np.hstack([x, np.sqrt(np.maximum(norm * norm - (x * x).sum(1), 0))[:, None]])
                order, first, last, radius = cover_tree(full, norm)
                one = lambda v: pa.array([v])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dim[a]], pa.int32()), one(tree[a]), one(part.column(2).to_numpy()[order]), one(part.column(3).to_numpy()[order]),
                     one(x[order].ravel()), one(first), one(last), one(radius), pa.array([norm])],
                    ["dim", "tree", "ids", "labels", "vectors", "first", "last", "radius", "norm"])
    return run


class Best:
    """The best rows found so far for each anchor and window."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.least, self.high, self.k = low.astype(float), high.astype(float), k
        self.slot, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        slot, score, ids = (np.concatenate([old, *new]) for old, new in zip((self.slot, self.score, self.id), zip(*found)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = rank_in_runs(slot)
        full = rank == self.k - 1
        self.least.reshape(-1)[slot[full]] = np.maximum(self.least.reshape(-1)[slot[full]], score[full])
        keep = rank < self.k
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


def search(tree: dict[str, np.ndarray], norm: float, anchors: dict[str, np.ndarray], best: Best, same_label: bool) -> None:
    """Add the rows of a tree that belong to the best of an anchor's windows."""
    q, x, windows = anchors["vector"], tree["vectors"], best.least.shape[1]
    length = np.sqrt((q * q).sum(1))

    def score(who: np.ndarray, lo: int, hi: int) -> np.ndarray:
        s = q[who] @ x[lo:hi].T
        fits = (anchors["label"][who][:, None] == tree["labels"][lo:hi]) == same_label
        fits &= anchors["id"][who][:, None] != tree["ids"][lo:hi]
        for w in range(windows):
            good = np.where(fits & (s >= best.least[who, w][:, None]) & (s <= best.high[who, w][:, None]), s, -np.inf)
            if hi - lo > best.k:                # nothing below the k-th best of these rows can count
                good[good < np.partition(good, -best.k, axis=1)[:, -best.k][:, None]] = -np.inf
            i, j = np.nonzero(good > -np.inf)
            if len(i):
                found.append((who[i] * windows + w, s[i, j], tree["ids"][lo + j]))
        return s

    def bounds(s: np.ndarray, who: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = np.maximum(length[who] * norm, 1e-300)
        angle, spread = np.arccos(np.clip(s / most, -1, 1)), 2 * np.arcsin(np.clip(tree["radius"][node] / (2 * norm or 1), 0, 1))
        slack = 1e-6 * most + 1e-6
        return most * np.cos(np.maximum(angle - spread, 0)) + slack, most * np.cos(np.minimum(angle + spread, np.pi)) - slack

    found: list = []
    who = np.arange(len(q))
    s = score(who, 0, 1)[:, 0]
    node = np.zeros(len(q), np.int64)
    up, down = bounds(s, who, node)
    while True:
        if found:
            best.add(found)
            found.clear()
        open_ = ((up[:, None] >= best.least[who]) & (down[:, None] <= best.high[who])).any(1) & (tree["last"][node] > tree["first"][node])
        who, node, up, down = who[open_], node[open_], up[open_], down[open_]
        if not len(who):
            return
        order = np.lexsort((-up, who))
        now = order[rank_in_runs(who[order]) < OPENED]
        now = now[np.argsort(node[now], kind="stable")]
        later = np.ones(len(who), bool)
        later[now] = False
        parts = [(who[later], node[later], up[later], down[later])]
        for a, b in runs(node[now]):
            lo, hi = int(tree["first"][node[now[a]]]), int(tree["last"][node[now[a]]])
            s = score(who[now[a:b]], lo, hi)
            inner = np.flatnonzero(tree["last"][lo:hi] > tree["first"][lo:hi])
            if len(inner):
                w, c = np.repeat(who[now[a:b]], len(inner)), np.tile(lo + inner, b - a)
                parts.append((w, c, *bounds(s[:, inner].ravel(), w, c)))
        who, node, up, down = (np.concatenate(p) for p in zip(*parts))


def _searched(k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, best, anchors = None, None, None

        def result():
            windows = best.least.shape[1]
            return pa.RecordBatch.from_arrays(
                [pa.array(anchors["id"][best.slot // windows]), pa.array((best.slot % windows).astype(np.int32)),
                 pa.array(best.id), pa.array(best.score.astype(np.int64))], ["anchor_id", "window", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                at = lambda name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                key = tuple(batch.column(c)[row].as_py() for c in ("dim", "block", "shard"))
                dim = key[0]
                if key != unit:
                    if best is not None:
                        yield result()
                    unit, anchors = key, {"id": at("a_ids"), "label": at("a_labels"), "vector": at("a_vectors").reshape(-1, dim)}
                    best = Best(at("a_low").reshape(len(anchors["id"]), -1), at("a_high").reshape(len(anchors["id"]), -1), k)
                tree = {n: at(n) for n in ("ids", "labels", "first", "last", "radius")} | {"vectors": at("vectors").reshape(-1, dim)}
                search(tree, batch.column("norm")[row].as_py(), anchors, best, same_label)
        if best is not None:
            yield result()
    return run


def _best_rows(trees: DataFrame, n_trees: int, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each anchor and window: (anchor_id, window, vec_id, score, rank).

    ``anchors`` has vec_id, label, vector, dim and the windows' bounds ``low`` and ``high``, as many for each anchor.
    """
    blocks, shards = -(-anchors.count() // ANCHOR_BLOCK), -(-n_trees // TREES_PER_UNIT)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    packed = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int"))
              .groupBy("dim", "block").agg(F.collect_list(F.struct("vec_id", "label", "vector", "low", "high")).alias("a"))
              .select("dim", "block", F.col("a.vec_id").alias("a_ids"), F.col("a.label").alias("a_labels"), F.flatten("a.vector").alias("a_vectors"),
                      F.flatten("a.low").alias("a_low"), F.flatten("a.high").alias("a_high"))
              .withColumn("shard", numbers(shards)))
    dealt = (trees.withColumn("shard", F.pmod(F.xxhash64("tree"), F.lit(max(shards, 1))).cast("int")).withColumn("block", numbers(blocks)))
    found = (dealt.join(packed, ["dim", "block", "shard"]).sortWithinPartitions("dim", "block", "shard")
             .mapInArrow(_searched(k, same_label), "anchor_id long, window int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """The hard negatives of each anchor and each of its positives.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``is_anchor`` is a condition on vec_id and label. Components are counted in
    whole steps of 1 / ``scale``, which makes scores exact integers that don't
    depend on the order of summation (as long as they stay below 2^53).

    A positive is one of the ``positives`` other rows of the anchor's label with
    the highest scores. Its negatives are the ``negatives`` best rows of other
    labels that score ``low_percent`` to ``high_percent`` % of it. Ties go to the
    smaller vec_id; with fewer rows, all are returned. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null label, a null or empty vector, or a component that is null
    or not finite take no part. Vectors of different lengths don't meet. An
    empty table gives an empty result.
    """
    rows = materialize(usable_vectors(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    norms = {r.dim: float(r.norm) * (1 + 1e-12) for r in rows.groupBy("dim").agg(F.sqrt(F.max(square)).alias("norm")).collect()}
    pivots: dict[int, np.ndarray] = {}
    for dim in norms:
        some = rows.filter(F.col("dim") == dim).orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").collect()
        pivots[dim] = np.array([r.vector for r in some])

    def nearest(batches):
        for batch in batches:
            dims, cell = batch.column("dim").to_numpy(), np.zeros(batch.num_rows, np.int64)
            for dim in np.unique(dims):
                at, p, norm = np.flatnonzero(dims == dim), pivots[int(dim)], norms[int(dim)]
                x = matrix(batch.column("vector").take(pa.array(at)))
                last = lambda v: np.sqrt(np.maximum(norm * norm - (v * v).sum(1), 0))
                cell[at] = (x @ p.T + np.outer(last(x), last(p))).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *(batch.column(c) for c in ("dim", "vec_id", "label", "vector"))], ["cell", "dim", "vec_id", "label", "vector"])

    celled = materialize(rows.select("dim", "vec_id", "label", "vector").mapInArrow(nearest, "cell long, dim int, vec_id long, label long, vector array<double>"), "cells")
    parts = celled.groupBy("dim", "cell").agg(F.ceil(F.count("*") / TREE_ROWS).alias("parts"))    # a row for each pivot
    trees = materialize(celled.join(F.broadcast(parts), ["dim", "cell"])
                        .withColumn("tree", F.xxhash64("dim", "cell", F.pmod(F.xxhash64("vec_id"), "parts")))
                        .select("tree", "dim", "vec_id", "label", "vector")
                        .repartition("tree").sortWithinPartitions("tree", "dim").mapInArrow(_trees(norms), TREE), "trees")
    n_trees = trees.count()

    anchors = rows.filter(is_anchor)
    every = lambda x: F.array(F.lit(x))
    closest = _best_rows(trees, n_trees, anchors.withColumn("low", every(float("-inf"))).withColumn("high", every(float("inf"))), positives, True)
    closest = materialize(closest.select("anchor_id", "vec_id", "score", "rank"), "positives")

    low, high = F.ceil(F.col("score") * low_percent / F.lit(100)), F.floor(F.col("score") * high_percent / F.lit(100))
    windows = (closest.withColumn("low", low.cast("double")).withColumn("high", high.cast("double"))
               .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("w")))
    missing = lambda x: F.array_repeat(F.lit(x), F.lit(positives) - F.size("w"))
    windowed = (anchors.join(windows, F.col("vec_id") == F.col("anchor_id"))
                .select("vec_id", "label", "vector", "dim", F.concat(F.col("w.low"), missing(float("inf"))).alias("low"),
                        F.concat(F.col("w.high"), missing(float("-inf"))).alias("high")))
    found = _best_rows(trees, n_trees, windowed, negatives, False)
    of = closest.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(of, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
