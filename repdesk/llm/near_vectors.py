"""Near-duplicate embeddings by NN-descent.

Two vectors with the same label are linked when their cosine reaches a
threshold; linked vectors form components.

1. Equal vectors become one class, however many there are.
2. Random hyperplanes deal the classes into small buckets, which give each
   class a first list of near neighbours. Then neighbours of a common
   neighbour are compared again and again, until a round adds no link.
3. A list whose entries all reach the threshold is saturated: there may be
   more links than it holds. Saturated classes look further, past the members
   of their own component, until that joins no more components.
4. A bounded sample of the classes is compared with all others. Links that the
   search has missed are added, and if they are too many, it goes on with new
   hyperplanes.
5. Links are decided and counted in double precision, inside components. Where
   all members lie so close to the first that any two must be linked, their
   number is the answer. Other components are compared in pairs of blocks,
   which return counts and never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.llm.near_duplicates import smallest_linked, whole_groups
from repdesk.llm.tables import read_text_table
from repdesk.llm.vectors import matrix, runs, usable_vectors
from repdesk.operators.graph import linked_components
from repdesk.operators.joins import join_values
from repdesk.session import materialize

NEIGHBOURS = 8            # length of a list
TABLES = 6                # bucketings for the first lists
BUCKET = 128              # classes of a bucket, about; larger ones are cut along a random direction
FELLOWS = 16              # members of a component that look further from the same bucket
SAMPLE = 512              # classes whose links are all looked up to measure recall
RECALL = 0.999
BLOCK = 512
MARGIN = 1e-4             # searches use single precision

PAIRS = "a long, b long, cosine float"


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine.astype(np.float32))], ["a", "b", "cosine"])


def _best(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours of each ``a``."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= NEIGHBOURS).drop("_rank"))


def _bucketed(nodes: DataFrame, bits: int, seed: int, grouped: bool) -> DataFrame:
    """Pairs of near classes from the same buckets: (a, b, cosine)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.take(pa.array(np.flatnonzero(dims == dim)))
                planes = np.random.default_rng([seed, int(dim)]).normal(size=(int(dim), TABLES, bits + 1))
                side = np.einsum("nd,dtb->ntb", matrix(part.column("vector")), planes)
                code = (side[:, :, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(TABLES, dtype=np.int64) << bits)
                row = np.repeat(np.arange(len(code)), TABLES)
                yield pa.RecordBatch.from_arrays([pa.array(code.ravel()), pa.array(side[:, :, bits].ravel()), *(part.column(c).take(pa.array(row)) for c in ("label", "dim", "component", "class"))],
                                                 ["bucket", "along", "label", "dim", "component", "class"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = [batch.column(c).to_numpy() for c in ("label", "dim", "bucket")]
            ids, component = batch.column("class").to_numpy(), batch.column("component").to_numpy()
            out = []
            for start, end in runs(*key):
                for a in range(start, end, 2 * BUCKET):
                    b = min(a + 2 * BUCKET, end)
                    x = matrix(batch.column("vector").slice(a, b - a))
                    s = np.where(component[a:b, None] == component[None, a:b], np.float32(-2), x @ x.T)
                    k = min(NEIGHBOURS // 2, b - a)
                    near = np.argpartition(-s, k - 1, axis=1)[:, :k]
                    i, j = np.repeat(np.arange(b - a), k), near.ravel()
                    i, j = i[s[i, j] > -2], j[s[i, j] > -2]
                    out.append((ids[a + i], ids[a + j], s[i, j]))
            if out:
                yield _pairs(*(np.concatenate(x) for x in zip(*out)))

    dealt = nodes.mapInArrow(deal, "bucket long, along double, label long, dim int, component long, class long")
    if grouped:
        order = Window.partitionBy("label", "dim", "bucket", "component").orderBy(F.xxhash64("class"))
        dealt = dealt.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= FELLOWS).drop("_n")
    keys = ["label", "dim", "bucket", "along"]
    return (dealt.join(nodes.select("class", F.col("vector").cast("array<float>").alias("vector")), "class")
            .repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(compare, PAIRS))


def _through_neighbours(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of classes that have a neighbour in common: (a, b, cosine), the nearest of each."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            centre, ids, component = (table.column(c).to_numpy() for c in ("centre", "class", "component"))
            x = matrix(table.column("vector"))
            size = np.bincount(np.cumsum(np.append(0, centre[1:] != centre[:-1])))
            first = np.cumsum(size) - size
            for n in np.unique(size[size > 1]):                 # groups of the same size go through one batched product
                for part in np.array_split(first[size == n], -(-int((size == n).sum()) // 2048)):
                    at = part[:, None] + np.arange(n)
                    s = x[at] @ x[at].transpose(0, 2, 1)
                    s[component[at][:, :, None] == component[at][:, None, :]] = -2
                    near = np.argsort(-s, axis=2)[:, :, :2]
                    cosine = np.take_along_axis(s, near, 2).ravel()
                    a, b = np.repeat(ids[at].ravel(), near.shape[2]), ids[np.take_along_axis(at[:, None, :].repeat(n, 1), near, 2)].ravel()
                    yield _pairs(a[cosine > -2], b[cosine > -2], cosine[cosine > -2])

    both = _best(lists.unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))).unionByName(lists).select("a", "b").distinct()
    members = both.unionByName(lists.select("a", F.col("a").alias("b")).distinct())
    return (members.select(F.col("a").alias("centre"), F.col("b").alias("class"))
            .join(nodes.select("class", "component", F.col("vector").cast("array<float>").alias("vector"), "dim"), "class")
            .select("centre", "class", "component", "vector", "dim")
            .repartition("centre").sortWithinPartitions("centre").mapInArrow(_by_length(compare), PAIRS))


def _by_length(compare):
    """A task may hold vectors of several lengths; ``compare`` gets those of one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            dims = table.column("dim").to_numpy()
            for dim in np.unique(dims):
                yield from compare(table.take(pa.array(np.flatnonzero(dims == dim))).combine_chunks().to_batches())
    return run


def _descend(nodes: DataFrame, bits: int, seed: int, least: float, grouped: bool) -> DataFrame:
    """Neighbour lists of all ``nodes`` (class, component, label, dim, vector), without members of their own component."""
    lists = materialize(_best(_bucketed(nodes, bits, seed, grouped)), "neighbours")
    links = lists.filter(F.col("cosine") >= least).count()
    while True:
        lists = materialize(_best(lists.unionByName(_through_neighbours(lists, nodes))), "neighbours")
        before, links = links, lists.filter(F.col("cosine") >= least).count()
        if links <= before:
            return lists


def _missed(nodes: DataFrame, least: float, seed: int) -> tuple[int, int, DataFrame]:
    """All links of a sample of the classes: their number, how many lie within components, and the others."""
    sample = nodes.orderBy(F.xxhash64("class", F.lit(seed))).limit(SAMPLE).select("label", "dim", "class", "component", "vector").collect()
    by_kind: dict = {}
    for r in sample:
        by_kind.setdefault((r.label, r.dim), []).append(r)
    known = {k: (np.array([r["class"] for r in v]), np.array([r.component for r in v]), np.array([r.vector for r in v])) for k, v in by_kind.items()}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, dim, ids, component = (batch.column(c).to_numpy() for c in ("label", "dim", "class", "component"))
            for (k, d), (own, group, x) in known.items():
                at = np.flatnonzero((label == k) & (dim == d))
                if len(at):
                    i, j = np.nonzero(matrix(batch.column("vector").take(pa.array(at))) @ x.T >= least)
                    i, j = i[ids[at[i]] != own[j]], j[ids[at[i]] != own[j]]
                    out = component[at[i]] != group[j]
                    merged = np.unique(np.stack([component[at[i[out]]], group[j[out]]], 1), axis=0).astype(np.int64)     # one row for each pair of components
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(merged[:, 0], 0)), pa.array(np.append(merged[:, 1], 0)),
                                                      pa.array(np.append(np.zeros(len(merged), np.int64), len(i))), pa.array(np.append(np.zeros(len(merged), np.int64), len(i) - out.sum()))],
                                                     ["a", "b", "links", "inside"])

    found = materialize(nodes.select("label", "dim", "class", "component", "vector").mapInArrow(look, "a long, b long, links long, inside long"), "audit")
    total = found.agg(F.coalesce(F.sum("links"), F.lit(0)).alias("n"), F.coalesce(F.sum("inside"), F.lit(0)).alias("inside")).first()
    return total.n, total.inside, found.filter("a <> b").select("a", "b").distinct()


def _counted(cosine: float):
    """Links between the rows of two blocks: for each row their number, and one class to which they all lead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            unit, own, ids, n = (table.column(c).to_numpy() for c in ("unit", "own", "class", "n"))
            for a, b in runs(unit):
                x = matrix(table.column("vector").slice(a, b - a))
                linked = x @ x.T >= cosine
                np.fill_diagonal(linked, False)
                if own[a] != own[b - 1]:                         # pairs within a block count in the block's own unit
                    linked &= own[a:b, None] != own[None, a:b]
                some = np.flatnonzero(linked.any(1))
                leads = ids[a:b][smallest_linked(b - a, *np.nonzero(np.triu(linked)))]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][some]), pa.array(linked[some] @ n[a:b]), pa.array(leads[some])], ["class", "links", "to"])
    return run


def _exact(nodes: DataFrame, cosine: float) -> DataFrame:
    """(class, links, component) of the classes that are linked with others; ``nodes`` has their likely components."""
    members = join_values(nodes, nodes.groupBy("component").agg(F.count("*").alias("classes"), F.sum("n").alias("vectors")), "component").filter("classes > 1")
    first = nodes.filter("class = component").select("component", F.col("vector").alias("centre"))
    members = materialize(join_values(materialize(members, "members"), first, "component")
                          .withColumn("near", F.aggregate(F.zip_with("vector", "centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)).drop("centre"), "members")
    half = math.cos(math.acos(cosine) / 2) + 1e-9               # two rows this near to a third are linked
    tight = members.groupBy("component").agg((F.min("near") >= half).alias("tight"))
    members = materialize(join_values(members, tight, "component"), "members")
    whole = members.filter("tight").select("class", (F.col("vectors") - F.col("n")).alias("links"), "component")

    blocks = F.ceil(F.col("classes") / BLOCK)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    units = (members.filter("NOT tight").withColumn("own", F.pmod(F.xxhash64("class"), blocks)).withColumn("other", other)
             .withColumn("unit", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
             .select("unit", "own", "class", "n", "vector"))
    counted = materialize(units.repartition("unit").sortWithinPartitions("unit", "own").mapInArrow(_counted(cosine), "class long, links long, to long"), "counted")
    found = linked_components(counted.select(F.col("class").alias("a"), F.col("to").alias("b")))
    return whole.unionByName(counted.groupBy("class").agg(F.sum("links").alias("links"))
                             .join(found.withColumnRenamed("node", "class"), "class"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns per row vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links, its own included) and
    kept (vec_id = component_id).

    Vectors that are null, empty or zero or hold a null or a number that is
    not finite, and rows without label, are linked with nothing; so are vectors
    of different lengths. Rows that repeat a vec_id count as one vector. Rows
    without vec_id are returned as kept.
    """
    largest = F.array_max(F.transform("vector", F.abs))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = (usable_vectors(embeddings).withColumn("_top", largest).filter("_top > 0").withColumn("vector", F.transform("vector", lambda x: x / F.col("_top")))
            .withColumn("_length", length).withColumn("vector", F.transform("vector", lambda x: x / F.col("_length"))).drop("_top", "_length"))
    key = [F.xxhash64("label", "vector").alias("key1"), F.xxhash64("vector", F.lit(1), "label").alias("key2")]
    unit = materialize(unit.select("vec_id", "label", "dim", "vector", *key), "vectors")
    classes = materialize(unit.groupBy("key1", "key2").agg(F.min("vec_id").alias("class"), F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("label", "dim", "vector"))), "classes")

    largest_label = classes.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, round(math.log2(largest_label / BUCKET)))
    least = cosine - MARGIN
    nodes, links, seed, grouped = classes.withColumn("component", F.col("class")), [], 0, False
    every = classes
    while True:
        lists = _descend(nodes, bits, seed, least, grouped)
        near = lists.filter(F.col("cosine") >= least)
        if grouped and near.isEmpty():
            saturated = None
        else:
            links.append(near.select("a", "b"))
            saturated = near.groupBy("a").count().filter(F.col("count") >= NEIGHBOURS).select(F.col("a").alias("class"))
            saturated = None if saturated.isEmpty() else saturated
        found = linked_components(reduce(DataFrame.unionByName, links))
        every = materialize(classes.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class")), "components")
        seed, grouped = seed + 1, True
        if saturated is not None:
            nodes = materialize(every.join(saturated, "class", "left_semi"), "saturated")
            continue
        total, inside, missed = _missed(every, cosine, seed)
        if total == inside:
            break
        links.append(missed)
        nodes = every
        if inside >= RECALL * total:
            found = linked_components(reduce(DataFrame.unionByName, links))
            every = classes.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
            break

    exact = materialize(_exact(materialize(every, "components"), cosine), "linked")
    of_class = materialize(classes.select("key1", "key2", "class", "n").join(exact, "class", "left")
                           .select("key1", F.col("key2").alias("_key2"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id")), "linked")
    linked = join_values(unit.select("vec_id", "key1", "key2"), of_class, "key1").filter("key2 = _key2").select("vec_id", "n_links", "component_id")
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all embeddings, label by label: cosine of at least 0.93."""
    return near_vectors(read_text_table(spark, base, "embeddings"), cosine=0.93)
