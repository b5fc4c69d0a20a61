"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form groups, of which the one with
the smallest id is kept.

1. Documents with equal sets become one class, however many there are.
2. Banded MinHash signatures propose candidates.  Their signatures are
   compared some positions at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold is below
   ``miss_probability``.
3. Surviving classes are gathered with their whole shingle sets and every
   pair among them is decided exactly.

Crowded buckets and groups are cut into blocks, and each pair of blocks is a
task's unit of its own, so no group ever meets in one task and no pair is
ever written out: a unit returns one link per linked class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table, unused_name
from repdesk.llm.words import Words, mix, words_of
from repdesk.operators.graph import linked_components
from repdesk.operators.joins import join_values
from repdesk.session import materialize

BANDS, ROWS = 26, 5                 # a pair at 0.85 shares no band with a chance of 3e-7, at 0.8 of 3e-5
HASHES, STEP = 160, 32              # signature positions, and how many are compared at a time
BLOCK, BLOCK_SHINGLES = 512, 500_000
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each text's set and the sets' sorted 64-bit shingles, one after the other.

    A text of fewer than ``n`` words has its whole sequence as one shingle; one without words has none.
    """
    at, hashed = words.windows(n)
    row = words.row[at]
    counts = words.per_row()
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        first = np.searchsorted(words.row, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] + words.hash[first[more] + k]) + np.uint64(1)
        order = np.argsort(np.concatenate([row, short]), kind="stable")
        row, hashed = np.concatenate([row, short])[order], np.concatenate([hashed, whole])[order]
    edges = np.searchsorted(row, np.arange(words.rows + 1))
    hashed = hashed.copy()
    for a, b in zip(edges[:-1], edges[1:]):
        hashed[a:b].sort()
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (row[1:] != row[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=words.rows))]).astype(np.int64), hashed[new]


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for w in words_of(batch.column(1)):
                edges, s = shingle_sets(w, shingle)
                size = np.diff(edges)
                full = np.flatnonzero(size)
                ids = batch.column(0).slice(w.first, w.rows).take(pa.array(full))
                at = edges[:-1][full]
                low = np.zeros((len(full), HASHES), np.uint32)
                for k, m in enumerate(_MULTIPLIERS if len(full) else ()):
                    low[:, k] = np.minimum.reduceat(s * m, at) >> np.uint64(32)
                keys = [np.add.reduceat(mix(s ^ np.uint64(c)), at) if len(full) else np.zeros(0, np.uint64) for c in (1, 2)]
                band = np.zeros((len(full), BANDS), np.uint64)
                for k in range(ROWS):
                    band = mix(band + low[:, k:BANDS * ROWS:ROWS] + np.uint64(1))
                band += np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(size[full]), *(pa.array(k.view(np.int64)) for k in keys),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS, dtype=np.int32)), pa.array(band.ravel().view(np.int64))),
                    pa.array([x.tobytes() for x in low.astype(np.uint8)], pa.binary()),
                ], ["doc_id", "n_shingles", "key1", "key2", "bands", "signature"])
    return run


def least_matches(threshold: float, miss_probability: float) -> list[tuple[int, int]]:
    """For each number of compared positions, the fewest matches with which a pair is still plausible.

    Positions keep eight bits of a MinHash, so they match with probability
    J + (1 - J) / 256. With a flat prior on J, a pair is plausible while the
    posterior probability of J >= threshold is at least ``miss_probability``.
    """
    j = (np.arange(20_000) + 0.5) / 20_000
    p = j + (1 - j) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            like = np.exp(m * np.log(p) + (n - m) * np.log1p(-p) + math.lgamma(n + 1) - math.lgamma(m + 1) - math.lgamma(n - m + 1))
            if like[j >= threshold].sum() >= miss_probability * like.sum():
                break
        out.append((n, m))
    return out


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by their first column so that none of its groups is torn apart."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if table.num_rows:
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut)
    if held is not None:
        yield held.combine_chunks()


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked with, by any number of links (i, j)."""
    label = np.arange(n)
    while True:
        a, b = label[i], label[j]
        i, j, a, b = i[a != b], j[a != b], a[a != b], b[a != b]
        if not len(i):
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _links(ids: pa.ChunkedArray, label: np.ndarray) -> pa.RecordBatch:
    ids = ids.to_numpy()
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked], pa.int64()), pa.array(ids[label[linked]], pa.int64())], ["a", "b"])


def _plausible(floors: list[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for table in whole_groups(batches):
            unit = table.column(0).to_numpy()
            sig = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, HASHES)
            left, right = [], []
            for lag in range(1, len(unit)):
                i = np.flatnonzero(unit[:-lag] == unit[lag:])
                if not len(i):
                    break
                met = np.zeros(len(i), np.int64)
                for n, least in floors:
                    met += (sig[i, n - STEP:n] == sig[i + lag, n - STEP:n]).sum(1)
                    i, met = i[met >= least], met[met >= least]
                left.append(i)
                right.append(i + lag)
            if left:
                yield _links(table.column(1), smallest_linked(len(unit), np.concatenate(left), np.concatenate(right)))
    return run


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for table in whole_groups(batches):
            unit = table.column(0).to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table.column(2).to_pylist()]
            edges = np.append(np.flatnonzero(np.append(True, unit[1:] != unit[:-1])), len(unit))
            label = np.arange(len(unit))
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    size = np.array([len(x) for x in sets[a:b]])
                    both = common_shingles(sets[a:b])
                    i, j = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
                    label[a:b] = a + smallest_linked(b - a, i, j)
            yield _links(table.column(1), label)
    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Exact size of the intersection of every pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    kept = count[place] > 1
    owner, place = owner[kept], shared[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for lo in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [lo, lo + width])
        m = np.zeros((len(sets), min(width, int(place[-1]) + 1 - lo)), np.float32)
        m[owner[a:b], place[a:b] - lo] = 1
        out += (m @ m.T).astype(np.int64)
    return out


def _in_blocks(df: DataFrame, key: str, member: str, blocks: str) -> DataFrame:
    """Give every pair of a group's blocks a ``unit``; each row goes to the units of its own block."""
    own = F.pmod(F.xxhash64(member), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    return (df.withColumn("_own", own).withColumn("_other", other)
            .withColumn("unit", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other"))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80,
                    miss_probability: float = 1e-6) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs are at least ``percent`` % alike.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per row
    doc_id, n_shingles (size of its set), component_id (smallest doc_id that
    it is linked with, directly or through others; its own id if none) and
    kept (doc_id = component_id).

    Null and blank texts have empty sets and are linked with nothing. A row
    without doc_id is not compared and is kept. Rows that repeat a doc_id
    count as one document with several texts.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(docs.filter("doc_id IS NOT NULL").mapInArrow(
        _fingerprints(shingle), "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, signature binary"), "fingerprints")
    classes = materialize(prints.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("class"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")), "classes")

    members = classes.select("class", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").count().filter("count > 1").select("band", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    units = _in_blocks(members.join(crowds, "band"), "band", "class", "blocks").select("unit", "class")
    plausible = (units.join(classes.select("class", "signature"), "class").select("unit", "class", "signature")
                 .repartition("unit").sortWithinPartitions("unit", "class")
                 .mapInArrow(_plausible(least_matches(percent / 100, miss_probability)), "a long, b long"))

    groups = linked_components(plausible)
    sized = groups.join(classes.select(F.col("class").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))

    def sets(batches):
        for batch in batches:
            for w in words_of(batch.column(3)):
                edges, s = shingle_sets(w, shingle)
                part = [batch.column(k).slice(w.first, w.rows) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*part, pa.array([s[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                                                 ["component", "blocks", "class", "shingles"])

    whole = (docs.withColumnRenamed("doc_id", "class")
             .join(join_values(groups, blocks, "component").withColumnRenamed("node", "class"), "class")
             .select("component", "blocks", "class", "text")
             .mapInArrow(sets, "component long, blocks long, class long, shingles binary"))
    links = (_in_blocks(whole, "component", "class", "blocks").select("unit", "class", "shingles")
             .repartition("unit").sortWithinPartitions("unit", "class").mapInArrow(_similar(percent), "a long, b long"))
    found = linked_components(links)

    classed = (prints.select("doc_id", "n_shingles", "key1", "key2")
               .join(classes.select("key1", "key2", "class"), ["key1", "key2"])
               .join(found.withColumnRenamed("node", "class"), "class", "left")
               .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "class")).alias("component_id")))
    return (docs.select("doc_id").join(classed, "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest doc_id."""
    name = unused_name(documents, "_copy")
    copies = near_duplicates(documents, shingle, percent).filter("NOT kept").select(F.col("doc_id").alias(name))
    return documents.join(copies, F.col("doc_id").cast("long") == F.col(name), "left_anti")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, at least 85 % alike."""
    return near_duplicates(read_text_table(spark, base, "documents"), shingle=3, percent=85)
