"""What conversations share: the tree of their common beginnings, by the Euler-tour technique.

Each distinct beginning of a conversation is a node; conversations that start
alike pass through the same nodes, and a cache of shared prefixes saves their
repeated texts. Sums over whole subtrees come from a walk around the tree:

1. Running sums of hashed turns identify the beginnings. Turns are ranked and
   summed in ranges, so a very long conversation is spread over many tasks.
2. Each node has an arc that enters it and one that leaves it, and each arc
   knows the next one of the walk.
3. List ranking gives each arc its position: about a third of the arcs, no two
   of them neighbours, leave the list in each round, until a few thousand
   are left, and come back in reverse order.
4. Sums over the positions, in blocks, give each subtree its totals as the
   difference between the node's two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repdesk.llm.near_duplicates import whole_groups
from repdesk.llm.vectors import runs
from repdesk.operators.joins import join_values
from repdesk.session import materialize

FEW_ARCS = 4096           # arcs that the driver puts in order at the end
ARC_BLOCK = 100_000       # arcs whose sums one task computes
IDS_PER_ROW = 10_000      # ids joined into one text before they are hashed

LANES = ["h0", "h1", "h2", "h3"]


def _in_ranges(rows: DataFrame, group: str, order: list[str], sums: dict[str, str], name: str) -> DataFrame:
    """Add the position in the group (``rank``, from 1) and running sums, without one task for each group.

    ``rows`` are cut into ranges of (group, order); a range's part of a group starts from the totals of the parts before it.
    """
    keys = [group, *order]
    cut = materialize(rows.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), name)
    so_far = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    columns = {"rank": F.lit(1), **{k: F.col(v) for k, v in sums.items()}}
    before = cut.groupBy("_part", group).agg(*(F.sum(v).alias(f"_{k}") for k, v in columns.items()))
    # a row for each range and group; a group has at most as many as there are ranges
    before = before.select("_part", group, *(F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in columns))
    before = before.filter("_rank > 0")
    return (cut.select("*", *(F.sum(v).over(so_far).alias(f"_own_{k}") for k, v in columns.items()))
            .join(before, ["_part", group], "left")
            .select(*rows.columns, *((F.col(f"_own_{k}") + F.coalesce(f"_{k}", F.lit(0))).alias(k) for k in columns)))


def list_positions(arcs: DataFrame) -> DataFrame:
    """(arc, position from 0) for a list whose elements are ``arc``, ``before`` and ``after`` (null at its ends).

    Work and shuffled rows grow in proportion to the list.
    """
    left = materialize(arcs.withColumn("step", F.lit(1).cast("long")), "arcs")      # step: distance to ``after``
    gone: list[DataFrame] = []
    while left.count() > FEW_ARCS:
        turn = F.lit(len(gone))
        draw = lambda c: F.xxhash64(c, turn)
        leaves = F.col("before").isNotNull() & F.col("after").isNotNull() & (draw("arc") < draw("before")) & (draw("arc") < draw("after"))
        out = left.filter(leaves)
        gone.append(out.select("arc", "before", "after", "step"))
        none = lambda t: F.lit(None).cast(t)
        told = (out.select(F.col("before").alias("arc"), none("long").alias("before"), none("long").alias("after"), "step", F.col("after").alias("new_after"), none("long").alias("new_before"))
                .unionByName(out.select(F.col("after").alias("arc"), none("long").alias("before"), none("long").alias("after"), F.lit(0).cast("long").alias("step"), none("long").alias("new_after"), F.col("before").alias("new_before"))))
        stay = left.filter(~leaves).withColumn("new_after", none("long")).withColumn("new_before", none("long"))
        left = materialize(stay.unionByName(told).groupBy("arc").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"), F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
            F.sum("step").alias("step")), "arcs")

    few = {r.arc: r for r in left.collect()}
    at = next((r for r in few.values() if r.before is None), None)
    position, ordered = 0, []
    while at is not None:
        ordered.append((at.arc, position))
        position, at = position + at.step, few.get(at.after)
    known = arcs.sparkSession.createDataFrame(ordered, "arc long, position long")
    for out in reversed(gone):
        back = out.join(known.select(F.col("arc").alias("after"), "position"), "after").select("arc", (F.col("position") - F.col("step")).alias("position"))
        known = materialize(known.unionByName(back), "positions")
    return known


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in texts of up to IDS_PER_ROW; rows come sorted by node and id."""
    for batch in batches:
        k1, k2, ids = (batch.column(c).to_numpy() for c in ("k1", "k2", "conv_id"))
        cuts = [(s, min(s + IDS_PER_ROW, b)) for a, b in runs(k1, k2) for s in range(a, b, IDS_PER_ROW)]
        first = [a for a, _ in cuts]
        yield pa.RecordBatch.from_arrays([pa.array(k1[first]), pa.array(k2[first]), pa.array(ids[first]), pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in cuts], pa.string())],
                                         ["k1", "k2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, which pass one after the other and are never held together."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], ["k1", "k2", "ends_sha256"])
    for batch in batches:
        for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
            if (k1, k2) != key:
                if key:
                    yield row()
                key, digest = (k1, k2), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if key:
        yield row()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of common beginnings of all conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn`` (its order; null comes first), ``role``
    and ``text``; other columns are ignored. Null roles and texts are empty.
    Turns with the same number are ordered by role and text, and repeated
    turns count as often as they occur. ``conversations`` (conv_id) may list
    conversations without turns as well; they belong to the root alone. Rows
    without conv_id are left out. Without any conversation there is no node.

    A node is a distinct sequence of first turns, from the root without turns.
    Its members are the conversations that start with it. Columns:

    - conv_id: the smallest member; depth: number of turns; parent_conv_id
    - n_convs: members; n_children; n_leaves: nodes without children in the subtree
    - saved_tokens: characters that the subtree repeats and a cache would save
    - ends_sha256: digest of the ids, in order, of the members that end here
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    said = (turns.filter("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                    F.xxhash64(text("role"), text("text")).alias("c1"), F.xxhash64(text("text"), F.lit(1), text("role")).alias("c2"),
                    text("role").alias("role"), F.char_length(text("text")).cast("long").alias("chars"), F.substring(text("text"), 1, 64).alias("start")))
    order = ["numbered", "turn", "role", "start", "c1", "c2"]
    ranked = _in_ranges(said, "conv_id", order, {}, "turns").select("conv_id", "rank", "c1", "c2", "chars")
    # sums of 32-bit parts don't overflow below two billion turns
    low = F.lit(0xFFFFFFFF)
    for k in (0, 2):
        seen = F.xxhash64("rank", "c1", "c2", F.lit(k))
        ranked = ranked.withColumn(f"t{k}", seen.bitwiseAND(low)).withColumn(f"t{k + 1}", F.shiftrightunsigned(seen, 32))
    summed = _in_ranges(ranked.withColumnRenamed("rank", "depth"), "conv_id", ["depth"], {h: f"t{k}" for k, h in enumerate(LANES)}, "prefixes")
    key = lambda depth, lanes: [F.xxhash64(depth, *lanes).alias("k1"), F.xxhash64(*lanes, depth).alias("k2")]
    above = [F.col(h) - F.col(f"t{k}") for k, h in enumerate(LANES)]
    parent = [c.alias(f"p{i + 1}") for i, c in enumerate(key(F.col("depth") - 1, above))]
    zeros = [F.lit(0).cast("long")] * 4
    listed = said.select("conv_id") if conversations is None else said.select("conv_id").unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    roots = listed.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), *key(F.lit(0).cast("long"), zeros), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"), F.lit(0).cast("long").alias("chars"))
    steps = materialize(summed.select("conv_id", F.col("depth").cast("long").alias("depth"), *key(F.col("depth").cast("long"), [F.col(h) for h in LANES]), *parent, "chars").unionByName(roots), "steps")

    nodes = materialize(steps.groupBy("k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.any_value(c).alias(c) for c in ("depth", "p1", "p2", "chars"))), "nodes")
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct("k1", "k2"), "depth").alias("end")).select("end.k1", "end.k2", "conv_id")
    ordered = ["k1", "k2", "conv_id"]
    ends = (last.repartitionByRange(*ordered).sortWithinPartitions(*ordered).mapInArrow(_joined_ids, "k1 long, k2 long, first long, ids string")
            .repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first").mapInArrow(_digests, "k1 long, k2 long, ends_sha256 string"))

    # Siblings in order of their numbers; a node may have more children than fit one task.
    up = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("_p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = materialize(join_values(nodes.filter("p1 IS NOT NULL").select("node", "p1", "p2"), up, "p1").filter("p2 = _p2").select("node", "parent", "parent_conv_id"), "children")
    placed = materialize(_in_ranges(children, "parent", ["node"], {}, "siblings"), "siblings")
    following = placed.select(F.col("node").alias("sibling"), "parent", (F.col("rank") - 1).alias("rank"))
    family = placed.groupBy("parent").agg(F.count("*").alias("n_children"), F.min("node").alias("eldest"), F.max("node").alias("youngest")).withColumnRenamed("parent", "node")
    family = materialize(nodes.join(family, "node", "left").join(placed.select("node", "parent", "parent_conv_id", "rank"), "node", "left")
                         .join(following, ["parent", "rank"], "left"), "families")
    preceding = family.filter("sibling IS NOT NULL").select(F.col("sibling").alias("node"), F.col("node").alias("elder"))
    family = family.join(preceding, "node", "left")
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    arcs = family.select(F.inline(F.array(
        F.struct(enter("node").alias("arc"), F.coalesce(leave("elder"), enter("parent")).alias("before"), F.coalesce(enter("eldest"), leave("node")).alias("after")),
        F.struct(leave("node").alias("arc"), F.coalesce(leave("youngest"), enter("node")).alias("before"), F.coalesce(enter("sibling"), leave("parent")).alias("after")))))
    position = list_positions(arcs)

    leaf, saved = F.col("n_children").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    worth = materialize(position.join(family.select(enter("node").alias("arc"), leaf.alias("leaf"), saved.alias("saved")), "arc", "left").na.fill(0, ["leaf", "saved"])
                        .withColumn("block", F.floor(F.col("position") / ARC_BLOCK)), "arcs")
    so_far = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)       # a row for each ARC_BLOCK arcs
    offset = worth.groupBy("block").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s")).select("block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in "ls"))
    sums = (worth.select("arc", "leaf", "saved", "block", F.sum("leaf").over(so_far).alias("leaves"), F.sum("saved").over(so_far).alias("saves")).join(offset, "block")
            .select(F.shiftright("arc", 1).alias("node"), (F.col("arc") % 2 == 1).alias("leaving"), (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saves") + F.col("s")).alias("saves"), "leaf", "saved"))
    sign = F.when(F.col("leaving"), F.lit(1)).otherwise(F.lit(-1))
    subtree = sums.groupBy("node").agg(F.sum(sign * F.col("leaves") + F.col("leaf")).alias("n_leaves"), F.sum(sign * F.col("saves") + F.col("saved")).alias("saved_tokens"))
    return (family.join(subtree, "node").join(ends, ["k1", "k2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
