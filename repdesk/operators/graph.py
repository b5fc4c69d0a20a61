"""Graph operators over DataFrames: chain resolution and connected components.

Both iterate joins from the Spark driver until nothing changes; each round is
a distributed join and aggregation, and lineage is cut every few rounds by
checkpointing into the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repdesk.operators.joins import join_values
from repdesk.session import checkpoint_dir, materialize

CHECKPOINT_EVERY = 4


def resolve_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Follow ``parent`` links from every node until a null, an unknown id or a repeat.

    Returns one row per node: ``node``, ``path`` (array of known nodes visited,
    starting with the node itself) and ``stop``: 'end' when the chain left the
    known nodes or reached a null, 'loop' when the next link repeats a visited
    node; ``loop_at`` is then the index in ``path`` where the loop starts.
    """
    checkpoint_dir(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("_cur"), F.col(parent).alias("_next")).dropDuplicates(["_cur"])
    known = nodes.select(F.col(node).alias("_known")).distinct()
    state = nodes.select(F.col(node).alias("node"), F.array(F.col(node)).alias("path"))
    done = None
    for rnd in count():
        step = (state.withColumn("_cur", F.element_at("path", -1))
                .join(links, "_cur", "left")
                .join(known, F.col("_next") == F.col("_known"), "left"))
        finished = step.filter(F.col("_known").isNull() | F.array_contains("path", F.col("_next")))
        finished = finished.select(
            "node", "path",
            F.when(F.col("_known").isNull(), F.lit("end")).otherwise(F.lit("loop")).alias("stop"),
            F.when(F.col("_known").isNotNull(),
                   F.array_position("path", F.col("_next")) - 1).cast("int").alias("loop_at"))
        done = finished if done is None else done.unionByName(finished)
        state = (step.filter(F.col("_known").isNotNull() & ~F.array_contains("path", F.col("_next")))
                 .select("node", F.concat("path", F.array(F.col("_next"))).alias("path")))
        if rnd % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            state = state.checkpoint(eager=True)
            done = done.checkpoint(eager=True)
        if state.isEmpty():
            break
    return done.withColumnRenamed("node", node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph (``member``, ``token``).

    A token links every member to its smallest one, so a token shared by a
    huge number of members gives one link per member, and a token of a single
    member gives none. Returns (member, component), the component being its
    smallest member.
    """
    e = edges.select("member", "token").distinct()
    first = e.groupBy("token").agg(F.min("member").alias("first"), F.count("*").alias("n"))
    links = (e.join(first.filter("n > 1").drop("n"), "token")
             .select(F.col("member").alias("a"), F.col("first").alias("b")))
    found = linked_components(links)
    return (e.select("member").distinct()
            .join(found.withColumnRenamed("node", "member"), "member", "left")
            .select("member", F.coalesce("component", "member").alias("component")))


def linked_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the pairs (``a``, ``b``).

    Returns (node, component) for every node that has a link to another one;
    the component is its smallest node. Each round links the neighbours of a
    node to the smallest among them, from the larger and then from the
    smaller side, which halves distances at least: a chain of a thousand
    links ends after about ten rounds. Rounds go on until each node has one
    link, to a node that has none to a smaller one.
    """
    pair = [F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")]
    e = materialize(links.filter("a <> b").select(*pair).distinct(), "links")
    while True:
        ways = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = ways.groupBy("u").agg(F.min("v").alias("m"))
        # a node may be linked with much of the graph
        large = materialize(join_values(e.select(F.col("lo").alias("u"), F.col("hi").alias("v")), least, "u")
                            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct(), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (join_values(large, least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(least.select("hi", F.col("m").alias("lo"))).distinct())
        e = materialize(small, "links")
        roots = e.select(F.col("lo").alias("hi")).distinct()
        if (e.join(roots, "hi", "left_semi").isEmpty()
                and e.groupBy("hi").count().filter("count > 1").isEmpty()):
            break
    nodes = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.unionByName(e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
