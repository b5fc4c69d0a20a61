"""Orders of contacts that often precede a purchase, and how often the same orders end without one."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.operators.joins import bounded_broadcast
from repdesk.plans.attribution import NEWEST_FIRST, contacts_and_purchases
from repdesk.session import materialize
from repdesk.sources.tables import Tables

SEQUENCE_BROADCAST_ROWS = 500_000


def contact_paths(activities: DataFrame, invoices: DataFrame) -> DataFrame:
    """The contacts between two purchases of a customer in order, as ``channel:outcome``, and whether a purchase ends them."""
    newest_first = Window.partitionBy("account_id").orderBy(*map(F.desc, NEWEST_FIRST)).rowsBetween(Window.unboundedPreceding, 0)
    ends = F.last(F.when(F.col("buys") == 1, F.col("id")), ignorenulls=True).over(newest_first)
    contacts = contacts_and_purchases(activities, invoices).withColumn("invoice_id", ends).filter("buys = 0")
    in_order = F.array_sort(F.collect_list(F.struct("at", "id", F.concat_ws(":", "channel", "outcome").alias("step"))))
    return contacts.groupBy("account_id", "invoice_id").agg(in_order["step"].alias("steps")).select("steps", F.col("invoice_id").isNotNull().alias("sold"))


def frequent_sequences(paths: DataFrame, min_share: float) -> DataFrame:
    """All sequences that at least ``min_share`` of the sold paths contain, other steps between theirs allowed.

    Sequences grow by one step at a time. Each keeps what is left of the paths
    behind its first occurrence, so a longer one only looks there; a sequence
    that is too rare is dropped with all that begin with it. Equal paths are
    one row. Sequences are counted before remainders are kept, so only counts
    are shuffled, and only remainders of frequent ones stored. None if no path
    is sold.
    """
    grown = materialize(paths.groupBy(F.array().cast("array<string>").alias("steps"), F.col("steps").alias("rest")).agg(
        F.count_if("sold").alias("sold_paths"), F.count_if(~F.col("sold")).alias("unsold_paths")), "paths")
    sold = grown.agg(F.sum("sold_paths")).first()[0] or 0
    enough = max(1, math.ceil(Decimal(str(min_share)) * sold))
    counts = [F.sum(c).alias(c) for c in ("sold_paths", "unsold_paths")]
    levels = []
    while True:
        longer = (grown.withColumn("step", F.explode(F.array_distinct("rest")))
                  .select(F.concat("steps", F.array("step")).alias("steps"), F.expr("slice(rest, int(array_position(rest, step)) + 1, size(rest))").alias("rest"),
                          "sold_paths", "unsold_paths"))
        frequent = materialize(longer.groupBy("steps").agg(*counts).filter(F.col("sold_paths") >= enough), "frequent")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        kept = bounded_broadcast(frequent.select("steps"), SEQUENCE_BROADCAST_ROWS)
        grown = materialize(longer.filter(F.size("rest") > 0).join(kept, "steps", "left_semi"), "sequences")
    return reduce(DataFrame.unionByName, levels).withColumn("sold_share", F.col("sold_paths") / (F.col("sold_paths") + F.col("unsold_paths")))


def contact_sequences(activities: DataFrame, invoices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """One row per sequence: steps, sold_paths and unsold_paths that contain it, and sold_share."""
    return frequent_sequences(contact_paths(activities, invoices), min_share)


def contact_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contact_sequences(t.activities, t.invoices)
