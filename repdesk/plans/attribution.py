"""Share of purchases owed to each contact channel, from whole contact histories.

The contacts between two purchases of a customer form a path that ends sold or
unsold.  Steps between channels give a Markov chain, and a channel is worth
what the chance of a sale loses without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.text import is_reached
from repdesk.plans.common import WALK_IN_ACCOUNT, customer_purchases, latest_activities
from repdesk.session import materialize
from repdesk.sources.tables import Tables


NEWEST_FIRST = ("at", "buys", "id")


def contacts_and_purchases(activities: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reached contacts (buys 0) and purchases (buys 1) of known customers; of equal instants, the purchase comes last."""
    contacts = latest_activities(activities).filter(
        is_reached(F.col("outcome")) & F.col("account_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT))
    none = F.lit(None).cast("string")
    return contacts.select("account_id", F.col("occurred_at").alias("at"), F.lit(0).alias("buys"), F.col("activity_id").alias("id"), "channel", "outcome").unionByName(
        customer_purchases(invoices).select("account_id", F.col("issued_at").alias("at"), F.lit(1).alias("buys"),
                                            F.col("invoice_id").alias("id"), none.alias("channel"), none.alias("outcome")))


def contact_steps(activities: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each reached contact with what follows it.

    Returns channel, opens (it begins a path), next_channel (null at a path's
    end), sold (the path ends with a purchase right after it) and invoice_id
    (the purchase that ends the path, null if there is none).
    """
    events = contacts_and_purchases(activities, invoices)
    newest_first = Window.partitionBy("account_id").orderBy(*map(F.desc, NEWEST_FIRST))
    until_now = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select(
        "buys", "channel", F.coalesce(F.lead("buys").over(newest_first) == 1, F.lit(True)).alias("opens"),
        F.lag("channel").over(newest_first).alias("next_channel"),
        F.coalesce(F.lag("buys").over(newest_first) == 1, F.lit(False)).alias("sold"),
        F.last(F.when(F.col("buys") == 1, F.col("id")), ignorenulls=True).over(until_now).alias("invoice_id"),
    ).filter("buys = 0").drop("buys")


def sale_chance(start: np.ndarray, steps: np.ndarray, sold: np.ndarray) -> float:
    """Chance to get from the start to a sale, from the chances of single steps."""
    return float(start @ np.linalg.solve(np.eye(len(sold)) - steps, sold))


def removal_effects(start: np.ndarray, steps: np.ndarray, sold: np.ndarray) -> list[float] | None:
    """What share of the chance of a sale is lost when all steps into a channel end unsold; None if there is no chance."""
    whole = sale_chance(start, steps, sold)
    if not whole:
        return None
    kept = 1 - np.eye(len(sold))
    return [1 - sale_chance(start * k, steps * k, sold) / whole for k in kept]


def channel_attribution(activities: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per channel: contacts, sold_paths (with the channel in them), removal_effect and share.

    Spark counts the steps; only their totals, a few rows for each pair of
    channels, reach the driver.
    """
    spark = activities.sparkSession
    steps = materialize(contact_steps(activities, invoices), "steps")
    totals = steps.groupBy("channel", "next_channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("opens").alias("opens"), F.count_if("sold").alias("sold")).collect()
    paths = {r.channel: r.n for r in steps.groupBy("channel").agg(F.count_distinct("invoice_id").alias("n")).collect()}
    names = sorted(paths)
    place = {name: k for k, name in enumerate(names)}
    start, sold, contacts, moves = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
    for r in totals:
        k = place[r.channel]
        contacts[k] += r.n
        start[k] += r.opens
        sold[k] += r.sold
        if r.next_channel is not None:
            moves[k, place[r.next_channel]] += r.n
    effects = removal_effects(start / start.sum(), moves / contacts[:, None], sold / contacts) if names else None
    rows = [(name, int(contacts[k]), paths[name], *((effects[k], effects[k] / sum(effects)) if effects else (None, None)))
            for k, name in enumerate(names)]
    return spark.createDataFrame(rows, "channel string, contacts bigint, sold_paths bigint, removal_effect double, share double")


def channel_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return channel_attribution(t.activities, t.invoices)
