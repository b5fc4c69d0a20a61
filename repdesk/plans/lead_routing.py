"""Leads that nobody has contacted yet, given to reps with room so that the most sales can be expected."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.operators.ranking import positions_in_groups
from repdesk.plans.common import dim, latest_activities
from repdesk.plans.consent import refused_leads
from repdesk.plans.leads import lead_ingest
from repdesk.plans.portfolios import working_reps
from repdesk.sources.tables import Tables


def open_leads(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """Valid leads of people who agree to be contacted and whom no activity names."""
    agreed = refused_leads(leads).filter(~F.col("erased")).select("lead_uid")
    contacted = activities.filter(F.col("lead_uid").isNotNull()).select("lead_uid")
    return (lead_ingest(leads).select("lead_uid", "source", "received_at")
            .join(agreed, "lead_uid", "left_semi").join(contacted, "lead_uid", "left_anti"))


def sale_chances(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """How often a rep's contacts with leads of a source end in a sale, drawn towards one in ten where there are few."""
    sources = leads.select("lead_uid", "source").dropDuplicates(["lead_uid"])
    contacts = latest_activities(activities.select("activity_id", "rep_id", "lead_uid", "outcome", "logged_at"))
    return (contacts.filter(F.col("lead_uid").isNotNull()).join(sources, "lead_uid").groupBy("source", "rep_id")
            .agg(((F.count_if(F.col("outcome") == "sale") + 1) / (F.count(F.lit(1)) + 10)).alias("value")))


def best_shares(values: np.ndarray, leads: np.ndarray, capacity: int) -> np.ndarray:
    """How many leads of each source (row) every rep (column) gets for the greatest sum of values.

    Leads are added a few at a time. Each addition takes the chain with the
    highest gain: a lead goes to a rep with room, or takes the place of one
    from another source, which moves on in the same way. That keeps the sum the
    greatest possible for the number of leads given out so far.
    """
    given, room, left = np.zeros(values.shape, dtype=int), np.full(values.shape[1], capacity), np.array(leads)
    sources = np.arange(len(values))
    while left.any() and room.any():
        direct = np.where(room > 0, values, -np.inf)
        gain, rep, then = direct.max(axis=1), direct.argmax(axis=1), np.full(len(values), -1)
        swaps = np.where(given[None] > 0, values[:, None] - values[None], -np.inf)    # source, displaced source, rep
        swap_gain, swap_rep = swaps.max(axis=2), swaps.argmax(axis=2)
        for _ in sources[1:]:
            onward = swap_gain + gain[None]
            displaced = onward.argmax(axis=1)
            better = onward.max(axis=1) > gain + 1e-12
            gain = np.where(better, onward.max(axis=1), gain)
            rep, then = np.where(better, swap_rep[sources, displaced], rep), np.where(better, displaced, then)
        chain = [int(np.where(left > 0, gain, -np.inf).argmax())]
        while then[chain[-1]] >= 0:
            chain.append(int(then[chain[-1]]))
        n = min(left[chain[0]], room[rep[chain[-1]]], *(given[t, rep[s]] for s, t in zip(chain, chain[1:])))
        for s, t in zip(chain, chain[1:]):
            given[t, rep[s]] -= n
        for s in chain:
            given[s, rep[s]] += n
        left[chain[0]] -= n
        room[rep[chain[-1]]] -= n
    return given


def lead_assignment(leads: DataFrame, activities: DataFrame, reps: DataFrame, as_of: dt.date = dt.date(2026, 7, 1), capacity: int = 5) -> DataFrame:
    """One row per assigned lead: lead_uid, rep_id and value, the chance of a sale.

    Leads of one source are worth the same to a rep, so the driver only decides
    how many of each source a rep gets, from a table of sources and working
    reps that doesn't grow with the leads. Spark numbers the leads of each
    source, those that have waited longest first, and the numbers find their
    reps. No rep gets more than ``capacity`` leads, and none is left out while
    a rep has room.
    """
    spark = leads.sparkSession
    waiting = positions_in_groups(open_leads(leads, activities), ["source"], [F.col("received_at"), F.col("lead_uid")])
    counts = {r.source: r.n for r in waiting.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    working = working_reps(reps, as_of).select("rep_id")
    ids, sources = sorted(r.rep_id for r in working.collect()), sorted(counts)
    values = np.full((len(sources), len(ids)), 1 / 10)
    for r in sale_chances(leads, activities).join(dim(working, "reps"), "rep_id").filter(F.col("source").isin(sources)).collect():
        values[sources.index(r.source), np.searchsorted(ids, r.rep_id)] = r.value
    places = []
    for source, row, chances in zip(sources, best_shares(values, np.array([counts[s] for s in sources]), capacity), values):
        for pos, k in enumerate(np.repeat(np.arange(len(ids)), row), start=1):
            places.append((source, pos, ids[k], float(chances[k])))
    return (waiting.join(dim(spark.createDataFrame(places, "source string, pos bigint, rep_id bigint, value double"), "reps"), ["source", "pos"])
            .select("lead_uid", "rep_id", "value"))


def lead_assignment_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lead_assignment(t.leads, t.activities, t.reps)
