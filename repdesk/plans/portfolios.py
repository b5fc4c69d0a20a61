"""Customers without a working rep, handed out evenly within their branch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.operators.ranking import positions_in_groups
from repdesk.plans.common import WALK_IN_ACCOUNT, dim
from repdesk.sources.tables import Tables


def working_reps(reps: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.lit(as_of)
    return reps.filter((F.col("hired_on") <= day) & (F.col("left_on").isNull() | (F.col("left_on") >= day)))


def portfolio_reassignment(accounts: DataFrame, reps: DataFrame, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """A new rep for each customer whose rep is missing, unknown or not working on ``as_of``.

    Each branch fills its least loaded reps up to one common level, as water
    fills a vessel: the level follows from the reps' present loads and the
    number of open customers, so every rep's share is known before any
    customer is assigned. Customers are then numbered within their branch and
    go to the rep whose share holds their number. Branches without a working
    rep leave their customers without one.
    """
    working = dim(working_reps(reps, as_of).select(F.col("rep_id").alias("new_rep_id"), F.col("branch_id").alias("rep_branch")), "reps")
    held = (accounts.filter(~F.col("account_id").eqNullSafe(F.lit(WALK_IN_ACCOUNT))).select("account_id", "branch_id", "rep_id")
            .join(working, F.col("rep_id") == F.col("new_rep_id"), "left"))
    open_ = held.filter(F.col("new_rep_id").isNull()).select("account_id", "branch_id", F.col("rep_id").alias("old_rep_id"))

    loads = held.groupBy("new_rep_id").agg(F.count(F.lit(1)).alias("load"))
    demand = open_.groupBy(F.col("branch_id").alias("rep_branch")).agg(F.count(F.lit(1)).alias("open"))
    by_load = Window.partitionBy("rep_branch").orderBy("load", "new_rep_id")
    branch = Window.partitionBy("rep_branch")
    up_to = by_load.rowsBetween(Window.unboundedPreceding, 0)
    vessel = (working.join(loads, "new_rep_id", "left").join(demand, "rep_branch")
              .withColumn("load", F.coalesce("load", F.lit(0)))
              .withColumn("place", F.row_number().over(by_load)).withColumn("below", F.sum("load").over(up_to))
              # reps that the open customers suffice to raise to this rep's load, this one included
              .withColumn("filled", F.max(F.when(F.col("place") * F.col("load") - F.col("below") <= F.col("open"), F.col("place"))).over(branch))
              .withColumn("total", F.max(F.when(F.col("place") == F.col("filled"), F.col("below") + F.col("open"))).over(branch))
              .filter(F.col("place") <= F.col("filled"))
              .withColumn("share", F.expr("total div filled") - F.col("load") + (F.col("place") <= F.col("total") % F.col("filled")).cast("int"))
              .withColumn("last", F.sum("share").over(up_to)))
    shares = dim(vessel.select("rep_branch", "new_rep_id", "last", (F.col("last") - F.col("share")).alias("before")), "reps")
    numbered = positions_in_groups(open_, ["branch_id"], [F.col("account_id")])
    mine = (F.col("branch_id") == F.col("rep_branch")) & (F.col("pos") > F.col("before")) & (F.col("pos") <= F.col("last"))
    return numbered.join(shares, mine, "left").select("account_id", "branch_id", "old_rep_id", "new_rep_id")


def portfolio_reassignment_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return portfolio_reassignment(t.accounts, t.reps)
