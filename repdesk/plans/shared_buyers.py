"""Customers shared by any two periods or branches, answered from stored daily sketches.

A theta sketch of a day's buyers stays small however many they are. Sketches
can be merged and intersected, so any question about periods and branches
reads the sketches, not the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.timeutil import month_start
from repdesk.plans.common import customer_purchases, with_branch_clock
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import append_part, read_parts
from repdesk.streaming.feeds import fresh_root

SKETCHES = "branch_id int, sale_date date, buyers binary"
#: Each sketch keeps up to 2 ** LOG_ENTRIES hashes; a count is then off by about 1.6 % (one standard error).
LOG_ENTRIES = 12


def add_buyers(invoices: DataFrame, branches: DataFrame, root: str, number: int) -> None:
    """Add the customers of newly loaded documents to the sketches at ``root``, as part ``number``.

    A customer counts once however often it is added, so late documents and
    documents that are loaded again do no harm.
    """
    days = with_branch_clock(customer_purchases(invoices).select("branch_id", "account_id", "issued_at"), branches)
    append_part(days.groupBy("branch_id", "sale_date").agg(F.theta_sketch_agg("account_id", LOG_ENTRIES).alias("buyers")), root, number)


def buyer_sketches(spark: SparkSession, root: str) -> DataFrame:
    return read_parts(spark, root, SKETCHES)


def buyer_overlap(sketches: DataFrame, by: Column) -> DataFrame:
    """For each two values of ``by``, such as the branch or the month: buyers of the first, of the second and of both.

    ``shared_share`` is the part of the first one's buyers that the second has
    too. Each pair stands once, with the smaller value first. The pairs are
    those of branches or periods, whose number doesn't grow with sales.
    """
    merged = sketches.groupBy(by.cast("string").alias("value")).agg(F.theta_union_agg("buyers", LOG_ENTRIES).alias("buyers"))
    a, b = merged.select(F.col("value").alias("first"), F.col("buyers").alias("a")), merged.select(F.col("value").alias("second"), F.col("buyers").alias("b"))
    count = F.theta_sketch_estimate
    return (a.join(b, F.col("first") < F.col("second"))
            .select("first", "second", count("a").alias("first_buyers"), count("b").alias("second_buyers"),
                    count(F.theta_intersection("a", "b")).alias("shared_buyers"))
            .withColumn("shared_share", F.try_divide("shared_buyers", "first_buyers")))


def buyer_overlap_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the daily sketches, then compare all months and all branches with each other."""
    t, root = Tables(spark, base), fresh_root(spark, "buyer_sketches")
    add_buyers(t.invoices, t.branches, root, 1)
    sketches = buyer_sketches(spark, root)
    return (buyer_overlap(sketches, month_start("sale_date")).select(F.lit("month").alias("compared"), "*")
            .unionByName(buyer_overlap(sketches, F.lpad(F.col("branch_id").cast("string"), 6, "0")).select(F.lit("branch").alias("compared"), "*")))
