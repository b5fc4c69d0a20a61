"""Curated building blocks shared by the sales jobs.

The raw line table repeats some (invoice_id, line_no) rows as exact copies.
Every job reads lines through :func:`distinct_lines`, which hash-partitions
on ``invoice_id`` before dropping copies; the join to the headers and the
per-document rollup then reuse that partitioning, so the line table, the
largest input, is shuffled exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repdesk.functions.money import line_net
from repdesk.functions.timeutil import local_wall_clock
from repdesk.operators.dedupe import distinct_on, latest_per_key
from repdesk.operators.joins import bounded_broadcast
from repdesk.functions.text import norm_outcome
from repdesk.sources.tables import DIMENSION_ROW_LIMITS

WALK_IN_ACCOUNT = 1          # shared "final consumer" account of anonymous sales
DELIVERY_PRODUCT = 100000    # delivery charge line, not merchandise
SALE_TYPES = ("FAC", "BOL")  # invoices and receipts; NC is a credit note

HEADER_COLS = ["invoice_id", "doc_type", "branch_id", "account_id", "rep_id",
               "issued_at", "received_at", "status"]
LINE_COLS = ["invoice_id", "line_no", "product_id", "qty", "unit_price",
             "discount_pct", "tax_rate"]


def dim(df: DataFrame, table: str) -> DataFrame:
    """Broadcast a dimension table after checking it is within its bound."""
    return bounded_broadcast(df, DIMENSION_ROW_LIMITS[table])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_id, line_no), clustered by invoice_id.

    Lines are counted first, which for a Parquet table reads no column, so
    that a task's share of them doesn't grow with the table.
    """
    return distinct_on(lines.select(*LINE_COLS), ["invoice_id", "line_no"],
                       cluster=["invoice_id"], rows=lines.count())


def issued(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("status") == "issued")


def purchases(invoices: DataFrame) -> DataFrame:
    """Issued invoices and receipts (credit notes excluded)."""
    return issued(invoices).filter(F.col("doc_type").isin(*SALE_TYPES))


def customer_purchases(invoices: DataFrame) -> DataFrame:
    """Purchases by an identified customer (not null, not the walk-in account)."""
    return purchases(invoices).filter(
        F.col("account_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT))


def sales_lines(invoices: DataFrame, lines: DataFrame,
                header_filter=None) -> DataFrame:
    """Distinct lines of issued documents with header fields and ``net``.

    Credit-note lines keep their negative quantity, so ``net`` is negative
    for them. ``header_filter`` narrows the headers before the join (and is
    pushed to the Parquet scan).
    """
    heads = issued(invoices)
    if header_filter is not None:
        heads = heads.filter(header_filter)
    heads = heads.select(*[c for c in HEADER_COLS if c != "status"])
    return (distinct_lines(lines)
            .join(heads, "invoice_id")
            .withColumn("net", line_net()))


def with_branch_clock(df: DataFrame, branches: DataFrame, ts: str = "issued_at",
                      extra: list[str] | None = None) -> DataFrame:
    """Add the branch's local wall clock ``local_ts`` and date ``sale_date``."""
    b = dim(branches.select("branch_id", "tz", *(extra or [])), "branches")
    return (df.join(b, "branch_id")
            .withColumn("local_ts", local_wall_clock(ts, "tz"))
            .withColumn("sale_date", F.to_date("local_ts"))
            .drop("tz"))


def document_totals(sales: DataFrame, group_extra: list[str] | None = None) -> DataFrame:
    """Roll distinct sales lines up to one row per document.

    The input is already clustered by invoice_id, so this aggregation needs
    no shuffle; every report after it works on documents, not lines.
    """
    keys = ["invoice_id", "doc_type", "branch_id", "account_id", "rep_id",
            "issued_at", "received_at"] + (group_extra or [])
    return sales.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.sum(F.col("net") * F.col("tax_rate")).alias("tax"),
        F.count(F.lit(1)).alias("lines"))


def latest_activities(activities: DataFrame) -> DataFrame:
    """One row per activity_id, the one logged last; outcome normalized.

    Corrections re-log an activity with a later ``logged_at``; rows equal in
    (activity_id, logged_at) are exact copies, so any of them may be kept.
    """
    return (latest_per_key(activities, ["activity_id"], [F.col("logged_at").desc()])
            .withColumn("outcome", norm_outcome("outcome")))
