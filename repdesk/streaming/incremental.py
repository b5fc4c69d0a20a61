"""Batch-incremental monthly branch sales and the per-rep call-list export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.money import cents
from repdesk.functions.timeutil import month_start
from repdesk.plans.common import document_totals, sales_lines, with_branch_clock
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import read_latest, write_version
from repdesk.streaming.feeds import fresh_root

MONTHLY_STATE = ("branch_id int, month date, net decimal(38,9), documents bigint, "
                 "last_received_at timestamp, through date")


def _batch_docs(t: Tables, branches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Issued documents received on UTC dates [first, last], with local month and net."""
    lo = F.lit(first.strftime("%Y-%m-%d 00:00:00")).cast("timestamp")
    hi = F.lit((last + dt.timedelta(days=1)).strftime("%Y-%m-%d 00:00:00")).cast("timestamp")
    cond = (F.col("received_at") >= lo) & (F.col("received_at") < hi)
    docs = document_totals(sales_lines(t.invoices, t.invoice_lines, cond))
    return with_branch_clock(docs, branches).withColumn("month", month_start("sale_date"))


def incremental_monthly_sales(spark: SparkSession, base: str, target: str,
                              days_per_batch: int = 1, max_batches: int | None = None) -> int:
    """Merge pending load days into the monthly table at ``target``, oldest first.

    Each batch takes the documents received on its UTC dates, sums them per
    (branch, month) and merges the sums into the months they touch, so a
    late document restates its month. Documents are unique, so merging is
    additive and equals a full recompute. The table records when the last
    merged document was received; a rerun takes up the documents received
    after it, on the same day too, and repeats nothing. Returns the number of
    batches merged.
    """
    t = Tables(spark, base)
    branches = t.branches
    cur = read_latest(spark, target, MONTHLY_STATE)
    done = None
    if cur is not None:
        row = cur.agg(F.max("last_received_at")).first()
        done = row[0] if row else None
    new = F.lit(True) if done is None else F.col("received_at") > F.lit(done)
    days = (t.invoices.filter((F.col("status") == "issued") & new)
            .select(F.to_date("received_at").alias("d")).distinct())
    pending = sorted(r["d"] for r in days.collect())  # one row per load day
    batches = [pending[i:i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    if max_batches is not None:
        batches = batches[:max_batches]
    if not batches:
        return 0
    # documents of all pending days, totalled once for this run; each batch
    # then takes its own load days from this frame
    pending_docs = (_batch_docs(t, branches, batches[0][0], batches[-1][-1]).filter(new)
                    .select("branch_id", "month", "net", "received_at",
                            F.to_date("received_at").alias("_rd"))
                    .persist())
    for chunk in batches:
        docs = pending_docs.filter(F.col("_rd").between(F.lit(chunk[0]), F.lit(chunk[-1])))
        delta = docs.groupBy("branch_id", "month").agg(
            F.sum("net").cast("decimal(38,9)").alias("net"), F.count(F.lit(1)).alias("documents"),
            F.max("received_at").alias("last_received_at"))
        prev = read_latest(spark, target, MONTHLY_STATE)
        parts = delta if prev is None else prev.drop("through").unionByName(delta)
        merged = (parts.groupBy("branch_id", "month")
                  .agg(F.sum("net").cast("decimal(38,9)").alias("net"),
                       F.sum("documents").alias("documents"),
                       F.max("last_received_at").alias("last_received_at"))
                  .withColumn("through", F.lit(chunk[-1])))
        write_version(merged.coalesce(1), target)
    pending_docs.unpersist()
    return len(batches)


def monthly_sales_table(spark: SparkSession, target: str) -> DataFrame:
    s = read_latest(spark, target, MONTHLY_STATE)
    if s is None:
        s = spark.createDataFrame([], MONTHLY_STATE)
    return s.select("branch_id", "month", cents(F.col("net")).alias("net_sales"), "documents",
                    "last_received_at")


def incremental_monthly_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the monthly table from empty, merging a month of load days per batch."""
    target = fresh_root(spark, "incremental_monthly_sales")
    incremental_monthly_sales(spark, base, target, days_per_batch=31)
    return monthly_sales_table(spark, target)


INCREMENTAL_MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines),
d AS (SELECT i.invoice_id, i.branch_id, i.received_at,
             CAST(date_trunc('month', CAST(timezone(b.tz, i.issued_at) AS DATE)) AS DATE) AS month,
             sum(CAST(l.qty AS DECIMAL(38,3)) * l.unit_price * (100 - coalesce(l.discount_pct, 0)) * 0.01) AS net
      FROM invoices i JOIN l USING (invoice_id) JOIN branches b USING (branch_id)
      WHERE i.status = 'issued' GROUP BY ALL)
SELECT branch_id, month, CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales, count(*) AS documents,
       max(received_at) AS last_received_at
FROM d GROUP BY branch_id, month
"""


def rep_call_list(accounts, invoices, lines, activities, as_of: dt.datetime | None = None) -> DataFrame:
    """Each rep's call list: reactivation targets first, then uncovered recent buyers."""
    from repdesk.plans.customers import AS_OF, portfolio_coverage_gaps, reactivation_targets
    as_of = as_of or AS_OF
    react = reactivation_targets(accounts, invoices, lines, as_of).select(
        "rep_id", "account_id", F.lit("reactivate").alias("reason"), F.col("rank").alias("priority"))
    cover = portfolio_coverage_gaps(accounts, activities, invoices, as_of).select(
        "rep_id", "account_id", F.lit("coverage").alias("reason"), F.lit(100).alias("priority"))
    cover = cover.join(react.select("rep_id", "account_id"), ["rep_id", "account_id"], "left_anti")
    a = accounts.select("account_id", F.trim("legal_name").alias("legal_name"), "phone")
    return (react.unionByName(cover).join(a, "account_id")
            .select("rep_id", "account_id", "reason", F.col("priority").cast("int"), "legal_name", "phone"))


def export_call_lists(spark: SparkSession, base: str, out_root: str,
                      as_of: dt.datetime | None = None) -> str:
    """Write the lists for ``as_of`` as one folder per rep (``rep_id=<id>``).

    A new export for the same date becomes the newest version under that
    date's folder, which readers take in place of the previous one.
    """
    from repdesk.plans.customers import AS_OF
    as_of = as_of or AS_OF
    t = Tables(spark, base)
    df = rep_call_list(t.accounts, t.invoices, t.invoice_lines, t.activities, as_of)
    root = os.path.join(out_root, f"as_of={as_of.date().isoformat()}")
    return write_version(df.repartition("rep_id"), root, partition_by=["rep_id"])


CALL_LIST = "rep_id bigint, account_id bigint, reason string, priority int, legal_name string, phone string"


def rep_call_list_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the lists, one folder per rep, and return their rows as written."""
    written = export_call_lists(spark, base, fresh_root(spark, "rep_call_lists"))
    return (spark.read.schema(CALL_LIST).parquet(written)
            .select("rep_id", "account_id", "reason", "priority", "legal_name", "phone"))


def _call_list_sql() -> str:
    from repdesk.plans.customers import PORTFOLIO_COVERAGE_GAPS_SQL, REACTIVATION_TARGETS_SQL
    return f"""
WITH r AS ({REACTIVATION_TARGETS_SQL}), c AS ({PORTFOLIO_COVERAGE_GAPS_SQL}),
u AS (SELECT rep_id, account_id, 'reactivate' AS reason, rank AS priority FROM r
      UNION ALL
      SELECT c.rep_id, c.account_id, 'coverage', 100 FROM c
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.rep_id = c.rep_id AND r.account_id = c.account_id))
SELECT u.rep_id, u.account_id, u.reason, CAST(u.priority AS INTEGER) AS priority, trim(a.legal_name) AS legal_name, a.phone
FROM u JOIN accounts a USING (account_id)
"""


REP_CALL_LIST_EXPORT_SQL = _call_list_sql()
