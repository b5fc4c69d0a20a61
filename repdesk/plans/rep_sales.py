"""Rep scorecards: monthly sales, quotas in force, attainment, branch
leaderboards and management-tree rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, ratio
from repdesk.functions.timeutil import month_start
from repdesk.operators.graph import resolve_chains
from repdesk.plans.branch_sales import LOCAL_SALES_SQL, RANGE_END, RANGE_START, branch_documents
from repdesk.plans.common import WALK_IN_ACCOUNT, dim, document_totals, sales_lines
from repdesk.sources.tables import Tables


def rep_month_documents(invoices, lines, branches) -> DataFrame:
    docs = branch_documents(invoices, lines, branches)
    return (docs.filter(F.col("rep_id").isNotNull())
            .withColumn("month", month_start("sale_date")))


def monthly_rep_sales(invoices, lines, branches) -> DataFrame:
    docs = rep_month_documents(invoices, lines, branches)
    buyer = F.when(F.col("account_id") != WALK_IN_ACCOUNT, F.col("account_id"))
    return (docs.groupBy("rep_id", "month")
            .agg(F.sum("net").alias("_net"), F.count(F.lit(1)).alias("documents"),
                 F.count_distinct(buyer).alias("accounts"))
            .select("rep_id", "month", cents(F.col("_net")).alias("net_sales"),
                    "documents", "accounts"))


def monthly_rep_sales_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_rep_sales(t.invoices, t.invoice_lines, t.branches)


REP_MONTH_SQL = f"""
SELECT rep_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(net) AS net,
       count(DISTINCT invoice_id) AS documents,
       count(DISTINCT CASE WHEN account_id <> 1 THEN account_id END) AS accounts
FROM ({LOCAL_SALES_SQL}) s WHERE rep_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_REP_SALES_SQL = f"""
SELECT rep_id, month, CAST(round(net, 2) AS DECIMAL(18,2)) AS net_sales, documents, accounts
FROM ({REP_MONTH_SQL}) m
"""


def quota_current(quotas: DataFrame) -> DataFrame:
    """The target in force per rep and month: the latest loaded row wins.

    Rows equal in (rep_id, month, loaded_at) are copies, so the amount at the
    latest loaded_at is unique.
    """
    return (quotas.groupBy("rep_id", "month")
            .agg(F.max_by("amount", "loaded_at").alias("amount"),
                 F.max("loaded_at").alias("loaded_at"),
                 (F.count_distinct("loaded_at") > 1).alias("restated")))


def quota_current_job(spark: SparkSession, base: str) -> DataFrame:
    return quota_current(Tables(spark, base).quotas)


QUOTA_CURRENT_SQL = """
SELECT rep_id, month, arg_max(amount, loaded_at) AS amount, max(loaded_at) AS loaded_at,
       count(DISTINCT loaded_at) > 1 AS restated
FROM quotas GROUP BY rep_id, month
"""


def quota_attainment(invoices, lines, branches, quotas, reps,
                     start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    first, last = start.replace(day=1), end.replace(day=1)
    sales = (monthly_rep_sales(invoices, lines, branches).select("rep_id", "month", "net_sales"))
    q = quota_current(quotas).select("rep_id", "month", F.col("amount").alias("quota"))
    both = (sales.join(q, ["rep_id", "month"], "full")
            .filter(F.col("month").between(F.lit(first), F.lit(last))))
    r = dim(reps.select("rep_id", "branch_id"), "reps")
    att = ratio(F.coalesce(F.col("net_sales"), F.lit(0)), F.col("quota"), 4, "decimal(12,4)")
    return (both.join(r, "rep_id", "left")
            .select("rep_id", "month", "branch_id", "quota",
                    F.coalesce(F.col("net_sales"), F.lit(0).cast("decimal(18,2)")).alias("net_sales"),
                    att.alias("attainment"))
            .withColumn("met", F.col("attainment") >= 1))


def quota_attainment_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quota_attainment(t.invoices, t.invoice_lines, t.branches, t.quotas, t.reps)


QUOTA_ATTAINMENT_SQL = f"""
WITH s AS ({MONTHLY_REP_SALES_SQL}), q AS ({QUOTA_CURRENT_SQL}),
b AS (SELECT coalesce(s.rep_id, q.rep_id) AS rep_id, coalesce(s.month, q.month) AS month,
             q.amount AS quota, coalesce(s.net_sales, 0) AS net_sales
      FROM s FULL JOIN q ON s.rep_id = q.rep_id AND s.month = q.month)
SELECT b.rep_id, b.month, r.branch_id, b.quota, CAST(b.net_sales AS DECIMAL(18,2)) AS net_sales,
       CAST(round(b.net_sales / nullif(b.quota, 0), 4) AS DECIMAL(12,4)) AS attainment,
       CAST(round(b.net_sales / nullif(b.quota, 0), 4) AS DECIMAL(12,4)) >= 1 AS met
FROM b LEFT JOIN reps r USING (rep_id)
WHERE b.month BETWEEN DATE '2025-01-01' AND DATE '2026-06-01'
"""


def rep_leaderboard(invoices, lines, branches, reps) -> DataFrame:
    sales = monthly_rep_sales(invoices, lines, branches).select("rep_id", "month", "net_sales")
    r = dim(reps.select("rep_id", "branch_id"), "reps")
    s = sales.join(r, "rep_id")
    grp = Window.partitionBy("branch_id", "month")
    return s.select(
        "branch_id", "month", "rep_id", "net_sales",
        F.dense_rank().over(grp.orderBy(F.col("net_sales").desc())).cast("int").alias("dense_rank"),
        ratio(F.col("net_sales"), F.sum("net_sales").over(grp)).alias("share"))


def rep_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rep_leaderboard(t.invoices, t.invoice_lines, t.branches, t.reps)


REP_LEADERBOARD_SQL = f"""
WITH s AS (SELECT r.branch_id, m.month, m.rep_id, m.net_sales
           FROM ({MONTHLY_REP_SALES_SQL}) m JOIN reps r USING (rep_id))
SELECT branch_id, month, rep_id, net_sales,
       CAST(dense_rank() OVER (PARTITION BY branch_id, month ORDER BY net_sales DESC) AS INTEGER) AS dense_rank,
       CAST(round(net_sales / nullif(sum(net_sales) OVER (PARTITION BY branch_id, month), 0), 4) AS DECIMAL(10,4)) AS share
FROM s
"""


def manager_rollup_sales(invoices, lines, reps) -> DataFrame:
    """Own and whole-tree sales of every rep, following manager links to any depth."""
    own = (document_totals(sales_lines(invoices, lines, F.col("rep_id").isNotNull()))
           .groupBy("rep_id").agg(F.sum("net").alias("own")))
    chains = resolve_chains(reps.select("rep_id", "manager_id"), "rep_id", "manager_id")
    # (member, head) for the member itself and every manager above it
    pairs = chains.select(F.col("rep_id").alias("member"),
                          F.posexplode("path").alias("step", "head"))
    with_sales = pairs.join(own.withColumnRenamed("rep_id", "member"), "member", "left")
    team = with_sales.groupBy(F.col("head").alias("rep_id")).agg(
        F.sum("own").alias("_team"), F.count(F.lit(1)).alias("team_size"))
    depth = chains.select("rep_id", (F.size("path") - 1).cast("int").alias("depth"))
    return (reps.select("rep_id").join(own, "rep_id", "left").join(team, "rep_id", "left")
            .join(depth, "rep_id", "left")
            .select("rep_id", cents(F.coalesce(F.col("own"), F.lit(0))).alias("own_sales"),
                    cents(F.coalesce(F.col("_team"), F.lit(0))).alias("team_sales"),
                    "team_size", "depth"))


def manager_rollup_sales_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return manager_rollup_sales(t.invoices, t.invoice_lines, t.reps)


MANAGER_ROLLUP_SALES_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines),
own AS (SELECT i.rep_id, sum(CAST(l.qty AS DECIMAL(38,3)) * l.unit_price * (100 - coalesce(l.discount_pct, 0)) * 0.01) AS own
        FROM l JOIN invoices i USING (invoice_id)
        WHERE i.status = 'issued' AND i.rep_id IS NOT NULL GROUP BY i.rep_id),
walk(member, head, path) AS (
  SELECT rep_id, rep_id, [rep_id] FROM reps
  UNION ALL
  SELECT w.member, r.manager_id, list_append(w.path, r.manager_id)
  FROM walk w JOIN reps r ON r.rep_id = w.head
  JOIN reps m ON m.rep_id = r.manager_id
  WHERE NOT list_contains(w.path, r.manager_id)),
team AS (SELECT w.head AS rep_id, sum(o.own) AS team, count(*) AS team_size
         FROM walk w LEFT JOIN own o ON o.rep_id = w.member GROUP BY w.head),
depth AS (SELECT member AS rep_id, CAST(max(len(path)) - 1 AS INTEGER) AS depth FROM walk GROUP BY member)
SELECT r.rep_id, CAST(round(coalesce(o.own, 0), 2) AS DECIMAL(18,2)) AS own_sales,
       CAST(round(coalesce(t.team, 0), 2) AS DECIMAL(18,2)) AS team_sales, t.team_size, d.depth
FROM reps r LEFT JOIN own o USING (rep_id) LEFT JOIN team t USING (rep_id) LEFT JOIN depth d USING (rep_id)
"""
