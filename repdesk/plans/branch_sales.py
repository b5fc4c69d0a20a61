"""Branch sales on the local business calendar: daily, monthly trend,
moving average, anomalies, zone rollup and the weekday/hour heatmap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, count_ratio, half_up, line_net, ratio
from repdesk.functions.timeutil import iso_weekday, month_start
from repdesk.plans.common import (SALE_TYPES, document_totals, sales_lines,
                                  with_branch_clock)
from repdesk.sources.tables import Tables

RANGE_START = dt.date(2025, 1, 1)
RANGE_END = dt.date(2026, 6, 30)


def branch_documents(invoices: DataFrame, lines: DataFrame, branches: DataFrame,
                     extra: list[str] | None = None) -> DataFrame:
    """Issued documents with their line totals and local sale date."""
    docs = document_totals(sales_lines(invoices, lines))
    return with_branch_clock(docs, branches, extra=extra)


def daily_branch_sales(invoices: DataFrame, lines: DataFrame, branches: DataFrame) -> DataFrame:
    docs = branch_documents(invoices, lines, branches)
    return (docs.groupBy("branch_id", "sale_date").agg(
        F.count(F.when(F.col("doc_type").isin(*SALE_TYPES), 1)).alias("documents"),
        F.count(F.when(F.col("doc_type") == "NC", 1)).alias("credit_notes"),
        F.sum("net").alias("_net"), F.sum("tax").alias("_tax"))
        .select("branch_id", "sale_date", "documents", "credit_notes",
                cents(F.col("_net")).alias("net_sales"),
                cents(F.col("_tax")).alias("tax"),
                cents(F.col("_net") + F.col("_tax")).alias("gross")))


def daily_branch_sales_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_branch_sales(t.invoices, t.invoice_lines, t.branches)


SALES_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines)
SELECT i.invoice_id, l.line_no, l.product_id, l.qty, l.unit_price, l.discount_pct, l.tax_rate,
       i.doc_type, i.branch_id, i.account_id, i.rep_id, i.issued_at, i.received_at,
       CAST(l.qty AS DECIMAL(38,3)) * l.unit_price * (100 - coalesce(l.discount_pct, 0)) * 0.01 AS net
FROM l JOIN invoices i USING (invoice_id)
WHERE i.status = 'issued'
"""

LOCAL_SALES_SQL = f"""
WITH s AS ({SALES_LINES_SQL})
SELECT s.*, b.zone, timezone(b.tz, s.issued_at) AS local_ts,
       CAST(timezone(b.tz, s.issued_at) AS DATE) AS sale_date
FROM s JOIN branches b USING (branch_id)
"""

DAILY_BRANCH_SALES_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL})
SELECT branch_id, sale_date,
       count(DISTINCT CASE WHEN doc_type IN ('FAC', 'BOL') THEN invoice_id END) AS documents,
       count(DISTINCT CASE WHEN doc_type = 'NC' THEN invoice_id END) AS credit_notes,
       CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales,
       CAST(round(sum(net * tax_rate), 2) AS DECIMAL(18,2)) AS tax,
       CAST(round(sum(net) + sum(net * tax_rate), 2) AS DECIMAL(18,2)) AS gross
FROM s GROUP BY branch_id, sale_date
"""


# ---------------------------------------------------------------- monthly trend

def monthly_branch_net(invoices, lines, branches) -> DataFrame:
    docs = branch_documents(invoices, lines, branches)
    return (docs.groupBy("branch_id", month_start("sale_date").alias("month"))
            .agg(F.sum("net").alias("net")))


def branch_sales_trend(invoices: DataFrame, lines: DataFrame, branches: DataFrame,
                       start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """Months of every branch with zeros filled, growth rates and year to date."""
    from repdesk.operators.calendar import months_per_key
    cal = months_per_key(branches.select("branch_id"), start, end)
    m = monthly_branch_net(invoices, lines, branches)
    filled = (cal.join(m, ["branch_id", "month"], "left")
              .withColumn("net_sales", cents(F.coalesce(F.col("net"), F.lit(0)))))
    w = Window.partitionBy("branch_id").orderBy("month")
    ytd = Window.partitionBy("branch_id", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    prev = F.lag("net_sales", 1).over(w)
    year_ago = F.lag("net_sales", 12).over(w)
    return filled.select(
        "branch_id", "month", "net_sales",
        half_up(ratio(F.col("net_sales"), prev, 10, "decimal(30,10)") - 1, 4,
                "decimal(12,4)").alias("mom_growth"),
        half_up(ratio(F.col("net_sales"), year_ago, 10, "decimal(30,10)") - 1, 4,
                "decimal(12,4)").alias("yoy_growth"),
        F.sum("net_sales").over(ytd).cast("decimal(18,2)").alias("ytd"))


def branch_sales_trend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return branch_sales_trend(t.invoices, t.invoice_lines, t.branches)


BRANCH_SALES_TREND_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL}),
m AS (SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(net) AS net
      FROM s GROUP BY ALL),
cal AS (SELECT b.branch_id, CAST(t.range AS DATE) AS month
        FROM branches b, range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t),
f AS (SELECT c.branch_id, c.month, CAST(round(coalesce(m.net, 0), 2) AS DECIMAL(18,2)) AS net_sales
      FROM cal c LEFT JOIN m USING (branch_id, month))
SELECT branch_id, month, net_sales,
  CAST(round(net_sales / nullif(lag(net_sales, 1) OVER w, 0) - 1, 4) AS DECIMAL(12,4)) AS mom_growth,
  CAST(round(net_sales / nullif(lag(net_sales, 12) OVER w, 0) - 1, 4) AS DECIMAL(12,4)) AS yoy_growth,
  CAST(sum(net_sales) OVER (PARTITION BY branch_id, year(month) ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd
FROM f WINDOW w AS (PARTITION BY branch_id ORDER BY month)
"""


# ---------------------------------------------------------------- daily series

def daily_filled(invoices, lines, branches, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Every branch and calendar date in range, net sales (cents) 0 when none."""
    from repdesk.operators.calendar import days_per_key
    cal = days_per_key(branches.select("branch_id"), start, end, "sale_date")
    docs = branch_documents(invoices, lines, branches)
    d = docs.groupBy("branch_id", "sale_date").agg(F.sum("net").alias("net"))
    return (cal.join(d, ["branch_id", "sale_date"], "left")
            .select("branch_id", "sale_date",
                    cents(F.coalesce(F.col("net"), F.lit(0))).alias("net_sales")))


def daily_sales_moving_average(invoices, lines, branches, days: int = 7) -> DataFrame:
    w = Window.partitionBy("branch_id").orderBy("sale_date").rowsBetween(-(days - 1), 0)
    f = daily_filled(invoices, lines, branches)
    return f.withColumn("avg_7d", F.sum("net_sales").over(w).cast("double")
                        / F.count("net_sales").over(w))


def daily_sales_moving_average_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_sales_moving_average(t.invoices, t.invoice_lines, t.branches)


DAILY_FILLED_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL}),
d AS (SELECT branch_id, sale_date, sum(net) AS net FROM s GROUP BY ALL),
cal AS (SELECT b.branch_id, CAST(t.range AS DATE) AS sale_date
        FROM branches b, range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t)
SELECT c.branch_id, c.sale_date, CAST(round(coalesce(d.net, 0), 2) AS DECIMAL(18,2)) AS net_sales
FROM cal c LEFT JOIN d USING (branch_id, sale_date)
"""

DAILY_SALES_MOVING_AVERAGE_SQL = f"""
WITH f AS ({DAILY_FILLED_SQL})
SELECT branch_id, sale_date, net_sales,
  CAST(sum(net_sales) OVER w AS DOUBLE) / count(net_sales) OVER w AS avg_7d
FROM f WINDOW w AS (PARTITION BY branch_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_sales_anomalies(invoices, lines, branches, lookback: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Branch days more than ``threshold`` sample deviations from the prior weeks' mean."""
    f = daily_filled(invoices, lines, branches).withColumn("_x", F.col("net_sales").cast("double"))
    w = Window.partitionBy("branch_id").orderBy("sale_date").rowsBetween(-lookback, -1)
    first_day = RANGE_START + dt.timedelta(days=lookback)
    scored = (f.withColumn("mean_28d", F.avg("_x").over(w))
              .withColumn("std_28d", F.stddev_samp("_x").over(w))
              .filter(F.col("sale_date") >= F.lit(first_day)))
    return (scored.filter((F.col("std_28d") > 0)
                          & (F.abs(F.col("_x") - F.col("mean_28d")) > threshold * F.col("std_28d")))
            .select("branch_id", "sale_date", "net_sales", "mean_28d", "std_28d",
                    ((F.col("_x") - F.col("mean_28d")) / F.col("std_28d")).alias("z")))


def daily_sales_anomalies_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_sales_anomalies(t.invoices, t.invoice_lines, t.branches)


DAILY_SALES_ANOMALIES_SQL = f"""
WITH f AS ({DAILY_FILLED_SQL}),
g AS (SELECT *, avg(CAST(net_sales AS DOUBLE)) OVER w AS mean_28d,
             stddev_samp(CAST(net_sales AS DOUBLE)) OVER w AS std_28d
      FROM f WINDOW w AS (PARTITION BY branch_id ORDER BY sale_date
                          ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT branch_id, sale_date, net_sales, mean_28d, std_28d,
       (CAST(net_sales AS DOUBLE) - mean_28d) / std_28d AS z
FROM g WHERE sale_date >= DATE '2025-01-29' AND std_28d > 0
  AND abs(CAST(net_sales AS DOUBLE) - mean_28d) > 3 * std_28d
"""


# ---------------------------------------------------------------- rollups

def sales_rollup_zone_branch_month(invoices, lines, branches) -> DataFrame:
    """Net sales with branch, zone and grand subtotals (ROLLUP).

    Documents are summed to (zone, branch, month) first; the rollup's row
    expansion then runs on that small frame, not on lines.
    """
    docs = branch_documents(invoices, lines, branches, extra=["zone"])
    base = (docs.groupBy("zone", "branch_id", month_start("sale_date").alias("month"))
            .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("docs")))
    r = base.rollup("zone", "branch_id", "month").agg(
        F.sum("net").alias("_net"), F.sum("docs").alias("documents"),
        F.grouping_id().alias("_gid"))
    return r.select("zone", "branch_id", "month",
                    F.bit_count("_gid").cast("int").alias("level"),
                    cents(F.col("_net")).alias("net_sales"), "documents")


def sales_rollup_zone_branch_month_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_rollup_zone_branch_month(t.invoices, t.invoice_lines, t.branches)


SALES_ROLLUP_ZONE_BRANCH_MONTH_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL})
SELECT zone, branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(grouping(zone) + grouping(branch_id) + grouping(CAST(date_trunc('month', sale_date) AS DATE)) AS INTEGER) AS level,
       CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales,
       count(DISTINCT invoice_id) AS documents
FROM s GROUP BY ROLLUP (zone, branch_id, CAST(date_trunc('month', sale_date) AS DATE))
"""


def hourly_sales_heatmap(invoices, lines, branches) -> DataFrame:
    docs = branch_documents(invoices, lines, branches, extra=["zone"])
    return (docs.groupBy("zone", iso_weekday(F.col("sale_date")).alias("weekday"),
                         F.hour("local_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("net").alias("_net"))
            .select("zone", F.col("weekday").cast("int"), F.col("hour").cast("int"),
                    "documents", cents(F.col("_net")).alias("net_sales")))


def hourly_sales_heatmap_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hourly_sales_heatmap(t.invoices, t.invoice_lines, t.branches)


HOURLY_SALES_HEATMAP_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL})
SELECT zone, CAST(isodow(local_ts) AS INTEGER) AS weekday, CAST(hour(local_ts) AS INTEGER) AS hour,
       count(DISTINCT invoice_id) AS documents, CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales
FROM s GROUP BY ALL
"""


# ---------------------------------------------------------------- baskets

def basket_stats(invoices, lines, branches) -> DataFrame:
    """Mean and lower-median document value and basket breadth per branch-month."""
    from repdesk.operators.ranking import lower_median
    docs = (branch_documents(invoices, lines, branches)
            .filter(F.col("doc_type").isin(*SALE_TYPES))
            .withColumn("month", month_start("sale_date"))
            .select("invoice_id", "branch_id", "month", "net", "lines"))
    agg = docs.groupBy("branch_id", "month").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("net").alias("_sum"),
        F.avg(F.col("lines").cast("double")).alias("mean_lines"),
        F.max("lines").cast("int").alias("max_lines"))
    med = lower_median(docs, ["branch_id", "month"], "net", "invoice_id", "_median")
    return (agg.join(med, ["branch_id", "month"])
            .select("branch_id", "month", "documents",
                    cents(F.col("_sum") / F.col("documents")).alias("mean_value"),
                    cents(F.col("_median")).alias("median_value"),
                    "mean_lines", "max_lines"))


def basket_stats_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return basket_stats(t.invoices, t.invoice_lines, t.branches)


BASKET_STATS_SQL = f"""
WITH s AS ({LOCAL_SALES_SQL}),
d AS (SELECT invoice_id, branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             sum(net) AS value, count(*) AS lines
      FROM s WHERE doc_type IN ('FAC', 'BOL') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id, month ORDER BY value, invoice_id) AS pos,
             count(*) OVER (PARTITION BY branch_id, month) AS n FROM d)
SELECT branch_id, month, count(*) AS documents,
       CAST(CAST(sign(sum(value)) * ((2 * abs(CAST(sum(value) * 1000000000 AS HUGEINT)) + count(*) * 10000000)
                // (2 * count(*) * 10000000)) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS mean_value,
       CAST(round(max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN value END), 2) AS DECIMAL(18,2)) AS median_value,
       avg(CAST(lines AS DOUBLE)) AS mean_lines, CAST(max(lines) AS INTEGER) AS max_lines
FROM r GROUP BY branch_id, month
"""


def delivery_attach_rate(invoices, lines, branches) -> DataFrame:
    """Share of sales documents carrying a delivery-charge line, per branch-month.

    Copies of a line name the same product, so only delivery lines are read
    and shuffled.
    """
    from repdesk.plans.common import DELIVERY_PRODUCT, distinct_lines, purchases
    flags = (distinct_lines(lines.filter(F.col("product_id") == DELIVERY_PRODUCT))
             .groupBy("invoice_id")
             .agg(F.lit(1).alias("has_delivery"), F.sum(line_net()).alias("delivery_net")))
    docs = purchases(invoices).select("invoice_id", "branch_id", "issued_at")
    docs = with_branch_clock(docs.join(flags, "invoice_id", "left"), branches)
    return (docs.groupBy("branch_id", month_start("sale_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count(F.when(F.col("has_delivery") == 1, 1)).alias("with_delivery"),
                 F.sum("delivery_net").alias("_dn"))
            .select("branch_id", "month", "documents", "with_delivery",
                    count_ratio(F.col("with_delivery"), F.col("documents")).alias("rate"),
                    cents(F.coalesce(F.col("_dn"), F.lit(0))).alias("delivery_net")))


def delivery_attach_rate_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery_attach_rate(t.invoices, t.invoice_lines, t.branches)


DELIVERY_ATTACH_RATE_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines),
f AS (SELECT invoice_id, max(CASE WHEN product_id = 100000 THEN 1 ELSE 0 END) AS has_delivery,
             sum(CASE WHEN product_id = 100000 THEN CAST(qty AS DECIMAL(38,3)) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 END) AS delivery_net
      FROM l GROUP BY invoice_id),
d AS (SELECT i.invoice_id, i.branch_id,
             CAST(date_trunc('month', CAST(timezone(b.tz, i.issued_at) AS DATE)) AS DATE) AS month,
             f.has_delivery, f.delivery_net
      FROM invoices i JOIN branches b USING (branch_id) LEFT JOIN f USING (invoice_id)
      WHERE i.status = 'issued' AND i.doc_type IN ('FAC', 'BOL'))
SELECT branch_id, month, count(*) AS documents,
       count(CASE WHEN has_delivery = 1 THEN 1 END) AS with_delivery,
       CAST(round(count(CASE WHEN has_delivery = 1 THEN 1 END) / count(*), 4) AS DECIMAL(10,4)) AS rate,
       CAST(round(coalesce(sum(delivery_net), 0), 2) AS DECIMAL(18,2)) AS delivery_net
FROM d GROUP BY branch_id, month
"""
