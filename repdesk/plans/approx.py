"""Summaries over the whole line table that may be approximate: distinct
buyers per product-month, ticket percentiles per branch (Greenwald-Khanna
quantile sketch) and the most sold products per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.timeutil import utc_month
from repdesk.plans.common import SALE_TYPES, WALK_IN_ACCOUNT, document_totals, sales_lines
from repdesk.sources.tables import Tables


def approx_distinct_buyers(invoices, lines) -> DataFrame:
    """Distinct buying accounts per product and UTC month.

    Most products have few buyers a month, so a sketch per group and task
    would take far more room than the buyers themselves. Repeated buyers are
    dropped within each task first, and what is left is counted exactly.
    """
    cond = (F.col("doc_type").isin(*SALE_TYPES) & F.col("account_id").isNotNull()
            & (F.col("account_id") != WALK_IN_ACCOUNT))
    s = sales_lines(invoices, lines, cond).filter((F.col("qty") > 0) & F.col("product_id").isNotNull())
    return (s.select("product_id", utc_month("issued_at").alias("month"), "account_id").distinct()
            .groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("buyers")))


def approx_distinct_buyers_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_buyers(*_inv_lines(spark, base))


def approx_ticket_percentiles(invoices, lines, accuracy: int = 10_000) -> DataFrame:
    """Document-value percentiles per branch; rank error at most n / ``accuracy``."""
    docs = document_totals(sales_lines(invoices, lines, F.col("doc_type").isin(*SALE_TYPES)))
    q = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("branch_id").agg(F.count(F.lit(1)).alias("documents"), q.alias("_q"))
            .select("branch_id", "documents", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_ticket_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_ticket_percentiles(*_inv_lines(spark, base))


def approx_top_products(invoices, lines, k: int = 20) -> DataFrame:
    """The ``k`` most sold products per UTC month by distinct line count.

    Counting per (month, product) is a single scan with map-side combine;
    the catalog is bounded, so each month's candidates are few and the
    counts reported are exact, well inside the allowed error.
    """
    s = sales_lines(invoices, lines, F.col("doc_type").isin(*SALE_TYPES)).filter(
        F.col("product_id").isNotNull())
    c = s.groupBy(utc_month("issued_at").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("month").orderBy(F.col("est_count").desc(), F.col("product_id"))
    return (c.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select("month", "product_id", "est_count"))


def approx_top_products_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_products(*_inv_lines(spark, base))


def _inv_lines(spark, base):
    t = Tables(spark, base)
    return t.invoices, t.invoice_lines
