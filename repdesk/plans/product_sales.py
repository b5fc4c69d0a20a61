"""Product and category views of sales: cube by category/channel/type,
monthly category pivot, credit-note rate, top products, ABC classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, ratio
from repdesk.functions.timeutil import ts_literal, utc_month
from repdesk.operators.calendar import months_per_key
from repdesk.plans.branch_sales import RANGE_END, RANGE_START, SALES_LINES_SQL
from repdesk.plans.common import (DELIVERY_PRODUCT, SALE_TYPES, dim, sales_lines,
                                  with_branch_clock)
from repdesk.sources.tables import Tables

# Product categories of the catalog, in the column order of the monthly pivot.
CATEGORIES = ["construccion", "electricidad", "herramientas", "pinturas", "limpieza",
              "alimentos", "oficina", "jardin", "gasfiteria", "seguridad"]
UNKNOWN = "unknown"


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` (lower case; 'unknown' for null or missing products)."""
    p = dim(products.select("product_id", F.lower("category").alias("_cat")), "products")
    return (sales.join(p, "product_id", "left")
            .withColumn("category", F.coalesce(F.col("_cat"), F.lit(UNKNOWN))).drop("_cat"))


LINES_WITH_CATEGORY_SQL = f"""
SELECT s.*, coalesce(lower(p.category), 'unknown') AS category
FROM ({SALES_LINES_SQL}) s LEFT JOIN products p USING (product_id)
"""


def sales_cube_category_channel(invoices, lines, products, reps) -> DataFrame:
    """Net sales and line counts over all 8 groupings of category, channel, type.

    Lines are first summed per (category, channel, doc_type); the cube's
    eight-fold row expansion runs on that handful of rows.
    """
    s = with_category(sales_lines(invoices, lines), products)
    r = dim(reps.select("rep_id", F.col("channel").alias("_ch")), "reps")
    s = (s.join(r, "rep_id", "left")
         .withColumn("channel", F.when(F.col("rep_id").isNull(), F.lit("none"))
                     .otherwise(F.col("_ch"))))
    base = s.groupBy("category", "channel", "doc_type").agg(
        F.sum("net").alias("net"), F.count(F.lit(1)).alias("n"))
    c = base.cube("category", "channel", "doc_type").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("net").alias("_net"), F.sum("n").alias("lines"))
    return c.select("category", "channel", "doc_type", "grouping",
                    cents(F.col("_net")).alias("net_sales"), "lines")


def sales_cube_category_channel_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_cube_category_channel(t.invoices, t.invoice_lines, t.products, t.reps)


SALES_CUBE_CATEGORY_CHANNEL_SQL = f"""
WITH s AS (SELECT c.*, CASE WHEN c.rep_id IS NULL THEN 'none' ELSE r.channel END AS channel
           FROM ({LINES_WITH_CATEGORY_SQL}) c LEFT JOIN reps r USING (rep_id))
SELECT category, channel, doc_type,
       CAST(grouping(category, channel, doc_type) AS INTEGER) AS "grouping",
       CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales, count(*) AS lines
FROM s GROUP BY CUBE (category, channel, doc_type)
"""


def category_month_pivot(invoices, lines, products,
                         start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """One row per UTC month, one net-sales column per category, plus unknown and total."""
    s = with_category(sales_lines(invoices, lines), products)
    monthly = s.groupBy(utc_month("issued_at").alias("month"), "category").agg(
        F.sum("net").alias("net"))
    cols = CATEGORIES + [UNKNOWN]
    wide = monthly.groupBy("month").pivot("category", cols).agg(F.first("net"))
    totals = monthly.groupBy("month").agg(F.sum("net").alias("_total"))
    spine = months_per_key(s.sparkSession.range(1).select(), start, end)
    out = spine.join(wide, "month", "left").join(totals, "month", "left")
    zero = F.lit(0)
    return out.select("month", *[cents(F.coalesce(F.col(c), zero)).alias(c) for c in cols],
                      cents(F.coalesce(F.col("_total"), zero)).alias("total"))


def category_month_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return category_month_pivot(t.invoices, t.invoice_lines, t.products)


CATEGORY_MONTH_PIVOT_SQL = f"""
WITH s AS ({LINES_WITH_CATEGORY_SQL}),
m AS (SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, * FROM s),
cal AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))
SELECT cal.month,
  {", ".join(f"CAST(round(coalesce(sum(CASE WHEN category = '{c}' THEN net END), 0), 2) AS DECIMAL(18,2)) AS {c}" for c in CATEGORIES + [UNKNOWN])},
  CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(18,2)) AS total
FROM cal LEFT JOIN m USING (month) GROUP BY cal.month
"""


def credit_note_rate(invoices, lines, products) -> DataFrame:
    s = with_category(sales_lines(invoices, lines), products)
    is_sale = F.col("doc_type").isin(*SALE_TYPES)
    g = s.groupBy("category", utc_month("issued_at").alias("month")).agg(
        F.sum(F.when(is_sale, F.col("net"))).alias("_sold"),
        F.sum(F.when(F.col("doc_type") == "NC", F.col("net"))).alias("_nc"))
    sold = cents(F.coalesce(F.col("_sold"), F.lit(0)))
    returned = cents(-F.coalesce(F.col("_nc"), F.lit(0)))
    return (g.select("category", "month", sold.alias("sold"), returned.alias("returned"))
            .withColumn("rate", F.when(F.col("sold") > 0,
                                       ratio(F.col("returned"), F.col("sold")))))


def credit_note_rate_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return credit_note_rate(t.invoices, t.invoice_lines, t.products)


CREDIT_NOTE_RATE_SQL = f"""
WITH g AS (SELECT category, CAST(date_trunc('month', issued_at) AS DATE) AS month,
                  CAST(round(coalesce(sum(CASE WHEN doc_type IN ('FAC', 'BOL') THEN net END), 0), 2) AS DECIMAL(18,2)) AS sold,
                  CAST(round(-coalesce(sum(CASE WHEN doc_type = 'NC' THEN net END), 0), 2) AS DECIMAL(18,2)) AS returned
           FROM ({LINES_WITH_CATEGORY_SQL}) s GROUP BY ALL)
SELECT category, month, sold, returned,
       CASE WHEN sold > 0 THEN CAST(round(returned / sold, 4) AS DECIMAL(10,4)) END AS rate
FROM g
"""


def top_products_by_branch(invoices, lines, products, branches,
                           as_of: dt.date = dt.date(2026, 7, 1), days: int = 90,
                           k: int = 10) -> DataFrame:
    """Best-selling merchandise per branch over ``days`` local days before ``as_of``.

    The local-date window is widened by a day on each side into a UTC
    filter on issued_at, which reaches the Parquet scan; the exact local
    test follows. Sales are summed per (branch, product) before ranking, so
    the window only sees branch x catalog rows.
    """
    lo = as_of - dt.timedelta(days=days)
    coarse = ((F.col("issued_at") >= ts_literal(str(lo - dt.timedelta(days=1))))
              & (F.col("issued_at") < ts_literal(str(as_of + dt.timedelta(days=1)))))
    s = with_branch_clock(sales_lines(invoices, lines, coarse), branches)
    s = s.filter((F.col("sale_date") >= F.lit(lo)) & (F.col("sale_date") < F.lit(as_of))
                 & (F.col("product_id") != DELIVERY_PRODUCT))
    p = dim(products.select("product_id", "name"), "products")
    agg = (s.groupBy("branch_id", "product_id")
           .agg(F.sum("net").alias("_net"), F.sum("qty").alias("_units"))
           .join(p, "product_id"))
    w = Window.partitionBy("branch_id").orderBy(F.col("_net").desc(), F.col("product_id"))
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("branch_id", "rank", "product_id", "name",
                    cents(F.col("_net")).alias("net_sales"),
                    F.col("_units").cast("decimal(18,3)").alias("units")))


def top_products_by_branch_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_products_by_branch(t.invoices, t.invoice_lines, t.products, t.branches)


TOP_PRODUCTS_BY_BRANCH_SQL = f"""
WITH s AS (SELECT s.*, CAST(timezone(b.tz, s.issued_at) AS DATE) AS sale_date
           FROM ({SALES_LINES_SQL}) s JOIN branches b USING (branch_id)),
a AS (SELECT s.branch_id, s.product_id, p.name, sum(net) AS net, sum(qty) AS units
      FROM s JOIN products p USING (product_id)
      WHERE sale_date >= DATE '2026-04-02' AND sale_date < DATE '2026-07-01' AND s.product_id <> 100000
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY net DESC, product_id) AS rank FROM a)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, product_id, name,
       CAST(round(net, 2) AS DECIMAL(18,2)) AS net_sales, CAST(units AS DECIMAL(18,3)) AS units
FROM r WHERE rank <= 10
"""


def product_abc_classes(invoices, lines, products,
                        as_of: dt.date = dt.date(2026, 7, 1), days: int = 365) -> DataFrame:
    """A/B/C classes by cumulative share of the last year's net sales.

    The catalog does not grow with sales volume, so the running total runs
    as one ordered window over the catalog (one row per product).
    """
    lo = as_of - dt.timedelta(days=days)
    window = ((F.col("issued_at") >= ts_literal(str(lo))) & (F.col("issued_at") < ts_literal(str(as_of))))
    net = (sales_lines(invoices, lines, window).groupBy("product_id")
           .agg(F.sum("net").alias("_net")))
    allp = (products.select("product_id").join(net, "product_id", "left")
            .withColumn("net_sales", cents(F.coalesce(F.col("_net"), F.lit(0)))))
    pos = F.when(F.col("_net") > 0, F.col("_net")).otherwise(F.lit(0))
    w = Window.orderBy(F.col("net_sales").desc(), F.col("product_id"))
    run = F.sum(pos).over(w.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum(pos).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(pos).over(Window.partitionBy())
    out = allp.select("product_id", "net_sales", "_net", run.alias("_run"),
                      before.alias("_before"), total.alias("_total"))
    cls = (F.when(F.col("_net").isNull() | (F.col("_net") <= 0), "C")
           .when(F.col("_before") < F.col("_total") * F.lit(0.80).cast("decimal(3,2)"), "A")
           .when(F.col("_before") < F.col("_total") * F.lit(0.95).cast("decimal(3,2)"), "B")
           .otherwise("C"))
    return out.select("product_id", "net_sales",
                      ratio(F.col("_run"), F.col("_total"), 6, "decimal(10,6)").alias("cum_share"),
                      cls.alias("class"))


def product_abc_classes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_abc_classes(t.invoices, t.invoice_lines, t.products)


PRODUCT_ABC_CLASSES_SQL = f"""
WITH n AS (SELECT product_id, sum(net) AS net FROM ({SALES_LINES_SQL}) s
           WHERE issued_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
           GROUP BY product_id),
a AS (SELECT p.product_id, n.net, CAST(round(coalesce(n.net, 0), 2) AS DECIMAL(18,2)) AS net_sales,
             CASE WHEN n.net > 0 THEN n.net ELSE 0 END AS pos
      FROM products p LEFT JOIN n USING (product_id)),
r AS (SELECT *, sum(pos) OVER (ORDER BY net_sales DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             coalesce(sum(pos) OVER (ORDER BY net_sales DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(pos) OVER () AS total FROM a)
SELECT product_id, net_sales, CAST(round(run / nullif(total, 0), 6) AS DECIMAL(10,6)) AS cum_share,
       CASE WHEN net IS NULL OR net <= 0 THEN 'C' WHEN before < total * 0.80 THEN 'A'
            WHEN before < total * 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
"""
