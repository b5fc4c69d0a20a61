"""List-price history: clean intervals, catalog snapshots, the list price
in force on every sold line, discount audits and price-change impact.

The price log and the catalog do not grow with sales volume, so their
interval tables are broadcast (after a row-count check) and each sales line
probes only its own product's few intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import effective_price, half_up, ratio
from repdesk.functions.text import collapse_blanks
from repdesk.functions.timeutil import ts_literal
from repdesk.operators.joins import bounded_broadcast
from repdesk.plans.branch_sales import SALES_LINES_SQL
from repdesk.plans.common import SALE_TYPES, sales_lines
from repdesk.sources.tables import DIMENSION_ROW_LIMITS, Tables

AT = dt.datetime(2026, 7, 1)
DAY_US = 86_400_000_000


def price_history_clean(price_changes: DataFrame) -> DataFrame:
    """Non-overlapping price intervals per product; same-instant conflicts keep the highest price."""
    pc = price_changes.select("product_id", "valid_from", "price").distinct()
    per = pc.groupBy("product_id", "valid_from").agg(
        F.max("price").alias("price"), (F.count(F.lit(1)) > 1).alias("conflict"))
    w = Window.partitionBy("product_id").orderBy("valid_from")
    return per.select("product_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
                      "price", "conflict")


def price_history_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return price_history_clean(Tables(spark, base).price_changes)


PRICE_HISTORY_CLEAN_SQL = """
WITH p AS (SELECT product_id, valid_from, max(price) AS price, count(DISTINCT price) > 1 AS conflict
           FROM price_changes GROUP BY product_id, valid_from)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, conflict
FROM p
"""


def price_intervals(price_changes: DataFrame) -> DataFrame:
    return bounded_broadcast(price_history_clean(price_changes).select(
        "product_id", "valid_from", "valid_to", "price"), DIMENSION_ROW_LIMITS["price_changes"])


def price_list_snapshot(products, price_changes, at: dt.datetime = AT) -> DataFrame:
    at_ts = ts_literal(at.strftime("%Y-%m-%d %H:%M:%S"))
    cur = (price_history_clean(price_changes).filter(F.col("valid_from") <= at_ts)
           .groupBy("product_id").agg(F.max_by("price", "valid_from").alias("price"),
                                      F.max("valid_from").alias("since")))
    return (products.select("product_id", "sku", collapse_blanks("name").alias("name"), "category",
                            "is_active", "list_price")
            .join(cur, "product_id", "left")
            .select("product_id", "sku", "name", "category", "is_active", "price", "since",
                    (F.col("price") - F.col("list_price")).cast("decimal(13,2)").alias("catalog_gap")))


def price_list_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_list_snapshot(t.products, t.price_changes)


PRICE_LIST_SNAPSHOT_SQL = f"""
WITH h AS ({PRICE_HISTORY_CLEAN_SQL}),
c AS (SELECT product_id, arg_max(price, valid_from) AS price, max(valid_from) AS since FROM h
      WHERE valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY product_id)
SELECT p.product_id, p.sku, regexp_replace(trim(p.name), ' {{2,}}', ' ', 'g') AS name, p.category, p.is_active,
       c.price, c.since, CAST(c.price - p.list_price AS DECIMAL(13,2)) AS catalog_gap
FROM products p LEFT JOIN c USING (product_id)
"""


def lines_with_list_price(invoices, lines, price_changes, header_filter=None) -> DataFrame:
    """Distinct sold lines with a product and the list price in force at issue."""
    s = sales_lines(invoices, lines, header_filter).filter(F.col("product_id").isNotNull())
    iv = price_intervals(price_changes)
    cond = ((s["product_id"] == iv["product_id"]) & (iv["valid_from"] <= s["issued_at"])
            & (iv["valid_to"].isNull() | (s["issued_at"] < iv["valid_to"])))
    return s.join(iv, cond, "left").select(s["*"], iv["price"].alias("list_price"))


def line_list_price_asof(invoices, lines, price_changes) -> DataFrame:
    s = lines_with_list_price(invoices, lines, price_changes)
    return s.select("invoice_id", "line_no", "product_id", "issued_at", "unit_price", "list_price",
                    (F.col("unit_price") - F.col("list_price")).cast("decimal(13,2)").alias("price_gap"))


def line_list_price_asof_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return line_list_price_asof(t.invoices, t.invoice_lines, t.price_changes)


LINES_LIST_PRICE_SQL = f"""
WITH h AS ({PRICE_HISTORY_CLEAN_SQL})
SELECT s.*, h.price AS list_price
FROM ({SALES_LINES_SQL}) s LEFT JOIN h ON h.product_id = s.product_id AND h.valid_from <= s.issued_at
     AND (h.valid_to IS NULL OR s.issued_at < h.valid_to)
WHERE s.product_id IS NOT NULL
"""

LINE_LIST_PRICE_ASOF_SQL = f"""
SELECT invoice_id, line_no, product_id, issued_at, unit_price, list_price,
       CAST(unit_price - list_price AS DECIMAL(13,2)) AS price_gap
FROM ({LINES_LIST_PRICE_SQL}) x
"""


def discount_audit(invoices, lines, price_changes, threshold: float = 0.15) -> DataFrame:
    s = lines_with_list_price(invoices, lines, price_changes,
                              F.col("doc_type").isin(*SALE_TYPES))
    eff = effective_price()
    keep = F.lit(1).cast("decimal(1,0)") - F.lit(threshold).cast("decimal(6,4)")
    flagged = s.filter((F.col("list_price") > 0) & (eff < F.col("list_price") * keep))
    return flagged.select(
        "invoice_id", "line_no", "rep_id", "branch_id", "product_id", "list_price",
        half_up(eff, 2, "decimal(14,2)").alias("effective"),
        half_up(F.lit(1) - ratio(eff, F.col("list_price"), 10, "decimal(20,10)"), 4,
                "decimal(10,4)").alias("markdown"))


def discount_audit_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discount_audit(t.invoices, t.invoice_lines, t.price_changes)


DISCOUNT_AUDIT_SQL = f"""
WITH s AS (SELECT *, unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 AS eff
           FROM ({LINES_LIST_PRICE_SQL}) x WHERE doc_type IN ('FAC', 'BOL'))
SELECT invoice_id, line_no, rep_id, branch_id, product_id, list_price,
       CAST(round(eff, 2) AS DECIMAL(14,2)) AS effective,
       CAST(CAST(sign(list_price - eff) * ((2 * abs(CAST((list_price - eff) * 1000000 AS HUGEINT)) * 10000
                + CAST(list_price * 1000000 AS HUGEINT)) // (2 * CAST(list_price * 1000000 AS HUGEINT)))
            AS DECIMAL(18,4)) * 0.0001 AS DECIMAL(10,4)) AS markdown
FROM s WHERE list_price > 0 AND eff < list_price * 0.85
"""


def price_change_impact(price_changes, invoices, lines, start: dt.date = dt.date(2025, 1, 1),
                        end: dt.date = dt.date(2026, 6, 30), days: int = 30) -> DataFrame:
    """Units sold in the ``days`` before and after each list-price change."""
    h = price_history_clean(price_changes)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    ch = (h.withColumn("old_price", F.lag("price").over(w))
          .filter((F.to_date("valid_from") >= F.lit(start)) & (F.to_date("valid_from") <= F.lit(end)))
          .select("product_id", "valid_from", "old_price", F.col("price").alias("new_price")))
    chb = bounded_broadcast(ch, DIMENSION_ROW_LIMITS["price_changes"])
    s = sales_lines(invoices, lines).select("product_id", "issued_at", "qty")
    span = F.lit(days * DAY_US)
    t, v = F.unix_micros(s["issued_at"]), F.unix_micros(chb["valid_from"])
    j = s.join(chb, (s["product_id"] == chb["product_id"]) & (t >= v - span) & (t < v + span))
    units = (j.groupBy(chb["product_id"], chb["valid_from"])
             .agg(F.sum(F.when(t < v, s["qty"])).alias("_b"), F.sum(F.when(t >= v, s["qty"])).alias("_a")))
    zero = F.lit(0).cast("decimal(18,3)")
    return (ch.join(units, ["product_id", "valid_from"], "left")
            .select("product_id", "valid_from", "old_price", "new_price",
                    F.coalesce(F.col("_b").cast("decimal(18,3)"), zero).alias("units_before"),
                    F.coalesce(F.col("_a").cast("decimal(18,3)"), zero).alias("units_after")))


def price_change_impact_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_change_impact(t.price_changes, t.invoices, t.invoice_lines)


PRICE_CHANGE_IMPACT_SQL = f"""
WITH h AS ({PRICE_HISTORY_CLEAN_SQL}),
c AS (SELECT product_id, valid_from, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
             price AS new_price FROM h),
c2 AS (SELECT * FROM c WHERE CAST(valid_from AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'),
u AS (SELECT c2.product_id, c2.valid_from,
             sum(CASE WHEN s.issued_at < c2.valid_from THEN s.qty END) AS b,
             sum(CASE WHEN s.issued_at >= c2.valid_from THEN s.qty END) AS a
      FROM c2 JOIN ({SALES_LINES_SQL}) s ON s.product_id = c2.product_id
           AND s.issued_at >= c2.valid_from - INTERVAL 30 DAY AND s.issued_at < c2.valid_from + INTERVAL 30 DAY
      GROUP BY ALL)
SELECT c2.product_id, c2.valid_from, c2.old_price, c2.new_price,
       CAST(coalesce(u.b, 0) AS DECIMAL(18,3)) AS units_before, CAST(coalesce(u.a, 0) AS DECIMAL(18,3)) AS units_after
FROM c2 LEFT JOIN u USING (product_id, valid_from)
"""
