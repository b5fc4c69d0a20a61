"""Fiscal documents: curated line load and its quarantine, declared-total
checks, folio sequence audits and stratified audit samples."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, line_net
from repdesk.operators.dedupe import cluster_rows
from repdesk.operators.joins import bounded_broadcast
from repdesk.operators.ranking import positions_in_groups
from repdesk.plans.common import LINE_COLS, dim, distinct_lines, with_branch_clock
from repdesk.sources.tables import Tables
from repdesk.streaming.feeds import fresh_root


def invoice_total_mismatch(invoices, lines, tolerance: float = 1.00) -> DataFrame:
    """Documents whose declared total is null or off their lines' total by more than ``tolerance``."""
    per = (distinct_lines(lines)
           .withColumn("_g", line_net() * (F.lit(1) + F.col("tax_rate")))
           .groupBy("invoice_id").agg(F.sum("_g").alias("_c"), F.count(F.lit(1)).alias("line_count")))
    h = invoices.select("invoice_id", "doc_type", "branch_id", "issued_at", "total_amount")
    j = (h.join(per, "invoice_id", "left")
         .withColumn("computed", cents(F.coalesce(F.col("_c"), F.lit(0))))
         .withColumn("line_count", F.coalesce("line_count", F.lit(0)))
         .withColumn("diff", (F.col("total_amount") - F.col("computed")).cast("decimal(18,2)")))
    return (j.filter(F.col("total_amount").isNull()
                     | (F.abs(F.col("diff")) > F.lit(tolerance).cast("decimal(4,2)")))
            .select("invoice_id", "doc_type", "branch_id", "issued_at", "total_amount",
                    "computed", "diff", "line_count"))


def invoice_total_mismatch_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return invoice_total_mismatch(t.invoices, t.invoice_lines)


INVOICE_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines),
c AS (SELECT invoice_id, sum(CAST(qty AS DECIMAL(38,3)) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 * (1 + tax_rate)) AS c,
             count(*) AS line_count FROM l GROUP BY invoice_id),
j AS (SELECT i.invoice_id, i.doc_type, i.branch_id, i.issued_at, i.total_amount,
             CAST(round(coalesce(c.c, 0), 2) AS DECIMAL(18,2)) AS computed, coalesce(c.line_count, 0) AS line_count
      FROM invoices i LEFT JOIN c USING (invoice_id))
SELECT invoice_id, doc_type, branch_id, issued_at, total_amount, computed,
       CAST(total_amount - computed AS DECIMAL(18,2)) AS diff, line_count
FROM j WHERE total_amount IS NULL OR abs(total_amount - computed) > 1.00
"""

SERIES = ["branch_id", "doc_type", "series"]


def folio_gaps(invoices) -> DataFrame:
    """Missing runs and reused numbers in every folio series.

    Run boundaries are found with anti-joins on (series, folio +/- 1), which
    shuffle by key and so spread a long series over many tasks; only the
    boundary markers, as many as there are gaps, are then paired in order.
    """
    f = invoices.select(*SERIES, "folio")
    reused = (f.groupBy(*SERIES, "folio").agg(F.count(F.lit(1)).alias("count"))
              .filter(F.col("count") >= 2)
              .select(*SERIES, F.lit("reused").alias("kind"), F.col("folio").alias("first_folio"),
                      F.col("folio").alias("last_folio"), "count"))
    present = f.select(*SERIES, "folio").distinct()
    bounds = present.groupBy(*SERIES).agg(F.min("folio").alias("_lo"), F.max("folio").alias("_hi"))
    nxt = present.select(*SERIES, (F.col("folio") - 1).alias("folio"))
    prv = present.select(*SERIES, (F.col("folio") + 1).alias("folio"))
    # a run of missing numbers starts after a present folio whose successor is absent
    starts = (present.join(nxt, [*SERIES, "folio"], "left_anti").join(bounds, SERIES)
              .filter(F.col("folio") < F.col("_hi"))
              .select(*SERIES, (F.col("folio") + 1).alias("_at"), F.lit(0).alias("_end")))
    # ... and ends before a present folio whose predecessor is absent
    ends = (present.join(prv, [*SERIES, "folio"], "left_anti").join(bounds, SERIES)
            .filter(F.col("folio") > F.col("_lo"))
            .select(*SERIES, (F.col("folio") - 1).alias("_at"), F.lit(1).alias("_end")))
    w = Window.partitionBy(*SERIES).orderBy("_at", "_end")
    marks = starts.unionByName(ends).withColumn("_stop", F.lead("_at").over(w))
    gaps = (marks.filter(F.col("_end") == 0)
            .select(*SERIES, F.lit("gap").alias("kind"), F.col("_at").alias("first_folio"),
                    F.col("_stop").alias("last_folio"),
                    (F.col("_stop") - F.col("_at") + 1).alias("count")))
    return gaps.unionByName(reused)


def folio_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return folio_gaps(Tables(spark, base).invoices)


FOLIO_GAPS_SQL = """
WITH d AS (SELECT DISTINCT branch_id, doc_type, series, folio FROM invoices),
g AS (SELECT *, lag(folio) OVER (PARTITION BY branch_id, doc_type, series ORDER BY folio) AS prev FROM d)
SELECT branch_id, doc_type, series, 'gap' AS kind, prev + 1 AS first_folio, folio - 1 AS last_folio,
       folio - prev - 1 AS count
FROM g WHERE folio - prev > 1
UNION ALL
SELECT branch_id, doc_type, series, 'reused', folio, folio, count(*) FROM invoices
GROUP BY branch_id, doc_type, series, folio HAVING count(*) >= 2
"""


def _checked_lines(invoices, lines, products) -> DataFrame:
    """Distinct raw lines with copy counts, header status and product check."""
    l = (cluster_rows(lines.select(*LINE_COLS), ["invoice_id"], lines.count())
         .groupBy("invoice_id", "line_no")
         .agg(*[F.first(c).alias(c) for c in LINE_COLS if c not in ("invoice_id", "line_no")],
              F.count(F.lit(1)).alias("copies")))
    h = invoices.select("invoice_id", "doc_type", "branch_id", "account_id", "rep_id", "issued_at",
                        "status", F.lit(True).alias("_head"))
    p = dim(products.select("product_id", F.lit(True).alias("_known")), "products")
    reason = (F.when(F.col("_head").isNull(), "no_header")
              .when(F.col("product_id").isNull(), "no_product")
              .when(F.col("_known").isNull(), "unknown_product"))
    return (l.join(h, "invoice_id", "left").join(p, "product_id", "left")
            .withColumn("reason", reason))


def invoice_ingest(invoices, lines, products, branches) -> DataFrame:
    """Curated sales lines: accepted lines of issued documents with sale date and net amount."""
    ok = (_checked_lines(invoices, lines, products)
          .filter(F.col("reason").isNull() & (F.col("status") == "issued")))
    ok = with_branch_clock(ok, branches)
    return ok.select("invoice_id", "line_no", "doc_type", "branch_id", "account_id", "rep_id",
                     "issued_at", "sale_date", "product_id", "qty", "unit_price", "discount_pct",
                     cents(line_net()).alias("net_amount"))


def invoice_quarantine(invoices, lines, products) -> DataFrame:
    """Rejected distinct lines with the first failing reason; voided documents never listed."""
    c = _checked_lines(invoices, lines, products)
    return (c.filter(F.col("reason").isNotNull()
                     & (F.col("status").isNull() | (F.col("status") != "voided")))
            .select("invoice_id", "line_no", "product_id", "reason", "copies"))


def invoice_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated and the quarantine table and return the curated lines as written."""
    root = fresh_root(spark, "invoice_ingest")
    curated, _ = write_invoice_tables(spark, base, f"{root}/lines", f"{root}/quarantine")
    t = Tables(spark, base)
    rows = invoice_ingest(t.invoices, t.invoice_lines, t.products, t.branches)
    return spark.read.schema(rows.schema).parquet(curated).select(*rows.columns)


def invoice_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return invoice_quarantine(t.invoices, t.invoice_lines, t.products)


def write_invoice_tables(spark: SparkSession, base: str, curated_root: str,
                         quarantine_root: str) -> tuple[str, str]:
    """Load the curated line table (partitioned by sale month) and its quarantine.

    Each run publishes a new version of both tables, which replaces the
    previous one for readers; a rerun on the same input publishes the same
    rows. Returns the two version folders.
    """
    from repdesk.sources.versioned import write_version
    t = Tables(spark, base)
    cur = invoice_ingest(t.invoices, t.invoice_lines, t.products, t.branches) \
        .withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    # rebalancing gathers a month's lines but splits months too large for one task
    a = write_version(cur.hint("rebalance", "sale_month"), curated_root, partition_by=["sale_month"])
    b = write_version(invoice_quarantine(t.invoices, t.invoice_lines, t.products), quarantine_root)
    return a, b


CHECKED_LINES_SQL = """
WITH l AS (SELECT invoice_id, line_no, any_value(product_id) AS product_id, any_value(qty) AS qty,
                  any_value(unit_price) AS unit_price, any_value(discount_pct) AS discount_pct, count(*) AS copies
           FROM invoice_lines GROUP BY invoice_id, line_no)
SELECT l.*, i.doc_type, i.branch_id, i.account_id, i.rep_id, i.issued_at, i.status,
       CASE WHEN i.invoice_id IS NULL THEN 'no_header' WHEN l.product_id IS NULL THEN 'no_product'
            WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason
FROM l LEFT JOIN invoices i USING (invoice_id) LEFT JOIN products p ON p.product_id = l.product_id
"""

INVOICE_INGEST_SQL = f"""
SELECT c.invoice_id, c.line_no, c.doc_type, c.branch_id, c.account_id, c.rep_id, c.issued_at,
       CAST(timezone(b.tz, c.issued_at) AS DATE) AS sale_date, c.product_id, c.qty, c.unit_price, c.discount_pct,
       CAST(round(CAST(c.qty AS DECIMAL(38,3)) * c.unit_price * (100 - coalesce(c.discount_pct, 0)) * 0.01, 2) AS DECIMAL(18,2)) AS net_amount
FROM ({CHECKED_LINES_SQL}) c JOIN branches b USING (branch_id)
WHERE c.reason IS NULL AND c.status = 'issued'
"""

INVOICE_QUARANTINE_SQL = f"""
SELECT invoice_id, line_no, product_id, reason, copies FROM ({CHECKED_LINES_SQL}) c
WHERE reason IS NOT NULL AND (status IS NULL OR status <> 'voided')
"""


def stratified_invoice_sample(invoices, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly ceil(fraction * n) issued documents per branch, each equally likely.

    Documents get a seeded hash as random key; the sample is the documents
    with the smallest keys per branch. A per-branch threshold first keeps a
    small superset (checked to hold enough rows, else widened), and only
    that superset is ranked, with a distributed sort.
    """
    docs = (invoices.filter(F.col("status") == "issued")
            .select("invoice_id", "branch_id", "doc_type", "issued_at", "total_amount"))
    two53 = float(2 ** 53)
    docs = docs.withColumn("_u", F.pmod(F.xxhash64(F.col("invoice_id"), F.lit(seed)),
                                        F.lit(2 ** 53)).cast("double") / F.lit(two53))
    sizes = (docs.groupBy("branch_id").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint")))
    margin = 5.0
    while True:
        thr = sizes.withColumn("_t", F.least(F.lit(1.0), (F.col("_k") + F.lit(margin) * F.sqrt("_k")
                                                            + F.lit(20)) / F.col("_n")))
        cand = docs.join(bounded_broadcast(thr, 100_000), "branch_id").filter(F.col("_u") <= F.col("_t"))
        short = (cand.groupBy("branch_id", "_k").agg(F.count(F.lit(1)).alias("_c"))
                 .filter(F.col("_c") < F.col("_k")))
        if short.isEmpty():
            break
        margin *= 4
    ranked = positions_in_groups(cand, ["branch_id"], [F.col("_u"), F.col("invoice_id")])
    return (ranked.filter(F.col("pos") <= F.col("_k"))
            .select("invoice_id", "branch_id", "doc_type", "issued_at", "total_amount"))


def stratified_invoice_sample_job(spark: SparkSession, base: str) -> DataFrame:
    return stratified_invoice_sample(Tables(spark, base).invoices)
