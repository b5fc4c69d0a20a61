"""Credit notes against the documents they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, line_net
from repdesk.plans.common import SALE_TYPES, distinct_lines, issued
from repdesk.sources.tables import Tables


def credit_note_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Every issued credit note with the first objection to it, else 'ok'.

    Amounts include tax and are rounded per document. Credits against one
    document add up in order of issue, so the note that exceeds the
    document's value is the one flagged. Notes without a known document stay
    out of that running total.
    """
    net = distinct_lines(lines).withColumn("net", line_net())
    amounts = net.groupBy("invoice_id").agg(
        cents(F.sum("net") + F.sum(F.col("net") * F.col("tax_rate"))).alias("amount"))
    zero = F.lit(0).cast("decimal(18,2)")
    docs = (invoices.select("invoice_id", "doc_type", "account_id", "issued_at", "status", "ref_invoice_id")
            .join(amounts, "invoice_id", "left").withColumn("amount", F.coalesce("amount", zero)))
    notes = issued(docs).filter(F.col("doc_type") == "NC").select(
        "invoice_id", "ref_invoice_id", "account_id", "issued_at", (-F.col("amount")).cast("decimal(18,2)").alias("credited"))
    refs = docs.select(F.col("invoice_id").alias("ref_invoice_id"), F.col("amount").alias("ref_amount"),
                       F.struct("doc_type", "status", "account_id", "issued_at").alias("ref"))
    in_order = (Window.partitionBy("ref_invoice_id").orderBy("issued_at", "invoice_id")
                .rowsBetween(Window.unboundedPreceding, 0))
    known = (notes.join(refs, "ref_invoice_id")
             .withColumn("credited_to_date", F.sum("credited").over(in_order).cast("decimal(18,2)")))
    objection = (F.when((F.col("ref.status") != "issued") | ~F.col("ref.doc_type").isin(*SALE_TYPES), "not_a_sale")
                 .when(~F.col("account_id").eqNullSafe(F.col("ref.account_id")), "other_customer")
                 .when(F.col("ref.issued_at") > F.col("issued_at"), "issued_later")
                 .when(F.col("credited_to_date") > F.col("ref_amount"), "over_credited").otherwise("ok"))
    unknown = (notes.filter(F.col("ref_invoice_id").isNotNull()).join(refs, "ref_invoice_id", "left_anti")
               .withColumn("verdict", F.lit("unknown_document")))
    without = notes.filter(F.col("ref_invoice_id").isNull()).withColumn("verdict", F.lit("no_reference"))
    return (known.withColumn("verdict", objection).unionByName(unknown, allowMissingColumns=True)
            .unionByName(without, allowMissingColumns=True)
            .select("invoice_id", "ref_invoice_id", "credited", "ref_amount", "credited_to_date", "verdict"))


def credit_note_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return credit_note_reconciliation(t.invoices, t.invoice_lines)


CREDIT_NOTE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines),
a AS (SELECT invoice_id, round(sum(CAST(qty AS DECIMAL(38,3)) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01
                                   * (1 + tax_rate)), 2) AS amount
      FROM l GROUP BY invoice_id),
d AS (SELECT i.*, CAST(coalesce(a.amount, 0) AS DECIMAL(18,2)) AS amount FROM invoices i LEFT JOIN a USING (invoice_id)),
n AS (SELECT n.invoice_id, n.ref_invoice_id, n.account_id, n.issued_at, -n.amount AS credited, r.invoice_id AS found,
             r.doc_type, r.status, r.account_id AS ref_account, r.issued_at AS ref_issued, r.amount AS ref_amount,
             CASE WHEN r.invoice_id IS NOT NULL THEN
                  sum(-n.amount) OVER (PARTITION BY n.ref_invoice_id ORDER BY n.issued_at, n.invoice_id
                                       ROWS UNBOUNDED PRECEDING) END AS credited_to_date
      FROM d n LEFT JOIN d r ON r.invoice_id = n.ref_invoice_id WHERE n.doc_type = 'NC' AND n.status = 'issued')
SELECT invoice_id, ref_invoice_id, CAST(credited AS DECIMAL(18,2)) AS credited, ref_amount,
       CAST(credited_to_date AS DECIMAL(18,2)) AS credited_to_date,
       CASE WHEN ref_invoice_id IS NULL THEN 'no_reference' WHEN found IS NULL THEN 'unknown_document'
            WHEN status <> 'issued' OR doc_type NOT IN ('FAC', 'BOL') THEN 'not_a_sale'
            WHEN account_id IS DISTINCT FROM ref_account THEN 'other_customer'
            WHEN ref_issued > issued_at THEN 'issued_later'
            WHEN credited_to_date > ref_amount THEN 'over_credited' ELSE 'ok' END AS verdict
FROM n
"""
