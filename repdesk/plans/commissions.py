"""Monthly commission statements of the reps, with corrections for what became known late.

A sale counts for the month in which it was made, but is paid with the first
statement that closes after its document arrived. Statements are written once
and never changed: each one pays the difference between what a rep has earned
by now and what earlier statements have paid.

Two tables grow under the target folder, with one part per statement month:

- ``known``: the sales and quotas that arrived since the previous close,
  summed by rep and sale month
- ``statements``: what is paid or taken back

A close reads only the documents that arrived since the last one, so a month
costs the same however long the history is. Several months that are due at
once share one pass over the lines.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.money import MONEY, cents
from repdesk.functions.timeutil import month_start, ts_literal
from repdesk.plans.branch_sales import LOCAL_SALES_SQL
from repdesk.plans.common import document_totals, sales_lines, with_branch_clock
from repdesk.session import materialize
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import complete_versions, read_parts, write_version
from repdesk.streaming.feeds import fresh_root

FIRST_MONTH, LAST_MONTH = dt.date(2025, 1, 1), dt.date(2026, 6, 1)
RATE = "0.01"

KNOWN = "rep_id bigint, sale_month date, net decimal(38,9), quota decimal(14,2), loaded_at timestamp"
STATEMENT = "statement_month date, rep_id bigint, sale_month date, earned decimal(18,2), amount decimal(18,2)"


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _month(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def commission(net: Column, quota: Column, rate: str = RATE) -> Column:
    """rate * net * attainment in cents; attainment is net / quota, between 0 and 1. Nothing without a quota above 0."""
    share = F.lit(rate).cast("decimal(4,4)")
    part = net.cast("decimal(22,9)")
    earned = (F.when(part >= quota, part * share)
              .when(part > 0, part * part / quota * share)
              .otherwise(F.lit(0)))
    return cents(F.when(quota > 0, earned).otherwise(F.lit(0)))


def newly_known(t: Tables, first: int, last: int, from_start: bool) -> DataFrame:
    """Sales and quotas by the statement month in which they became known.

    ``from_start`` adds all that arrived before the first month to it.
    """
    end = ts_literal(f"{_month(last + 1)} 00:00:00")
    since = ts_literal("0001-01-01 00:00:00" if from_start else f"{_month(first)} 00:00:00")
    due = lambda c: (F.col(c) >= since) & (F.col(c) < end)
    month = lambda c: F.greatest(F.year(c) * 12 + F.month(c) - 1, F.lit(first))
    docs = document_totals(sales_lines(t.invoices, t.invoice_lines, due("received_at") & F.col("rep_id").isNotNull()))
    sales = (with_branch_clock(docs, t.branches)
             .groupBy(month("received_at").alias("number"), "rep_id", month_start("sale_date").alias("sale_month"))
             .agg(F.sum("net").cast("decimal(38,9)").alias("net")))
    quotas = (t.quotas.filter(due("loaded_at")).groupBy(month("loaded_at").alias("number"), "rep_id", F.col("month").alias("sale_month"))
              .agg(F.max_by("amount", "loaded_at").alias("quota"), F.max("loaded_at").alias("loaded_at")))
    return sales.join(quotas, ["number", "rep_id", "sale_month"], "full")


def close_months(spark: SparkSession, base: str, target: str, through: dt.date = LAST_MONTH,
                 first: dt.date = FIRST_MONTH, rate: str = RATE) -> list[dt.date]:
    """Write the statements of all months from ``first`` to ``through`` that have none yet, oldest first.

    Returns the months written. A month that is closed stays as it is, and
    running it again pays nothing. A run that was stopped goes on with the
    first month without a statement. Documents and quotas belong to the month
    in which they were loaded (UTC).
    """
    known, statements = os.path.join(target, "known"), os.path.join(target, "statements")
    closed = max(complete_versions(spark, statements), default=_number(first) - 1)
    due = range(closed + 1, _number(through) + 1)
    if not due:
        return []
    arrived = materialize(newly_known(Tables(spark, base), due[0], due[-1], due[0] == _number(first)), "newly-known")
    for number in due:
        write_version(arrived.filter(F.col("number") == number).select("rep_id", "sale_month", "net", "quota", "loaded_at").coalesce(1), known, number)
        write_version(statement(read_parts(spark, known, KNOWN), read_parts(spark, statements, STATEMENT), _month(number), rate).coalesce(1), statements, number)
    return [_month(n) for n in due]


def statement(known: DataFrame, paid: DataFrame, month: dt.date, rate: str = RATE) -> DataFrame:
    """What ``month`` pays for each rep and sale month, given all that is known and all earlier statements."""
    now = known.groupBy("rep_id", "sale_month").agg(F.sum("net").alias("net"), F.max_by("quota", "loaded_at").alias("quota"))
    before = paid.groupBy("rep_id", "sale_month").agg(F.sum("amount").cast(MONEY).alias("paid"))
    paid_so_far = F.coalesce("paid", F.lit(0).cast(MONEY))
    return (now.withColumn("earned", commission(F.coalesce("net", F.lit(0)), F.col("quota"), rate))
            .join(before, ["rep_id", "sale_month"], "left").filter(F.col("earned") != paid_so_far)
            .select(F.lit(month).alias("statement_month"), "rep_id", "sale_month", "earned", (F.col("earned") - paid_so_far).cast(MONEY).alias("amount")))


def commission_statements_job(spark: SparkSession, base: str) -> DataFrame:
    """All statements from January 2025 to June 2026, closed one after the other."""
    target = fresh_root(spark, "commission_statements")
    close_months(spark, base, target)
    return read_parts(spark, os.path.join(target, "statements"), STATEMENT)


COMMISSION_STATEMENTS_SQL = f"""
WITH c AS (SELECT CAST(m AS DATE) AS statement_month, m + INTERVAL 1 MONTH AS closes_at
           FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) g(m)),
s AS (SELECT rep_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, received_at, net FROM ({LOCAL_SALES_SQL}) x WHERE rep_id IS NOT NULL),
n AS (SELECT statement_month, rep_id, sale_month, sum(net) AS net FROM s JOIN c ON CAST(received_at AS TIMESTAMP) < closes_at GROUP BY ALL),
q AS (SELECT statement_month, rep_id, month AS sale_month, arg_max(amount, loaded_at) AS quota
      FROM quotas JOIN c ON CAST(loaded_at AS TIMESTAMP) < closes_at GROUP BY ALL),
e AS (SELECT statement_month, rep_id, sale_month,
             CAST(CASE WHEN quota > 0 THEN round(0.01 * net * greatest(0, least(1, CAST(net AS DOUBLE) / quota)) + 1e-9, 2) ELSE 0 END AS DECIMAL(18,2)) AS earned
      FROM n LEFT JOIN q USING (statement_month, rep_id, sale_month)),
d AS (SELECT *, earned - lag(earned, 1, 0) OVER (PARTITION BY rep_id, sale_month ORDER BY statement_month) AS change FROM e)
SELECT statement_month, rep_id, sale_month, earned, CAST(change AS DECIMAL(18,2)) AS amount FROM d WHERE change <> 0
"""
