"""How long customers wait between purchases, and how many more purchases rep contacts bring about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.text import is_reached
from repdesk.functions.timeutil import month_start
from repdesk.plans.common import WALK_IN_ACCOUNT, customer_purchases, latest_activities
from repdesk.sources.tables import Tables


def waits(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per purchase day of a customer: ``days`` until the next one, or until ``as_of`` if it is still open."""
    days = (customer_purchases(invoices).filter(F.col("issued_at") < F.lit(as_of).cast("timestamp"))
            .select("account_id", F.to_date("issued_at").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    return (days.withColumn("next_day", following)
            .select("account_id", F.date_diff(F.coalesce("next_day", F.lit(as_of)), "day").alias("days"),
                    F.col("next_day").isNotNull().alias("ended")))


def repurchase_curves(invoices: DataFrame, accounts: DataFrame, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Kaplan-Meier curve of the time to the next purchase, per customer segment.

    Customers who have not bought again yet count as waiting for as long as
    they have waited so far, so recent customers don't make the curve look
    better or worse than it is. One row per segment and length at which a wait
    ended: ``at_risk`` waits lasted at least that long, ``bought`` ended then,
    ``still_waiting`` is the share expected to wait longer.

    Waits are counted per customer segment and length before they are ordered,
    so the running totals cover a few hundred lengths, however many purchases
    there are.
    """
    segments = accounts.select("account_id", "segment")
    counts = (waits(invoices, as_of).join(segments, "account_id", "left")
              .groupBy(F.coalesce("segment", F.lit("unknown")).alias("segment"), "days")
              .agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought")))
    longest_first = Window.partitionBy("segment").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("segment").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("waits").over(longest_first)).filter("bought > 0")
            .select("segment", "days", "at_risk", "bought",
                    F.product(1 - F.col("bought") / F.col("at_risk")).over(shortest_first).alias("still_waiting")))


def repurchase_curves_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return repurchase_curves(t.invoices, t.accounts)


REPURCHASE_CURVES_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(issued_at AS DATE) AS day FROM invoices
           WHERE status = 'issued' AND doc_type IN ('FAC', 'BOL') AND account_id <> 1 AND CAST(issued_at AS DATE) < DATE '2026-07-01'),
n AS (SELECT *, lead(day) OVER (PARTITION BY account_id ORDER BY day) AS next_day FROM d),
w AS (SELECT coalesce(segment, 'unknown') AS segment, coalesce(next_day, DATE '2026-07-01') - day AS days, next_day IS NOT NULL AS ended
      FROM n LEFT JOIN accounts USING (account_id)),
l AS (SELECT DISTINCT segment, days FROM w WHERE ended),
r AS (SELECT l.segment, l.days, count(*) AS at_risk, count(*) FILTER (ended AND w.days = l.days) AS bought
      FROM l JOIN w ON w.segment = l.segment AND w.days >= l.days GROUP BY ALL)
SELECT a.segment, CAST(a.days AS INTEGER) AS days, a.at_risk, a.bought, product(1 - b.bought / b.at_risk) AS still_waiting
FROM r a JOIN r b ON b.segment = a.segment AND b.days <= a.days GROUP BY ALL
"""


def contact_uplift(accounts: DataFrame, activities: DataFrame, invoices: DataFrame,
                   first: dt.date = dt.date(2025, 4, 1), last: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Per month, the buyers among contacted customers against those expected without contact.

    A customer counts as contacted if a rep reached it in the month, and as a
    buyer if it buys in the next one. The expectation is the share of buyers
    among customers without contact that have the same segment and made as many
    purchases in the 90 days before (0, 1, 2 or more).

    Only months in which a customer was contacted or bought something become
    rows. All other customers have no recent purchase and don't buy, so their
    number follows from when the accounts were created.
    """
    within = F.col("month").between(F.lit(first), F.lit(last))
    known = accounts.filter(F.col("account_id") != WALK_IN_ACCOUNT).select(
        "account_id", "segment", F.when(F.col("created_at") == F.trunc("created_at", "month"), F.to_date("created_at"))
        .otherwise(F.add_months(month_start("created_at"), 1)).alias("since"))

    reached = latest_activities(activities.select("activity_id", "account_id", "occurred_at", "logged_at", "outcome")).filter(is_reached(F.col("outcome")))
    contacts = reached.select("account_id", month_start("occurred_at").alias("month"), F.lit(1).alias("contacts"), F.lit(0).alias("next"), F.lit(0).alias("recent"))
    bought = customer_purchases(invoices).select("account_id", "issued_at", month_start("issued_at").alias("bought_in"))
    following = bought.select("account_id", F.add_months("bought_in", -1).alias("month"), F.lit(0).alias("contacts"), F.lit(1).alias("next"), F.lit(0).alias("recent"))
    # the 90 days after a purchase hold the first days of at most four months (31 January to 1 May)
    later = bought.select("account_id", "issued_at", F.explode(F.array(*[F.add_months("bought_in", k) for k in (1, 2, 3, 4)])).alias("month"))
    before = (later.filter(F.col("issued_at") >= F.date_sub("month", 90).cast("timestamp"))
              .select("account_id", "month", F.lit(0).alias("contacts"), F.lit(0).alias("next"), F.lit(1).alias("recent")))
    seen = (contacts.unionByName(following).unionByName(before).filter(within)
            .groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in ("contacts", "next", "recent")])
            .join(known, "account_id").filter(F.col("since") <= F.col("month")))

    is_contacted, buys = F.col("contacts") > 0, F.col("next") > 0
    counts = seen.groupBy("month", "segment", F.least("recent", F.lit(3)).alias("recent")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(is_contacted).alias("contacted"),
        F.count_if(is_contacted & buys).alias("buyers"), F.count_if(~is_contacted & buys).alias("other_buyers"))
    months = F.explode(F.sequence(F.greatest("since", F.lit(first)), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    everyone = (known.filter(F.col("since") <= F.lit(last)).groupBy("segment", "since").agg(F.count(F.lit(1)).alias("n"))
                .select("segment", "n", months.alias("month")).groupBy("month", "segment").agg(F.sum("n").alias("customers")))
    none = [F.lit(0).cast("bigint").alias(c) for c in ("contacted", "buyers", "other_buyers")]
    silent = everyone.select("month", "segment", F.lit(0).alias("recent"), "customers", *none).unionByName(
        counts.select("month", "segment", F.lit(0).alias("recent"), (-F.col("customers")).alias("customers"), *none))
    groups = (counts.unionByName(silent).groupBy("month", "segment", "recent")
              .agg(*[F.sum(c).alias(c) for c in ("customers", "contacted", "buyers", "other_buyers")])
              .filter((F.col("contacted") > 0) & (F.col("customers") > F.col("contacted"))))
    expected = F.col("contacted") * F.col("other_buyers") / (F.col("customers") - F.col("contacted"))
    return (groups.groupBy("month").agg(F.sum("contacted").alias("contacted"), F.sum("buyers").alias("buyers"), F.sum(expected).alias("expected_buyers"))
            .withColumn("uplift", (F.col("buyers") - F.col("expected_buyers")) / F.col("contacted")))


def contact_uplift_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contact_uplift(t.accounts, t.activities, t.invoices)


CONTACT_UPLIFT_SQL = """
WITH m AS (SELECT CAST(g AS DATE) AS month FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT account_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month
      FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY logged_at DESC) AS rn FROM activities) x
      WHERE rn = 1 AND lower(trim(outcome)) NOT IN ('no_answer', 'busy', 'wrong_number')),
p AS (SELECT account_id, CAST(issued_at AS TIMESTAMP) AS at FROM invoices WHERE status = 'issued' AND doc_type IN ('FAC', 'BOL')),
c AS (SELECT m.month, account_id, segment,
             EXISTS (SELECT 1 FROM a WHERE a.account_id = accounts.account_id AND a.month = m.month) AS contacted,
             EXISTS (SELECT 1 FROM p WHERE p.account_id = accounts.account_id AND date_trunc('month', p.at) = m.month + INTERVAL 1 MONTH) AS buys,
             (SELECT least(count(*), 3) FROM p WHERE p.account_id = accounts.account_id AND p.at < m.month AND p.at >= m.month - INTERVAL 90 DAY) AS recent
      FROM accounts, m WHERE account_id <> 1 AND CAST(created_at AS TIMESTAMP) < m.month),
g AS (SELECT month, segment, recent, count(*) FILTER (contacted) AS contacted, count(*) FILTER (contacted AND buys) AS buyers,
             count(*) FILTER (NOT contacted) AS others, count(*) FILTER (NOT contacted AND buys) AS other_buyers
      FROM c GROUP BY ALL HAVING count(*) FILTER (contacted) > 0 AND count(*) FILTER (NOT contacted) > 0)
SELECT month, CAST(sum(contacted) AS BIGINT) AS contacted, CAST(sum(buyers) AS BIGINT) AS buyers, sum(contacted * other_buyers / others) AS expected_buyers,
       (sum(buyers) - sum(contacted * other_buyers / others)) / sum(contacted) AS uplift
FROM g GROUP BY ALL
"""
