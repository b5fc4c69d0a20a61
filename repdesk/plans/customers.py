"""Customer portfolio jobs: activity status, reactivation and call targets,
RFM scores, cohorts, overdue buyers, the 360 view, lifetime value,
orphaned portfolios, penetration, coverage gaps, cross-sell, new versus
returning sales and sales concentration.

The walk-in account carries a large share of all documents; jobs that
exclude it filter it out before any shuffle on account_id, and the rest
aggregate per account with map-side combine before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.money import cents, count_ratio, ratio
from repdesk.functions.timeutil import ts_literal, utc_month
from repdesk.operators.ranking import positions_in_groups
from repdesk.plans.branch_sales import SALES_LINES_SQL
from repdesk.plans.common import (DELIVERY_PRODUCT, SALE_TYPES, WALK_IN_ACCOUNT,
                                  customer_purchases, dim, document_totals,
                                  latest_activities, purchases, sales_lines)
from repdesk.session import checkpoint_dir
from repdesk.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1)
DAY_US = 86_400_000_000


def _as_of_ts(as_of: dt.datetime) -> F.Column:
    return ts_literal(as_of.strftime("%Y-%m-%d %H:%M:%S"))


def _known_account():
    return F.col("account_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT)


def account_net(invoices, lines, until: dt.datetime | None = None,
                since: dt.datetime | None = None) -> DataFrame:
    """Net sales per identified account over issued documents (credit notes
    negative) with issued_at in [since, until)."""
    cond = _known_account()
    if until is not None:
        cond = cond & (F.col("issued_at") < _as_of_ts(until))
    if since is not None:
        cond = cond & (F.col("issued_at") >= _as_of_ts(since))
    return (document_totals(sales_lines(invoices, lines, cond))
            .groupBy("account_id").agg(F.sum("net").alias("net")))


def last_purchases(invoices, as_of: dt.datetime) -> DataFrame:
    return (customer_purchases(invoices).filter(F.col("issued_at") < _as_of_ts(as_of))
            .groupBy("account_id")
            .agg(F.max("issued_at").alias("last_purchase_at"),
                 F.count(F.lit(1)).alias("purchases")))


def _days_since(ts: F.Column, as_of: dt.datetime) -> F.Column:
    return F.floor((F.unix_micros(_as_of_ts(as_of)) - F.unix_micros(ts)) / F.lit(DAY_US)).cast("int")


def account_activity_status(invoices, accounts, as_of: dt.datetime = AS_OF,
                            edges: tuple[int, int] = (90, 365)) -> DataFrame:
    last = last_purchases(invoices, as_of)
    a = accounts.filter(F.col("account_id") != WALK_IN_ACCOUNT).select("account_id", "rep_id", "segment")
    d = _days_since(F.col("last_purchase_at"), as_of)
    status = (F.when(F.col("last_purchase_at").isNull(), "never")
              .when(F.col("days_since") < edges[0], "active")
              .when(F.col("days_since") < edges[1], "lapsing").otherwise("dormant"))
    return (a.join(last, "account_id", "left")
            .withColumn("purchases", F.coalesce(F.col("purchases"), F.lit(0)))
            .withColumn("days_since", d)
            .withColumn("status", status)
            .select("account_id", "rep_id", "segment", "last_purchase_at", "purchases",
                    "days_since", "status"))


def account_activity_status_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return account_activity_status(t.invoices, t.accounts)


PURCHASES_SQL = """
SELECT * FROM invoices WHERE status = 'issued' AND doc_type IN ('FAC', 'BOL')
  AND account_id IS NOT NULL AND account_id <> 1
"""

ACCOUNT_ACTIVITY_STATUS_SQL = f"""
WITH p AS (SELECT account_id, max(issued_at) AS last_purchase_at, count(*) AS purchases
           FROM ({PURCHASES_SQL}) x WHERE issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY account_id),
a AS (SELECT a.account_id, a.rep_id, a.segment, p.last_purchase_at, coalesce(p.purchases, 0) AS purchases,
             CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(p.last_purchase_at)) / 86400000000) AS INTEGER) AS days_since
      FROM accounts a LEFT JOIN p USING (account_id) WHERE a.account_id <> 1)
SELECT *, CASE WHEN last_purchase_at IS NULL THEN 'never' WHEN days_since < 90 THEN 'active'
               WHEN days_since < 365 THEN 'lapsing' ELSE 'dormant' END AS status
FROM a
"""

ACCOUNT_NET_BEFORE_SQL = f"""
SELECT account_id, sum(net) AS net FROM ({SALES_LINES_SQL}) s
WHERE account_id IS NOT NULL AND account_id <> 1 AND issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY account_id
"""


def reactivation_targets(accounts, invoices, lines, as_of: dt.datetime = AS_OF,
                         k: int = 5) -> DataFrame:
    """Per rep, the ``k`` most valuable lapsing or dormant active-status accounts.

    The row_number filter lets Spark keep only the top ``k`` per rep inside
    each task before the shuffle, so a rep with a huge portfolio never
    moves more than ``k`` rows per task.
    """
    st = account_activity_status(invoices, accounts, as_of).filter(
        F.col("status").isin("lapsing", "dormant") & F.col("rep_id").isNotNull())
    a = accounts.filter(F.col("status") == "active").select(
        "account_id", F.trim("legal_name").alias("legal_name"))
    value = account_net(invoices, lines, until=as_of)
    cand = (st.join(a, "account_id").join(value, "account_id", "left")
            .withColumn("_v", F.coalesce(F.col("net"), F.lit(0))))
    w = Window.partitionBy("rep_id").orderBy(F.col("_v").desc(), F.col("account_id"))
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rep_id", F.col("rank").cast("int"), "account_id", "legal_name",
                    F.col("status").alias("activity_status"), "last_purchase_at",
                    cents(F.col("_v")).alias("value")))


def reactivation_targets_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reactivation_targets(t.accounts, t.invoices, t.invoice_lines)


REACTIVATION_TARGETS_SQL = f"""
WITH st AS ({ACCOUNT_ACTIVITY_STATUS_SQL}),
v AS ({ACCOUNT_NET_BEFORE_SQL}),
c AS (SELECT st.rep_id, st.account_id, trim(a.legal_name) AS legal_name, st.status AS activity_status,
             st.last_purchase_at, coalesce(v.net, 0) AS value
      FROM st JOIN accounts a USING (account_id) LEFT JOIN v USING (account_id)
      WHERE st.status IN ('lapsing', 'dormant') AND st.rep_id IS NOT NULL AND a.status = 'active'),
r AS (SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY value DESC, account_id) AS rank FROM c)
SELECT rep_id, CAST(rank AS INTEGER) AS rank, account_id, legal_name, activity_status, last_purchase_at,
       CAST(round(value, 2) AS DECIMAL(18,2)) AS value
FROM r WHERE rank <= 5
"""


def rfm_base(invoices, lines, as_of: dt.datetime = AS_OF) -> DataFrame:
    last = last_purchases(invoices, as_of)
    net = account_net(invoices, lines, until=as_of)
    return (last.join(net, "account_id", "left")
            .select("account_id",
                    _days_since(F.col("last_purchase_at"), as_of).alias("recency_days"),
                    F.col("purchases").alias("frequency"),
                    cents(F.coalesce(F.col("net"), F.lit(0))).alias("monetary")))


def rfm_scores(invoices, lines, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Quintile scores by exact position among all buying accounts.

    Positions come from a distributed sort (one global group spans every
    task), not from a window over a single partition.
    """
    checkpoint_dir(invoices.sparkSession)
    base = rfm_base(invoices, lines, as_of).checkpoint(eager=True)
    n = base.count()

    def score(df, col, order, name):
        ranked = positions_in_groups(df.select("account_id", col), [], [order, F.col("account_id")],
                                     "_pos")
        return ranked.select("account_id", (F.floor(F.lit(5) * (F.col("_pos") - 1) / F.lit(n)) + 1)
                             .cast("int").alias(name))

    r = score(base, "recency_days", F.col("recency_days").desc(), "r")
    f = score(base, "frequency", F.col("frequency").asc(), "f")
    m = score(base, "monetary", F.col("monetary").asc(), "m")
    return (base.join(r, "account_id").join(f, "account_id").join(m, "account_id")
            .withColumn("rfm", (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("int")))


def rfm_scores_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rfm_scores(t.invoices, t.invoice_lines)


RFM_BASE_SQL = f"""
WITH p AS (SELECT account_id, max(issued_at) AS last_at, count(*) AS frequency
           FROM ({PURCHASES_SQL}) x WHERE issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY account_id),
v AS ({ACCOUNT_NET_BEFORE_SQL})
SELECT account_id,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_at)) / 86400000000) AS INTEGER) AS recency_days,
       frequency, CAST(round(coalesce(v.net, 0), 2) AS DECIMAL(18,2)) AS monetary
FROM p LEFT JOIN v USING (account_id)
"""

RFM_SCORES_SQL = f"""
WITH b AS ({RFM_BASE_SQL}),
s AS (SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY recency_days DESC, account_id) AS pr,
        row_number() OVER (ORDER BY frequency, account_id) AS pf,
        row_number() OVER (ORDER BY monetary, account_id) AS pm FROM b)
SELECT account_id, recency_days, frequency, monetary,
       CAST(floor(5 * (pr - 1) / n) + 1 AS INTEGER) AS r, CAST(floor(5 * (pf - 1) / n) + 1 AS INTEGER) AS f,
       CAST(floor(5 * (pm - 1) / n) + 1 AS INTEGER) AS m,
       CAST((floor(5 * (pr - 1) / n) + 1) * 100 + (floor(5 * (pf - 1) / n) + 1) * 10 + floor(5 * (pm - 1) / n) + 1 AS INTEGER) AS rfm
FROM s
"""


def cohort_retention(invoices) -> DataFrame:
    p = customer_purchases(invoices).select("account_id", utc_month("issued_at").alias("month"))
    act = p.distinct()
    cohort = act.groupBy("account_id").agg(F.min("month").alias("cohort"))
    last_month = act.agg(F.max("month")).first()[0]
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    spine = sizes.withColumn("months_after", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), "cohort").cast("int"))))
    active = (act.join(cohort, "account_id")
              .withColumn("months_after", F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    return (spine.join(active, ["cohort", "months_after"], "left")
            .select("cohort", F.col("months_after").cast("int"), "cohort_size",
                    F.coalesce(F.col("active"), F.lit(0)).alias("active"))
            .withColumn("retention", count_ratio(F.col("active"), F.col("cohort_size"))))


def cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(Tables(spark, base).invoices)


COHORT_RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT account_id, CAST(date_trunc('month', issued_at) AS DATE) AS month FROM ({PURCHASES_SQL}) x),
c AS (SELECT account_id, min(month) AS cohort FROM act GROUP BY account_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
lm AS (SELECT max(month) AS last_month FROM act),
spine AS (SELECT s.cohort, s.cohort_size, CAST(g.m AS INTEGER) AS months_after
          FROM sizes s, lm, generate_series(0, date_sub('month', s.cohort, lm.last_month)) g(m)),
a AS (SELECT c.cohort, CAST(date_sub('month', c.cohort, act.month) AS INTEGER) AS months_after, count(*) AS active
      FROM act JOIN c USING (account_id) GROUP BY ALL)
SELECT spine.cohort, spine.months_after, spine.cohort_size, coalesce(a.active, 0) AS active,
       CAST(round(coalesce(a.active, 0) / spine.cohort_size, 4) AS DECIMAL(10,4)) AS retention
FROM spine LEFT JOIN a USING (cohort, months_after)
"""


def purchase_overdue_accounts(invoices, as_of: dt.datetime = AS_OF, min_days: int = 3) -> DataFrame:
    """Accounts whose time since the last purchase day exceeds twice their median gap.

    An account has at most one row per calendar day here, so the per-account
    window and median stay bounded by the length of the history.
    """
    days = (customer_purchases(invoices).filter(F.col("issued_at") < _as_of_ts(as_of))
            .select("account_id", F.to_date("issued_at").alias("day")).distinct())
    w = Window.partitionBy("account_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per = gaps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.median("gap").cast("double").alias("median_gap"),
        F.max("day").alias("last_purchase_date"))
    as_of_date = F.lit(as_of.date())
    return (per.filter(F.col("purchase_days") >= min_days)
            .withColumn("days_since", F.datediff(as_of_date, "last_purchase_date").cast("int"))
            .filter(F.col("days_since") > 2 * F.col("median_gap"))
            .withColumn("overdue_ratio", F.col("days_since") / F.col("median_gap"))
            .select("account_id", "purchase_days", "median_gap", "last_purchase_date",
                    "days_since", "overdue_ratio"))


def purchase_overdue_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_overdue_accounts(Tables(spark, base).invoices)


PURCHASE_OVERDUE_ACCOUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT account_id, CAST(issued_at AS DATE) AS day FROM ({PURCHASES_SQL}) x
           WHERE issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY account_id ORDER BY day) AS gap FROM d),
p AS (SELECT account_id, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS median_gap,
             max(day) AS last_purchase_date FROM g GROUP BY account_id)
SELECT account_id, purchase_days, median_gap, last_purchase_date,
       CAST(DATE '2026-07-01' - last_purchase_date AS INTEGER) AS days_since,
       (DATE '2026-07-01' - last_purchase_date) / median_gap AS overdue_ratio
FROM p WHERE purchase_days >= 3 AND (DATE '2026-07-01' - last_purchase_date) > 2 * median_gap
"""


def account_360(accounts, invoices, lines, activities) -> DataFrame:
    """One row per account: master data, purchases, returns and contacts."""
    docs = document_totals(sales_lines(invoices, lines, F.col("account_id").isNotNull()))
    per_docs = docs.groupBy("account_id").agg(F.sum("net").alias("_net"))
    heads = (invoices.filter((F.col("status") == "issued") & F.col("account_id").isNotNull())
                            .groupBy("account_id").agg(
                                F.min(F.when(F.col("doc_type").isin(*SALE_TYPES), F.col("issued_at"))).alias("first_purchase_at"),
                                F.max(F.when(F.col("doc_type").isin(*SALE_TYPES), F.col("issued_at"))).alias("last_purchase_at"),
                                F.count(F.when(F.col("doc_type").isin(*SALE_TYPES), 1)).alias("documents"),
                                F.count(F.when(F.col("doc_type") == "NC", 1)).alias("returns")))
    acts = (latest_activities(activities).filter(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(
                F.count(F.lit(1)).alias("contacts"),
                F.max("occurred_at").alias("last_contact_at"),
                F.max_by("outcome", F.struct("occurred_at", "activity_id")).alias("last_outcome")))
    return (accounts.select("account_id", F.trim("legal_name").alias("legal_name"), "segment", "rep_id")
            .join(heads, "account_id", "left").join(per_docs, "account_id", "left")
            .join(acts, "account_id", "left")
            .select("account_id", "legal_name", "segment", "rep_id", "first_purchase_at",
                    "last_purchase_at", F.coalesce("documents", F.lit(0)).alias("documents"),
                    cents(F.coalesce(F.col("_net"), F.lit(0))).alias("net_sales"),
                    F.coalesce("returns", F.lit(0)).alias("returns"),
                    F.coalesce("contacts", F.lit(0)).alias("contacts"),
                    "last_contact_at", "last_outcome"))


def account_360_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return account_360(t.accounts, t.invoices, t.invoice_lines, t.activities)


LATEST_ACTIVITIES_SQL = """
SELECT * EXCLUDE (outcome), lower(trim(outcome)) AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY logged_at DESC) AS rn FROM activities) x
WHERE rn = 1
"""

ACCOUNT_360_SQL = f"""
WITH h AS (SELECT account_id,
             min(CASE WHEN doc_type IN ('FAC', 'BOL') THEN issued_at END) AS first_purchase_at,
             max(CASE WHEN doc_type IN ('FAC', 'BOL') THEN issued_at END) AS last_purchase_at,
             count(CASE WHEN doc_type IN ('FAC', 'BOL') THEN 1 END) AS documents,
             count(CASE WHEN doc_type = 'NC' THEN 1 END) AS returns
           FROM invoices WHERE status = 'issued' AND account_id IS NOT NULL GROUP BY account_id),
n AS (SELECT account_id, sum(net) AS net FROM ({SALES_LINES_SQL}) s WHERE account_id IS NOT NULL GROUP BY account_id),
c AS (SELECT account_id, count(*) AS contacts, max(occurred_at) AS last_contact_at,
             arg_max(outcome, (occurred_at, activity_id)) AS last_outcome
      FROM ({LATEST_ACTIVITIES_SQL}) a WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT a.account_id, trim(a.legal_name) AS legal_name, a.segment, a.rep_id, h.first_purchase_at, h.last_purchase_at,
       coalesce(h.documents, 0) AS documents, CAST(round(coalesce(n.net, 0), 2) AS DECIMAL(18,2)) AS net_sales,
       coalesce(h.returns, 0) AS returns, coalesce(c.contacts, 0) AS contacts, c.last_contact_at, c.last_outcome
FROM accounts a LEFT JOIN h USING (account_id) LEFT JOIN n USING (account_id) LEFT JOIN c USING (account_id)
"""


def _whole_months(later: F.Column, earlier: F.Column) -> F.Column:
    """Complete calendar months from ``earlier`` to ``later`` (dates)."""
    m = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    return (m - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)).cast("int")


def customer_lifetime_value(accounts, invoices, lines, as_of: dt.datetime = AS_OF,
                            cap_months: int = 18) -> DataFrame:
    net = account_net(invoices, lines, until=as_of)
    months = (customer_purchases(invoices).filter(F.col("issued_at") < _as_of_ts(as_of))
              .groupBy("account_id").agg(F.count_distinct(utc_month("issued_at")).alias("active_months")))
    tenure = F.greatest(F.lit(1), _whole_months(F.lit(as_of.date()), F.to_date("created_at")))
    out = (accounts.filter(F.col("account_id") != WALK_IN_ACCOUNT)
           .select("account_id", tenure.alias("tenure_months"))
           .join(months, "account_id", "left").join(net, "account_id", "left")
           .select("account_id", "tenure_months",
                   F.coalesce("active_months", F.lit(0)).cast("int").alias("active_months"),
                   cents(F.coalesce(F.col("net"), F.lit(0))).alias("net_sales")))
    return out.withColumn("monthly_value", cents(
        F.col("net_sales") / F.least(F.col("tenure_months"), F.lit(cap_months))))


def customer_lifetime_value_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_lifetime_value(t.accounts, t.invoices, t.invoice_lines)


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH v AS ({ACCOUNT_NET_BEFORE_SQL}),
m AS (SELECT account_id, count(DISTINCT date_trunc('month', issued_at)) AS active_months
      FROM ({PURCHASES_SQL}) x WHERE issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY account_id),
a AS (SELECT account_id, CAST(created_at AS DATE) AS cd FROM accounts WHERE account_id <> 1),
t AS (SELECT a.account_id,
        CAST(greatest(1, (2026 - year(cd)) * 12 + 7 - month(cd) - CASE WHEN 1 < day(cd) THEN 1 ELSE 0 END) AS INTEGER) AS tenure_months,
        CAST(coalesce(m.active_months, 0) AS INTEGER) AS active_months,
        CAST(round(coalesce(v.net, 0), 2) AS DECIMAL(18,2)) AS net_sales
      FROM a LEFT JOIN m USING (account_id) LEFT JOIN v USING (account_id))
SELECT *, CAST(CAST(sign(CAST(net_sales * 100 AS BIGINT))
                   * ((2 * abs(CAST(net_sales * 100 AS BIGINT)) + least(tenure_months, 18))
                      // (2 * least(tenure_months, 18))) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS monthly_value
FROM t
"""


def orphaned_portfolios(accounts, reps, invoices, lines, as_of: dt.datetime = AS_OF) -> DataFrame:
    r = dim(reps.select("rep_id", "left_on"), "reps")
    a = (accounts.filter(F.col("rep_id").isNotNull())
         .select("account_id", "rep_id", "branch_id")
         .join(r.withColumn("_known", F.lit(True)), "rep_id", "left")
         .filter(F.col("_known").isNull() | (F.col("left_on") < F.lit(as_of.date()))))
    net = account_net(invoices, lines, until=as_of, since=as_of - dt.timedelta(days=365))
    return (a.join(net, "account_id", "left")
            .select("account_id", "rep_id", "left_on", "branch_id",
                    cents(F.coalesce(F.col("net"), F.lit(0))).alias("sales_12m")))


def orphaned_portfolios_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orphaned_portfolios(t.accounts, t.reps, t.invoices, t.invoice_lines)


ORPHANED_PORTFOLIOS_SQL = f"""
WITH n AS (SELECT account_id, sum(net) AS net FROM ({SALES_LINES_SQL}) s
           WHERE issued_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
           GROUP BY account_id)
SELECT a.account_id, a.rep_id, r.left_on, a.branch_id, CAST(round(coalesce(n.net, 0), 2) AS DECIMAL(18,2)) AS sales_12m
FROM accounts a LEFT JOIN reps r USING (rep_id) LEFT JOIN n USING (account_id)
WHERE a.rep_id IS NOT NULL AND (r.rep_id IS NULL OR r.left_on < DATE '2026-07-01')
"""


def rep_portfolio_penetration(accounts, invoices, reps, as_of: dt.datetime = AS_OF,
                              days: int = 90) -> DataFrame:
    lo = as_of - dt.timedelta(days=days)
    port = (accounts.filter(F.col("rep_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT))
            .select("account_id", F.col("rep_id").alias("owner")))
    buys = (customer_purchases(invoices)
            .filter((F.col("issued_at") >= _as_of_ts(lo)) & (F.col("issued_at") < _as_of_ts(as_of)))
            .select("account_id", F.col("rep_id").alias("credited")))
    per_acct = (port.join(buys, "account_id")
                .groupBy("owner", "account_id")
                .agg(F.max((F.col("credited") == F.col("owner")).cast("int")).alias("own")))
    buyers = per_acct.groupBy("owner").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("own") == 1, 1)).alias("own_credit"))
    sizes = port.groupBy("owner").agg(F.count(F.lit(1)).alias("portfolio"))
    return (reps.select(F.col("rep_id").alias("owner"))
            .join(sizes, "owner", "left").join(buyers, "owner", "left")
            .select(F.col("owner").alias("rep_id"),
                    F.coalesce("portfolio", F.lit(0)).alias("portfolio"),
                    F.coalesce("buyers", F.lit(0)).alias("buyers"),
                    count_ratio(F.coalesce("buyers", F.lit(0)), F.coalesce("portfolio", F.lit(0))).alias("penetration"),
                    F.coalesce("own_credit", F.lit(0)).alias("own_credit")))


def rep_portfolio_penetration_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rep_portfolio_penetration(t.accounts, t.invoices, t.reps)


REP_PORTFOLIO_PENETRATION_SQL = f"""
WITH port AS (SELECT account_id, rep_id AS owner FROM accounts WHERE rep_id IS NOT NULL AND account_id <> 1),
b AS (SELECT p.owner, p.account_id, max(CASE WHEN x.rep_id = p.owner THEN 1 ELSE 0 END) AS own
      FROM port p JOIN ({PURCHASES_SQL}) x USING (account_id)
      WHERE x.issued_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00' AND x.issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY ALL),
s AS (SELECT owner, count(*) AS portfolio FROM port GROUP BY owner),
bb AS (SELECT owner, count(*) AS buyers, count(CASE WHEN own = 1 THEN 1 END) AS own_credit FROM b GROUP BY owner)
SELECT r.rep_id, coalesce(s.portfolio, 0) AS portfolio, coalesce(bb.buyers, 0) AS buyers,
       CAST(round(coalesce(bb.buyers, 0) / nullif(s.portfolio, 0), 4) AS DECIMAL(10,4)) AS penetration,
       coalesce(bb.own_credit, 0) AS own_credit
FROM reps r LEFT JOIN s ON s.owner = r.rep_id LEFT JOIN bb ON bb.owner = r.rep_id
"""


def portfolio_coverage_gaps(accounts, activities, invoices, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent buyers of each portfolio without a contact by their rep in 90 days."""
    port = (accounts.filter(F.col("rep_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT))
            .select("account_id", "rep_id"))
    recent = (customer_purchases(invoices)
              .filter((F.col("issued_at") >= _as_of_ts(as_of - dt.timedelta(days=365)))
                      & (F.col("issued_at") < _as_of_ts(as_of)))
              .groupBy("account_id").agg(F.max("issued_at").alias("last_purchase_at")))
    acts = (latest_activities(activities)
            .filter(F.col("account_id").isNotNull() & F.col("rep_id").isNotNull()
                    & (F.col("occurred_at") < _as_of_ts(as_of)))
            .groupBy("account_id", "rep_id").agg(F.max("occurred_at").alias("last_contact_at")))
    lo = _as_of_ts(as_of - dt.timedelta(days=90))
    return (port.join(recent, "account_id").join(acts, ["account_id", "rep_id"], "left")
            .filter(F.col("last_contact_at").isNull() | (F.col("last_contact_at") < lo))
            .select("rep_id", "account_id", "last_purchase_at", "last_contact_at"))


def portfolio_coverage_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return portfolio_coverage_gaps(t.accounts, t.activities, t.invoices)


PORTFOLIO_COVERAGE_GAPS_SQL = f"""
WITH port AS (SELECT account_id, rep_id FROM accounts WHERE rep_id IS NOT NULL AND account_id <> 1),
rb AS (SELECT account_id, max(issued_at) AS last_purchase_at FROM ({PURCHASES_SQL}) x
       WHERE issued_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
       GROUP BY account_id),
c AS (SELECT account_id, rep_id, max(occurred_at) AS last_contact_at FROM ({LATEST_ACTIVITIES_SQL}) a
      WHERE account_id IS NOT NULL AND rep_id IS NOT NULL AND occurred_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY ALL)
SELECT p.rep_id, p.account_id, rb.last_purchase_at, c.last_contact_at
FROM port p JOIN rb USING (account_id) LEFT JOIN c USING (account_id, rep_id)
WHERE c.last_contact_at IS NULL OR c.last_contact_at < TIMESTAMPTZ '2026-04-02 00:00:00+00'
"""


def cross_sell_categories(accounts, invoices, lines, products, as_of: dt.datetime = AS_OF,
                          k: int = 3) -> DataFrame:
    """Per active customer, the top ``k`` categories it never bought, by segment penetration.

    Segment rankings are one ordered array of categories per segment, which
    adaptive execution broadcasts once it has seen their size; each customer's bought set is an
    array of at most the catalog's categories, and offers are the ranked
    array filtered by it, with no customer x category expansion.
    """
    cats = dim(products.filter(F.col("product_id") != DELIVERY_PRODUCT)
               .select("product_id", F.col("category")), "products")
    bought = sales_lines(invoices, lines,
                         F.col("doc_type").isin(*SALE_TYPES) & _known_account()
                         & (F.col("issued_at") < _as_of_ts(as_of)))
    bought = (bought.filter(F.col("qty") > 0).join(cats, "product_id")
              .select("account_id", "category").distinct())
    seg = accounts.filter(F.col("segment").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT)) \
        .select("account_id", "segment")
    counts = (bought.join(seg, "account_id").groupBy("segment", "category")
              .agg(F.count(F.lit(1)).alias("penetration")))
    # a few segments by the catalog's categories: also those that nobody in a segment bought
    pen = (seg.select("segment").distinct().crossJoin(cats.select("category").distinct())
           .join(counts, ["segment", "category"], "left")
           .withColumn("penetration", F.coalesce("penetration", F.lit(0).cast("bigint"))))
    seg_rank = (pen.groupBy("segment").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("penetration")).alias("neg"), "category", "penetration"))).alias("ranked")))
    active = (customer_purchases(invoices)
              .filter((F.col("issued_at") >= _as_of_ts(as_of - dt.timedelta(days=90)))
                      & (F.col("issued_at") < _as_of_ts(as_of)))
              .select("account_id").distinct().join(seg, "account_id"))
    have = bought.groupBy("account_id").agg(F.collect_set("category").alias("have"))
    offers = (active.join(have, "account_id", "left").join(seg_rank, "segment")
              .withColumn("cands", F.filter("ranked", lambda x: ~F.coalesce(
                  F.array_contains(F.col("have"), x["category"]), F.lit(False))))
              .select("account_id", F.posexplode(F.slice("cands", 1, k)).alias("_i", "c")))
    return offers.select("account_id", (F.col("_i") + 1).cast("int").alias("rank"),
                         F.col("c.category").alias("category"), F.col("c.penetration").alias("penetration"))


def cross_sell_categories_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cross_sell_categories(t.accounts, t.invoices, t.invoice_lines, t.products)


CROSS_SELL_CATEGORIES_SQL = f"""
WITH b AS (SELECT DISTINCT s.account_id, p.category FROM ({SALES_LINES_SQL}) s JOIN products p USING (product_id)
           WHERE s.doc_type IN ('FAC', 'BOL') AND s.account_id IS NOT NULL AND s.account_id <> 1
             AND s.issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND s.qty > 0 AND s.product_id <> 100000),
seg AS (SELECT account_id, segment FROM accounts WHERE segment IS NOT NULL AND account_id <> 1),
n AS (SELECT seg.segment, b.category, count(*) AS penetration FROM b JOIN seg USING (account_id) GROUP BY ALL),
pen AS (SELECT s.segment, k.category, coalesce(n.penetration, 0) AS penetration
        FROM (SELECT DISTINCT segment FROM seg) s CROSS JOIN (SELECT DISTINCT category FROM products WHERE product_id <> 100000) k
        LEFT JOIN n ON n.segment = s.segment AND n.category = k.category),
act AS (SELECT DISTINCT x.account_id, seg.segment FROM ({PURCHASES_SQL}) x JOIN seg USING (account_id)
        WHERE x.issued_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00' AND x.issued_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT act.account_id, pen.category, pen.penetration FROM act JOIN pen USING (segment)
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.account_id = act.account_id AND b.category = pen.category)),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY penetration DESC, category) AS rank FROM c)
SELECT account_id, CAST(rank AS INTEGER) AS rank, category, penetration FROM r WHERE rank <= 3
"""


def new_vs_returning_sales(invoices, lines) -> DataFrame:
    """Monthly net sales of first-time, returning and walk-in buyers.

    Walk-in and anonymous documents are split off before the join on
    account_id, so the walk-in account's volume never lands on one task.
    """
    docs = document_totals(sales_lines(invoices, lines)).withColumn("month", utc_month("issued_at"))
    walk = F.col("account_id").isNull() | (F.col("account_id") == WALK_IN_ACCOUNT)
    first = (customer_purchases(invoices).groupBy("account_id")
             .agg(F.min(utc_month("issued_at")).alias("first_month")))
    known = (docs.filter(~walk).join(first, "account_id", "left")
             .withColumn("kind", F.when(F.col("first_month").isNull()
                                        | (F.col("first_month") == F.col("month")), "new")
                         .otherwise("returning")))
    k = known.groupBy("month", "kind").agg(F.count_distinct("account_id").alias("accounts"),
                                           F.sum("net").alias("_net"))
    w = (docs.filter(walk).groupBy("month").agg(F.sum("net").alias("_net"))
         .select("month", F.lit("walk_in").alias("kind"), F.lit(0).cast("bigint").alias("accounts"), "_net"))
    return k.unionByName(w).select("month", "kind", "accounts", cents(F.col("_net")).alias("net_sales"))


def new_vs_returning_sales_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_vs_returning_sales(t.invoices, t.invoice_lines)


NEW_VS_RETURNING_SALES_SQL = f"""
WITH f AS (SELECT account_id, min(CAST(date_trunc('month', issued_at) AS DATE)) AS first_month
           FROM ({PURCHASES_SQL}) x GROUP BY account_id),
s AS (SELECT s.*, CAST(date_trunc('month', s.issued_at) AS DATE) AS month, f.first_month FROM ({SALES_LINES_SQL}) s
      LEFT JOIN f USING (account_id)),
k AS (SELECT *, CASE WHEN account_id IS NULL OR account_id = 1 THEN 'walk_in'
                     WHEN first_month IS NULL OR first_month = month THEN 'new' ELSE 'returning' END AS kind FROM s)
SELECT month, kind, CASE WHEN kind = 'walk_in' THEN 0 ELSE count(DISTINCT account_id) END AS accounts,
       CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_sales
FROM k GROUP BY month, kind
"""


def pareto_accounts(invoices, lines, top_share: float = 0.2) -> DataFrame:
    """Share of net sales from the top fifth of buying accounts, per branch and year.

    Positions inside each (branch, year) come from a distributed sort, so a
    branch with millions of accounts is ranked across many tasks.
    """
    docs = document_totals(sales_lines(invoices, lines, _known_account()))
    per = (docs.groupBy("branch_id", F.year("issued_at").cast("int").alias("year"), "account_id")
           .agg(F.sum("net").alias("net")).filter(F.col("net") > 0))
    ranked = positions_in_groups(per, ["branch_id", "year"], [F.col("net").desc(), F.col("account_id")])
    sizes = per.groupBy("branch_id", "year").agg(F.count(F.lit(1)).alias("accounts"),
                                                 F.sum("net").alias("_all"))
    top = (ranked.join(sizes.select("branch_id", "year", "accounts"), ["branch_id", "year"])
           .filter(F.col("pos") <= F.ceil(F.col("accounts") * F.lit(top_share)))
           .groupBy("branch_id", "year").agg(F.count(F.lit(1)).alias("top_accounts"),
                                             F.sum("net").alias("_top")))
    return (sizes.join(top, ["branch_id", "year"])
            .select("branch_id", "year", "accounts", "top_accounts",
                    ratio(F.col("_top"), F.col("_all")).alias("top_share")))


def pareto_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pareto_accounts(t.invoices, t.invoice_lines)


PARETO_ACCOUNTS_SQL = f"""
WITH a AS (SELECT branch_id, CAST(year(issued_at) AS INTEGER) AS year, account_id, sum(net) AS net
           FROM ({SALES_LINES_SQL}) s WHERE account_id IS NOT NULL AND account_id <> 1 GROUP BY ALL HAVING sum(net) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id, year ORDER BY net DESC, account_id) AS pos,
             count(*) OVER (PARTITION BY branch_id, year) AS n FROM a)
SELECT branch_id, year, count(*) AS accounts, count(CASE WHEN pos <= ceil(0.2 * n) THEN 1 END) AS top_accounts,
       CAST(round(sum(CASE WHEN pos <= ceil(0.2 * n) THEN net END) / sum(net), 4) AS DECIMAL(10,4)) AS top_share
FROM r GROUP BY branch_id, year
"""


def reactivation_outcomes(accounts, invoices, activities,
                          cutoff: dt.datetime = dt.datetime(2026, 1, 1), days: int = 90) -> DataFrame:
    """Per rep: customers lapsing or dormant at ``cutoff``, how many were contacted
    in the next ``days`` and how many bought again, with and without a contact.

    Measures whether reactivation calls win customers back: status as in
    account_activity_status at ``cutoff``; a contact is any activity on the
    account in [cutoff, cutoff + days); a win is an issued invoice or
    receipt in the same window.
    """
    end = cutoff + dt.timedelta(days=days)
    st = (account_activity_status(invoices, accounts, cutoff)
          .filter(F.col("status").isin("lapsing", "dormant") & F.col("rep_id").isNotNull())
          .select("account_id", "rep_id"))
    window = (F.col("issued_at") >= _as_of_ts(cutoff)) & (F.col("issued_at") < _as_of_ts(end))
    won = customer_purchases(invoices).filter(window).select("account_id").distinct() \
        .withColumn("_won", F.lit(1))
    touched = (latest_activities(activities)
               .filter(F.col("account_id").isNotNull() & (F.col("occurred_at") >= _as_of_ts(cutoff))
                       & (F.col("occurred_at") < _as_of_ts(end)))
               .select("account_id").distinct().withColumn("_hit", F.lit(1)))
    j = st.join(won, "account_id", "left").join(touched, "account_id", "left")
    g = j.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("targets"), F.count("_hit").alias("contacted"),
        F.count("_won").alias("won_back"),
        F.count(F.when(F.col("_hit").isNotNull() & F.col("_won").isNotNull(), 1)).alias("won_back_contacted"))
    return g.select("rep_id", "targets", "contacted", "won_back", "won_back_contacted",
                    count_ratio(F.col("won_back_contacted"), F.col("contacted")).alias("win_rate_contacted"),
                    count_ratio(F.col("won_back") - F.col("won_back_contacted"),
                                F.col("targets") - F.col("contacted")).alias("win_rate_not_contacted"))


def reactivation_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reactivation_outcomes(t.accounts, t.invoices, t.activities)


REACTIVATION_OUTCOMES_SQL = f"""
WITH p AS (SELECT account_id, max(issued_at) AS last_at FROM ({PURCHASES_SQL}) x
           WHERE issued_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY account_id),
s AS (SELECT a.account_id, a.rep_id,
             floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(p.last_at)) / 86400000000) AS d
      FROM accounts a JOIN p USING (account_id) WHERE a.account_id <> 1 AND a.rep_id IS NOT NULL),
t AS (SELECT * FROM s WHERE d >= 90),
w AS (SELECT DISTINCT account_id FROM ({PURCHASES_SQL}) x
      WHERE issued_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
c AS (SELECT DISTINCT account_id FROM ({LATEST_ACTIVITIES_SQL}) a WHERE account_id IS NOT NULL
      AND occurred_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
j AS (SELECT t.rep_id, w.account_id IS NOT NULL AS won, c.account_id IS NOT NULL AS hit
      FROM t LEFT JOIN w USING (account_id) LEFT JOIN c USING (account_id))
SELECT rep_id, count(*) AS targets, count(CASE WHEN hit THEN 1 END) AS contacted,
       count(CASE WHEN won THEN 1 END) AS won_back, count(CASE WHEN won AND hit THEN 1 END) AS won_back_contacted,
       CAST(round(count(CASE WHEN won AND hit THEN 1 END) / nullif(count(CASE WHEN hit THEN 1 END), 0), 4) AS DECIMAL(10,4)) AS win_rate_contacted,
       CAST(round((count(CASE WHEN won THEN 1 END) - count(CASE WHEN won AND hit THEN 1 END))
                  / nullif(count(*) - count(CASE WHEN hit THEN 1 END), 0), 4) AS DECIMAL(10,4)) AS win_rate_not_contacted
FROM j GROUP BY rep_id
"""


def status_migration(accounts, invoices, start: dt.date = dt.date(2025, 1, 1),
                     end: dt.date = dt.date(2026, 7, 1), edges: tuple[int, int] = (90, 365)) -> DataFrame:
    """Monthly flows of customers between activity statuses.

    At each month start from ``start`` to ``end`` every account (walk-in
    excluded) gets the status of account_activity_status at that instant;
    one row per month, previous status and new status with the number of
    accounts making that move. Each account's purchases and month starts
    form one time-ordered stream per account (bounded by its purchase count
    plus the months), so the latest purchase before each month start is
    carried forward without pairing months with purchases.
    """
    from repdesk.operators.calendar import months_per_key
    accts = accounts.filter(F.col("account_id") != WALK_IN_ACCOUNT).select("account_id")
    grid = (months_per_key(accts, start, end, "month")
            .select("account_id", F.col("month").cast("timestamp").alias("_t"), F.lit(0).alias("_k"),
                    "month", F.lit(None).cast("timestamp").alias("_p")))
    buys = (customer_purchases(invoices).select("account_id", F.col("issued_at").alias("_t"))
            .join(accts, "account_id")
            .select("account_id", "_t", F.lit(1).alias("_k"), F.lit(None).cast("date").alias("month"),
                    F.col("_t").alias("_p")))
    w = (Window.partitionBy("account_id").orderBy("_t", "_k")
         .rowsBetween(Window.unboundedPreceding, -1))
    at = (grid.unionByName(buys).withColumn("_last", F.max("_p").over(w))
          .filter(F.col("_k") == 0))
    days = F.floor((F.unix_micros("_t") - F.unix_micros("_last")) / F.lit(DAY_US))
    status = (F.when(F.col("_last").isNull(), "never").when(days < edges[0], "active")
              .when(days < edges[1], "lapsing").otherwise("dormant"))
    st = at.select("account_id", "month", status.alias("to_status"))
    mw = Window.partitionBy("account_id").orderBy("month")
    moves = (st.withColumn("from_status", F.lag("to_status").over(mw))
             .filter(F.col("from_status").isNotNull()))
    return (moves.groupBy("month", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("accounts")))


def status_migration_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return status_migration(t.accounts, t.invoices)


STATUS_MIGRATION_SQL = f"""
WITH m AS (SELECT CAST(range AS TIMESTAMPTZ) AS c FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH)),
a AS (SELECT account_id FROM accounts WHERE account_id <> 1),
p AS ({PURCHASES_SQL}),
s AS (SELECT a.account_id, m.c,
             (SELECT max(p.issued_at) FROM p WHERE p.account_id = a.account_id AND p.issued_at < m.c) AS last_at
      FROM a, m),
t AS (SELECT account_id, CAST(c AS DATE) AS month,
             CASE WHEN last_at IS NULL THEN 'never'
                  WHEN floor((epoch_us(c) - epoch_us(last_at)) / 86400000000) < 90 THEN 'active'
                  WHEN floor((epoch_us(c) - epoch_us(last_at)) / 86400000000) < 365 THEN 'lapsing'
                  ELSE 'dormant' END AS to_status FROM s),
f AS (SELECT *, lag(to_status) OVER (PARTITION BY account_id ORDER BY month) AS from_status FROM t)
SELECT month, from_status, to_status, count(*) AS accounts FROM f WHERE from_status IS NOT NULL GROUP BY ALL
"""
