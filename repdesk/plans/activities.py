"""Rep contact activity: funnels, work sessions, daily productivity,
callback follow-up, best calling hours, campaign results, response times,
attribution of purchases to contacts and personal data in notes.

Every job reads activities through ``latest_activities``: one row per
activity_id (the latest correction), outcome trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.money import count_ratio
from repdesk.functions.text import UNREACHED_OUTCOMES, is_reached
from repdesk.functions.timeutil import local_wall_clock, utc_month
from repdesk.operators.intervals import overlapping_pairs
from repdesk.operators.sessions import gap_sessions
from repdesk.plans.common import WALK_IN_ACCOUNT, customer_purchases, dim, latest_activities
from repdesk.plans.customers import LATEST_ACTIVITIES_SQL, PURCHASES_SQL
from repdesk.sources.tables import Tables

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
_UNREACHED_SQL = ", ".join(f"'{o}'" for o in UNREACHED_OUTCOMES)


def contact_funnel(activities) -> DataFrame:
    a = latest_activities(activities).filter(F.col("rep_id").isNotNull())
    o = F.col("outcome")
    g = a.groupBy("rep_id", utc_month("occurred_at").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_reached(o), 1)).alias("reached"),
        F.count(F.when(o.isin("interested", "quote_sent", "sale"), 1)).alias("interested"),
        F.count(F.when(o.isin("quote_sent", "sale"), 1)).alias("quoted"),
        F.count(F.when(o == "sale", 1)).alias("sold"))
    return g.select("*", count_ratio(F.col("reached"), F.col("attempts")).alias("reach_rate"),
                    count_ratio(F.col("sold"), F.col("reached")).alias("close_rate"))


def contact_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return contact_funnel(Tables(spark, base).activities)


CONTACT_FUNNEL_SQL = f"""
WITH g AS (SELECT rep_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS attempts,
             count(CASE WHEN outcome NOT IN ({_UNREACHED_SQL}) THEN 1 END) AS reached,
             count(CASE WHEN outcome IN ('interested', 'quote_sent', 'sale') THEN 1 END) AS interested,
             count(CASE WHEN outcome IN ('quote_sent', 'sale') THEN 1 END) AS quoted,
             count(CASE WHEN outcome = 'sale' THEN 1 END) AS sold
           FROM ({LATEST_ACTIVITIES_SQL}) a WHERE rep_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(round(reached / nullif(attempts, 0), 4) AS DECIMAL(10,4)) AS reach_rate,
          CAST(round(sold / nullif(reached, 0), 4) AS DECIMAL(10,4)) AS close_rate
FROM g
"""


def rep_work_sessions(activities, idle_minutes: int = 30) -> DataFrame:
    a = latest_activities(activities).filter(F.col("rep_id").isNotNull())
    s = gap_sessions(a, "rep_id", "occurred_at", "activity_id", idle_minutes * 60,
                     {"talk_seconds": F.sum(F.coalesce(F.col("duration_s").cast("bigint"), F.lit(0)))})
    return s.select("rep_id", "session_no", "session_start", "session_end",
                    F.col("events").alias("activities"), "talk_seconds")


def rep_work_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return rep_work_sessions(Tables(spark, base).activities)


REP_WORK_SESSIONS_SQL = f"""
WITH a AS (SELECT * FROM ({LATEST_ACTIVITIES_SQL}) x WHERE rep_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(occurred_at) OVER w IS NULL OR occurred_at - lag(occurred_at) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM a WINDOW w AS (PARTITION BY rep_id ORDER BY occurred_at, activity_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY rep_id ORDER BY occurred_at, activity_id ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT rep_id, CAST(session_no AS INTEGER) AS session_no, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS activities, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS talk_seconds
FROM s GROUP BY rep_id, session_no
"""


def rep_daily_productivity(activities, reps, branches) -> DataFrame:
    r = dim(reps.select("rep_id", "branch_id"), "reps")
    b = dim(branches.select("branch_id", "tz"), "branches")
    a = latest_activities(activities).join(r, "rep_id").join(b, "branch_id")
    late = (F.unix_micros("logged_at") - F.unix_micros("occurred_at")) > DAY_US
    return (a.groupBy("rep_id", F.to_date(local_wall_clock("occurred_at", "tz")).alias("work_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("channel") == "call", 1)).alias("calls"),
                 F.coalesce(F.sum(F.col("duration_s").cast("bigint")), F.lit(0)).alias("talk_seconds"),
                 F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"),
                 F.count(F.when(late, 1)).alias("late_logged")))


def rep_daily_productivity_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rep_daily_productivity(t.activities, t.reps, t.branches)


REP_DAILY_PRODUCTIVITY_SQL = f"""
SELECT a.rep_id, CAST(timezone(b.tz, a.occurred_at) AS DATE) AS work_date, count(*) AS attempts,
       count(CASE WHEN a.channel = 'call' THEN 1 END) AS calls, CAST(coalesce(sum(a.duration_s), 0) AS BIGINT) AS talk_seconds,
       min(a.occurred_at) AS first_at, max(a.occurred_at) AS last_at,
       count(CASE WHEN epoch_us(a.logged_at) - epoch_us(a.occurred_at) > 86400000000 THEN 1 END) AS late_logged
FROM ({LATEST_ACTIVITIES_SQL}) a JOIN reps r USING (rep_id) JOIN branches b ON b.branch_id = r.branch_id
GROUP BY ALL
"""


def callback_followup(activities, hours: int = 72) -> DataFrame:
    """For each promised callback, the first later contact on the account within ``hours``.

    An as-of lookup over (account, time bucket of ``hours``) finds the
    earliest strictly later activity without forming pairs.
    """
    from repdesk.operators.asof import next_event_after
    a = latest_activities(activities).filter(F.col("account_id").isNotNull())
    cb = a.filter(F.col("outcome") == "callback").select("activity_id", "rep_id", "account_id", "occurred_at")
    f = next_event_after(cb, a.select("account_id", "occurred_at", "activity_id", "rep_id"),
                         "account_id", "occurred_at", "occurred_at", hours * HOUR_US,
                         ["activity_id", "rep_id", "occurred_at"], "activity_id", "_f")
    return f.select(
        "activity_id", "rep_id", "account_id", "occurred_at",
        F.col("_f.activity_id").alias("followup_id"),
        F.when(F.col("_f").isNotNull(), F.coalesce(F.col("_f.rep_id") == F.col("rep_id"), F.lit(False)))
        .alias("followup_same_rep"),
        ((F.unix_micros("_f.occurred_at") - F.unix_micros("occurred_at")) / F.lit(float(HOUR_US)))
        .alias("hours_to_followup"))


def callback_followup_job(spark: SparkSession, base: str) -> DataFrame:
    return callback_followup(Tables(spark, base).activities)


CALLBACK_FOLLOWUP_SQL = f"""
WITH a AS (SELECT * FROM ({LATEST_ACTIVITIES_SQL}) x WHERE account_id IS NOT NULL),
c AS (SELECT * FROM a WHERE outcome = 'callback'),
m AS (SELECT c.activity_id, arg_min(f.activity_id, (f.occurred_at, f.activity_id)) AS followup_id,
             min(f.occurred_at) AS fat
      FROM c JOIN a f ON f.account_id = c.account_id AND f.occurred_at > c.occurred_at
                      AND f.occurred_at <= c.occurred_at + INTERVAL 72 HOUR
      GROUP BY c.activity_id)
SELECT c.activity_id, c.rep_id, c.account_id, c.occurred_at, m.followup_id,
       CASE WHEN m.followup_id IS NOT NULL THEN coalesce(f.rep_id = c.rep_id, false) END AS followup_same_rep,
       (epoch_us(m.fat) - epoch_us(c.occurred_at)) / 3600000000.0 AS hours_to_followup
FROM c LEFT JOIN m USING (activity_id) LEFT JOIN a f ON f.activity_id = m.followup_id
"""


def best_hour_to_call(activities, accounts, reps, branches) -> DataFrame:
    r = dim(reps.select("rep_id", "branch_id"), "reps")
    b = dim(branches.select("branch_id", "tz"), "branches")
    calls = (latest_activities(activities)
             .filter((F.col("channel") == "call") & F.col("account_id").isNotNull())
             .join(r, "rep_id").join(b, "branch_id")
             .join(accounts.select("account_id", F.col("segment").alias("_seg")), "account_id", "left"))
    g = calls.groupBy(F.coalesce(F.col("_seg"), F.lit("unknown")).alias("segment"),
                      F.hour(local_wall_clock("occurred_at", "tz")).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(is_reached(F.col("outcome")), 1)).alias("reached"))
    return g.withColumn("reach_rate", count_ratio(F.col("reached"), F.col("calls")))


def best_hour_to_call_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return best_hour_to_call(t.activities, t.accounts, t.reps, t.branches)


BEST_HOUR_TO_CALL_SQL = f"""
WITH c AS (SELECT coalesce(ac.segment, 'unknown') AS segment, CAST(hour(timezone(b.tz, a.occurred_at)) AS INTEGER) AS hour,
                  a.outcome
           FROM ({LATEST_ACTIVITIES_SQL}) a JOIN reps r USING (rep_id) JOIN branches b ON b.branch_id = r.branch_id
           LEFT JOIN accounts ac ON ac.account_id = a.account_id
           WHERE a.channel = 'call' AND a.account_id IS NOT NULL)
SELECT segment, hour, count(*) AS calls, count(CASE WHEN outcome NOT IN ({_UNREACHED_SQL}) THEN 1 END) AS reached,
       CAST(round(count(CASE WHEN outcome NOT IN ({_UNREACHED_SQL}) THEN 1 END) / count(*), 4) AS DECIMAL(10,4)) AS reach_rate
FROM c GROUP BY ALL
"""

# A phone: 8 to 12 digits, single blanks, dashes, dots or parentheses allowed
# between digits, an optional leading '+', not part of a longer digit run.
PHONE_PATTERN = (r"(?<![0-9])(?<![0-9][ .()\-])\+?[0-9](?:[ .()\-]?[0-9]){7,11}"
                 r"(?![ .()\-]?[0-9])")
# An email: a blank-free token with exactly one '@' and a dot after it.
EMAIL_TOKEN = r"^[^@]+@[^@]*\.[^@]*$"


def notes_personal_data_scan(activities) -> DataFrame:
    a = latest_activities(activities).filter(F.col("notes").isNotNull())
    tokens = F.split(F.col("notes"), r"\s+")
    emails = F.size(F.filter(tokens, lambda tok: tok.rlike(EMAIL_TOKEN)))
    phones = F.regexp_count(F.col("notes"), F.lit(PHONE_PATTERN))
    return (a.select("activity_id", "rep_id", phones.cast("int").alias("phones"),
                     emails.cast("int").alias("emails"),
                     F.length("notes").cast("int").alias("note_chars"))
            .filter((F.col("phones") > 0) | (F.col("emails") > 0)))


def notes_personal_data_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return notes_personal_data_scan(Tables(spark, base).activities)


def contact_sale_attribution(invoices, activities, days: int = 30) -> DataFrame:
    """Credit each purchase to the latest reached contact of its account in the prior ``days``.

    An as-of lookup over (account, time bucket of ``days``): contacts and
    purchases are merged in time order and the latest contact is carried
    forward, so no purchase x contact pairs are formed and an account with a
    long history is spread over its time buckets.
    """
    from repdesk.operators.asof import prev_event_within
    p = customer_purchases(invoices).select("invoice_id", "account_id", "issued_at")
    c = (latest_activities(activities)
         .filter(F.col("account_id").isNotNull() & (F.col("account_id") != WALK_IN_ACCOUNT)
                 & is_reached(F.col("outcome")))
         .select("account_id", "occurred_at", "activity_id", "rep_id"))
    m = prev_event_within(p, c, "account_id", "issued_at", "occurred_at", days * DAY_US,
                          ["activity_id", "rep_id", "occurred_at"], "activity_id", "_c")
    return m.select("invoice_id", "account_id", "issued_at",
                    F.col("_c.activity_id").alias("activity_id"), F.col("_c.rep_id").alias("contact_rep_id"),
                    F.col("_c.occurred_at").alias("contact_at"),
                    ((F.unix_micros("issued_at") - F.unix_micros("_c.occurred_at")) / F.lit(float(HOUR_US)))
                    .alias("hours_before"))


def contact_sale_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contact_sale_attribution(t.invoices, t.activities)


CONTACT_SALE_ATTRIBUTION_SQL = f"""
WITH p AS ({PURCHASES_SQL}),
c AS (SELECT * FROM ({LATEST_ACTIVITIES_SQL}) a WHERE account_id IS NOT NULL AND account_id <> 1
      AND outcome NOT IN ({_UNREACHED_SQL})),
m AS (SELECT p.invoice_id, arg_max(c.activity_id, (c.occurred_at, c.activity_id)) AS activity_id
      FROM p JOIN c ON c.account_id = p.account_id AND c.occurred_at <= p.issued_at
                    AND c.occurred_at >= p.issued_at - INTERVAL 30 DAY
      GROUP BY p.invoice_id)
SELECT p.invoice_id, p.account_id, p.issued_at, m.activity_id, c.rep_id AS contact_rep_id, c.occurred_at AS contact_at,
       (epoch_us(p.issued_at) - epoch_us(c.occurred_at)) / 3600000000.0 AS hours_before
FROM p LEFT JOIN m USING (invoice_id) LEFT JOIN c ON c.activity_id = m.activity_id
"""


def campaign_performance(leads, activities) -> DataFrame:
    l = leads.select("lead_uid", "campaign_code").filter(F.col("campaign_code").isNotNull()).distinct()
    a = latest_activities(activities)
    touched = a.filter(F.col("lead_uid").isNotNull()).select("lead_uid").distinct() \
        .withColumn("_t", F.lit(1))
    lead_side = (l.join(touched, "lead_uid", "left").groupBy("campaign_code")
                 .agg(F.count(F.lit(1)).alias("leads"), F.count("_t").alias("contacted_leads")))
    act_side = (a.filter(F.col("campaign_code").isNotNull()).groupBy("campaign_code").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count(F.when(is_reached(F.col("outcome")), 1)).alias("reached"),
        F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales"),
        F.min("occurred_at").alias("first_activity_at")))
    z = F.lit(0).cast("bigint")
    return (lead_side.join(act_side, "campaign_code", "full")
            .select("campaign_code", F.coalesce("leads", z).alias("leads"),
                    F.coalesce("contacted_leads", z).alias("contacted_leads"),
                    F.coalesce("activities", z).alias("activities"),
                    F.coalesce("reached", z).alias("reached"), F.coalesce("sales", z).alias("sales"),
                    "first_activity_at"))


def campaign_performance_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return campaign_performance(t.leads, t.activities)


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH a AS ({LATEST_ACTIVITIES_SQL}),
l AS (SELECT DISTINCT lead_uid, campaign_code FROM leads WHERE campaign_code IS NOT NULL),
ls AS (SELECT campaign_code, count(*) AS leads,
              count(CASE WHEN lead_uid IN (SELECT lead_uid FROM a WHERE lead_uid IS NOT NULL) THEN 1 END) AS contacted_leads
       FROM l GROUP BY campaign_code),
s AS (SELECT campaign_code, count(*) AS activities, count(CASE WHEN outcome NOT IN ({_UNREACHED_SQL}) THEN 1 END) AS reached,
             count(CASE WHEN outcome = 'sale' THEN 1 END) AS sales, min(occurred_at) AS first_activity_at
      FROM a WHERE campaign_code IS NOT NULL GROUP BY campaign_code)
SELECT coalesce(ls.campaign_code, s.campaign_code) AS campaign_code, coalesce(leads, 0) AS leads,
       coalesce(contacted_leads, 0) AS contacted_leads, coalesce(activities, 0) AS activities,
       coalesce(reached, 0) AS reached, coalesce(sales, 0) AS sales, first_activity_at
FROM ls FULL JOIN s ON ls.campaign_code = s.campaign_code
"""


def quote_conversion(activities, invoices, days: int = 30) -> DataFrame:
    """Per rep and UTC month of the quote: quotes sent to customers and how many
    the customer followed with a purchase within ``days``.

    A quote converts when the account has an issued invoice or receipt at or
    after the quote and at most ``days`` later; the first such purchase comes
    from the bucketed as-of lookup, so no quote x purchase pairs are formed.
    """
    from repdesk.operators.asof import next_event_within
    q = (latest_activities(activities)
         .filter((F.col("outcome") == "quote_sent") & F.col("account_id").isNotNull()
                 & (F.col("account_id") != WALK_IN_ACCOUNT) & F.col("rep_id").isNotNull())
         .select("activity_id", "rep_id", "account_id", "occurred_at"))
    buys = customer_purchases(invoices).select("account_id", "issued_at")
    m = next_event_within(q, buys, "account_id", "occurred_at", "issued_at", days * DAY_US)
    lag_days = (F.unix_micros("next_at") - F.unix_micros("occurred_at")) / F.lit(float(DAY_US))
    g = m.groupBy("rep_id", utc_month("occurred_at").alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count("next_at").alias("converted"),
        F.avg(lag_days).alias("avg_days_to_purchase"))
    return g.select("rep_id", "month", "quotes", "converted",
                    count_ratio(F.col("converted"), F.col("quotes")).alias("rate"), "avg_days_to_purchase")


def quote_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quote_conversion(t.activities, t.invoices)


QUOTE_CONVERSION_SQL = f"""
WITH q AS (SELECT * FROM ({LATEST_ACTIVITIES_SQL}) a WHERE outcome = 'quote_sent' AND account_id IS NOT NULL
           AND account_id <> 1 AND rep_id IS NOT NULL),
m AS (SELECT q.activity_id, q.rep_id, q.occurred_at,
             (SELECT min(p.issued_at) FROM ({PURCHASES_SQL}) p WHERE p.account_id = q.account_id
              AND p.issued_at >= q.occurred_at AND p.issued_at <= q.occurred_at + INTERVAL 30 DAY) AS next_at
      FROM q)
SELECT rep_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS quotes,
       count(next_at) AS converted, CAST(round(count(next_at) / count(*), 4) AS DECIMAL(10,4)) AS rate,
       avg((epoch_us(next_at) - epoch_us(occurred_at)) / 86400000000.0) AS avg_days_to_purchase
FROM m GROUP BY ALL
"""


def overlapping_contacts(activities: DataFrame) -> DataFrame:
    """Pairs of contacts that one rep logged as running at the same time.

    Contacts run from ``occurred_at`` for ``duration_s`` seconds. Those that only touch don't overlap.
    """
    micros = F.unix_micros("occurred_at")
    timed = (latest_activities(activities.select("activity_id", "rep_id", "occurred_at", "duration_s", "logged_at", "outcome"))
             .filter("rep_id IS NOT NULL AND duration_s > 0")
             .select("rep_id", "activity_id", micros.alias("start"), (micros + F.col("duration_s").cast("long") * 1_000_000).alias("end")))
    return (overlapping_pairs(timed, "rep_id", "activity_id", "start", "end")
            .select("rep_id", "first_id", "second_id", (F.col("shared") / 1_000_000).alias("overlap_s")))


def overlapping_contacts_job(spark: SparkSession, base: str) -> DataFrame:
    return overlapping_contacts(Tables(spark, base).activities)


OVERLAPPING_CONTACTS_SQL = """
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (activity_id) * FROM activities ORDER BY activity_id, logged_at DESC) x
           WHERE rep_id IS NOT NULL AND duration_s > 0),
t AS (SELECT rep_id, activity_id, epoch_us(occurred_at) AS s, epoch_us(occurred_at) + duration_s::BIGINT * 1000000 AS e FROM a)
SELECT x.rep_id, x.activity_id AS first_id, y.activity_id AS second_id, (least(x.e, y.e) - y.s) / 1e6 AS overlap_s
FROM t x JOIN t y ON x.rep_id = y.rep_id AND (x.s < y.s OR x.s = y.s AND x.activity_id < y.activity_id) AND y.s < x.e
"""
