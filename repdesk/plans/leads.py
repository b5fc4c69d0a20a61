"""Web and campaign leads: parsing and validation, de-duplication by
person, matching to customer accounts, conversion and response time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.money import count_ratio
from repdesk.functions.text import norm_email, phone_digits
from repdesk.functions.timeutil import utc_month
from repdesk.operators.asof import next_event_within
from repdesk.plans.common import customer_purchases, latest_activities
from repdesk.plans.customers import LATEST_ACTIVITIES_SQL
from repdesk.sources.tables import Tables
from repdesk.streaming.feeds import fresh_root

# Declared schema of the lead payload (JSON object).
PAYLOAD_SCHEMA = ("name string, email string, phone string, interest string, consent boolean, "
                  "submitted_at string, utm struct<source:string,term:string>, message string")
DAY_US = 86_400_000_000


def parse_submitted_at(raw: F.Column) -> F.Column:
    """ISO-8601 with 'Z' or an offset, or epoch seconds written as digits."""
    s = F.trim(raw)
    return (F.when(s.rlike(r"^[0-9]{1,12}$"), F.timestamp_seconds(s.cast("bigint")))
            .otherwise(F.expr("try_cast(trim(p.submitted_at) AS timestamp)")))


def parsed_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_uid with parsed, normalized fields and ``reject`` reason.

    ``reject`` is 'bad_json' when the payload is not a JSON object,
    'no_contact' when neither a valid email nor phone remains, else null.
    """
    l = leads.dropDuplicates(["lead_uid"])
    is_object = F.expr("json_object_keys(payload)").isNotNull()
    p = l.withColumn("_obj", is_object).withColumn("p", F.from_json("payload", PAYLOAD_SCHEMA))
    digits = phone_digits(F.col("p.phone"))
    out = p.select(
        "lead_uid", "received_at", "source", "campaign_code", "payload", "_obj",
        F.trim("p.name").alias("name"),
        norm_email(F.col("p.email")).alias("email"),
        F.when(F.length(digits).between(8, 12), digits).alias("phone"),
        F.col("p.interest").alias("interest"), F.col("p.consent").alias("consent"),
        parse_submitted_at(F.col("p.submitted_at")).alias("submitted_at"))
    reject = (F.when(~F.col("_obj"), "bad_json")
              .when(F.col("email").isNull() & F.col("phone").isNull(), "no_contact"))
    return out.withColumn("reject", reject).drop("_obj")


LEAD_COLUMNS = ["lead_uid", "received_at", "source", "campaign_code", "name", "email", "phone",
                "interest", "consent", "submitted_at"]


def lead_ingest(leads: DataFrame) -> DataFrame:
    return parsed_leads(leads).filter(F.col("reject").isNull()).select(*LEAD_COLUMNS)


def lead_quarantine(leads: DataFrame) -> DataFrame:
    return (parsed_leads(leads).filter(F.col("reject").isNotNull())
            .select("lead_uid", "received_at", "source", "payload", F.col("reject").alias("reason")))


def lead_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean and the quarantine table and return the clean leads as written."""
    root = fresh_root(spark, "lead_ingest")
    clean, _ = write_lead_tables(Tables(spark, base).leads, f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(clean)


def write_lead_tables(leads: DataFrame, clean_root: str, quarantine_root: str) -> tuple[str, str]:
    """Publish clean leads and quarantined payloads as new table versions."""
    from repdesk.sources.versioned import write_version
    parsed = parsed_leads(leads).cache()
    a = write_version(parsed.filter(F.col("reject").isNull()).select(*LEAD_COLUMNS), clean_root)
    b = write_version(parsed.filter(F.col("reject").isNotNull())
                      .select("lead_uid", "received_at", "source", "payload",
                              F.col("reject").alias("reason")), quarantine_root)
    parsed.unpersist()
    return a, b


VALID_LEADS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (lead_uid) * FROM leads),
p0 AS (SELECT *, coalesce(json_valid(payload), false) AS ok FROM l),
p AS (SELECT *, CASE WHEN ok THEN payload ELSE '0' END AS pj FROM p0),
q AS (SELECT *, json_type(pj) = 'OBJECT' AS obj, CASE WHEN json_type(pj) = 'OBJECT' THEN pj ELSE '{}' END AS js FROM p),
f AS (SELECT lead_uid, received_at, source, campaign_code, obj,
             trim(js->>'$.name') AS name,
             lower(trim(js->>'$.email')) AS e,
             regexp_replace(js->>'$.phone', '[^0-9]', '', 'g') AS d,
             js->>'$.interest' AS interest,
             TRY_CAST(js->>'$.consent' AS BOOLEAN) AS consent,
             trim(js->>'$.submitted_at') AS s
      FROM q),
n AS (SELECT *, CASE WHEN regexp_full_match(e, '[^@\s]+@[^@\s]+') THEN e END AS email,
             CASE WHEN length(d) BETWEEN 8 AND 12 THEN d END AS phone,
             CASE WHEN regexp_full_match(s, '[0-9]{1,12}') THEN to_timestamp(CAST(s AS BIGINT))
                  ELSE TRY_CAST(s AS TIMESTAMPTZ) END AS submitted_at
      FROM f)
SELECT lead_uid, received_at, source, campaign_code, name, email, phone, interest, consent, submitted_at
FROM n WHERE obj AND (email IS NOT NULL OR phone IS NOT NULL)
"""

LEAD_INGEST_SQL = VALID_LEADS_SQL


def lead_dedup_by_email(leads: DataFrame) -> DataFrame:
    v = lead_ingest(leads).filter(F.col("email").isNotNull())
    return v.groupBy("email").agg(
        F.min(F.struct("received_at", "lead_uid")).alias("_first"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("lead_uid").alias("submissions"),
        F.count_distinct("campaign_code").alias("campaigns")).select(
        "email", F.col("_first.lead_uid").alias("first_lead_uid"),
        F.col("_first.received_at").alias("first_received_at"),
        "last_received_at", "submissions", "campaigns")


def lead_dedup_by_email_job(spark: SparkSession, base: str) -> DataFrame:
    return lead_dedup_by_email(Tables(spark, base).leads)


LEAD_DEDUP_BY_EMAIL_SQL = f"""
SELECT email, arg_min(lead_uid, (received_at, lead_uid)) AS first_lead_uid, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT lead_uid) AS submissions,
       count(DISTINCT campaign_code) AS campaigns
FROM ({VALID_LEADS_SQL}) v WHERE email IS NOT NULL GROUP BY email
"""


def account_emails(accounts: DataFrame) -> DataFrame:
    """Accounts per normalized email: smallest account_id and how many share it."""
    return (accounts.select("account_id", norm_email(F.col("email")).alias("email"))
            .filter(F.col("email").isNotNull()))


def lead_account_match(leads, accounts) -> DataFrame:
    per_email = account_emails(accounts).groupBy("email").agg(
        F.min("account_id").alias("account_id"), F.count(F.lit(1)).alias("matches"))
    v = lead_ingest(leads).filter(F.col("email").isNotNull()).select("lead_uid", "email", "received_at")
    return (v.join(per_email, "email", "left")
            .select("lead_uid", "email", "received_at", "account_id",
                    F.coalesce("matches", F.lit(0)).alias("matches")))


def lead_account_match_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lead_account_match(t.leads, t.accounts)


ACCOUNT_EMAILS_SQL = r"""
SELECT account_id, lower(trim(email)) AS email FROM accounts
WHERE regexp_full_match(lower(trim(email)), '[^@\s]+@[^@\s]+')
"""

LEAD_ACCOUNT_MATCH_SQL = f"""
WITH e AS (SELECT email, min(account_id) AS account_id, count(*) AS matches FROM ({ACCOUNT_EMAILS_SQL}) a GROUP BY email)
SELECT v.lead_uid, v.email, v.received_at, e.account_id, coalesce(e.matches, 0) AS matches
FROM ({VALID_LEADS_SQL}) v LEFT JOIN e USING (email) WHERE v.email IS NOT NULL
"""


def lead_conversion(leads, accounts, invoices, days: int = 60) -> DataFrame:
    """Leads whose email's accounts bought within ``days`` of arrival, per source and month.

    The first purchase at or after each lead comes from an as-of lookup
    over (email, time bucket), so no lead x purchase pairs are formed.
    """
    v = (lead_ingest(leads).filter(F.col("email").isNotNull())
         .select("lead_uid", "email", "source", "received_at"))
    buys = (account_emails(accounts)
            .join(customer_purchases(invoices).select("account_id", "issued_at"), "account_id")
            .select("email", "issued_at"))
    nxt = next_event_within(v, buys, "email", "received_at", "issued_at", days * DAY_US)
    g = (nxt.groupBy("source", utc_month("received_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("leads"), F.count("next_at").alias("converted")))
    return g.withColumn("rate", count_ratio(F.col("converted"), F.col("leads")))


def lead_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lead_conversion(t.leads, t.accounts, t.invoices)


LEAD_CONVERSION_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_LEADS_SQL}) x WHERE email IS NOT NULL),
b AS (SELECT e.email, i.issued_at FROM ({ACCOUNT_EMAILS_SQL}) e JOIN invoices i USING (account_id)
      WHERE i.status = 'issued' AND i.doc_type IN ('FAC', 'BOL') AND i.account_id <> 1),
c AS (SELECT v.*, EXISTS (SELECT 1 FROM b WHERE b.email = v.email AND b.issued_at >= v.received_at
                          AND b.issued_at <= v.received_at + INTERVAL 60 DAY) AS conv FROM v)
SELECT source, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS leads,
       count(CASE WHEN conv THEN 1 END) AS converted,
       CAST(round(count(CASE WHEN conv THEN 1 END) / count(*), 4) AS DECIMAL(10,4)) AS rate
FROM c GROUP BY ALL
"""


def lead_response_time(leads, activities) -> DataFrame:
    l = leads.dropDuplicates(["lead_uid"]).select("lead_uid", "received_at", "source")
    a = (latest_activities(activities).filter(F.col("lead_uid").isNotNull())
         .select("lead_uid", "occurred_at", "activity_id", "rep_id"))
    first = (l.join(a, "lead_uid").filter(F.col("occurred_at") >= F.col("received_at"))
             .groupBy("lead_uid").agg(F.min(F.struct("occurred_at", "activity_id", "rep_id")).alias("_f")))
    mins = (F.unix_micros("_f.occurred_at") - F.unix_micros("received_at")) / F.lit(60_000_000.0)
    bucket = (F.when(F.col("_f").isNull(), "never")
              .when(F.col("minutes_to_contact") < 60, "under_1h")
              .when(F.col("minutes_to_contact") < 24 * 60, "1h_24h")
              .when(F.col("minutes_to_contact") < 7 * 24 * 60, "1d_7d").otherwise("over_7d"))
    return (l.join(first, "lead_uid", "left")
            .select("lead_uid", "received_at", "source",
                    F.col("_f.occurred_at").alias("first_contact_at"),
                    F.col("_f.rep_id").alias("first_rep_id"), "_f", mins.alias("minutes_to_contact"))
            .withColumn("bucket", bucket).drop("_f"))


def lead_response_time_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lead_response_time(t.leads, t.activities)


LEAD_RESPONSE_TIME_SQL = f"""
WITH l AS (SELECT DISTINCT ON (lead_uid) lead_uid, received_at, source FROM leads),
a AS (SELECT * FROM ({LATEST_ACTIVITIES_SQL}) x WHERE lead_uid IS NOT NULL),
f AS (SELECT l.lead_uid, min(a.occurred_at) AS first_contact_at,
             arg_min_null(a.rep_id, (a.occurred_at, a.activity_id)) AS first_rep_id
      FROM l JOIN a USING (lead_uid) WHERE a.occurred_at >= l.received_at GROUP BY l.lead_uid),
m AS (SELECT l.*, f.first_contact_at, f.first_rep_id,
             (epoch_us(f.first_contact_at) - epoch_us(l.received_at)) / 60000000.0 AS minutes_to_contact
      FROM l LEFT JOIN f USING (lead_uid))
SELECT *, CASE WHEN first_contact_at IS NULL THEN 'never' WHEN minutes_to_contact < 60 THEN 'under_1h'
               WHEN minutes_to_contact < 1440 THEN '1h_24h' WHEN minutes_to_contact < 10080 THEN '1d_7d'
               ELSE 'over_7d' END AS bucket
FROM m
"""
