"""Erasure of personal data of people who refuse to be contacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.text import norm_email
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import write_version
from repdesk.streaming.feeds import fresh_root


def refused_leads(leads: DataFrame) -> DataFrame:
    """One row per lead, as stored, with ``erased``: whether its person's newest lead lacks consent.

    Leads with the same valid email are one person, others a person each. An
    unreadable payload or one without consent counts as a refusal.
    """
    p = F.from_json("payload", "email string, consent boolean")
    readable = F.expr("json_object_keys(payload)").isNotNull()
    own = F.concat(F.lit("lead "), F.col("lead_uid"))       # has a blank, so it is no valid email
    known = leads.dropDuplicates(["lead_uid"]).select(
        "lead_uid", "received_at", "source", "campaign_code", "payload",
        F.coalesce(F.when(readable, norm_email(p["email"])), own).alias("_person"),
        F.coalesce(readable & p["consent"], F.lit(False)).alias("_consent"))
    newest = known.groupBy("_person").agg(F.max_by("_consent", F.struct("received_at", "lead_uid")).alias("_holds"))
    return known.join(newest, "_person").withColumn("erased", ~F.col("_holds")).drop("_person", "_consent", "_holds")


def erased_leads(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """The leads without the payloads of people who refuse, and how many contact notes go with each."""
    noted = (activities.filter(F.col("lead_uid").isNotNull() & F.col("notes").isNotNull())
             .groupBy("lead_uid").agg(F.count_distinct("activity_id").alias("_notes")))
    return refused_leads(leads).join(noted, "lead_uid", "left").select(
        "lead_uid", "received_at", "source", "campaign_code", "erased",
        F.when(~F.col("erased"), F.col("payload")).alias("payload"),
        F.when(F.col("erased"), F.coalesce("_notes", F.lit(0))).otherwise(0).cast("long").alias("notes_removed"))


def without_notes(activities: DataFrame, leads: DataFrame) -> DataFrame:
    """All activities; those with an erased lead lose their notes.

    Contacts with customers have no lead and stay out of the join, where they
    would all share one key.
    """
    erased = leads.filter("erased").select("lead_uid", F.lit(True).alias("_erased"))
    of_leads = (activities.filter(F.col("lead_uid").isNotNull()).join(erased, "lead_uid", "left")
                .withColumn("notes", F.when(F.col("_erased").isNull(), F.col("notes"))).select(*activities.columns))
    return of_leads.unionByName(activities.filter(F.col("lead_uid").isNull()))


def lead_consent_erasure(spark: SparkSession, leads: DataFrame, activities: DataFrame, root: str) -> tuple[str, str]:
    """Write both tables without the erased data under ``root`` and return their folders."""
    kept = write_version(erased_leads(leads, activities), f"{root}/leads")
    return kept, write_version(without_notes(activities, spark.read.parquet(kept)), f"{root}/activities")


def lead_consent_erasure_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned tables and return the leads as written."""
    t = Tables(spark, base)
    return spark.read.parquet(lead_consent_erasure(spark, t.leads, t.activities, fresh_root(spark, "lead_consent_erasure"))[0])


LEAD_CONSENT_ERASURE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (lead_uid) * FROM leads),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE '0' END AS pj FROM l),
o AS (SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN pj ELSE '{}' END AS js FROM j),
e AS (SELECT *, lower(trim(js->>'$.email')) AS mail, coalesce(CAST(js->'$.consent' AS VARCHAR) = 'true', false) AS consent FROM o),
p AS (SELECT *, CASE WHEN regexp_full_match(mail, '[^@\s]+@[^@\s]+') THEN mail ELSE 'lead ' || lead_uid END AS person FROM e),
h AS (SELECT *, NOT first_value(consent) OVER (PARTITION BY person ORDER BY received_at DESC, lead_uid DESC) AS erased FROM p),
n AS (SELECT lead_uid, count(DISTINCT activity_id) AS notes FROM activities WHERE notes IS NOT NULL GROUP BY lead_uid)
SELECT h.lead_uid, received_at, source, campaign_code, erased, CASE WHEN NOT erased THEN payload END AS payload,
       CASE WHEN erased THEN coalesce(n.notes, 0) ELSE 0 END AS notes_removed
FROM h LEFT JOIN n ON n.lead_uid = h.lead_uid
"""
