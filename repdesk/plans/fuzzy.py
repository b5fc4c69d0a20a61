"""Fuzzy matching of leads to customer accounts before calling.

Candidate pairs share a blocking key: the last 8 phone digits, the email
user part, or the normalized name (accents folded, letters only, tokens
sorted). Pairs are scored with Levenshtein similarity of the normalized names plus contact
agreement; exact email matches are left to the exact email link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.text import norm_email, phone_digits
from repdesk.plans.leads import lead_ingest
from repdesk.sources.tables import Tables

# Accented letters and their plain forms, position by position.
ACCENTED = "áéíóúüñàèìòùâêîôûäëïö"
PLAIN = "aeiouunaeiouaeiouaeio"


def norm_name(col: F.Column) -> F.Column:
    """Lower case, accents folded, letters and single blanks only, tokens sorted."""
    s = F.translate(F.lower(col), ACCENTED, PLAIN)
    s = F.trim(F.regexp_replace(F.regexp_replace(s, r"[^a-z ]", " "), r" +", " "))
    return F.array_join(F.array_sort(F.split(s, " ")), " ")


def _contacts(df: DataFrame, id_col: str, name: str, prefix: str) -> DataFrame:
    """A row per blocking key, with all that a pair is judged by: ``keys`` has the phone, email and name key, null where there is none."""
    digits = phone_digits(F.col("phone"))
    e = norm_email(F.col("email"))
    keys = F.array(
        F.when(F.length(digits) >= 8, F.concat(F.lit("p:"), F.substring(digits, -8, 8))),
        F.when(e.isNotNull(), F.concat(F.lit("u:"), F.substring_index(e, "@", 1))),
        F.when(F.length(F.col("_name")) >= 5, F.concat(F.lit("n:"), F.col("_name"))))
    return (df.withColumn("_name", norm_name(F.col(name)))
            .select(id_col, F.col("_name").alias(f"{prefix}_name"), e.alias(f"{prefix}_email"),
                    F.substring(digits, -8, 8).alias(f"{prefix}_phone"), keys.alias(f"{prefix}_keys"))
            .select("*", F.explode(f"{prefix}_keys").alias("key")).filter(F.col("key").isNotNull()))


def account_fuzzy_match(leads, accounts, min_score: float = 0.6) -> DataFrame:
    """Pairs of a lead and an account that share a key and score at least ``min_score``.

    A pair counts only at the first key that it shares, so pairs are judged
    where they are formed and never shuffled.
    """
    l = _contacts(lead_ingest(leads), "lead_uid", "name", "l")
    a = _contacts(accounts, "account_id", "legal_name", "a")
    shared = [F.when(F.col("l_keys")[k] == F.col("a_keys")[k], F.col("l_keys")[k]) for k in range(3)]
    p = l.join(a, "key").filter(F.col("key") == F.coalesce(*shared))
    longest = F.greatest(F.length("l_name"), F.length("a_name"), F.lit(1))
    name_sim = F.lit(1.0) - F.levenshtein("l_name", "a_name") / longest
    same_phone = F.coalesce((F.col("l_phone") == F.col("a_phone")) & (F.length("l_phone") == 8), F.lit(False))
    same_user = F.coalesce(F.substring_index("l_email", "@", 1) == F.substring_index("a_email", "@", 1),
                           F.lit(False))
    score = (F.lit(0.6) * name_sim + F.lit(0.25) * same_phone.cast("double")
             + F.lit(0.15) * same_user.cast("double"))
    exact = F.coalesce(F.col("l_email") == F.col("a_email"), F.lit(False))
    return (p.select("lead_uid", "account_id", name_sim.alias("name_similarity"),
                     same_phone.alias("same_phone"), same_user.alias("same_email_user"),
                     score.alias("score"), exact.alias("_exact"))
            .filter((F.col("score") >= min_score) & ~F.col("_exact")).drop("_exact"))


def account_fuzzy_match_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return account_fuzzy_match(t.leads, t.accounts)
