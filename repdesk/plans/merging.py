"""Merge customers that are registered more than once, with their documents, contacts and children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.functions.text import norm_tax_id
from repdesk.operators.joins import join_values
from repdesk.plans.common import WALK_IN_ACCOUNT
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import write_version
from repdesk.streaming.feeds import fresh_root

MERGED_TEXTS = ("legal_name", "segment", "email", "phone", "city")


def customer_map(accounts: DataFrame) -> DataFrame:
    """account_id and the customer_id that it belongs to: the smallest account with the same tax number.

    The walk-in account and accounts without a tax number stay alone.
    """
    number = norm_tax_id("tax_id")
    alone = (F.col("account_id") == WALK_IN_ACCOUNT) | (F.coalesce(number, F.lit("")) == "")
    known = accounts.select("account_id", F.when(alone, F.concat(F.lit("account "), F.col("account_id"))).otherwise(number).alias("_tax"))
    first = known.groupBy("_tax").agg(F.min("account_id").alias("customer_id"))
    return known.join(first, "_tax").select("account_id", "customer_id")


def _newest(value: str, given: str, name: str) -> Column:
    return F.expr(f"max_by({value}, struct(created_at, account_id)) FILTER (WHERE {given})").alias(name)


def merged_customers(accounts: DataFrame, customers: DataFrame, invoices: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per customer: each field from its newest account that has it, and counts over all its accounts."""
    parents = customers.select(F.col("account_id").alias("parent_account_id"), F.col("customer_id").alias("_parent"))
    documents = invoices.groupBy("account_id").agg(F.count(F.lit(1)).alias("_documents"))
    contacts = (activities.groupBy("activity_id").agg(F.max_by("account_id", "logged_at").alias("account_id"))
                .groupBy("account_id").agg(F.count(F.lit(1)).alias("_contacts")))
    with_parent = accounts.filter(F.col("parent_account_id").isNotNull()).select("account_id", "parent_account_id").join(parents, "parent_account_id")
    own = (accounts.join(customers, "account_id").join(with_parent.select("account_id", "_parent"), "account_id", "left")
           .join(documents, "account_id", "left").join(contacts, "account_id", "left"))
    texts = {c: _newest(f"trim({c})", f"trim({c}) <> ''", c) for c in MERGED_TEXTS}
    return own.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("account_id")).alias("account_ids"), texts["legal_name"], texts["segment"],
        _newest("rep_id", "rep_id IS NOT NULL", "rep_id"), texts["email"], texts["phone"], texts["city"],
        _newest("_parent", "_parent <> customer_id", "parent_customer_id"),
        F.coalesce(F.sum("_documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("_contacts"), F.lit(0)).alias("contacts"))


def by_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows with customer_id in place of account_id; rows without a known account have none."""
    columns = ["customer_id" if c == "account_id" else c for c in rows.columns]
    return join_values(rows, customers, "account_id", "left").select(*columns)


def customer_merge_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the customers, the map of accounts, and documents and contacts by customer; return the customers."""
    t, root = Tables(spark, base), fresh_root(spark, "customer_merge")
    customers = spark.read.parquet(write_version(customer_map(t.accounts), f"{root}/account_map"))
    write_version(by_customer(t.invoices, customers), f"{root}/invoices")
    write_version(by_customer(t.activities, customers), f"{root}/activities")
    return spark.read.parquet(write_version(merged_customers(t.accounts, customers, t.invoices, t.activities), f"{root}/customers"))


CUSTOMER_MERGE_SQL = """
WITH k AS (SELECT *, regexp_replace(upper(tax_id), '[^0-9K]', '', 'g') AS tax FROM accounts),
m AS (SELECT *, min(account_id) OVER (PARTITION BY CASE WHEN account_id = 1 OR coalesce(tax, '') = '' THEN 'account ' || account_id ELSE tax END) AS customer_id FROM k),
d AS (SELECT account_id, count(*) AS n FROM invoices GROUP BY account_id),
l AS (SELECT DISTINCT ON (activity_id) activity_id, account_id FROM activities ORDER BY activity_id, logged_at DESC),
c AS (SELECT account_id, count(*) AS n FROM l GROUP BY account_id),
j AS (SELECT m.*, p.customer_id AS parent, coalesce(d.n, 0) AS documents, coalesce(c.n, 0) AS contacts
      FROM m LEFT JOIN m p ON p.account_id = m.parent_account_id LEFT JOIN d ON d.account_id = m.account_id LEFT JOIN c ON c.account_id = m.account_id)
SELECT customer_id, list_sort(list(account_id)) AS account_ids,
       arg_max(trim(legal_name), (created_at, account_id)) FILTER (WHERE trim(legal_name) <> '') AS legal_name,
       arg_max(segment, (created_at, account_id)) FILTER (WHERE trim(segment) <> '') AS segment,
       arg_max(rep_id, (created_at, account_id)) FILTER (WHERE rep_id IS NOT NULL) AS rep_id,
       arg_max(trim(email), (created_at, account_id)) FILTER (WHERE trim(email) <> '') AS email,
       arg_max(trim(phone), (created_at, account_id)) FILTER (WHERE trim(phone) <> '') AS phone,
       arg_max(trim(city), (created_at, account_id)) FILTER (WHERE trim(city) <> '') AS city,
       arg_max(parent, (created_at, account_id)) FILTER (WHERE parent <> customer_id) AS parent_customer_id,
       CAST(sum(documents) AS BIGINT) AS documents, CAST(sum(contacts) AS BIGINT) AS contacts
FROM j GROUP BY customer_id
"""
