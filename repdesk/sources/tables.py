"""Declared schemas of the raw operational tables and a Parquet reader.

Reading with a declared schema, never inference, keeps every job's types
fixed: money stays decimal, instants stay UTC ``timestamp``.  Only the
columns a plan selects are read, and its filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "branches": (
        "branch_id int, branch_code string, name string, zone string, tz string, "
        "opened_on date, closed_on date"),
    "reps": (
        "rep_id bigint, rep_code string, full_name string, email string, branch_id int, "
        "manager_id bigint, channel string, hired_on date, left_on date"),
    "products": (
        "product_id bigint, sku string, name string, category string, subcategory string, "
        "brand string, unit string, list_price decimal(12,2), tax_exempt boolean, "
        "is_active boolean, launched_at timestamp"),
    "price_changes": (
        "product_id bigint, valid_from timestamp, price decimal(12,2), changed_by string"),
    "quotas": "rep_id bigint, month date, amount decimal(14,2), loaded_at timestamp",
    "accounts": (
        "account_id bigint, tax_id string, legal_name string, segment string, branch_id int, "
        "rep_id bigint, parent_account_id bigint, email string, phone string, city string, "
        "created_at timestamp, status string"),
    "account_updates": (
        "change_lsn bigint, account_id bigint, op string, changed_at timestamp, "
        "legal_name string, segment string, rep_id bigint, email string, status string"),
    "leads": (
        "lead_uid string, received_at timestamp, source string, campaign_code string, "
        "payload string"),
    "activities": (
        "activity_id bigint, rep_id bigint, account_id bigint, lead_uid string, "
        "channel string, occurred_at timestamp, logged_at timestamp, duration_s int, "
        "outcome string, campaign_code string, notes string"),
    "invoices": (
        "invoice_id bigint, doc_type string, series string, folio bigint, branch_id int, "
        "account_id bigint, rep_id bigint, issued_at timestamp, received_at timestamp, "
        "total_amount decimal(14,2), ref_invoice_id bigint, status string, "
        "payment_method string"),
    "invoice_lines": (
        "invoice_id bigint, line_no int, product_id bigint, qty decimal(12,3), "
        "unit_price decimal(12,2), discount_pct decimal(5,2), tax_rate decimal(4,2)"),
}

# Tables whose size stops growing with the business (a fixed branch network,
# the rep force, the catalog and its price log, monthly targets).  Joins may
# broadcast them, after a row-count check (see operators.joins).
DIMENSION_ROW_LIMITS: dict[str, int] = {
    "branches": 10_000,
    "reps": 100_000,
    "products": 100_000,
    "price_changes": 500_000,
    "quotas": 500_000,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the raw tables under one folder: ``Tables(spark, base).invoices``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
