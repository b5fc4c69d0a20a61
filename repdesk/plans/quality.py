"""Column-level data-quality figures for the raw tables."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.sources.tables import SCHEMAS, Tables

RAW_TABLES = ["branches", "reps", "products", "price_changes", "quotas", "accounts",
              "account_updates", "leads", "activities", "invoices", "invoice_lines"]


LONG_TEXT = 64      # characters, the length of a hash


def short_texts(df: DataFrame) -> DataFrame:
    """The table with a 256-bit hash in place of each long text, which is as distinct and cheaper to shuffle."""
    return df.select(*[F.when(F.length(c) > LONG_TEXT, F.sha2(c, 256)).otherwise(F.col(c)).alias(c) if kind == "string" else c
                       for c, kind in df.dtypes])


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """rows, nulls, distinct non-null values and repeated rows for every column.

    Non-null counts come from one pass; distinct values from one shuffle of
    (column, value) pairs, unpivoted with ``stack`` and reduced map-side, so
    all columns share a single exchange instead of one count-distinct each.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows_nn = counts.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("nn"))
        for i, c in enumerate(cols)])).alias("_s")).select("rows", "_s.*")
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    short = short_texts(df)
    distinct = (short.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
                .filter(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    distinct_rows = short.distinct().agg(F.count(F.lit(1)).alias("_d"))
    out = rows_nn.join(distinct, "column_name", "left")
    d = distinct_rows.first()["_d"]
    return out.select(F.lit(name).alias("table_name"), "column_name", "rows",
                      (F.col("rows") - F.col("nn")).alias("nulls"),
                      F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                      (F.col("rows") - F.lit(d)).alias("duplicate_rows"))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_quality(n, df) for n, df in tables.items()])


def data_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return data_quality_report({n: getattr(t, n) for n in RAW_TABLES})


def data_quality_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        cols = [c.strip().split(" ")[0] for c in re.split(r",(?![^()]*\))", SCHEMAS[t])]
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = data_quality_sql()
