"""Keep one row per key: exact copies or the latest correction."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task gets on average, where the number of rows is known.
ROWS_PER_TASK = 250_000


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (e.g. latest first).

    Shuffles once on the keys; each key's rows are sorted only among
    themselves, so a key never needs more than its own rows in memory.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def cluster_rows(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Hash-partition ``df``, which has ``rows`` rows, on ``keys``, with a bounded number of rows a task.

    Adaptive execution merges partitions by their compressed bytes, which say
    little about the memory that their rows take, so a large table gets
    partitions by its rows, and these are not merged.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, math.ceil(rows / ROWS_PER_TASK)), *keys)


def distinct_on(df: DataFrame, keys: list[str], cluster: list[str] | None = None,
                rows: int = 0) -> DataFrame:
    """Drop rows repeating ``keys`` (the repeats are exact copies).

    With ``cluster`` the rows are hash-partitioned on that prefix of the keys
    first, so a following join or aggregation on the prefix reuses the same
    partitioning instead of shuffling again. ``rows`` is the number of rows, if
    there may be many (see :func:`cluster_rows`).
    """
    if cluster:
        df = cluster_rows(df, cluster, rows)
    return df.dropDuplicates(keys)
