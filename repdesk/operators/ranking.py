"""Exact positions inside very large groups, without one task per group.

A window partitioned by a group key sends the whole group to one task. For
reports over a few huge groups (every account of a branch-year, every
document of a branch-month, all buying accounts at once) the rows are
instead range-partitioned on (group, order) and sorted, so a group spans
many tasks; each task's segment of a group learns its offset from a small
table of per-segment counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repdesk.operators.joins import bounded_broadcast
from repdesk.session import checkpoint_dir

SEGMENT_BROADCAST_ROWS = 2_000_000


def positions_in_groups(df: DataFrame, groups: list[str], order: list[Column],
                        pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order inside a group (end it with a unique
    column). The sorted rows are checkpointed to the shared checkpoint folder
    so that the two uses below read one fixed copy.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in groups] + list(order)
    tagged = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    seg = tagged.groupBy("_pid", *groups).agg(
        F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    seg = bounded_broadcast(seg.select(F.col("_pid").alias("_spid"),
                                       *[F.col(g).alias(f"_s_{g}") for g in groups],
                                       "_start", "_before"), SEGMENT_BROADCAST_ROWS)
    return (tagged.join(seg, _null_safe_keys(["_pid", *groups], ["_spid", *[f"_s_{g}" for g in groups]]))
            .withColumn(pos_col, F.col("_seq") - F.col("_start") + F.col("_before") + 1)
            .drop("_pid", "_seq", "_start", "_before", "_spid", *[f"_s_{g}" for g in groups]))


def _null_safe_keys(left: list[str], right: list[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def group_sizes(df: DataFrame, groups: list[str], n_col: str = "n") -> DataFrame:
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias(n_col))


def lower_median(df: DataFrame, groups: list[str], value: str, tiebreak: str,
                 out: str = "median") -> DataFrame:
    """The lower middle ``value`` per group (position ceil(n/2) ascending)."""
    ranked = positions_in_groups(df.select(*groups, value, tiebreak), groups,
                                 [F.col(value).asc(), F.col(tiebreak).asc()])
    sizes = group_sizes(df, groups).select(*[F.col(g).alias(f"_z_{g}") for g in groups], "n")
    return (ranked.join(sizes, _null_safe_keys(groups, [f"_z_{g}" for g in groups]))
            .filter(F.col("pos") == F.ceil(F.col("n") / 2))
            .select(*groups, F.col(value).alias(out)))
