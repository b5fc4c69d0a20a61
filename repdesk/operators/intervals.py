"""Joins of time intervals that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """Pairs of different intervals of the same ``key`` that share some time: (key, first_id, second_id, shared).

    ``start`` and ``end`` (excluded) are whole numbers. The first of a pair
    starts earlier; of two that start together, it has the lower id.

    Time is cut into slots. A pair meets where its second interval starts, and
    nowhere else: the first is in each slot that it covers, the second only in
    that of its start. Intervals are grouped by length, rounded up to a power
    of two, and have slots of that width, so that each covers two at most,
    while a key's long history is spread over many slots.
    """
    length = F.col(end) - F.col(start)
    width = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(length - 1)))
    rows = intervals.filter(length > 0).select(F.col(key).alias("key"), F.col(row_id).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"), width.alias("width"))
    slot = lambda t: F.floor(t / F.col("width")).cast("long")
    widths = F.array(*[F.lit(r.width) for r in rows.select("width").distinct().collect()]).cast("array<bigint>")     # 63 at most
    first = rows.withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("end") - 1))))
    second = (rows.select(F.col("key").alias("_key"), F.col("id").alias("second_id"), F.col("start").alias("_start"), F.col("end").alias("_end"), F.explode(widths).alias("width"))
              .withColumn("_slot", slot(F.col("_start"))).withColumnRenamed("width", "_width"))
    follows = (F.col("start") < F.col("_start")) | ((F.col("start") == F.col("_start")) & (F.col("id") < F.col("second_id")))
    return (first.join(second, (F.col("key") == F.col("_key")) & (F.col("width") == F.col("_width")) & (F.col("slot") == F.col("_slot")) & follows & (F.col("_start") < F.col("end")))
            .select(F.col("key").alias(key), F.col("id").alias("first_id"), "second_id", (F.least("end", "_end") - F.col("_start")).alias("shared")))
