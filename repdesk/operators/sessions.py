"""Gap-based sessions computed in two levels.

Level one splits each key's rows by calendar day, so a busy key's history
is spread over many tasks; it finds sessions inside each day with a lag
window and sums them. Level two stitches the day-level sessions of a key
(at most one per gap-free stretch of a day) across midnights with the
same gap rule, on far fewer rows than the raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
                 sums: dict[str, Column]) -> DataFrame:
    """One row per session: key, session_no, session_start, session_end, events, and ``sums``.

    A session starts at a key's first event and whenever the time since the
    previous event (ordered by ts, tiebreak) exceeds ``gap_seconds``.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    day = df.withColumn("_day", F.to_date(ts)).withColumn("_t", t)
    w1 = Window.partitionBy(key, "_day").orderBy("_t", tiebreak)
    start = F.coalesce((F.col("_t") - F.lag("_t").over(w1)) > gap_us, F.lit(True))
    local = (day.withColumn("_new", start.cast("int"))
             .withColumn("_local", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0))))
    part = local.groupBy(key, "_day", "_local").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n"),
        *[expr.alias(name) for name, expr in sums.items()])
    w2 = Window.partitionBy(key).orderBy("_s")
    start2 = F.coalesce((F.col("_s") - F.lag("_e").over(w2)) > gap_us, F.lit(True))
    glob = (part.withColumn("_new", start2.cast("int"))
            .withColumn("session_no", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    out = glob.groupBy(key, "session_no").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("events"),
        *[F.sum(name).alias(name) for name in sums])
    return out.select(key, F.col("session_no").cast("int"),
                      F.timestamp_micros("_s").alias("session_start"),
                      F.timestamp_micros("_e").alias("session_end"), "events", *sums)
