"""As-of lookups between two event streams, without forming pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event_within(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                      horizon_us: int, out: str = "next_at") -> DataFrame:
    """Add to each ``left`` row the earliest ``right`` time at or after its own
    time for the same key, when it lies within ``horizon_us`` (else null).

    Both sides are cut into time buckets of the horizon. Inside a (key,
    bucket) the two streams are merged and the next right time is carried
    backwards by a running window; a left row whose bucket holds no later
    right event takes the first right event of the following bucket, which
    is as far as the horizon can reach. Work is linear in the rows, and a
    busy key is spread over its time buckets.
    """
    h = F.lit(horizon_us)
    lb = left.withColumn("_t", F.unix_micros(F.col(left_ts))).withColumn("_b", F.floor(F.col("_t") / h))
    rb = (right.select(F.col(key), F.unix_micros(F.col(right_ts)).alias("_t"))
          .withColumn("_b", F.floor(F.col("_t") / h)))
    firsts = (rb.groupBy(key, "_b").agg(F.min("_t").alias("_first"))
              .withColumn("_b", F.col("_b") - 1))
    lcols = left.columns
    tagged_l = lb.select(key, "_b", "_t", F.lit(1).alias("_k"),
                         F.struct(*[F.col(c) for c in lcols]).alias("_row"),
                         F.lit(None).cast("long").alias("_rt"))
    tagged_r = rb.select(key, "_b", "_t", F.lit(0).alias("_k"),
                         F.lit(None).cast(tagged_l.schema["_row"].dataType).alias("_row"),
                         F.col("_t").alias("_rt"))
    w = (Window.partitionBy(key, "_b").orderBy(F.col("_t").desc(), F.col("_k").asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    u = (tagged_l.unionByName(tagged_r)
         .withColumn("_within", F.last("_rt", ignorenulls=True).over(w))
         .filter(F.col("_k") == 1)
         .join(firsts, [key, "_b"], "left"))
    nxt = F.coalesce(F.col("_within"), F.col("_first"))
    ok = nxt.isNotNull() & (nxt - F.col("_t") <= h)
    return u.select("_row.*", F.when(ok, F.timestamp_micros(nxt)).alias(out))


def prev_event_within(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                      horizon_us: int, payload: list[str], tiebreak: str, out: str = "prev") -> DataFrame:
    """Add to each ``left`` row the latest ``right`` event (``payload`` struct) at or
    before its time for the same key, when within ``horizon_us``; ties at one
    instant go to the highest ``tiebreak``.

    Mirror of :func:`next_event_within`: the running window carries the last
    right event forward inside a (key, time bucket); a left row whose bucket
    has none before it takes the last event of the previous bucket.
    """
    h = F.lit(horizon_us)
    lb = left.withColumn("_t", F.unix_micros(F.col(left_ts))).withColumn("_b", F.floor(F.col("_t") / h))
    pl = F.struct(F.unix_micros(F.col(right_ts)).alias("_rt"), F.col(tiebreak).alias("_tb"),
                  *[F.col(c) for c in payload])
    rb = (right.select(F.col(key), F.unix_micros(F.col(right_ts)).alias("_t"), pl.alias("_p"))
          .withColumn("_b", F.floor(F.col("_t") / h)))
    lasts = (rb.groupBy(key, "_b").agg(F.max("_p").alias("_last"))
             .withColumn("_b", F.col("_b") + 1))
    ptype = rb.schema["_p"].dataType
    tagged_l = lb.select(key, "_b", "_t", F.lit(1).alias("_k"),
                         F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
                         F.lit(None).cast(ptype).alias("_p"))
    rtype = tagged_l.schema["_row"].dataType
    tagged_r = rb.select(key, "_b", "_t", F.lit(0).alias("_k"), F.lit(None).cast(rtype).alias("_row"), "_p")
    w = (Window.partitionBy(key, "_b").orderBy("_t", "_k", F.col("_p._tb"))
         .rowsBetween(Window.unboundedPreceding, 0))
    u = (tagged_l.unionByName(tagged_r)
         .withColumn("_within", F.last("_p", ignorenulls=True).over(w))
         .filter(F.col("_k") == 1)
         .join(lasts, [key, "_b"], "left"))
    prev = F.coalesce(F.col("_within"), F.col("_last"))
    ok = prev.isNotNull() & (F.col("_t") - prev["_rt"] <= h)
    return u.select("_row.*", F.when(ok, prev).alias(out))


def next_event_after(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                     horizon_us: int, payload: list[str], tiebreak: str, out: str = "next") -> DataFrame:
    """Add to each ``left`` row the first ``right`` event strictly after its time
    and at most ``horizon_us`` later, for the same key, as a ``payload``
    struct; events at one instant are taken lowest ``tiebreak`` first.

    Same bucketed merge as :func:`next_event_within`, scanning each (key,
    bucket) backwards in time; left rows sort before right rows of the same
    instant, so events at the left row's own instant are never taken.
    """
    h = F.lit(horizon_us)
    lb = left.withColumn("_t", F.unix_micros(F.col(left_ts))).withColumn("_b", F.floor(F.col("_t") / h))
    pl = F.struct(F.unix_micros(F.col(right_ts)).alias("_rt"), F.col(tiebreak).alias("_tb"),
                  *[F.col(c) for c in payload])
    rb = (right.select(F.col(key), F.unix_micros(F.col(right_ts)).alias("_t"), pl.alias("_p"))
          .withColumn("_b", F.floor(F.col("_t") / h)))
    firsts = (rb.groupBy(key, "_b").agg(F.min("_p").alias("_first"))
              .withColumn("_b", F.col("_b") - 1))
    ptype = rb.schema["_p"].dataType
    tagged_l = lb.select(key, "_b", "_t", F.lit(1).alias("_k"),
                         F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
                         F.lit(None).cast(ptype).alias("_p"))
    rtype = tagged_l.schema["_row"].dataType
    tagged_r = rb.select(key, "_b", "_t", F.lit(0).alias("_k"), F.lit(None).cast(rtype).alias("_row"), "_p")
    # backwards in time; at one instant right rows first (highest tiebreak
    # first, so the lowest is seen last) and left rows after them would see
    # same-instant events, so left rows go first instead
    w = (Window.partitionBy(key, "_b")
         .orderBy(F.col("_t").desc(), F.col("_k").desc(), F.col("_p._tb").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    u = (tagged_l.unionByName(tagged_r)
         .withColumn("_within", F.last("_p", ignorenulls=True).over(w))
         .filter(F.col("_k") == 1)
         .join(firsts, [key, "_b"], "left"))
    nxt = F.coalesce(F.col("_within"), F.col("_first"))
    ok = nxt.isNotNull() & (nxt["_rt"] - F.col("_t") <= h)
    return u.select("_row.*", F.when(ok, nxt).alias(out))


def prev_event_any(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   payload: list[str], tiebreak: str, bucket_us: int = 30 * 86_400_000_000,
                   out: str = "prev") -> DataFrame:
    """Add to each ``left`` row the latest ``right`` event at or before its time
    for the same key, however old (``payload`` struct; ties at one instant go
    to the highest ``tiebreak``).

    Inside a (key, time bucket) a running window carries the last event
    forward. Older events come from a per-key carry over bucket summaries:
    one row per (key, bucket) that has left rows or right events, so that
    window's size grows with the time span, not with the number of events.
    """
    b = F.lit(bucket_us)
    lb = left.withColumn("_t", F.unix_micros(F.col(left_ts))).withColumn("_b", F.floor(F.col("_t") / b))
    pl = F.struct(F.unix_micros(F.col(right_ts)).alias("_rt"), F.col(tiebreak).alias("_tb"),
                  *[F.col(c) for c in payload])
    rb = (right.select(F.col(key), F.unix_micros(F.col(right_ts)).alias("_t"), pl.alias("_p"))
          .withColumn("_b", F.floor(F.col("_t") / b)))
    ptype = rb.schema["_p"].dataType
    summary = rb.groupBy(key, "_b").agg(F.max("_p").alias("_sum"))
    spine = (lb.select(key, "_b").distinct()
             .join(summary, [key, "_b"], "full"))
    cw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = spine.select(key, "_b", F.last("_sum", ignorenulls=True).over(cw).alias("_carry"))
    tagged_l = lb.select(key, "_b", "_t", F.lit(1).alias("_k"),
                         F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
                         F.lit(None).cast(ptype).alias("_p"))
    rtype = tagged_l.schema["_row"].dataType
    tagged_r = rb.select(key, "_b", "_t", F.lit(0).alias("_k"), F.lit(None).cast(rtype).alias("_row"), "_p")
    w = (Window.partitionBy(key, "_b").orderBy("_t", "_k", F.col("_p._tb"))
         .rowsBetween(Window.unboundedPreceding, 0))
    u = (tagged_l.unionByName(tagged_r)
         .withColumn("_within", F.last("_p", ignorenulls=True).over(w))
         .filter(F.col("_k") == 1)
         .join(carry, [key, "_b"], "left"))
    return u.select("_row.*", F.coalesce(F.col("_within"), F.col("_carry")).alias(out))
