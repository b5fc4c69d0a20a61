"""Size-checked broadcasts, and joins on keys that may hold much of a table.

A side is broadcast only after a bounded count proves it small; otherwise
the join stays a shuffle join (and adaptive execution may still broadcast
it at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint on ``df`` when it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


HOT_PARTS = 1000


def join_values(rows: DataFrame, values: DataFrame, key: str, how: str = "inner", size: str | None = None) -> DataFrame:
    """Join ``rows`` with ``values``, which have one row per ``key``, however uneven the keys are.

    Adaptive execution can't split a hot key when a side is aggregated in the
    same stage. So keys that hold a thousandth of all rows or more, of which
    there can't be more than a thousand, meet their values by broadcast, and
    the other rows in a shuffle. ``size`` names a column of ``values`` with the
    number of rows of each key, if it is known. Both tables are read several
    times and should be stored or cheap. ``how`` is inner or left; null keys
    match nothing.
    """
    counts = (values.select(key, F.col(size).alias("_n")) if size
              else rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = rows.count()
    hot = [r[0] for r in counts.filter(F.col("_n") * HOT_PARTS >= total).select(key).collect()]
    if not hot:
        return rows.join(values, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return (rows.filter(is_hot).join(F.broadcast(values.filter(is_hot)), key, how)
            .unionByName(rows.filter(~is_hot).join(values.filter(~is_hot), key, how)))
