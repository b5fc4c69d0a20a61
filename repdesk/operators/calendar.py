"""Dense calendars: one row per key and period, generated per key row.

The periods are produced with ``explode(sequence(...))`` on the key table
itself, so filling empty months or days needs no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def days_per_key(keys: DataFrame, start: dt.date, end: dt.date, col: str = "day") -> DataFrame:
    return keys.withColumn(col, F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr("interval 1 day"))))


def months_per_key(keys: DataFrame, start: dt.date, end: dt.date, col: str = "month") -> DataFrame:
    first = start.replace(day=1)
    last = end.replace(day=1)
    return keys.withColumn(col, F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("interval 1 month"))))
