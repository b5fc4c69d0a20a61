"""Dates on which a branch's weekly sales moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.plans.branch_sales import daily_branch_sales
from repdesk.sources.tables import Tables

SHIFT = "branch_id int, shift_on date, level_before double, level_after double"


def stretches(weeks: np.ndarray, shortest: int = 4) -> list[int]:
    """First weeks of the stretches with the least cost: squared distances from their means, plus a penalty for each shift.

    The penalty grows with the change from week to week, so that a series that
    is unsteady anyway needs larger shifts. Of equal cuts, the one with fewer
    shifts wins, then the one with earlier shifts.
    """
    n = len(weeks)
    if n < 2 * shortest:
        return [0]
    weeks = weeks - weeks.mean()
    penalty = 2 * np.log(n) * np.mean(np.diff(weeks) ** 2) / 2
    total, squares = np.concatenate([[0], np.cumsum(weeks)]), np.concatenate([[0], np.cumsum(weeks ** 2)])
    equal = 1e-9 * squares[-1]
    best: dict[int, tuple[float, int, int]] = {}      # start of a stretch: cost from there on, shifts, start of the next
    for start in range(n - shortest, -1, -1):
        def cost(end: int) -> float:
            return squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        choice = (cost(n), 0, n)
        for end in range(start + shortest, n - shortest + 1):
            other = (cost(end) + penalty + best[end][0], best[end][1] + 1, end)
            if other[0] < choice[0] - equal or (other[0] <= choice[0] + equal and other[1] < choice[1]):
                choice = other
        best[start] = choice
    cuts = [0]
    while best[cuts[-1]][2] < n:
        cuts.append(best[cuts[-1]][2])
    return cuts


def sales_level_shifts(invoices: DataFrame, lines: DataFrame, branches: DataFrame,
                       first: dt.date = dt.date(2025, 1, 1), weeks: int = 78) -> DataFrame:
    """One row per shift: its date and the mean weekly net sales before and after it, up to the neighbouring shifts.

    Weeks without sales count as 0. Spark sums the sales by branch and week;
    the search for shifts then sees one branch's weeks at a time.
    """
    week = F.floor(F.date_diff("sale_date", F.lit(first)) / 7).cast("int")
    weekly = (daily_branch_sales(invoices, lines, branches).withColumn("week", week).filter(F.col("week").between(0, weeks - 1))
              .groupBy("branch_id", "week").agg(F.sum("net_sales").cast("double").alias("net")))

    def shifts(branch: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[rows.week] = rows.net
        cuts = stretches(series)
        levels = [series[a:b].mean() for a, b in zip(cuts, [*cuts[1:], weeks])]
        return pd.DataFrame({"branch_id": branch[0], "shift_on": pd.Series([first + dt.timedelta(weeks=c) for c in cuts[1:]], dtype=object),
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return weekly.groupBy("branch_id").applyInPandas(shifts, SHIFT)


def sales_level_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_level_shifts(t.invoices, t.invoice_lines, t.branches)
