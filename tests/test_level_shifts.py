"""Level shifts against trying all cuts, and on planted shifts."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from repdesk.plans.level_shifts import sales_level_shifts, stretches
from repdesk.sources.tables import Tables


def _plain(weeks, shortest):
    penalty = np.log(len(weeks)) * np.mean(np.diff(weeks) ** 2)
    best = None
    for k in range(len(weeks) // shortest):
        for cuts in combinations(range(shortest, len(weeks)), k):
            edges = [0, *cuts, len(weeks)]
            parts = [weeks[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty
                if best is None or cost < best[0] - 1e-9:
                    best = cost, [0, *cuts]
    return best[1]


def test_equals_trying_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(150):
        weeks = np.repeat(rng.integers(0, 12, 4), rng.integers(1, 5, 4)).astype(float) + rng.integers(0, 3, 1) * rng.integers(0, 3)
        weeks = weeks + rng.integers(0, 3, len(weeks))
        assert stretches(weeks, 2) == (_plain(weeks, 2) if len(weeks) >= 4 else [0])


def test_planted_shifts_at_any_scale():
    rng = np.random.default_rng(4)
    steady = 100 + rng.normal(0, 5, 78)
    shifted = steady + np.repeat([0, 40, -10], [30, 28, 20])
    one_day = steady + 60 * (np.arange(78) == 50)
    for factor in (1, 1e-3, 1e7):
        assert stretches(shifted * factor) == [0, 30, 58]
        assert stretches(one_day * factor) == [0]
    assert sum(len(stretches(rng.normal(0, 1, 78))) - 1 for _ in range(100)) <= 20
    assert stretches(np.full(78, 7.0)) == stretches(np.zeros(78)) == [0]


def test_shift_in_one_branch(spark, data_root):
    """One branch sells at twenty times its prices from October 2025 on; the others stay as they are."""
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    branch = t.invoices.groupBy("branch_id").count().orderBy(F.desc("count")).first()[0]
    dearer = t.invoices.filter((F.col("branch_id") == branch) & (F.col("issued_at") >= "2025-10-01")).select("invoice_id", F.lit(20).alias("factor"))
    lines = t.invoice_lines.join(dearer, "invoice_id", "left").withColumn("unit_price", (F.col("unit_price") * F.coalesce("factor", F.lit(1))).cast("decimal(12,2)"))
    before = {tuple(r) for r in sales_level_shifts(t.invoices, t.invoice_lines, t.branches).collect() if r.branch_id != branch}
    rows = sales_level_shifts(t.invoices, lines, t.branches).collect()
    mine = [r for r in rows if r.branch_id == branch]
    assert {tuple(r) for r in rows if r.branch_id != branch} == before
    assert any(abs((r.shift_on - dt.date(2025, 10, 1)).days) <= 28 and r.level_after > 5 * r.level_before for r in mine)
