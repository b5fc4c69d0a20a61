"""Shared customers from sketches against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import duck
from repdesk.plans.shared_buyers import add_buyers, buyer_overlap, buyer_sketches
from repdesk.sources.tables import Tables

EXACT = """
WITH p AS (SELECT DISTINCT {by} AS v, account_id FROM invoices JOIN branches USING (branch_id)
           WHERE status = 'issued' AND doc_type IN ('FAC', 'BOL') AND account_id <> 1),
n AS (SELECT v, count(*) AS n FROM p GROUP BY v)
SELECT a.v, b.v, a.n, b.n, (SELECT count(*) FROM p x JOIN p y USING (account_id) WHERE x.v = a.v AND y.v = b.v) FROM n a JOIN n b ON a.v < b.v
"""


@pytest.mark.parametrize("scale, by, sql", [
    ("sf0.001", "trunc(sale_date, 'month')", "CAST(CAST(date_trunc('month', timezone(tz, issued_at)) AS DATE) AS VARCHAR)"),
    ("sf0.1", "if(sale_date < '2025-10-01', 'early', 'late')", "CASE WHEN CAST(timezone(tz, issued_at) AS DATE) < DATE '2025-10-01' THEN 'early' ELSE 'late' END")])
def test_close_to_exact_counts(spark, data_root, tmp_path, scale, by, sql):
    """Documents come in two loads, and a part of them twice. Small sets are exact; of large ones the error is under four standard errors."""
    base = os.path.join(data_root, scale)
    t, root = Tables(spark, base), str(tmp_path / "sketches")
    add_buyers(t.invoices.filter("invoice_id % 3 < 2"), t.branches, root, 1)
    add_buyers(t.invoices.filter("invoice_id % 3 > 0"), t.branches, root, 2)
    found = {(r.first, r.second): r for r in buyer_overlap(buyer_sketches(spark, root), F.expr(by)).collect()}
    exact = {(a, b): (m, n, both) for a, b, m, n, both in duck(base).execute(EXACT.format(by=sql)).fetchall()}
    assert found.keys() == exact.keys() and found
    for pair, (m, n, both) in exact.items():
        error = 4 * (m + n) / 2 ** 6 if m + n > 4096 else 0
        r = found[pair]
        assert (r.first_buyers, r.second_buyers, r.shared_buyers) == (pytest.approx(m, abs=error), pytest.approx(n, abs=error), pytest.approx(both, abs=error))
