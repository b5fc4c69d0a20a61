"""Reassignment of portfolios: who gets a new rep, and even loads within each branch."""

import os
from collections import Counter, defaultdict
from datetime import date

import pytest

from repdesk.plans.portfolios import portfolio_reassignment
from repdesk.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_even_loads(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    day = date(2026, 7, 1)
    working = {r.rep_id: r.branch_id for r in t.reps.collect() if r.hired_on <= day and (r.left_on is None or r.left_on >= day)}
    accounts = {r.account_id: r for r in t.accounts.collect() if r.account_id != 1}
    given = {r.account_id: r for r in portfolio_reassignment(t.accounts, t.reps).collect()}
    assert set(given) == {a for a, r in accounts.items() if r.rep_id not in working}
    load = Counter(given[a].new_rep_id if a in given else r.rep_id for a, r in accounts.items())
    branches = defaultdict(list)
    for rep, branch in working.items():
        branches[branch].append(load[rep])
    for a, r in given.items():
        assert (r.branch_id, r.old_rep_id) == (accounts[a].branch_id, accounts[a].rep_id)
        if r.new_rep_id is None:
            assert not branches.get(r.branch_id)
        else:
            assert working[r.new_rep_id] == r.branch_id and load[r.new_rep_id] <= min(branches[r.branch_id]) + 1
