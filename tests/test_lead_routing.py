"""Lead assignment against trying all assignments, and its rules on whole tables."""

import os

import numpy as np

from oracle import duck
from repdesk.plans.consent import LEAD_CONSENT_ERASURE_SQL
from repdesk.plans.lead_routing import best_shares, lead_assignment_job
from repdesk.plans.leads import LEAD_INGEST_SQL


def _best_sum(values, leads, room):
    """The greatest sum when every lead gets a place, or every place a lead."""
    if not sum(leads) or not sum(room):
        return 0.0
    found = []
    for s, n in enumerate(leads):
        if n:
            rest = leads[:s] + (n - 1,) + leads[s + 1:]
            found += [values[s, r] + _best_sum(values, rest, room[:r] + (k - 1,) + room[r + 1:]) for r, k in enumerate(room) if k]
            if sum(leads) > sum(room):
                found.append(_best_sum(values, rest, room))
            break
    return max(found)


def test_equals_trying_everything():
    rng = np.random.default_rng(3)
    for _ in range(60):
        values = rng.integers(1, 9, (rng.integers(1, 4), rng.integers(1, 4))) / 10
        leads, capacity = tuple(int(n) for n in rng.integers(0, 4, len(values))), int(rng.integers(1, 3))
        given = best_shares(values, np.array(leads), capacity)
        assert (given >= 0).all() and (given.sum(axis=0) <= capacity).all() and (given.sum(axis=1) <= leads).all()
        assert given.sum() == min(sum(leads), capacity * values.shape[1])
        assert np.isclose((given * values).sum(), _best_sum(values, leads, (capacity,) * values.shape[1]))


def test_rules_hold_on_whole_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = lead_assignment_job(spark, base).collect()
    waiting = {r[0] for r in duck(base).execute(f"""SELECT lead_uid FROM ({LEAD_INGEST_SQL}) WHERE lead_uid NOT IN (SELECT lead_uid FROM activities WHERE lead_uid IS NOT NULL)
        AND lead_uid IN (SELECT lead_uid FROM ({LEAD_CONSENT_ERASURE_SQL}) WHERE NOT erased)""").fetchall()}
    working = {r[0] for r in duck(base).execute("SELECT rep_id FROM reps WHERE hired_on <= DATE '2026-07-01' AND coalesce(left_on, DATE '2026-07-01') >= DATE '2026-07-01'").fetchall()}
    per_rep = {r: sum(x.rep_id == r for x in rows) for r in working}
    assert len({r.lead_uid for r in rows}) == len(rows) == min(len(waiting), 5 * len(working)) > 0
    assert {r.lead_uid for r in rows} <= waiting and {r.rep_id for r in rows} <= working and max(per_rep.values()) <= 5
