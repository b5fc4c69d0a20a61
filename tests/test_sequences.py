"""Frequent contact sequences against a count of all subsequences."""

import random
from collections import Counter
from itertools import combinations

from repdesk.plans import sequences
from repdesk.plans.sequences import contact_paths, frequent_sequences
from test_attribution import _tables


def test_equals_counting_all_subsequences(spark):
    rng = random.Random(8)
    paths = [([rng.choice("abbc") for _ in range(rng.randint(1, 7))], rng.random() < 0.6) for _ in range(120)] + [(["a"] * 9, True)] * 6
    found = {True: Counter(), False: Counter()}
    for steps, sold in paths:
        found[sold].update({s for n in range(1, len(steps) + 1) for s in combinations(steps, n)})
    enough = 0.07 * sum(sold for _, sold in paths)
    want = {s: (n, found[False][s], n / (n + found[False][s])) for s, n in found[True].items() if n >= enough}
    rows = frequent_sequences(spark.createDataFrame(paths, "steps array<string>, sold boolean"), 0.07).collect()
    assert {tuple(r.steps): (r.sold_paths, r.unsold_paths, r.sold_share) for r in rows} == want and len(rows) == len(want) > 20


def test_stores_remainders_of_frequent_sequences_only(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(sequences, "materialize", lambda df, name, keep=sequences.materialize: stored.append(keep(df, name)) or stored[-1])
    paths = spark.createDataFrame([(["a", "b", f"rare {k}", "c"], True) for k in range(20)], "steps array<string>, sold boolean")
    found = {tuple(r.steps) for r in frequent_sequences(paths, 0.5).collect()}
    assert found == {tuple(s) for s in ("a", "b", "c", "ab", "ac", "bc", "abc")}
    assert {tuple(r.steps) for df in stored for r in df.collect()} == found | {()}


def test_no_sold_paths(spark):
    paths = spark.createDataFrame([(["a"], False)], "steps array<string>, sold boolean")
    assert frequent_sequences(paths, 0.01).isEmpty() and frequent_sequences(paths.limit(0), 0.01).isEmpty()


def test_paths_end_with_a_purchase_or_stay_open(spark):
    contacts = [(2, 30, " Interested", "call"), (2, 10, "sale", "call"), (2, 5, "callback", "visit"), (2, 6, "busy", "call"), (3, 1, "sale", "email"), (1, 5, "sale", "visit")]
    rows = contact_paths(*_tables(spark, contacts, [(2, 10), (2, 11), (3, 0)])).collect()
    assert sorted((r.steps, r.sold) for r in rows) == [(["call:interested"], False), (["email:sale"], False), (["visit:callback", "call:sale"], True)]
