"""Overlapping intervals against a comparison of all pairs."""

import random

from repdesk.operators.intervals import overlapping_pairs


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, s := rng.randint(-2000, 2000), s + rng.choice([0, 1, 2, 3, 16, 17, 64, 900])) for i in range(400)]
    rows += [("a", 1000, -2000, 2000), ("a", 1001, -2000, 2000), ("a", 1002, 2000, 2001), (None, 1003, 0, 5), (None, 1004, 0, 5), ("b", 1005, 5, 1)]
    want = {(k, i, j, min(e, f) - t) for k, i, s, e in rows for m, j, t, f in rows
            if k == m and k is not None and e > s and f > t and (s, i) < (t, j) and t < e}
    got = [tuple(r) for r in overlapping_pairs(spark.createDataFrame(rows, "k string, i long, s long, e long"), "k", "i", "s", "e").collect()]
    assert len(got) == len(want) and set(got) == want


def test_one_very_long_interval_stays_small(spark):
    rows = [(1, i, i * 1000, i * 1000 + 10) for i in range(50)] + [(1, 99, 0, 2**60)]
    df = spark.createDataFrame(rows, "k long, i long, s long, e long")
    assert overlapping_pairs(df, "k", "i", "s", "e").count() == 50
    assert overlapping_pairs(df.limit(0), "k", "i", "s", "e").count() == 0
