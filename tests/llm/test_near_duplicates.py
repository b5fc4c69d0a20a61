"""Near duplicates against a brute-force comparison of all pairs of sets."""

import random
import re

import numpy as np

from repdesk.llm import near_duplicates as nd
from repdesk.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, bands string"


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_documents(seed, n_groups=12, copies=25):
    """Invented texts: groups of copies with more or fewer changed words, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    rows = []
    for _ in range(n_groups):
        base = [word() for _ in range(rng.randint(3, 160))]
        for _ in range(copies):
            w = list(base)
            for _ in range(rng.randint(0, max(1, len(w) // 25))):
                w[rng.randrange(len(w))] = word()
            rows.append(rng.choice([" ", "\n", "\t "]).join(w))
    rows += [None, "", " \n\t", "one", "ONE", "one two", "One  Two", "é", "É", "x" * 70_000 + " y z", "X" * 70_000 + " y z", "a b c d", "a b c d"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def check(spark, rows, n, percent):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, n, percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_matches_brute_force(spark):
    check(spark, made_up_documents(1), 3, 85)


def test_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    check(spark, made_up_documents(2, 4, 60), 5, 80)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    df = spark.createDataFrame([(None, "a b c", "x"), (None, "a b c", "x"), (5, "a b c", "x"), (5, "a b c", "x")], SCHEMA)
    got = sorted((r.doc_id or 0, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, True), (0, True), (5, True), (5, True)]


def test_plausible_pairs_are_rarely_lost():
    rng = np.random.default_rng(0)
    match = rng.random((20_000, nd.HASHES)) < 0.85 + 0.15 / 256
    lost = np.zeros(len(match), bool)
    for n, least in nd.least_matches(0.85, 1e-6):
        lost |= match[:, :n].sum(1) < least
    assert lost.mean() < 1e-3
