"""Leaks in invented documents: verbatim, re-parameterised, and look-alikes that are none."""

import random

import pytest

from repdesk.llm import benchmark_leaks as bl
from repdesk.llm.benchmark_leaks import benchmark_leaks, drop_leaking_documents

DOCS, ITEMS = "doc_id long, text string, id string, _leaking string", "item_id long, text string, doc_id string"
ASKED = "A train leaves the old harbour with Anna and 12 crates at 9 while Anna counts 12 more of them every 3 hours until noon."
CHANGED = "a train leaves the old harbour, with Boris and 40 crates at 8, while Boris counts 40 more of them every 2 days until noon"
MIXED_UP = "a train leaves the old harbour, with Boris and 40 crates at 8, while Clara counts 41 more of them every 2 days until noon"


def rows():
    rng = random.Random(7)
    fill = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    plain = fill(40)
    docs = [(1, fill(30) + " " + ASKED + " " + fill(30)), (2, CHANGED), (3, MIXED_UP), (4, fill(500)), (5, None), (6, ""), (7, fill(9) + "\n" + plain.upper().replace(" ", " | ")),
            (8, " ".join(plain.split()[5:20])), (9, " ".join(plain.split()[:9]) + " " + fill(50)), (10, "1 2 3 4 5 6 7 8 9 " * 20), (None, ASKED), (11, (plain + " ") * 50), (11, (plain + " ") * 50)]
    items = [(1, ASKED), (2, plain), (3, None), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"), (None, plain), (2, plain)]
    return [(*d, "x", "y") for d in docs], [(*i, "z") for i in items]


@pytest.mark.parametrize("held", [2_000_000, 1])
def test_finds_leaks_only(spark, monkeypatch, held):
    monkeypatch.setattr(bl, "FILTER_ROWS", held)
    docs, items = (spark.createDataFrame(r, s) for r, s in zip(rows(), (DOCS, ITEMS)))
    got = {(r.doc_id, r.item_id): r.matched_words for r in benchmark_leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (7, 2), (8, 2), (11, 2)}
    assert got[2, 1] == len(ASKED.split()) and got[8, 2] == 15
    assert {r.doc_id for r in drop_leaking_documents(docs, items).collect()} == {3, 4, 5, 6, 9, 10, None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert benchmark_leaks(docs, items).collect() == []
    assert drop_leaking_documents(spark.createDataFrame(rows()[0], DOCS), items).count() == len(rows()[0])


def found(spark, pairs):
    docs = spark.createDataFrame([(i, d, "", "") for i, (_, d) in enumerate(pairs)], DOCS)
    items = spark.createDataFrame([(i, t, "") for i, (t, _) in enumerate(pairs)], ITEMS)
    return {r.doc_id for r in benchmark_leaks(docs, items).collect() if r.doc_id == r.item_id}


def test_names_that_open_sentences_and_changes_of_case(spark):
    apples = "Anna has 12 apples. Anna gives 3 apples to Tom. How many apples does Anna have left?"
    people = "Yesterday Anna, Boris, Clara, David, Emil and Frieda met Georg, Hanna, Ida and Jakob near Überlingen by the lake."
    assert found(spark, [(apples, "Maria has 31 apples. Maria gives 8 apples to Jim. How many apples does Maria have left?"),
                         (people, people.lower()), (people, people.upper()), (apples, apples.replace(".", "").replace("?", "")),
                         (apples, "Maria has 31 apples. Peter gives 8 apples to Jim. How many apples does Clara have left?")]) == {0, 1, 2, 3}


def test_questions_of_numbers_and_short_ones(spark):
    total = "What is 12 + 7 + 3 + 25 + 8 + 14 + 9 + 31?"
    short = "Who wrote the Odyssey?"
    assert found(spark, [(total, f"Exercise one. {total} Write it down."), (total, "What is 13 + 8 + 4 + 26 + 9 + 15 + 10 + 32?"),
                         (short, "They asked: who wrote the odyssey, and when?"), (short, "Who wrote the long Odyssey?")]) == {0, 2}
