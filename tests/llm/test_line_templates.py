"""Boilerplate lines with and without variable fields, against plain Python."""

import random
import re
from collections import defaultdict

from repdesk.llm.line_templates import LEADING, LEAST_VARIABLE, LEAST_WORDS, PARTS, drop_boilerplate, drop_repeated_lines

SCHEMA = "doc_id long, text string, lines string, _id string"


def templates(line):
    """(template, fixed words) of a line."""
    w = ["#" if re.search("[0-9]", x) else x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", line)]
    if len(w) < LEAST_WORDS:
        return []
    out = [((len(w), tuple(w)), max(len(w), 10))]
    if len(w) >= LEAST_VARIABLE:
        part = lambda i: (i - LEADING) * PARTS // (len(w) - LEADING) if i >= LEADING else -1
        out += [((len(w), k, tuple(None if part(i) == k else x for i, x in enumerate(w))), sum(part(i) != k for i in range(len(w)))) for k in range(PARTS)]
    return out


def plain(rows, min_docs):
    seen = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            for t, _ in templates(line):
                seen[t].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        docs = [max([len(seen[t]) for t, f in templates(x) if len(seen[t]) >= max(2, -(-min_docs * 10 // f)) and i != min(seen[t])], default=0) for x in lines]
        words = [len(x.split()) if templates(x) else 0 for x in lines]
        copy = sum(n for n, d in zip(words, docs) if 0 < d < min_docs) >= 0.5 * sum(words)
        out[i] = None if text is None else "\n".join(x for x, d in zip(lines, docs) if d == 0 or d < min_docs and copy)
    return out


def made_up_documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    menu = "Home  News Contact"
    rows = []
    for i in range(60):
        lines = [" ".join(word() for _ in range(rng.randint(0, 20))) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), menu)
        if i % 4 == 0:
            lines += [f"Posted on {rng.randint(1, 31)} May 2024", f"Posted on {rng.randint(1, 31)} May 2024"]
        if i % 5 == 0:
            lines.append(f"This page was last changed by {word()} and may be shared under the usual terms")
        if i % 6 == 0:
            lines.append("Ok then")
        if i % 7 == 0:
            lines.append(f"Written by {word()} for the sports section")
        if i in (11, 13):
            lines = [f"own words of text {word()} {word()} {word()}" for _ in range(20)] + ["one long passage " * 20]
        rows.append((i, "\n".join(lines)))
    rows += [(i, " ".join(f"copied{k}" for k in range(70)) + "\nand a " + word()) for i in (80, 81, 82)]
    return rows + [(60, None), (61, ""), (62, "\n\n"), (63, "rare line here " * 5000), (64, "\n".join(["over and over"] * 30))]


def test_matches_plain_python(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = drop_repeated_lines(df, 8).collect()
    assert {r.doc_id: r.text for r in got} == plain(rows, 8)
    assert sum(r.n_dropped_lines for r in got) > 50


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(empty).collect() == []
    df = spark.createDataFrame([(None, "a b c", "", "")] * 12 + [(1, "a b c", "", "")] * 12, SCHEMA)
    assert {r.text for r in drop_repeated_lines(df).collect()} == {"a b c"}


def test_long_passages_and_short_lines_with_a_name(spark):
    rng = random.Random(1)
    text = lambda: "\n".join(" ".join(str(rng.random()).translate(str.maketrans("0123456789.", "abcdefghijk")) for _ in range(12)) for _ in range(12))
    passage = " ".join(f"w{'x' * k}" for k in range(60))
    rows = [(i, text() + ("\n" + passage if i < 9 else f"\nWritten by {'N' * (i + 1)} for the sports section")) for i in range(30)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r.doc_id: r.n_dropped_lines for r in drop_repeated_lines(df).collect()}
    assert got == {i: int(i not in (0, 9)) for i in range(30)}


def test_own_columns_survive(spark):
    rows = [(i, "the same three words here\nown", 5, i) for i in range(12)] + [(99, None, 5, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_dropped_lines int, _dropped int")
    got = drop_boilerplate(df).collect()
    assert {r.n_dropped_lines for r in got} == {5} and sorted(r._dropped for r in got) == sorted(r[3] for r in rows)
    assert sorted(r.text or "" for r in got) == ["", *["own"] * 11, "the same three words here\nown"]
    assert drop_boilerplate(df.limit(0)).columns == df.columns
