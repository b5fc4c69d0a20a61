"""Measurements against plain Python counts, and the ledger's policies."""

import random
import re
from collections import Counter

from repdesk.llm.quality_rules import RULES, ablations, drop_low_quality, learn_abuse, policy_mask, quality_ledger, with_verdict

SCHEMA = "doc_id long, text string, failures string, m string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered), sum(a == b for a, b in zip(words, words[1:])), text.count("!"))


def made_up_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "B", "ñ", "字", " ", "\n", "\n", "\t", "#", "!", " x y z ", " "]) for _ in range(rng.randint(0, 300)))
             for _ in range(300)]
    return texts + [None, "", "  \n ", "w " * 100_000, "a b c d e\na b c d e", "😀" * 20]


def test_measures_match_plain_counts(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    for r in quality_ledger(df).collect():
        assert tuple(r)[1:9] == counts(texts[r.doc_id]), texts[r.doc_id]


def test_policies_and_ablations_read_the_bits(spark):
    good = " ".join(f"word{i}" for i in range(40))
    abuse = good + " you stupid idiot, worthless moron"      # made up for the test
    rows = [(1, good, "", ""), (2, "ab cd", "", ""), (3, None, "", ""), (4, "x! " * 50, "", ""), (5, abuse, "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    ledger = quality_ledger(df)
    bits = {r.doc_id: r.failures for r in ledger.collect()}
    names = lambda b: {r for k, r in enumerate(RULES) if b >> k & 1}
    assert names(bits[1]) == set() and names(bits[2]) == names(bits[3]) == {"too_short"} and names(bits[5]) == {"insults"}
    assert {"repeated_passages", "doubled_words", "exclamations"} <= names(bits[4])
    assert {r.doc_id for r in with_verdict(ledger).filter("kept").collect()} == {1}
    assert {r.doc_id for r in with_verdict(ledger, "base").filter("kept").collect()} == {1, 5}
    by = {r.rule: (r.failed, r.failed_alone) for r in ablations(ledger).collect()}
    assert by["too_short"] == (2, 2) and by["insults"] == (1, 1) and by["doubled_words"] == (1, 0)
    assert drop_low_quality(df).collect() == df.filter("doc_id = 1").collect()
    assert policy_mask("base") == 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_ledger(empty).collect() == [] and drop_low_quality(empty).columns == empty.columns


def test_abuse_is_learned_by_language(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    # made up for the test: "gift" marks toxic German texts and is harmless in English ones
    rows, labels = [], []
    for i in range(600):
        lang, toxic = ("de", "en")[i % 2], int(i % 10 == 0)
        text = [word() for _ in range(60)]
        if toxic or lang == "en":
            text[7] = "Gift!"
        rows.append((i, " ".join(text), lang))
        labels.append((i, toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    abuse = learn_abuse(df, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    kept = {r.doc_id for r in drop_low_quality(df, abuse=abuse).collect()}
    assert kept == {i for i, toxic in labels if not toxic}
    none = learn_abuse(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert drop_low_quality(df, abuse=none).count() == 600
