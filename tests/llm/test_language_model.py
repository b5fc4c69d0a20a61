"""Base scores against plain counts, probabilities that add up, and better scores than the base on held-out texts."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from repdesk.llm import language_model as lm
from repdesk.llm.language_model import language_model_job, score_documents


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def base_scores(rows, held):
    c = Counter(t for i, text in rows if i not in held for t in tokens(text))
    n, v = sum(c.values()), len(c)
    return {i: (len(tokens(x)), sum(c[t] > 0 for t in tokens(x)), n, pytest.approx(sum(math.log10((c[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(x)), rel=1e-9))
            for i, x in rows}


@pytest.mark.parametrize("head", [200_000, 300])
def test_base_scores(spark, monkeypatch, head):
    monkeypatch.setattr(lm, "HEAD", head)
    rows = [(i, " ".join(f"W{(i * k) % 701} x" for k in range(i % 40))) for i in range(200)] + [(200, None), (201, ""), (202, "new words only"), (203, "x " * 50_000)]
    df = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, score double").repartition(3)
    got = score_documents(df, F.col("doc_id") % 5 == 2).collect()
    assert {r.doc_id: tuple(r)[2:6] for r in got} == base_scores(rows, {i for i, _ in rows if i % 5 == 2})
    assert score_documents(df.limit(0), F.lit(False)).collect() == []
    assert {r.n_known for r in score_documents(df, F.lit(True)).collect()} == {0}


def test_class_probabilities_add_up():
    model = lm.LogBilinear(np.arange(lm.CLASSES, dtype=float))
    by_place, constant = model.tables()
    for one, two in ((0, 0), (3, 300), (383, 7)):
        assert np.exp(by_place[0][one] + by_place[1][two] - constant[one, two]).sum() == pytest.approx(1)


def test_beats_unigrams_on_held_out_texts(spark, data_root):
    r = (language_model_job(spark, os.path.join(data_root, "sf0.01")).filter("held_out")
         .agg(F.sum("score"), F.sum("base_score"), F.count("*")).first())
    assert r[2] > 100 and r[0] > r[1]
