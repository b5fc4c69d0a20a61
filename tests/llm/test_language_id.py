"""Held-out accuracy, and texts without a language."""

import os

from pyspark.sql import functions as F

from repdesk.llm.language_id import identify_languages, language_id_job


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    got = language_id_job(spark, base).join(docs, "doc_id").collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 150 and sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "der Hund und die Katze", "de", 0), (3, "el perro y el gato", "es", 0), (4, None, "en", 0),
            (5, " 12 --- ", None, 0), (6, "", "de", 0), (7, "the dog " * 50_000, None, 0), (8, "字", None, 0), (1, "the cat and the dog", "en", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r.lang_pred for r in identify_languages(df, F.col("doc_id") == 7).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {4, 5, 6} and got[1] == got[7] == "en" and got[2] == "de"
    assert identify_languages(df.limit(0), F.lit(False)).collect() == []
    assert {r.lang_pred for r in identify_languages(df.withColumn("lang", F.lit(None).cast("string")), F.lit(False)).collect()} == {"und"}
