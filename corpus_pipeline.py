"""From raw documents to token ids for training, in five stages.

Each stage is written as Parquet under the shared checkpoint folder and read
again, so a stage that fails or loses executors never repeats those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repdesk.llm.benchmark_leaks import drop_leaking_documents
from repdesk.llm.byte_pairs import RANK_FILE, encode_documents, read_ranks
from repdesk.llm.line_templates import drop_boilerplate
from repdesk.llm.near_duplicates import drop_near_duplicates
from repdesk.llm.quality_rules import drop_low_quality, learn_abuse
from repdesk.llm.tables import read_text_table
from repdesk.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return drop_low_quality(docs, abuse=learn_abuse(docs, read_text_table(spark, sf_dir, "labels")))


def boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across the corpus."""
    return drop_boilerplate(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return drop_leaking_documents(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids; the vocabulary is in $TOKENIZER_DIR."""
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality rules", quality),
    ("line dedup", boilerplate),
    ("near dedup", near_copies),
    ("decontamination", leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
