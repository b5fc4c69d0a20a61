"""Small helpers shared by the operators on text tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the corpus folder, such as ``documents`` or ``pages``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with leading underscores as far as a column of ``df`` has it already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
