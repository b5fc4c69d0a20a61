"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label, vector and dim of the rows with a label and a vector of finite numbers.

    A vec_id that several rows have counts once, with any of their vectors.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                              F.col("embedding").cast("array<double>").alias("vector"))
            .filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").filter(finite)
            .dropDuplicates(["vec_id"]).withColumn("dim", F.size("vector")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column, which are equally long, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    edges = np.append(np.flatnonzero(new), len(new))
    return zip(edges[:-1].tolist(), edges[1:].tolist())


def rank_in_runs(key: np.ndarray) -> np.ndarray:
    """Position of each row in its run of equal keys, from 0."""
    at = np.arange(len(key))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return at - np.maximum.accumulate(np.where(new, at, 0))
