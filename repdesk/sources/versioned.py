"""Append-only versioned Parquet tables.

Each write of a table goes to a new folder ``version=NNNNNN_<tag>`` under
the table root; readers take the highest-numbered complete version (one
holding Spark's ``_SUCCESS`` marker). Replacing a table never deletes
files, a failed write never damages the version readers see, and writing
a version number that already exists completely is skipped, which makes
replayed micro-batches idempotent.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Table from its base (None if there is none yet) and the changes since.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]
COMPACT_EVERY = 16

_VERSION = re.compile(r"^version=(\d+)(?:_[0-9a-f]+)?$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder of its complete copy."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    out: dict[int, str] = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.setdefault(int(m.group(1)), os.path.join(root, name))
    return out


def latest_version(spark: SparkSession, root: str) -> int:
    v = complete_versions(spark, root)
    return max(v) if v else 0


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    v = complete_versions(spark, root)
    if not v:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(v[max(v)])


def read_version(spark: SparkSession, root: str, number: int,
                 schema: str | None = None) -> DataFrame | None:
    v = complete_versions(spark, root)
    if number not in v:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(v[number])


def write_version(df: DataFrame, root: str, number: int | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``number`` (default: next) of the table at ``root``.

    Returns the folder of that version; if it already exists completely the
    write is skipped.
    """
    spark = df.sparkSession
    existing = complete_versions(spark, root)
    n = number if number is not None else (max(existing) + 1 if existing else 1)
    if n in existing:
        return existing[n]
    target = os.path.join(root, f"version={n:06d}_{uuid.uuid4().hex[:8]}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def _merge_in(spark: SparkSession, root: str, merge: Merge, state: str, change: str | None, before: int | None) -> DataFrame | None:
    def numbered(part: str) -> dict[int, str]:
        found = complete_versions(spark, os.path.join(root, part))
        return {n: p for n, p in found.items() if before is None or n < before}

    bases = numbered("base")
    start = max(bases, default=-1)
    base = spark.read.schema(state).parquet(bases[start]) if bases else None
    parts = [p for n, p in sorted(numbered("changes").items()) if n > start]
    return merge(base, spark.read.schema(change or state).parquet(*parts)) if parts else base


def read_merged(spark: SparkSession, root: str, merge: Merge, state: str, change: str | None = None,
                before: int | None = None) -> DataFrame:
    """A table kept by :func:`write_changes`: its newest base, merged with the changes since.

    ``before`` leaves out that batch and later ones. Empty if nothing is written.
    """
    found = _merge_in(spark, root, merge, state, change, before)
    return spark.createDataFrame([], state) if found is None else found


def write_changes(df: DataFrame, root: str, number: int, merge: Merge, state: str, change: str | None = None,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Add batch ``number`` to a table without rewriting it.

    Only the batch's own rows are written; readers merge them into the base.
    After ``compact_every`` batches the merged table becomes the next base, so
    readers never open more than that many parts. A replayed batch changes
    nothing. ``state`` is the table's schema and ``change`` that of the
    batches, if it differs.
    """
    spark, base = df.sparkSession, os.path.join(root, "base")
    write_version(df, os.path.join(root, "changes"), number)
    if number - latest_version(spark, base) >= compact_every:
        write_version(read_merged(spark, root, merge, state, change, number + 1), base, number)


def append_part(df: DataFrame, root: str, number: int) -> str:
    """Append-only tables: each micro-batch adds part ``number`` (skipped if present)."""
    return write_version(df, root, number)


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of all complete parts of an append-only table (empty if none)."""
    v = complete_versions(spark, root)
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[v[k] for k in sorted(v)])
