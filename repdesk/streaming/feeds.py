"""Streaming readers for the raw feeds and a synchronous runner."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from repdesk.session import scratch_path
from repdesk.sources.tables import SCHEMAS


def feed(spark: SparkSession, folder: str, table: str,
         files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<table>*.parquet``) in ``folder``."""
    r = (spark.readStream.schema(SCHEMAS[table])
         .option("pathGlobFilter", f"{table}*.parquet"))
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def run_available(df: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run's tables."""
    return scratch_path(spark, os.path.join(name, uuid.uuid4().hex[:12]))
