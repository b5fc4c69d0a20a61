"""Streams over feeds split into several files: many micro-batches,
out-of-order corrections, stop and restart from the checkpoint, replays."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from oracle import assert_same, duck
from repdesk.sources.versioned import complete_versions, write_version
from repdesk.streaming import callbacks, incremental

PARTS = 6


def _split(src_dir, out_dir, table, order, parts=PARTS):
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order:
        t = t.sort_by([(order, "ascending")])
    n = t.num_rows
    step = -(-n // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"{table}-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture()
def feeds(data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="feeds-")
    staged = os.path.join(work, "staged")
    live = os.path.join(work, "live")
    os.makedirs(staged)
    os.makedirs(live)
    files = {
        "invoices": _split(src, staged, "invoices", "received_at"),
        "activities": _split(src, staged, "activities", "logged_at"),
        "account_updates": _split(src, staged, "account_updates", None),
        "leads": _split(src, staged, "leads", "received_at"),
    }

    start = time.time() - 3600

    def release(k):
        """Copy the first k parts of every feed into the live folder.

        Each part gets a modification time one second after the previous
        one, since the file source takes new files in that order.
        """
        for names in files.values():
            for i, name in enumerate(names[:k]):
                dst = os.path.join(live, os.path.basename(name))
                if not os.path.exists(dst):
                    shutil.copy(name, dst)
                    os.utime(dst, (start + i, start + i))
    return src, live, work, release


def test_incremental_monthly_resume(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="inc-"), "monthly")
    assert incremental.incremental_monthly_sales(spark, src, target, days_per_batch=60, max_batches=3) == 3
    rest = incremental.incremental_monthly_sales(spark, src, target, days_per_batch=60)
    assert rest > 0
    assert incremental.incremental_monthly_sales(spark, src, target, days_per_batch=60) == 0
    assert_same(incremental.monthly_sales_table(spark, target), duck(src),
                incremental.INCREMENTAL_MONTHLY_SALES_SQL)


def test_version_replay_is_skipped(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ver-"), "t")
    df = spark.range(3)
    p1 = write_version(df, root, 1)
    p2 = write_version(spark.range(5), root, 1)
    assert p1 == p2 and len(complete_versions(spark, root)) == 1
    assert spark.read.parquet(p1).count() == 3


def test_callback_alerts_survive_a_restart(spark, feeds):
    """Some promises run out between two runs, others are answered by rows of the next run."""
    src, live, work, release = feeds
    root = os.path.join(work, "alerts")
    release(3)
    callbacks.stream_callback_alerts(spark, live, root, files_per_trigger=1)
    early = callbacks.callback_alerts_table(spark, root).count()
    callbacks.stream_callback_alerts(spark, live, root)
    assert callbacks.callback_alerts_table(spark, root).count() == early > 0
    release(PARTS)
    callbacks.stream_callback_alerts(spark, live, root, files_per_trigger=1)
    assert_same(callbacks.callback_alerts_table(spark, root), duck(src), callbacks.STREAM_CALLBACK_ALERTS_SQL)
