"""Table-writing steps: reruns publish identical versions, change feeds
apply idempotently and resume."""

import os
import tempfile
from repdesk.plans import documents, leads
from repdesk.sources.tables import Tables
from repdesk.sources.versioned import complete_versions, read_latest


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_invoice_tables_rerun(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-")
    cur, bad = os.path.join(work, "lines"), os.path.join(work, "quarantine")
    a1, b1 = documents.write_invoice_tables(spark, base, cur, bad)
    a2, b2 = documents.write_invoice_tables(spark, base, cur, bad)
    assert len(complete_versions(spark, cur)) == 2
    assert _same(spark.read.parquet(a1), spark.read.parquet(a2))
    assert _same(spark.read.parquet(b1), spark.read.parquet(b2))
    assert spark.read.parquet(a2).select("sale_month").distinct().count() > 1


def test_lead_tables(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="leads-")
    clean, bad = leads.write_lead_tables(t.leads, os.path.join(work, "c"), os.path.join(work, "q"))
    reasons = {r["reason"] for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"bad_json", "no_contact"} and "bad_json" in reasons
    n_all = t.leads.select("lead_uid").distinct().count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == n_all


def test_call_list_export_folders(spark, data_root):
    from repdesk.streaming import incremental
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="calls-"), "lists")
    p1 = incremental.export_call_lists(spark, base, out)
    p2 = incremental.export_call_lists(spark, base, out)
    assert p1 != p2
    reps = {d for d in os.listdir(p2) if d.startswith("rep_id=")}
    t = Tables(spark, base)
    want = {f"rep_id={r['rep_id']}" for r in
            incremental.rep_call_list(t.accounts, t.invoices, t.invoice_lines, t.activities)
            .select("rep_id").distinct().collect()}
    assert reps == want and len(reps) > 1
    root = os.path.dirname(p2)
    latest = read_latest(spark, root)
    assert _same(latest, spark.read.parquet(p1))
    assert latest.select("rep_id", "account_id").distinct().count() == latest.count()
