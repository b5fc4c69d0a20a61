"""Commission statements: late documents, restated quotas, reruns."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from repdesk.plans.commissions import STATEMENT, close_months, commission
from repdesk.sources.tables import SCHEMAS
from repdesk.sources.versioned import complete_versions, read_parts

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def write(spark, base, table, rows):
    """Made-up rows: dicts of the columns that matter, the others null."""
    names = [f.name for f in spark.createDataFrame([], SCHEMAS[table]).schema]
    data = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(data, SCHEMAS[table]).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))


def sell(spark, base, number, issued, received, price, rep=1):
    write(spark, base, "invoices", [{"invoice_id": number, "doc_type": "FAC", "branch_id": 1, "rep_id": rep, "status": "issued",
                                     "issued_at": dt.datetime.fromisoformat(issued), "received_at": dt.datetime.fromisoformat(received)}])
    write(spark, base, "invoice_lines", [{"invoice_id": number, "line_no": 1, "qty": Decimal(1), "unit_price": Decimal(price), "tax_rate": Decimal(0)}])


def paid(spark, target):
    rows = read_parts(spark, os.path.join(target, "statements"), STATEMENT).collect()
    return sorted((r.statement_month.month, r.rep_id, r.sale_month.month, float(r.earned), float(r.amount)) for r in rows)


def test_late_sales_and_quotas_are_corrected_once(spark, tmp_path):
    base, target = str(tmp_path / "raw"), str(tmp_path / "pay")
    write(spark, base, "branches", [{"branch_id": 1, "tz": "UTC"}])
    write(spark, base, "quotas", [{"rep_id": 1, "month": JAN, "amount": Decimal(1000), "loaded_at": dt.datetime(2024, 12, 20)}])
    sell(spark, base, 1, "2025-01-05", "2025-01-05", "500")
    assert close_months(spark, base, target, JAN) == [JAN]
    assert paid(spark, target) == [(1, 1, 1, 2.5, 2.5)]
    before = complete_versions(spark, os.path.join(target, "statements"))

    sell(spark, base, 2, "2025-01-31", "2025-02-01", "500")                        # made in January, arrived in February
    write(spark, base, "quotas", [{"rep_id": 1, "month": JAN, "amount": Decimal(2000), "loaded_at": dt.datetime(2025, 3, 1)}])
    assert close_months(spark, base, target, JAN) == []
    assert close_months(spark, base, target, MAR) == [FEB, MAR]
    assert paid(spark, target) == [(1, 1, 1, 2.5, 2.5), (2, 1, 1, 10.0, 7.5), (3, 1, 1, 5.0, -5.0)]
    assert close_months(spark, base, target, MAR) == []
    after = complete_versions(spark, os.path.join(target, "statements"))
    assert len(after) == 3 and before.items() <= after.items()


def test_a_stopped_run_goes_on_where_it_was(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    close_months(spark, base, whole, dt.date(2025, 6, 1))
    for month in (2, 3, 6):
        close_months(spark, base, parts, dt.date(2025, month, 1))
    assert paid(spark, whole) == paid(spark, parts) != []


def test_commission_is_exact(spark):
    cases = [("100.005", "50", 1.00), ("-5", "10", 0), ("5", None, 0), ("5", "0", 0), ("30", "60", 0.15), ("1", "1", 0.01), ("0.5", "0.5", 0.01), ("0.49", "0.49", 0)]
    df = spark.createDataFrame([(Decimal(n), q and Decimal(q), float(w)) for n, q, w in cases], "net decimal(38,9), quota decimal(14,2), want double")
    assert all(float(r.got) == r.want for r in df.select(commission(F.col("net"), F.col("quota")).alias("got"), "want").collect())
