"""Column functions on hand-built values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from repdesk.functions import money, text, timeutil


def test_line_net_and_half_up(spark):
    rows = [(Decimal("2.000"), Decimal("1.17"), Decimal("50.00")),   # 1.17 exactly
            (Decimal("-1.500"), Decimal("3.13"), None),              # credit note, no discount
            (Decimal("0.333"), Decimal("10.05"), Decimal("12.50"))]
    df = spark.createDataFrame(rows, "qty decimal(12,3), unit_price decimal(12,2), discount_pct decimal(5,2)")
    got = [r[0] for r in df.select(money.line_net()).collect()]
    assert got == [Decimal("1.170000000"), Decimal("-4.695000000"), Decimal("2.928318750")]
    cents = [r[0] for r in df.select(money.cents(money.line_net())).collect()]
    assert cents == [Decimal("1.17"), Decimal("-4.70"), Decimal("2.93")]   # half away from zero


def test_ratios(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(money.count_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.1250"), None, Decimal("0.6667")]
    d = spark.createDataFrame([(Decimal("342204.93"), Decimal("18.00"))], "n decimal(18,2), q decimal(18,2)")
    assert d.select(money.ratio(F.col("n"), F.col("q"), 2, "decimal(18,2)")).first()[0] == Decimal("19011.39")


def test_contact_normalization(spark):
    # made-up contact values in the styles found in the raw tables
    rows = [(" Ana.Perez@Correo.CL ", "12.345.678-k", "  Ferretería   El  Sol  "),
            ("juan at correo.cl", " 12345678 - K ", "X"),
            ("a@b@c.cl", "12345678K", None),
            ("", None, "  ")]
    df = spark.createDataFrame(rows, "email string, tax string, name string")
    got = df.select(text.norm_email(F.col("email")), text.norm_tax_id(F.col("tax")),
                    text.collapse_blanks(F.col("name"))).collect()
    assert [tuple(r) for r in got] == [("ana.perez@correo.cl", "12345678K", "Ferretería El Sol"),
                                       (None, "12345678K", "X"), (None, "12345678K", None),
                                       (None, None, "")]


def test_local_calendar_across_dst(spark):
    # Santiago left daylight time on 2025-04-06 (UTC-3 -> UTC-4)
    rows = [(dt.datetime(2025, 4, 6, 3, 30), "America/Santiago"),
            (dt.datetime(2025, 4, 6, 2, 30), "America/Santiago"),
            (dt.datetime(2025, 1, 1, 4, 0), "America/Lima")]
    df = spark.createDataFrame(rows, "ts timestamp, tz string")
    got = df.select(timeutil.local_date("ts", "tz"), F.hour(timeutil.local_wall_clock("ts", "tz")),
                    timeutil.iso_weekday(timeutil.local_date("ts", "tz"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 4, 5), 23, 6), (dt.date(2025, 4, 5), 23, 6),
                                       (dt.date(2024, 12, 31), 23, 2)]
