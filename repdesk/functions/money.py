"""Exact money arithmetic on decimal columns.

Line amounts are computed in decimal with enough scale that no rounding
happens before the final sum; results are rounded half-up once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(10,4)"

# Intermediate type of one line amount: qty (3 dp) * price (2 dp) *
# percent factor (2 dp) * 0.01 (2 dp) = 9 dp, 21 integer digits.
LINE_AMOUNT = "decimal(30,9)"


def line_net(qty: str | Column = "qty", unit_price: str | Column = "unit_price",
             discount_pct: str | Column = "discount_pct") -> Column:
    """qty * unit_price * (1 - coalesce(discount_pct, 0) / 100), exact, tax excluded."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    keep = F.lit(100).cast("decimal(3,0)") - F.coalesce(d.cast("decimal(5,2)"),
                                                         F.lit(0).cast("decimal(5,2)"))
    return (q * p * keep * F.lit(0.01).cast("decimal(3,2)")).cast(LINE_AMOUNT)


def effective_price(unit_price: str | Column = "unit_price",
                    discount_pct: str | Column = "discount_pct") -> Column:
    """Charged unit price after the line discount, exact."""
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    keep = F.lit(100).cast("decimal(3,0)") - F.coalesce(d.cast("decimal(5,2)"),
                                                         F.lit(0).cast("decimal(5,2)"))
    return (p * keep * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(20,6)")


def half_up(col: Column, scale: int = 2, dtype: str = MONEY) -> Column:
    """Round half away from zero to ``scale`` places and cast to ``dtype``."""
    return F.round(col, scale).cast(dtype)


def cents(col: Column) -> Column:
    return half_up(col, 2, MONEY)


def ratio(num: Column, den: Column, scale: int = 4, dtype: str = RATE) -> Column:
    """num / den rounded half-up, null when den is null or 0.

    Both sides are cast to decimal(24,9), so Spark keeps 14 places in the
    quotient before the single rounding step.
    """
    q = F.try_divide(num.cast("decimal(24,9)"), den.cast("decimal(24,9)"))
    return F.when(den != 0, F.round(q, scale)).cast(dtype)


def count_ratio(num: Column, den: Column, scale: int = 4, dtype: str = RATE) -> Column:
    """Ratio of two counts, rounded half-up; null when den is 0."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.when(den != 0, F.round(q, scale)).cast(dtype)
