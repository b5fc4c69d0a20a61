"""Price elasticities against a regression with a column for each product and month."""

import datetime as dt
import random

import numpy as np
import pytest

from repdesk.plans.elasticity import monthly_prices, price_elasticity

LINE = "invoice_id bigint, line_no int, product_id bigint, qty decimal(12,3), unit_price decimal(12,2), discount_pct decimal(5,2), tax_rate decimal(4,2)"
INVOICE = "invoice_id bigint, doc_type string, branch_id int, account_id bigint, rep_id bigint, issued_at timestamp, received_at timestamp, status string"


def _tables(spark, sales, categories):
    """``sales``: (product, month from 1 to 12, units, price)."""
    from decimal import Decimal
    lines = [(i, 1, p, Decimal(f"{q:.3f}"), Decimal(f"{price:.2f}"), None, Decimal("0.19")) for i, (p, m, q, price) in enumerate(sales)]
    heads = [(i, "FAC", 1, 2, 3, at := dt.datetime(2025, m, 10), at, "issued") for i, (p, m, q, price) in enumerate(sales)]
    return spark.createDataFrame(heads, INVOICE), spark.createDataFrame(lines, LINE), spark.createDataFrame(list(categories.items()), "product_id bigint, category string")


def test_recovers_planted_elasticities(spark):
    rng = random.Random(1)
    sales, categories, planted = [], {}, {"tools": -1.5, "paint": -0.4}
    for p in range(40):
        categories[p] = "tools" if p % 2 else "paint"
        size = rng.uniform(50, 500)
        for m in rng.sample(range(1, 13), rng.randint(1, 12)):
            price = rng.uniform(5, 50)
            sales.append((p, m, 1000 * size * (1 + m / 10) * price ** planted[categories[p]], price))
    tables = _tables(spark, sales, categories)
    found = {r.category: r for r in price_elasticity(*tables).collect()}
    assert {c: r.elasticity for c, r in found.items()} == pytest.approx(planted, abs=1e-3)
    rows = monthly_prices(*tables).collect()
    for category, r in found.items():
        mine = [x for x in rows if x.category == category]
        products, months = sorted({x.product_id for x in mine}), sorted({x.month for x in mine})
        design = np.array([[x.price] + [x.product_id == p for p in products] + [x.month == m for m in months] for x in mine], dtype=float)
        plain = np.linalg.lstsq(design, np.array([x.units for x in mine]), rcond=None)[0][0]
        assert r.elasticity == pytest.approx(plain, rel=1e-7)
        assert (r.products, r.observations) == (len(products), len(mine))


def test_undetermined_categories(spark):
    """Prices that never change, or change for all products alike, or a single month say nothing."""
    sales = [(1, m, 10 + m, 9.99) for m in range(1, 6)] + [(2, m, 30 - m, 4.5) for m in range(1, 6)]
    sales += [(p, m, 5 * p + m, p * 2.0 ** m) for p in (3, 4) for m in range(1, 6)] + [(5, 1, 3, 7), (6, 1, 3, 8), (7, 1, 3, 0)]
    kinds = {1: "fixed", 2: "fixed", 3: "alike", 4: "alike", 5: "once", 6: "once", 7: "free"}
    found = {r.category: (r.products, r.observations, r.elasticity) for r in price_elasticity(*_tables(spark, sales, kinds)).collect()}
    assert found == {"fixed": (2, 10, None), "alike": (2, 10, None), "once": (2, 2, None)}
