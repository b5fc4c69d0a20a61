"""Business rules on small hand-built rows, including odd ones."""

import datetime as dt
import json
import math
import os
from itertools import combinations

from pyspark.sql import functions as F

from repdesk.plans import activities, approx, baskets, documents, fuzzy
from repdesk.sources.tables import SCHEMAS, Tables


def test_folio_gaps_runs_and_reuse(spark):
    rows = [(1, "FAC", "A", f) for f in [1, 2, 4, 5, 9, 9, 10, 13]] + [(1, "BOL", "B", f) for f in [7, 8]]
    inv = spark.createDataFrame(rows, "branch_id int, doc_type string, series string, folio bigint")
    got = sorted(tuple(r) for r in documents.folio_gaps(inv).collect())
    assert got == sorted([
        (1, "FAC", "A", "gap", 3, 3, 1), (1, "FAC", "A", "gap", 6, 8, 3),
        (1, "FAC", "A", "gap", 11, 12, 2), (1, "FAC", "A", "reused", 9, 9, 2)])


def test_notes_scan_counts(spark):
    # made-up notes with phone numbers and emails in several formats
    notes = [
        (1, "Contacto correcto: +56 9 1555 4347. ok", 1, 0),
        (2, "llamar al 2-345-6789 o escribir a ana.perez@correo.example", 1, 1),
        (3, "codigo 1234567890123 sin telefono", 0, 0),
        (4, "dos mails a@b.cl y c@d.com.", 0, 2),
        (5, "sin datos", 0, 0),
        (6, "   ", 0, 0),
        (7, "telefono (09) 3651-0458 y 12.34.56.78", 2, 0),
    ]
    rows = [(i, 5000, None, None, "call", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), None, "ok", None, n)
            for i, n, _, _ in notes]
    df = spark.createDataFrame(rows, SCHEMAS["activities"])
    got = {r["activity_id"]: (r["phones"], r["emails"]) for r in activities.notes_personal_data_scan(df).collect()}
    want = {i: (p, e) for i, _, p, e in notes if p or e}
    assert got == want


def test_stratified_sample_sizes(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    s = documents.stratified_invoice_sample(t.invoices).collect()
    issued = t.invoices.filter(F.col("status") == "issued")
    n = {r["branch_id"]: r["count"] for r in issued.groupBy("branch_id").count().collect()}
    per = {}
    for r in s:
        per[r["branch_id"]] = per.get(r["branch_id"], 0) + 1
    assert per == {b: math.ceil(0.01 * c) for b, c in n.items()}
    ids = {r["invoice_id"] for r in s}
    assert len(ids) == len(s)
    assert issued.filter(F.col("invoice_id").isin(list(ids))).count() == len(s)
    other = documents.stratified_invoice_sample(t.invoices, seed=99).collect()
    assert {r["invoice_id"] for r in other} != ids


def _exact_lines(spark, base):
    t = Tables(spark, base)
    from repdesk.plans.common import SALE_TYPES, sales_lines
    return t, sales_lines(t.invoices, t.invoice_lines, F.col("doc_type").isin(*SALE_TYPES))


def test_approx_distinct_buyers_error_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t, s = _exact_lines(spark, base)
    exact = (s.filter((F.col("qty") > 0) & F.col("product_id").isNotNull() & F.col("account_id").isNotNull()
                      & (F.col("account_id") != 1))
             .groupBy("product_id", F.trunc(F.to_date("issued_at"), "month").alias("month"))
             .agg(F.countDistinct("account_id").alias("exact")))
    est = approx.approx_distinct_buyers(t.invoices, t.invoice_lines)
    rows = est.join(exact, ["product_id", "month"], "full").collect()
    assert all(r["buyers"] is not None and r["exact"] is not None for r in rows)
    within5 = sum(abs(r["buyers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert within5 >= 0.95 * len(rows)
    assert all(abs(r["buyers"] - r["exact"]) <= max(0.10 * r["exact"], 2) for r in rows)


def test_approx_percentiles_rank_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t, s = _exact_lines(spark, base)
    vals = {}
    for r in s.groupBy("invoice_id", "branch_id").agg(F.sum("net").alias("v")).collect():
        vals.setdefault(r["branch_id"], []).append(float(r["v"]))
    for r in approx.approx_ticket_percentiles(t.invoices, t.invoice_lines).collect():
        v = sorted(vals[r["branch_id"]])
        n = len(v)
        assert r["documents"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] - 1e-6 <= got <= v[hi - 1] + 1e-6


def test_frequent_category_sets_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    got = {tuple(r["categories"]): r["baskets"] for r in
           baskets.frequent_category_sets(t.invoices, t.invoice_lines, t.products).collect()}
    from repdesk.plans.common import SALE_TYPES, sales_lines
    prods = {r["product_id"]: r["category"] for r in t.products.collect() if r["product_id"] != 100000}
    bask = {}
    for r in sales_lines(t.invoices, t.invoice_lines, F.col("doc_type").isin(*SALE_TYPES)).collect():
        if r["qty"] > 0 and r["product_id"] in prods:
            bask.setdefault(r["invoice_id"], set()).add(prods[r["product_id"]])
    n = len(bask)
    counts = {}
    for cats in bask.values():
        cs = sorted(cats)
        for k in range(1, len(cs) + 1):
            for sub in combinations(cs, k):
                counts[sub] = counts.get(sub, 0) + 1
    want = {s: c for s, c in counts.items() if 100 * c >= n}
    assert got == want


def test_frequent_category_sets_of_many_baskets(spark):
    n = 220_000    # times the scaled support this is beyond 32 bits
    ids = spark.range(n).withColumnRenamed("id", "invoice_id")
    heads = ids.selectExpr("invoice_id", "'FAC' doc_type", "1 branch_id", "2L account_id", "3L rep_id",
                           "timestamp_seconds(0) issued_at", "timestamp_seconds(0) received_at", "'issued' status")
    lines = ids.selectExpr("invoice_id", "1 line_no", "if(invoice_id < 2200, 2L, if(invoice_id < 4399, 3L, 1L)) product_id", "1.000 qty",
                           "2.00 unit_price", "0.00 discount_pct", "0.19 tax_rate")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_id bigint, category string")
    got = {tuple(r.categories): r.baskets for r in baskets.frequent_category_sets(heads, lines, products).collect()}
    assert got == {("a",): n - 4399, ("b",): 2200}


def test_lead_payload_odd_values(spark):
    from repdesk.plans import leads
    t0 = dt.datetime(2025, 1, 1)
    # made-up payloads: an overlong epoch, an email written with " at ", a
    # numeric phone, a cut-off object and a JSON array
    rows = [("u1", t0, "web", None, '{"email": "A@B.cl", "submitted_at": "99999999999999999999999"}'),
            ("u2", t0, "web", None, '{"email": "x at y.cl", "phone": "12", "submitted_at": "soon"}'),
            ("u3", t0, "web", None, '{"email": " ok@x.cl ", "phone": 56912345678, "submitted_at": 1735689600}'),
            ("u4", t0, "web", None, '{"email": "a@b@c.cl", "phone": "+56 9 1234 5678"'),
            ("u5", t0, "web", None, '[]'), ("u5", t0, "web", None, '[]')]
    df = spark.createDataFrame(rows, SCHEMAS["leads"])
    got = {r["lead_uid"]: (r["email"], r["phone"], r["submitted_at"], r["reject"])
           for r in leads.parsed_leads(df).collect()}
    assert got == {
        "u1": ("a@b.cl", None, None, None),
        "u2": (None, None, None, "no_contact"),
        "u3": ("ok@x.cl", "56912345678", dt.datetime(2025, 1, 1), None),
        "u4": (None, None, None, "bad_json"),
        "u5": (None, None, None, "bad_json"),
    }


def test_notes_about_erased_leads_go(spark, data_root):
    """Only notes of erased leads are gone; every activity row is still there."""
    from repdesk.plans import consent
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    erased = consent.refused_leads(t.leads)
    after = consent.without_notes(t.activities, erased)
    gone = {r.lead_uid for r in erased.filter("erased").select("lead_uid").collect()}
    want = [(r.activity_id, None if r.lead_uid in gone else r.notes) for r in t.activities.select("activity_id", "lead_uid", "notes").collect()]
    key = lambda x: (x[0], x[1] or "")
    assert sorted(((r.activity_id, r.notes) for r in after.collect()), key=key) == sorted(want, key=key)
    assert gone and erased.filter("NOT erased").count() > 0


def test_documents_move_to_the_merged_customer(spark):
    """Documents keep their rows and take the customer's id; one without an account has none."""
    from repdesk.plans import merging
    accounts = spark.createDataFrame([(1, "1-9"), (2, "1-9"), (3, "12.3-k"), (4, " 123K"), (5, "--")], "account_id bigint, tax_id string")
    found = merging.customer_map(accounts)
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (4, 3), (5, 5)}
    docs = spark.createDataFrame([(10, 4), (11, 3), (12, None), (13, 99)], "invoice_id bigint, account_id bigint")
    assert sorted(map(tuple, merging.by_customer(docs, found).collect())) == [(10, 3), (11, 3), (12, None), (13, None)]


def test_fuzzy_match_keeps_common_names(spark):
    """A name held by 80 accounts still matches all of them; equal emails and other names don't. Made-up people."""
    def lead(uid, name, email, phone):
        return uid, dt.datetime(2026, 1, 1), "web", None, json.dumps({"name": name, "email": email, "phone": phone})

    leads = spark.createDataFrame([lead("a", "PÉREZ Ana", "ana@x.example", "+56 9 1234 5678"), lead("b", "Otra Persona", "b@x.example", None)],
                                  "lead_uid string, received_at timestamp, source string, campaign_code string, payload string")
    people = [(k, "Ana Perez", None, None) for k in range(10, 90)] + [
        (1, "Ana Peres", None, "912345678"), (2, "Ana Perez", "ANA@x.example", None), (3, "Quite Different", None, "912345678")]
    accounts = spark.createDataFrame(people, "account_id bigint, legal_name string, email string, phone string")
    found = {r.account_id: r for r in fuzzy.account_fuzzy_match(leads, accounts).collect()}
    assert set(found) == {1, *range(10, 90)}
    assert found[1].same_phone and math.isclose(found[1].name_similarity, 8 / 9)


def test_fuzzy_pairs_are_judged_where_they_are_formed(spark, data_root, capsys):
    """Pairs outnumber leads and accounts by far, so nothing may join or shuffle them again; those with several common keys come once."""
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    pairs = fuzzy.account_fuzzy_match(t.leads, t.accounts)
    capsys.readouterr()
    pairs.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Exchange" not in plan.partition("Join")[0]
    assert pairs.count() == pairs.select("lead_uid", "account_id").distinct().count() > 0


def test_top_products_are_the_most_sold(spark, data_root):
    from repdesk.plans.common import SALE_TYPES
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    month = {r.invoice_id: r.issued_at.date().replace(day=1) for r in t.invoices.filter("status = 'issued'").collect() if r.doc_type in SALE_TYPES}
    sold = {}
    for i, _, p in {(r.invoice_id, r.line_no, r.product_id) for r in t.invoice_lines.collect()}:
        if i in month and p is not None:
            sold[month[i], p] = sold.get((month[i], p), 0) + 1
    want = set()
    for m in {m for m, _ in sold}:
        want |= {(m, p, n) for n, p in sorted(((n, p) for (x, p), n in sold.items() if x == m), key=lambda c: (-c[0], c[1]))[:20]}
    assert {tuple(r) for r in approx.approx_top_products(t.invoices, t.invoice_lines).collect()} == want
