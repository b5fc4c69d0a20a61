"""Model jobs: quality floors on held-out rows and the laws of a converged k-means."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from repdesk.plans import models
from repdesk.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def _auc(df):
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(df)


def test_kmeans_laws(spark, t):
    out = models.account_kmeans_segments(t.invoices, t.invoice_lines).cache()
    rows = out.collect()
    assert len({r["cluster"] for r in rows}) == 5
    centers = {r["cluster"]: (r["c1"], r["c2"], r["c3"]) for r in rows}
    # recompute the standardized features and check mean and nearest-center laws
    from repdesk.plans.customers import rfm_base
    import math
    b = rfm_base(t.invoices, t.invoice_lines).collect()
    feats = {r["account_id"]: (float(r["recency_days"]), math.log1p(r["frequency"]),
                               math.log1p(max(float(r["monetary"]), 0.0))) for r in b}
    n = len(feats)
    means = [sum(v[i] for v in feats.values()) / n for i in range(3)]
    stds = [math.sqrt(sum((v[i] - means[i]) ** 2 for v in feats.values()) / n) or 1.0 for i in range(3)]
    x = {a: tuple((v[i] - means[i]) / stds[i] for i in range(3)) for a, v in feats.items()}
    assert {r["account_id"] for r in rows} == set(x)
    sums = {}
    for r in rows:
        s = sums.setdefault(r["cluster"], [0.0, 0.0, 0.0, 0])
        for i in range(3):
            s[i] += x[r["account_id"]][i]
        s[3] += 1
    for c, s in sums.items():
        for i in range(3):
            assert abs(s[i] / s[3] - centers[c][i]) < 1e-6
    for r in rows:
        p = x[r["account_id"]]
        d = {c: sum((p[i] - ctr[i]) ** 2 for i in range(3)) for c, ctr in centers.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


def test_call_reach_auc(spark, t):
    p = models.call_reach_model(t.activities, t.accounts, t.reps, t.branches)
    f = models.call_features(t.activities, t.accounts, t.reps, t.branches).select("activity_id", "label")
    j = p.join(f, "activity_id").select(F.col("p_reached").alias("p"), F.col("label").cast("double"))
    assert p.filter((F.col("p_reached") < 0) | (F.col("p_reached") > 1)).count() == 0
    assert _auc(j) >= 0.60


def test_churn_auc(spark, t):
    p = models.churn_risk_model(t.invoices, t.invoice_lines, t.activities, t.accounts)
    j = p.join(models.churn_labels(t.invoices), "account_id").select(
        F.col("p_churn").alias("p"), F.col("label").cast("double"))
    assert j.count() == p.count()
    assert _auc(j) >= 0.65


def test_forecast_shape(spark, t):
    f = models.branch_sales_forecast(t.invoices, t.invoice_lines, t.branches).collect()
    assert len(f) == 3 * t.branches.count()
    assert all(r["lower"] <= r["forecast_net"] <= r["upper"] for r in f)


def test_recommendations_shape(spark, t):
    r = models.product_recommendations(t.invoices, t.invoice_lines, t.products, t.accounts)
    per = r.groupBy("account_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"))
    assert per.filter((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    assert r.filter(F.col("product_id") == 100000).count() == 0
    active = (t.invoices.filter("status = 'issued' AND doc_type IN ('FAC', 'BOL') AND account_id <> 1 AND issued_at >= '2026-04-02' AND issued_at < '2026-07-01'")
              .select("account_id").distinct())
    assert active.join(per, "account_id", "left_anti").count() == 0


def hits(spark, recommended, invoices, lines, since):
    later = (invoices.filter("status = 'issued' AND doc_type IN ('FAC', 'BOL')").filter(F.col("issued_at") >= F.lit(since))
             .join(lines.filter("qty > 0"), "invoice_id").select("account_id", "product_id").distinct())
    return recommended.join(later, ["account_id", "product_id"]).count()


def most_sold_to_all(recommended, invoices, lines, products, before):
    """The plain alternative: everybody is offered the ten products sold most often."""
    top = (invoices.filter("status = 'issued' AND doc_type IN ('FAC', 'BOL') AND account_id <> 1").filter(F.col("issued_at") < F.lit(before))
           .join(lines.filter("qty > 0 AND product_id <> 100000"), "invoice_id").join(products.filter("is_active"), "product_id")
           .select("product_id", "invoice_id").distinct().groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10).select("product_id"))
    return recommended.select("account_id").distinct().join(top)


def test_recommendations_keep_up_with_the_most_sold_products(spark, data_root):
    """Customers in the tables buy whatever is popular, so no history can do much better."""
    t, cut = Tables(spark, os.path.join(data_root, "sf0.1")), dt.datetime(2026, 4, 1)
    r = models.product_recommendations(t.invoices, t.invoice_lines, t.products, t.accounts, cut).cache()
    plain = most_sold_to_all(r, t.invoices, t.invoice_lines, t.products, cut)
    assert hits(spark, r, t.invoices, t.invoice_lines, cut) >= 0.98 * hits(spark, plain, t.invoices, t.invoice_lines, cut)


def test_recommendations_use_tastes(spark, t):
    """Made-up customers who each buy from one of twenty small ranges of products."""
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    heads, rows = [], []
    for i in range(3000):
        account = 2 + i % 300
        heads.append((i, "FAC", 1, account, start + dt.timedelta(hours=i), "issued"))
        rows += [(i, k, 1000 + 4 * (account % 20) + rng.randrange(4) if k else 5000 + rng.randrange(30)) for k in range(3)]
    invoices = spark.createDataFrame(heads, "invoice_id long, doc_type string, branch_id int, account_id long, issued_at timestamp, status string").select(
        "*", F.lit(None).cast("long").alias("rep_id"), F.col("issued_at").alias("received_at"))
    lines = spark.createDataFrame(rows, "invoice_id long, line_no int, product_id long").select(
        "*", *(F.lit(v).cast(d).alias(c) for c, v, d in (("qty", 1, "decimal(12,3)"), ("unit_price", 1, "decimal(12,2)"), ("discount_pct", 0, "decimal(5,2)"), ("tax_rate", 0, "decimal(4,2)"))))
    products = lines.select("product_id").distinct().withColumn("is_active", F.lit(True))
    cut = start + dt.timedelta(hours=2400)
    r = models.product_recommendations(invoices, lines, products, t.accounts, cut).cache()
    plain = most_sold_to_all(r, invoices, lines, products, cut)
    assert hits(spark, r, invoices, lines, cut) > 1.1 * hits(spark, plain, invoices, lines, cut)


def test_corrections_count_from_the_day_they_are_logged(spark, t):
    """Made-up calls of one rep: the first is corrected to a reached contact after the second call."""
    rows = [(1, "2026-01-01 10:00:00", "2026-01-01 10:05:00", "no_answer"), (1, "2026-01-01 10:00:00", "2026-01-05 09:00:00", "interested"),
            (2, "2026-01-03 10:00:00", "2026-01-03 10:05:00", "no_answer"), (3, "2026-01-07 10:00:00", "2026-01-07 10:05:00", "no_answer")]
    acts = spark.createDataFrame(rows, "activity_id long, at string, logged string, outcome string").select(
        "activity_id", F.lit(1).cast("long").alias("rep_id"), F.lit(7).cast("long").alias("account_id"), F.lit("call").alias("channel"),
        F.to_timestamp("at").alias("occurred_at"), F.to_timestamp("logged").alias("logged_at"), "outcome")
    f = {r["activity_id"]: r for r in models.call_features(acts, t.accounts, t.reps, t.branches).collect()}
    assert [(f[i]["acc_n"], f[i]["acc_rate"], f[i]["acc_gap"]) for i in (1, 2, 3)] == [(0, 1 / 2, 9999), (1, 1 / 3, 2), (2, 2 / 4, 4)]
    assert f[3]["rep_rate"] == 2 / 4 and f[1]["label"] == 1


def test_lead_history_includes_last_purchase_day(spark, t):
    """A made-up lead five days after its account's only purchase, and one on the day of the purchase."""
    leads = spark.createDataFrame([("a", "2026-02-06 10:00:00"), ("b", "2026-02-01 10:00:00")], "lead_uid string, at string").select(
        "lead_uid", F.to_timestamp("at").alias("received_at"), F.lit("web").alias("source"), F.lit(None).cast("string").alias("campaign_code"),
        F.lit('{"email": "someone@example.com"}').alias("payload"))
    accounts = t.accounts.limit(1).withColumn("account_id", F.lit(9).cast("long")).withColumn("email", F.lit("someone@example.com"))
    bought = (t.invoices.filter("status = 'issued' AND doc_type = 'FAC'").limit(1).withColumn("account_id", F.lit(9).cast("long"))
              .withColumn("issued_at", F.to_timestamp(F.lit("2026-02-01 09:00:00"))))
    f = {r["lead_uid"]: r for r in models.lead_features(leads, accounts, bought, t.activities).collect()}
    assert (f["a"]["prior_buys"], f["a"]["buy_gap"]) == (1, 5)
    assert (f["b"]["prior_buys"], f["b"]["buy_gap"]) == (0, 9999)
