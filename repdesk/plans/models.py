"""Predictive jobs on pyspark.ml: behavior segments (k-means), call reach,
churn risk and lead conversion scores (gradient-boosted trees), branch
sales forecasts (per-branch trend regression) and product
recommendations (most sold products and those related to a customer's own).

Features are built so that nothing after the moment being scored leaks
in: history features come from per-day aggregates of strictly earlier
days, joined by (key, day), which also keeps each key's history out of a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.text import is_reached, norm_outcome
from repdesk.functions.timeutil import local_wall_clock, ts_literal
from repdesk.plans.common import (DELIVERY_PRODUCT, SALE_TYPES, WALK_IN_ACCOUNT, customer_purchases, document_totals,
                                  dim, latest_activities, sales_lines)
from repdesk.plans.baskets import PRODUCT_BROADCAST_ROWS, bought_together
from repdesk.plans.customers import AS_OF, rfm_base
from repdesk.plans.leads import account_emails, lead_ingest
from repdesk.operators.asof import next_event_within
from repdesk.operators.dedupe import cluster_rows
from repdesk.operators.joins import bounded_broadcast
from repdesk.session import checkpoint_dir, materialize
from repdesk.sources.tables import Tables

DAY_US = 86_400_000_000


def _ts(d: dt.datetime | dt.date) -> F.Column:
    return ts_literal(d.strftime("%Y-%m-%d %H:%M:%S") if isinstance(d, dt.datetime)
                      else d.strftime("%Y-%m-%d 00:00:00"))


def _p1(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- k-means segments

def account_kmeans_segments(invoices, lines, k: int = 5, seed: int = 11) -> DataFrame:
    """Five behavior segments from standardized recency, log frequency, log value.

    Spark's k-means (k-means|| start, Lloyd steps) gives the clustering;
    further Lloyd rounds then run until no account changes cluster, so each
    center is exactly its members' mean and each account sits at its nearest
    center.
    """
    checkpoint_dir(invoices.sparkSession)
    b = rfm_base(invoices, lines)
    raw = b.select("account_id", F.col("recency_days").cast("double").alias("x1"),
                   F.log1p(F.col("frequency").cast("double")).alias("x2"),
                   F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("x3"))
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("x1", "x2", "x3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("x1", "x2", "x3")]).first()
    cols = []
    for c in ("x1", "x2", "x3"):
        s = stats[f"s{c}"] or 1.0
        cols.append(((F.col(c) - F.lit(stats[f"m{c}"])) / F.lit(s if s > 0 else 1.0)).alias(c))
    x = raw.select("account_id", *cols).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(x)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]

    def assign(df, ctrs):
        d = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(("x1", "x2", "x3"), ctr)) for ctr in ctrs]
        best = F.lit(0)
        best_d = d[0]
        for i in range(1, len(d)):
            best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, d[i])
        return df.withColumn("cluster", best.cast("int"))

    cur = assign(x, centers).checkpoint(eager=True)
    while True:
        means = {r["cluster"]: [r["c1"], r["c2"], r["c3"]] for r in
                 cur.groupBy("cluster").agg(F.avg("x1").alias("c1"), F.avg("x2").alias("c2"),
                                            F.avg("x3").alias("c3")).collect()}
        centers = [means.get(i, centers[i]) for i in range(k)]
        nxt = assign(x, centers).checkpoint(eager=True)
        moved = (nxt.join(cur.select("account_id", F.col("cluster").alias("_old")), "account_id")
                 .filter(F.col("cluster") != F.col("_old")))
        cur = nxt
        if moved.isEmpty():
            break
    final = {r["cluster"]: r for r in cur.groupBy("cluster").agg(
        F.avg("x1").alias("c1"), F.avg("x2").alias("c2"), F.avg("x3").alias("c3")).collect()}
    c1 = F.lit(None).cast("double")
    c2, c3 = c1, c1
    for i, r in final.items():
        c1 = F.when(F.col("cluster") == i, F.lit(r["c1"])).otherwise(c1)
        c2 = F.when(F.col("cluster") == i, F.lit(r["c2"])).otherwise(c2)
        c3 = F.when(F.col("cluster") == i, F.lit(r["c3"])).otherwise(c3)
    return cur.select("account_id", "cluster", c1.alias("c1"), c2.alias("c2"), c3.alias("c3"))


def account_kmeans_segments_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return account_kmeans_segments(t.invoices, t.invoice_lines)


# ---------------------------------------------------------------- call reach

def call_reports(activities: DataFrame) -> DataFrame:
    """What became known about calls on each day: ``n`` new calls, ``k`` more that reached the customer.

    A correction counts from the day it was logged, as a change of what the
    report before it said.
    """
    w = Window.partitionBy("activity_id").orderBy("logged_at")
    hit = F.coalesce(is_reached(norm_outcome("outcome")), F.lit(False)).cast("int")
    return (activities.filter(F.col("channel") == "call").dropDuplicates(["activity_id", "logged_at"])
            .withColumn("_hit", hit).withColumn("_before", F.lag("_hit").over(w))
            .select("rep_id", "account_id", F.to_date("logged_at").alias("day"),
                    F.col("_before").isNull().cast("int").alias("n"),
                    (F.col("_hit") - F.coalesce("_before", F.lit(0))).alias("k")))


def _known_before(reports: DataFrame, calls: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per (key, day with a call): sums of the reports of strictly earlier days, and the last such day."""
    asked = calls.select(key, "day", F.lit(0).alias("n"), F.lit(0).alias("k"))
    daily = (reports.select(key, "day", "n", "k").unionByName(asked).filter(F.col(key).isNotNull())
             .groupBy(key, "day").agg(F.sum("n").alias("_n"), F.sum("k").alias("_k")))
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "day",
                        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"{prefix}_n"),
                        F.coalesce(F.sum("_k").over(w), F.lit(0)).alias(f"{prefix}_k"),
                        F.max(F.when(F.col("_n") > 0, F.col("day"))).over(w).alias(f"{prefix}_last"))


def call_features(activities, accounts, reps, branches) -> DataFrame:
    """Calls with their outcome as ``label`` and features known on the day before each call."""
    r = dim(reps.select("rep_id", "branch_id"), "reps")
    b = dim(branches.select("branch_id", "tz"), "branches")
    calls = (latest_activities(activities).filter(F.col("channel") == "call")
             .join(r, "rep_id", "left").join(b, "branch_id", "left")
             .withColumn("_local", local_wall_clock("occurred_at", F.coalesce(F.col("tz"), F.lit("UTC"))))
             .withColumn("day", F.to_date("occurred_at"))
             .withColumn("label", is_reached(F.col("outcome")).cast("int")))
    acc = accounts.select("account_id", F.coalesce("segment", F.lit("unknown")).alias("segment"))
    reports = call_reports(activities)
    # prospects have no account: they stay out of the joins on it, where they would share one key
    customers = (calls.filter(F.col("account_id").isNotNull()).join(acc, "account_id", "left")
                 .join(_known_before(reports, calls, "account_id", "acc"), ["account_id", "day"], "left"))
    f = (customers.unionByName(calls.filter(F.col("account_id").isNull()), allowMissingColumns=True)
         .join(_known_before(reports, calls, "rep_id", "rep"), ["rep_id", "day"], "left"))
    return f.select(
        "activity_id", "occurred_at", "label",
        F.hour("_local").cast("double").alias("hour"),
        F.hour("occurred_at").cast("double").alias("utc_hour"),
        F.minute("occurred_at").cast("double").alias("minute"),
        F.weekday("_local").cast("double").alias("weekday"),
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.coalesce("rep_n", F.lit(0)).cast("double").alias("rep_n"),
        ((F.coalesce("rep_k", F.lit(0)) + 1) / (F.coalesce("rep_n", F.lit(0)) + 2)).alias("rep_rate"),
        F.coalesce("acc_n", F.lit(0)).cast("double").alias("acc_n"),
        ((F.coalesce("acc_k", F.lit(0)) + 1) / (F.coalesce("acc_n", F.lit(0)) + 2)).alias("acc_rate"),
        F.coalesce(F.datediff("day", "acc_last"), F.lit(9999)).cast("double").alias("acc_gap"),
        F.col("account_id").isNull().cast("double").alias("prospect"))


CALL_NUMERIC = ["hour", "utc_hour", "weekday", "rep_n", "rep_rate", "acc_n", "acc_rate", "acc_gap", "prospect"]


def _gbt(categorical: list[str], numeric: list[str], seed: int = 5) -> Pipeline:
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in categorical],
                                  outputCol="features"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5,
                                seed=seed, maxBins=64))
    return Pipeline(stages=stages)


def call_reach_model(activities, accounts, reps, branches,
                     cutoff: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    checkpoint_dir(activities.sparkSession)
    f = call_features(activities, accounts, reps, branches).checkpoint(eager=True)
    train = f.filter(F.col("occurred_at") < _ts(cutoff))
    score = f.filter(F.col("occurred_at") >= _ts(cutoff))
    model = _gbt(["segment"], CALL_NUMERIC).fit(train)
    return model.transform(score).select("activity_id", _p1().alias("p_reached"))


def call_reach_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return call_reach_model(t.activities, t.accounts, t.reps, t.branches)


# ---------------------------------------------------------------- churn risk

def churn_inputs(invoices, lines, activities) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frames shared by every cut-off: purchases, document nets and contacts."""
    buys = customer_purchases(invoices).select("account_id", "issued_at")
    nets = (document_totals(sales_lines(invoices, lines, F.col("account_id").isNotNull()))
            .select("account_id", "issued_at", F.col("net").cast("double").alias("net")))
    acts = (latest_activities(activities).filter(F.col("account_id").isNotNull())
            .select("account_id", "occurred_at", "outcome"))
    return buys.persist(), nets.persist(), acts.persist()


def churn_features(inputs, accounts, cutoff: dt.datetime, horizon_days: int = 90) -> DataFrame:
    """Customers buying in the year before ``cutoff``, features from before it, and the label
    'no purchase in [cutoff, cutoff + horizon)'."""
    buys, nets, acts_all = inputs
    lo = cutoff.replace(year=cutoff.year - 1)
    before = buys.filter(F.col("issued_at") < _ts(cutoff))
    cust = before.filter(F.col("issued_at") >= _ts(lo)).select("account_id").distinct()
    c_us = F.unix_micros(_ts(cutoff))
    age = (c_us - F.unix_micros("issued_at")) / F.lit(float(DAY_US))
    hist = before.groupBy("account_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("first_age"), F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(age < 90, 1)).alias("n90"), F.count(F.when(age < 180, 1)).alias("n180"),
        F.count(F.when(age < 365, 1)).alias("n365"))
    net = (nets.filter(F.col("issued_at") < _ts(cutoff)).groupBy("account_id")
           .agg(F.sum("net").alias("value"), F.sum(F.when(age < 90, F.col("net"))).alias("value90")))
    acts = (acts_all.filter((F.col("occurred_at") < _ts(cutoff))
                            & (F.col("occurred_at") >= _ts(cutoff - dt.timedelta(days=90))))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("contacts90"),
                                       F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales90")))
    later = (buys.filter((F.col("issued_at") >= _ts(cutoff))
                         & (F.col("issued_at") < _ts(cutoff + dt.timedelta(days=horizon_days))))
             .select("account_id").distinct().withColumn("_bought", F.lit(1)))
    seg = accounts.select("account_id", F.coalesce("segment", F.lit("unknown")).alias("segment"))
    f = (cust.join(hist, "account_id").join(net, "account_id", "left").join(acts, "account_id", "left")
         .join(later, "account_id", "left").join(seg, "account_id", "left"))
    return f.select("account_id", F.coalesce("segment", F.lit("unknown")).alias("segment"),
                    "recency", "first_age", *[F.col(c).cast("double").alias(c) for c in ("n_all", "n90", "n180", "n365")],
                    F.coalesce("value", F.lit(0.0)).alias("value"), F.coalesce("value90", F.lit(0.0)).alias("value90"),
                    F.coalesce("contacts90", F.lit(0)).cast("double").alias("contacts90"),
                    F.coalesce("sales90", F.lit(0)).cast("double").alias("sales90"),
                    F.col("_bought").isNull().cast("int").alias("label"))


CHURN_NUMERIC = ["recency", "first_age", "n_all", "n90", "n180", "n365", "value", "value90",
                 "contacts90", "sales90"]


def churn_risk_model(invoices, lines, activities, accounts,
                     cutoff: dt.datetime = dt.datetime(2026, 1, 1),
                     train_cutoffs: tuple[dt.datetime, ...] = (dt.datetime(2025, 7, 1),
                                                                dt.datetime(2025, 10, 1))) -> DataFrame:
    """Risk of no purchase in the quarter after ``cutoff``; trained on earlier cut-offs
    built the same way, whose outcome quarters lie before ``cutoff``."""
    inputs = churn_inputs(invoices, lines, activities)
    train = None
    for c in train_cutoffs:
        part = churn_features(inputs, accounts, c)
        train = part if train is None else train.unionByName(part)
    checkpoint_dir(invoices.sparkSession)
    model = _gbt(["segment"], CHURN_NUMERIC).fit(train.checkpoint(eager=True))
    score = churn_features(inputs, accounts, cutoff).drop("label") \
        .withColumn("label", F.lit(0))
    out = model.transform(score).select("account_id", _p1().alias("p_churn")).checkpoint(eager=True)
    for df in inputs:
        df.unpersist()
    return out


def churn_risk_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return churn_risk_model(t.invoices, t.invoice_lines, t.activities, t.accounts)


def churn_labels(invoices, cutoff: dt.datetime = dt.datetime(2026, 1, 1), horizon_days: int = 90) -> DataFrame:
    """The observed outcome for the scored customers (for evaluation)."""
    buys = customer_purchases(invoices)
    cust = (buys.filter((F.col("issued_at") >= _ts(cutoff.replace(year=cutoff.year - 1)))
                        & (F.col("issued_at") < _ts(cutoff))).select("account_id").distinct())
    later = (buys.filter((F.col("issued_at") >= _ts(cutoff))
                         & (F.col("issued_at") < _ts(cutoff + dt.timedelta(days=horizon_days))))
             .select("account_id").distinct().withColumn("_b", F.lit(1)))
    return cust.join(later, "account_id", "left").select("account_id", F.col("_b").isNull().cast("int").alias("label"))


# ---------------------------------------------------------------- lead scoring

def lead_features(leads, accounts, invoices, activities, days: int = 60) -> DataFrame:
    """Valid leads with an email, point-in-time features and the conversion label."""
    v = lead_ingest(leads).filter(F.col("email").isNotNull())
    ae = account_emails(accounts)
    # purchases per email and day, with totals up to and including the day
    pe = (ae.join(customer_purchases(invoices).select("account_id", "issued_at"), "account_id")
          .select("email", "issued_at", F.to_date("issued_at").alias("day")))
    daily = pe.groupBy("email", "day").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("email").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    hist = daily.select("email", "day", F.sum("_n").over(w).alias("prior_buys"), F.col("day").alias("last_buy"))
    # earlier submissions of the same email
    sw = Window.partitionBy("email").orderBy("received_at", "lead_uid")
    lv = (v.withColumn("day", F.to_date("received_at"))
          .withColumn("prior_leads", F.row_number().over(sw) - 1))
    # purchase history as of the lead's day: the totals of the latest purchase
    # day before it, carried forward in one time-ordered stream per email in
    # which a day's leads come ahead of its purchases
    hist_rows = hist.select("email", "day", F.lit(1).alias("_k"), F.lit(None).cast("string").alias("lead_uid"),
                            F.struct("prior_buys", "last_buy").alias("_hs"))
    lead_rows = lv.select("email", "day", F.lit(0).alias("_k"), "lead_uid",
                          F.lit(None).cast("struct<prior_buys:bigint,last_buy:date>").alias("_hs"))
    cw = Window.partitionBy("email").orderBy("day", "_k").rowsBetween(Window.unboundedPreceding, 0)
    h = (hist_rows.unionByName(lead_rows)
         .withColumn("_h", F.last("_hs", ignorenulls=True).over(cw))
         .filter(F.col("_k") == 0).select("lead_uid", "_h"))
    known = (ae.join(accounts.select("account_id", "created_at"), "account_id")
             .groupBy("email").agg(F.min("created_at").alias("_acct_since")))
    conv = (next_event_within(lv.select("lead_uid", "email", "received_at"), pe.select("email", "issued_at"),
                              "email", "received_at", "issued_at", days * DAY_US)
            .filter(F.col("next_at").isNotNull()).select("lead_uid").withColumn("label", F.lit(1)))
    f = (lv.join(h, "lead_uid", "left").join(known, "email", "left").join(conv, "lead_uid", "left"))
    has_acct = (F.col("_acct_since").isNotNull() & (F.col("_acct_since") <= F.col("received_at")))
    return f.select(
        "lead_uid", "received_at", F.coalesce("label", F.lit(0)).alias("label"),
        F.coalesce("source", F.lit("none")).alias("source"),
        F.coalesce("interest", F.lit("none")).alias("interest"),
        F.col("campaign_code").isNotNull().cast("double").alias("has_campaign"),
        F.coalesce(F.col("consent").cast("double"), F.lit(-1.0)).alias("consent"),
        F.col("phone").isNotNull().cast("double").alias("has_phone"),
        has_acct.cast("double").alias("known_account"),
        F.coalesce(F.col("_h.prior_buys"), F.lit(0)).cast("double").alias("prior_buys"),
        F.coalesce(F.datediff("day", F.col("_h.last_buy")), F.lit(9999)).cast("double").alias("buy_gap"),
        F.col("prior_leads").cast("double").alias("prior_leads"),
        F.hour("received_at").cast("double").alias("hour"))


LEAD_NUMERIC = ["has_campaign", "consent", "has_phone", "known_account", "prior_buys", "buy_gap",
                "prior_leads", "hour"]


def lead_scoring_model(leads, accounts, invoices, activities,
                       train_end: dt.datetime = dt.datetime(2026, 1, 1),
                       score_end: dt.datetime = dt.datetime(2026, 5, 1)) -> DataFrame:
    checkpoint_dir(leads.sparkSession)
    f = lead_features(leads, accounts, invoices, activities).checkpoint(eager=True)
    train = f.filter(F.col("received_at") < _ts(train_end))
    score = f.filter((F.col("received_at") >= _ts(train_end)) & (F.col("received_at") < _ts(score_end)))
    model = _gbt(["source", "interest"], LEAD_NUMERIC).fit(train)
    return model.transform(score).select("lead_uid", _p1().alias("p_convert"))


def lead_scoring_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lead_scoring_model(t.leads, t.accounts, t.invoices, t.activities)


# ---------------------------------------------------------------- branch forecast

def branch_sales_forecast(invoices, lines, branches, history_months: int = 12, horizon: int = 3,
                          last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Next ``horizon`` months of net sales per branch from a least-squares trend.

    Slope and intercept per branch come from aggregate sums over the last
    ``history_months`` months (closed-form regression, no UDF); the band is
    +/- 1.96 residual standard deviations.
    """
    from repdesk.plans.branch_sales import monthly_branch_net
    from repdesk.operators.calendar import months_per_key
    first = dt.date(last_month.year - (1 if last_month.month <= history_months - 1 else 0),
                    (last_month.month - history_months) % 12 + 1, 1)
    cal = months_per_key(branches.select("branch_id"), first, last_month)
    m = monthly_branch_net(invoices, lines, branches)
    y = (cal.join(m, ["branch_id", "month"], "left")
         .select("branch_id", "month", F.coalesce(F.col("net"), F.lit(0)).cast("double").alias("y"),
                 F.months_between("month", F.lit(first)).cast("double").alias("t")))
    fit = y.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"), F.var_pop("t").alias("vt"))
    fit = (fit.withColumn("slope", F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(0.0))
           .withColumn("icpt", F.col("my") - F.col("slope") * F.col("mt")))
    resid = (y.join(fit, "branch_id")
             .groupBy("branch_id").agg(F.sqrt(F.avg((F.col("y") - F.col("icpt") - F.col("slope") * F.col("t")) ** 2))
                                      .alias("rmse")))
    steps = fit.join(resid, "branch_id").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t_new = F.col("n") - 1 + F.col("h")
    pred = F.greatest(F.col("icpt") + F.col("slope") * t_new, F.lit(0.0))
    return steps.select(
        "branch_id", F.add_months(F.lit(last_month), F.col("h")).alias("month"),
        F.round(pred, 2).alias("forecast_net"),
        F.round(F.greatest(pred - 1.96 * F.col("rmse"), F.lit(0.0)), 2).alias("lower"),
        F.round(pred + 1.96 * F.col("rmse"), 2).alias("upper"))


def branch_sales_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return branch_sales_forecast(t.invoices, t.invoice_lines, t.branches)


# ---------------------------------------------------------------- recommendations

PARTNERS = 20        # related products kept for each product
SIGMAS = 4.0         # a relation must exceed what chance explains by so many standard deviations


def product_relations(sales: DataFrame) -> DataFrame:
    """Products that raise the chance of another one: (product_id, other_id, gain), the strongest of each product.

    ``sales`` has account_id, product_id and invoice_id, each combination once.
    Two products are related when they share more documents than their own
    frequencies explain, and a product with itself when customers come back for
    it more often than for others. ``gain`` is the logarithm of the factor.
    """
    documents = sales.select("account_id", "invoice_id").distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("d"))
    total = documents.agg(F.sum("d").alias("n"), F.sum(F.col("d") * (F.col("d") - 1) / 2).alias("returns")).first()
    sold = bounded_broadcast(sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), PRODUCT_BROADCAST_ROWS)
    pairs = bought_together(sales, sales.count()).groupBy("product_id", "other_id").agg(F.count(F.lit(1)).cast("double").alias("seen"))
    together = (pairs.join(sold, "product_id").join(sold.select(F.col("product_id").alias("other_id"), F.col("n").alias("m")), "other_id")
                .select(F.explode(F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))).alias("pair"),
                        "seen", (F.col("n") * F.col("m") / F.lit(float(total.n or 1))).alias("expected"))
                .select("pair.*", "seen", "expected"))
    again = (sales.groupBy("account_id", "product_id").agg(F.count(F.lit(1)).alias("c")).groupBy("product_id")
             .agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("seen"), F.sum("c").alias("n"))
             .select("product_id", F.col("product_id").alias("other_id"), "seen",
                     (F.pow(F.col("n") / F.lit(float(total.n or 1)), F.lit(2)) * F.lit(float(total.returns or 0))).alias("expected")))
    best = Window.partitionBy("product_id").orderBy(F.desc("gain"), "other_id")
    return (together.unionByName(again).filter(F.col("seen") - F.col("expected") > SIGMAS * F.sqrt(F.col("expected") + 1))
            .withColumn("gain", F.log((F.col("seen") + 5) / (F.col("expected") + 5)))
            .withColumn("_i", F.row_number().over(best)).filter(F.col("_i") <= PARTNERS).select("product_id", "other_id", "gain"))


def product_recommendations(invoices, lines, products, accounts, as_of: dt.datetime = AS_OF,
                            k: int = 10, active_days: int = 90) -> DataFrame:
    """The ``k`` products that each active customer is most likely to buy next.

    A product's score is the logarithm of the number of documents it was sold
    on before ``as_of``, plus the largest gain that a product of the customer's
    own history gives it. So everybody is offered the most sold products,
    except where the history speaks for others. Candidates are those
    most sold products and the products related to the customer's own, never
    the whole catalog. The delivery charge and inactive products are never
    offered.
    """
    cond = (F.col("doc_type").isin(*SALE_TYPES) & F.col("account_id").isNotNull()
            & (F.col("account_id") != WALK_IN_ACCOUNT) & (F.col("issued_at") < _ts(as_of)))
    offer = dim(products.filter(F.col("is_active") & (F.col("product_id") != DELIVERY_PRODUCT)).select("product_id"), "products")
    sales = materialize(sales_lines(invoices, lines, cond).filter(F.col("qty") > 0).join(offer, "product_id")
                        .select("account_id", "product_id", "invoice_id").distinct(), "purchases")
    sold = sales.groupBy("product_id").agg(F.log(F.count(F.lit(1))).alias("sold"))
    active = (customer_purchases(invoices)
              .filter((F.col("issued_at") >= _ts(as_of - dt.timedelta(days=active_days)))
                      & (F.col("issued_at") < _ts(as_of)))
              .select("account_id").distinct())
    most_sold = sold.orderBy(F.desc("sold"), "product_id").limit(k).agg(F.collect_list("product_id").alias("products"))
    offered = [r.products for r in most_sold.collect()][0]
    usual = active.select("account_id", F.lit(None).cast("bigint").alias("product_id"), F.lit(0.0).alias("gain"))
    relations = bounded_broadcast(materialize(product_relations(sales), "related-products"), PRODUCT_BROADCAST_ROWS)
    related = materialize(cluster_rows(sales.select("account_id", "product_id"), ["account_id"], sales.count()).distinct()
                          .join(active, "account_id", "left_semi").join(relations, "product_id")
                          .select("account_id", F.col("other_id").alias("product_id"), "gain"), "related-offers")
    # no product stands for all the most sold ones, which are filled in only after the shuffle
    most_sold = F.array(*map(F.lit, offered)).cast("array<bigint>")
    offers = (cluster_rows(usual.unionByName(related), ["account_id"], active.count() * len(offered) + related.count())
              .select("account_id", F.explode(F.when(F.col("product_id").isNull(), most_sold).otherwise(F.array("product_id"))).alias("product_id"), "gain"))
    best = Window.partitionBy("account_id").orderBy(F.desc("score"), "product_id")
    return (offers.groupBy("account_id", "product_id").agg(F.max("gain").alias("gain"))
            .join(bounded_broadcast(sold, PRODUCT_BROADCAST_ROWS), "product_id").withColumn("score", F.col("sold") + F.col("gain"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("account_id", "rank", "product_id", "score"))


def product_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_recommendations(t.invoices, t.invoice_lines, t.products, t.accounts)
