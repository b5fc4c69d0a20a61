"""Market-basket analysis: product pairs bought together (support,
confidence, lift) and frequent category sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.operators.dedupe import cluster_rows
from repdesk.operators.joins import bounded_broadcast
from repdesk.plans.branch_sales import SALES_LINES_SQL
from repdesk.plans.common import DELIVERY_PRODUCT, SALE_TYPES, dim, sales_lines
from repdesk.session import materialize
from repdesk.sources.tables import Tables

#: Figures per product are broadcast up to this number of products.
PRODUCT_BROADCAST_ROWS = 2_000_000


def basket_items(invoices, lines) -> DataFrame:
    """(invoice_id, product_id): distinct merchandise bought on sales documents."""
    s = sales_lines(invoices, lines, F.col("doc_type").isin(*SALE_TYPES))
    return (s.filter((F.col("qty") > 0) & F.col("product_id").isNotNull()
                     & (F.col("product_id") != DELIVERY_PRODUCT))
            .select("invoice_id", "product_id").distinct())


def bought_together(items: DataFrame, rows: int) -> DataFrame:
    """Every two products (product_id < other_id) of every document.

    ``items`` has invoice_id and product_id, and at most ``rows`` rows, which
    decide how many tasks form the pairs.
    """
    items = cluster_rows(items.select("invoice_id", "product_id"), ["invoice_id"], rows)
    other = items.select("invoice_id", F.col("product_id").alias("other_id"))
    return items.join(other, "invoice_id").filter("product_id < other_id")


def product_pair_affinity(invoices, lines, min_docs: int = 20) -> DataFrame:
    """Ordered product pairs on at least ``min_docs`` baskets.

    A pair can only reach ``min_docs`` if both products do, so baskets are
    first cut down to products that are frequent on their own (the Apriori
    rule); pairs are formed per basket from those items only.
    """
    items = materialize(basket_items(invoices, lines), "basket-items")
    n = items.select("invoice_id").distinct().count()
    single = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_cnt"))
    frequent = single.filter(F.col("_cnt") >= min_docs)
    kept = items.join(bounded_broadcast(frequent.select("product_id"), PRODUCT_BROADCAST_ROWS), "product_id")
    pairs = (bought_together(kept, items.count()).groupBy(F.col("product_id").alias("p"), F.col("other_id").alias("q"))
             .agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= min_docs))
    both = pairs.select(F.col("p").alias("product_a"), F.col("q").alias("product_b"), "together") \
        .unionByName(pairs.select(F.col("q").alias("product_a"), F.col("p").alias("product_b"), "together"))
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_cnt").alias("_ca"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_cnt").alias("_cb"))
    nn = F.lit(float(n))
    return (both.join(ca, "product_a").join(cb, "product_b")
            .select("product_a", "product_b", "together",
                    (F.col("together") / nn).alias("support"),
                    (F.col("together") / F.col("_ca")).alias("confidence"),
                    ((F.col("together") / F.col("_ca")) / (F.col("_cb") / nn)).alias("lift")))


def product_pair_affinity_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_pair_affinity(t.invoices, t.invoice_lines)


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH i AS (SELECT DISTINCT invoice_id, product_id FROM ({SALES_LINES_SQL}) s
           WHERE doc_type IN ('FAC', 'BOL') AND qty > 0 AND product_id IS NOT NULL AND product_id <> 100000),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM i),
c AS (SELECT product_id, count(*) AS cnt FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
      FROM i a JOIN i b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
      GROUP BY ALL HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.together, p.together / n.n AS support,
       p.together / ca.cnt AS confidence, (p.together / ca.cnt) / (cb.cnt / n.n) AS lift
FROM p, n, c ca, c cb WHERE ca.product_id = p.product_a AND cb.product_id = p.product_b
"""


def frequent_category_sets(invoices, lines, products, min_support: float = 0.01) -> DataFrame:
    """Category sets on at least ``min_support`` of non-empty baskets.

    Baskets with equal categories are counted first. The catalog has ten
    categories, so at most 1,023 rows are left, and each is then expanded to
    its subsets.
    """
    cats = dim(products.filter(F.col("product_id") != DELIVERY_PRODUCT)
               .select("product_id", "category"), "products")
    s = sales_lines(invoices, lines, F.col("doc_type").isin(*SALE_TYPES))
    equal = materialize(s.filter(F.col("qty") > 0).join(cats, "product_id")
                        .groupBy("invoice_id").agg(F.array_sort(F.collect_set("category")).alias("items"))
                        .groupBy("items").agg(F.count(F.lit(1)).alias("n")), "category-sets")
    total = equal.agg(F.sum("n")).first()[0] or 0
    subsets = F.expr("aggregate(items, array(cast(array() AS array<string>)), (found, x) -> concat(found, transform(found, s -> array_append(s, x))))")
    f = (equal.select("n", F.explode(subsets).alias("categories")).filter(F.size("categories") > 0)
         .groupBy("categories").agg(F.sum("n").alias("baskets")))
    scale = 10 ** 6     # whole numbers, so that rounding can't drop or add a set
    return (f.filter(F.col("baskets") * scale >= F.lit(int(round(min_support * scale)) * total))
            .select("categories", F.size("categories").cast("int").alias("size"), "baskets",
                    (F.col("baskets") / F.lit(float(total or 1))).alias("support")))


def frequent_category_sets_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return frequent_category_sets(t.invoices, t.invoice_lines, t.products)
