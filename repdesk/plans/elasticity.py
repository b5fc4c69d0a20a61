"""How strongly units sold react to price, by product category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repdesk.functions.timeutil import utc_month
from repdesk.plans.common import DELIVERY_PRODUCT, SALE_TYPES, dim, sales_lines
from repdesk.sources.tables import Tables

#: Price changes smaller than this share of all variation are rounding errors.
NOISE = 1e-11


def monthly_prices(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and average price paid per product and month, as logarithms; months in which it was free are left out."""
    catalog = dim(products.filter(F.col("product_id") != DELIVERY_PRODUCT).select("product_id", "category"), "products")
    sold = sales_lines(invoices, lines.filter("qty > 0"), F.col("doc_type").isin(*SALE_TYPES))
    return (sold.groupBy("product_id", utc_month("issued_at").alias("month")).agg(F.sum("qty").alias("units"), F.sum("net").alias("net"))
            .filter("net > 0").join(catalog, "product_id")
            .select("category", "product_id", "month", F.ln(F.col("units").cast("double")).alias("units"),
                    F.ln(F.col("net").cast("double") / F.col("units").cast("double")).alias("price")))


def fit(category: tuple, sums: pd.DataFrame) -> pd.DataFrame:
    """Solve one category from its sums by pair of months; null if price never moves apart from the product and month effects."""
    months = sorted(set(sums.month))
    row, col = sums.month.map(months.index), sums.other.map(months.index)
    shared = np.zeros((len(months), len(months)))
    shared[row, col] = sums.weight
    own = sums[sums.month == sums.other].sort_values("month")
    effects = np.linalg.pinv(np.diag(own.n) - shared, rcond=1e-10, hermitian=True)
    explained = effects @ own.price.to_numpy()
    varies = own.price2.sum() - own.price @ explained
    moves = own.both.sum() - own.units @ explained
    known = own.price2.sum() > NOISE ** 2 * own.n.sum() and varies > NOISE * own.price2.sum()
    return pd.DataFrame({"category": [category[0]], "products": [round(own.weight.sum())], "observations": [int(own.n.sum())],
                         "elasticity": [moves / varies if known else None]})


def price_elasticity(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Least squares of ln(units) on ln(price) per category, with a free effect for each product and each month.

    Subtracting each product's mean removes the product effects. What the month
    effects need is then summed by pair of months in which the same product was
    sold, so the task that solves a category gets a row per pair of months,
    however many products and sales there are.
    """
    product = Window.partitionBy("product_id")
    apart = monthly_prices(invoices, lines, products).select(
        "category", "month", F.collect_list("month").over(product).alias("others"),
        (F.col("units") - F.avg("units").over(product)).alias("units"), (F.col("price") - F.avg("price").over(product)).alias("price"))
    pairs = apart.select("*", F.explode("others").alias("other"))
    sums = pairs.groupBy("category", "month", "other").agg(
        F.count(F.lit(1)).alias("n"), F.sum(1 / F.size("others")).alias("weight"), F.sum("units").alias("units"), F.sum("price").alias("price"),
        F.sum(F.col("price") * F.col("price")).alias("price2"), F.sum(F.col("price") * F.col("units")).alias("both"))
    return sums.groupBy("category").applyInPandas(fit, "category string, products bigint, observations bigint, elasticity double")


def price_elasticity_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_elasticity(t.invoices, t.invoice_lines, t.products)
