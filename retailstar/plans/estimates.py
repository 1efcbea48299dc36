"""Sketch-based estimates and samples over the sales fact.

Distinct counts and quantiles are the expensive exact aggregates at scale:
an exact distinct count shuffles every (group, value) pair, an exact quantile
sorts each group. HyperLogLog++ and Greenwald-Khanna sketches merge partial
results computed on the map side instead, so the shuffle carries one sketch
per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.sample import stratified_sample

DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000  # rank error of percentile_approx is n / accuracy


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    rows = fact.where(F.col("customer_id").isNotNull() & F.col("date_key").isNotNull())
    return rows.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles_by_category(
    fact: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per category
    (unmatched or NULL category one group), with the exact count n."""
    cats = products.select("product_id", "category").where(F.col("product_id").isNotNull())
    rows = fact.where(F.col("total_amount_cad").isNotNull()).select("product_id", "total_amount_cad")
    rows = rows.join(cats, "product_id", "left")
    q = F.percentile_approx(F.col("total_amount_cad").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "category",
        "n",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def top_products_by_units_share(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all units sold.

    Units per product are a plain sum with partial aggregation (one row per
    task and product in the shuffle, however hot a product is), so the
    reported units are exact; the total is a scalar subquery over those
    per-product sums.
    """
    rows = fact.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per = rows.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per.select(F.sum("units")).scalar()
    return per.where(F.col("units") >= total * F.lit(min_share)).select(
        "product_id", F.col("units").cast("double").alias("units_estimate")
    )


def stratified_order_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``fraction`` of the fact rows of every store
    (NULL store one stratum), drawn by a hash of their columns and the seed."""
    return stratified_sample(fact, "store_id", [F.col(c) for c in fact.columns], fraction, seed)
