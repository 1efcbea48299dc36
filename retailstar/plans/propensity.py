"""Return propensity: score delivered and returned orders by how likely
they are to be returned, from past returns, out of fold.

The model is a naive-Bayes combination of smoothed target encodings: for each
feature value, the return rate among labelled orders, shrunk toward the
overall rate. Every score is computed without the order's own fold: rows are
split into folds by a hash of the order id, and a row in fold k uses the
counts of all folds minus fold k. Everything is grouped aggregation and
equi-joins on small (value, fold) tables, so it scales like a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
SMOOTHING = 20.0  # pseudo-orders at the overall rate added to every value
FEATURES = ("category", "quantity_band", "price_band")


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def labelled_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered (0) and returned (1) orders with their features and fold."""
    p = products.select("product_id", "category", "subcategory").where(F.col("product_id").isNotNull())
    rows = fact.where(F.col("order_status").isin("delivered", "returned") & F.col("order_id").isNotNull())
    rows = rows.join(p, "product_id", "left")
    return rows.select(
        "order_id",
        (F.col("order_status") == "returned").cast("int").alias("returned"),
        F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).alias("fold"),
        F.coalesce("product_id", F.lit("")).alias("product_id"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("subcategory", F.lit("")).alias("subcategory"),
        F.coalesce("store_id", F.lit("")).alias("store_id"),
        F.coalesce(F.floor(F.log2(F.col("quantity").cast("double") + 1)), F.lit(-1)).cast("string").alias("quantity_band"),
        F.coalesce(F.floor(F.log2(F.col("unit_price_cad").cast("double") + 1)), F.lit(-1)).cast("string").alias("price_band"),
    )


def _out_of_fold_rates(rows: DataFrame, feature: str, prior: DataFrame) -> DataFrame:
    """Per (feature value, fold): smoothed return rate over the other folds."""
    per_fold = rows.groupBy(feature, "fold").agg(
        F.count(F.lit(1)).alias("n_k"), F.sum("returned").alias("r_k")
    )
    totals = per_fold.groupBy(feature).agg(F.sum("n_k").alias("n"), F.sum("r_k").alias("r"))
    j = per_fold.join(totals, feature).join(prior, "fold")
    rate = (F.col("r") - F.col("r_k") + F.lit(SMOOTHING) * F.col("prior")) / (
        F.col("n") - F.col("n_k") + F.lit(SMOOTHING)
    )
    return j.select(feature, "fold", (_logit(rate) - _logit(F.col("prior"))).alias(f"__w_{feature}"))


def return_propensity(fact: DataFrame, products: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """order_id, returned (0/1) and an out-of-fold return_probability."""
    return score_orders(labelled_orders(fact, products), features)


def score_orders(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The same from labelled orders, which are read once per feature and
    should therefore be stored. The few rates are sent to the orders' tasks,
    so the orders themselves are never shuffled."""
    per_fold = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_k"), F.sum("returned").alias("r_k"))
    prior = per_fold.select(
        "fold",
        ((F.sum("r_k").over(_all()) - F.col("r_k") + F.lit(1.0)) / (F.sum("n_k").over(_all()) - F.col("n_k") + F.lit(2.0))).alias("prior"),
    )
    scored = rows.join(F.broadcast(prior), "fold")
    for f in features:
        scored = scored.join(F.broadcast(_out_of_fold_rates(rows, f, prior)), [f, "fold"], "left")
    z = _logit(F.col("prior"))
    for f in features:
        z = z + F.coalesce(F.col(f"__w_{f}"), F.lit(0.0))
    return scored.select("order_id", "returned", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("return_probability"))


def _all():
    """One window over the few per-fold rows."""
    return Window.partitionBy()
