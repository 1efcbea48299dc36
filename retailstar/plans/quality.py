"""Data-quality checks on the star schema and on bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.checks import Check, check_relationships, check_unique, run_checks
from retailstar.plans.gold import FACT_COLUMNS

FACT_KEYS = ("order_id", "product_id", "store_id", "customer_id", "date_key")

# The declared checks on gold: unique and not_null on every dimension key and
# the fact key, not_null on product name and category and on the fact's
# foreign keys, and a relationship from each foreign key to its dimension.
MODEL_CHECKS = (
    Check("dim_products", "product_id", "unique"),
    Check("dim_products", "product_id", "not_null"),
    Check("dim_products", "product_name", "not_null"),
    Check("dim_products", "category", "not_null"),
    Check("dim_stores", "store_id", "unique"),
    Check("dim_stores", "store_id", "not_null"),
    Check("dim_customers", "customer_id", "unique"),
    Check("dim_customers", "customer_id", "not_null"),
    Check("dim_date", "date_key", "unique"),
    Check("dim_date", "date_key", "not_null"),
    Check("fct_sales", "order_id", "unique"),
    Check("fct_sales", "order_id", "not_null"),
    Check("fct_sales", "product_id", "not_null"),
    Check("fct_sales", "product_id", "relationships", "dim_products", "product_id"),
    Check("fct_sales", "store_id", "not_null"),
    Check("fct_sales", "store_id", "relationships", "dim_stores", "store_id"),
    Check("fct_sales", "customer_id", "not_null"),
    Check("fct_sales", "customer_id", "relationships", "dim_customers", "customer_id"),
    Check("fct_sales", "date_key", "not_null"),
    Check("fct_sales", "date_key", "relationships", "dim_date", "date_key"),
)

# Fact foreign keys and the dimension each one refers to.
RELATIONSHIPS = (
    ("product_id", "dim_products"),
    ("store_id", "dim_stores"),
    ("customer_id", "dim_customers"),
    ("date_key", "dim_date"),
)


def run_model_checks(gold: Mapping[str, DataFrame]) -> DataFrame:
    """The twenty declared checks: model, column_name, check, failures, passed."""
    return run_checks(gold, MODEL_CHECKS)


def check_unique_order_id(bronze_orders: DataFrame) -> DataFrame:
    """Bronze order ids occurring more than once, with ``occurrences``."""
    return check_unique(bronze_orders, "order_id")


def check_null_fact_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL key, plus ``null_columns``: the NULL keys' names,
    comma-separated in FACT_KEYS order."""
    any_null = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | F.col(k).isNull()
    names = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in FACT_KEYS])
    return fact.where(any_null).select(*FACT_COLUMNS, names.alias("null_columns"))


def check_orphan_product_ids(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL product_id has no product dimension row."""
    return check_relationships(fact, "product_id", products, "product_id").select(
        "order_id", "product_id", "total_amount_cad"
    )


def orphan_revenue_by_key(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per relationship: orphan fact rows and the revenue they carry."""
    parts = []
    for column, dim in RELATIONSHIPS:
        orphans = check_relationships(fact.select(column, "total_amount_cad"), column, dims[dim], column)
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.coalesce(F.sum("total_amount_cad"), F.lit(0)).cast("decimal(38,2)").alias("orphan_revenue"),
            ).select(F.lit(column).alias("column_name"), "orphan_rows", "orphan_revenue")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_product_dimension_nulls(products: DataFrame) -> DataFrame:
    """Product rows failing not_null on id, name or category."""
    bad = F.col("product_id").isNull() | F.col("product_name").isNull() | F.col("category").isNull()
    return products.where(bad).select("product_id", "product_name", "category", "updated_at")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
