"""Comparing two builds of the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from retailstar.operators.latest import brought_together, latest_per_key
from retailstar.plans import catalog_bronze, gold, orders_bronze, silver
from retailstar.tables import TableStore

KEYS = {
    "dim_products": "product_id",
    "dim_stores": "store_id",
    "dim_customers": "customer_id",
    "dim_date": "date_key",
    "fct_sales": "order_id",
}
NOT_COMPARED = "updated_at"  # every load renews it


def build_gold(store: TableStore, name: str, order_rows: DataFrame, catalog_docs: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables of these landed rows; silver orders are written once, as ``name``, for all of them."""
    orders = store.replace(name, silver.stg_sales_orders(orders_bronze.validate_order_rows(order_rows)))
    return gold_tables(orders, catalog_docs)


def gold_tables(orders: DataFrame, catalog_docs: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables of silver orders and landed documents."""
    catalog = catalog_bronze.catalog_upsert_state(catalog_bronze.parse_catalog_docs(catalog_docs))
    return {
        "dim_products": gold.dim_products(silver.stg_product_catalog(catalog)),
        "dim_stores": gold.dim_stores(orders),
        "dim_customers": gold.dim_customers(orders),
        "dim_date": gold.dim_date(orders),
        "fct_sales": gold.fct_sales(orders),
    }


def orders_then_and_now(order_rows: DataFrame, cutoff: Column) -> DataFrame:
    """Silver orders as of ``cutoff``, marked ``then``, and of all landed rows,
    marked ``now``. An order that no later load replaced is one row with both marks."""
    bronze = orders_bronze.validate_order_rows(order_rows)
    rows = bronze.withColumn("then", F.coalesce(F.col("_ingested_at") <= cutoff, F.lit(False)))
    best = latest_per_key(brought_together(rows, "order_id"), ["order_id", "then"], silver.best_version_first())
    newest = F.row_number().over(Window.partitionBy("order_id").orderBy("then")) == 1
    return best.select(*silver.silver_columns(), "then", newest.alias("now"))


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key of either table (one row each, NULL matching NULL): the key,
    ``change`` (added, removed, changed or unchanged), and the rows ``before``
    and ``after`` without the columns not compared.

    Both tables are grouped together, which matches NULL keys and needs one
    shuffle on the key, whichever side is larger.
    """
    row = F.struct(*[c for c in before.columns if c != NOT_COMPARED])
    both = before.select(key, row.alias("before"), F.lit(None).cast(before.select(row.alias("r")).schema["r"].dataType).alias("after"))
    both = both.union(after.select(key, F.lit(None), row))
    rows = both.groupBy(key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
        .otherwise("changed")
    )
    return rows.select(key, change.alias("change"), "before", "after")


def compare_gold_builds(store: TableStore, order_rows: DataFrame, catalog_docs: DataFrame, cutoff: Column) -> DataFrame:
    """Compare gold as of ``cutoff`` with gold of all landed rows: counts per
    table. The added, removed and changed rows are published with their old and
    new values as ``<table>_changes``."""
    orders = store.replace("orders_then_and_now", orders_then_and_now(order_rows, cutoff))
    before = gold_tables(orders.where("then"), catalog_docs.where(F.col("landed_at") <= cutoff))
    after = gold_tables(orders.where("now"), catalog_docs)
    # Orders that no load replaced are the same in both and need no matching.
    before["fct_sales"], after["fct_sales"] = (gold.fct_sales(orders.where(w)) for w in ("then and not now", "now and not then"))
    same = {"fct_sales": orders.where("then and now").count()}
    kinds, counts = ("added", "removed", "changed", "unchanged"), []
    for name, key in KEYS.items():
        seen = Observation(name)
        changes = row_changes(before[name], after[name], key).observe(seen, *[F.count_if(F.col("change") == k).alias(k) for k in kinds])
        store.replace(f"{name}_changes", changes.where("change <> 'unchanged'"))
        n = dict(seen.get)
        n["unchanged"] += same.get(name, 0)
        kept = n["changed"] + n["unchanged"]
        counts.append((name, n["removed"] + kept, n["added"] + kept, *[n[k] for k in kinds]))
    columns = ("rows_before", "rows_after", *kinds)
    return store.spark.createDataFrame(counts, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))
