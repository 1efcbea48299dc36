"""Taking one order file back out of bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.jobs.compare import row_changes
from retailstar.jobs.ingest import RAW_ORDERS
from retailstar.plans import gold, silver
from retailstar.tables import TableStore, read_partitions, replace_partitioned

BUCKETS = 32


def _month() -> Column:
    return F.concat_ws("-", F.year("_ingested_at"), F.month("_ingested_at"))


def dimensions(orders: DataFrame) -> dict[str, DataFrame]:
    return {"dim_stores": gold.dim_stores(orders), "dim_customers": gold.dim_customers(orders), "dim_date": gold.dim_date(orders)}


def publish_orders(store: TableStore, bronze: DataFrame) -> None:
    """Publish bronze orders in folders by landing month, silver orders and the
    fact in folders by order, and the dimensions that come from orders."""
    replace_partitioned(store, RAW_ORDERS, bronze.withColumn("month", _month()), "month", spread=0)
    replace_partitioned(store, "stg_sales_orders", silver.bucketed_sales_orders(store.read(RAW_ORDERS), BUCKETS), "bucket", spread=0)
    orders = store.read("stg_sales_orders")
    replace_partitioned(store, "fct_sales", gold.fct_sales(orders).withColumn("bucket", silver.order_bucket(BUCKETS)), "bucket", spread=0)
    for name, df in dimensions(orders).items():
        store.replace(name, df)


def undo_file_load(store: TableStore, file: str) -> DataFrame:
    """Remove a file's rows from the tables of ``publish_orders``, as if it had
    never landed, and return the orders whose fact row this changed: order_id,
    effect (removed, or restored to an earlier version), amount_before, amount_after.

    Only folders that hold the file's rows or its orders are written again, and
    all tables change together. A file without rows changes nothing.
    """
    store.recover()
    bronze = store.read(RAW_ORDERS)
    wrong = store.replace("undone_rows", bronze.where(F.col("_file_name") == file))
    if wrong.isEmpty():
        return store.spark.createDataFrame([], "order_id string, effect string, amount_before decimal(10,2), amount_after decimal(10,2)")
    months = [r[0] for r in wrong.select(_month()).distinct().collect()]
    buckets = [r[0] for r in wrong.select(silver.order_bucket(BUCKETS)).distinct().collect()]
    keys = wrong.select(F.col("order_id").alias("__key")).distinct()
    concerned = lambda df, how: df.join(keys, df["order_id"].eqNullSafe(keys["__key"]), how)

    kept = read_partitions(store, RAW_ORDERS, "month", months).where(~F.col("_file_name").eqNullSafe(file))
    stored = read_partitions(store, "stg_sales_orders", "bucket", buckets)
    others = concerned(bronze.where(~F.col("_file_name").eqNullSafe(file)), "left_semi")
    after = store.replace("restored_orders", silver.stg_sales_orders(others))
    changes = row_changes(gold.fct_sales(concerned(stored, "left_semi")), gold.fct_sales(after), "order_id")
    changes = store.replace("undone_orders", changes.where("change <> 'unchanged'"))

    orders = concerned(stored, "left_anti").unionByName(after)
    bronze_change = store.stage_partitions(RAW_ORDERS, kept.withColumn("month", _month()), "month", months)
    silver_change = store.stage_partitions("stg_sales_orders", orders.withColumn("bucket", silver.order_bucket(BUCKETS)), "bucket", buckets)
    fact_change = store.stage_partitions("fct_sales", gold.fct_sales(orders).withColumn("bucket", silver.order_bucket(BUCKETS)), "bucket", buckets)
    paths = [p for p in store.data_paths("stg_sales_orders") if p not in silver_change["drop"]] + silver_change["add"]
    whole = store.spark.read.schema(stored.schema).parquet(*paths) if paths else stored.limit(0)
    dims = []
    for name, df in dimensions(whole).items():
        change = store.stage(name, df)
        change["drop"] = store.data_paths(name)
        dims.append(change)
    store.publish_together([bronze_change, silver_change, fact_change, *dims])
    return changes.select(
        "order_id",
        F.when(F.col("change") == "removed", "removed").otherwise("restored").alias("effect"),
        F.col("before.total_amount_cad").alias("amount_before"),
        F.col("after.total_amount_cad").alias("amount_after"),
    )


def middle_file(bronze: DataFrame) -> str | None:
    """The file in the middle of the landing order, rounded up."""
    files = bronze.groupBy("_file_name").agg(F.min("_ingested_at").alias("at"))
    half = (files.count() + 1) // 2
    first = files.orderBy("at", "_file_name").limit(half).orderBy(F.desc("at"), F.desc("_file_name")).first()
    return first["_file_name"] if first else None
