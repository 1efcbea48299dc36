"""Incremental and point-in-time work: merging new order files into the
fact, reading bronze across a schema change, replaying the daily history,
and reproducing the catalog and KPIs as of a past time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.latest import latest_per_key
from retailstar.plans import catalog_bronze, gold, orders_bronze, reports, silver
from retailstar.tables import TableStore, append_partitioned, read_partitions, replace_partitioned

SALES_VERSIONS = "sales_versions"
REPEATED_ORDERS = "repeated_orders"  # ids of all orders stored in several versions, and maybe others
FACT_BUCKETS = 64  # a merge reads only the buckets it touches

BRONZE_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price_cad", T.DecimalType(10, 2)),
        T.StructField("total_amount_cad", T.DecimalType(10, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("_ingested_at", T.TimestampNTZType()),
        T.StructField("_file_name", T.StringType()),
    ]
)


# ---- incremental fact merge ----------------------------------------------
def incremental_fact_merge(
    store: TableStore, order_rows: DataFrame, cutoff: Column, buckets: int = FACT_BUCKETS
) -> DataFrame:
    """Build the sales fact from the files landed at or before ``cutoff``,
    then merge the files landed after it, and return the merged fact."""
    for landed in (F.col("landed_at") <= cutoff, F.col("landed_at") > cutoff):
        merge_new_orders(store, orders_bronze.validate_order_rows(order_rows.where(landed)), buckets)
    return read_fact(store)


def merge_new_orders(store: TableStore, new_rows: DataFrame, buckets: int = FACT_BUCKETS) -> None:
    """Merge bronze rows of newly landed files into the stored sales.

    Sales are kept as order versions in hash buckets of order_id. A merge picks
    the best new version of each order (NULL being one order), compares it with
    those stored in the same buckets, and adds it only where it wins. Nothing
    stored is written again, and a merge that is repeated, finished or stopped
    halfway, adds nothing twice.

    Orders that come again are listed before their new versions are added. They
    are usually few, and only they have versions to compare, here and in readers.
    """
    new = silver.bucketed_sales_orders(new_rows, buckets)
    if not store.exists(SALES_VERSIONS):
        store.replace(REPEATED_ORDERS, new_rows.select("order_id").limit(0))
        replace_partitioned(store, SALES_VERSIONS, new, "bucket", spread=0)
        return
    new = replace_partitioned(store, "merging_orders", new, "bucket", spread=0)
    touched = [r["bucket"] for r in new.select(silver.order_bucket(buckets).alias("bucket")).distinct().collect()]
    stored = read_partitions(store, SALES_VERSIONS, "bucket", touched)
    again = store.replace("orders_again", _among(new.select("order_id"), stored, "left_semi"))
    if store.exists(REPEATED_ORDERS):
        store.append(REPEATED_ORDERS, again)

    rivals = _among(stored, again, "left_semi").withColumn("__new", F.lit(0))
    both = silver.as_bronze(rivals.unionByName(_among(new, again, "left_semi").withColumn("__new", F.lit(1))))
    best = latest_per_key(both, ["order_id"], [*silver.best_version_first(), F.col("__new")]).where("__new = 1")
    won = _among(new, again, "left_anti").unionByName(best.select(*silver.silver_columns()))
    if not won.isEmpty():
        append_partitioned(store, SALES_VERSIONS, won.withColumn("bucket", silver.order_bucket(buckets)), "bucket", 0)


def _among(orders: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """The orders whose id, NULL being one, is among ``others`` (left_semi) or is not (left_anti)."""
    keys = others.select(F.col("order_id").alias("__key"))
    return orders.join(keys, orders["order_id"].eqNullSafe(keys["__key"]), how)


def _current_sales(store: TableStore) -> DataFrame:
    """The best stored version of each order. Tables without a list of repeated orders are compared whole."""
    versions = store.read(SALES_VERSIONS)
    if not store.exists(REPEATED_ORDERS):
        return silver.stg_sales_orders(silver.as_bronze(versions))
    repeated = store.read(REPEATED_ORDERS)
    several = silver.stg_sales_orders(silver.as_bronze(_among(versions, repeated, "left_semi")))
    return _among(versions, repeated, "left_anti").unionByName(several)


def read_fact(store: TableStore) -> DataFrame:
    """The sales fact from the stored versions, the best one of each order."""
    return gold.fct_sales(_current_sales(store))


def compact_sales(store: TableStore, buckets: int = FACT_BUCKETS) -> None:
    """Write the stored sales anew without superseded versions. Worth running
    from time to time, as each merge adds files that every reader opens."""
    current = silver.bucketed_sales_orders(silver.as_bronze(store.read(SALES_VERSIONS)), buckets)
    replace_partitioned(store, SALES_VERSIONS, current, "bucket", spread=0)
    store.replace(REPEATED_ORDERS, store.read(SALES_VERSIONS).select("order_id").limit(0))


# ---- schema evolution ------------------------------------------------------
def load_with_schema_history(store: TableStore, order_rows: DataFrame) -> DataFrame:
    """Bronze orders as loaded across the schema change: rows of old-layout
    files are written as they were before order_status existed (without
    that column), the table is evolved to the full schema, the other rows
    are appended, and the table is read back with the full column list."""
    typed = orders_bronze.type_order_records(
        orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(order_rows))
    )
    layout = typed.groupBy(F.col("file_name").alias("_file_name")).agg(F.max(F.col("layout") == "new").alias("__new"))
    # One row per file, so it goes to the orders' tasks and no order is shuffled.
    bronze = orders_bronze.accepted_orders(typed).join(F.broadcast(layout), "_file_name")
    cols = [f.name for f in BRONZE_ORDER_SCHEMA.fields]
    old = bronze.where(~F.col("__new")).select(*[c for c in cols if c != "order_status"])
    new = bronze.where(F.col("__new")).select(*cols)
    store.replace("raw_sales_orders", old)
    store.evolve("raw_sales_orders", BRONZE_ORDER_SCHEMA)
    store.append("raw_sales_orders", new)
    return store.read("raw_sales_orders").select(*cols)


# ---- point in time ---------------------------------------------------------
def dim_products_as_of(catalog_docs: DataFrame, as_of: Column) -> DataFrame:
    """The product dimension from only the catalog documents landed by
    ``as_of`` (the filter reaches the scan)."""
    docs = catalog_docs.where(F.col("landed_at") <= as_of)
    state = catalog_bronze.catalog_upsert_state(catalog_bronze.parse_catalog_docs(docs))
    return gold.dim_products(silver.stg_product_catalog(state))


def sales_kpis_as_of(order_rows: DataFrame, as_of: Column) -> DataFrame:
    """The headline KPIs from only the order files landed by ``as_of``."""
    rows = order_rows.where(F.col("landed_at") <= as_of)
    return reports.sales_kpis(gold.fct_sales(silver.stg_sales_orders(orders_bronze.validate_order_rows(rows))))


def midpoint(df: DataFrame, column: str) -> Column:
    """The time halfway between the first and last value of ``column``, as a
    literal (used as a default point in time)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(row["lo"] + (row["hi"] - row["lo"]) / 2).cast("timestamp_ntz")


# ---- daily backfill --------------------------------------------------------
RUN_TIME = dt.time(7, 30)
RUNS_AT_ONCE = 200
BACKFILL_SCHEMA = "run_date date, orders_loaded bigint, silver_orders bigint, products bigint, revenue_to_date decimal(38,2)"
BACKFILL_RUNS, BACKFILL_ORDERS, BACKFILL_PRODUCTS = "backfill_runs", "backfill_orders", "backfill_products"


def run_date(landed_at: Column) -> Column:
    """The date of the first daily 07:30 run at or after ``landed_at``."""
    d = F.to_date(landed_at)
    return F.when(F.date_format(landed_at, "HH:mm:ss.SSSSSS") <= F.lit(RUN_TIME.strftime("%H:%M:%S.%f")), d).otherwise(
        F.date_add(d, 1)
    )


def backfill_daily_ingest(
    store: TableStore, order_rows: DataFrame, catalog_docs: DataFrame, runs_at_once: int = RUNS_AT_ONCE
) -> DataFrame:
    """Replay the daily 07:30 runs over the whole history: per run date, the
    accepted order rows it loaded, distinct orders in silver so far,
    distinct products in the catalog so far and revenue to date.

    ``runs_at_once`` runs are computed together from the files that landed for
    them and the state that earlier runs left behind: the amount of each order
    after every run that changed it, and the products seen. Their rows and
    state are published together, so a stopped backfill goes on after the last
    finished runs. Runs start on the date of the first landing and end with the
    one that loads the last file.
    """
    store.recover()
    landed = order_rows.select("landed_at").union(catalog_docs.select("landed_at"))
    first, last = landed.agg(F.to_date(F.min("landed_at")), run_date(F.max("landed_at"))).first()
    if store.exists(BACKFILL_RUNS):
        first = store.read(BACKFILL_RUNS).agg(F.date_add(F.max("run_date"), 1)).first()[0]
    if first is None:
        return store.spark.createDataFrame([], BACKFILL_SCHEMA)
    while first <= last:
        until = min(last, first + dt.timedelta(days=runs_at_once - 1))
        _backfill(store, order_rows, catalog_docs, first, until)
        first = until + dt.timedelta(days=1)
    return store.read(BACKFILL_RUNS).orderBy("run_date")


def _backfill(store: TableStore, order_rows: DataFrame, catalog_docs: DataFrame, first: dt.date, until: dt.date) -> None:
    """Compute the runs from ``first`` to ``until`` and publish them with the state they leave."""
    spark, begun = store.spark, store.exists(BACKFILL_RUNS)
    at = lambda date: F.lit(dt.datetime.combine(date, RUN_TIME)).cast("timestamp_ntz")
    new = F.col("landed_at") <= at(until)
    if begun:
        new &= F.col("landed_at") > at(first - dt.timedelta(days=1))
    bronze = orders_bronze.validate_order_rows(order_rows.where(new)).withColumn("run_date", run_date(F.col("_ingested_at")))
    docs = catalog_bronze.parse_catalog_docs(catalog_docs.where(new)).where("valid and product_id is not null")

    # Later runs load later files, so an order's best version is that of the last run which carried it.
    best = F.max(F.struct(*silver.VERSION_ORDER))["total_amount_cad"].alias("total_amount_cad")
    orders = store.stage(BACKFILL_ORDERS, bronze.groupBy("order_id", "run_date").agg(best, F.count("*").alias("rows")))
    seen = docs.groupBy("product_id").agg(F.min(run_date(F.col("landed_at"))).alias("run_date"))
    if begun:
        seen = seen.join(store.read(BACKFILL_PRODUCTS), "product_id", "left_anti")
    products = store.stage(BACKFILL_PRODUCTS, seen)

    amounts = spark.read.parquet(*orders["add"])
    if begun:
        keys = amounts.select(F.col("order_id").alias("__key")).distinct()
        earlier = store.read(BACKFILL_ORDERS)
        amounts = amounts.union(earlier.join(keys, earlier["order_id"].eqNullSafe(keys["__key"]), "left_semi"))
    by_run = Window.partitionBy("order_id").orderBy("run_date")
    zero = F.lit(0).cast("decimal(10,2)")
    changes = amounts.select(
        "run_date",
        "rows",
        F.lag("run_date").over(by_run).isNull().alias("is_new"),
        (F.coalesce("total_amount_cad", zero) - F.coalesce(F.lag("total_amount_cad").over(by_run), zero)).alias("change"),
    )
    per_run = changes.where(F.col("run_date") >= F.lit(first)).groupBy("run_date").agg(
        F.sum("rows").alias("loaded"), F.count_if("is_new").alias("orders"), F.sum("change").alias("revenue")
    )
    per_run = per_run.join(spark.read.parquet(*products["add"]).groupBy("run_date").agg(F.count("*").alias("products")), "run_date", "full")
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(until))).alias("run_date"))
    before = {"silver_orders": 0, "products": 0, "revenue_to_date": 0}
    if begun:
        before = store.read(BACKFILL_RUNS).orderBy(F.desc("run_date")).first().asDict()
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column, name: F.coalesce(F.sum(column).over(so_far), F.lit(0)) + F.lit(before[name])
    runs = calendar.join(per_run, "run_date", "left").select(
        "run_date",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("orders_loaded"),
        total("orders", "silver_orders").cast("bigint").alias("silver_orders"),
        total("products", "products").cast("bigint").alias("products"),
        total("revenue", "revenue_to_date").cast("decimal(38,2)").alias("revenue_to_date"),
    )
    store.publish_together([orders, products, store.stage(BACKFILL_RUNS, runs)])
