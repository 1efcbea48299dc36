"""Stream jobs: bronze ingest, silver orders, the product dimension, daily
revenue, per-file load quality and hourly task failures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.jobs.ingest import bronze_catalog, merge_catalog
from retailstar.operators.latest import latest_per_key
from retailstar.plans import catalog_bronze, gold, orders_bronze, reports, silver
from retailstar.sources.landing import CATALOG_DOCS_SCHEMA, ORDER_ROWS_SCHEMA, TASK_RUNS_SCHEMA, catalog_documents
from retailstar.tables import TableStore, read_partitions, replace_partitioned, rewrite_partitions

SILVER_BUCKETS = 16


# ---- sources and sinks ---------------------------------------------------
def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files under ``path`` (a folder or glob), oldest
    modification time first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def order_csv_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of landed order CSV files (a folder or glob), in the landed
    order-row shape, with each file's modification time as landing time. A
    file stream reads each file name once, so feeds that overwrite a file
    under the same name must use the batch loads instead."""
    from pyspark.sql import types as T

    from retailstar.sources.landing import ORDER_CSV_FIELDS, csv_reader_options, landed_order_columns

    schema = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_CSV_FIELDS])
    raw = (
        spark.readStream.schema(schema)
        .options(**csv_reader_options())
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*sales_orders*.csv")
        .csv(path)
    )
    return landed_order_columns(raw)


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process every available file through ``handle`` and stop. Progress is
    kept in ``checkpoint``; a restart resumes after the last committed batch."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Overwrite this micro-batch's own folder of ``table`` (idempotent)."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """All micro-batch folders of ``table``, without the batch column."""
    reader = spark.read
    path = f"{root}/{table}"
    df = reader.parquet(path)
    return df.drop("batch")


# ---- bronze ingest ---------------------------------------------------------
def ingest_order_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, raw_csv: bool = False, files_per_batch: int = 1
) -> DataFrame:
    """Append every order file's accepted rows to bronze once, and its
    rejected rows to quarantine; returns the bronze orders table. ``source``
    holds landed-row Parquet files, or raw order CSV files with ``raw_csv``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = orders_bronze.type_order_records(
            orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(batch))
        ).persist()
        write_batch(orders_bronze.accepted_orders(typed), root, "raw_sales_orders", batch_id)
        write_batch(orders_bronze.rejected_orders(typed), root, "order_rejects", batch_id)
        typed.unpersist()

    stream = order_csv_stream(spark, source, files_per_batch) if raw_csv else file_stream(spark, source, ORDER_ROWS_SCHEMA, files_per_batch)
    run_to_end(stream, checkpoint, handle)
    return read_batches(spark, root, "raw_sales_orders")


def catalog_json_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw catalog files (a folder or glob), in the landed document
    shape. Of damaged files, every readable document is kept."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*product_catalog*.json*")
        .load(path)
    )
    return catalog_documents(files)


def _merge_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a micro-batch of landed documents, parsed once, into the bronze catalog."""
    parsed = catalog_bronze.parse_catalog_docs(batch).persist()
    try:
        return merge_catalog(store, parsed)
    finally:
        parsed.unpersist()


def ingest_catalog_stream(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, raw_json: bool = False, files_per_batch: int = 1
) -> DataFrame:
    """Upsert every catalog file into the bronze catalog, quarantining
    malformed documents; returns the bronze catalog. ``source`` holds
    landed-document Parquet files, or raw JSON files with ``raw_json``. How
    many files a micro-batch holds changes nothing, nor does a restart."""
    stream = catalog_json_stream(spark, source, files_per_batch) if raw_json else file_stream(spark, source, CATALOG_DOCS_SCHEMA, files_per_batch)
    run_to_end(stream, checkpoint, lambda batch, _: _merge_batch(store, batch))
    return bronze_catalog(store)


# ---- silver orders ---------------------------------------------------------
def merge_silver(store: TableStore, bronze_batch: DataFrame) -> list[int]:
    """Merge a batch of bronze rows into silver orders, stored in hash
    buckets of order_id; only buckets holding the batch's orders are
    rewritten. Returns the numbers of those buckets.

    The silver rule is a total order, so the new silver row of an order is
    the best of its previous silver row and its new versions: merging is
    associative and a replayed batch gives the same table. Stored and new rows
    are shuffled once, together, and the batch is typed once."""
    new = bronze_batch.persist()
    try:
        touched = [r[0] for r in new.select(silver.order_bucket(SILVER_BUCKETS)).distinct().collect()]
        if touched and store.exists("stg_sales_orders"):
            current = read_partitions(store, "stg_sales_orders", "bucket", touched)
            orders = silver.bucketed_sales_orders(silver.as_bronze(current).unionByName(new), SILVER_BUCKETS)
            rewrite_partitions(store, "stg_sales_orders", orders, "bucket", touched, spread=0)
        elif touched:
            replace_partitioned(store, "stg_sales_orders", silver.bucketed_sales_orders(new, SILVER_BUCKETS), "bucket", spread=0)
    finally:
        new.unpersist()
    return touched


def latest_orders_stream(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep silver orders current from the order file stream; a later load
    always wins, with no lateness cut-off. Returns the silver table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_silver(store, orders_bronze.validate_order_rows(batch))

    run_to_end(file_stream(spark, source, ORDER_ROWS_SCHEMA, files_per_batch), checkpoint, handle)
    return store.read("stg_sales_orders")


# ---- daily revenue -----------------------------------------------------------
def daily_revenue_stream(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily revenue kept current from the order stream. Totals are kept per
    silver bucket and date; each micro-batch merges silver and recomputes the
    totals of the buckets it touched from there. A correction thus moves
    revenue between dates, and a batch repeated after a stop gives the same."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_silver(store, orders_bronze.validate_order_rows(batch))
        if not touched:
            return
        orders = read_partitions(store, "stg_sales_orders", "bucket", touched)
        totals = gold.fct_sales(orders).groupBy(silver.order_bucket(SILVER_BUCKETS).alias("bucket"), "date_key").agg(
            reports.revenue().alias("revenue"), reports.order_count().alias("orders"), reports.units().alias("units")
        )
        if store.exists("daily_revenue_state"):
            totals = totals.unionByName(store.read("daily_revenue_state").where(~F.col("bucket").isin(touched)))
        store.replace("daily_revenue_state", totals)

    run_to_end(file_stream(spark, source, ORDER_ROWS_SCHEMA, files_per_batch), checkpoint, handle)
    return store.read("daily_revenue_state").groupBy("date_key").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )


# ---- product dimension -------------------------------------------------------
def product_dimension_stream(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the product dimension current from the catalog file stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _merge_batch(store, batch)
        store.replace("dim_products", gold.dim_products(silver.stg_product_catalog(state)))

    run_to_end(file_stream(spark, source, CATALOG_DOCS_SCHEMA, files_per_batch), checkpoint, handle)
    return store.read("dim_products")


# ---- per-file quality --------------------------------------------------------
def file_quality_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Per order file seen on the stream: records read, accepted, rejected.
    Each micro-batch writes its per-file counts and its rejected records; the
    result sums the counts per file over all batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        from retailstar.functions.text import full_match
        from retailstar.sources.landing import ORDER_FILE_PATTERN

        files = batch.where(full_match(F.col("file_name"), ORDER_FILE_PATTERN)).select("file_name").distinct()
        typed = orders_bronze.type_order_records(
            orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(batch))
        ).persist()
        counts = typed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reject_reason").isNull()).alias("rows_accepted"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        )
        write_batch(files.join(counts, "file_name", "left").fillna(0), root, "file_quality", batch_id)
        write_batch(orders_bronze.rejected_orders(typed), root, "order_rejects", batch_id)
        typed.unpersist()

    run_to_end(file_stream(spark, source, ORDER_ROWS_SCHEMA, files_per_batch), checkpoint, handle)
    return read_batches(spark, root, "file_quality").groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_read", "rows_accepted", "rows_rejected")]
    )


# ---- hourly task failures ----------------------------------------------------
def hour_start(ts: F.Column) -> F.Column:
    """The whole hour containing a wall-clock timestamp, as timestamp_ntz
    (no time zone is involved)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def task_failures_stream(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """Hourly failed and total distinct runs per task from the run log read
    as a stream, in any order, repeated rows counted once.

    Each batch is reduced to distinct (task, hour, run, failed) facts, and the
    hourly counts are taken over distinct runs, so the stream keeps no state.
    Late rows count whenever they arrive."""
    runs = file_stream(spark, source, TASK_RUNS_SCHEMA, files_per_batch=1)
    facts = runs.select(
        "task_name",
        hour_start(F.col("scheduled_time")).alias("window_start"),
        "run_id",
        (F.col("state") == "FAILED").alias("failed"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), root, "run_facts", batch_id)

    run_to_end(facts, checkpoint, handle)
    f = read_batches(spark, root, "run_facts")
    per = f.groupBy("task_name", "window_start").agg(
        F.count_distinct(F.when(F.col("failed"), F.col("run_id"))).alias("failed_runs"),
        F.count_distinct("run_id").alias("runs"),
    )
    return per.where(F.col("failed_runs") > 0)
