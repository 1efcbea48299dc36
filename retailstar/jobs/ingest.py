"""Loading landed files into the bronze tables.

The catalog is merged (upserted) into its document table; orders replace
the bronze orders table. Rejected order records and malformed documents go
to quarantine tables with their reasons, and each load appends one row per
feed to a load log. Landed files are never deleted here: ``purge_candidates``
lists the files a completed load read, for the landing zone's owner to
remove after the tables are published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from retailstar.plans import catalog_bronze, orders_bronze
from retailstar.sources.landing import feed_of, route_landing_files
from retailstar.tables import TableStore, read_partitions, replace_partitioned, rewrite_partitions

RAW_ORDERS = "raw_sales_orders"
RAW_CATALOG = "raw_product_catalog"
ORDER_QUARANTINE = "order_rejects"
CATALOG_QUARANTINE = "catalog_rejects"
CATALOG_BUCKETS = 32
LOAD_LOG = "load_log"

REPORT_SCHEMA = "feed string, files bigint, rows_read bigint, rows_loaded bigint, rows_rejected bigint, table_rows bigint"


@dataclass
class FeedReport:
    feed: str
    files: int
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    table_rows: int

    def as_tuple(self) -> tuple:
        return (self.feed, self.files, self.rows_read, self.rows_loaded, self.rows_rejected, self.table_rows)


def _listed(rows: DataFrame, landing_files: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Rows of files listed in the landing zone for ``feed``, and those files.
    The listing is one row per file, so the semi join's build side is the
    file list, not the data."""
    files = landing_files.where(feed_of(F.col("file_name")) == feed).select("file_name")
    return rows.join(files, "file_name", "left_semi"), files


def replace_files(store: TableStore, name: str, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Publish ``name`` with the rows of ``files`` replaced by ``rows``, so
    that loading a file again changes nothing."""
    if store.exists(name):
        rows = store.read(name).join(files.distinct(), "file_name", "left_anti").unionByName(rows)
    return store.replace(name, rows)


def bronze_catalog(store: TableStore) -> DataFrame:
    """The published bronze catalog: product_id, raw_payload, _ingested_at."""
    return store.read(RAW_CATALOG).select("product_id", "raw_payload", "_ingested_at")


def merge_catalog(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Merge parsed catalog documents into the published bronze catalog, and
    return it. Malformed documents go to quarantine.

    A keyed document replaces the stored one of its product unless that landed
    later, so the result depends neither on the order of the batches nor on how
    often one is merged. Stored documents lie in folders by product, keyless
    ones and the quarantine by the month they landed in; a batch reads and
    writes only the folders it has documents for, however long the history is.
    """
    files = parsed.select(F.col("file_name").alias("_file"), _month("landed_at").alias("slot")).distinct()
    months = [r["slot"] for r in files.select("slot").distinct().collect()]
    if not months and store.exists(RAW_CATALOG):
        return bronze_catalog(store)
    loaded_again = F.col("file_name") == F.col("_file")
    malformed = catalog_bronze.malformed_catalog_docs(parsed)
    _merge_slots(
        store, CATALOG_QUARANTINE, malformed, _month("landed_at"), months,
        lambda old: old.join(files, loaded_again, "left_anti").unionByName(malformed),
    )

    documents = parsed.where("valid").select(
        "product_id",
        F.col("payload").alias("raw_payload"),
        F.col("landed_at").alias("_ingested_at"),
        F.col("file_name").alias("_file_name"),
        F.col("doc_no").alias("_doc_no"),
    )
    product = F.concat(F.lit("product-"), F.pmod(F.xxhash64("product_id"), F.lit(CATALOG_BUCKETS)))
    slot = F.when(F.col("product_id").isNull(), _month("_ingested_at")).otherwise(product)
    keyless_again = F.col("product_id").isNull() & (F.col("_file_name") == F.col("_file"))

    def merged(old: DataFrame) -> DataFrame:
        both = old.join(files, keyless_again, "left_anti").unionByName(documents)
        return catalog_bronze.latest_stored(both.where("product_id is not null")).unionByName(both.where("product_id is null"))

    slots = [r["slot"] for r in documents.select(slot.alias("slot")).distinct().collect()]
    _merge_slots(store, RAW_CATALOG, documents, slot, slots, merged)
    return bronze_catalog(store)


def _month(at: str) -> Column:
    return F.concat_ws("-", F.year(at), F.month(at))


def _merge_slots(
    store: TableStore, name: str, new: DataFrame, slot: Column, slots: list[str], merged: Callable[[DataFrame], DataFrame]
) -> None:
    """Publish ``merged(stored rows)`` for the folders named in ``slots``; others stay as they are."""
    if store.exists(name):
        rows = merged(read_partitions(store, name, "slot", slots))
        rewrite_partitions(store, name, rows.withColumn("slot", slot), "slot", slots)
    else:
        replace_partitioned(store, name, merged(new.limit(0)).withColumn("slot", slot), "slot")


def load_product_catalog(store: TableStore, catalog_docs: DataFrame, landing_files: DataFrame) -> FeedReport:
    """Upsert every listed catalog file's valid documents into the bronze
    catalog, the last in landing order per product; malformed documents go to
    quarantine and the rest of their file loads. Loading again adds nothing."""
    rows, files = _listed(catalog_docs, landing_files, "catalog")
    parsed = catalog_bronze.parse_catalog_docs(rows)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("valid")).alias("loaded"),
        F.count_if(~F.col("valid")).alias("rejected"),
    ).first()
    table = merge_catalog(store, parsed)
    return FeedReport(
        "catalog", files.count(), counts["read"], counts["loaded"], counts["rejected"], table.count()
    )


def stage_orders(store: TableStore, typed: DataFrame) -> tuple[dict, DataFrame]:
    """Write typed records once, accepted ones for bronze orders. Returns that
    change, and all records as `orders_bronze.checked_orders` has them."""
    checked = orders_bronze.checked_orders(typed)
    return store.stage_marked(RAW_ORDERS, checked, "accepted", list(orders_bronze.BRONZE_ORDER_COLUMNS))


def load_sales_orders(
    store: TableStore,
    order_rows: DataFrame,
    landing_files: DataFrame,
    whole_units: bool = False,
    allow_empty: bool = False,
    mode: str = "replace",
) -> FeedReport:
    """Replace (or append to) bronze orders with every listed order file,
    typing fields and quarantining rejected records. When no listed file
    matches the orders feed, the previous table is kept unless
    ``allow_empty``."""
    rows, files = _listed(order_rows, landing_files, "orders")
    fields = orders_bronze.parse_order_fields(rows)
    n_files = files.count()
    if n_files == 0 and not allow_empty and store.exists(RAW_ORDERS):
        table = store.read(RAW_ORDERS)
        return FeedReport("orders", n_files, 0, 0, 0, table.count())
    typed = orders_bronze.type_order_records(orders_bronze.resolve_order_layout(fields), whole_units)
    seen = Observation("orders")
    observed = typed.observe(
        seen,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reject_reason").isNull()).alias("loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    # Typing is most of the work, so each record is typed and written once.
    accepted, checked = stage_orders(store, observed)
    table = store.publish(accepted, keep=mode == "append")
    counts = seen.get
    replace_files(store, ORDER_QUARANTINE, checked.where("not accepted").select("reject.*"), files)
    return FeedReport("orders", n_files, counts["read"], counts["loaded"], counts["rejected"], table.count())


def log_loads(store: TableStore, reports: list[FeedReport], loaded_at) -> None:
    """Append one load-log row per feed."""
    spark = store.spark
    rows = [(*r.as_tuple(), loaded_at) for r in reports]
    store.append(LOAD_LOG, spark.createDataFrame(rows, REPORT_SCHEMA + ", loaded_at timestamp_ntz"))


def ingest_landing_zone(store: TableStore, order_rows: DataFrame, catalog_docs: DataFrame, landing_files: DataFrame, loaded_at=None) -> DataFrame:
    """Load the catalog, then the orders, log both loads and return the
    per-feed report (feed, files, rows_read, rows_loaded, rows_rejected,
    table_rows). A failure in the catalog load stops before orders; every
    table keeps its previous version."""
    catalog = load_product_catalog(store, catalog_docs, landing_files)
    orders = load_sales_orders(store, order_rows, landing_files)
    import datetime as dt

    log_loads(store, [catalog, orders], loaded_at or dt.datetime.now().replace(microsecond=0))
    return store.spark.createDataFrame([catalog.as_tuple(), orders.as_tuple()], REPORT_SCHEMA)


def purge_candidates(landing_files: DataFrame) -> DataFrame:
    """Landed files that a completed load reads (either feed), with feed and
    modification time. Files of no feed are never listed."""
    routed = route_landing_files(landing_files)
    return routed.where(F.col("feed").isNotNull()).select("file_name", "feed", "modified_at")
