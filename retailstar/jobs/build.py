"""Rebuilding silver and gold from bronze, testing gold, refreshing the
dashboard, and the scheduled daily run that chains them with ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from retailstar.jobs import ingest
from retailstar.plans import gold, quality, reports, silver
from retailstar.tables import TableStore

SILVER = ("stg_sales_orders", "stg_product_catalog")
GOLD = ("dim_products", "dim_stores", "dim_customers", "dim_date", "fct_sales")
DASHBOARD = "sales_dashboard"
RUN_LOG = "run_log"


def _snapshot(store: TableStore, name: str) -> DataFrame:
    """The table as of now: its current folders are fixed when called, so
    later publications do not change what this DataFrame reads."""
    return store.read(name)


def build_star_schema(store: TableStore) -> DataFrame:
    """Write the two silver tables and the five gold tables from one bronze
    snapshot, and return (table_name, row_count) for all seven.

    Silver orders are written first and the gold tables read the written
    table: the silver deduplication runs once and its lineage is cut before
    the four marts that share it. Row counts are observed while writing, so
    no table is read again to count it. Every step is deterministic, so a
    rerun on unchanged bronze writes identical tables.
    """
    orders = _snapshot(store, ingest.RAW_ORDERS)
    catalog = ingest.bronze_catalog(store)
    counts: list[tuple[str, Observation]] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        seen = Observation(name)
        counts.append((name, seen))
        return store.replace(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))

    stg_orders = publish("stg_sales_orders", silver.stg_sales_orders(orders))
    stg_products = publish("stg_product_catalog", silver.stg_product_catalog(catalog))
    publish("dim_products", gold.dim_products(stg_products))
    publish("dim_stores", gold.dim_stores(stg_orders))
    publish("dim_customers", gold.dim_customers(stg_orders))
    publish("dim_date", gold.dim_date(stg_orders))
    publish("fct_sales", gold.fct_sales_with_extra(stg_orders, ("city", "province")))
    rows = [(name, seen.get["rows"]) for name, seen in counts]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def gold_tables(store: TableStore) -> dict[str, DataFrame]:
    return {n: store.read(n) for n in GOLD}


def run_model_checks(store: TableStore) -> DataFrame:
    """The twenty declared checks on the published gold tables. Failures are
    reported, never raised: checks do not block the dashboard."""
    return quality.run_model_checks(gold_tables(store))


def refresh_sales_dashboard(store: TableStore) -> DataFrame:
    """Compute and publish every dashboard figure from published gold."""
    g = gold_tables(store)
    fact = g["fct_sales"]
    figures = reports.dashboard_figures(
        reports.sales_kpis(fact),
        reports.revenue_by_month(fact),
        reports.revenue_by_category(fact, g["dim_products"]),
        reports.revenue_by_city(fact),
    )
    return store.replace(DASHBOARD, figures)


def daily_refresh(
    store: TableStore,
    order_rows: DataFrame,
    catalog_docs: DataFrame,
    landing_files: DataFrame,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Ingest, rebuild, test and refresh, in that order, logging each stage.

    Each stage reads only tables the earlier stages published. Failed checks
    do not stop the run. Any failure stops at that stage with a FAILED log
    row and re-raises; every table keeps its last published version.
    Returns (seq, stage, row_count) for the five stages.
    """
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    spark = store.spark
    done: list[tuple[int, str, int]] = []

    def log(seq: int, stage: str, state: str, rows: int | None, error: str | None = None) -> None:
        store.append(
            RUN_LOG,
            spark.createDataFrame(
                [(run_at, seq, stage, state, rows, error)],
                "run_at timestamp_ntz, seq int, stage string, state string, row_count bigint, error_message string",
            ),
        )

    def stage(seq: int, name: str, fn) -> None:
        try:
            rows = int(fn())
        except Exception as e:
            log(seq, name, "FAILED", None, str(e))
            raise
        log(seq, name, "SUCCEEDED", rows)
        done.append((seq, name, rows))

    stage(1, "ingest_catalog", lambda: ingest.load_product_catalog(store, catalog_docs, landing_files).table_rows)
    stage(2, "ingest_orders", lambda: ingest.load_sales_orders(store, order_rows, landing_files).table_rows)
    stage(3, "build_models", lambda: build_star_schema(store).where(F.col("table_name") == "fct_sales").first()["row_count"])
    stage(4, "test_models", lambda: run_model_checks(store).where(~F.col("passed")).count())
    stage(5, "refresh_dashboard", lambda: refresh_sales_dashboard(store).count())
    return spark.createDataFrame(done, "seq int, stage string, row_count bigint")
