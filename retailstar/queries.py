"""Runnable queries: each takes a SparkSession and the folder of landed
tables (order_rows, catalog_docs, landing_files, task_runs as Parquet) and
returns a lazy DataFrame. They chain the plans from raw rows to the report,
so every query reads the whole landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans import (
    catalog_attributes,
    catalog_bronze,
    estimates,
    forecast,
    gold,
    history,
    orders_bronze,
    propensity,
    quality,
    reports,
    silver,
    tasks,
)
from retailstar.sources.landing import route_landing_files as _route
from retailstar.sources.tables import read_source


# ---- sources -------------------------------------------------------------
def _order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_rows")


def _catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "catalog_docs")


def _landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "landing_files")


def _task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "task_runs")


# ---- bronze --------------------------------------------------------------
def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file routed to 'orders', 'catalog' or no feed by name."""
    return _route(_landing_files(spark, data_dir))


def parse_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-feed records as untyped fields, header lines dropped."""
    return orders_bronze.parse_order_fields(_order_rows(spark, data_dir))


def resolve_order_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records with the old or new field layout resolved."""
    return orders_bronze.resolve_order_layout(parse_order_fields(spark, data_dir))


def validate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders: typed records that pass every check."""
    return orders_bronze.validate_order_rows(_order_rows(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined order records with the reason they failed."""
    return orders_bronze.order_rejects(_order_rows(spark, data_dir))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed order file: layout, rows read, accepted and rejected."""
    return orders_bronze.file_load_audit(_order_rows(spark, data_dir), _landing_files(spark, data_dir))


def parse_catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents with validity and extracted product_id."""
    return catalog_bronze.parse_catalog_docs(_catalog_docs(spark, data_dir))


def catalog_upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze catalog after upserting every landed file in order."""
    return catalog_bronze.catalog_upsert_state(parse_catalog_docs(spark, data_dir))


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files carrying one product more than once."""
    return catalog_bronze.catalog_key_conflicts(parse_catalog_docs(spark, data_dir))


# ---- silver and gold -----------------------------------------------------
def _shared_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders written once to the session's checkpoint folder, for
    queries that read them several times (each gold model, each check).
    Recomputing silver would re-type and re-shuffle the raw rows per use;
    the checkpoint also cuts the lineage, so a lost executor recomputes
    from the written silver, not from the raw rows."""
    from retailstar.session import shared_dir

    shared_dir(spark)
    return stg_sales_orders(spark, data_dir).checkpoint(eager=True)


def stg_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders: the latest loaded version of each order."""
    return silver.stg_sales_orders(validate_order_rows(spark, data_dir))


def stg_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver products: typed fields of each product's stored document."""
    return silver.stg_product_catalog(catalog_upsert_state(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold product dimension."""
    return gold.dim_products(stg_product_catalog(spark, data_dir))


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold store dimension."""
    return gold.dim_stores(stg_sales_orders(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customer dimension."""
    return gold.dim_customers(stg_sales_orders(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold date dimension."""
    return gold.dim_date(stg_sales_orders(spark, data_dir))


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold sales fact."""
    return gold.fct_sales(stg_sales_orders(spark, data_dir))


def fct_sales_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with the order's shipping city and province."""
    return gold.fct_sales_with_city(stg_sales_orders(spark, data_dir))


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact joined to all four dimensions."""
    stg = _shared_silver(spark, data_dir)
    return gold.sales_star_view(
        gold.fct_sales_with_city(stg),
        dim_products(spark, data_dir),
        gold.dim_stores(stg),
        gold.dim_customers(stg),
        gold.dim_date(stg),
    )


# ---- reports -------------------------------------------------------------
def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, orders, average order value and units."""
    return reports.sales_kpis(fct_sales(spark, data_dir))


def sales_kpis_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs per order status."""
    return reports.sales_kpis_by_status(fct_sales(spark, data_dir))


def sales_kpis_whole_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs with money rounded to whole dollars while typing."""
    bronze = orders_bronze.validate_order_rows(_order_rows(spark, data_dir), whole_units=True)
    return reports.sales_kpis(gold.fct_sales(silver.stg_sales_orders(bronze)))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per date."""
    return reports.daily_revenue(fct_sales(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in calendar order."""
    return reports.revenue_by_month(fct_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product category."""
    return reports.revenue_by_category(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def revenue_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and category."""
    return reports.revenue_by_month_category(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per shipping city."""
    return reports.revenue_by_city(fct_sales_with_city(spark, data_dir))


def revenue_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per store and month."""
    return reports.revenue_by_store_month(fct_sales(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per category."""
    return reports.top_products_by_revenue(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def order_status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders per status and month."""
    return reports.order_status_mix_by_month(fct_sales(spark, data_dir))


def refresh_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure: KPIs and revenue by month, category, city."""
    stg = _shared_silver(spark, data_dir)
    fact = gold.fct_sales(stg)
    return reports.dashboard_figures(
        reports.sales_kpis(fact),
        reports.revenue_by_month(fact),
        reports.revenue_by_category(fact, dim_products(spark, data_dir)),
        reports.revenue_by_city(gold.fct_sales_with_city(stg)),
    )


# ---- checks --------------------------------------------------------------
def _gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    stg = _shared_silver(spark, data_dir)
    return {
        "dim_products": dim_products(spark, data_dir),
        "dim_stores": gold.dim_stores(stg),
        "dim_customers": gold.dim_customers(stg),
        "dim_date": gold.dim_date(stg),
        "fct_sales": gold.fct_sales(stg),
    }


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from the landed files, then run the twenty declared key checks on it."""
    from retailstar.jobs import build, ingest

    store = _store(spark, "run_model_checks")
    ingest.load_product_catalog(store, _catalog_docs(spark, data_dir), _landing_files(spark, data_dir))
    ingest.load_sales_orders(store, _order_rows(spark, data_dir), _landing_files(spark, data_dir))
    build.build_star_schema(store)
    return build.run_model_checks(store)


def check_unique_bronze_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids repeated in bronze."""
    return quality.check_unique_order_id(validate_order_rows(spark, data_dir))


def check_null_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a NULL key column."""
    return quality.check_null_fact_keys(fct_sales(spark, data_dir))


def check_orphan_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose product is not in the product dimension."""
    return quality.check_orphan_product_ids(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def orphan_revenue_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and revenue per fact-to-dimension relationship."""
    g = _gold(spark, data_dir)
    return quality.orphan_revenue_by_key(g["fct_sales"], g)


def check_product_dimension_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows failing the not-null checks."""
    return quality.check_product_dimension_nulls(dim_products(spark, data_dir))


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each bronze table."""
    return quality.row_counts(
        {
            "raw_sales_orders": validate_order_rows(spark, data_dir),
            "raw_product_catalog": catalog_upsert_state(spark, data_dir),
        }
    )


# ---- history -------------------------------------------------------------
def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, files, load period and statuses of every order."""
    return history.order_version_history(validate_order_rows(spark, data_dir))


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order versions loaded more than seven days after the sale."""
    return history.late_arriving_orders(stg_sales_orders(spark, data_dir))


def price_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sold at a price other than the current catalog price."""
    return history.price_mismatch_orders(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def total_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total is not quantity times unit price."""
    return history.total_mismatch_orders(fct_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog price periods of every product."""
    return history.product_price_history(parse_catalog_docs(spark, data_dir))


def store_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of the city and province shown for each store."""
    return history.store_city_history(validate_order_rows(spark, data_dir))


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of the city and province shown for each customer."""
    return history.customer_city_history(validate_order_rows(spark, data_dir))


def revenue_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which load changed the revenue of which month, and by how much."""
    return history.revenue_changes_by_load(validate_order_rows(spark, data_dir))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days that orders stay in one status before the next, per store."""
    return history.order_status_durations(validate_order_rows(spark, data_dir))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order records per file and reason, with an example order id."""
    return history.quarantine_reason_summary(order_rejects(spark, data_dir))


def revenue_by_province_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per shipping province and month."""
    return reports.revenue_by_province_month(fct_sales_with_city(spark, data_dir))


def revenue_by_store_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per selling store and shipping city."""
    return reports.revenue_by_store_city(fct_sales_with_city(spark, data_dir))


def catalog_price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales under each catalog price period of a product."""
    return history.catalog_price_change_impact(fct_sales(spark, data_dir), product_price_history(spark, data_dir))


# ---- run log -------------------------------------------------------------
def recent_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest task's runs in the two hours up to its latest schedule."""
    return tasks.recent_task_runs(_task_runs(spark, data_dir))


def task_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run outcomes, failure rate, last success and last error per task."""
    return tasks.task_failure_summary(_task_runs(spark, data_dir))


# ---- catalog attributes --------------------------------------------------
def product_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current product attribute with its value and JSON type."""
    return catalog_attributes.product_attributes_long(stg_product_catalog(spark, data_dir))


def catalog_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute keys and value types of the current catalog."""
    return catalog_attributes.catalog_attribute_profile(product_attributes_long(spark, data_dir))


# ---- estimates, samples, models ------------------------------------------
def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return estimates.approx_distinct_customers_by_month(fct_sales(spark, data_dir))


def approx_order_value_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated order value quantiles per category."""
    return estimates.approx_order_value_quantiles_by_category(fct_sales(spark, data_dir), dim_products(spark, data_dir))


def approx_top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products selling at least one percent of all units."""
    return estimates.top_products_by_units_share(fct_sales(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of facts within each store."""
    return estimates.stratified_order_sample(fct_sales(spark, data_dir))


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold return probability of delivered and returned orders."""
    from retailstar.session import shared_dir

    shared_dir(spark)
    rows = propensity.labelled_orders(fct_sales(spark, data_dir), dim_products(spark, data_dir))
    return propensity.score_orders(rows.checkpoint(eager=True))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue forecast for four weeks after the last sale date."""
    return forecast.daily_revenue_forecast(daily_revenue(spark, data_dir))


# ---- jobs that publish tables --------------------------------------------
def _store(spark: SparkSession, job: str):
    from retailstar.session import new_run_dir
    from retailstar.tables import TableStore

    return TableStore(spark, new_run_dir(spark, job))


def load_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze orders from every listed order file; the published table."""
    from retailstar.jobs import ingest

    store = _store(spark, "load_sales_orders")
    ingest.load_sales_orders(store, _order_rows(spark, data_dir), _landing_files(spark, data_dir))
    return store.read(ingest.RAW_ORDERS)


def load_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every listed catalog file; the published bronze catalog."""
    from retailstar.jobs import ingest

    store = _store(spark, "load_product_catalog")
    ingest.load_product_catalog(store, _catalog_docs(spark, data_dir), _landing_files(spark, data_dir))
    return ingest.bronze_catalog(store)


def ingest_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog then the orders; the per-feed load report."""
    from retailstar.jobs import ingest

    store = _store(spark, "ingest_landing_zone")
    return ingest.ingest_landing_zone(
        store, _order_rows(spark, data_dir), _catalog_docs(spark, data_dir), _landing_files(spark, data_dir)
    )


def purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files a completed load read and may remove."""
    from retailstar.jobs import ingest

    return ingest.purge_candidates(_landing_files(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then rebuild silver and gold; row counts of the seven tables."""
    from retailstar.jobs import build, ingest

    store = _store(spark, "build_star_schema")
    ingest.load_product_catalog(store, _catalog_docs(spark, data_dir), _landing_files(spark, data_dir))
    ingest.load_sales_orders(store, _order_rows(spark, data_dir), _landing_files(spark, data_dir))
    return build.build_star_schema(store)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: ingest, rebuild, test, refresh; one row per stage."""
    from retailstar.jobs import build

    store = _store(spark, "daily_refresh")
    return build.daily_refresh(
        store, _order_rows(spark, data_dir), _catalog_docs(spark, data_dir), _landing_files(spark, data_dir)
    )


def evolve_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders read across the change that added order_status."""
    from retailstar.jobs import incremental

    store = _store(spark, "evolve_order_schema")
    return incremental.load_with_schema_history(store, _order_rows(spark, data_dir))


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built up to the middle of the landing history, then merged
    with the later files."""
    from retailstar.jobs import incremental

    rows = _order_rows(spark, data_dir)
    store = _store(spark, "incremental_fact_merge")
    return incremental.incremental_fact_merge(store, rows, incremental.midpoint(rows, "landed_at"))


def dim_products_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension as of the middle of the catalog history."""
    from retailstar.jobs import incremental

    docs = _catalog_docs(spark, data_dir)
    return incremental.dim_products_as_of(docs, incremental.midpoint(docs, "landed_at"))


def sales_kpis_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs as of the middle of the order history."""
    from retailstar.jobs import incremental

    rows = _order_rows(spark, data_dir)
    return incremental.sales_kpis_as_of(rows, incremental.midpoint(rows, "landed_at"))


def backfill_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 07:30 runs replayed over the whole history."""
    from retailstar.jobs import incremental

    store = _store(spark, "backfill_daily_ingest")
    return incremental.backfill_daily_ingest(store, _order_rows(spark, data_dir), _catalog_docs(spark, data_dir))


def reload_repaired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined orders that could be repaired and were loaded into bronze."""
    from retailstar.jobs import ingest, repair
    from retailstar.plans.repairs import files_with_status

    rows, store = _order_rows(spark, data_dir), _store(spark, "reload_repaired_orders")
    fields = orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(rows))
    typed = orders_bronze.type_order_records(fields)
    store.replace(ingest.RAW_ORDERS, orders_bronze.accepted_orders(typed))
    store.replace(ingest.ORDER_QUARANTINE, orders_bronze.quarantined_orders(typed))
    return repair.reload_repaired_orders(store, files_with_status(rows))


def compare_gold_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows that the loads of the last 30 days added, removed or changed."""
    from retailstar.jobs import compare

    rows, docs = _order_rows(spark, data_dir), _catalog_docs(spark, data_dir)
    latest = rows.select("landed_at").union(docs.select("landed_at")).agg(F.max("landed_at")).first()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr("INTERVAL 30 DAYS")
    return compare.compare_gold_builds(_store(spark, "compare_gold_builds"), rows, docs, cutoff)


def publish_checked_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold published without the rows that fail a declared check."""
    from retailstar.jobs import checked_gold, compare

    store = _store(spark, "publish_checked_gold")
    gold_tables = compare.build_gold(store, "stg_sales_orders", _order_rows(spark, data_dir), _catalog_docs(spark, data_dir))
    return checked_gold.publish_checked_gold(store, gold_tables)


def undo_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that change when the file in the middle of the history is taken back."""
    from retailstar.jobs import undo

    store = _store(spark, "undo_file_load")
    undo.publish_orders(store, validate_order_rows(spark, data_dir))
    return undo.undo_file_load(store, undo.middle_file(store.read("raw_sales_orders")))
