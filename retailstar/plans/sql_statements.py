"""Plain SQL statements of what the core queries return.

Each ``sql/<name>.sql`` file states one relation over the landed tables
(order_rows, catalog_docs, landing_files, task_runs) or over other relations
of this folder, in portable SQL. They are an independent statement of the
rules, used by the tests to check the DataFrame plans on any engine that can
read the landed tables (the tests use DuckDB).
"""

from __future__ import annotations

from importlib import resources

# Relations each statement reads, besides the landed tables.
DEPENDS = {
    "parse_order_fields": (),
    "resolve_order_layout": ("parse_order_fields",),
    "typed_order_records": ("resolve_order_layout",),
    "validate_order_rows": ("typed_order_records",),
    "order_rejects": ("typed_order_records",),
    "file_load_audit": ("typed_order_records",),
    "route_landing_files": (),
    "parse_catalog_docs": (),
    "catalog_upsert_state": ("parse_catalog_docs",),
    "stg_sales_orders": ("validate_order_rows",),
    "stg_product_catalog": ("catalog_upsert_state",),
    "dim_products": ("stg_product_catalog",),
    "dim_stores": ("stg_sales_orders",),
    "dim_customers": ("stg_sales_orders",),
    "dim_date": ("stg_sales_orders",),
    "fct_sales": ("stg_sales_orders",),
    "fct_sales_with_city": ("stg_sales_orders",),
    "sales_kpis": ("fct_sales",),
    "revenue_by_category": ("fct_sales", "dim_products"),
    "revenue_by_month": ("fct_sales", "dim_date"),
    "revenue_by_city": ("fct_sales_with_city",),
    "sales_kpis_by_status": ("fct_sales",),
    "daily_revenue": ("fct_sales",),
    "revenue_by_month_category": ("fct_sales", "dim_date", "dim_products"),
    "revenue_by_store_month": ("fct_sales",),
    "top_products_by_revenue": ("fct_sales", "dim_products"),
    "order_status_mix_by_month": ("fct_sales",),
    "check_unique_bronze_order_id": ("validate_order_rows",),
    "check_null_fact_keys": ("fct_sales",),
    "check_orphan_product_ids": ("fct_sales", "dim_products"),
    "orphan_revenue_by_key": ("fct_sales", "dim_products", "dim_stores", "dim_customers", "dim_date"),
    "check_product_dimension_nulls": ("dim_products",),
    "bronze_row_counts": ("validate_order_rows", "catalog_upsert_state"),
    "order_version_history": ("validate_order_rows", "stg_sales_orders"),
    "revenue_changes_by_load": ("validate_order_rows",),
    "order_status_durations": ("validate_order_rows",),
    "publish_checked_gold": ("dim_products", "dim_stores", "dim_customers", "dim_date", "fct_sales"),
    "undo_file_load": ("validate_order_rows", "fct_sales"),
    "customers_also_bought": ("fct_sales", "dim_products"),
    "late_arriving_orders": ("stg_sales_orders",),
    "price_mismatch_orders": ("fct_sales", "dim_products"),
    "total_mismatch_orders": ("fct_sales",),
    "customer_purchase_summary": ("fct_sales",),
    "repeat_customer_rate_by_month": ("fct_sales",),
    "monthly_customer_cohorts": ("fct_sales",),
    "store_city_grain_profile": ("fct_sales_with_city",),
    "customer_city_grain_profile": ("fct_sales_with_city",),
    "catalog_key_conflicts": ("parse_catalog_docs",),
    "purge_candidates": ("route_landing_files",),
    "task_failure_summary": (),
    "recent_task_runs": (),
    "sales_star_view": ("fct_sales_with_city", "dim_products", "dim_stores", "dim_customers", "dim_date"),
    "product_price_history": ("parse_catalog_docs",),
    "store_city_history": ("validate_order_rows",),
    "run_model_checks": ("dim_products", "dim_stores", "dim_customers", "dim_date", "fct_sales"),
    "refresh_sales_dashboard": ("sales_kpis", "revenue_by_month", "revenue_by_category", "revenue_by_city"),
    "build_star_schema": (
        "stg_sales_orders",
        "stg_product_catalog",
        "dim_products",
        "dim_stores",
        "dim_customers",
        "dim_date",
        "fct_sales",
    ),
    "customer_city_history": ("validate_order_rows",),
    "quarantine_reason_summary": ("order_rejects",),
    "revenue_by_province_month": ("fct_sales_with_city",),
    "revenue_by_store_city": ("fct_sales_with_city",),
    "catalog_price_change_impact": ("fct_sales", "product_price_history"),
    "backfill_daily_ingest": ("validate_order_rows", "parse_catalog_docs"),
    "streaming_task_failures": (),
    "daily_refresh": (
        "catalog_upsert_state",
        "validate_order_rows",
        "fct_sales",
        "run_model_checks",
        "refresh_sales_dashboard",
    ),
    "sales_kpis_whole_units": ("typed_order_records",),
    "ingest_landing_zone": ("route_landing_files", "parse_catalog_docs", "catalog_upsert_state", "typed_order_records"),
}

# Jobs and streams whose result is, by design, one of the relations above.
SAME_AS = {
    "load_sales_orders": "validate_order_rows",
    "evolve_order_schema": "validate_order_rows",
    "ingest_incremental_stream": "validate_order_rows",
    "load_product_catalog": "catalog_upsert_state",
    "streaming_latest_orders": "stg_sales_orders",
    "streaming_product_dimension": "dim_products",
    "streaming_daily_revenue": "daily_revenue",
    "incremental_fact_merge": "fct_sales",
}


def statement(name: str) -> str:
    """The SQL text of one relation, without its dependencies."""
    text = resources.files("retailstar.plans").joinpath("sql", f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def assembled_sql(name: str) -> str:
    """A self-contained query for ``name``: its upstream relations as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in DEPENDS[n]:
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{statement(n)}\n)" for n in order[:-1]]
    body = statement(name)
    if ctes and body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def all_statements() -> dict[str, str]:
    """Self-contained SQL for every relation that is a query of its own."""
    out = {n: assembled_sql(n) for n in DEPENDS if n != "typed_order_records"}
    out.update({n: assembled_sql(r) for n, r in SAME_AS.items()})
    return out
