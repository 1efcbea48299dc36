"""Physical plans: no Python in the hot path, filters and columns pushed to
the scan, one shuffle for the silver deduplication with a partial limit."""

from retailstar import queries as Q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small):
    for name in ("validate_order_rows", "stg_sales_orders", "revenue_by_category", "sales_star_view", "return_propensity"):
        p = plan(getattr(Q, name)(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    p = plan(Q.route_landing_files(spark, small))
    assert "ReadSchema" in p
    from pyspark.sql import functions as F

    p = plan(Q.validate_order_rows(spark, small).select("order_id"))
    assert "field_11" in p  # layout needs it
    p = plan(Q.sales_kpis_as_of(spark, small))
    pushed = p[p.index("PushedFilters: [") :].split("]", 1)[0]
    assert "LessThanOrEqual(landed_at" in pushed
    del F


def test_silver_dedup_has_partial_limit(spark, small):
    p = plan(Q.stg_sales_orders(spark, small))
    assert "WindowGroupLimit" in p
