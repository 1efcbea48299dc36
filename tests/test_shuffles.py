"""Large tables are shuffled no more often than their results need. The rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar import tables
from retailstar.jobs import compare, incremental, ingest, undo
from retailstar.plans import gold, history, propensity, silver
from retailstar.sources.landing import ORDER_ROWS_SCHEMA
from retailstar.streaming import jobs
from retailstar.tables import TableStore

PRODUCTS = "product_id string, product_name string, category string, subcategory string"


@pytest.fixture
def no_automatic_broadcast(spark):
    """Small test tables would otherwise be broadcast whatever the code asks for."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]


def silver_orders(spark):
    return silver.stg_sales_orders(spark.createDataFrame([], incremental.BRONZE_ORDER_SCHEMA))


def test_schema_history_shuffles_no_order(spark, tmp_path, no_automatic_broadcast):
    written = []

    class Watched(TableStore):
        def replace(self, name, df, partition_by=None):
            written.append(df)
            return super().replace(name, df, partition_by)

    incremental.load_with_schema_history(Watched(spark, str(tmp_path)), spark.createDataFrame([], ORDER_ROWS_SCHEMA))
    assert written and not shuffled_joins(written[0])


def test_star_view_shuffles_the_fact_for_products_and_customers_only(spark, no_automatic_broadcast):
    orders = silver_orders(spark)
    view = gold.sales_star_view(
        gold.fct_sales_with_city(orders), spark.createDataFrame([], PRODUCTS), gold.dim_stores(orders), gold.dim_customers(orders), gold.dim_date(orders)
    )
    assert len(shuffled_joins(view)) == 2


def test_scoring_shuffles_no_order(spark, no_automatic_broadcast):
    rows = "order_id string, returned int, fold bigint, category string, quantity_band string, price_band string"
    scored = propensity.score_orders(spark.createDataFrame([], rows))
    assert not [line for line in shuffled_joins(scored) if "LeftOuter" in line]


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_orders_are_sorted_only_after_their_shuffle(spark):
    per_load = history.versions_per_load(spark.createDataFrame([], incremental.BRONZE_ORDER_SCHEMA))
    for orders in (silver_orders(spark), per_load):
        plan = orders._jdf.queryExecution().executedPlan().toString()
        assert "Sort" in plan and "Sort" not in plan.rsplit("Exchange", 1)[1]


def test_large_order_tables_are_sorted_in_more_tasks(spark):
    for ids, tasks in ((10, 8), (1 << 27, 200)):
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in incremental.BRONZE_ORDER_SCHEMA.fields[1:]]
        orders = spark.range(ids).select(F.col("id").cast("string").alias("order_id"), *columns)
        assert f", {tasks})" in exchanges(silver.stg_sales_orders(orders))[0]


@pytest.fixture
def written(monkeypatch):
    """What is written in folders, as it is shuffled for that."""
    frames, spread = [], tables._spread
    monkeypatch.setattr(tables, "_spread", lambda *args: frames.append(spread(*args)) or frames[-1])
    return frames


def test_a_stream_merge_shuffles_stored_and_new_orders_once(spark, tmp_path, written):
    store, order = TableStore(spark, str(tmp_path)), ("SO-1", *[None] * 12)
    for _ in range(2):
        jobs.merge_silver(store, spark.createDataFrame([order], incremental.BRONZE_ORDER_SCHEMA))
    assert [len(exchanges(df)) for df in written] == [1, 1]
    assert store.read("stg_sales_orders").count() == 1


def test_new_sales_are_shuffled_once_to_be_stored(spark, tmp_path, written):
    incremental.merge_new_orders(TableStore(spark, str(tmp_path)), spark.createDataFrame([], incremental.BRONZE_ORDER_SCHEMA))
    assert [len(exchanges(df)) for df in written] == [1]


def test_a_load_types_each_order_once(spark, tmp_path):
    quarantined = []

    class Watched(TableStore):
        def replace(self, name, df, partition_by=None):
            quarantined.append((name, df._jdf.queryExecution().executedPlan().toString()))
            return super().replace(name, df, partition_by)

    file, at = "landing/sales_orders_01072025_r00.csv", dt.datetime(2025, 7, 1, 7)
    order = lambda key, quantity: (file, key, "C1", "ST-101", "Banff", "AB", "P1", quantity, "2.50", "5.00", "2025-06-30", None, at)
    rows = spark.createDataFrame([order("SO-1", "2"), order("SO-2", "two")], ORDER_ROWS_SCHEMA)
    store = Watched(spark, str(tmp_path))
    for _ in range(2):
        report = ingest.load_sales_orders(store, rows, spark.createDataFrame([(file,)], "file_name string"))
        assert (report.rows_read, report.rows_loaded, report.rows_rejected, report.table_rows) == (2, 1, 1, 1)
    assert [(r["order_id"], r["quantity"]) for r in store.read(ingest.RAW_ORDERS).collect()] == [("SO-1", 2)]
    assert [(r["order_id"], r["quantity"], r["reason"], r["layout"]) for r in store.read(ingest.ORDER_QUARANTINE).collect()] == [("SO-2", "two", "quantity", "old")]
    assert [name for name, _ in quarantined] == [ingest.ORDER_QUARANTINE] * 2
    assert not any("try_cast" in plan for _, plan in quarantined)


def test_one_shuffle_gives_the_orders_of_two_builds(spark):
    orders = compare.orders_then_and_now(spark.createDataFrame([], ORDER_ROWS_SCHEMA), F.lit("2026-01-01").cast("timestamp_ntz"))
    assert len(exchanges(orders)) == 1


def test_published_orders_are_shuffled_once(spark, tmp_path, written):
    undo.publish_orders(TableStore(spark, str(tmp_path)), spark.createDataFrame([], incremental.BRONZE_ORDER_SCHEMA))
    assert [len(exchanges(df)) for df in written] == [0, 1, 0]
