"""Loads that run twice, stop halfway or meet odd files lose and repeat nothing.
The files and documents are made up for the test."""

import datetime as dt
import os

from retailstar.jobs import ingest
from retailstar.plans import catalog_bronze, orders_bronze
from retailstar.sources.landing import CATALOG_DOCS_SCHEMA, landed_tables
from retailstar.sources.tables import read_source
from retailstar.streaming import jobs
from retailstar.tables import TableStore

AT = dt.datetime(2026, 1, 1, 7, 0)
CATALOG = "landing/product_catalog_01012026.json"


def test_second_load_adds_nothing(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    tables = [read_source(spark, small, n) for n in ("order_rows", "catalog_docs", "landing_files")]
    names = (ingest.RAW_ORDERS, ingest.RAW_CATALOG, ingest.ORDER_QUARANTINE, ingest.CATALOG_QUARANTINE)
    sizes = []
    for _ in range(2):
        ingest.ingest_landing_zone(store, *tables)
        sizes.append([store.read(n).count() for n in names])
    assert sizes[0] == sizes[1] and min(sizes[0][:3]) > 0


def test_daily_revenue_survives_a_stop_after_silver(spark, small, tmp_path):
    """A batch whose silver was published before the stop still reaches the daily totals."""
    rows = read_source(spark, small, "order_rows")
    source = str(tmp_path / "landing")
    rows.coalesce(1).write.parquet(source)
    store = TableStore(spark, str(tmp_path / "store"))
    jobs.merge_silver(store, orders_bronze.validate_order_rows(rows))
    got = jobs.daily_revenue_stream(spark, source, store, str(tmp_path / "checkpoint"))
    from retailstar import queries as Q

    assert sorted(map(str, got.collect())) == sorted(map(str, Q.daily_revenue(spark, small).collect()))


def test_only_a_single_object_is_a_valid_document(spark):
    texts = {
        '{"product_id":"A"}': True,
        '{"product_id":"A"} {"x":1}': False,
        '{"product_id":"A"},{"x":1}': False,
        '{"product_id":"A"} junk }': False,
        '{"product_id":"A"} ] [ {"x":1}': False,
        '{"a":1,"a":2}': False,
        "[1]": False,
    }
    docs = spark.createDataFrame([(CATALOG, k, t, AT) for k, t in enumerate(texts)], CATALOG_DOCS_SCHEMA)
    got = {r["payload"]: r["valid"] for r in catalog_bronze.parse_catalog_docs(docs).collect()}
    assert got == texts


def test_whole_dollar_loads_accept_the_same_rows(spark):
    from pyspark.sql import functions as F

    from retailstar.functions.numbers import parse_money

    df = spark.createDataFrame([("99999999.60",), ("100000000",)], "t string")
    got = df.select(parse_money(F.col("t")).alias("cents"), parse_money(F.col("t"), True).alias("whole")).collect()
    assert [(str(r[0]), str(r[1])) for r in got] == [("99999999.60", "100000000.00"), ("None", "None")]


def test_odd_names_and_damaged_catalogs_keep_every_document(spark, tmp_path):
    files = {
        "product_catalog_a+b %41.json": '[{"product_id":"P1"},{"product_id":"P2"}]',
        "product_catalog_one.json": '{"product_id":"P3"}',
        "product_catalog_cut.json": '[{"product_id":"P4"}, {"product_id":"P5"},\n{"product_id":"P6',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    _, docs, listing = landed_tables(spark, str(tmp_path))
    assert {os.path.basename(r["file_name"]) for r in listing.collect()} == set(files)
    parsed = catalog_bronze.parse_catalog_docs(docs).collect()
    assert sorted(r["product_id"] for r in parsed if r["valid"]) == ["P1", "P2", "P3", "P4", "P5"]
    assert [os.path.basename(r["file_name"]) for r in parsed if not r["valid"]] == ["product_catalog_cut.json"]
    assert {os.path.basename(r["file_name"]) for r in parsed} == set(files)
