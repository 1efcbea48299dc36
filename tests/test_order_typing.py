"""Typing, layout resolution and quarantine of landed order records, on
records built here (made up for the test), including malformed ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.plans import gold, orders_bronze, reports, silver
from retailstar.sources.landing import ORDER_ROWS_SCHEMA

LOAD = dt.datetime(2027, 1, 2, 7, 30)
OLD = "landing/sales_orders_old.csv"
NEW = "landing/sales_orders_new.csv"


def rec(file, *fields):
    fields = list(fields) + [None] * (11 - len(fields))
    return (file, *fields, LOAD)


ROWS = [
    rec(OLD, "order_id", "customer_id", "store_id", "city", "province", "product_id", "quantity", "unit_price_cad", "total_amount_cad", "transaction_timestamp"),
    rec(OLD, "O1", "C1", "S1", "Aton", "AB", "P1", "2", "10.50", "21.00", "2026-01-05 09:00:00"),
    rec(OLD, "O2", "C2", "S1", "Beton", "AB", "P2", "1", "99.99", "99.99", "2026-04-10 12:00:00"),
    rec(NEW, "order_id", "customer_id", "store_id", "city", "province", "product_id", "quantity", "unit_price_cad", "total_amount_cad", "order_status", "transaction_timestamp"),
    rec(NEW, "O1", "C1", "S1", "Aton", "AB", "P1", "3", "10.50", "31.50", "shipped", "2026-01-06 09:00:00"),
    rec(NEW, "O3", "C1", "S2", "Ceton, East", "AB", "P2", "1", "99.99", "99.99", "cancelled", "2027-01-01 00:00:00"),
    rec(NEW, "O4", "NULL", "null", "Aton", "AB", "P9", "1", "5.00", "5.00", "returned", "2026-02-01 08:00:00"),
    rec(NEW, "O5", "C3", "S2", "Aton", "AB", "P1", "1", "10.50", "10.50", "", ""),
    rec(NEW, "O6", "C3", "S2", "Aton", "AB", "P1", "two", "10.50", "21.00", "shipped", "2026-02-02 08:00:00"),
    rec(NEW, "O7", "C3", "S2", "Aton", "AB", "P1", "1", "10.50", "10.50", "shipped", ""),
    rec(NEW, "O8", "C3", "S2", "Aton", "ABCDEFGHIJK", "P1", "1", "10.50", "10.50", "shipped", "2026-02-03 08:00:00"),
    rec(NEW, "O9", "C3", "S2", "Aton", "AB", "P1", "1", "10.50", "100000000", "shipped", "2026-02-04 08:00:00"),
    rec(NEW, "", "C2", "S1", "Aton", "AB", "P1", "1", "10.50", "10.50", "delivered", "2026-03-01 08:00:00"),
    rec(NEW, "", "C2", "S1", "Aton", "AB", "P1", "2", "10.50", "21.00", "delivered", "2026-03-02 08:00:00"),
    rec("landing/Sales_Orders_x.CSV", "OX", "C1", "S1", "Aton", "AB", "P1", "1", "1.00", "1.00", "shipped", "2026-03-02 08:00:00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, ORDER_ROWS_SCHEMA)


def test_layout_and_null_tokens(raw):
    fields = orders_bronze.parse_order_fields(raw)
    assert fields.count() == 12  # headers and the upper-case file are dropped
    r = {x["order_id"]: x for x in orders_bronze.resolve_order_layout(fields).collect()}
    assert r["O2"]["layout"] == "old" and r["O2"]["order_status"] is None
    assert r["O1"]["layout"] == "new" or r["O1"]["layout"] == "old"
    assert r["O4"]["customer_id"] is None and r["O4"]["store_id"] is None
    assert r["O5"]["order_status"] is None and r["O5"]["time_text"] is None
    assert r["O7"]["layout"] == "old" and r["O7"]["time_text"] == "shipped"


def test_accept_and_reject(raw):
    acc = orders_bronze.validate_order_rows(raw)
    rej = {x["order_id"]: x["reason"] for x in orders_bronze.order_rejects(raw).collect()}
    assert acc.count() == 8
    assert rej == {"O6": "quantity", "O7": "transaction_timestamp", "O8": "length", "O9": "total_amount_cad"}
    o3 = acc.where("order_id = 'O3'").first()
    assert o3["transaction_timestamp"] == dt.datetime(2027, 1, 1)
    assert o3["unit_price_cad"] == Decimal("99.99") and o3["_ingested_at"] == LOAD


@pytest.mark.parametrize(
    "text,expected",
    [("2.5", 3), ("-2.5", -3), ("1.0", 1), (" 3", 3), ("3 ", 3), ("3 units", None), ("two", None), ("1e3", None), ("9999999999", 9999999999), ("10000000000", None)],
)
def test_quantity_rules(spark, text, expected):
    from retailstar.functions.numbers import parse_whole_number

    got = spark.createDataFrame([(text,)], "t string").select(parse_whole_number(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("89.9", "89.90"), ("$89.99", None), ("1,299.00", None), ("N/A", None), ("12.999", "13.00"), ("12.995", "13.00"), ("-1.005", "-1.01"), ("99999999.99", "99999999.99"), ("99999999.995", None), (".5", "0.50")],
)
def test_money_rules(spark, text, expected):
    from retailstar.functions.numbers import parse_money

    got = spark.createDataFrame([(text,)], "t string").select(parse_money(F.col("t"))).first()[0]
    assert got == (Decimal(expected) if expected else None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-05 09:00:00", dt.datetime(2026, 1, 5, 9)),
        ("2026-01-05T09:00:00", dt.datetime(2026, 1, 5, 9)),
        ("2026-01-05", dt.datetime(2026, 1, 5)),
        ("05/01/2026 09:00", None),
        ("2026-02-30", None),
        ("2026-01-05 25:00:00", None),
        ("2026", None),
    ],
)
def test_time_rules(spark, text, expected):
    from retailstar.functions.times import parse_order_time

    got = spark.createDataFrame([(text,)], "t string").select(parse_order_time(F.col("t"))).first()[0]
    assert got == expected


def test_silver_gold_and_reports(raw):
    bronze = orders_bronze.validate_order_rows(raw)
    stg = silver.stg_sales_orders(bronze)
    rows = {x["order_id"]: x for x in stg.collect()}
    assert set(rows) == {"O1", "O2", "O3", "O4", "O5", None}
    assert rows["O1"]["total_amount_cad"] == Decimal("31.50")
    assert rows[None]["total_amount_cad"] == Decimal("21.00")
    stores = {x["store_id"]: x["city"] for x in gold.dim_stores(stg).collect()}
    assert stores == {"S1": "Beton", "S2": "Ceton, East"}
    customers = {x["customer_id"]: x["city"] for x in gold.dim_customers(stg).collect()}
    assert customers == {"C1": "Ceton, East", "C2": "Beton", "C3": "Aton"}
    dates = gold.dim_date(stg)
    assert dates.count() == 5
    assert tuple(dates.where("date_key = '2027-01-01'").first()) == (dt.date(2027, 1, 1), 2027, 1, "Jan", 1, "Fri", 53, 1)
    fact = gold.fct_sales(stg)
    k = reports.sales_kpis(fact).first()
    assert (k["total_revenue"], k["total_orders"], k["average_order_value"], k["units_sold"]) == (
        Decimal("267.98"), 5, Decimal("53.60"), 9)
    city = {x["city"]: x["revenue"] for x in reports.revenue_by_city(gold.fct_sales_with_city(stg)).collect()}
    assert city == {"Aton": Decimal("68.00"), "Beton": Decimal("99.99"), "Ceton, East": Decimal("99.99")}
    months = {(x["year"], x["month"]): x["revenue"] for x in reports.revenue_by_month(fact).collect()}
    assert months == {(2026, 1): Decimal("31.50"), (2026, 2): Decimal("5.00"), (2026, 3): Decimal("21.00"),
                      (2026, 4): Decimal("99.99"), (2027, 1): Decimal("99.99"), (None, None): Decimal("10.50")}


def test_whole_units(raw):
    bronze = orders_bronze.validate_order_rows(raw, whole_units=True)
    fact = gold.fct_sales(silver.stg_sales_orders(bronze))
    assert reports.sales_kpis(fact).first()["total_revenue"] == Decimal("269.00")


def test_file_audit(spark, raw):
    listing = spark.createDataFrame(
        [(OLD, 10, LOAD), (NEW, 10, LOAD), ("landing/sales_orders_empty.csv", 1, LOAD), ("landing/x.csv.bak", 1, LOAD)],
        "file_name string, byte_size bigint, modified_at timestamp_ntz",
    )
    audit = {x["file_name"]: x for x in orders_bronze.file_load_audit(raw, listing).collect()}
    assert set(audit) == {OLD, NEW, "landing/sales_orders_empty.csv"}
    assert (audit[OLD]["layout"], audit[OLD]["rows_read"], audit[OLD]["rows_accepted"]) == ("old", 2, 2)
    assert (audit[NEW]["layout"], audit[NEW]["rows_read"], audit[NEW]["rows_rejected"]) == ("new", 10, 4)
    e = audit["landing/sales_orders_empty.csv"]
    assert (e["layout"], e["rows_read"], e["rows_accepted"], e["rows_rejected"]) == (None, 0, 0, 0)
