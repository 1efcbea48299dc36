"""Reading real landing folders: routing by name, positional CSV with
quotes, short rows and null tokens, JSON arrays and JSON Lines. The files
are made up for the test."""

import os
import tempfile
from decimal import Decimal

from retailstar.plans import catalog_bronze, gold, orders_bronze, reports, silver
from retailstar.sources.landing import landed_tables, read_landing_json

OLD_CSV = """order_id,customer_id,store_id,city,province,product_id,quantity,unit_price_cad,total_amount_cad,transaction_timestamp
O1,C1,S1,Aton,AB,P1,2,10.50,21.00,2026-01-05 09:00:00
O2,C2,S1,Beton,AB,P2,1,99.99,99.99,2026-04-10 12:00:00
"""
NEW_CSV = """order_id,customer_id,store_id,city,province,product_id,quantity,unit_price_cad,total_amount_cad,order_status,transaction_timestamp
O1,C1,S1,Aton,AB,P1,3,10.50,31.50,shipped,2026-01-06 09:00:00
O3,C1,S2,"Ceton, East",AB,P2,1,99.99,99.99,cancelled,2027-01-01 00:00:00
O4,NULL,null,Aton,AB,P9,1,5.00,5.00,returned,2026-02-01 08:00:00
O5,C3,S2,Aton,AB,P1,1,10.50,10.50,,
O6,C3,S2,Aton,AB,P1,two,10.50,21.00,shipped,2026-02-02 08:00:00
O7,C3,S2,Aton,AB,P1,1,10.50,10.50,shipped,
O8,C3,S2,Aton,ABCDEFGHIJK,P1,1,10.50,10.50,shipped,2026-02-03 08:00:00
O9,C3,S2,Aton,AB,P1,1,10.50,100000000,shipped,2026-02-04 08:00:00
,C2,S1,Aton,AB,P1,1,10.50,10.50,delivered,2026-03-01 08:00:00
,C2,S1,Aton,AB,P1,2,10.50,21.00,delivered,2026-03-02 08:00:00
"""
CATALOG = """[{"product_id":"P1","name":"Coat","category":"Apparel","price_cad":10.5,"attributes":{"color":"Red","fill":"Wool","waterproof":true}},
 {"product_id":"P2","name":"Boot","category":"Footwear","price_cad":99.99,"attributes":{"size_range":[5,12]}},
 {"name":"Keyless"}]
"""


def write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_landing_folder_to_reports(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "sales_orders_old.csv", OLD_CSV, 1_767_000_000)
    write(folder, "sales_orders_new (1).csv", NEW_CSV, 1_767_000_100)
    write(folder, "sales_orders_new.csv.bak", NEW_CSV, 1_767_000_100)
    write(folder, "product_catalog_01.json", CATALOG, 1_767_000_000)
    write(folder, "notes.txt", "not data", 1_767_000_000)
    order_rows, catalog_docs, listing = landed_tables(spark, folder)
    assert listing.count() == 5
    typed = orders_bronze.type_order_records(orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(order_rows)))
    assert orders_bronze.accepted_orders(typed).count() == 8
    assert orders_bronze.rejected_orders(typed).count() == 4
    assert {r["file_name"].rsplit("/", 1)[-1] for r in order_rows.select("file_name").distinct().collect()} == {
        "sales_orders_old.csv", "sales_orders_new (1).csv"}
    bronze = orders_bronze.accepted_orders(typed)
    fact = gold.fct_sales(silver.stg_sales_orders(bronze))
    products = gold.dim_products(silver.stg_product_catalog(catalog_bronze.catalog_upsert_state(catalog_bronze.parse_catalog_docs(catalog_docs))))
    cats = {r["category"]: r["revenue"] for r in reports.revenue_by_category(fact, products).collect()}
    assert cats == {"Apparel": Decimal("63.00"), "Footwear": Decimal("199.98"), None: Decimal("5.00")}


def test_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "product_catalog_02.json", '{"product_id":"P1"}\n{"product_id":"P2"}\n\n{"product_id":"P3"', 1_767_000_000)
    docs = read_landing_json(spark, [os.path.join(folder, "product_catalog_02.json")], multi_line=False)
    parsed = {r["doc_no"]: (r["product_id"], r["valid"]) for r in catalog_bronze.parse_catalog_docs(docs).collect()}
    assert parsed == {0: ("P1", True), 1: ("P2", True), 3: (None, False)}  # doc_no is the line number


def test_csv_stream_loads_each_file_once(spark):
    from retailstar.session import new_run_dir
    from retailstar.streaming import jobs

    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "sales_orders_old.csv", OLD_CSV, 1_767_000_000)
    write(folder, "sales_orders_new.csv", NEW_CSV, 1_767_000_100)
    write(folder, "readme.txt", "not data", 1_767_000_000)
    work = new_run_dir(spark, "csv-stream")
    first = jobs.ingest_order_stream(spark, folder, f"{work}/tables", f"{work}/chk", raw_csv=True)
    assert first.count() == 8
    write(folder, "sales_orders_later.csv", OLD_CSV.replace("O1,", "O10,").replace("O2,", "O20,"), 1_767_000_200)
    second = jobs.ingest_order_stream(spark, folder, f"{work}/tables", f"{work}/chk", raw_csv=True)
    assert second.count() == 10
    assert {r["order_id"] for r in second.where("_file_name like '%later%'").collect()} == {"O10", "O20"}


def test_lineage_and_materialize(spark):
    import datetime as dt

    from retailstar.session import new_run_dir
    from retailstar.sources.landing import with_lineage
    from retailstar.tables import TableStore, materialize

    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "sales_orders_a b.csv", OLD_CSV, 1_767_000_000)
    df = spark.read.option("header", "true").csv(folder)
    stamped = with_lineage(df, dt.datetime(2027, 1, 2, 7, 30)).select("_ingested_at", "_file_name").distinct().collect()
    assert [tuple(r) for r in stamped] == [(dt.datetime(2027, 1, 2, 7, 30), "sales_orders_a b.csv")]
    store = TableStore(spark, new_run_dir(spark, "materialize"))
    assert materialize(store, df, "orders_view", "view").count() == 2
    assert materialize(store, df, "orders_table", "table").count() == 2
