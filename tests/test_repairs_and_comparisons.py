"""Repaired orders, compared builds and exact medians. The records are made up for the test."""

import datetime as dt
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from retailstar import queries as Q
from retailstar.jobs import compare, ingest, repair
from retailstar.operators.median import exact_medians
from retailstar.plans import orders_bronze
from retailstar.plans.repairs import files_with_status
from retailstar.session import new_run_dir
from retailstar.sources.landing import ORDER_ROWS_SCHEMA
from retailstar.sources.tables import read_source
from retailstar.tables import TableStore

AT = dt.datetime(2026, 3, 1, 7)
OLD, NEW = "landing/sales_orders_1.csv", "landing/sales_orders_2.csv"


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def record(file, order, price="1.00", total="1.00", ten="2026-01-01 00:00:00", eleven=None, quantity="1"):
    return (file, order, "C", "S", "Aton", "AB", "P", quantity, price, total, ten, eleven, AT)


def loaded(spark, rows):
    store = TableStore(spark, new_run_dir(spark, "repair"))
    typed = orders_bronze.type_order_records(orders_bronze.resolve_order_layout(orders_bronze.parse_order_fields(rows)))
    store.replace(ingest.RAW_ORDERS, orders_bronze.accepted_orders(typed))
    store.replace(ingest.ORDER_QUARANTINE, orders_bronze.quarantined_orders(typed))
    return store


def test_repairs_what_is_only_written_oddly(spark):
    rows = [
        record(OLD, "dollar", price="$89.99", total="$1,299.00"),
        record(OLD, "comma", total="12,50"),
        record(OLD, "groups", total="1,2345.00"),
        record(OLD, "day first", ten="31/12/2025 09:30"),
        record(OLD, "no such day", ten="31/02/2026 09:30"),
        record(OLD, "no status here", ten="shipped"),
        record(OLD, "two faults", price="$5", quantity="two"),
        record(NEW, "good", ten="shipped", eleven="2026-01-02 00:00:00"),
        record(NEW, "lost time", ten=" Shipped"),
        record(NEW, "status only", ten=None, eleven="shipped"),
    ]
    rows = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    store = loaded(spark, rows)
    got = {r["order_id"]: r for r in repair.reload_repaired_orders(store, files_with_status(rows)).collect()}
    assert set(got) == {"dollar", "day first", "lost time"}
    assert (str(got["dollar"]["unit_price_cad"]), str(got["dollar"]["total_amount_cad"])) == ("89.99", "1299.00")
    assert got["day first"]["transaction_timestamp"] == dt.datetime(2025, 12, 31, 9, 30)
    assert (got["lost time"]["order_status"], got["lost time"]["transaction_timestamp"]) == (" Shipped", None)
    assert {r["order_id"] for r in store.read(ingest.RAW_ORDERS).collect()} == {"good", *got}
    left = {r["order_id"]: r["total_amount_cad"] for r in store.read(ingest.ORDER_QUARANTINE).collect()}
    assert left == {"comma": "12,50", "groups": "1,2345.00", "no such day": "1.00", "no status here": "1.00", "two faults": "1.00", "status only": "1.00"}


def test_a_stopped_repair_neither_loses_nor_repeats_rows(spark, small, monkeypatch):
    rows = read_source(spark, small, "order_rows")
    store, files, publish = loaded(spark, rows), files_with_status(rows), TableStore._publish
    sizes = lambda: [store.read(n).count() for n in (ingest.RAW_ORDERS, ingest.ORDER_QUARANTINE)]
    before = sizes()

    def stop(self, name, *args):
        if name == ingest.ORDER_QUARANTINE:
            raise InterruptedError
        return publish(self, name, *args)

    monkeypatch.setattr(TableStore, "_publish", stop)
    try:
        repair.reload_repaired_orders(store, files)
    except InterruptedError:
        pass
    monkeypatch.setattr(TableStore, "_publish", publish)
    assert repair.reload_repaired_orders(store, files).count() == 0
    after = sizes()
    assert sum(after) == sum(before) and after[0] - before[0] == Q.reload_repaired_orders(spark, small).count() > 0


def test_compared_builds_keep_their_laws(spark, small):
    rows, docs = read_source(spark, small, "order_rows"), read_source(spark, small, "catalog_docs")
    latest = rows.agg(F.max("landed_at")).first()[0]
    full = {n: getattr(Q, n)(spark, small) for n in compare.KEYS}
    for cutoff in (latest - dt.timedelta(days=200), dt.datetime(2100, 1, 1)):
        store = TableStore(spark, new_run_dir(spark, "compare"))
        got = {r["table_name"]: r for r in compare.compare_gold_builds(store, rows, docs, F.lit(cutoff).cast("timestamp_ntz")).collect()}
        old = compare.build_gold(store, "plain", rows.where(F.col("landed_at") <= cutoff), docs.where(F.col("landed_at") <= cutoff))
        for name, key in compare.KEYS.items():
            by_key = lambda df: {r[key]: tuple(v for c, v in r.asDict().items() if c != "updated_at") for r in df.collect()}
            a, b = by_key(old[name]), by_key(full[name])
            want = Counter("added" if k not in a else "removed" if k not in b else "unchanged" if a[k] == b[k] else "changed" for k in {*a, *b})
            assert tuple(got[name])[1:] == (len(a), len(b), *[want[k] for k in ("added", "removed", "changed", "unchanged")]), name
            changes = store.read(f"{name}_changes")
            assert changes.count() == want["added"] + want["removed"] + want["changed"]


def test_medians_are_exact(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice([7, draw.randrange(1000), -draw.randrange(50)])) for _ in range(3001)] + [("one", 5)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    want = {g: (len(x), statistics.median(x)) for g in {g for g, _ in rows} for x in [[v for h, v in rows if h == g]]}
    for width in (1, 10, 5000):
        assert {r["g"]: (r["count"], r["median"]) for r in exact_medians(df, ["g"], "v", width).collect()} == want


def test_checked_gold_passes_every_check_or_is_not_published(spark, small):
    from retailstar.jobs import checked_gold
    from retailstar.plans import quality

    store = TableStore(spark, new_run_dir(spark, "checked"))
    tables = compare.build_gold(store, "orders", read_source(spark, small, "order_rows"), read_source(spark, small, "catalog_docs"))
    checked_gold.publish_checked_gold(store, tables)
    published = {n: store.read(n) for n in compare.KEYS}
    assert quality.run_model_checks(published).where("not passed").count() == 0
    assert store.read("fct_sales_set_aside").where(F.size("failed_checks") == 0).count() == 0
    before = multiset(store.read("dim_stores"))
    tables["dim_stores"] = tables["dim_stores"].union(tables["dim_stores"])  # no row alone is at fault
    try:
        checked_gold.publish_checked_gold(store, tables)
        raise AssertionError("doubled stores were published")
    except ValueError:
        assert multiset(store.read("dim_stores")) == before


def test_undone_file_leaves_the_tables_as_if_it_never_landed(spark, small):
    from retailstar.jobs import undo
    from retailstar.plans import gold, silver

    bronze = Q.validate_order_rows(spark, small)
    store = TableStore(spark, new_run_dir(spark, "undo"))
    undo.publish_orders(store, bronze)
    file = undo.middle_file(bronze)
    assert undo.undo_file_load(store, file).count() > 0
    orders = silver.stg_sales_orders(bronze.where(F.col("_file_name") != file))
    want = {"raw_sales_orders": bronze.where(F.col("_file_name") != file), "stg_sales_orders": orders, "fct_sales": gold.fct_sales(orders)}
    for name, df in (want | undo.dimensions(orders)).items():
        assert multiset(store.read(name)) == multiset(df), name
    assert undo.undo_file_load(store, file).count() == 0
