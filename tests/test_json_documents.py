"""Reading documents out of whole, odd and damaged catalog texts, all made up for the test."""

import datetime as dt

from retailstar.jobs import ingest
from retailstar.plans import catalog_bronze
from retailstar.sources.landing import CATALOG_DOCS_SCHEMA, salvage_documents
from retailstar.tables import TableStore

A, B, C = '{"product_id":"A"}', '{ "product_id": "B", "attributes": {"sizes": [{"n": 1}, {"n": 2}]} }', '{"product_id":"C","name":"}, {[\\""}'
CASES = {
    f"[{A},{B} ,\n{C}]": [(True, A), (True, B), (True, C)],
    "[]": [],
    "": [],
    A: [(True, A)],
    f"{A}\n\n{{broken\n{B}": [(True, A), (True, "{broken"), (True, B)],
    f'[{A},{{"product_id":}},{B}]': [(True, A), (False, '{"product_id":}'), (True, B)],
    f"[{A},{B},{C[:20]}": [(True, A), (True, B), (False, C[:20])],
    f"[{A},{B[:-10]}": [(True, A), (False, B[:-10])],
    f"[{A},,{B}]": [(True, A), (True, B)],
    f"[{A} {B}]": [(True, A), (True, B)],
    f'[1, {{"n":1}}, {A}]': [(False, '1, {"n":1}'), (True, A)],
    f'[{{"n":1}},{A}] extra': [(True, '{"n":1}'), (True, A), (False, "] extra")],
    f'[{{"a":1,"a":2}},{A}]': [(False, '{"a":1,"a":2}'), (True, A)],
    '[{"product_id":"X","price":NaN}]': [(False, '{"product_id":"X","price":NaN}]')],
}


def test_positions_count_documents_only(spark):
    text = f'[{A},{{"product_id":}},{B}]'
    got = salvage_documents(spark.createDataFrame([("f", text), ("g", None)], "file_name string, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [("f", 0, A), ("f", 1, B), ("f", None, '{"product_id":}')]


def test_batches_in_any_order_give_one_catalog(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1 + n // 28, 1 + n % 28, 7)
    files = [
        ("product_catalog_0.json", 0, ['{"product_id":"A","v":0}', '{"product_id":"B","v":0}', '{"v":0}', "{broken"]),
        ("product_catalog_1.json", 1, ['{"product_id":"A","v":1}', '{"product_id":"A","v":2}', '{"v":0}']),
        ("product_catalog_2.json", 40, ['{"product_id":"C","v":1}']),
    ]
    frames = [
        catalog_bronze.parse_catalog_docs(spark.createDataFrame([(name, k, text, day(n)) for k, text in enumerate(texts)], CATALOG_DOCS_SCHEMA))
        for name, n, texts in files
    ]
    want = sorted(map(tuple, catalog_bronze.catalog_upsert_state(frames[0].union(frames[1]).union(frames[2])).collect()), key=str)
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 1, 2, 0)):
        store = TableStore(spark, str(tmp_path / "-".join(map(str, order))))
        for k in order:
            ingest.merge_catalog(store, frames[k])
        assert sorted(map(tuple, ingest.bronze_catalog(store).collect()), key=str) == want
        assert [r["payload"] for r in store.read(ingest.CATALOG_QUARANTINE).collect()] == ["{broken"]

    before = set(store.data_paths(ingest.RAW_CATALOG))
    ingest.merge_catalog(store, frames[2])
    assert len(before - set(store.data_paths(ingest.RAW_CATALOG))) == 1  # only the folder of product C
