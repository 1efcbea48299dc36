"""Catalog parsing, upsert and typed product fields, on documents built here
(made up for the test), including malformed ones."""

import datetime as dt
from decimal import Decimal

import pytest

from retailstar.plans import catalog_attributes, catalog_bronze, gold, silver
from retailstar.sources.landing import CATALOG_DOCS_SCHEMA

T1 = dt.datetime(2026, 1, 1, 6, 0)
T2 = dt.datetime(2026, 2, 1, 6, 0)
F1 = "landing/product_catalog_01012026.json"
F2 = "landing/product_catalog_01022026.json"

DOCS = [
    (F1, 0, '{"product_id":"P1","name":"Coat","category":"Apparel","price_cad":10.5,"attributes":{"color":"Red","fill":"Wool","waterproof":true}}', T1),
    (F1, 1, '{"product_id":"P2","name":"Boot","category":"Footwear","price_cad":99.99,"attributes":{"size_range":[5, 12]}}', T1),
    (F1, 2, '{"name":"Keyless"}', T1),
    (F2, 0, '{"product_id":"P1","name":"Coat II","category":"Apparel","price_cad":12}', T2),
    (F2, 1, '{\n  "product_id": "P3",\n  "name": "Lamp",\n  "category": null,\n  "subcategory": "Light",\n  "is_active": false,\n  "attributes": {"waterproof": "yes", "weight_g": 24}\n}', T2),
    (F2, 2, '{"name":"Keyless"}', T2),
    (F2, 3, '{"product_id":"P4","name":"Tent","category":"Camping","price_cad":"45.999"', T2),
    (F2, 4, '{"Product_ID":"P5","name":"Odd key","category":"Camping","price_cad":1}', T2),
    (F2, 5, '{"product_id":"P6","name":"First","category":"Camping","price_cad":1}', T2),
    (F2, 6, '{"product_id":"P6","name":"Second","category":"Camping","price_cad":"2.005"}', T2),
    ("landing/notes.txt", 0, '{"product_id":"P7"}', T2),
]


@pytest.fixture(scope="module")
def parsed(spark):
    return catalog_bronze.parse_catalog_docs(spark.createDataFrame(DOCS, CATALOG_DOCS_SCHEMA))


def test_parse(parsed):
    rows = {(r["file_name"], r["doc_no"]): r for r in parsed.collect()}
    assert len(rows) == 10
    assert rows[(F2, 3)]["valid"] is False and rows[(F2, 3)]["product_id"] is None
    assert rows[(F2, 4)]["valid"] is True and rows[(F2, 4)]["product_id"] is None
    assert rows[(F2, 1)]["product_id"] == "P3"


def test_upsert_state(parsed):
    state = catalog_bronze.catalog_upsert_state(parsed).collect()
    by_key = {}
    for r in state:
        by_key.setdefault(r["product_id"], []).append(r)
    assert len(by_key[None]) == 3  # two keyless documents and the mis-spelled key
    assert '"Coat II"' in by_key["P1"][0]["raw_payload"] and by_key["P1"][0]["_ingested_at"] == T2
    assert by_key["P2"][0]["_ingested_at"] == T1
    assert '"Second"' in by_key["P6"][0]["raw_payload"]
    conflicts = catalog_bronze.catalog_key_conflicts(parsed).collect()
    assert [(c["product_id"], c["documents"], c["distinct_payloads"]) for c in conflicts] == [("P6", 2, 2)]


def test_products(parsed):
    stg = silver.stg_product_catalog(catalog_bronze.catalog_upsert_state(parsed))
    dims = {r["product_id"]: r for r in gold.dim_products(stg).collect()}
    assert set(dims) == {"P1", "P2", "P3", "P6", None}
    p1 = dims["P1"]
    assert p1["product_name"] == "Coat II" and p1["unit_price_cad"] == Decimal("12.00")
    assert p1["attribute_color"] is None and p1["is_waterproof"] is None  # replaced whole
    assert dims["P6"]["unit_price_cad"] == Decimal("2.01")
    p3 = dims["P3"]
    assert p3["category"] is None and p3["is_active"] is False and p3["is_waterproof"] is True
    assert dims["P2"]["is_active"] is None
    stg_rows = {r["product_id"]: r for r in stg.collect()}
    assert stg_rows["P3"]["extra_attributes_json"] == '{"waterproof":"yes","weight_g":24}'
    assert stg_rows["P2"]["extra_attributes_json"] == '{"size_range":[5,12]}'
    longs = {(r["product_id"], r["attribute"]): (r["value_type"], r["value_text"])
             for r in catalog_attributes.product_attributes_long(stg).collect()}
    assert longs == {
        ("P2", "size_range"): ("array", "[5,12]"),
        ("P3", "waterproof"): ("string", "yes"),
        ("P3", "weight_g"): ("number", "24"),
    }
