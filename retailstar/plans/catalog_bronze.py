"""Bronze catalog: landed product documents, validated and upserted.

Catalog files are merged one at a time in landing order (landed_at, then file
name). A document with a product_id replaces the whole stored document of that
product; keyless documents are each inserted and never replaced. Because every
merge replaces whole documents, the state after all merges is simply, for each
product, its document from the last file that carries it (the greatest doc_no
within that file), plus every keyless document. That is one ranked
deduplication, so the merge needs one shuffle on product_id instead of one
pass per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import full_match
from retailstar.operators.latest import latest_per_key
from retailstar.sources.landing import CATALOG_FILE_PATTERN

# A payload is one JSON object: braces at both ends around parseable text.
_OBJECT_TEXT = r"^\s*\{[\s\S]*\}\s*\z"


def json_object_or_null(text: Column) -> Column:
    """The text parsed to a variant when it is exactly one well-formed JSON
    object, else NULL (malformed, truncated, several values, an array or a
    scalar). An object that repeats a key is malformed.

    The parser stops after the first value. Inside an array with a closing 0,
    anything that follows the object shows."""
    boxed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = (F.try_variant_get(boxed, "$[1]", "int") == 0) & F.try_variant_get(boxed, "$[2]", "variant").isNull()
    return F.when(text.rlike(_OBJECT_TEXT) & alone, F.try_variant_get(boxed, "$[0]", "variant"))


def parse_catalog_docs(catalog_docs: DataFrame) -> DataFrame:
    """Catalog documents of catalog-feed files with ``valid`` and the
    top-level ``product_id`` (case-sensitive key, as text; NULL when absent,
    JSON null or the document is malformed)."""
    docs = catalog_docs.where(full_match(F.col("file_name"), CATALOG_FILE_PATTERN))
    parsed = docs.select("*", json_object_or_null(F.col("payload")).alias("__doc"))
    return parsed.select(
        "file_name",
        "doc_no",
        F.try_variant_get("__doc", "$.product_id", "string").alias("product_id"),
        F.col("__doc").isNotNull().alias("valid"),
        "payload",
        "landed_at",
    )


def malformed_catalog_docs(parsed: DataFrame) -> DataFrame:
    """Quarantine: documents that are not one well-formed JSON object."""
    return parsed.where(~F.col("valid")).select("file_name", "doc_no", "payload", "landed_at")


def latest_documents(valid_docs: DataFrame) -> DataFrame:
    """One document per non-NULL product_id: from the latest file in landing
    order, its greatest doc_no within that file."""
    keyed = valid_docs.where(F.col("product_id").isNotNull())
    return latest_per_key(
        keyed,
        ["product_id"],
        [F.col("landed_at").desc(), F.col("file_name").desc(), F.col("doc_no").desc()],
    )


def latest_stored(documents: DataFrame) -> DataFrame:
    """The same choice among stored documents, whose columns name their file and position."""
    order = [F.col(c).desc() for c in ("_ingested_at", "_file_name", "_doc_no")]
    return latest_per_key(documents, ["product_id"], order)


def catalog_upsert_state(parsed: DataFrame) -> DataFrame:
    """The bronze catalog after merging every valid document in landing
    order: product_id (NULL for keyless), raw_payload, _ingested_at."""
    valid = parsed.where(F.col("valid"))
    keyed = latest_documents(valid)
    keyless = valid.where(F.col("product_id").isNull())
    cols = [
        F.col("product_id"),
        F.col("payload").alias("raw_payload"),
        F.col("landed_at").alias("_ingested_at"),
    ]
    return keyed.select(*cols).unionByName(keyless.select(*cols))


def catalog_key_conflicts(parsed: DataFrame) -> DataFrame:
    """(file, product) pairs carried by more than one valid document of the
    file, with the document count and the number of distinct payloads."""
    valid = parsed.where(F.col("valid") & F.col("product_id").isNotNull())
    return (
        valid.groupBy("file_name", "product_id")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("payload").alias("distinct_payloads"))
        .where(F.col("documents") > 1)
    )
