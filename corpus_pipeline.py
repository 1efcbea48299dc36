"""The training-corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.line_dedup import deduplicate_lines
from retailstar.llm.packing import pack_documents
from retailstar.llm.queries import table, trained_toxicity
from retailstar.llm.secret_scan import redact, scan_secrets
from retailstar.llm.shingle_join import near_duplicate_groups
from retailstar.llm.storage import saved
from retailstar.llm.toxicity import toxicity_score


def recounted(docs: DataFrame) -> DataFrame:
    """docs with n_chars, if it has that column, set to the length of its texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = trained_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(model, "text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that repeat earlier ones; every document stays, if only empty."""
    return recounted(deduplicate_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = saved(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", F.monotonically_increasing_id().alias("row_no")))
    groups = near_duplicate_groups(rows, "row_no").join(rows.select("row_no", "doc_id"), "row_no")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")).alias("first"))
    return rows.join(first.select("first.row_no"), "row_no", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    scanned = scan_secrets(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return recounted(scanned.select("doc.*", redact(F.col("text"), F.col("secrets")).alias("__clean")).withColumn("text", F.col("__clean")).drop("__clean"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the words of all documents to training sequences."""
    return pack_documents(docs)


STAGES = (
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack),
)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents in data_dir."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
