"""The corpus operators applied to whole tables: documents, embeddings and labels.

Every query takes the Spark session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, toxicity
from retailstar.llm.license_scan import find_licenses
from retailstar.llm.line_dedup import deduplicate_lines
from retailstar.llm.nearest import nearest
from retailstar.llm.packing import pack_documents
from retailstar.llm.secret_scan import KINDS, scan_secrets
from retailstar.llm.shingle_join import near_duplicate_groups
from retailstar.llm.token_alignment import align_tokenizers
from retailstar.llm.vector_links import vector_links

#: Names the folder of vocabulary files.
VOCABULARIES = "TOKENIZER_DIR"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept for judging the model: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trained_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model of the labelled documents that are not held out."""
    return toxicity.fit(*toxicity.labelled_sample(docs, labels.where(~held_out())))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of training."""
    docs = table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(trained_toxicity(docs, table(spark, data_dir, "labels")), "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier ones."""
    return deduplicate_lines(table(spark, data_dir, "documents"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_links(table(spark, data_dir, "embeddings"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def list_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts and positions.

    Spans are kind:start:end, joined by commas; base_sha256 digests those that
    follow a known form.
    """
    found = scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("secrets", lambda x: x["rank"] == rank)).cast("bigint")
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["rank"] + 1)
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")
    known = F.filter("secrets", lambda x: x["rank"] < KINDS.index("entropy"))
    return found.select("doc_id", "secrets").select(
        "doc_id",
        *[count(rank).alias(f"n_{name}") for rank, name in enumerate(KINDS[:3])],
        F.sha2(written(known), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )


def list_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document."""
    return table(spark, data_dir, "documents").select("doc_id", find_licenses("text").alias("licenses"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ[VOCABULARIES], "byte_bpe_50k.json"))
    done = bpe.round_trip(vocabulary, "text").alias("done")
    return table(spark, data_dir, "documents").select("doc_id", done).select("doc_id", "done.*")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    folder = os.environ[VOCABULARIES]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(table(spark, data_dir, "documents"), *files)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
