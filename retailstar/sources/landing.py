"""The landing zone: route files to feeds by name, and read raw files.

Orders arrive as CSV files (``*sales_orders*.csv``), the catalog as JSON
arrays of product documents (``*product_catalog*.json``, a suffix such as
``.gz`` allowed). Anything else in the landing zone belongs to no feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.text import full_match, null_if_token
from retailstar.sources.json_documents import documents_in

# File-name patterns of the two feeds; matched case-sensitively against the whole name.
ORDER_FILE_PATTERN = r".*sales_orders.*\.csv"
CATALOG_FILE_PATTERN = r".*product_catalog.*\.json.*"

# Positional fields of an order CSV record. The old layout has ten fields and
# its tenth is the transaction time; the new layout adds order_status there
# and moves the time to field eleven.
ORDER_CSV_FIELDS = (
    "order_id",
    "customer_id",
    "store_id",
    "city",
    "province",
    "product_id",
    "quantity",
    "unit_price_cad",
    "total_amount_cad",
    "field_10",
    "field_11",
)


def feed_of(file_name: Column) -> Column:
    """'orders', 'catalog' or NULL, decided by the file name alone. A name
    matching both patterns goes to orders."""
    return F.when(full_match(file_name, ORDER_FILE_PATTERN), F.lit("orders")).when(
        full_match(file_name, CATALOG_FILE_PATTERN), F.lit("catalog")
    )


def route_landing_files(listing: DataFrame) -> DataFrame:
    """The listing with a ``feed`` column: file_name, feed, byte_size, modified_at."""
    return listing.select(
        "file_name", feed_of(F.col("file_name")).alias("feed"), "byte_size", "modified_at"
    )


def plain_name(encoded: Column) -> Column:
    """A file name as written, from the URL form in a scan's file metadata,
    where a plus sign stands for itself."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def list_landing(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path`` on any Hadoop-compatible filesystem as
    file_name, byte_size, modified_at, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path").alias("file_name"),
        F.col("length").alias("byte_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def with_lineage(df: DataFrame, loaded_at, file_name: bool = True) -> DataFrame:
    """Stamp rows with a load time (one literal per load, so every row of a
    load carries the same time) and, if asked, the source file name taken
    from the scan's file metadata (decoded from its URL form)."""
    out = df.withColumn("_ingested_at", F.lit(loaded_at).cast("timestamp_ntz"))
    if file_name:
        out = out.withColumn("_file_name", plain_name(F.col("_metadata.file_name")))
    return out


def csv_reader_options() -> dict[str, str]:
    """Reader settings of the order feed: one header line per file skipped
    by position, '"' quoting, short rows padded with NULL."""
    return {"header": "true", "enforceSchema": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_landing_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Positional scan of order CSV files into the raw order-row shape.

    Every field is read as text (no inference), one header line per file is
    skipped by position, fields may be quoted with '"', short rows are padded
    with NULL, and the null tokens become NULL. file_name is the source path.
    landed_at is the file's modification time. The result has the columns
    of the landed order-row table, header lines already removed.
    """
    raw = spark.read.schema(ORDER_CSV_SCHEMA).options(**csv_reader_options()).csv(list(paths))
    return landed_order_columns(raw)


def landed_order_columns(raw: DataFrame) -> DataFrame:
    """Raw CSV columns in the landed order-row shape, from a batch or a
    stream scan: decoded file path, null tokens as NULL, file time as
    landing time."""
    return raw.select(
        plain_name(F.col("_metadata.file_path")).alias("file_name"),
        *[null_if_token(F.col(f)).alias(f) for f in ORDER_CSV_FIELDS],
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_landing_json(spark: SparkSession, paths: Sequence[str], multi_line: bool = True) -> DataFrame:
    """One row per product document of the catalog files: file_name, doc_no
    (position in its file, from 0) and payload text.

    ``multi_line=True`` reads whole files (one task per file at most), which
    may hold a JSON array, one object, or one document per line; of damaged
    arrays every readable document is kept, and the damaged text comes as rows
    of its own for the quarantine. ``multi_line=False`` reads JSON Lines files
    too large for one task.
    """
    if multi_line:
        return catalog_documents(spark.read.format("text").option("wholetext", "true").load(list(paths)))
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")
    name = plain_name(F.col("_metadata.file_path")).alias("file_name")
    lines = spark.read.format("text").load(list(paths)).select(
        name, "value", landed, F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")
    )
    return _number_lines(lines).where(F.trim("value") != "").select(
        "file_name", F.col("doc_no").cast("int"), F.col("value").alias("payload"), "landed_at"
    )


def catalog_documents(files: DataFrame) -> DataFrame:
    """Documents and damaged text of whole catalog files, from a batch or a
    stream scan of their texts, in the landed document shape."""
    return files.select(
        plain_name(F.col("_metadata.file_path")).alias("file_name"),
        F.posexplode(documents_in(F.col("value"))).alias("doc_no", "doc"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    ).select("file_name", "doc_no", F.col("doc.payload").alias("payload"), "landed_at")


def salvage_documents(texts: DataFrame) -> DataFrame:
    """What can be read from catalog texts (columns file_name and text):
    file_name, position among the documents of its file (from 0, NULL for
    damaged text), and payload as written."""
    parts = texts.select("file_name", documents_in(F.col("text")).alias("parts"))
    whole = F.filter("parts", lambda p: p["whole"])
    damaged = F.filter("parts", lambda p: ~p["whole"])
    position = lambda p, k: F.struct(k.alias("position"), p["payload"].alias("payload"))
    no_position = lambda p: F.struct(F.lit(None).cast("int").alias("position"), p["payload"].alias("payload"))
    return parts.select("file_name", F.inline(F.concat(F.transform(whole, position), F.transform(damaged, no_position))))


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add doc_no, the line's position in its file from 0, without putting a
    file in one task: a file read in several splits is numbered per split
    (ids increase within a split, splits in order), and each split's offset
    is the number of the file's lines in earlier splits, from a per-split
    count."""
    segments = lines.groupBy("file_name", "__part").agg(
        F.min("__id").alias("__start"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy("file_name").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = lines.join(segments, ["file_name", "__part"])
    return numbered.withColumn("doc_no", F.col("__id") - F.col("__start") + F.col("__offset")).drop(
        "__part", "__id", "__start", "__n", "__offset"
    )


def landed_tables(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order_rows, catalog_docs, landing_files) read from the files of a
    landing folder: the listing is routed by name, order CSVs and catalog
    JSON files of their feeds are read, and landing time is each file's
    modification time. The results feed the same plans as the landed
    tables."""
    listing = list_landing(spark, landing_dir)
    routed = route_landing_files(listing)
    orders = [r["file_name"] for r in routed.where(F.col("feed") == "orders").select("file_name").collect()]
    catalogs = [r["file_name"] for r in routed.where(F.col("feed") == "catalog").select("file_name").collect()]
    order_rows = read_landing_csv(spark, orders) if orders else spark.createDataFrame([], ORDER_ROWS_SCHEMA)
    catalog_docs = read_landing_json(spark, catalogs) if catalogs else spark.createDataFrame([], CATALOG_DOCS_SCHEMA)
    return order_rows, catalog_docs, listing


ORDER_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_CSV_FIELDS])

# Schemas of the landed tables, for stream sources (streams need a schema up front).
ORDER_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ORDER_CSV_FIELDS]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)
CATALOG_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("doc_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
TASK_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("scheduled_time", T.TimestampNTZType()),
        T.StructField("completed_time", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)
