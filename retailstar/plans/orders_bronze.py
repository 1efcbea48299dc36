"""Bronze orders: from raw landed CSV records to typed rows, with rejects.

Order files come in two layouts. Old files have ten fields, the tenth being
the transaction time; new files add order_status as field ten and move the
time to field eleven. The layout is decided per record, every field is typed
strictly, and a record that fails is set aside with a reason instead of
failing the load. All of this is narrow (no shuffle): one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.numbers import parse_money, parse_whole_number
from retailstar.functions.text import full_match, null_if_token
from retailstar.functions.times import parse_order_time
from retailstar.sources.landing import ORDER_CSV_FIELDS, ORDER_FILE_PATTERN, feed_of

# Text columns of a record once its layout is resolved.
RESOLVED_TEXT = (
    "order_id",
    "customer_id",
    "store_id",
    "city",
    "province",
    "product_id",
    "quantity",
    "unit_price_cad",
    "total_amount_cad",
    "order_status",
    "time_text",
)

# Bronze orders columns, in table order.
BRONZE_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "city",
    "province",
    "product_id",
    "quantity",
    "unit_price_cad",
    "total_amount_cad",
    "order_status",
    "transaction_timestamp",
    "_ingested_at",
    "_file_name",
)

# Longest text each column may hold in bronze.
MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "store_id": 50,
    "city": 100,
    "province": 10,
    "product_id": 50,
    "order_status": 50,
}

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("quantity", "unit_price_cad", "total_amount_cad", "transaction_timestamp", "length")


def parse_order_fields(order_rows: DataFrame) -> DataFrame:
    """Untyped order records of order-feed files: header lines dropped, null
    tokens turned into NULL, everything else kept byte for byte.

    The file filter and header filter are plain predicates, so the file-name
    test is applied while scanning and no shuffle is needed.
    """
    rows = order_rows.where(full_match(F.col("file_name"), ORDER_FILE_PATTERN))
    rows = rows.where(~F.col("order_id").eqNullSafe(F.lit("order_id")))
    return rows.select(
        "file_name", *[null_if_token(F.col(f)).alias(f) for f in ORDER_CSV_FIELDS], "landed_at"
    )


def resolve_order_layout(fields: DataFrame) -> DataFrame:
    """Choose the layout per record: with field 11 present it is 'new'
    (status in field 10, time in field 11), else 'old' (time in field 10).

    A new-layout record that lost its time therefore carries its status as
    time text and is rejected when typed.
    """
    is_new = F.col("field_11").isNotNull()
    return fields.select(
        "file_name",
        "order_id",
        "customer_id",
        "store_id",
        "city",
        "province",
        "product_id",
        "quantity",
        "unit_price_cad",
        "total_amount_cad",
        F.when(is_new, F.col("field_10")).alias("order_status"),
        F.coalesce(F.col("field_11"), F.col("field_10")).alias("time_text"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("old")).alias("layout"),
        "landed_at",
    )


def _fails(text: str, typed: Column) -> Column:
    return F.col(text).isNotNull() & typed.isNull()


def type_order_records(resolved: DataFrame, whole_units: bool = False) -> DataFrame:
    """Resolved records with typed values and ``reject_reason`` (NULL when the
    record is accepted). NULL text never fails; a non-NULL field that does not
    type, or an over-long text, rejects the record with the first failing
    reason in REJECT_REASONS order."""
    quantity = parse_whole_number(F.col("quantity"))
    unit_price = parse_money(F.col("unit_price_cad"), whole_units)
    total = parse_money(F.col("total_amount_cad"), whole_units)
    ts = parse_order_time(F.col("time_text"))
    too_long = F.lit(False)
    for c, n in MAX_LENGTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    typed = resolved.select(
        "*",
        quantity.alias("__quantity"),
        unit_price.alias("__unit_price"),
        total.alias("__total"),
        ts.alias("__ts"),
    )
    reason = (
        F.when(_fails("quantity", F.col("__quantity")), F.lit("quantity"))
        .when(_fails("unit_price_cad", F.col("__unit_price")), F.lit("unit_price_cad"))
        .when(_fails("total_amount_cad", F.col("__total")), F.lit("total_amount_cad"))
        .when(_fails("time_text", F.col("__ts")), F.lit("transaction_timestamp"))
        .when(too_long, F.lit("length"))
    )
    return typed.withColumn("reject_reason", reason)


def _rows_where(typed: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """The ``columns`` of the records where ``keep`` holds.

    Written as an inline of a zero-or-one element array rather than a
    filter: a filter on the reject reason would be pushed below the typing
    projection and rewritten into one branch per reason, each re-running the
    full parsing, while a projection evaluates every parse once (common
    subexpressions are shared) and the generator drops the other rows.
    """
    row = F.struct(*columns)
    return typed.select(F.inline(F.filter(F.array(F.when(keep, row)), lambda r: r.isNotNull())))


def accepted_orders(typed: DataFrame) -> DataFrame:
    """Bronze order rows from typed records: the accepted ones, in table
    columns, with load time and source file as lineage."""
    return _rows_where(
        typed,
        F.col("reject_reason").isNull(),
        [
            F.col("order_id"),
            F.col("customer_id"),
            F.col("store_id"),
            F.col("city"),
            F.col("province"),
            F.col("product_id"),
            F.col("__quantity").alias("quantity"),
            F.col("__unit_price").alias("unit_price_cad"),
            F.col("__total").alias("total_amount_cad"),
            F.col("order_status"),
            F.col("__ts").alias("transaction_timestamp"),
            F.col("landed_at").alias("_ingested_at"),
            F.col("file_name").alias("_file_name"),
        ],
    )


def rejected_orders(typed: DataFrame, *more: str) -> DataFrame:
    """Quarantine rows: the raw text of each rejected record with its file,
    landing time, reason and the columns named in ``more``."""
    return _rows_where(
        typed,
        F.col("reject_reason").isNotNull(),
        [
            F.col("file_name"),
            *[F.col(c) for c in RESOLVED_TEXT],
            F.col("landed_at"),
            F.col("reject_reason").alias("reason"),
            *map(F.col, more),
        ],
    )


def quarantined_orders(typed: DataFrame) -> DataFrame:
    """The rows that loads keep in quarantine: rejected records with their layout, which repairs need."""
    return rejected_orders(typed, "layout")


def checked_orders(typed: DataFrame) -> DataFrame:
    """Every typed record once: the bronze columns, ``accepted``, and for a rejected
    record what quarantine keeps of it as ``reject``. For writing both kinds in one
    pass; the bronze columns of rejected records are not for use."""
    reason = F.col("reject_reason")
    raw = [F.col(c) for c in ("file_name", *RESOLVED_TEXT, "landed_at")]
    reject = F.struct(*raw, reason.alias("reason"), F.col("layout"))
    own = dict(zip(BRONZE_ORDER_COLUMNS[6:9], ("__quantity", "__unit_price", "__total"), strict=True))
    own |= {"transaction_timestamp": "__ts", "_ingested_at": "landed_at", "_file_name": "file_name"}
    return typed.select(
        *[F.col(own.get(c, c)).alias(c) for c in BRONZE_ORDER_COLUMNS],
        F.when(reason.isNotNull(), reject).alias("reject"),
        reason.isNull().alias("accepted"),
    )


def validate_order_rows(order_rows: DataFrame, whole_units: bool = False) -> DataFrame:
    """The bronze orders table: every accepted record of every order file."""
    return accepted_orders(type_order_records(resolve_order_layout(parse_order_fields(order_rows)), whole_units))


def order_rejects(order_rows: DataFrame) -> DataFrame:
    """Every rejected record with its reason."""
    return rejected_orders(type_order_records(resolve_order_layout(parse_order_fields(order_rows))))


def file_load_audit(order_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per listed order file: layout, rows read, accepted and rejected.

    Records are counted per file first (a hash aggregate whose partial counts
    are taken before the shuffle, so one huge file costs one row per task),
    and only then matched to the listing, which is small.
    """
    typed = type_order_records(resolve_order_layout(parse_order_fields(order_rows)))
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        F.max(F.col("layout") == "new").alias("__any_new"),
    )
    files = landing_files.where(feed_of(F.col("file_name")) == "orders").select("file_name", "modified_at")
    joined = files.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "modified_at",
        F.when(F.col("__any_new"), F.lit("new")).when(~F.col("__any_new"), F.lit("old")).alias("layout"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_accepted", F.lit(0)).cast("bigint").alias("rows_accepted"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )
