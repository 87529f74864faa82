"""Order schemas, from wire format to stored table, and the pipeline's window and watermark durations.

Within the library, all times are ``TIMESTAMP`` instants and all dates and hours are UTC,
regardless of the session time zone.
"""

from datetime import timedelta

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WINDOW = timedelta(minutes=2)
WATERMARK_DELAY = timedelta(minutes=2)

# Schema of the JSON order payload sent by producers.
ORDER_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("customer_id", StringType())
    .add("product", StringType())
    .add("amount", DoubleType())
    .add("city", StringType())
    .add("status", StringType())
    .add("event_time", StringType())
    .add("ingest_time", StringType())
    .add("is_late", BooleanType())
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)

# Maps each timestamp column to the string field it is parsed from.
TIME_TEXT_OF = {"event_ts": "event_time", "ingest_ts": "ingest_time"}
ORDER_COLUMNS = (*ORDER_FIELDS, *TIME_TEXT_OF)

# Columns that a late record updates in a stored order, and columns that it leaves unchanged.
CORRECTED_COLUMNS = ("amount", "status", "ingest_time", "ingest_ts", "is_late")
FIXED_COLUMNS = ("customer_id", "product", "city", "event_time", "event_ts")

# Schema of the order table. message_id is null for rows that were not ingested from the topic.
TABLE_SCHEMA = StructType(
    [
        *ORDER_SCHEMA,
        StructField("event_ts", TimestampType()),
        StructField("ingest_ts", TimestampType()),
        StructField("latency_minutes", DoubleType()),
        StructField("message_id", LongType()),
    ]
)

MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("partition_no", IntegerType())
    .add("broker_ts", TimestampType())
    .add("payload", BinaryType())
)


def select_order_schema(*field_names: str) -> StructType:
    """Return a subset of the order schema, for jobs that only need to parse the given fields."""
    return StructType([ORDER_SCHEMA[name] for name in field_names])
