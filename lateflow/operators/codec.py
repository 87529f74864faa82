"""JSON serialization and deserialization of orders, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateflow.functions.json_text import (
    extract_array_objects,
    starts_like_object,
    parse_object,
    decode_utf8,
)
from lateflow.functions.times import format_iso_timestamp, parse_iso_timestamp
from lateflow.operators.layout import filter_not_null
from lateflow.schema import ORDER_FIELDS, ORDER_SCHEMA, TIME_TEXT_OF


def decode_messages(
    messages: DataFrame, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Parse each message's ``payload`` and add its fields, their parsed timestamps and ``is_object``.

    Malformed payloads never raise: anything other than a JSON object yields null fields.
    """
    parsed, decoded = _build_decode_columns(schema)
    return messages.withColumn("_order", parsed).select("*", decoded).drop("_order")


def decode_documents(
    files: DataFrame, schema: StructType = ORDER_SCHEMA, *, keep_empty: bool = False
) -> DataFrame:
    """Parse each file's ``content`` into one row per order, with a 1-based ``record_no``.

    A malformed or empty file yields no rows, or one row with a null ``record_no`` if ``keep_empty`` is set.
    """
    text_df = files.withColumn("content", decode_utf8("content")).withColumn(
        "_single", starts_like_object(F.col("content"))
    )
    # Splitting an array also validates it. A single object is parsed only once, during decoding.
    record_no = F.when(~F.col("_single") | F.col("is_object"), F.col("record_no") + 1)
    records = decode_messages(
        text_df.select("*", _explode_payloads(schema)), schema
    ).withColumn("record_no", record_no)
    return (records if keep_empty else filter_not_null(records, "record_no")).drop(
        "content", "_single", "payload", "is_object"
    )


def order_to_json(fields: Sequence[str] = ORDER_FIELDS) -> Column:
    """Serialize the given columns as one JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each stored order to a UTF-8 ``payload``, with its timestamps rewritten in canonical form."""
    canonical_df = orders.withColumns(
        {
            text_col: format_iso_timestamp(ts_col)
            for ts_col, text_col in TIME_TEXT_OF.items()
        }
    )
    return canonical_df.select(order_to_json().cast("binary").alias("payload"))


# These two expressions take thousands of JVM calls to build, so they are cached.
@cache
def _explode_payloads(schema: StructType) -> Column:
    payloads = F.when(F.col("_single"), F.array("content")).otherwise(
        extract_array_objects(F.col("content"), schema)
    )
    return F.posexplode_outer(payloads).alias("record_no", "payload")


@cache
def _build_decode_columns(schema: StructType) -> tuple[Column, Column]:
    """Build an expression that parses ``payload`` and a generator that flattens its result, ``_order``.

    The generator blocks predicate pushdown. Filters would be pushed through a plain projection,
    and each would parse the JSON again.
    """
    timestamps = [
        parse_iso_timestamp(f"_order.{text_col}").alias(ts_col)
        for ts_col, text_col in TIME_TEXT_OF.items()
        if text_col in schema.names
    ]
    decoded = F.struct(
        "_order.*", *timestamps, F.col("_order").isNotNull().alias("is_object")
    )
    return parse_object(decode_utf8("payload"), schema), F.inline(F.array(decoded))
