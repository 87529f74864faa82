"""Data quality audits of producer payloads and of tables appended to without deduplication."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lateflow.functions.json_text import (
    member_name,
    member_type,
    extract_object_members,
    extract_objects,
    decode_utf8,
)
from lateflow.functions.measures import MEASURE_COLUMNS, sum_or_zero
from lateflow.functions.times import HOUR, floor_time
from lateflow.operators.layout import filter_not_null
from lateflow.operators.upsert import get_latest_records
from lateflow.schema import ORDER_COLUMNS, ORDER_FIELDS
from lateflow.sources.landing import is_input_file

LISTED_FIELDS = ("city", "product", "status")
SHORT_ID_LENGTH = 8


def profile_json_fields(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Profile the top-level JSON fields and their types in topic messages and landing files."""
    topic_json = messages.select(
        F.lit("topic").alias("origin"),
        F.col("broker_ts").alias("seen"),
        decode_utf8("payload").alias("text"),
    )
    json_objects = F.explode(extract_objects(F.col("content")))
    landing_json = files.filter(is_input_file()).select(
        F.lit("landing"), "modified_ts", json_objects
    )
    member = F.col("member")
    return (
        topic_json.union(landing_json)
        .select(
            "origin",
            "seen",
            F.explode(extract_object_members(F.col("text"))).alias("member"),
        )
        .groupBy(
            "origin",
            member_name(member).alias("field_name"),
            member_type(member).alias("json_type"),
        )
        .agg(
            F.count("*").alias("object_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*ORDER_FIELDS))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and maximum length for strings."""

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        text = value if field.dataType == StringType() else F.lit(None).cast("string")
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_distinct(value).alias("distinct_values"),
            F.count_if(F.trim(text) == "").alias("blank_rows"),
            F.max(F.length(text)).alias("max_length"),
        )

    return reduce(
        DataFrame.union,
        (df.agg(profile_field(field).alias("found")) for field in df.schema),
    ).select("found.*")


def find_unlisted_values(orders: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Find cities, products and statuses with no exact match in the producers' allowed values.

    ``suggested_value`` is the allowed value that differs only in case or surrounding spaces, if any.
    """
    observed_values = (
        filter_not_null(
            orders.unpivot("amount", list(LISTED_FIELDS), "field_name", "found_value"),
            "found_value",
        )
        .groupBy("field_name", "found_value")
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    )
    suggestions = allowed_values.groupBy(
        "field_name", F.lower(F.trim("allowed_value")).alias("folded")
    ).agg(F.min("allowed_value").alias("suggested_value"))
    allowed_lookup = allowed_values.withColumnRenamed("allowed_value", "found_value")
    return (
        observed_values.join(allowed_lookup, ["field_name", "found_value"], "left_anti")
        .withColumn("folded", F.lower(F.trim("found_value")))
        .join(suggestions, ["field_name", "folded"], "left")
        .drop("folded")
    )


def repeated_ids(orders: DataFrame) -> DataFrame:
    """Find duplicate order ids, labelled ``redelivery`` if all their rows are identical and ``conflict`` otherwise."""
    return (
        filter_not_null(orders, "order_id")
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.when(F.count("*") == 1, "redelivery").otherwise("conflict").alias("kind"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("row_count") > 1)
    )


def get_latest_per_order(orders: DataFrame) -> DataFrame:
    """Return the latest record per order, with its row count in ``copies``. All rows with a null id are kept."""
    tie_breakers = [
        name for name in ORDER_COLUMNS if name not in ("order_id", "ingest_ts")
    ]
    return get_latest_records(orders.select(*ORDER_COLUMNS), tie_breakers).select(
        *ORDER_COLUMNS, "copies"
    )


def find_short_id_collisions(orders: DataFrame) -> DataFrame:
    """Find short ids (order id prefixes) shared by multiple orders.

    Producers name landing files by short id, so when two late orders collide, one overwrites the other.
    """
    order_ids = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(F.bool_or("is_late").alias("was_late"))
    )
    return (
        order_ids.groupBy(F.substring("order_id", 1, SHORT_ID_LENGTH).alias("short_id"))
        .agg(
            F.count("*").alias("distinct_orders"),
            F.count_if("was_late").alias("late_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter(F.col("distinct_orders") > 1)
        .withColumn(
            "file_name", F.concat(F.lit("late_order_"), "short_id", F.lit(".json"))
        )
        .withColumn("overwrite_risk", F.col("late_count") > 1)
    )


def summarize_date_partitions(annotated_orders: DataFrame) -> DataFrame:
    """Compute order statistics and the data file count for each ``event_date`` partition."""
    return annotated_orders.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if("is_late").alias("late_count"),
        F.sum("amount").alias("revenue"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.count_distinct("data_file").alias("data_files"),
    )


def compare_by_hour(orders: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Reconcile counts and revenue between the raw table and the windowed aggregate, per event hour."""
    combined = orders.select("event_ts", "amount").unionByName(
        aggregate.select(F.col("window_start").alias("event_ts"), *MEASURE_COLUMNS),
        allowMissingColumns=True,
    )
    return combined.groupBy(floor_time("event_ts", HOUR).alias("event_hour")).agg(
        F.count_if(F.col("order_count").isNull()).alias("raw_rows"),
        F.sum("amount").alias("raw_revenue"),
        F.count("order_count").alias("agg_rows"),
        sum_or_zero("order_count").alias("agg_orders"),
        sum_or_zero("late_order_count").alias("agg_late_count"),
        F.sum("total_revenue").alias("agg_revenue"),
    )
