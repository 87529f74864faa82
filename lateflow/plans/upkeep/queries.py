"""Data quality audits and table maintenance for a dataset's stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.analytics import quality
from lateflow.functions.times import DAY, time_bucket
from lateflow.plans.results import in_utc
from lateflow.schema import ORDER_COLUMNS
from lateflow.sources.datasets import load, load_for_parsing
from lateflow.sources.order_table import OrderTable
from lateflow.sources.scratch import create_scratch_folder, write_and_reload


@in_utc
def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders with the current and legacy schemas to one table and return its rows."""
    table = OrderTable(spark, create_scratch_folder(spark))
    table.append(
        load(spark, data_dir, "raw_orders").withColumn("layout", F.lit("current"))
    )
    table.append(
        load(spark, data_dir, "legacy_orders").withColumn("layout", F.lit("legacy"))
    )
    return table.read().select("layout", *ORDER_COLUMNS, "channel")


@in_utc
def compact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders in one commit per ingest day, compact the table, and summarize each event date partition."""
    table = OrderTable(spark, create_scratch_folder(spark))
    ingest_day = F.coalesce(time_bucket("ingest_ts", DAY), F.lit(0))
    for commit in table.prepare_appends(
        load(spark, data_dir, "raw_orders"), ingest_day
    ).values():
        commit()
    table.compact()
    return quality.summarize_date_partitions(table.read_annotated())


@in_utc
def dedupe_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row for each order to a new table and return it."""
    return write_and_reload(
        quality.get_latest_per_order(load(spark, data_dir, "raw_orders")),
        create_scratch_folder(spark) / "orders",
    )


@in_utc
def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids and classify them as redeliveries or conflicting versions."""
    return quality.repeated_ids(load(spark, data_dir, "raw_orders"))


def short_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct orders that share the short id used in logs and file names."""
    return quality.find_short_id_collisions(load(spark, data_dir, "raw_orders"))


def order_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column for nulls, blanks, distinct values and lengths."""
    return quality.profile_columns(load(spark, data_dir, "raw_orders"))


def unknown_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities, products and statuses outside the producers' allowed values and suggest corrections."""
    return quality.find_unlisted_values(
        load(spark, data_dir, "raw_orders"), load(spark, data_dir, "allowed_values")
    )


@in_utc
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in producer payloads."""
    messages, files = (
        load_for_parsing(spark, data_dir, name)
        for name in ("order_messages", "landing_files")
    )
    return quality.profile_json_fields(messages, files)
