"""Streaming queries that incrementally maintain tables without dropping late data.

Each is an aggregation without a watermark, so its state on the executors' disks grows with the table.
In exchange, a micro-batch never reads the target table and its cost depends only on its own size.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateflow.analytics.panels import kpi_measures
from lateflow.functions.times import floor_time, time_bucket
from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.operators.windows import WINDOW_KEYS, window_revenue
from lateflow.schema import ORDER_FIELDS, select_order_schema
from lateflow.sources.keyed_table import KeyedTable
from lateflow.sources.paths import Location
from lateflow.sources.scratch import force_evaluation
from lateflow.sources.tables import BatchKey, Commit, VersionedTable
from lateflow.streaming.consumer import WINDOW_INPUT_SCHEMA
from lateflow.streaming.runtime import for_each_batch


def revised_windows_table(spark: SparkSession, path: Location) -> KeyedTable:
    """Return the table maintained by :func:`start_window_revisions`."""
    return KeyedTable(spark, path, WINDOW_KEYS)


def start_window_revisions(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    period: timedelta,
    catch_up: bool = False
) -> StreamingQuery:
    """Maintain the windowed aggregate by upserting the groups updated in each micro-batch.

    ``revisions`` counts the arrival-time buckets of length ``period`` in which a group received an order.
    State is one small row per group, so it grows with time but not with the number of orders.
    """
    revisions = (
        F.size(F.collect_set(time_bucket("broker_ts", period)))
        .cast("long")
        .alias("revisions")
    )
    revenue_df = window_revenue(
        decode_messages(messages, WINDOW_INPUT_SCHEMA), revisions
    )
    table = revised_windows_table(messages.sparkSession, table_dir)
    return _commit_updates(revenue_df, table.upsert, checkpoint_dir, catch_up)


def current_orders_table(spark: SparkSession, path: Location) -> KeyedTable:
    """Return the table maintained by :func:`start_current_orders`."""
    return KeyedTable(spark, path, ["order_id"])


def start_current_orders(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    catch_up: bool = False
) -> StreamingQuery:
    """Upsert one row per order ID: the first message inserts it and later messages update its mutable fields."""
    arrival_order = F.struct("broker_ts", "message_id")
    immutable_cols = F.struct("customer_id", "product", "city", "event_ts")
    mutable_cols = F.struct(
        "amount",
        "status",
        "ingest_ts",
        "is_late",
        F.col("message_id").alias("last_message_id"),
    )
    orders_df = (
        filter_not_null(decode_messages(messages), "order_id")
        .groupBy("order_id")
        .agg(
            F.min_by(immutable_cols, arrival_order).alias("first"),
            F.max_by(mutable_cols, arrival_order).alias("last"),
            F.count("*").alias("message_count"),
        )
        .select("order_id", "first.*", "last.*", "message_count")
    )
    table = current_orders_table(messages.sparkSession, table_dir)
    return _commit_updates(orders_df, table.upsert, checkpoint_dir, catch_up)


def live_figures_table(spark: SparkSession, path: Location) -> KeyedTable:
    """Return the table maintained by :func:`start_live_figures`."""
    return KeyedTable(spark, path, ["delivery_start"])


def start_live_figures(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    period: timedelta,
    catch_up: bool = False
) -> StreamingQuery:
    """Upsert the running KPIs after each micro-batch, using a single row of state.

    Rows are keyed by the ``period`` of the latest arrival, so each period retains its last KPI snapshot.
    """
    orders_df = decode_messages(
        messages, select_order_schema("amount", "event_time", "ingest_time", "is_late")
    )
    kpis_df = orders_df.agg(
        floor_time(F.max("broker_ts"), period).alias("delivery_start"), *kpi_measures()
    )
    table = live_figures_table(messages.sparkSession, table_dir)
    return _commit_updates(
        filter_not_null(kpis_df, "delivery_start"),
        table.upsert,
        checkpoint_dir,
        catch_up,
    )


def distinct_versions_table(spark: SparkSession, path: Location) -> VersionedTable:
    """Return the table that :func:`start_deduplication` appends to."""
    return VersionedTable(spark, path)


def start_deduplication(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    catch_up: bool = False
) -> StreamingQuery:
    """Append each distinct version of an order once, no matter how late its duplicates arrive.

    Messages with an order ID are duplicates if all nine fields match. Messages without one are all
    kept and bypass the state store, at the cost of reading each batch twice. ``dropDuplicates`` would
    shuffle every duplicate of a version to the same task, whereas an aggregation combines them
    map-side first. A version is new if it has been seen in only one batch.
    """
    orders_df = decode_messages(messages).select(*ORDER_FIELDS)
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    versions_df = (
        filter_not_null(orders_df, "order_id")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*ORDER_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    deduplicated_df = (
        versions_df.filter("is_new")
        .drop("is_new")
        .union(orders_df.filter("order_id IS NULL"))
    )
    table = distinct_versions_table(messages.sparkSession, table_dir)
    return _commit_updates(deduplicated_df, table.append, checkpoint_dir, catch_up)


def _commit_updates(
    aggregated_df: DataFrame,
    commit: Callable[[DataFrame, BatchKey], Commit | None],
    checkpoint_dir: Location,
    catch_up: bool,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, passing each micro-batch's updated rows to ``commit``."""

    def commit_batch(updates_df: DataFrame, batch_key: BatchKey) -> None:
        if commit(updates_df, batch_key) is None:
            # The batch is already committed, but Spark must still evaluate it to update the state store.
            force_evaluation(updates_df)

    return for_each_batch(
        aggregated_df, commit_batch, checkpoint_dir, catch_up, output_mode="update"
    )
