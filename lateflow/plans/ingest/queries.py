"""Consumer, routing and quarantine plans, run against a dataset's ``order_messages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lateflow.analytics.quality import compare_by_hour
from lateflow.functions.times import DAY, time_bucket
from lateflow.jobs.quarantine import ScreenedMessages
from lateflow.operators.codec import decode_messages, encode_orders
from lateflow.plans.results import in_utc
from lateflow.plans.workspace import Workspace
from lateflow.schema import ORDER_COLUMNS, ORDER_FIELDS, ORDER_SCHEMA
from lateflow.sources.datasets import input_path, load, load_for_parsing, load_stream
from lateflow.sources.scratch import create_scratch_folder
from lateflow.sources.topics import FolderTopic
from lateflow.streaming import consumer, routing
from lateflow.streaming.progress import ProgressLog, observe_positions
from lateflow.streaming.replay import equal_width_time_bucket

_FREE_RUNNING_BATCHES = 4


@in_utc
def stream_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer, restart it, and compare its raw and aggregate tables by hour."""
    workspace = Workspace(spark, data_dir)
    topic = input_path(data_dir, "order_messages")
    for _ in ("first start", "restart"):
        consumer.run_consumer(
            spark,
            topic,
            workspace.root,
            workspace.checkpoint_dir,
            start="earliest",
            catch_up=True,
        )
    return compare_by_hour(
        workspace.table.read(), spark.read.parquet(str(workspace.aggregate_dir))
    )


@in_utc
def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into the raw table and return the table."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    consumer.start_raw_ingest(
        messages, workspace.table_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    return workspace.table.read().select(
        "message_id", *ORDER_COLUMNS, "latency_minutes"
    )


@in_utc
def stream_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized windows of the revenue aggregate, with all messages available at startup."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    consumer.start_window_revenue(
        messages, workspace.output_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    return workspace.output()


@in_utc
def stream_window_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue over half-day batches, dropping orders for windows finalized by earlier batches."""
    workspace = Workspace(spark, data_dir)
    workspace.replay().run_with_restart(
        lambda messages: consumer.start_window_revenue(
            messages, workspace.output_dir, workspace.checkpoint_dir
        )
    )
    return workspace.output()


@in_utc
def stream_window_free_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue in one uninterrupted run, with batch boundaries that depend on the arrival times."""
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(
        equal_width_time_bucket(
            load(spark, data_dir, "order_messages"), "broker_ts", _FREE_RUNNING_BATCHES
        )
    )
    replay.feed(
        [
            consumer.start_window_revenue(
                replay.stream(), workspace.output_dir, workspace.checkpoint_dir
            )
        ]
    )
    return workspace.output()


@in_utc
def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start at the latest offset after the first day, stop for the last day, then resume from the checkpoint."""
    workspace = Workspace(spark, data_dir)
    day, first_day, last_day = _get_arrival_day_range(spark, data_dir)
    before_start, while_running, while_stopped = range(3)
    replay = workspace.replay(
        F.when(day == first_day, before_start)
        .when(day < last_day, while_running)
        .otherwise(while_stopped)
    )

    def start_query() -> StreamingQuery:
        messages = replay.stream("latest", workspace.checkpoint_dir)
        return consumer.start_raw_ingest(
            messages, workspace.table_dir, workspace.checkpoint_dir
        )

    replay.deliver(through=before_start)
    replay.feed([start_query()], through=while_running)
    replay.deliver(through=while_stopped)
    replay.feed([start_query()])
    return workspace.table.read().select("message_id", "order_id", "amount", "event_ts")


@in_utc
def stream_added_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all but the last day with the nine-field schema, then restart with a schema that adds ``channel``."""
    workspace = Workspace(spark, data_dir)
    day, _, last_day = _get_arrival_day_range(spark, data_dir)
    replay = workspace.replay((day == last_day).cast("int"))
    for batch_index, schema in enumerate(
        [ORDER_SCHEMA, StructType(list(ORDER_SCHEMA)).add("channel", "string")]
    ):
        query = consumer.start_raw_ingest(
            replay.stream(),
            workspace.table_dir,
            workspace.checkpoint_dir,
            schema=schema,
        )
        replay.feed([query], through=batch_index)
    return workspace.table.read().select(
        "message_id", "order_id", "amount", "event_ts", "channel"
    )


@in_utc
def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows read and dropped, watermark, backlog and throughput per micro-batch of each consumer query."""
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    messages = observe_positions(replay.stream(), _get_partition_ids(spark, data_dir))
    queries = consumer.start_consumer(
        messages, workspace.root, workspace.checkpoint_dir, echo_every=None
    )
    progress = ProgressLog(queries)
    replay.feed(queries.values(), after_each=progress.poll)
    return progress.report(replay.topic.read())


@in_utc
def stream_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dropped by the aggregate's watermark over half-day batches, and how late they were."""
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    messages = observe_positions(replay.stream(), _get_partition_ids(spark, data_dir))
    query = consumer.start_window_revenue(
        messages, workspace.output_dir, workspace.checkpoint_dir
    )
    progress = ProgressLog({consumer.AGGREGATE: query})
    replay.feed([query], after_each=progress.poll)
    output_cols = ("order_id", "city", "product", "amount", "is_late", "event_ts")
    return progress.dropped_orders(replay.topic.read()).select(
        "message_id", *output_cols, "window_end", "watermark_ts"
    )


def route_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all orders, copy those flagged late to the landing directory, and return both sinks' contents."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    topic = FolderTopic(spark, workspace.topic_dir)
    routing.start_copying_late(
        messages, topic, workspace.landing_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    published = decode_messages(topic.read()).select(
        F.lit("topic").alias("destination"), *ORDER_FIELDS
    )
    return published.union(
        workspace.landing.read_records().select(F.lit("landing"), *ORDER_FIELDS)
    )


@in_utc
def stream_divert_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route orders measured as late to the landing directory and the rest to the table, and return both."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    routing.start_diverting_late(
        messages,
        workspace.table_dir,
        workspace.landing_dir,
        workspace.checkpoint_dir,
        catch_up=True,
    ).awaitTermination()
    output_cols = ("order_id", "amount", "is_late", "event_ts", "ingest_ts")
    stored = workspace.table.read().select(
        "message_id", F.lit("main").alias("destination"), *output_cols
    )
    landed = workspace.landing.read_records(routing.DIVERTED_SCHEMA).select(
        "message_id", F.lit("landing"), *output_cols
    )
    return stored.union(landed)


def topic_encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored orders as JSON messages and return each payload with its decoded fields."""
    topic = FolderTopic(spark, create_scratch_folder(spark))
    topic.publish(encode_orders(load_for_parsing(spark, data_dir, "raw_orders")))
    return decode_messages(topic.read()).select(
        F.col("payload").cast("string"), *ORDER_FIELDS
    )


@in_utc
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages as orders, quarantine the rest, and return each rejected message with its reason."""
    message_store = ScreenedMessages(spark, create_scratch_folder(spark))
    message_store.add(load_for_parsing(spark, data_dir, "order_messages"))
    return message_store.rejected().select(
        "message_id", "broker_ts", "reason", "order_id"
    )


@in_utc
def quarantine_redrive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recoverable quarantined messages to the orders table and report every quarantined message's outcome."""
    workspace = Workspace(spark, data_dir)
    message_store = ScreenedMessages(spark, workspace.output_dir)
    message_store.add(load_for_parsing(spark, data_dir, "order_messages"))
    return message_store.redrive(workspace.table).drop("event_time", "ingest_time")


def _get_partition_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the topic's partition ids, which would normally come from broker metadata."""
    return (
        load(spark, data_dir, "order_messages")
        .agg(F.collect_set("partition_no"))
        .first()[0]
    )


def _get_arrival_day_range(
    spark: SparkSession, data_dir: str
) -> tuple[Column, int | None, int | None]:
    """Return an expression for a message's arrival day number, and its minimum and maximum in the dataset."""
    day = time_bucket("broker_ts", DAY)
    return (
        day,
        *load(spark, data_dir, "order_messages").agg(F.min(day), F.max(day)).first(),
    )
