"""Consume the order topic and write to the raw table, the windowed revenue table and the console."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import conform_to_schema
from lateflow.operators.windows import watermarked_window_revenue
from lateflow.schema import (
    ORDER_SCHEMA,
    TIME_TEXT_OF,
    WATERMARK_DELAY,
    WINDOW,
    select_order_schema,
)
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.tables import BatchKey
from lateflow.sources.topics import Start, open_topic
from lateflow.streaming.runtime import (
    NO_TRIGGER_DELAY,
    append_to_folder,
    await_all,
    for_each_batch,
    stop_all,
)

RAW = "raw_orders"
AGGREGATE = "agg_orders"
CONSOLE = "console"
ECHO_INTERVAL = timedelta(seconds=10)
ECHO_ROWS = 20
WINDOW_INPUT_SCHEMA = select_order_schema(
    "product", "amount", "city", "event_time", "is_late"
)


def to_table_rows(messages: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Convert each message to an order table row, including late, duplicate and malformed messages."""
    return conform_to_schema(
        decode_messages(messages, schema).select(
            "message_id", *schema.names, *TIME_TEXT_OF
        )
    )


def start_raw_ingest(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    schema: StructType = ORDER_SCHEMA,
    every: timedelta = NO_TRIGGER_DELAY,
    catch_up: bool = False,
) -> StreamingQuery:
    """Append every message to the order table exactly once.

    Supports schema evolution on restart: new columns in ``schema`` are added and read as null for existing rows.
    """
    table = OrderTable(messages.sparkSession, table_dir)
    orders_df = to_table_rows(messages, schema)
    table.add_columns(orders_df.schema)
    return for_each_batch(
        orders_df, table.append, checkpoint_dir, catch_up, every=every
    )


def start_window_revenue(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    length: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
    every: timedelta = NO_TRIGGER_DELAY,
    catch_up: bool = False,
) -> StreamingQuery:
    """Append each window once, when the watermark (max event time minus ``delay``) passes the window end.

    Orders that arrive after their window closes are dropped from the aggregate but remain in the raw table.
    """
    revenue_df = watermarked_window_revenue(
        decode_messages(messages, WINDOW_INPUT_SCHEMA), delay, length
    )
    return append_to_folder(
        revenue_df, table_dir, checkpoint_dir, catch_up, every=every
    )


def start_console_output(
    messages: DataFrame,
    checkpoint_dir: Location,
    *,
    shown_rows: int = ECHO_ROWS,
    every: timedelta = ECHO_INTERVAL,
    catch_up: bool = False,
) -> StreamingQuery:
    """Print the first ``shown_rows`` rows of each micro-batch, untruncated, and indicate if there are more.

    Spark's console sink prints the same rows, but first collects the entire batch to the driver.
    """

    def show_batch(batch_df: DataFrame, _: BatchKey) -> None:
        batch_df.show(shown_rows, truncate=False)

    return for_each_batch(
        to_table_rows(messages), show_batch, checkpoint_dir, catch_up, every=every
    )


def start_consumer(
    messages: DataFrame,
    tables_dir: Location,
    checkpoint_dir: Location,
    *,
    every: timedelta = NO_TRIGGER_DELAY,
    echo_every: timedelta | None = ECHO_INTERVAL,
    echo_rows: int = ECHO_ROWS,
    catch_up: bool = False,
) -> dict[str, StreamingQuery]:
    """Start one query per sink, each with its own checkpoint, and return the queries by name.

    Writes ``raw_orders`` and ``agg_orders`` under ``tables_dir``, with ``every`` as the trigger
    interval; a longer interval produces fewer, larger files. The console prints ``echo_rows`` rows
    per micro-batch, and ``echo_every=None`` disables it.
    """
    tables = SharedPath(messages.sparkSession, tables_dir)
    checkpoints = SharedPath(messages.sparkSession, checkpoint_dir)
    queries = {}
    trigger_args = dict(every=every, catch_up=catch_up)
    try:
        queries[RAW] = start_raw_ingest(
            messages, tables / RAW, checkpoints / RAW, **trigger_args
        )
        queries[AGGREGATE] = start_window_revenue(
            messages, tables / AGGREGATE, checkpoints / AGGREGATE, **trigger_args
        )
        if echo_every is not None:
            console_args = dict(
                shown_rows=echo_rows, every=echo_every, catch_up=catch_up
            )
            queries[CONSOLE] = start_console_output(
                messages, checkpoints / CONSOLE, **console_args
            )
    except BaseException:
        stop_all(queries.values())
        raise
    return queries


def run_consumer(
    spark: SparkSession,
    topic: Location,
    tables_dir: Location,
    checkpoint_dir: Location,
    *,
    start: Start = "latest",
    every: timedelta = NO_TRIGGER_DELAY,
    echo_every: timedelta | None = ECHO_INTERVAL,
    echo_rows: int = ECHO_ROWS,
    catch_up: bool = False,
) -> None:
    """Run the consumer until it is stopped or has caught up, propagating any query failure.

    ``start`` applies only to the first run. Later runs resume from the checkpoint.
    """
    messages = open_topic(spark, topic).stream(start, checkpoint_dir)
    consumer_args = dict(
        every=every, echo_every=echo_every, echo_rows=echo_rows, catch_up=catch_up
    )
    await_all(
        start_consumer(messages, tables_dir, checkpoint_dir, **consumer_args).values()
    )
