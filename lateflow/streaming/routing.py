"""Route late orders to the landing directory and invalid messages to quarantine."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lateflow.functions.latency import is_measured_late
from lateflow.jobs.quarantine import ScreenedMessages
from lateflow.operators.codec import decode_messages, order_to_json
from lateflow.schema import MESSAGE_SCHEMA, ORDER_SCHEMA, WATERMARK_DELAY
from lateflow.sources.landing import LandingFolder
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location
from lateflow.sources.scratch import cached
from lateflow.sources.tables import BatchKey
from lateflow.sources.topics import Topic
from lateflow.streaming.consumer import to_table_rows
from lateflow.streaming.runtime import for_each_batch

# Diverted orders are not in any table yet, so their files also include the source message ID.
DIVERTED_SCHEMA = StructType([MESSAGE_SCHEMA["message_id"], *ORDER_SCHEMA])


def start_copying_late(
    messages: DataFrame,
    topic: Topic,
    landing_dir: Location,
    checkpoint_dir: Location,
    *,
    catch_up: bool = False,
) -> StreamingQuery:
    """Publish every outgoing order to ``topic``, and copy those flagged as late to the landing directory.

    Payloads that are not JSON objects are not valid orders and are skipped.
    """
    landing = LandingFolder(messages.sparkSession, landing_dir)

    def route_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        with cached(batch_df):
            topic.publish(
                batch_df.select(F.col("order_json").cast("binary").alias("payload")),
                batch_key,
            )
            landing.land(batch_df.filter("is_late").select("order_json"), batch_key)

    orders_df = (
        decode_messages(messages)
        .filter("is_object")
        .select(order_to_json().alias("order_json"), "is_late")
    )
    return for_each_batch(orders_df, route_batch, checkpoint_dir, catch_up)


def start_diverting_late(
    messages: DataFrame,
    table_dir: Location,
    landing_dir: Location,
    checkpoint_dir: Location,
    *,
    allowed_lateness: timedelta = WATERMARK_DELAY,
    catch_up: bool = False,
) -> StreamingQuery:
    """Write late orders to the landing directory and append all others to the table.

    An order is late if its measured latency exceeds ``allowed_lateness``. The producer's ``is_late`` flag is ignored.
    """
    table = OrderTable(messages.sparkSession, table_dir)
    landing = LandingFolder(messages.sparkSession, landing_dir)
    is_diverted = is_measured_late(allowed_lateness).eqNullSafe(True)

    def route_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        with cached(batch_df):
            table.append(batch_df.filter(~is_diverted), batch_key)
            landing.land(
                batch_df.filter(is_diverted).select(
                    order_to_json(DIVERTED_SCHEMA.names)
                ),
                batch_key,
            )

    return for_each_batch(
        to_table_rows(messages), route_batch, checkpoint_dir, catch_up
    )


def start_screening(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    catch_up: bool = False,
) -> StreamingQuery:
    """Store valid messages as typed orders, and quarantine the rest with a rejection reason."""
    screened_messages = ScreenedMessages(messages.sparkSession, table_dir)
    return for_each_batch(messages, screened_messages.add, checkpoint_dir, catch_up)
