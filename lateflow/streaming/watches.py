"""Streaming queries that monitor late orders. Each appends finalized rows to a Parquet table."""

from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateflow.functions.measures import order_measures
from lateflow.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    format_interval,
    to_micros,
    shift_time,
)
from lateflow.operators.codec import decode_documents, decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import skew_join
from lateflow.operators.windows import flatten_window
from lateflow.schema import WATERMARK_DELAY, WINDOW, select_order_schema
from lateflow.sources.landing import is_input_file
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.tables import VERSION, BatchKey, VersionedTable
from lateflow.streaming.runtime import append_to_folder, for_each_batch

# Spark's watermark starts at the epoch and drops earlier rows. This offset shifts any timestamp past the epoch.
_WATERMARK_OFFSET = timedelta(days=2_000 * 365)
_MIN_TIME_SENTINEL = -(2**62)


def start_sliding_late_rate(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    length: timedelta = 10 * MINUTE,
    step: timedelta = WINDOW,
    catch_up: bool = False,
) -> StreamingQuery:
    """Compute each city's share of orders flagged late in arrival-time windows of ``length``, sliding by ``step``."""
    aligned_offset = _WATERMARK_OFFSET // step * step
    rates = (
        decode_messages(messages, select_order_schema("city", "is_late"))
        .withColumn("clock", shift_time("broker_ts", aligned_offset))
        .withWatermark("clock", format_interval(WATERMARK_DELAY))
        .groupBy(
            F.window("clock", format_interval(length), format_interval(step)), "city"
        )
        .agg(
            F.count("*").alias("order_count"), F.count_if("is_late").alias("late_count")
        )
        .withColumn("late_share", F.col("late_count") / F.col("order_count"))
        .transform(flatten_window)
        .withColumns(
            {
                bound: shift_time(bound, -aligned_offset)
                for bound in ("window_start", "window_end")
            }
        )
    )
    return append_to_folder(rates, table_dir, checkpoint_dir, catch_up)


def start_customer_sessions(
    messages: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    gap: timedelta = 10 * MINUTE,
    catch_up: bool = False,
) -> StreamingQuery:
    """Sessionize each customer's orders by event time, with at most ``gap`` between consecutive orders.

    Until the watermark closes a session, an out-of-order event may extend it or merge it with
    the next one. A session ends ``gap`` after its last order.
    """
    orders = decode_messages(
        messages, select_order_schema("customer_id", "amount", "event_time", "is_late")
    )
    sessions = (
        filter_not_null(orders, "customer_id", "event_ts")
        .withColumn("clock", shift_time("event_ts", _WATERMARK_OFFSET))
        .withWatermark("clock", format_interval(WATERMARK_DELAY))
        .groupBy("customer_id", F.session_window("clock", format_interval(gap)))
        .agg(*order_measures())
        .transform(flatten_window, "session_window", "session")
        .withColumns(
            {
                bound: shift_time(bound, -_WATERMARK_OFFSET)
                for bound in ("session_start", "session_end")
            }
        )
    )
    return append_to_folder(sessions, table_dir, checkpoint_dir, catch_up)


def start_copy_matching(
    messages: DataFrame,
    files: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    *,
    tolerance: timedelta = 10 * MINUTE,
    catch_up: bool = False,
) -> StreamingQuery:
    """Join each message flagged late to the file records of the same order that landed within ``tolerance``.

    ``files`` is a stream of ``file_path``, ``modified_ts`` and ``content``. A stream-stream join would fix
    the partitioning of order IDs on its first run. Instead, each micro-batch is appended to a state table
    in the checkpoint directory and joined with the batches that may overlap its time range. A hot key on
    either side is therefore spread over many tasks from the batch in which it becomes skewed, and no
    match is dropped for arriving late.
    """
    late_messages = decode_messages(
        messages, select_order_schema("order_id", "amount", "is_late")
    ).filter("is_late")
    file_records = decode_documents(
        files.filter(is_input_file()), select_order_schema("order_id", "amount")
    )
    events = late_messages.select(
        "order_id", "amount", F.unix_micros("broker_ts").alias("at"), "message_id"
    ).unionByName(
        file_records.select(
            "order_id",
            "amount",
            F.unix_micros("modified_ts").alias("at"),
            "file_path",
            "record_no",
        ),
        allowMissingColumns=True,
    )
    spark = messages.sparkSession
    state_table = VersionedTable(spark, SharedPath(spark, checkpoint_dir) / "seen")
    pairs_table = VersionedTable(spark, table_dir)

    def match_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        # The "reach" metric is the maximum timestamp of all batches so far, so it never decreases between commits.
        high_water_mark = next(
            (commit.metrics["reach"] for commit in state_table.history()),
            _MIN_TIME_SENTINEL,
        )
        state_table.append(
            batch_df,
            batch_key,
            oldest=F.min("at"),
            reach=F.greatest(F.max("at"), F.lit(high_water_mark)),
        )
        history = state_table.history()
        current_commit = next(history)
        cutoff = (
            float("inf")
            if current_commit.metrics["oldest"] is None
            else current_commit.metrics["oldest"] - to_micros(tolerance)
        )
        candidates = state_table.scan(
            [
                current_commit,
                *takewhile(lambda commit: commit.metrics["reach"] >= cutoff, history),
            ],
            state_table.schema(),
        )
        pairs_table.append(
            _join_new_pairs(
                candidates.withColumn(
                    "is_new", F.col(VERSION) == current_commit.version
                ),
                to_micros(tolerance),
            ),
            batch_key,
        )

    return for_each_batch(
        filter_not_null(events, "order_id"), match_batch, checkpoint_dir, catch_up
    )


def _join_new_pairs(events: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return the message-record pairs in which at least one side is new.

    The join key includes a time bucket, so an order's rows are only compared with those close in time.
    """
    bucket_micros = max(1, 2 * tolerance_micros)
    arrival_micros = F.col("at")
    messages = filter_not_null(events, "message_id").select(
        "order_id",
        F.explode(
            F.sequence(
                floor_div(arrival_micros - tolerance_micros, bucket_micros),
                floor_div(arrival_micros + tolerance_micros, bucket_micros),
            )
        ).alias("period"),
        F.struct("message_id", "amount", "at", "is_new").alias("sent"),
    )
    file_records = filter_not_null(events, "record_no").select(
        "order_id",
        floor_div(arrival_micros, bucket_micros).alias("period"),
        "file_path",
        "record_no",
        "amount",
        "at",
        "is_new",
    )
    join_keys = ["order_id", "period"]
    new_record_pairs = skew_join(messages, file_records.filter("is_new"), join_keys)
    old_record_pairs = skew_join(
        messages.filter("sent.is_new"), file_records.filter("NOT is_new"), join_keys
    )
    gap = arrival_micros - F.col("sent.at")
    return (
        new_record_pairs.unionByName(old_record_pairs)
        .filter(F.abs(gap) <= tolerance_micros)
        .select(
            "sent.message_id",
            "file_path",
            "record_no",
            "order_id",
            (gap / to_micros(SECOND)).alias("gap_seconds"),
            F.col("sent.amount").eqNullSafe(F.col("amount")).alias("same_amount"),
        )
    )
