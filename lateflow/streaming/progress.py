"""Monitor the running consumer: micro-batch metrics and orders dropped by the watermark."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lateflow.functions.measures import ratio_or_zero
from lateflow.functions.times import floor_time, parse_iso_timestamp, shift_time
from lateflow.operators.asof import join_next_event
from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.schema import ORDER_SCHEMA, WINDOW, select_order_schema
from lateflow.sources.scratch import create_small_dataframe
from lateflow.streaming.consumer import AGGREGATE

_OBSERVATION_NAME = "positions"
_BATCH_SCHEMA = (
    "output string, batch_id long, started_ts string, duration_ms long, rows_read long, "
    "positions string, watermark_ts string, state_bytes long, late_groups_dropped long"
)
_POSITIONS_SCHEMA = (
    "array<struct<partition_no: int, last: struct<arrival: long, message_id: long>>>"
)


class MissedProgressError(RuntimeError):
    """Raised when the progress log is missing batches or partitions, which would make its reports incorrect."""


def observe_positions(messages: DataFrame, partitions: Sequence[int]) -> DataFrame:
    """Record each batch's end position per topic partition as an observed metric, required by :class:`ProgressLog`."""
    position = F.struct(F.unix_micros("broker_ts").alias("arrival"), "message_id")
    end_positions = (
        F.max(F.when(F.col("partition_no") == p, position)).alias("last")
        for p in partitions
    )
    positions = (
        F.struct(F.lit(p).alias("partition_no"), end)
        for p, end in zip(partitions, end_positions)
    )
    untracked_count = F.count_if(~F.col("partition_no").isin(*partitions))
    return messages.observe(
        _OBSERVATION_NAME,
        F.to_json(F.array(*positions)).alias("json"),
        untracked_count.alias("strays"),
    )


class ProgressLog:
    """Collects progress updates from the consumer's queries, since Spark retains only the most recent ones."""

    def __init__(self, queries: Mapping[str, StreamingQuery], first_batch_id: int = 0):
        self._outputs = queries
        self._next_batch = dict.fromkeys(queries, first_batch_id)
        self._batches: list[tuple] = []

    def poll(self) -> None:
        """Record batches completed since the last poll. Raises if one was already evicted from ``recentProgress``."""
        for name, query in self._outputs.items():
            for progress in (json.loads(event.json) for event in query.recentProgress):
                if progress["batchId"] > self._next_batch[name]:
                    raise MissedProgressError(
                        f"batch {self._next_batch[name]} of {name} is forgotten; "
                        "poll more often or raise spark.sql.streaming.numRecentProgressUpdates"
                    )
                if (
                    progress["batchId"] == self._next_batch[name]
                    and "addBatch" in progress["durationMs"]
                ):
                    self._batches.append(
                        (name, progress["batchId"], *_extract_batch_metrics(progress))
                    )
                    self._next_batch[name] += 1

    def dropped_orders(
        self, messages: DataFrame, schema: StructType = ORDER_SCHEMA
    ) -> DataFrame:
        """Return the decoded ``messages`` dropped by the aggregation's watermark. Spark only reports a count.

        Each row includes its ``window_end``, the ``batch_id`` that read it, and the ``watermark_ts`` that
        had already closed its window. Partitions are read in (``broker_ts``, ``message_id``) order, so a
        message belongs to the first batch whose end position in that partition is at or after it.
        """
        batches_df = self._as_frame(messages.sparkSession).filter(
            F.col("output") == AGGREGATE
        )
        positions_df = batches_df.select(
            "batch_id",
            "closed_before",
            F.inline(F.from_json("positions", _POSITIONS_SCHEMA)),
        )
        batch_ends_df = filter_not_null(positions_df, "last").select(
            "partition_no",
            F.timestamp_micros("last.arrival").alias("last_arrival"),
            F.col("last.message_id").alias("last_id"),
            "batch_id",
            F.col("closed_before").alias("watermark_ts"),
        )
        joined_df = join_next_event(
            messages,
            "broker_ts",
            batch_ends_df,
            "last_arrival",
            by=["partition_no"],
            tie_break=("message_id", "last_id"),
        )
        return (
            decode_messages(joined_df, schema)
            .withColumn(
                "window_end", shift_time(floor_time("event_ts", WINDOW), WINDOW)
            )
            .filter(F.col("window_end") <= F.col("watermark_ts"))
            .drop("last_arrival", "last_id", "payload", "is_object")
        )

    def report(self, messages: DataFrame) -> DataFrame:
        """Return one row of metrics per query and batch. ``messages`` must be the queries' complete input.

        ``backlog_rows`` counts the messages still unread after the batch. Spark counts watermark
        drops only after partial aggregation (``late_groups_dropped``), so ``late_rows_dropped``
        is recomputed from the messages and the watermark in effect at the time.
        """
        dropped_counts_df = (
            self.dropped_orders(messages, select_order_schema("event_time"))
            .groupBy("batch_id")
            .agg(
                F.lit(AGGREGATE).alias("output"),
                F.count("*").alias("late_rows_dropped"),
            )
        )
        return (
            self._as_frame(messages.sparkSession)
            .join(dropped_counts_df, ["output", "batch_id"], "left")
            .select(
                "output",
                "batch_id",
                "started_ts",
                "rows_read",
                F.coalesce("late_rows_dropped", F.lit(0)).alias("late_rows_dropped"),
                "late_groups_dropped",
                "watermark_ts",
                "state_bytes",
                (messages.agg(F.count("*")).scalar() - F.col("read_so_far")).alias(
                    "backlog_rows"
                ),
                "duration_ms",
                ratio_or_zero(1000 * F.col("rows_read"), F.col("duration_ms")).alias(
                    "rows_per_second"
                ),
            )
        )

    def _as_frame(self, spark: SparkSession) -> DataFrame:
        window_spec = Window.partitionBy("output").orderBy("batch_id")
        # Late rows are dropped using the previous batch's watermark. Spark reports the epoch until one is set.
        prev_watermark = F.nullif(
            F.lag("watermark_ts").over(window_spec), F.timestamp_micros(F.lit(0))
        )
        return (
            create_small_dataframe(spark, self._batches, _BATCH_SCHEMA)
            .coalesce(1)
            .withColumns(
                {
                    name: parse_iso_timestamp(name)
                    for name in ("started_ts", "watermark_ts")
                }
            )
            .withColumns(
                {
                    "closed_before": prev_watermark,
                    "read_so_far": F.sum("rows_read").over(window_spec),
                }
            )
        )


def _extract_batch_metrics(progress: dict) -> tuple:
    state_ops = progress["stateOperators"]
    observed = progress.get("observedMetrics", {}).get(_OBSERVATION_NAME, {})
    if observed.get("strays"):
        raise MissedProgressError(
            f"batch {progress['batchId']} read from a partition that is not tracked"
        )
    return (
        progress["timestamp"],
        progress["batchDuration"],
        progress["numInputRows"],
        observed.get("json"),
        progress.get("eventTime", {}).get("watermark"),
        sum(operator["memoryUsedBytes"] for operator in state_ops),
        sum(operator["numRowsDroppedByWatermark"] for operator in state_ops),
    )
