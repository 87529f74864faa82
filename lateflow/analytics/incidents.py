"""Detect delivery incidents: bursts of late orders, arrival gaps and out-of-order messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.latency import fractional_latency, is_measured_late
from lateflow.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.operators.running import max_before, time_slice, with_running_aggregates
from lateflow.operators.skew import build_hot_key_predicate, lookup_join
from lateflow.schema import WATERMARK_DELAY, select_order_schema
from lateflow.sources.scratch import materialize

_MESSAGE_ID_BITS_PER_SLICE = 18


def late_bursts(
    orders: DataFrame, step: timedelta = 10 * MINUTE, least_orders: int = 2
) -> DataFrame:
    """Find each city's episodes of consecutive event-time buckets in which most orders were measured as late."""
    late_buckets = (
        filter_not_null(orders, "city", "event_ts", "ingest_ts")
        .groupBy("city", time_bucket("event_ts", step).alias("slot_no"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_measured_late()).alias("late"),
            F.max(fractional_latency()).alias("worst"),
        )
        .filter(
            (F.col("orders") >= least_orders) & (2 * F.col("late") > F.col("orders"))
        )
    )
    # Gaps and islands: bucket number minus row number is constant across consecutive buckets.
    episode_id = F.col("slot_no") - F.row_number().over(
        Window.partitionBy("city").orderBy("slot_no")
    )
    return (
        late_buckets.withColumn("episode", episode_id)
        .groupBy("city", "episode")
        .agg(
            time_bucket_start(F.min("slot_no"), step).alias("episode_start"),
            time_bucket_start(F.max("slot_no") + 1, step).alias("episode_end"),
            F.count("*").alias("slot_count"),
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_count"),
            F.max("worst").alias("max_latency_min"),
        )
        .drop("episode")
    )


def longest_silences(orders: DataFrame, count: int = 3) -> DataFrame:
    """Return each city's ``count`` longest gaps between arrivals, with the number of orders delayed by each.

    An order counts as delayed if it was created during the gap and arrived at or after its end.

    Gaps between time slices are derived from each slice's first and last arrival. A slice can contain a
    top-ranked gap only if it spans at least as long as the shortest of the top ``count`` inter-slice gaps,
    so arrivals in all other slices are pruned before the shuffle.
    """
    arrivals = filter_not_null(orders, "city", "ingest_ts").select(
        "city", "event_ts", "ingest_ts"
    )
    sliced_arrivals = arrivals.withColumn("slice", time_slice("ingest_ts"))
    gap_micros = micros_between("gap_start", "gap_end")
    city_window = Window.partitionBy("city")
    rank_window = city_window.orderBy(gap_micros.desc_nulls_last(), "gap_start")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_slices = materialize(
        sliced_arrivals.groupBy("city", "slice")
        .agg(F.min("ingest_ts").alias("gap_end"), F.max("ingest_ts").alias("last"))
        .withColumn("gap_start", F.lag("last").over(city_window.orderBy("slice")))
        .withColumn(
            "to_beat",
            F.coalesce(F.nth_value(gap_micros, count).over(unbounded_window), F.lit(1)),
        )
        .withColumn(
            "may_hide_one", micros_between("gap_end", "last") >= F.col("to_beat")
        )
        .filter(F.col("may_hide_one") | (gap_micros >= F.col("to_beat")))
    )
    intra_slice_gaps = (
        lookup_join(
            sliced_arrivals,
            candidate_slices.filter("may_hide_one").select("city", "slice"),
            ["city", "slice"],
            "inner",
        )
        .select("city", "slice", F.col("ingest_ts").alias("gap_end"))
        .distinct()
        .withColumn(
            "gap_start",
            F.lag("gap_end").over(
                Window.partitionBy("city", "slice").orderBy("gap_end")
            ),
        )
    )
    gaps = candidate_slices.select(*intra_slice_gaps.columns).union(intra_slice_gaps)
    # Spark applies the rank limit in each task before the shuffle, which avoids a full sort per city.
    longest_gaps = materialize(
        filter_not_null(gaps, "gap_start")
        .withColumn("gap_rank", F.row_number().over(rank_window))
        .filter(F.col("gap_rank") <= count)
        .groupBy("city")
        .agg(F.collect_list(F.struct("gap_rank", "gap_start", "gap_end")).alias("gaps"))
    )
    event_ts = F.col("event_ts")
    gap_end = F.col("gap_end")
    is_delayed = (
        (event_ts > F.col("gap_start"))
        & (event_ts < gap_end)
        & (F.col("ingest_ts") >= gap_end)
    )
    return (
        lookup_join(arrivals, longest_gaps, ["city"], "inner")
        .select("city", "event_ts", "ingest_ts", F.inline("gaps"))
        .groupBy("city", "gap_rank", "gap_start", "gap_end")
        .agg(
            (gap_micros / to_micros(MINUTE)).alias("gap_minutes"),
            F.count_if(is_delayed).alias("held_orders"),
        )
    )


def compute_out_of_order_stats(messages: DataFrame) -> DataFrame:
    """Summarize how far messages lag the maximum event time seen so far, per topic partition and day."""
    decoded = filter_not_null(
        decode_messages(messages, select_order_schema("event_time")), "event_ts"
    )
    events = materialize(
        decoded.select("partition_no", "broker_ts", "message_id", "event_ts")
    )
    running_aggregates = {"newest": max_before(F.col("event_ts"))}
    lag_micros = F.greatest(micros_between("event_ts", "newest"), F.lit(0))
    return (
        with_running_aggregates(
            events,
            ["partition_no"],
            ["broker_ts", "message_id"],
            running_aggregates,
            _assign_arrival_slices(events),
        )
        .groupBy("partition_no", utc_date("broker_ts").alias("broker_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(lag_micros > 0).alias("out_of_order"),
            F.count_if(lag_micros > to_micros(WATERMARK_DELAY)).alias(
                "beyond_watermark"
            ),
            (F.max(lag_micros) / to_micros(SECOND)).alias("max_lag_seconds"),
        )
    )


def _assign_arrival_slices(events: DataFrame) -> Column:
    """Return a slice key based on arrival time. Timestamps can tie, so hot slices are also split by message id."""
    coarse_slice = time_slice("broker_ts")
    is_hot_slice = build_hot_key_predicate(events, ["partition_no", coarse_slice])
    if is_hot_slice is None:
        return coarse_slice
    fine_slice = F.struct(
        "broker_ts", F.shiftright("message_id", _MESSAGE_ID_BITS_PER_SLICE)
    )
    return F.struct(coarse_slice, F.when(is_hot_slice, fine_slice))
