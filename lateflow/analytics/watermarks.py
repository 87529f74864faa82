"""Measure the data loss caused by a watermark by replaying stored orders in arrival order.

Only orders with both timestamps are replayed. An order's ``clock`` is the maximum event time among those that
arrived strictly earlier. It is dropped if its window ends at or before the watermark (``clock`` minus the delay).

This does not require sorting the orders. A window closes at the first arrival of an event at least
``delay`` past its end, so one row per event minute is enough to derive every window's close time.
An order is dropped if and only if it arrived after its window closed.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateflow.functions.latency import latency_micros
from lateflow.functions.measures import nearest_rank, ratio_or_zero, sum_or_zero
from lateflow.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    to_micros,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from lateflow.operators.layout import filter_not_null
from lateflow.operators.ranks import exact_percentiles
from lateflow.operators.running import time_slice
from lateflow.operators.skew import lookup_join
from lateflow.schema import WATERMARK_DELAY, WINDOW
from lateflow.sources.scratch import materialize

SWEPT_DELAY_MINUTES = (0, 1, 2, 4, 10, 30, 60, 240)

_DELAY_MINUTES = WATERMARK_DELAY // MINUTE
_WINDOW_MINUTES = WINDOW // MINUTE


def dropped_orders(orders: DataFrame, delay_minutes: int = _DELAY_MINUTES) -> DataFrame:
    """Return the orders that the watermark drops from the aggregate, with their window end and watermark.

    The first scan computes the running maximum event time at the start and end of each ingest-time slice. The second
    keeps only orders that the end-of-slice watermark would drop, and orders that may advance it in those slices.
    """
    output_columns = ("order_id", "city", "product", "amount", "is_late")
    timestamped = filter_not_null(orders, "event_ts", "ingest_ts").withColumn(
        "slice", time_slice("ingest_ts")
    )

    def is_window_closed(event_ts: str, max_event_ts: Column | str) -> Column:
        return _window_end(event_ts) <= shift_time(
            max_event_ts, -delay_minutes * MINUTE
        )

    def max_preceding_event_ts(window_spec: WindowSpec) -> Column:
        return F.max("newest").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_bounds = materialize(
        timestamped.groupBy("slice")
        .agg(F.min("event_ts").alias("oldest"), F.max("event_ts").alias("newest"))
        .withColumn("incoming", max_preceding_event_ts(Window.orderBy("slice")))
        .withColumn("outgoing", F.greatest("incoming", "newest"))
        .filter(is_window_closed("oldest", "outgoing"))
        .select("slice", "incoming", "outgoing")
    )
    is_drop_candidate = is_window_closed("event_ts", "outgoing")
    relevant_orders = materialize(
        lookup_join(timestamped, slice_bounds, ["slice"], "inner")
        .filter(
            is_drop_candidate
            | F.col("incoming").isNull()
            | (F.col("event_ts") > F.col("incoming"))
        )
        .select(
            "slice",
            "incoming",
            "event_ts",
            "ingest_ts",
            F.when(is_drop_candidate, F.struct(*output_columns)).alias("order"),
        )
    )
    max_event_times = materialize(
        relevant_orders.groupBy("slice", "incoming", "ingest_ts")
        .agg(F.min("event_ts").alias("oldest"), F.max("event_ts").alias("newest"))
        .withColumn(
            "clock",
            F.greatest(
                "incoming",
                max_preceding_event_ts(
                    Window.partitionBy("slice").orderBy("ingest_ts")
                ),
            ),
        )
        .filter(is_window_closed("oldest", "clock"))
        .select("ingest_ts", "clock")
    )
    candidates = lookup_join(
        filter_not_null(relevant_orders, "order"),
        max_event_times,
        ["ingest_ts"],
        "inner",
    )
    dropped = candidates.filter(is_window_closed("event_ts", "clock"))
    return dropped.select(
        "order.*",
        "event_ts",
        "ingest_ts",
        _window_end("event_ts").alias("window_end"),
        shift_time("clock", -delay_minutes * MINUTE).alias("watermark_ts"),
    )


def loss_by_city(orders: DataFrame, delay_minutes: int = _DELAY_MINUTES) -> DataFrame:
    """Break down each city's rows and revenue by outcome: untimed (missing a timestamp), dropped, open or emitted."""
    outcome = (
        F.when(latency_micros().isNull(), "untimed")
        .when(_is_dropped(delay_minutes), "dropped")
        .when(_closed_at(delay_minutes).isNull(), "open")
        .otherwise("emitted")
    )
    has_outcome = F.col("fate").eqNullSafe
    return (
        _with_window_close_times(orders, [delay_minutes])
        .withColumn("fate", outcome)
        .groupBy("city")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(has_outcome(name)).alias(f"{name}_rows")
                for name in ("untimed", "dropped", "open", "emitted")
            ),
            sum_or_zero("amount").alias("total_revenue"),
            sum_or_zero(F.when(has_outcome("dropped"), F.col("amount"))).alias(
                "dropped_revenue"
            ),
            sum_or_zero(F.when(has_outcome("emitted"), F.col("amount"))).alias(
                "emitted_revenue"
            ),
        )
    )


def loss_by_delay(
    orders: DataFrame, delays_minutes: Sequence[int] = SWEPT_DELAY_MINUTES
) -> DataFrame:
    """Compute dropped rows, dropped revenue and the number of affected windows for each watermark delay."""
    timestamped = _with_window_close_times(
        filter_not_null(orders, "event_ts", "ingest_ts"), delays_minutes
    )
    window_stats = timestamped.groupBy("window_minute").agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(_is_dropped(delay)).alias(f"rows_{delay}")
            for delay in delays_minutes
        ),
        *(
            F.sum(F.when(_is_dropped(delay), F.col("amount"))).alias(f"revenue_{delay}")
            for delay in delays_minutes
        ),
    )

    def build_loss_metrics(delay: int) -> Column:
        total_rows = sum_or_zero("rows")
        dropped_rows = sum_or_zero(f"rows_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            total_rows.alias("timed_rows"),
            dropped_rows.alias("dropped_rows"),
            ratio_or_zero(dropped_rows, total_rows).alias("dropped_share"),
            sum_or_zero(f"revenue_{delay}").alias("dropped_revenue"),
            F.count_if(F.col(f"rows_{delay}") > 0).alias("damaged_windows"),
        )

    return window_stats.agg(
        F.array(*map(build_loss_metrics, delays_minutes)).alias("losses")
    ).select(F.inline("losses"))


def completeness(orders: DataFrame) -> DataFrame:
    """Count the orders ingested before each window's close time, and find when it was 95% and 100% complete."""
    timestamped = filter_not_null(orders, "event_ts", "ingest_ts").withColumn(
        "window_start", floor_time("event_ts", WINDOW)
    )
    is_on_time = F.col("ingest_ts") < shift_time(
        "window_start", WINDOW + WATERMARK_DELAY
    )
    return exact_percentiles(
        timestamped,
        ["window_start"],
        F.unix_micros("ingest_ts"),
        {"most": 95, "all": 100},
        {"in_time_orders": is_on_time},
    ).select(
        "window_start",
        F.col("size").alias("order_count"),
        "in_time_orders",
        (F.col("in_time_orders") / F.col("size")).alias("in_time_share"),
        F.timestamp_micros("most").alias("complete_95_ts"),
        F.timestamp_micros("all").alias("complete_ts"),
    )


def backtest_adaptive_allowance(orders: DataFrame) -> DataFrame:
    """Backtest an adaptive allowed-lateness threshold per city and ingest hour.

    The threshold is an exponential moving average (alpha = 0.2) of hourly p95 latency, seeded with the watermark
    delay and updated after each hour with orders. ``over_allowance`` and ``over_fixed`` count the orders exceeding
    it and the fixed delay, respectively. Latencies are floored to seconds, and negative values are clamped to 0.
    """
    fixed_delay_seconds = WATERMARK_DELAY // SECOND
    keys = ["city", "hour_no"]
    latency_seconds = F.greatest(
        floor_div(latency_micros(), to_micros(SECOND)), F.lit(0)
    )
    histogram = materialize(
        filter_not_null(orders, "city", "event_ts", "ingest_ts")
        .groupBy(
            "city",
            time_bucket("ingest_ts", HOUR).alias("hour_no"),
            latency_seconds.alias("seconds"),
        )
        .agg(F.count("*").alias("orders"))
    )
    hour_window = Window.partitionBy(*keys)
    reaches_p95 = F.sum("orders").over(hour_window.orderBy("seconds")) >= nearest_rank(
        95, F.sum("orders").over(hour_window)
    )
    hourly_p95 = (
        histogram.withColumn("reaches_p95", reaches_p95)
        .filter("reaches_p95")
        .groupBy(*keys)
        .agg(F.min("seconds").alias("p95_seconds"))
    )

    def compute_allowances(city_hours: pa.Table) -> pa.Table:
        # Flooring at each step forces sequential evaluation. Each city has only one row per hour here.
        sorted_hours = city_hours.sort_by("hour_no")
        p95_history = sorted_hours["p95_seconds"].to_pylist()[:-1]
        ema_values = accumulate(
            p95_history,
            lambda acc, p95: (4 * acc + p95) // 5,
            initial=fixed_delay_seconds,
        )
        return sorted_hours.append_column(
            "allowance_seconds", pa.array(ema_values, pa.int64())
        )

    def count_orders_over(threshold: Column | int) -> Column:
        return sum_or_zero(F.when(F.col("seconds") > threshold, F.col("orders")))

    output_schema = (
        "city string, hour_no long, p95_seconds long, allowance_seconds long"
    )
    allowances = hourly_p95.groupBy("city").applyInArrow(
        compute_allowances, output_schema
    )
    return (
        histogram.join(allowances, keys)
        .groupBy("city", time_bucket_start(F.col("hour_no"), HOUR).alias("ingest_hour"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("p95_seconds").alias("p95_seconds"),
            F.max("allowance_seconds").alias("allowance_seconds"),
            count_orders_over(F.col("allowance_seconds")).alias("over_allowance"),
            count_orders_over(fixed_delay_seconds).alias("over_fixed"),
        )
    )


def _with_window_close_times(
    orders: DataFrame, delays_minutes: Sequence[int]
) -> DataFrame:
    """Add each order's ``window_minute`` and, per delay, the ingest time at which that window closed (null if open)."""
    first_arrivals = (
        filter_not_null(orders, "event_ts", "ingest_ts")
        .groupBy(time_bucket("event_ts", MINUTE).alias("minute"))
        .agg(F.min("ingest_ts").alias("first_arrival"))
    )
    minute = F.col("minute")
    # Each window needs a row for its first minute, even if all its orders fall in later minutes.
    event_minute_row = F.struct(minute, "first_arrival")
    window_start_row = F.struct(
        _window_minute(minute).alias("minute"), F.lit(None).alias("first_arrival")
    )
    padded_arrivals = (
        first_arrivals.select(F.inline(F.array(event_minute_row, window_start_row)))
        .groupBy("minute")
        .agg(F.min("first_arrival").alias("first_arrival"))
    )

    def compute_close_time(delay: int) -> Column:
        window_spec = Window.orderBy(minute.desc()).rangeBetween(
            Window.unboundedPreceding, -(_WINDOW_MINUTES + delay)
        )
        return F.min("first_arrival").over(window_spec).alias(f"closed_at_{delay}")

    close_times = padded_arrivals.select(
        minute.alias("window_minute"), *map(compute_close_time, delays_minutes)
    ).filter(F.col("window_minute") == _window_minute(F.col("window_minute")))
    windowed = orders.withColumn(
        "window_minute", _window_minute(time_bucket("event_ts", MINUTE))
    )
    return lookup_join(windowed, materialize(close_times), ["window_minute"])


def _window_minute(minute: Column) -> Column:
    return minute - F.pmod(minute, F.lit(_WINDOW_MINUTES))


def _window_end(ts: str) -> Column:
    return shift_time(floor_time(ts, WINDOW), WINDOW)


def _closed_at(delay_minutes: int) -> Column:
    return F.col(f"closed_at_{delay_minutes}")


def _is_dropped(delay_minutes: int) -> Column:
    return F.col("ingest_ts") > _closed_at(delay_minutes)
