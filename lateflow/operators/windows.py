"""Windowed revenue aggregation for batch and streaming input."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.functions.measures import MEASURE_COLUMNS, order_measures
from lateflow.functions.times import floor_time, format_interval, shift_time, utc_date
from lateflow.operators.layout import filter_not_null
from lateflow.schema import WINDOW

WINDOW_KEYS = ("window_start", "city", "product")


def window_revenue(
    orders: DataFrame, *extra_measures: Column, length: timedelta = WINDOW
) -> DataFrame:
    """Aggregate revenue, order count and late order count by tumbling ``event_ts`` window, city and product.

    Windows are epoch-aligned and end-exclusive. Orders with a null event time are dropped;
    a null city or product forms its own group.
    """
    grouped = orders.groupBy(
        F.window("event_ts", format_interval(length)), "city", "product"
    )
    return flatten_window(grouped.agg(*order_measures(), *extra_measures))


def watermarked_window_revenue(
    orders: DataFrame, watermark_delay: timedelta, length: timedelta = WINDOW
) -> DataFrame:
    """Compute :func:`window_revenue` on a stream, with a watermark ``watermark_delay`` behind the max event time.

    Spark's watermark starts at the epoch, so even the first batch would drop orders from a producer
    whose clock is unset. Pre-epoch orders are finalized with the epoch's window, but counted in their own.
    """
    return (
        filter_not_null(orders, "event_ts")
        .withColumn("clock", F.greatest("event_ts", F.timestamp_micros(F.lit(0))))
        .withWatermark("clock", format_interval(watermark_delay))
        .withColumn("window_start", floor_time("event_ts", length))
        .groupBy(F.window("clock", format_interval(length)), *WINDOW_KEYS)
        .agg(*order_measures())
        .select(
            "window_start",
            shift_time("window_start", length).alias("window_end"),
            "city",
            "product",
            *MEASURE_COLUMNS,
        )
    )


def flatten_window(
    rows: DataFrame, column: str = "window", prefix: str = "window"
) -> DataFrame:
    """Replace a window struct with the leading columns ``<prefix>_start`` and ``<prefix>_end``."""
    bounds = (
        F.col(column)[bound].alias(f"{prefix}_{bound}") for bound in ("start", "end")
    )
    return rows.select(*bounds, *(name for name in rows.columns if name != column))


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up the windowed aggregate to product, city, day and total levels, identified by ``level_name``.

    ``active_windows`` is the number of windows in which a group had an order.
    """
    level_name = (
        F.when(F.grouping("event_date") == 1, "total")
        .when(F.grouping("city") == 1, "day")
        .when(F.grouping("product") == 1, "city")
        .otherwise("product")
    )
    rollup_cols = ("event_date", "city", "product")
    return (
        windows.withColumn("event_date", utc_date("window_start"))
        .rollup(*rollup_cols)
        .agg(
            level_name.alias("level_name"),
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS),
            F.count_distinct("window_start").alias("active_windows"),
        )
        .select("level_name", *rollup_cols, *MEASURE_COLUMNS, "active_windows")
    )
