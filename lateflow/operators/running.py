"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateflow.functions.times import SECOND, time_bucket


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over preceding rows; null in the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over following rows; null in the last row."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over preceding rows; null in the first row."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def time_slice(ts: Column | str) -> Column:
    """Bucket ``ts`` into ten-second slices: 8,640 per day, each with at most ten million distinct timestamps."""
    return time_bucket(ts, 10 * SECOND)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slice_expr: Column | None,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by non-null ``keys`` and sorted by a unique ``order_by``.

    ``slice_expr`` splits a group into contiguous slices, so it must be non-decreasing along ``order_by``.
    Each slice is scanned independently, and the group-wide window only sees one summary row per
    slice. Pass None to use a plain window for groups that are known to be small.
    """
    if slice_expr is None:
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _exclusive_window(keys, order_by, agg)
                )
                for name, agg in aggregates.items()
            }
        )

    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", slice_expr)
    cross_slice_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(F.col(name)).over(
                    _exclusive_window(keys, ["_slice"], agg)
                )
                for name, agg in aggregates.items()
            }
        )
    )
    combined_cols = {
        name: agg.combine(
            F.col(name),
            agg.aggregate(agg.value).over(_exclusive_window(slice_keys, order_by, agg)),
        )
        for name, agg in aggregates.items()
    }
    return (
        sliced_df.join(cross_slice_df, slice_keys)
        .withColumns(combined_cols)
        .drop("_slice")
    )


def _exclusive_window(
    keys: Sequence[str], order_by: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    # Look ahead by reversing the sort order: an UNBOUNDED FOLLOWING frame takes quadratic time.
    direction = F.desc if agg.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
