"""A forward as-of join against a timeline, such as a scheduler's runs."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.times import HOUR, time_bucket
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize


def join_next_event(
    df: DataFrame,
    row_time: str,
    events: DataFrame,
    event_time: str,
    period: timedelta = HOUR,
    *,
    by: Sequence[str] = (),
    tie_break: tuple[str, str] | None = None,
) -> DataFrame:
    """Join each row to the first event at or after its time. The event columns are null if there is none.

    Rows and events must match on the ``by`` columns. ``tie_break`` names one column of ``df`` and one
    of ``events`` to compare when the timestamps are equal.

    Events must have non-null timestamps and be few per ``period``. Each time bucket gets a short array
    of its own events plus the first later one. Matching a row then takes an equi-join on its bucket
    and a search of that array, however far away the next event is.
    """
    row_order, event_order = zip((row_time, event_time), *filter(None, [tie_break]))
    payload_cols = [name for name in events.columns if name not in (*by, *event_order)]
    bucketed_df = df.withColumn("_period", time_bucket(row_time, period))
    timeline_df = events.select(
        *by,
        time_bucket(event_time, period).alias("_period"),
        F.struct(*event_order, *payload_cols).alias("_event"),
    )
    later_periods = (
        Window.partitionBy(*by)
        .orderBy(F.desc("_period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = (
        timeline_df.unionByName(
            bucketed_df.select(*by, "_period").distinct(), allowMissingColumns=True
        )
        .groupBy(*by, "_period")
        .agg(F.sort_array(F.collect_list("_event")).alias("_events"))
        .withColumn(
            "_events",
            F.concat(
                "_events", F.array(F.min(F.get("_events", 0)).over(later_periods))
            ),
        )
    )

    def build_sort_key(values: Iterable[Column]) -> Column:
        return F.struct(*(value.alias(f"part_{i}") for i, value in enumerate(values)))

    def is_at_or_after_row(event: Column) -> Column:
        return build_sort_key(event[name] for name in event_order) >= build_sort_key(
            map(F.col, row_order)
        )

    next_event = F.when(
        F.col(row_time).isNotNull(), F.get(F.filter("_events", is_at_or_after_row), 0)
    )
    return (
        lookup_join(bucketed_df, materialize(candidates_df), [*by, "_period"])
        .select(*df.columns, next_event.alias("_event"))
        .select(*df.columns, "_event.*")
    )
