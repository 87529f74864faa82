"""Apply late corrections to a stored windowed aggregate, which the stream never updates."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.functions.times import date_literal, floor_time, utc_date
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import lookup_join, null_safe_join
from lateflow.operators.windows import WINDOW_KEYS, window_revenue
from lateflow.schema import WINDOW
from lateflow.sources.keyed_table import KeyedTable
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location
from lateflow.sources.scratch import materialize
from lateflow.sources.tables import ROLLBACK, BatchKey, Commit

# Column aliases for the aggregate's measures in the restatement report.
_MEASURE_ALIASES = {
    "total_revenue": "revenue",
    "order_count": "orders",
    "late_order_count": "late_count",
}

# Each aggregate commit uses the order table version it reflects as its batch number.
_SOURCE_TABLE = "order_table"


def corrected_aggregate(spark: SparkSession, path: Location) -> KeyedTable:
    """Open a stored windowed aggregate that supports upserts by group key."""
    return KeyedTable(spark, path, WINDOW_KEYS)


def refresh_aggregate(table: OrderTable, aggregate: KeyedTable) -> Commit | None:
    """Refresh ``aggregate`` to the table's latest version, or return None if it is already up to date.

    The first refresh computes every group. Later ones are incremental: they recompute only groups with newly
    appended, inserted or corrected rows, reading only those dates and filtering out all other groups before
    any shuffle. A group emptied by a rollback is kept with an order count of zero.
    """
    last_refreshed = aggregate.last_batch(_SOURCE_TABLE)
    version = table.latest_version()
    if last_refreshed >= version:
        return None
    orders = filter_not_null(table.read_annotated(version), "event_ts")
    if last_refreshed >= 0:
        orders = filter_to_changed_groups(
            orders,
            filter_not_null(table.changed_since(last_refreshed, version), "event_ts"),
        )
    groups = window_revenue(orders)
    newer_commits = takewhile(
        lambda commit: commit.version > last_refreshed >= 0, table.revisions(version)
    )
    if any(commit.operation == ROLLBACK for commit in newer_commits):
        groups = groups.unionByName(
            _find_emptied_groups(aggregate.read(), table.read_uncorrected(version))
        )
    return aggregate.upsert(groups, BatchKey(_SOURCE_TABLE, version))


def filter_to_changed_groups(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """Keep the ``orders`` that share a window, city and product with a ``changed`` row. Requires ``event_date``."""
    groups = materialize(_get_distinct_groups(changed))
    dates = groups.agg(F.collect_set(utc_date("window_start"))).collect()[0][0]
    pruned_orders = orders.filter(F.col("event_date").isin(*map(date_literal, dates)))
    return lookup_join(
        _with_window(pruned_orders), groups, WINDOW_KEYS, "left_semi"
    ).drop("window_start")


def build_restatement_report(aggregate: KeyedTable, commit: Commit) -> DataFrame:
    """Return the groups upserted by ``commit``, with their measures before (``old_``) and after (``new_``)."""

    def select_measures(groups: DataFrame, prefix: str) -> DataFrame:
        return groups.select(
            *WINDOW_KEYS,
            *(
                F.col(c).alias(f"{prefix}_{name}")
                for c, name in _MEASURE_ALIASES.items()
            ),
        )

    new = aggregate.scan([commit], aggregate.schema(commit.version))
    old = aggregate.read(commit.version - 1) if commit.version else new.limit(0)
    return (
        null_safe_join(
            select_measures(new, "new"),
            select_measures(old, "old"),
            WINDOW_KEYS,
            "left",
        )
        .fillna(0, ["old_orders", "old_late_count"])
        .select(
            *WINDOW_KEYS,
            *(
                f"{prefix}_{name}"
                for name in _MEASURE_ALIASES.values()
                for prefix in ("old", "new")
            ),
        )
    )


def _with_window(orders: DataFrame) -> DataFrame:
    return orders.withColumn("window_start", floor_time("event_ts", WINDOW))


def _get_distinct_groups(orders: DataFrame) -> DataFrame:
    return _with_window(orders).select(*WINDOW_KEYS).distinct()


def _find_emptied_groups(groups: DataFrame, orders: DataFrame) -> DataFrame:
    emptied = null_safe_join(
        groups.filter("order_count > 0"),
        _get_distinct_groups(orders),
        WINDOW_KEYS,
        "left_anti",
    )
    return emptied.withColumns(
        {
            "total_revenue": F.lit(None),
            "order_count": F.lit(0),
            "late_order_count": F.lit(0),
        }
    )
