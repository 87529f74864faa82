"""Refresh the monitoring dashboard from a table's stored columns, skipping metrics that need missing columns."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.analytics import panels
from lateflow.sources.order_table import OrderTable
from lateflow.sources.parquet_folders import read_with_merged_schema
from lateflow.sources.paths import Location
from lateflow.sources.scratch import create_small_dataframe

log = logging.getLogger(__name__)

TITLES = {
    "kpi": "Headline figures",
    "city": "Orders per city",
    "flag": "Late and normal orders",
    "latency": "Latency in minutes",
    "recent": "Newest orders",
}

_FULL_PANELS = {
    "kpi": panels.headline_texts,
    "city": panels.city_counts,
    "flag": panels.flag_split,
    "latency": panels.latency_bins,
    "recent": panels.most_recent,
}
_SUMMARY_SCHEMA = (
    "total_orders long, late_count long, revenue_text string, panels string, "
    "city_bars long, flag_slices long, recent_columns string"
)


def refresh_monitor(
    spark: SparkSession, table_dir: Location, version: int | None = None
) -> DataFrame:
    """Return all dashboard metrics as ``(panel, label, figure)`` rows from a single table snapshot.

    Logs a warning and returns no rows if the table is missing or empty.
    """
    orders = _read_monitored_orders(OrderTable(spark, table_dir), version)
    if orders is None:
        return create_small_dataframe(
            spark, [], "panel string, label string, figure double"
        )
    return panels.build_all_panels(orders)


def build_full_panels(
    spark: SparkSession, table_dir: Location, version: int | None = None
) -> dict[str, DataFrame]:
    """Return the available panels by name, with all columns, from one snapshot; empty if there are no orders."""
    orders = _read_monitored_orders(OrderTable(spark, table_dir), version)
    if orders is None:
        return {}
    return {
        name: _FULL_PANELS[name](orders)
        for name in ("kpi", *panels.get_available_panels(orders.columns))
    }


def summarize_dashboard(spark: SparkSession, table_dir: Location) -> DataFrame:
    """Return one row with the KPIs, available panels and panel sizes, or no rows if there are no orders."""
    orders = _read_monitored_orders(OrderTable(spark, table_dir), None)
    if orders is None:
        return create_small_dataframe(spark, [], _SUMMARY_SCHEMA)
    available = panels.get_available_panels(orders.columns)

    def count_panel_rows(name: str) -> Column:
        return (
            _FULL_PANELS[name](orders).agg(F.count("*")).scalar()
            if name in available
            else F.lit(None).cast("long")
        )

    return panels.compute_kpis(orders, panels.revenue_text(orders.columns)).select(
        "total_orders",
        "late_count",
        "revenue_text",
        F.lit(",".join(available)).alias("panels"),
        count_panel_rows("city").alias("city_bars"),
        count_panel_rows("flag").alias("flag_slices"),
        F.lit(",".join(panels.get_recent_order_columns(orders.columns))).alias(
            "recent_columns"
        ),
    )


def monitor_folder(spark: SparkSession, path: Location) -> DataFrame:
    """Compute metrics by channel and city for a directory of Parquet orders whose schemas may differ."""
    return panels.compute_channel_city_metrics(read_with_merged_schema(spark, path))


def _read_monitored_orders(table: OrderTable, version: int | None) -> DataFrame | None:
    version = table.latest_version() if version is None else version
    if table.read_uncorrected(version).isEmpty():
        log.warning("Waiting for data: %s has no orders yet", table.root)
        return None
    return table.read(version).select(
        *(f"`{name}`" for name in table.stored_columns(version))
    )
