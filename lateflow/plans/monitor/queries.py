"""Monitor metrics and panels, computed from a dataset's stored orders."""

from pyspark.sql import DataFrame, SparkSession

from lateflow.analytics import latency, panels
from lateflow.functions.times import HOUR
from lateflow.jobs.daily_summaries import DailySummaries
from lateflow.jobs.monitor import refresh_monitor
from lateflow.operators.windows import roll_up, window_revenue
from lateflow.plans.results import in_utc
from lateflow.plans.workspace import Workspace
from lateflow.sources.datasets import load
from lateflow.sources.scratch import create_scratch_folder


def monitor_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPIs and panels from a single snapshot of the orders table."""
    return refresh_monitor(
        spark, Workspace(spark, data_dir).with_stored_orders().table_dir
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, late order count and percentage, mean latency and revenue."""
    return panels.compute_kpis(load(spark, data_dir, "raw_orders"))


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPIs as the monitor's display strings."""
    return panels.headline_texts(load(spark, data_dir, "raw_orders"))


def orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per city for the bar chart."""
    return panels.city_counts(load(spark, data_dir, "raw_orders"))


def late_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of late and normal orders for the pie chart."""
    return panels.flag_split(load(spark, data_dir, "raw_orders"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin latency histogram, flagging the bins beyond the watermark delay."""
    return panels.latency_bins(load(spark, data_dir, "raw_orders"))


@in_utc
def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent orders with their latency."""
    return panels.most_recent(load(spark, data_dir, "raw_orders"))


@in_utc
def monitor_older_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's metrics for a legacy schema without timestamps or the late flag."""
    return panels.build_overview(load(spark, data_dir, "legacy_orders"))


@in_utc
def window_revenue_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by two-minute window, city and product, including late orders."""
    return window_revenue(load(spark, data_dir, "raw_orders"))


@in_utc
def window_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by one-hour window, city and product, for multi-day charts."""
    return window_revenue(load(spark, data_dir, "raw_orders"), length=HOUR)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the windowed measures by day, city and product, with subtotals."""
    return roll_up(window_revenue(load(spark, data_dir, "raw_orders")))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per city and overall; cheap enough to run on every refresh."""
    return latency.estimate_quantiles(load(spark, data_dir, "raw_orders"))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers from daily summaries, incrementally updated with the late records."""
    summaries = DailySummaries(spark, create_scratch_folder(spark))
    summaries.absorb(load(spark, data_dir, "raw_orders"))
    summaries.absorb(load(spark, data_dir, "late_orders"))
    return summaries.estimates()


def approx_top_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who each account for at least one percent of all orders flagged late."""
    return latency.find_frequent_late_customers(load(spark, data_dir, "raw_orders"))
