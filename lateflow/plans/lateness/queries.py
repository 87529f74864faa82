"""Lateness analyses for a dataset: watermark data loss, sources of delay, and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from lateflow.analytics import anomalies, incidents, latency, models, watermarks
from lateflow.plans.results import in_utc
from lateflow.sources.datasets import load, load_for_parsing


@in_utc
def order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored order with both latency values and its measured lateness."""
    return latency.compute_order_latency(load(spark, data_dir, "raw_orders"))


def late_flag_vs_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the producer's late flag with lateness measured from the timestamps, per city."""
    return latency.compare_late_flag_to_latency(load(spark, data_dir, "raw_orders"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per day and city."""
    return latency.daily_percentiles(load(spark, data_dir, "raw_orders"))


@in_utc
def customer_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue and lateness per customer."""
    return latency.customer_profiles(load(spark, data_dir, "raw_orders"))


def latency_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster latencies into on-time, late and severely late groups."""
    return latency.cluster_latencies(load(spark, data_dir, "raw_orders"))


@in_utc
def watermark_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored orders that the watermark would drop from the aggregate."""
    return watermarks.dropped_orders(load(spark, data_dir, "raw_orders"))


def aggregate_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's streaming aggregate with the raw table, breaking down the shortfall by cause."""
    return watermarks.loss_by_city(load(spark, data_dir, "raw_orders"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data loss for watermark delays from zero to four hours."""
    return watermarks.loss_by_delay(load(spark, data_dir, "raw_orders"))


@in_utc
def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's completeness at its closing time, and when it became complete."""
    return watermarks.completeness(load(spark, data_dir, "raw_orders"))


@in_utc
def adaptive_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a per-city allowed lateness that adapts hourly."""
    return watermarks.backtest_adaptive_allowance(load(spark, data_dir, "raw_orders"))


@in_utc
def late_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which most of a city's orders arrived late."""
    return incidents.late_bursts(load(spark, data_dir, "raw_orders"))


@in_utc
def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three longest ingestion gaps, with the orders delayed during them."""
    return incidents.longest_silences(load(spark, data_dir, "raw_orders"))


def partition_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order messages arrive, per topic partition and day."""
    return incidents.compute_out_of_order_stats(
        load_for_parsing(spark, data_dir, "order_messages")
    )


@in_utc
def lateness_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for hours in which a city's volume or latency deviates from its baseline."""
    return anomalies.unusual_hours(load(spark, data_dir, "raw_orders"))


@in_utc
def late_order_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being flagged late for each order in the last three days."""
    return models.backtest_lateness(load(spark, data_dir, "raw_orders"))


@in_utc
def revenue_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict final revenue per city and hour for the last three days, as of each hour's closing time."""
    return models.backtest_nowcast(load(spark, data_dir, "raw_orders"))


@in_utc
def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual arrivals for each hour of the last two days."""
    return models.backtest_volume_forecast(load(spark, data_dir, "raw_orders"))
