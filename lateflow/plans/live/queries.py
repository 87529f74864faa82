"""Streaming queries that run alongside the consumer, using a dataset's ``order_messages``.

Queries that maintain a current-state table receive one UTC half-day per batch and are restarted mid-run.
Queries with a watermark receive all messages at once, so that none are dropped as late.
"""

from pyspark.sql import DataFrame, SparkSession

from lateflow.functions.measures import MEASURE_COLUMNS
from lateflow.plans.results import in_utc
from lateflow.plans.workspace import Workspace
from lateflow.schema import ORDER_FIELDS
from lateflow.sources.datasets import load_stream
from lateflow.streaming import current_state, watches
from lateflow.streaming.replay import HALF_DAY


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return one row per order version."""
    workspace = Workspace(spark, data_dir)
    workspace.replay().run_with_restart(
        lambda messages: current_state.start_deduplication(
            messages, workspace.output_dir, workspace.checkpoint_dir
        )
    )
    return (
        current_state.distinct_versions_table(spark, workspace.output_dir)
        .read()
        .select(*ORDER_FIELDS)
    )


@in_utc
def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the windowed aggregate, applying late orders as updates instead of dropping them."""
    workspace = Workspace(spark, data_dir)
    workspace.replay().run_with_restart(
        lambda messages: current_state.start_window_revisions(
            messages, workspace.output_dir, workspace.checkpoint_dir, period=HALF_DAY
        )
    )
    return current_state.revised_windows_table(spark, workspace.output_dir).read()


@in_utc
def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per order directly from the stream, using the backfill's upsert logic."""
    workspace = Workspace(spark, data_dir)
    workspace.replay().run_with_restart(
        lambda messages: current_state.start_current_orders(
            messages, workspace.output_dir, workspace.checkpoint_dir
        )
    )
    return current_state.current_orders_table(spark, workspace.output_dir).read()


@in_utc
def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running KPIs published after each batch."""
    workspace = Workspace(spark, data_dir)
    workspace.replay().run_with_restart(
        lambda messages: current_state.start_live_figures(
            messages, workspace.output_dir, workspace.checkpoint_dir, period=HALF_DAY
        )
    )
    return current_state.live_figures_table(spark, workspace.output_dir).read()


@in_utc
def stream_sliding_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's late order rate over ten-minute arrival-time windows that slide every two minutes."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    watches.start_sliding_late_rate(
        messages, workspace.output_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    return workspace.output()


@in_utc
def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize orders by customer and return the finalized sessions."""
    workspace = Workspace(spark, data_dir)
    messages = load_stream(spark, data_dir, "order_messages")
    watches.start_customer_sessions(
        messages, workspace.output_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    return workspace.output().select(
        "customer_id", "session_start", "session_end", *MEASURE_COLUMNS
    )
