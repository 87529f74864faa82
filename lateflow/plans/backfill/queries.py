"""Backfill jobs and landing directory reports, run against a dataset's ``landing_files``."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.analytics import landing, panels
from lateflow.functions.times import DAY, time_bucket
from lateflow.jobs import backfill, repairs
from lateflow.jobs.monitor import refresh_monitor
from lateflow.operators.upsert import KEPT
from lateflow.plans.results import in_utc
from lateflow.plans.workspace import Workspace
from lateflow.schema import ORDER_COLUMNS
from lateflow.sources.datasets import load, load_for_parsing, load_stream
from lateflow.sources.landing import is_restorable
from lateflow.sources.scratch import create_small_dataframe
from lateflow.streaming.consumer import start_raw_ingest
from lateflow.streaming.replay import equal_width_time_bucket

_CONCURRENT_CYCLES = 3
_MONITOR_PAUSE_SECONDS = 2


@in_utc
def backfill_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire landing directory into the orders table and return the table."""
    workspace = Workspace(spark, data_dir).with_stored_orders().with_landed_files()
    backfill.run_backfill(spark, workspace.landing_dir, workspace.table_dir)
    return workspace.table.read().drop("message_id")


@in_utc
def backfill_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table that the backfill creates when no stream has written to it yet."""
    workspace = Workspace(spark, data_dir).with_landed_files()
    backfill.run_backfill(spark, workspace.landing_dir, workspace.table_dir)
    return workspace.table.read().drop("message_id")


def backfill_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle and reconcile every file, whether archived, left in landing, or not restorable."""
    workspace = Workspace(spark, data_dir).with_stored_orders().with_landed_files()
    cycle = backfill.run_cycle(
        spark, workspace.landing_dir, workspace.table_dir, workspace.archive_dir
    )
    archived = backfill.reconcile_files(spark, workspace.table_dir, cycle.archived)
    unrestorable = (
        load(spark, data_dir, "landing_files")
        .filter(~is_restorable())
        .select("file_path")
    )
    unarchived = (
        workspace.landing.all_files()
        .select("file_path")
        .union(unrestorable)
        .withColumn("archived", F.lit(False))
    )
    return archived.unionByName(unarchived, allowMissingColumns=True).fillna(0)


@in_utc
def backfill_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after one cycle per landing date, with the first interrupted between merge and archive."""
    workspace = Workspace(spark, data_dir).with_stored_orders()
    for cycle_index, files in enumerate(
        workspace.file_deliveries(time_bucket("modified_ts", DAY))
    ):
        workspace.landing.restore(files)
        if cycle_index == 0:
            # Running only the merge leaves the same state as a cycle that crashes before archiving.
            backfill.run_backfill(spark, workspace.landing_dir, workspace.table_dir)
        backfill.run_cycle(
            spark, workspace.landing_dir, workspace.table_dir, workspace.archive_dir
        )
    return workspace.table.read().drop("message_id")


@in_utc
def archive_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing directory's archive and return the orders table with each row's replay action."""
    workspace = Workspace(spark, data_dir).with_stored_orders().with_landed_files()
    repairs.replay_archive(
        spark, workspace.landing_dir / backfill.ARCHIVE, workspace.table_dir
    )
    orders = workspace.table.read()
    action, file_name = (
        F.col(name) if name in orders.columns else F.lit(None)
        for name in (repairs.REPLAY_ACTION, repairs.REPLAYED_FILE)
    )
    return orders.select(
        *ORDER_COLUMNS,
        F.coalesce(action, F.lit(KEPT)).alias("replay_action"),
        F.concat(F.lit(f"{backfill.ARCHIVE}/"), file_name).alias("file_path"),
    )


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the table, merge the landing directory, and return daily metrics per city."""
    workspace = Workspace(spark, data_dir).with_stored_orders().with_landed_files()
    messages = load_stream(spark, data_dir, "order_messages")
    start_raw_ingest(
        messages, workspace.table_dir, workspace.checkpoint_dir, catch_up=True
    ).awaitTermination()
    backfill.run_backfill(spark, workspace.landing_dir, workspace.table_dir)
    return panels.compute_daily_city_metrics(workspace.table.read())


def concurrent_stream_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, several backfill cycles and the monitor concurrently on one table, then audit it.

    Each row is a check comparing a value derived from the inputs (``expected``) with the table's
    actual value (``found``). They match if no row or correction was lost or duplicated, and if the
    monitor ran during the writes and never read a partial commit.
    """
    workspace = Workspace(spark, data_dir).with_stored_orders()
    stored = load(spark, data_dir, "raw_orders")
    files = load(spark, data_dir, "landing_files")
    messages = load(spark, data_dir, "order_messages")
    cycle_bucket = equal_width_time_bucket(files, "modified_ts", _CONCURRENT_CYCLES)

    def run_stream() -> None:
        replay = workspace.replay()
        replay.feed(
            [
                start_raw_ingest(
                    replay.stream(), workspace.table_dir, workspace.checkpoint_dir
                )
            ]
        )

    def run_backfill_cycles() -> None:
        for file_batch in workspace.file_deliveries(cycle_bucket):
            workspace.landing.restore(file_batch)
            backfill.run_cycle(
                spark, workspace.landing_dir, workspace.table_dir, workspace.archive_dir
            )

    with ThreadPoolExecutor() as pool:
        writers = [pool.submit(run_stream), pool.submit(run_backfill_cycles)]
        refresh_results = list(_refreshes(workspace, writers))
        for writer in writers:
            writer.result()

    checks = landing.reconcile_rows(
        workspace.table.read_uncorrected(), stored, messages, files
    )
    checks = checks.union(
        landing.reconcile_corrections(
            workspace.table.read(), stored, files.withColumn("cycle", cycle_bucket)
        )
    )
    monitor_checks = [
        ("monitor_ran", 1, int(bool(refresh_results))),
        ("torn_refreshes", 0, refresh_results.count(False)),
    ]
    return checks.union(
        create_small_dataframe(
            spark, monitor_checks, "check_name string, expected long, found long"
        )
    )


def post_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the orders table and the pending landing files."""
    workspace = Workspace(spark, data_dir).with_stored_orders().with_landed_files()
    return backfill.audit(spark, workspace.landing_dir, workspace.table_dir)


@in_utc
def landing_records_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every order in the landing directory's JSON files as a typed row with its position in the file."""
    return Workspace(spark, data_dir).with_landed_files().landing.read_records()


@in_utc
def landing_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's landing files by status: ready, empty, unreadable or ignored."""
    return landing.summarize_landing_files(
        load_for_parsing(spark, data_dir, "landing_files")
    )


def topic_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order flagged late has landed, and the source of each landed order."""
    messages, files = (
        load_for_parsing(spark, data_dir, name)
        for name in ("order_messages", "landing_files")
    )
    return landing.reconcile_with_topic(
        messages, files, load(spark, data_dir, "raw_orders")
    )


@in_utc
def landing_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled run that picks up each file, and the file's pickup delay."""
    return landing.compute_pickup_delays(
        load(spark, data_dir, "landing_files"), load(spark, data_dir, "backfill_runs")
    )


@in_utc
def archived_unread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that an unconditional cleanup would have archived without merging."""
    return landing.find_files_archived_unread(
        load(spark, data_dir, "landing_files"), load(spark, data_dir, "backfill_runs")
    )


def _refreshes(workspace: Workspace, writers: list[Future]) -> Iterator[bool]:
    """Refresh the monitor while the writers run, yielding whether each total matches the committed row count.

    Table versions are immutable, so each is read only once, however long the next commit takes.
    """
    last_version = None
    while not all(writer.done() for writer in writers):
        if (version := workspace.table.latest_version()) != last_version:
            metrics = refresh_monitor(workspace.spark, workspace.table_dir, version)
            last_version = version
            total_row = metrics.filter(
                (F.col("panel") == "kpi") & (F.col("label") == "total_orders")
            ).first()
            yield (total_row.figure if total_row else 0) == sum(
                c.metrics["rows_inserted"] for c in workspace.table.history(version)
            )
        wait(writers, _MONITOR_PAUSE_SECONDS)
