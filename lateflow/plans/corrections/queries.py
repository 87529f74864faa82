"""Plans that merge a dataset's staged ``late_orders`` into its ``raw_orders`` and report on the impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.analytics import corrections
from lateflow.jobs.backfill import REPORT_LENGTH
from lateflow.jobs.repairs import merge_runs, revert_runs
from lateflow.jobs.restate import (
    corrected_aggregate,
    refresh_aggregate,
    build_restatement_report,
)
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import lookup_join, prefilter_by_keys, sparse_lookup_join
from lateflow.operators.upsert import (
    collapse_runs,
    get_latest_records,
    build_merge_images,
    upsert,
)
from lateflow.plans.results import in_utc
from lateflow.plans.workspace import Workspace
from lateflow.schema import ORDER_COLUMNS
from lateflow.sources.datasets import load
from lateflow.sources.keyed_table import KeyedTable
from lateflow.sources.scratch import create_scratch_folder, write_and_reload

_TIE_BREAK = ["record_id"]


@in_utc
def upsert_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all late records in one atomic merge and return the table with each row's merge action."""
    table = Workspace(spark, data_dir).with_stored_orders().table
    table.merge(load(spark, data_dir, "late_orders"), _TIE_BREAK)
    return table.read_annotated().drop("message_id", "event_date", "data_file")


@in_utc
def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after merging the late records in run order, with the last run that wrote each row."""
    stored, staged = _load_inputs(spark, data_dir)
    merged = upsert(
        stored, collapse_runs(staged, "run_id", _TIE_BREAK), carry=["run_id"]
    )
    return merged.drop("merge_action").withColumnRenamed("run_id", "last_run_id")


@in_utc
def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commit history of the per-run merges and return the latest five commits."""
    history = corrections.simulate_commit_history(
        *_load_inputs(spark, data_dir), load(spark, data_dir, "backfill_runs")
    )
    return (
        write_and_reload(history, create_scratch_folder(spark) / "history")
        .orderBy(F.desc("version"))
        .limit(REPORT_LENGTH)
    )


@in_utc
def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for one merge of all late records, with before and after values, excluding no-ops."""
    stored, staged = _load_inputs(spark, data_dir)
    matched = prefilter_by_keys(stored, staged, "order_id")
    return corrections.build_change_feed(
        build_merge_images(
            matched, get_latest_records(staged, _TIE_BREAK), carry=["record_id"]
        )
    )


def backfill_daily_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how one merge of all late records changes the daily metrics."""
    stored, staged = _load_inputs(spark, data_dir)
    return corrections.compute_daily_impact(
        build_merge_images(stored, get_latest_records(staged, _TIE_BREAK))
    )


@in_utc
def backfill_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs, roll back those that were retried, and return the resulting table."""
    table = Workspace(spark, data_dir).with_stored_orders().table
    staged = load(spark, data_dir, "late_orders")
    retried_runs = (
        load(spark, data_dir, "backfill_runs").filter("attempts > 1").select("run_id")
    )
    merge_runs(table, staged)
    revert_runs(table, retried_runs)
    reverted_records = filter_not_null(
        lookup_join(staged, retried_runs, ["run_id"], "left_semi"), "order_id"
    )
    affected_ids = reverted_records.select(
        "order_id", F.lit(True).alias("affected")
    ).distinct()
    return sparse_lookup_join(
        table.read().select(*ORDER_COLUMNS), affected_ids, "order_id"
    ).fillna({"affected": False})


def upsert_strict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated within a run, which would make a strict merge fail or insert duplicates."""
    return corrections.find_strict_merge_conflicts(*_load_inputs(spark, data_dir))


@in_utc
def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late records that would overwrite a newer version of their order."""
    return corrections.find_stale_overwrites(*_load_inputs(spark, data_dir))


@in_utc
def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount and status history, which an upsert would overwrite."""
    return corrections.build_version_history(_load_order_versions(spark, data_dir))


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue as of end of day and up to three days later."""
    return corrections.revenue_by_lag(_load_order_versions(spark, data_dir))


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "raw_orders"), load(spark, data_dir, "late_orders")


def _load_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, staged = _load_inputs(spark, data_dir)
    return stored.unionByName(staged.select(*stored.columns))
