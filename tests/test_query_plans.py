"""Physical plan tests for performance at scale: pruning, pushdown, partial aggregation and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.analytics import watermarks
from lateflow.functions.times import DAY, time_bucket
from lateflow.jobs import recovery
from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import conform_to_schema
from lateflow.operators.skew import prefilter_by_keys
from lateflow.operators.upsert import with_stored_row_counts
from lateflow.plans.catalog import all_plans
from lateflow.plans.workspace import Workspace
from lateflow.sources.datasets import load
from lateflow.sources.order_table import OrderTable
from lateflow.sources.scratch import materialize
from tests.builders import (
    at,
    make_late_records,
    order,
    session_settings,
    make_stored_orders,
)

PLANS = all_plans()


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            capsys.readouterr()
            df.explain()
            return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*?)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("kpi_summary", {"amount", "is_late", "event_ts", "ingest_ts"}),
        ("orders_by_city", {"city"}),
        ("late_vs_normal", {"is_late"}),
        ("latency_histogram", {"event_ts", "ingest_ts"}),
        ("window_revenue_batch", {"event_ts", "city", "product", "amount", "is_late"}),
        ("approx_latency_quantiles", {"city", "event_ts", "ingest_ts"}),
    ],
)
def test_panel_query_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_data, explain, name, columns
):
    plan = explain(PLANS[name](spark, small_data))
    assert get_scanned_columns(plan) == columns
    assert plan.count("Exchange") == 1 and "partial_" in plan


def test_recent_orders_pushes_down_filter_and_avoids_shuffle(
    spark, small_data, explain
):
    plan = explain(PLANS["recent_orders"](spark, small_data))
    assert (
        "GreaterThanOrEqual(event_ts" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


def test_monitor_refresh_pushes_down_event_time_filter(spark, small_data, explain):
    plan = explain(PLANS["monitor_refresh_job"](spark, small_data))
    assert plan.count("FileScan") == 2 and "GreaterThanOrEqual(event_ts" in plan


def test_landing_pickup_delay_prunes_content_column(spark, small_data, explain):
    assert "content" not in get_scanned_columns(
        explain(PLANS["landing_pickup_delay"](spark, small_data))
    )


def test_filters_on_decoded_fields_avoid_reparsing_and_python_udfs(
    spark, small_data, explain
):
    orders = decode_messages(load(spark, small_data, "order_messages"))
    filtered_plan = explain(
        orders.filter(F.col("is_late") & F.col("event_ts").isNotNull())
    )
    assert (
        filtered_plan.count("from_json") == explain(orders).count("from_json")
        and "Python" not in filtered_plan
    )


def test_read_after_small_merge_uses_broadcast_join_without_shuffle(
    spark, tmp_path, explain
):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a"), order("b")))
    table.merge(make_late_records(spark, order("a")), ["record_id"])
    plan = explain(table.read())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_read_after_large_merge_shuffles_only_affected_date_partitions(
    spark, tmp_path, as_if_large, explain
):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a"), order("b", at("02:00", 5))))
    table.compact()
    table.merge(make_late_records(spark, order("a")), ["record_id"])
    plan = explain(table.read())
    assert "Broadcast" not in plan and re.search(
        r"PartitionFilters: \[.*event_date#\d+ <= 2025-03-09", plan
    )


def test_uncompacted_read_after_large_merge_shuffles_only_matching_ids(
    spark, tmp_path, explain
):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a"), order("b")))
    table.merge(make_late_records(spark, order("a")), ["record_id"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20"}):
        plan_prefix = explain(table.read()).partition("SortMergeJoin")[0]
    assert (
        "LeftAnti" in plan_prefix
        and "hashpartitioning(coalesce(order_id" not in plan_prefix
    )


def test_prefilter_deduplicates_keys_before_broadcast(spark, explain):
    duplicates = materialize(
        spark.range(3_000_000).select(F.repeat(F.lit("x"), 36).alias("order_id"))
    )
    table_side, _, key_side = explain(
        prefilter_by_keys(duplicates, duplicates, "order_id")
    ).partition("BroadcastExchange")
    assert (
        "Exchange" not in table_side
        and "HashAggregate(keys=[order_id" in key_side.splitlines()[1]
    )


def test_prefilter_uses_runtime_bloom_filter_when_keys_cannot_be_broadcast(
    spark, small_data, explain
):
    bloom_filter_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    with session_settings(spark, bloom_filter_conf):
        prefiltered = prefilter_by_keys(
            load(spark, small_data, "raw_orders"),
            load(spark, small_data, "late_orders"),
            "order_id",
        )
        assert "might_contain" in explain(prefiltered)


def test_stored_ids_are_prefiltered_before_shuffle_when_batch_cannot_be_broadcast(
    spark, explain
):
    ids = F.sha1(F.col("id").cast("string")).alias("order_id")
    stored = spark.range(20_000).select(ids)
    late = spark.range(0, 30_000, 15).select(ids)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        late_with_counts = with_stored_row_counts(late, stored)
        semi_join_match = re.search(
            r"BroadcastHashJoin[^\n]*LeftSemi(.*?)Range \(0, 20000",
            explain(late_with_counts),
            re.DOTALL,
        )
        assert semi_join_match and "Exchange" not in semi_join_match[1]
        assert dict(late_with_counts.groupBy("stored_rows").count().collect()) == {
            1: 1334,
            0: 666,
        }


def test_daily_landing_batches_read_disjoint_input_files(spark, small_data):
    daily_batches = list(
        Workspace(spark, small_data).file_deliveries(time_bucket("modified_ts", DAY))
    )
    files = [file for batch in daily_batches for file in batch.inputFiles()]
    assert len(daily_batches) > 1 and len(set(files)) == len(files)
    assert (
        sum(batch.count() for batch in daily_batches)
        == load(spark, small_data, "landing_files").count()
    )


def test_customer_lateness_uses_one_scan_and_one_shuffle_without_skew(
    spark, small_data, explain
):
    plan = explain(PLANS["customer_lateness"](spark, small_data))
    assert plan.count("Exchange") == plan.count("FileScan") == 1


@pytest.fixture
def written_plans(monkeypatch, explain):
    """Return a helper that runs a function and captures the plans its module materializes, then the result's plan."""

    def capture_plans(module, func, *args) -> list[str]:
        plans = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(explain(df)) or materialize(df),
        )
        final_plan = explain(func(*args))
        return [*plans, final_plan]

    return capture_plans


def test_dropped_orders_shuffles_only_partial_aggregates_of_table(
    spark, small_data, written_plans
):
    plans = written_plans(
        watermarks, watermarks.dropped_orders, load(spark, small_data, "raw_orders")
    )
    summary_plan, prefilter_plan = (plan for plan in plans if "raw_orders" in plan)
    assert (
        "hashpartitioning(slice" in summary_plan
        and "partial_max" in summary_plan
        and "hashpartitioning" not in prefilter_plan
    )


def test_recovery_prefilters_table_before_shuffle(spark, small_data, written_plans):
    stored = conform_to_schema(load(spark, small_data, "raw_orders"))
    plans = written_plans(
        recovery,
        recovery.missing_versions,
        load(spark, small_data, "order_messages"),
        stored,
    )
    (table_plan,) = (plan for plan in plans if "raw_orders" in plan)
    assert (
        "Exchange"
        not in re.search(
            r"BroadcastHashJoin.*LeftSemi(.*?)raw_orders", table_plan, re.DOTALL
        )[1]
    )
