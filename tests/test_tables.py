"""Tests for stored tables: atomic commits, replays, concurrent writers, schema evolution and compaction."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lateflow.jobs.restate import (
    corrected_aggregate,
    filter_to_changed_groups,
    refresh_aggregate,
)
from lateflow.operators.windows import window_revenue
from lateflow.plans.upkeep.queries import compact_orders
from lateflow.sources.keyed_table import KeyedTable
from lateflow.sources.order_table import OrderTable
from tests.builders import (
    at,
    make_dataframe,
    make_late_records,
    order,
    make_stored_orders,
)
from tests.comparing import assert_same_rows, records, run_sql, to_sorted_tuples

TIE_BREAK = ["record_id"]


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a")))
    snapshot = table.read()
    table.merge(make_late_records(spark, order("a", amount=1.0), order("b")), TIE_BREAK)
    table.compact()
    assert to_sorted_tuples(snapshot, "order_id", "amount") == [("a", 10.0)]
    assert [commit.operation for commit in table.history()] == [
        "COMPACT",
        "MERGE",
        "APPEND",
    ]


def test_concurrent_append_is_ordered_after_merge(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a", amount=1.0)))
    with table.transaction() as txn:
        OrderTable(spark, tmp_path).append(
            make_stored_orders(spark, order("a", amount=3.0))
        )
        table.merge(
            make_late_records(spark, order("a", amount=2.0)), TIE_BREAK, transaction=txn
        )
    assert to_sorted_tuples(table.read(), "amount") == [(2.0,), (3.0,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("old")))
    table.append(
        make_stored_orders(spark, order("new")).withColumn("channel", F.lit("kiosk"))
    )
    table.append(make_stored_orders(spark, order("old again")))
    assert to_sorted_tuples(table.read(), "order_id", "channel") == [
        ("new", "kiosk"),
        ("old", None),
        ("old again", None),
    ]
    assert "channel" not in table.read(0).columns
    with pytest.raises(TypeError, match="channel"):
        table.append(
            make_stored_orders(spark, order("x")).withColumn("channel", F.lit(1))
        )


def test_missing_order_table_reads_as_empty(spark, tmp_path):
    table = OrderTable(spark, tmp_path / "missing")
    assert (table.exists(), table.read().count(), table.count_data_files()) == (
        False,
        0,
        0,
    )
    assert not (tmp_path / "missing").exists()


def test_compaction_preserves_rows_and_supports_partition_pruning(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    for day in (0, 1, 0):
        table.append(
            make_stored_orders(
                spark,
                order("a", at("23:59:59.999999", day)),
                order(None, None),
                order(f"{day}"),
            )
        )
    table.merge(
        make_late_records(spark, order("a", amount=None), order("new", at("00:00", 5))),
        TIE_BREAK,
    )
    rows_before = records(table.read())
    file_count_before = table.count_data_files()

    table.compact()
    assert records(table.read()) == rows_before
    assert table.count_data_files() == 4 < file_count_before
    assert to_sorted_tuples(table.read_date(None), "order_id") == [(None,)] * 3

    table.compact()
    assert records(table.read()) == rows_before
    for other_file in tmp_path.glob("*/event_date=2025-03-09/*.parquet"):
        other_file.write_bytes(b"")
    assert to_sorted_tuples(
        table.read_date(date(2025, 3, 10)), "order_id", "amount"
    ) == [("a", None)]


def test_compaction_rewrites_only_changed_date_partitions(spark, tmp_path):
    table = OrderTable(spark, tmp_path)

    def compact_and_get_rewritten_dates() -> list[str]:
        rows_before = records(table.read())
        commit = table.compact()
        assert records(table.read()) == rows_before and table.count_data_files() == 4
        return sorted(
            file.parent.name[-2:]
            for file in tmp_path.glob(f"*={commit.version}/**/*.parquet")
        )

    table.append(
        make_stored_orders(
            spark,
            *(order(str(day), at("02:00", day)) for day in range(3)),
            order("untimed", None),
        )
    )
    assert compact_and_get_rewritten_dates() == ["09", "10", "11", "__"]
    table.append(make_stored_orders(spark, order("new", at("03:00", 1))))
    assert compact_and_get_rewritten_dates() == ["10"]
    assert compact_and_get_rewritten_dates() == []
    table.merge(
        make_late_records(
            spark, *(order(order_id, amount=1.0) for order_id in ("0", "2", "untimed"))
        ),
        TIE_BREAK,
    )
    assert compact_and_get_rewritten_dates() == ["09", "11", "__"]
    assert table.needed_versions() == {3, 6}


def test_read_date_prunes_partitions_of_uncompacted_table(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(
        make_stored_orders(spark, order("a"), order("b", at("02:00", 1))).coalesce(1)
    )
    (other_file,) = tmp_path.glob("*/event_date=2025-03-09/*.parquet")
    other_file.write_bytes(b"not Parquet")
    assert to_sorted_tuples(table.read_date(date(2025, 3, 10)), "order_id") == [("b",)]


def test_orders_in_unchanged_groups_are_filtered_out_before_aggregation(
    spark, tmp_path
):
    table = OrderTable(spark, tmp_path)
    unaffected = [
        order("window", "02:02"),
        order("city", city=None),
        order("date", at("02:00", 1)),
    ]
    table.append(
        make_stored_orders(spark, order("a"), order("same group", "02:01"), *unaffected)
    )
    table.merge(make_late_records(spark, order("a")), TIE_BREAK)
    affected = filter_to_changed_groups(
        table.read_annotated(), table.changed_since(0, 1)
    )
    assert to_sorted_tuples(affected, "order_id") == [("a",), ("same group",)]


def test_compacted_table_matches_source_aggregates(spark, any_data):
    actual = compact_orders(spark, any_data).toArrow()
    expected_sql = """
        SELECT event_ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
            count(*) FILTER (is_late) AS late_count, sum(amount) AS revenue, max(ingest_ts) AS last_ingest_ts
        FROM raw_orders GROUP BY ALL
    """
    assert_same_rows(actual.drop_columns("data_files"), run_sql(any_data, expected_sql))
    assert set(actual["data_files"].to_pylist()) <= {1}


def test_keyed_table_returns_latest_row_per_key_including_nulls(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])

    def upsert_values(values: dict) -> None:
        table.upsert(
            make_dataframe(
                spark,
                ({"key": k, "value": v} for k, v in values.items()),
                "key string, value int",
            )
        )

    upsert_values({"a": 1, "b": 1, None: 1})
    upsert_values({"a": None, "c": 2})
    assert dict(to_sorted_tuples(table.read())) == {"a": None, "b": 1, "c": 2, None: 1}
    table.compact()
    upsert_values({None: 3})
    assert dict(to_sorted_tuples(table.read())) == {"a": None, "b": 1, "c": 2, None: 3}
    assert len(table.live_commits()) == 2


def test_refresh_aggregate_matches_full_recompute_and_rewrites_only_changed_windows(
    spark, either_size, tmp_path
):
    table = OrderTable(spark, tmp_path / "orders")
    aggregate = corrected_aggregate(spark, tmp_path / "windows")

    def refresh_and_count_groups() -> int:
        commit = refresh_aggregate(table, aggregate)
        assert_same_rows(aggregate.read(), window_revenue(table.read()))
        return commit.metrics["rows_inserted"]

    assert refresh_aggregate(table, aggregate) is None
    table.append(
        make_stored_orders(
            spark,
            order("a", "02:00"),
            order("b", "02:02"),
            order("c", "02:04", city=None),
        )
    )
    assert refresh_and_count_groups() == 3
    table.compact()
    table.merge(
        make_late_records(
            spark, order("c", "09:00", amount=None), order("untimed", None)
        ),
        TIE_BREAK,
    )
    table.append(make_stored_orders(spark, order("d", "02:03")))
    assert refresh_and_count_groups() == 2
    table.merge(make_late_records(spark, order("a", amount=4.0)), TIE_BREAK)
    table.compact()
    assert refresh_and_count_groups() == 3
    assert refresh_aggregate(table, aggregate) is None


def test_merge_and_refresh_handle_year_one_timestamps(spark, as_if_large, tmp_path):
    table = OrderTable(spark, tmp_path / "orders")
    aggregate = corrected_aggregate(spark, tmp_path / "windows")
    table.append(make_stored_orders(spark, order("a", datetime(1, 1, 2))))
    table.compact()
    refresh_aggregate(table, aggregate)
    table.merge(make_late_records(spark, order("a", amount=4.0)), TIE_BREAK)
    refresh_aggregate(table, aggregate)
    assert (
        to_sorted_tuples(table.read_date(date(1, 1, 2)), "amount")
        == to_sorted_tuples(aggregate.read(), "total_revenue")
        == [(4.0,)]
    )


def test_dates_outside_four_digit_years_use_separate_partitions(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    times = ["0001-01-01T00:00:00+05:30", "9999-12-31T23:00:00-05:00"]
    for _ in range(2):
        table.append(
            make_dataframe(
                spark, ({"event_time": time} for time in times), "event_time string"
            )
        )
        table.compact()
    assert to_sorted_tuples(
        table.read().filter("event_ts IS NOT NULL").select("event_time")
    ) == sorted(zip(times * 2))
