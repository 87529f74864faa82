"""Tests for archive replay, run rollback and quarantine redrive. Malformed payloads are synthetic."""

import pytest
from lateflow.jobs.repairs import merge_runs, replay_archive, revert_runs
from lateflow.jobs.restate import corrected_aggregate, refresh_aggregate
from lateflow.operators.windows import window_revenue
from lateflow.sources.order_table import OrderTable
from tests.builders import (
    at,
    make_dataframe,
    land,
    make_late_records,
    order,
    make_stored_orders,
)
from tests.comparing import assert_same_rows, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> OrderTable:
    return OrderTable(spark, tmp_path / "orders")


def runs(spark, *run_ids: int):
    return make_dataframe(
        spark, ({"run_id": run_id} for run_id in run_ids), "run_id long"
    )


def test_replay_overwrites_only_older_rows_reports_invalid_input_and_is_idempotent(
    spark, tmp_path, table
):
    archive = tmp_path / "landing" / "archived"
    stored = [
        order("a", sent=ingest_time, amount=0.0)
        for ingest_time in (None, "02:01", "03:00", "04:00")
    ]
    table.append(make_stored_orders(spark, *stored, order("elsewhere", at("02:00", 3))))
    table.compact()
    land(
        archive,
        "deep/a.json",
        order("a", sent="03:00", amount=1.0),
        order("new"),
        order(None),
    )
    land(archive.parent, "waiting.json", order("waiting"))
    (archive / "cut.json").write_text("[{")

    report = replay_archive(spark, archive, table.root)
    assert (to_sorted_tuples(report.unreadable_files), report.records_without_id) == (
        [("cut.json",)],
        1,
    )
    assert (
        report.commit.metrics["rows_rewritten"] == 5
        and (archive / "deep" / "a.json").exists()
    )
    assert to_sorted_tuples(
        table.read(), "order_id", "replay_action", "amount", "latency_minutes"
    ) == [
        ("a", None, 0.0, 60.0),
        ("a", None, 0.0, 120.0),
        *[("a", "updated", 1.0, 60.0)] * 2,
        ("elsewhere", None, 10.0, -4319.0),
        ("new", "inserted", 10.0, 1.0),
    ]
    assert (
        replay_archive(spark, archive, table.root).commit is None
        and table.latest_version() == report.commit.version
    )


def test_revert_runs_matches_table_built_without_those_runs(spark, tmp_path, table):
    staged = [
        *(
            order(order_id, amount=1.0, run_id=1)
            for order_id in ("a", "b", "later", None)
        ),
        order("only withdrawn", at("02:00", 9), run_id=1),
        order("later", "05:00", amount=2.0, run_id=2),
        order(None, amount=1.0, run_id=2),
        order("c", amount=3.0, run_id=3),
    ]

    def populate_table(target: OrderTable, *run_ids: int) -> OrderTable:
        target.append(
            make_stored_orders(
                spark,
                order("a"),
                order("a"),
                order("b"),
                order("c"),
                order(None, amount=1.0),
            )
        )
        merge_runs(
            target,
            make_late_records(
                spark, *(record for record in staged if record["run_id"] in run_ids)
            ),
        )
        target.append(make_stored_orders(spark, order("a", amount=7.0)))
        target.merge(make_late_records(spark, order("b", amount=8.0)), ["record_id"])
        target.compact()
        return target

    aggregate = corrected_aggregate(spark, tmp_path / "windows")
    refresh_aggregate(populate_table(table, 1, 2, 3), aggregate)
    revert_runs(table, runs(spark, 3))
    assert revert_runs(table, runs(spark, 1, 3, 99)).metrics["runs_withdrawn"] == 1
    assert_same_rows(
        table.read(), populate_table(OrderTable(spark, tmp_path / "expected"), 2).read()
    )
    assert (
        revert_runs(table, runs(spark, 1, 3)) is None
        and next(table.history()).operation == "ROLLBACK"
    )
    refresh_aggregate(table, aggregate)
    assert_same_rows(
        aggregate.read().filter("order_count > 0"), window_revenue(table.read())
    )


def test_revert_rejects_runs_merged_before_replay(spark, tmp_path, table):
    merge_runs(table, make_late_records(spark, order("a")))
    land(tmp_path / "archive", "b.json", order("b"))
    replay_archive(spark, tmp_path / "archive", table.root)
    with pytest.raises(ValueError, match="replayed"):
        revert_runs(table, runs(spark, 1))
