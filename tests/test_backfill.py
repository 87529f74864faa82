"""Test backfill ingestion, archiving and failure recovery on real directories."""

import os
from concurrent.futures import Future
from pathlib import Path

import pytest

from lateflow.jobs import backfill
from lateflow.plans.backfill import queries
from lateflow.plans.backfill.queries import (
    concurrent_stream_and_backfill,
    post_run_validation,
)
from lateflow.plans.expected import expand_fragments
from lateflow.plans.workspace import Workspace
from lateflow.sources.landing import LandingFolder
from lateflow.sources.order_table import DuplicateRecordsError, OrderTable
from lateflow.sources.paths import SharedPath
from tests.builders import make_dataframe, land, order, make_stored_orders
from tests.comparing import assert_same_rows, records, run_sql, to_sorted_tuples


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def table(spark, tmp_path) -> OrderTable:
    return OrderTable(spark, tmp_path / "orders")


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.rglob("*") if path.is_file())


def test_writes_nothing_without_pending_files(spark, tmp_path, landing, table):
    assert backfill.run_cycle(spark, landing, table.root).backfill is None
    for ignored_path in ("a.JSON", "a.json.tmp", "a.txt", "archived/a.json"):
        land(landing, ignored_path, order("a"))
    assert backfill.run_backfill(spark, landing, table.root) is None
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_first_run_creates_table_and_returns_report(spark, landing, table):
    land(
        landing,
        "array.json",
        *(order(f"o{n}", "08:00", "11:30", customer_id=n) for n in range(7)),
    )
    (landing / "cut.json").write_text('{"order_id": "made up and cut off')
    report = backfill.run_backfill(spark, landing, table.root)

    assert (report.files, report.records, len(report.preview)) == (2, 7, 5)
    assert [commit.operation for commit in report.recent_commits] == ["MERGE"]
    assert to_sorted_tuples(table.read(), "customer_id", "latency_minutes") == [
        (str(n), 210.0) for n in range(7)
    ]
    assert backfill.run_backfill(spark, landing, table.root) is None


def test_breaks_ties_by_greatest_file_path_then_last_record(spark, landing, table):
    land(
        landing,
        "b.json",
        order("x", amount=1.0),
        order("x", amount=2.0),
        order("y", sent=None, amount=5.0),
    )
    land(landing, "a.json", order("x", amount=3.0), order("y", amount=4.0))
    backfill.run_backfill(spark, landing, table.root)
    assert to_sorted_tuples(table.read(), "order_id", "amount") == [
        ("x", 2.0),
        ("y", 4.0),
    ]


def test_failed_merge_archives_nothing_and_can_be_retried(spark, landing, table):
    land(landing, "twice.json", order("a"), order("a"))
    with pytest.raises(DuplicateRecordsError):
        backfill.run_cycle(spark, landing, table.root, strict=True)
    assert (landing / "twice.json").exists() and not table.exists()

    cycle = backfill.run_cycle(spark, landing, table.root)
    assert cycle.validation.table_exists and cycle.validation.files_waiting == 1
    assert not (landing / "twice.json").exists() and list_file_names(
        landing / "archived"
    ) == ["twice.json"]
    assert backfill.run_cycle(spark, landing, table.root).archived == []


def test_retry_after_archive_failure_is_idempotent(spark, landing, table, monkeypatch):
    for name in ("a.json", "b.json"):
        land(landing, name, order(None))
    original_move_files = LandingFolder.move_files

    def move_one_file_then_fail(folder, files_df, target):
        original_move_files(
            folder, files_df.filter("file_path = 'a.json'"), target
        ).count()
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(LandingFolder, "move_files", move_one_file_then_fail)
        backfill.run_cycle(spark, landing, table.root)

    land(landing, "c.json", order(None))
    cycle = backfill.run_cycle(spark, landing, table.root)
    assert table.read().count() == 3
    assert list_file_names(landing / "archived") == ["a.json", "b.json", "c.json"]
    reconciliation_df = backfill.reconcile_files(spark, table.root, cycle.archived)
    assert (
        to_sorted_tuples(reconciliation_df, "archived", "keyless_records")
        == [(True, 1)] * 3
    )


def test_defers_files_added_or_modified_mid_cycle_to_next_cycle(
    spark, landing, table, monkeypatch
):
    land(landing, "reused.json", order("first"))
    original_merge = OrderTable.merge

    def land_files_then_merge(*args, **kwargs):
        land(landing, "new.json", order("new"))
        land(landing, "reused.json", order("other"))
        os.utime(landing / "reused.json", (0, 0))
        return original_merge(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(OrderTable, "merge", land_files_then_merge)
        backfill.run_cycle(spark, landing, table.root)
    assert list_file_names(landing) == [
        "new.json",
        "reused.json",
    ] and not list_file_names(landing / "archived")

    backfill.run_cycle(spark, landing, table.root)
    land(landing, "reused.json", order("third"))
    backfill.run_cycle(spark, landing, table.root)
    assert to_sorted_tuples(table.read(), "order_id") == [
        ("first",),
        ("new",),
        ("other",),
        ("third",),
    ]
    assert list_file_names(landing / "archived") == [
        "new.json",
        "reused.json",
        "reused.json",
    ]


def test_parallel_listing_returns_each_file_once(spark, landing, monkeypatch):
    names = [f"{n:03d}.json" for n in range(200)]
    for name in (*names, "archived/old/a.json"):
        land(landing, name)
    monkeypatch.setattr(SharedPath, "size", lambda _: 1 << 30)
    folder = LandingFolder(spark, landing)
    assert folder.all_files().rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, 64
    )
    assert to_sorted_tuples(folder.waiting_files(), "file_path") == [
        (name,) for name in names
    ]
    assert to_sorted_tuples(folder.all_files(), "file_path") == [
        (name,) for name in (*names, "archived/old/a.json")
    ]


def test_moves_all_files_with_limited_parallelism_on_mounted_folder(
    spark, tmp_path, landing
):
    names = [f"{n:03d}.json" for n in range(200)]
    for name in names:
        land(landing, name)
    folder = LandingFolder(spark, landing)
    num_partitions = max(8, spark.sparkContext.defaultParallelism)
    results_df = folder.move_files(
        folder.waiting_files().repartition(num_partitions),
        SharedPath(spark, tmp_path / "archive"),
    )
    assert 1 < results_df.rdd.getNumPartitions() <= num_partitions // 4
    assert to_sorted_tuples(results_df, "file_path", "moved") == [
        (name, True) for name in names
    ]
    assert list_file_names(tmp_path / "archive") == names and not list_file_names(
        landing
    )


def test_skips_missing_files_and_invalid_file_names_without_archiving(
    spark, landing, table, monkeypatch, caplog
):
    invalid_names = [os.fsdecode(name) for name in (b"\xff.json", b"\xff.txt")]
    for name in ("good.json", "away.json", *invalid_names):
        land(landing, name, order(name[:4] if name.isascii() else "bad"))
    original_read_files = LandingFolder.read_files

    def rename_file_then_read(*args):
        (landing / "away.json").rename(landing / "away.tmp")
        return original_read_files(*args)

    with monkeypatch.context() as patch:
        patch.setattr(LandingFolder, "read_files", rename_file_then_read)
        report = backfill.run_backfill(spark, landing, table.root)
    assert (report.files, report.files_skipped) == (
        1,
        2,
    ) and "Could not open 2 files" in caplog.text

    (landing / "away.tmp").rename(landing / "away.json")
    backfill.run_cycle(spark, landing, table.root)
    assert backfill.run_cycle(spark, landing, table.root).backfill is None
    assert to_sorted_tuples(table.read(), "order_id") == [("away",), ("good",)]
    assert list_file_names(landing / "archived") == ["away.json", "good.json"]
    assert LandingFolder(spark, landing).all_files().count() == 4


def test_snapshot_restore_prevents_path_traversal(spark, tmp_path, landing):
    paths = ["a.json", "sub/b.json", "../out.json", "/abs.json", "sub/../../out.json"]
    snapshot_df = make_dataframe(
        spark,
        ({"file_path": path} for path in paths),
        "file_path string, content string",
    )
    LandingFolder(spark, landing).restore(snapshot_df)
    assert list_file_names(tmp_path) == ["a.json", "b.json"]


def test_audit_reports_missing_table_without_raising(spark, landing, table):
    land(landing, "a.json", order("a"), order("a"), order("b"), order(None))
    (landing / "empty.json").touch()
    expected = dict(
        table_exists=False,
        data_files=0,
        table_rows=0,
        files_waiting=2,
        ids_waiting=2,
        ids_missing=2,
    )
    assert records(backfill.audit(spark, landing, table.root)) == [expected]

    table.append(make_stored_orders(spark, order("a"), order("B")).coalesce(1))
    expected |= dict(table_exists=True, data_files=1, table_rows=2, ids_missing=1)
    assert records(backfill.audit(spark, landing, table.root)) == [expected]


def test_validation_counts_match_reference_sql(spark, any_data):
    expected_sql = """
        WITH ids AS (SELECT DISTINCT order_id FROM (${landing_records}) WHERE order_id IS NOT NULL)
        SELECT true AS table_exists,
            (SELECT count(*) FROM raw_orders) AS table_rows,
            (SELECT count(*) FILTER (is_input) FROM (${landing_objects})) AS files_waiting,
            (SELECT count(*) FROM ids) AS ids_waiting,
            (SELECT count(*) FROM ids ANTI JOIN raw_orders USING (order_id)) AS ids_missing
    """
    assert_same_rows(
        post_run_validation(spark, any_data).drop("data_files"),
        run_sql(any_data, expand_fragments(expected_sql)),
    )


def test_concurrent_stream_backfill_and_monitor_lose_no_writes(spark, awkward_data):
    checks = {
        row["check_name"]: row
        for row in records(concurrent_stream_and_backfill(spark, awkward_data))
    }
    assert all(row["found"] == row["expected"] for row in checks.values()), checks
    assert all(
        checks[name]["found"]
        for name in ("stored_rows", "topic_messages", "landed_ids", "landed_without_id")
    )


def test_concurrency_audit_detects_lost_corrections_and_idle_monitor(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(OrderTable, "read_annotated", OrderTable.read_uncorrected)
    monkeypatch.setattr(queries, "_refreshes", lambda *_: [])
    checks = records(concurrent_stream_and_backfill(spark, awkward_data))
    failed_checks = {
        row["check_name"] for row in checks if row["found"] != row["expected"]
    }
    assert failed_checks == {"corrected_rows", "ids_with_last_values", "monitor_ran"}


def test_monitor_reads_each_version_once_with_slow_writers(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(spark, str(tmp_path))
    writer_future = Future()

    def simulate_slow_writer():
        yield from range(2)
        yield workspace.table.append(make_stored_orders(spark, order("a")))
        yield from range(2)
        yield writer_future.set_result(None)

    steps = simulate_slow_writer()
    monkeypatch.setattr(queries, "wait", lambda *_: next(steps))
    assert list(queries._refreshes(workspace, [writer_future])) == [True, True]
