"""End-to-end CLI tests that run pipeline commands in sequence against the same directories."""

import pytest

from lateflow import cli
from lateflow.jobs.restate import corrected_aggregate
from lateflow.plans.catalog import all_plans
from lateflow.sources.order_table import DuplicateRecordsError, OrderTable
from lateflow.sources.topics import FolderTopic
from lateflow.streaming.current_state import current_orders_table
from tests.builders import (
    at,
    land,
    make_late_records,
    order,
    publish,
    make_stored_orders,
)
from tests.comparing import records, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temporary directory and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_and_is_idempotent(spark, tmp_path, run):
    table = OrderTable(spark, tmp_path / "tables" / "raw_orders")
    publish(
        FolderTopic(spark, tmp_path / "outgoing"),
        order("a"),
        order("b", is_late=True),
        order("c", "02:10"),
    )
    land(tmp_path / "landing", "correction.json", order("a", amount=1.0), order(None))

    def run_pipeline() -> str:
        run(
            "route --source @outgoing --topic @topic --landing @landing --checkpoints @saved/route --catch-up"
        )
        run(
            "consume --topic @topic --tables @tables --checkpoints @saved/consume --start earliest --catch-up"
        )
        report = run("cycle --landing @landing --table @tables/raw_orders")
        run("recover --topic @topic --table @tables/raw_orders")
        run("restate --table @tables/raw_orders --aggregate @tables/corrected")
        return report

    assert "Merged 3 record(s) from 2 file(s)" in run_pipeline()
    first_run_rows = records(table.read())
    assert "No new file waits" in run_pipeline()
    run("compact --table @tables/raw_orders")

    assert records(table.read()) == first_run_rows
    assert to_sorted_tuples(table.read(), "order_id", "amount") == [
        (None, 10.0),
        ("a", 1.0),
        ("b", 10.0),
        ("c", 10.0),
    ]
    streamed_df = spark.read.parquet(str(tmp_path / "tables" / "agg_orders"))
    corrected_df = corrected_aggregate(spark, tmp_path / "tables" / "corrected").read()
    assert to_sorted_tuples(streamed_df, "window_start", "total_revenue") == [
        (at("02:00"), 20.0)
    ]
    assert to_sorted_tuples(corrected_df, "window_start", "total_revenue") == [
        (at("02:00"), 21.0),
        (at("02:10"), 10.0),
    ]
    assert "COMPACT" in run("history --table @tables/raw_orders")
    assert "total_revenue|31.0" in run("monitor --table @tables/raw_orders").replace(
        " ", ""
    )
    full_output = run("monitor --table @tables/raw_orders --full").replace(" ", "")
    assert (
        "|4|1|25.0%|" in full_output
        and "past_watermark" in full_output
        and "|1|c|1|Lamp|10.0|Northby|" in full_output
    )
    assert "|4|31.0|1|2|1|20.0|" in run("reconcile --tables @tables").replace(" ", "")
    assert "ids_missing|0" in run(
        "validate --landing @landing --table @tables/raw_orders"
    ).replace(" ", "")


def test_maintain_builds_current_orders_from_topic(spark, tmp_path, run):
    publish(FolderTopic(spark, tmp_path / "topic"), order("a"), order("a", amount=2.0))
    run(
        "maintain --view current-orders --topic @topic --into @current --checkpoints @ck --start earliest --catch-up"
    )
    assert to_sorted_tuples(
        current_orders_table(spark, tmp_path / "current").read(),
        "amount",
        "message_count",
    ) == [(2.0, 2)]


def test_compact_requires_matching_table_kind(spark, tmp_path, run):
    current_table = current_orders_table(spark, tmp_path / "current")
    for amount in (1.0, 2.0):
        current_table.upsert(make_stored_orders(spark, order("a", amount=amount)))
    OrderTable(spark, tmp_path / "orders").append(
        make_stored_orders(spark, order("a"), order("a"))
    )
    for invalid_args in (
        "@current",
        "@current --kind live-figures",
        "@orders --kind current-orders",
    ):
        with pytest.raises(TypeError):
            run(f"compact --table {invalid_args}")

    run("compact --table @current --kind current-orders")
    assert len(current_table.live_commits()) == 1 and to_sorted_tuples(
        current_table.read(), "amount"
    ) == [(2.0,)]


def test_study_reads_full_table_or_single_date(spark, tmp_path, run):
    orders = [order("a"), order("a"), *[order("b", at("02:00", 1))] * 3]
    OrderTable(spark, tmp_path / "orders").append(make_stored_orders(spark, *orders))
    run("study --of duplicates --table @orders --output @all")
    run("study --of duplicates --table @orders --date 2025-03-10 --output @one")
    actual = {
        name: to_sorted_tuples(
            spark.read.parquet(str(tmp_path / name)), "order_id", "row_count"
        )
        for name in ("all", "one")
    }
    assert actual == {"all": [("a", 2), ("b", 3)], "one": [("b", 3)]}


def test_strict_merge_command_raises_on_duplicates(tmp_path, run):
    land(tmp_path / "landing", "twice.json", order("a"), order("a"))
    with pytest.raises(DuplicateRecordsError):
        run("merge --landing @landing --table @orders --strict")


def test_list_plans_prints_every_plan_with_description(run):
    descriptions = dict(
        line.split(maxsplit=1) for line in run("--list-plans").splitlines()
    )
    assert descriptions.keys() == all_plans().keys()


def test_report_writes_parquet(spark, tmp_path, small_data, run):
    run(f"report --plan late_vs_normal --data {small_data} --output @report")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "order_type"
    ) == [("Late",), ("Normal",)]


def test_monitor_prints_kpis_first_with_many_cities(spark, tmp_path, run):
    orders_df = make_stored_orders(
        spark, *(order("a", city=f"City {n}") for n in range(2000))
    )
    OrderTable(spark, tmp_path / "orders").append(orders_df.drop("amount"))
    output = run("monitor --table @orders").replace(" ", "")
    assert (
        output.index("total_orders|2000.0")
        < output.index("Previewof50of2,000rows")
        < output.index("Newestorders")
    )
    assert "total_revenue|N/A" in output
    run("monitor --table @orders --output @panels")
    assert spark.read.parquet(str(tmp_path / "panels" / "city")).count() == 2000


def test_repair_commands_fix_adopted_table(spark, tmp_path, run):
    make_stored_orders(spark, order("a")).write.parquet(str(tmp_path / "old"))
    make_late_records(
        spark, order("a", amount=1.0), order("b", run_id=2)
    ).write.parquet(str(tmp_path / "staged"))
    land(tmp_path / "archive", "lost.json", order("c"))
    publish(FolderTopic(spark, tmp_path / "topic"), order("d", amount="10"))
    assert "Northby" in run("inspect --folder @old")
    run("adopt --folder @old --table @orders")
    run("load --records @staged --table @orders")
    assert "ROLLBACK" in run("withdraw --runs 1 7 --table @orders")
    assert "REPLAY" in run("replay --files @archive --table @orders")
    maintain_command = "maintain --view screened-messages --topic @topic --into @screened --checkpoints @ck"
    run(f"{maintain_command} --start earliest --catch-up")
    assert "recovered" in run("redrive --quarantine @screened --table @orders")
    orders_df = OrderTable(spark, tmp_path / "orders").read()
    assert to_sorted_tuples(orders_df, "order_id", "amount") == [
        (order_id, 10.0) for order_id in "abcd"
    ]
