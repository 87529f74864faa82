"""Tests for monitor metrics, using inputs whose expected results can be calculated by hand."""

from datetime import datetime

import pytest

from lateflow.analytics import panels
from lateflow.jobs.monitor import build_full_panels, refresh_monitor
from lateflow.sources.order_table import OrderTable
from tests.builders import at, make_late_records, order, make_stored_orders
from tests.comparing import records, to_sorted_tuples


def test_kpis_use_half_even_rounding_and_thousands_separators(spark):
    late_order = order("a", "02:00", "02:02:15", is_late=True, amount=-1_234_568.5)
    orders_df = make_stored_orders(
        spark,
        late_order,
        *[order("b", "02:00", "02:02:15", amount=None, is_late=None)] * 1999,
    )
    assert to_sorted_tuples(panels.compute_kpis(orders_df)) == [
        (2000, 1, 0.0, 2.2, -1_234_568.5)
    ]
    assert to_sorted_tuples(panels.headline_texts(orders_df)) == [
        ("2,000", "1", "0.0%", "2.2", "₹-1,234,568")
    ]


def test_panels_handle_missing_columns(spark):
    orders_df = make_stored_orders(
        spark, order("a", "02:00", "02:03"), order("b", None)
    ).select("event_time", "ingest_time")
    assert to_sorted_tuples(panels.build_overview(orders_df)) == [
        (2, 0, 0.0, 3.0, 0.0, at("02:00"), "latency,recent")
    ]
    assert to_sorted_tuples(panels.headline_texts(orders_df), "revenue_text") == [
        ("N/A",)
    ]
    assert {
        panel
        for panel, in to_sorted_tuples(panels.build_all_panels(orders_df), "panel")
    } == {"kpi", "latency", "recent"}
    assert to_sorted_tuples(
        panels.build_overview(orders_df.select("ingest_time")),
        "avg_latency_min",
        "panels",
    ) == [(None, "")]


def test_bin_edges_are_exact_and_last_bin_includes_max_latency(spark):
    ingest_times = ["02:00", "02:01:59.999999", "02:02", "02:29", "02:30", None]
    bins = records(
        panels.latency_bins(
            make_stored_orders(
                spark, *(order("a", "02:00", time) for time in ingest_times)
            )
        )
    )
    assert [(row["bin_start_min"], row["bin_end_min"]) for row in bins] == [
        (n, n + 1) for n in range(30)
    ]
    assert {
        row["bin_no"]: row["order_count"] for row in bins if row["order_count"]
    } == {0: 1, 1: 1, 2: 1, 29: 2}
    assert [row["past_watermark"] for row in bins] == [False] * 2 + [True] * 28


def test_equal_latencies_use_one_bin_and_extreme_latencies_do_not_overflow(spark):
    assert to_sorted_tuples(
        panels.latency_bins(make_stored_orders(spark, order("a"), order("b")))
    ) == [(0, 1.0, 1.0, 2, False)]
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 1, 1)
    extreme_df = make_stored_orders(
        spark, order("a", min_ts, max_ts), order("b", max_ts, min_ts), order("c")
    )
    assert to_sorted_tuples(
        panels.latency_bins(extreme_df).filter("order_count > 0"), "bin_no"
    ) == [(0,), (15,), (29,)]


def test_most_recent_breaks_ties_by_value_and_sorts_null_timestamps_last(spark):
    orders_df = make_stored_orders(
        spark,
        order("z", None),
        order(None),
        order("b"),
        order("a"),
        order("c", "02:01"),
    )
    assert to_sorted_tuples(panels.most_recent(orders_df, 3), "row_no", "order_id") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    assert to_sorted_tuples(panels.most_recent(orders_df), "row_no", "order_id")[
        3:
    ] == [(4, None), (5, "z")]


@pytest.mark.parametrize("minutes", [3, 25, 600])
def test_recent_panel_lists_latest_orders_regardless_of_timestamp_cardinality(
    spark, minutes
):
    timestamped_orders = (
        order("a", f"{n // 60:02}:{n % 60:02}", amount=float(n)) for n in range(minutes)
    )
    recent_df = panels.build_all_panels(
        make_stored_orders(spark, *timestamped_orders, order("z", None, amount=-1.0))
    ).filter("panel = 'recent'")
    amounts = [
        amount
        for _, amount in sorted(
            (int(row.label), row.figure) for row in recent_df.collect()
        )
    ]
    assert amounts == list(range(minutes - 1, -2, -1))[: panels.RECENT_ROWS]


def test_refresh_handles_empty_table_and_excludes_superseded_rows(
    spark, tmp_path, caplog
):
    table = OrderTable(spark, tmp_path / "orders")
    assert (
        refresh_monitor(spark, table.root).count() == 0
        and "Waiting for data" in caplog.text
    )

    table.append(
        make_stored_orders(spark, order("a"), order("b", city=None, is_late=None))
    )
    table.compact()
    table.merge(
        make_late_records(spark, order("a", sent="02:05", amount=2.5, is_late=True)),
        ["record_id"],
    )
    assert {
        (panel, label): value
        for panel, label, value in to_sorted_tuples(refresh_monitor(spark, table.root))
    } == {
        ("kpi", "total_orders"): 2,
        ("kpi", "late_count"): 1,
        ("kpi", "late_pct"): 50,
        ("kpi", "avg_latency"): 3,
        ("kpi", "total_revenue"): 12.5,
        ("city", "Northby"): 1,
        ("flag", "Late"): 1,
        ("latency", "0"): 1,
        ("latency", "29"): 1,
        ("recent", "1"): 2.5,
        ("recent", "2"): 10,
    }


def test_panels_reflect_missing_columns_after_compaction(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, order("a")).drop("amount", "is_late"))
    table.compact()
    panel_dfs = build_full_panels(spark, tmp_path)
    assert list(panel_dfs) == ["kpi", "city", "latency", "recent"] and to_sorted_tuples(
        panel_dfs["kpi"], "revenue_text"
    ) == [("N/A",)]
    assert {"amount", "is_late"}.isdisjoint(panel_dfs["recent"].columns)
    assert ("kpi", "total_revenue", None) in to_sorted_tuples(
        refresh_monitor(spark, tmp_path)
    )

    table.append(make_stored_orders(spark, order("b", amount=None)))
    assert to_sorted_tuples(
        build_full_panels(spark, tmp_path)["kpi"], "revenue_text"
    ) == [("₹0",)]


def test_revenue_includes_extreme_amounts_without_error(spark):
    def get_revenue_text(*amounts: float) -> str:
        return panels.headline_texts(
            make_stored_orders(
                spark, *(order("a", amount=amount) for amount in amounts)
            )
        ).first()[-1]

    assert (
        float(get_revenue_text(1e37, 5.0)[1:].replace(",", "")) == 1e37
        and get_revenue_text(1e37, 5.0, -1e37) == "₹5"
    )
