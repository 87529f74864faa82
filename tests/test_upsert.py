"""Tests for the upsert transformation and table merge, checked against a row-by-row reference implementation."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lateflow.operators.upsert import collapse_runs, get_latest_records, upsert
from lateflow.schema import CORRECTED_COLUMNS, ORDER_COLUMNS
from lateflow.sources.order_table import DuplicateRecordsError, OrderTable
from tests.builders import at, make_late_records, order, make_stored_orders
from tests.comparing import records, to_sorted_tuples

TIE_BREAK = ["record_id"]

STORED_ORDERS = [
    order("a"),
    order("b", amount=1.0),
    order("b", amount=2.0),
    order("kept"),
    order(None),
]
LATE_ORDERS = [
    order("a", "05:00", "06:00", amount=30.0, city="Elsewhere", is_late=True),
    order("a", "05:00", "05:30", amount=20.0),
    order("b", sent="01:00", amount=None, status=None),
    order("A", amount=5.0),
    order(None, amount=7.0),
    order(None, amount=7.0),
]


def reference_merge(stored: list[dict], late: list[dict]) -> list[dict]:
    oldest_first = sorted(
        late,
        key=lambda record: (
            record["ingest_ts"] is not None,
            record["ingest_ts"] or at("00:00"),
        ),
    )
    latest_by_id = {
        record["order_id"]: record
        for record in oldest_first
        if record["order_id"] is not None
    }
    stored_ids = {row["order_id"] for row in stored}
    return [
        *(
            row
            | {c: latest_by_id.get(row["order_id"], row)[c] for c in CORRECTED_COLUMNS}
            for row in stored
        ),
        *(
            record
            for order_id, record in latest_by_id.items()
            if order_id not in stored_ids
        ),
        *(record for record in late if record["order_id"] is None),
    ]


def test_upsert_updates_matched_rows_and_inserts_unmatched_records(spark, either_size):
    merged = upsert(
        make_stored_orders(spark, *STORED_ORDERS),
        get_latest_records(make_late_records(spark, *LATE_ORDERS), TIE_BREAK),
    )
    assert to_sorted_tuples(
        merged,
        "order_id",
        "merge_action",
        "city",
        "status",
        "amount",
        "latency_minutes",
    ) == [
        (None, "inserted", "Northby", "opened", 7.0, 1.0),
        (None, "inserted", "Northby", "opened", 7.0, 1.0),
        (None, "kept", "Northby", "opened", 10.0, 1.0),
        ("A", "inserted", "Northby", "opened", 5.0, 1.0),
        ("a", "updated", "Northby", "opened", 30.0, 240.0),
        ("b", "updated", "Northby", None, None, -60.0),
        ("b", "updated", "Northby", None, None, -60.0),
        ("kept", "kept", "Northby", "opened", 10.0, 1.0),
    ]


def test_merge_is_idempotent_for_non_null_ids(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, *STORED_ORDERS))
    first_commit = table.merge(make_late_records(spark, *LATE_ORDERS), TIE_BREAK)
    second_commit = table.merge(make_late_records(spark, *LATE_ORDERS), TIE_BREAK)

    assert (
        first_commit.metrics["rows_updated"],
        first_commit.metrics["rows_inserted"],
    ) == (3, 3)
    assert (
        second_commit.metrics["rows_updated"],
        second_commit.metrics["rows_inserted"],
    ) == (4, 2)
    merged_once, merged_twice = (
        table.read(commit.version).filter("order_id IS NOT NULL")
        for commit in (first_commit, second_commit)
    )
    assert records(merged_once) == records(merged_twice)


def test_strict_merge_rejects_duplicate_order_ids(spark, tmp_path):
    table = OrderTable(spark, tmp_path)
    table.append(make_stored_orders(spark, *STORED_ORDERS))
    with pytest.raises(DuplicateRecordsError):
        table.merge(make_late_records(spark, *LATE_ORDERS), TIE_BREAK, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["table_version=0"]
    assert (
        table.merge(
            make_late_records(spark, *LATE_ORDERS[1:]), TIE_BREAK, strict=True
        ).version
        == 1
    )


orders_strategy = st.lists(
    st.builds(
        order,
        st.sampled_from([None, "a", "b", "c", "d", "e"]),
        st.sampled_from([None, at("02:00"), at("02:00", 2)]),
        st.sampled_from([None, "03:00", "04:00"]),
        amount=st.sampled_from([None, 1.0, 2.0]),
        city=st.sampled_from([None, "Northby", "Southby"]),
    ),
    min_size=3,
    max_size=7,
)
hypothesis_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@hypothesis_settings
@given(stored=orders_strategy, runs=st.lists(orders_strategy, min_size=2, max_size=4))
def test_upsert_of_collapsed_runs_matches_sequential_merges(
    spark, either_size, stored, runs
):
    staged = make_late_records(
        spark, *(record | {"run_id": n} for n, run in enumerate(runs) for record in run)
    )
    merged = upsert(
        make_stored_orders(spark, *stored), collapse_runs(staged, "run_id", TIE_BREAK)
    )
    for run in runs:
        stored = reference_merge(stored, run)
    assert to_sorted_tuples(merged, *ORDER_COLUMNS) == to_sorted_tuples(
        make_stored_orders(spark, *stored)
    )


@hypothesis_settings
@given(
    batches=st.lists(orders_strategy, min_size=5, max_size=5),
    compact_after=st.integers(0, 3),
)
def test_table_appends_and_merges_match_reference_implementation(
    spark, either_size, tmp_path_factory, batches, compact_after
):
    table = OrderTable(spark, tmp_path_factory.mktemp("orders"))
    expected = []
    for step, (action, batch) in enumerate(
        zip(["append", "merge", "append", "merge", "merge"], batches)
    ):
        if action == "append":
            table.append(make_stored_orders(spark, *batch))
            expected = expected + batch
        else:
            table.merge(make_late_records(spark, *batch), TIE_BREAK)
            expected = reference_merge(expected, batch)
        if step == compact_after:
            table.compact()
    assert to_sorted_tuples(table.read(), *ORDER_COLUMNS) == to_sorted_tuples(
        make_stored_orders(spark, *expected)
    )
