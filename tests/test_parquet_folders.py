"""Tests that reading existing Parquet directories with mixed schemas preserves every row and column."""

from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lateflow.sources.order_table import OrderTable
from lateflow.sources.parquet_folders import (
    discover_file_groups,
    read_with_merged_schema,
)
from tests.builders import DAY, make_late_records, order
from tests.comparing import to_sorted_tuples


def write(base_dir: Path, relative_path: str, **row) -> None:
    (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([row]), base_dir / relative_path)


@pytest.mark.parametrize("narrow", ["a.parquet", "z.parquet", "sub/folder/a.parquet"])
def test_schema_merge_preserves_all_columns_regardless_of_file_order(
    spark, tmp_path, narrow
):
    write(tmp_path / "old", narrow, order_id="narrow", channel="kiosk")
    write(tmp_path / "old", "m.parquet", order_id="wide", amount=2.5, is_late=True)
    table = OrderTable(spark, tmp_path / "orders")
    table.adopt(tmp_path / "old")
    for df in (read_with_merged_schema(spark, tmp_path / "old"), table.read()):
        actual = to_sorted_tuples(df, "order_id", "channel", "amount", "is_late")
        assert actual == [("narrow", "kiosk", None, None), ("wide", None, 2.5, True)]
    assert (
        len(discover_file_groups(spark, tmp_path / "old")) == 1
        and table.count_data_files() == 2
    )


def test_schema_merge_handles_mixed_types_and_partition_layouts(spark, tmp_path):
    source_dir = tmp_path / "old orders é"
    write(
        source_dir,
        "a.parquet",
        order_id="a",
        customer_id=7,
        amount=3,
        event_ts=DAY,
        city="Northby",
    )
    write(
        source_dir,
        "b b/b%20.parquet",
        order_id="b",
        customer_id="08",
        amount=0.5,
        event_ts=DAY.replace(tzinfo=UTC),
    )
    write(
        source_dir, "c/city=Southby/c.parquet", order_id="c", event_ts=DAY.isoformat()
    )
    write(source_dir, "d.parquet", order_id="d", event_time=DAY.isoformat())
    write(source_dir, "_log/not_data.parquet", order_id="hidden")
    table = OrderTable(spark, tmp_path / "orders")
    table.adopt(source_dir)
    for df in (read_with_merged_schema(spark, source_dir), table.read()):
        assert to_sorted_tuples(
            df, "order_id", "customer_id", "amount", "event_ts", "city"
        ) == [
            ("a", "7", 3.0, DAY, "Northby"),
            ("b", "08", 0.5, DAY, None),
            ("c", None, None, DAY, "Southby"),
            ("d", None, None, None, None),
        ]


def test_adopted_table_partitioned_by_event_date_supports_merge_and_compaction(
    spark, tmp_path
):
    write(
        tmp_path / "old",
        "event_date=2025-03-09/region=north/a.parquet",
        order_id="a",
        event_ts=DAY,
    )
    table = OrderTable(spark, tmp_path / "orders")
    table.adopt(tmp_path / "old")
    table.merge(make_late_records(spark, order("a", amount=1.0)), ["record_id"])
    table.compact()
    assert to_sorted_tuples(
        table.read_date(date(2025, 3, 9)), "order_id", "amount", "region"
    ) == [("a", 1.0, "north")]
