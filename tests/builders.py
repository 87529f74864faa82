"""Builders for small test inputs. All orders, customers and places here are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateflow.schema import MESSAGE_SCHEMA, ORDER_FIELDS
from lateflow.sources.datasets import SCHEMAS
from lateflow.sources.topics import FolderTopic

# New York's clocks skip from 02:00 to 03:00 on this date, which exposes any use of local time.
DAY = datetime(2025, 3, 9)

LEGACY_SCHEMA = pa.schema(
    {
        "order_id": pa.string(),
        "amount": pa.float64(),
        "channel": pa.string(),
        "city": pa.string(),
        "customer_id": pa.int64(),
        "event_time": pa.string(),
        "ingest_time": pa.string(),
        "product": pa.string(),
        "status": pa.string(),
    }
)

Time = str | datetime | None


def at(time: Time, days: int = 0) -> datetime | None:
    """Parse a UTC time of day, such as ``02:30:00.5``, on ``DAY`` plus ``days``. Non-strings pass through."""
    if isinstance(time, str):
        return datetime.fromisoformat(f"{DAY:%Y-%m-%d}T{time}") + timedelta(days=days)
    return time


def order(
    order_id: str | None, made: Time = "02:00", sent: Time = "02:01", **values
) -> dict:
    """Build an order with all stored columns.

    ``made`` is the event time and ``sent`` is the ingest time. ``values`` override or add columns.
    """
    event_ts, ingest_ts = at(made), at(sent)
    return {
        "order_id": order_id,
        "customer_id": "1",
        "product": "Lamp",
        "amount": 10.0,
        "city": "Northby",
        "status": "opened",
        "event_time": event_ts and event_ts.isoformat(),
        "ingest_time": ingest_ts and ingest_ts.isoformat(),
        "is_late": False,
        "event_ts": event_ts,
        "ingest_ts": ingest_ts,
    } | values


def as_json(*orders: dict) -> str:
    """Serialize a single order as a JSON object, or any other number of orders as an array."""
    objects = [
        {name: value for name, value in row.items() if not name.endswith("_ts")}
        for row in orders
    ]
    return json.dumps(objects[0] if len(objects) == 1 else objects)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_stored_orders(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_dataframe(spark, orders, SCHEMAS["raw_orders"])


def make_late_records(spark: SparkSession, *orders: dict) -> DataFrame:
    """Create staged records with sequential record IDs and a default ``run_id`` of 1."""
    return make_dataframe(
        spark,
        ({"record_id": n, "run_id": 1} | row for n, row in enumerate(orders)),
        SCHEMAS["late_orders"],
    )


def make_messages(
    spark: SparkSession, *payloads: dict | str | bytes | None
) -> DataFrame:
    """Create topic messages with sequential message IDs. A payload is an order, text or bytes."""
    rows = (
        {
            "message_id": n,
            "partition_no": 0,
            "broker_ts": DAY,
            "payload": payload_bytes(payload),
        }
        for n, payload in enumerate(payloads)
    )
    return make_dataframe(spark, rows, MESSAGE_SCHEMA)


def payload_bytes(payload: dict | str | bytes | None) -> bytes | None:
    payload = as_json(payload) if isinstance(payload, dict) else payload
    return payload.encode() if isinstance(payload, str) else payload


def publish(topic: FolderTopic, *payloads: dict | str | bytes | None) -> None:
    topic.publish(make_messages(topic.spark, *payloads).coalesce(1))


def land(folder: Path, name: str, *orders: dict) -> None:
    """Write a landing file."""
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(as_json(*orders))


def wire_fields(one: dict) -> tuple:
    return tuple(one[name] for name in ORDER_FIELDS)


def write_dataset(folder: Path, **inputs: list[dict]) -> str:
    """Write one Parquet file per input table; omitted inputs are written as empty tables."""
    schemas = {
        name: to_arrow_schema(schema, timestamp_utc=False)
        for name, schema in SCHEMAS.items()
    }
    for name, schema in (schemas | {"legacy_orders": LEGACY_SCHEMA}).items():
        pq.write_table(
            pa.Table.from_pylist(inputs.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
