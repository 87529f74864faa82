"""Tests for order JSON serialization and timestamp parsing and formatting. Malformed payloads are synthetic."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from lateflow.functions.latency import (
    fractional_latency,
    is_measured_late,
    whole_second_latency,
)
from lateflow.functions.times import format_iso_timestamp, parse_iso_timestamp
from lateflow.operators.codec import decode_documents, decode_messages, encode_orders
from lateflow.plans.ingest.queries import topic_encode_orders
from lateflow.schema import ORDER_FIELDS, TIME_TEXT_OF
from tests.builders import (
    as_json,
    at,
    make_dataframe,
    make_messages,
    order,
    make_stored_orders,
    wire_fields,
)
from tests.comparing import records, run_sql, to_sorted_tuples

NULL_ORDER = dict.fromkeys(ORDER_FIELDS)

VALID_TIMESTAMPS = {
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
    "  2025-03-09T02:30:00.000001Z ": datetime(2025, 3, 9, 2, 30, 0, 1),
    "2025-03-09T08:00:00+05:30": datetime(2025, 3, 9, 2, 30),
    "2025-03-08T23:00:00-03:30": datetime(2025, 3, 9, 2, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
}
INVALID_TIMESTAMPS = [
    "",
    "2025",
    "10:30",
    "2025-3-9",
    "2025-02-29",
    "2025-03-09Z",
    "2025-03-09T02:30",
    "2025-03-09T24:00:00",
    "2025-03-09T02:30:60",
    "2025-03-09T02:30:00.1234567",
    "2025-03-09T02:30:00 UTC",
    "2025-03-09T02:30:00\n",
    "1741487400000",
]


def decode_payloads(spark, *payloads) -> list[dict]:
    rows = records(
        decode_messages(make_messages(spark, *payloads)).select(
            "message_id", *ORDER_FIELDS
        )
    )
    return [{name: row[name] for name in ORDER_FIELDS} for row in rows]


def test_malformed_or_non_object_payload_decodes_to_all_nulls(spark):
    invalid_payloads = [
        None,
        "",
        "ping",
        "null",
        "17",
        '"text"',
        '[{"order_id": "a"}]',
        '{"order_id": "a", "amount": 1',
        '{"order_id": "a"} junk',
        '{"order_id": "a"}{"order_id": "b"}',
        '{"order_id": "a"}, {"order_id": "b"}',
        "{'order_id': 'a'}",
        '{"order_id": "a", "amount": NaN}',
        b'{"order_id": "\xff"}',
    ]
    assert decode_payloads(spark, *invalid_payloads) == [NULL_ORDER] * len(
        invalid_payloads
    )
    assert (
        not decode_messages(make_messages(spark, *invalid_payloads))
        .filter("is_object")
        .count()
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"order_id": "a", "amount": "12.5", "is_late": "true"}': {"order_id": "a"},
        '{"amount": true, "is_late": 1, "city": "Northby"}': {"city": "Northby"},
        '{"amount": [1], "is_late": {}, "status": null}': {},
        '{"customer_id": 17, "city": {"k":1}, "status": false}': dict(
            customer_id="17", city='{"k":1}', status="false"
        ),
        '{"amount": 3, "is_late": true, "City": "x", "meta": {"amount": 9}}': {
            "amount": 3.0,
            "is_late": True,
        },
        '{"order_id": "first", "order_id": "last", "amount": 1, "amount": "x"}': {
            "order_id": "last"
        },
        '\n {"product": " Cr\\u00e8me \\"27\\" "}\n': {"product": ' Crème "27" '},
    }
    assert decode_payloads(spark, *cases) == [
        NULL_ORDER | values for values in cases.values()
    ]


def test_decode_documents_accepts_object_or_array_of_objects(spark):
    documents = {
        "one": as_json(order("a")),
        "many": json.dumps(
            [
                {"order_id": "b"},
                1,
                None,
                '{"order_id": "text"}',
                [{}],
                {"order_id": "c"},
            ],
            indent=2,
        ),
        "cut": '[{"order_id": "d"}, {"order_id"',
        "empty": "[]",
        "blank": "",
        "absent": None,
    }
    files_df = make_dataframe(
        spark,
        ({"name": k, "content": v} for k, v in documents.items()),
        "name string, content string",
    )
    assert to_sorted_tuples(
        decode_documents(files_df), "name", "record_no", "order_id"
    ) == [
        ("many", 1, "b"),
        ("many", 2, "c"),
        ("one", 1, "a"),
    ]
    empty_documents_df = decode_documents(files_df, keep_empty=True).filter(
        "record_no IS NULL"
    )
    assert to_sorted_tuples(empty_documents_df, "name") == [
        ("absent",),
        ("blank",),
        ("cut",),
        ("empty",),
    ]


def test_parse_iso_timestamp_is_strict_and_uses_utc(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    input_df = make_dataframe(
        spark, ({"text": text} for text in expected), "text string"
    )
    assert (
        dict(to_sorted_tuples(input_df.withColumn("ts", parse_iso_timestamp("text"))))
        == expected
    )


def test_format_iso_timestamp_writes_six_fractional_digits_or_none(spark):
    timestamps = [
        at("02:30:00"),
        at("02:30:00.5"),
        at("02:30:00.000001"),
        datetime(1969, 12, 31, 23, 59, 59, 10),
    ]
    formatted_df = make_dataframe(
        spark, ({"ts": ts} for ts in timestamps), "ts timestamp"
    ).withColumn("text", format_iso_timestamp("ts"))
    assert dict(to_sorted_tuples(formatted_df)) == {
        ts: ts.isoformat() for ts in timestamps
    }


def test_whole_second_and_fractional_latency_differ_in_precision(spark):
    orders_df = make_stored_orders(
        spark,
        order("a", "08:00:00.9", "08:01:00.1"),
        order("b", "08:00:00", "08:02:00"),
        order("c", "08:00:00", "08:02:00.000001"),
        order("d", "08:00:30", "08:00:00"),
        order("e", None, "08:00:00"),
    )
    assert to_sorted_tuples(
        orders_df.select(
            "order_id", whole_second_latency(), fractional_latency(), is_measured_late()
        )
    ) == [
        ("a", 1.0, 59.2 / 60, False),
        ("b", 2.0, 2.0, False),
        ("c", 2.0, 120_000_001 / 60e6, True),
        ("d", -0.5, -0.5, False),
        ("e", None, None, None),
    ]


text_strategy = st.none() | st.text(max_size=8)
timestamp_strategy = st.none() | st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1)
).map(lambda ts: ts.replace(fold=0))
order_strategy = st.builds(
    order,
    text_strategy,
    timestamp_strategy,
    timestamp_strategy,
    product=text_strategy,
    city=text_strategy,
    amount=st.none() | st.floats(allow_nan=False, allow_infinity=False, min_value=0.01),
    is_late=st.none() | st.booleans(),
)


@settings(max_examples=5, deadline=None, database=None)
@given(orders=st.lists(order_strategy, min_size=40, max_size=40))
def test_encode_decode_round_trip_preserves_orders(spark, orders):
    stored_df = make_stored_orders(spark, *orders)
    decoded_df = decode_messages(encode_orders(stored_df))
    assert to_sorted_tuples(decoded_df, *stored_df.columns) == to_sorted_tuples(
        stored_df
    )


def test_encoded_payloads_are_compatible_with_python_json_parser(spark, any_data):
    rows = records(topic_encode_orders(spark, any_data))
    assert all(NULL_ORDER | json.loads(row.pop("payload")) == row for row in rows)

    def normalize_timestamps(row: dict) -> dict:
        return row | {
            text_col: row[ts_col] and row[ts_col].isoformat()
            for ts_col, text_col in TIME_TEXT_OF.items()
        }

    stored_rows = run_sql(any_data, "FROM raw_orders").to_pylist()
    assert sorted(map(repr, map(wire_fields, rows))) == sorted(
        repr(wire_fields(normalize_timestamps(row))) for row in stored_rows
    )
