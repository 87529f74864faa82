"""A small synthetic dataset of edge cases; its corrupted text is deliberate.

Values are drawn from small pools, so ties, duplicates, nulls and boundary timestamps are common.
One hot order ID accounts for a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.builders import DAY, as_json, at, order, payload_bytes

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)

ORDER_IDS = [
    None,
    "",
    "A1",
    "a1",
    " a1",
    *(f"12345678-{n}" for n in range(4)),
    *(f"id{n}" for n in range(40)),
]
CITIES = [
    None,
    "",
    "  ",
    "Northby",
    "Northby",
    "Northby",
    " NORTHBY",
    "Évry",
    "évry ",
    "\U0001f3d9",
    "\uffee",
]
LATENCIES = [
    -MINUTE,
    -MICROSECOND,
    0 * MICROSECOND,
    MINUTE / 3,
    2 * MINUTE,
    2 * MINUTE + MICROSECOND,
    *(n * MINUTE for n in (4, 11, 2000)),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025",
    "2025-02-30T01:00:00",
    "2025-03-09T24:00:00",
    "2025-3-9",
    "2025-03-09T02:00",
]
NONCANONICAL_TIMESTAMPS = [
    " 2025-03-09 02:04:00 ",
    "2025-03-09",
    "2025-03-09T07:34:00.5+05:30",
    "2025-03-09T02:06:00Z",
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    '"text"',
    "{order_id: 1}",
    '{"order_id": "cut',
    '{"order_id": "x"} junk',
    "[]",
]
EDGE_CASE_OBJECTS = [
    "{}",
    '{"order_id": 17, "customer_id": 5, "amount": "12.5", "is_late": "true", "City": "x", "meta": {"a": [1]}}',
    '{"order_id": "first", "order_id": "id1", "amount": 1, "amount": "x", "is_late": 1, "is_late": true}',
    '\n {\n  "order_id": "id2",\n  "product": "say \\"{hi}\\" \\\\ \\u00e9",'
    '\n  "amount": 3, "tags": [], "city": null\n}\n',
]
EDGE_CASE_FILE_NAMES = [
    ".json",
    "_under.json",
    ".dot.json",
    "a b%20c:d*.json",
    "é.json",
]
IGNORED_FILE_NAMES = ["x.JSON", "x.json.tmp", "archived/x.json"]
INVALID_FILE_NAMES = ["sub//x.json", "./y.json", "../z.json"]
REPAIRABLE_VALUES = [
    *(
        {"amount": text}
        for text in ("-012.50", "7", "1.", ".5", "1e3", " 1", "1\n", "1.2.3", "+1", "١")
    ),
    *(
        {"event_time": time, "ingest_time": time}
        for time in (1741485600123, "1741485600123", 174148560012, " 1741485600123")
    ),
]
ALLOWED_VALUES = {
    "city": ["Northby", "northby", "Évry"],
    "product": ["Lamp"],
    "status": ["opened"],
}


def make_edge_case_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        minutes = choice([110, 110, 710, 1425]) + rng.randrange(25)
        return (
            DAY
            + timedelta(days=choice([0, 0, 0, 1, 3]), minutes=minutes)
            + choice([0, 0, 0, -1, 900_000]) * MICROSECOND
        )

    def random_order(extra_ids: str = "") -> dict:
        event_ts = random_timestamp()
        row = order(
            (
                "hot"
                if rng.random() < 1 / 3
                else choice([*ORDER_IDS, None, *extra_ids * 4])
            ),
            event_ts if rng.random() < 0.93 else None,
            event_ts + choice(LATENCIES) if rng.random() < 0.93 else None,
            customer_id=choice([None, "7", "7", "8", "09"]),
            product=choice([None, "Lamp", "lamp", 'Screen 27", \\ matte']),
            amount=choice([None, 0.0, -2.5, 10.25, 10.25, 1_000_000.75]),
            city=choice(CITIES),
            status=choice([None, "opened", "Opened", "voided"]),
            is_late=choice([None, True, True, False]),
        )
        return dict.fromkeys(row) if rng.random() < 0.02 else row

    def random_payload(extra_ids: str = "") -> dict:
        row = random_order(extra_ids) | choice(
            [{}, {}, {"channel": "kiosk"}, {"channel": 4}]
        )
        if rng.random() < 0.15:
            row[choice(["event_time", "ingest_time"])] = choice(
                INVALID_TIMESTAMPS + NONCANONICAL_TIMESTAMPS
            )
        return row

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def random_broker_ts(payload: dict | str | bytes | None) -> datetime:
        event_ts = payload["event_ts"] if isinstance(payload, dict) else None
        return (
            event_ts + choice([0, 0, 5, 20]) * MINUTE
            if event_ts and event_ts < at("00:00", 2)
            else at("02:00", choice([0, 1]))
        )

    payloads = [
        *(random_payload("uv") for _ in range(240)),
        *INVALID_PAYLOADS,
        *EDGE_CASE_OBJECTS,
        b'{"order_id": "\xff"}',
        "[{}]",
    ]
    payloads = [
        p
        for p in payloads
        if not (
            isinstance(p, dict) and p["event_ts"] and p["event_ts"] > at("00:00", 3)
        )
    ]
    contents = [
        *(
            as_json(*(random_payload("uwxyz") for _ in range(choice([1, 1, 2, 7]))))
            for _ in range(70)
        ),
        *INVALID_PAYLOADS,
        *EDGE_CASE_OBJECTS,
        f'[1, null, "{{}}", "\\u007b}}", [{EDGE_CASE_OBJECTS[1]}], {EDGE_CASE_OBJECTS[1]}, {{}}]',
        f'[{EDGE_CASE_OBJECTS[1]}, {{"order_id": "cut',
        "[1, 2]",
    ]
    file_names = (
        EDGE_CASE_FILE_NAMES
        + IGNORED_FILE_NAMES
        + [f"late_{n}.json" for n in range(len(contents))]
    )
    runs = [(n, random_timestamp()) for n in range(1, 40)]
    inputs = {
        "raw_orders": with_duplicates([random_order() for _ in range(400)]),
        "late_orders": [
            row | {"record_id": -n, "run_id": choice([1, 2, 3, 5, 8, 99])}
            for n, row in enumerate(
                with_duplicates([random_order("pqrst") for _ in range(120)])
            )
        ],
        "legacy_orders": [
            random_payload() | {"customer_id": choice([None, 7]), "channel": "app"}
            for _ in range(60)
        ],
        "order_messages": [
            {
                "message_id": n * 7919 % 1009,
                "partition_no": choice([0, 0, 3]),
                "broker_ts": random_broker_ts(p),
                "payload": payload_bytes(p),
            }
            for n, p in enumerate(with_duplicates(payloads))
        ],
        "landing_files": [
            {"file_path": name, "modified_ts": random_timestamp(), "content": content}
            for name, content in zip(file_names, contents)
        ],
        "backfill_runs": [
            {
                "run_id": run_id,
                "scheduled_ts": started_ts,
                "started_ts": started_ts,
                "finished_ts": choice(
                    [None, started_ts, started_ts + MINUTE, started_ts + 12 * MINUTE]
                ),
                "attempts": 2 if run_id % 4 == 1 else 1,
                "outcome": choice(["success", "success", "Success", "failed", None]),
            }
            for run_id, started_ts in runs
        ],
        "allowed_values": [
            {"field_name": field, "allowed_value": value}
            for field, values in ALLOWED_VALUES.items()
            for value in values
        ],
    }
    archived = [
        *(
            as_json(*(random_payload("mn") for _ in range(size)))
            for size in (1, 9, 30, 30)
        ),
        *INVALID_PAYLOADS,
    ]
    inputs["landing_files"] += [
        {
            "file_path": f"archived/{'old/' * (n % 2)}{n}.json",
            "modified_ts": DAY,
            "content": content,
        }
        for n, content in enumerate(archived)
    ] + [
        {"file_path": name, "modified_ts": DAY, "content": "{}"}
        for name in INVALID_FILE_NAMES
    ]
    repairable = [order("r") | overrides for overrides in REPAIRABLE_VALUES]
    mixed_array = f'[1, "{{}}", [{{}}], {as_json(order("s"))}]'
    inputs["order_messages"] += [
        {
            "message_id": -n,
            "partition_no": 0,
            "broker_ts": at("02:00"),
            "payload": payload_bytes(payload),
        }
        for n, payload in enumerate([*repairable, as_json(*repairable), mixed_array], 1)
    ]
    return inputs
