"""Fuzz tests comparing decoding with Python's JSON parser. Inputs are synthetic and often deliberately malformed."""

import json
import random

from lateflow.operators.codec import decode_documents, decode_messages
from tests.builders import make_dataframe, make_messages
from tests.comparing import to_sorted_tuples

FIELDS = ("order_id", "amount", "is_late")
NAMES = [*FIELDS, *FIELDS, "Amount", "error", "values", "complete", ""]
VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-7",
        "12.5",
        "123456789012345678901234567890123456789012",
    ),
    *(
        '""',
        '"a"',
        '"12.5"',
        '"NaN"',
        '"Infinity"',
        '"true"',
        '"{}"',
        r'"\"],\\"',
        r'"é\n🏙"',
    ),
    *("[]", "{}", "[1,[2]]", '[{"amount":1}]', '{"amount":2}', '{"k":1,"k":2}'),
]
FUZZ_FRAGMENTS = [
    *"{}[],:\"'\\ \n\t\x0c",
    "//",
    "01",
    "NaN",
    "},{",
    "]}",
    ',"complete":true}',
    '],"complete":true}',
]


def some_object(rng: random.Random) -> str:
    members = (
        f'"{rng.choice(NAMES)}":{rng.choice(VALUES)}' for _ in range(rng.randrange(5))
    )
    return "{" + rng.choice([",", ",\n  "]).join(members) + "}"


def some_array(rng: random.Random) -> str:
    return (
        "["
        + ",".join(
            rng.choice([some_object(rng), rng.choice(VALUES)])
            for _ in range(rng.randrange(4))
        )
        + "]"
    )


def make_fuzzed_json(seed: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(4_000):
        text = rng.choice([some_object, some_array])(rng)
        offset = rng.choice(
            [0, len(text), *(i for i, char in enumerate(text) if char in ",:[]{}")]
        )
        texts.append(
            rng.choice(
                [
                    text,
                    text,
                    text[:offset],
                    text[:offset] + rng.choice(FUZZ_FRAGMENTS) + text[offset:],
                ]
            )
        )
    return texts


def parse_strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def has_values_of(found: tuple, order: dict) -> bool:
    order_id, amount, is_late = (order.get(name) for name in FIELDS)
    return (
        (
            found[0]
            if order_id is None or isinstance(order_id, str)
            else parse_strict_json(found[0] or "")
        )
        == order_id
        and found[1] == (float(amount) if type(amount) in (int, float) else None)
        and found[2] is (is_late if isinstance(is_late, bool) else None)
    )


def test_decode_messages_matches_strict_json_parser(spark):
    texts = make_fuzzed_json(1)
    actual = to_sorted_tuples(
        decode_messages(make_messages(spark, *texts)),
        "message_id",
        "is_object",
        *FIELDS,
    )
    mismatches = []
    for text, (_, is_object, *values) in zip(texts, actual, strict=True):
        order = parse_strict_json(text)
        if is_object != isinstance(order, dict) or not has_values_of(
            values, order if is_object else {}
        ):
            mismatches.append((text, is_object, values))
    assert mismatches == []


def test_decode_documents_matches_strict_json_parser(spark):
    texts = make_fuzzed_json(2)
    files_df = make_dataframe(
        spark,
        ({"n": n, "content": text} for n, text in enumerate(texts)),
        "n int, content string",
    )
    records_by_file = [[] for _ in texts]
    for n, _, *values in to_sorted_tuples(
        decode_documents(files_df), "n", "record_no", *FIELDS
    ):
        records_by_file[n].append(values)
    mismatches = []
    for text, records in zip(texts, records_by_file):
        document = parse_strict_json(text)
        orders = [
            item
            for item in (document if isinstance(document, list) else [document])
            if isinstance(item, dict)
        ]
        if len(records) != len(orders) or not all(map(has_values_of, records, orders)):
            mismatches.append((text, records))
    assert mismatches == []


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "10000000.0",
        "1.50",
        "12345678901234567890.5",
        "12345678901234567891.5",
        "1e999",
        "-0",
        "-2E+3",
        "17",
    ]
    objects = [
        f'{{"note": "\\"order_id\\": 1.0,", "amount": 1.50, "order_id" : {number}\n}}'
        for number in numbers
    ]
    array_df = make_dataframe(
        spark, [{"content": f"[{','.join(objects)}]"}], "content string"
    )
    for decoded_df in (
        decode_messages(make_messages(spark, *objects)),
        decode_documents(array_df),
    ):
        assert to_sorted_tuples(decoded_df, "order_id", "amount") == [
            (number, 1.5) for number in sorted(numbers)
        ]
    malformed_df = make_messages(
        spark,
        *(
            f'{{"order_id": {number}}}'
            for number in ("01.5", "1.", "1.5.5", "1e", "-01")
        ),
    )
    assert set(to_sorted_tuples(decode_messages(malformed_df), "is_object")) == {
        (False,)
    }
