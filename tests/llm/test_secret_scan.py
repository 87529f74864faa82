"""Test secret scanning against a Python regex reference. All credentials here are fake test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lateflow.llm import queries
from lateflow.llm.secret_scan import find_candidates, scan_secrets
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    make_text,
    read_table_rows,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
FUZZ_FRAGMENTS = [
    *"\"' :=\né🏙-KK",
    "token",
    "API_key",
    "Passwd",
    "secret=",
    "AKIA",
    "MADEUP42",
    "0123456789abcdef",
    "abc",
]


def make_fake_key(seed: int) -> str:
    return hashlib.sha1(bytes([seed])).hexdigest()


def reference_secret_spans(
    text: str | None, group: int = 1
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_python_regex_code_point_offsets(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(80))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        "token:secret: abcdefghij",
        f"🏙 {make_fake_key(1)}\n" * 5000 + make_text(1, 20_000),
        "a" * 100_000,
    ]
    rows = [
        *enumerate(texts),
        *[(None, f"token={make_fake_key(2)} {make_fake_key(3)}")] * 2,
        (0, make_fake_key(4)),
    ]
    scanned_df = scan_secrets(make_documents(spark, rows), "label", "doc_id")
    actual = [
        (
            row.doc_id,
            [
                (secret.kind, secret.start, secret.end)
                for secret in row.secrets
                if secret.kind in PATTERNS
            ],
        )
        for row in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )
    assert_extra_columns_unchanged(scanned_df)


def test_ownership_distinguishes_copied_examples_from_live_credentials(
    spark, either_size
):
    example_key = make_fake_key(1)
    single_owner_key = make_fake_key(2)
    shared_key = make_fake_key(3)
    opaque_token = "Zq7-madeUp_81xKpLw0vNc53TgHy"
    occurrences = [
        *((owner, "docs", example_key) for owner in ("ann", "bo", None, None)),
        *(
            ("ann", repository, single_owner_key)
            for repository in ("api", "web", "web", None)
        ),
        *((owner, "fork", shared_key) for owner in ("ann", "bo")),
        ("bo", "api", "password = your_password_here"),
        ("bo", "api", "password = abababababab"),
        ("bo", "api", opaque_token),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(occurrences)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, org string, repo string, text string"
    )
    secrets_df = scan_secrets(docs_df, "org", "repo").select(
        "text", F.inline("secrets")
    )
    assert {
        row.text: (row.owners, row.repositories, row.verdict)
        for row in secrets_df.collect()
    } == {
        example_key: (3, 3, "example"),
        single_owner_key: (1, 3, "live"),
        shared_key: (2, 2, "unclear"),
        "password = your_password_here": (1, 1, "example"),
        "password = abababababab": (1, 1, "unclear"),
        opaque_token: (1, 1, "live"),
    }


def test_empty_input_returns_no_rows_and_candidate_plan_has_no_python_udfs(
    spark, capsys
):
    assert scan_secrets(make_documents(spark, []), "label", "doc_id").collect() == []
    find_candidates(make_documents(spark, [(1, "text")]), "label", "doc_id").explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_query_reports_all_known_formats_and_owned_spans(spark, sample_data):
    rows_by_id = {
        row.doc_id: row for row in queries.found_secrets(spark, sample_data).collect()
    }
    for document in read_table_rows(sample_data, "documents"):
        row, spans = rows_by_id[document["doc_id"]], reference_secret_spans(
            document["text"], group=0
        )
        expected = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("owned:")
        ] == expected
    assert (
        sum(row.spans.count("owned:") for row in rows_by_id.values())
        == sum(row.n_owned for row in rows_by_id.values())
        > 0
    )


def test_query_assignment_span_covers_name_and_value(spark, tmp_path):
    text = f'🏙 Token = "{make_fake_key(1)}" secret=short apikey:AKIAMADEUP424242'
    rows = [(1, text, "ann"), (2, "AKIAMADEUP424242", "bo")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.found_secrets(spark, str(tmp_path)).where("doc_id = 1").first()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    assert (
        row.base_sha256
        == hashlib.sha256(
            b"assign:2:51,hex:11:51,assign:66:89,access:73:89"
        ).hexdigest()
    )
    assert row.spans == "assign:2:51,hex:11:51,owned:11:51,assign:66:89,access:73:89"
