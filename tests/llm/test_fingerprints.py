"""Tests for locally consistent parsing and fingerprint-based similarity estimates."""

import pyarrow as pa
import pytest

from lateflow.llm.fingerprints import (
    estimate_jaccard_similarity,
    parse_phrases,
    with_fingerprints,
)
from tests.llm.corpus import assert_extra_columns_unchanged, make_documents, make_text

EDGE_CASE_TEXTS = [
    "",
    "a",
    "aa",
    "ab",
    "\0",
    "\0\0",
    "a" * 5000,
    "a" * 5001,
    "ab" * 3000,
    "é🏙",
    make_text(1, 40_000),
]


def get_parse_levels(texts: list[str], row: int = 0) -> list[list[int]]:
    return [
        hashes[offsets[i] : offsets[i + 1]].tolist()
        for rows, hashes, offsets in parse_phrases(pa.array(texts))
        for i in (rows == row).nonzero()[0]
    ]


def test_phrase_count_at_least_halves_per_level_down_to_one():
    for text in EDGE_CASE_TEXTS[1:]:
        sizes = [len(text.encode()), *map(len, get_parse_levels([text]))]
        assert sizes[-1] == 1 and all(
            next_size <= max(1, size // 2) for size, next_size in zip(sizes, sizes[1:])
        )


def test_parsing_is_independent_of_other_texts_in_batch():
    assert all(
        get_parse_levels(EDGE_CASE_TEXTS, row) == get_parse_levels([text])
        for row, text in enumerate(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("offset", [1, 2, 3, 7, 100])
def test_interior_phrases_are_preserved_at_any_offset(offset):
    passage = make_text(2, 3000)
    for standalone, embedded in zip(
        get_parse_levels([passage]),
        get_parse_levels([make_text(3, 50)[:offset] + passage + make_text(4, 9)]),
    ):
        assert set(standalone[6:-3]) <= set(embedded)


def test_only_equal_texts_have_equal_fingerprints(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)]
    fingerprinted = with_fingerprints(make_documents(spark, rows), {"print": "text"})
    actual = [(row.text or "", row.print) for row in fingerprinted.collect()]
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {fingerprint for _, fingerprint in actual}
    ) == len(EDGE_CASE_TEXTS)
    assert_extra_columns_unchanged(fingerprinted)
    assert (
        with_fingerprints(make_documents(spark, []), {"fingerprint": "text"}).collect()
        == []
    )


def test_similarity_estimate_approximates_exact_jaccard(spark):
    def get_phrases(text: str) -> set[int]:
        return {
            phrase_hash
            for level in get_parse_levels([text])[1:]
            for phrase_hash in level
        }

    text = make_text(5, 2000)
    variants = [
        make_text(6, 2000)[:prefix_length] + text[prefix_length:]
        for prefix_length in (0, 500, 4000, 9000, 20_000)
    ]
    rows = [
        *((text, variant) for variant in variants),
        (None, ""),
        ("a", "a"),
        ("a", ""),
    ]
    pairs = spark.createDataFrame(rows, "a string, b string")
    fingerprinted = with_fingerprints(pairs, {"x": "a", "y": "b"}, slots=256)
    estimated = [
        row[0]
        for row in fingerprinted.select(estimate_jaccard_similarity("x", "y")).collect()
    ]
    exact = [
        len(get_phrases(text) & get_phrases(variant))
        / len(get_phrases(text) | get_phrases(variant))
        for variant in variants
    ]
    assert (
        estimated[:5] == pytest.approx(exact, abs=0.1)
        and estimated[0] == 1
        and estimated[5:] == [1, 1, 0]
    )
