"""Tests that decontamination detects exact and edited copies of benchmark items and keeps clean documents."""

import random

import numpy as np
import pytest

from lateflow.llm import queries
from lateflow.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    MatchingRules,
    drop_leaks,
    find_leaks,
    smith_waterman,
)
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    make_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    (1, make_text(1, 40)),
    (2, make_text(2, 16)),
    *[(3, make_text(2, 16))] * 2,
    (None, make_text(4, 30)),
    (5, None),
    (6, "ba be"),
]


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(passage, item) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_term in enumerate(item, 1):
        for j, passage_term in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (
                MATCH if passage_term == item_term else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(1)
    for _ in range(300):
        passage, item = (
            rng.integers(0, 4, rng.integers(0, length_limit))
            for length_limit in (30, 12)
        )
        score, start, end = smith_waterman(passage, item)
        assert (
            score
            == reference_alignment_score(passage, item)
            == reference_alignment_score(passage[start:end], item)
        )


def make_contaminated_rows() -> list[tuple]:
    edited_words = make_text(1, 40).split()
    edited_words[5::7] = ["changed"] * 5
    edited_words[21:23] = ["three", "new", "words"]
    return [
        (
            10,
            f"{make_text(10, 25_000)} {make_text(1, 40).upper().replace(' ', ', ')}. {make_text(11, 300)}",
        ),
        (11, f"{make_text(12, 7)} {' '.join(edited_words)}"),
        *[(12, make_text(2, 16))] * 2,
        (12, make_text(13, 50)),
        (None, make_text(4, 30)),
        (13, f"{make_text(14, 20)} {make_text(1, 5)} ba be {make_text(15, 20)}"),
        (14, None),
        (15, ""),
    ]


@pytest.mark.parametrize("seeds_per_scan", [10_000, 30])
def test_finds_exact_and_edited_copies_with_offsets(spark, seeds_per_scan):
    docs = make_documents(spark, make_contaminated_rows())
    items = make_benchmark(spark, BENCHMARK_ITEMS)
    leaks = find_leaks(docs, items, seeds_per_scan=seeds_per_scan).collect()
    assert sort_rows(leaks) == sort_rows(
        [
            (10, 1, 1.0, 25_000, 25_040),
            (11, 1, 0.725, 7, 48),
            (12, 2, 1.0, 0, 16),
            (12, 3, 1.0, 0, 16),
            (None, None, 1.0, 0, 30),
        ]
    )


def test_drop_leaks_keeps_only_clean_documents(spark, as_if_large):
    clean_docs = drop_leaks(
        make_documents(spark, make_contaminated_rows()),
        make_benchmark(spark, BENCHMARK_ITEMS),
    )
    expected = [make_contaminated_rows()[4], *make_contaminated_rows()[6:]]
    assert sort_rows(clean_docs.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_unchanged(clean_docs)


def test_ignores_shared_template_but_detects_frequently_leaked_item(spark):
    template = make_text(50, 20)
    items = [(n, f"{template} {make_text(n, 15)}") for n in range(5)]
    rows = [
        (
            n,
            f"{make_text(100 + n, 30)} {template} {make_text(0, 15) if n % 3 == 0 else ''}",
        )
        for n in range(90)
    ]
    random.Random(0).shuffle(rows)
    leaks = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        MatchingRules(template_items=3),
    )
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks.collect()) == [
        (n, 0) for n in range(0, 90, 3)
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            make_documents(spark, [(1, make_text(1, 40))]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_leaks_query_finds_all_exact_copies_in_sample(spark, sample_data):
    items = [
        (item["item_id"], " ".join(item["text"].split()))
        for item in read_table_rows(sample_data, "benchmark")
    ]
    texts = [
        (row["doc_id"], " ".join(row["text"].split()))
        for row in read_table_rows(sample_data, "documents")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    scores = {
        (leak.doc_id, leak.item_id): leak.score
        for leak in queries.benchmark_leaks(spark, sample_data).collect()
    }
    assert (
        expected
        and all(scores[pair] == 1 for pair in expected)
        and min(scores.values()) > 0.8
    )
