"""Test substring deduplication against a brute-force sliding-window reference, and check prefix groups for skew."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lateflow.llm import queries
from lateflow.llm.arrays import RollingHasher, get_row_bounds, sliding_windows
from lateflow.llm.documents import select_with_key
from lateflow.llm.expected import REMOVED_REPEATS_SQL
from lateflow.llm.substring_dedup import find_repeats, remove_repeats
from lateflow.llm.suffix_trees import partition_by_prefix
from lateflow.llm.words import hash_words, split_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    Rows,
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    query_documents,
    make_text,
    words_of,
)


def reference_dedup(rows: Rows, width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            [w for i, w in enumerate(words) if i not in removed],
        )
    return [results[row] for row in rows]


def reference_duplicate_sources(rows: Rows, width: int) -> list[tuple]:
    first_seen, repeats = {}, []
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, continuation = words_of(row[1]), None
        for start in range(len(words) - width + 1):
            source, source_start = first_seen.setdefault(
                tuple(words[start : start + width]), (row, start)
            )
            if (source, source_start) == (row, start):
                continuation = None
                continue
            if (source, source_start) != continuation:
                repeats.append([row[0], start, None, source[0], source_start])
            repeats[-1][2], continuation = start + width, (source, source_start + 1)
    return repeats


def make_edge_case_rows() -> Rows:
    rng = random.Random(5)
    hot_phrase = make_text(0, 12)
    texts = [
        " ".join(rng.choices(["a", "b", "A", "é\xa0"], k=rng.randrange(30)))
        for _ in range(60)
    ]
    texts += [
        f"{make_text(n, n)}\n{hot_phrase}\t{make_text(-n, 3)}" for n in range(1, 40)
    ]
    texts += [
        None,
        "",
        " \r\n",
        "x " * 500,
        make_text(99, 30_000),
        make_text(99, 30_000)[999:],
    ]
    rng.shuffle(texts)
    duplicate_row = (-500, f"{make_text(77, 9)} {make_text(77, 9)}")
    return [
        *enumerate(texts, -50),
        duplicate_row,
        duplicate_row,
        (-500, make_text(78, 30)),
        (None, hot_phrase),
    ]


@pytest.mark.parametrize(
    ("width", "group_suffixes", "passes"),
    [(5, 1_000_000, 1), (5, 1500, 2), (1, 5000, 1)],
)
def test_matches_brute_force_regardless_of_suffix_tree_partitioning(
    spark, width, group_suffixes, passes
):
    deduped_df = remove_repeats(
        make_documents(spark, make_edge_case_rows()), width, group_suffixes, passes
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_dedup(make_edge_case_rows(), width))


@pytest.mark.parametrize("group_suffixes", [1_000_000, 1500])
def test_maps_repeats_to_first_occurrence_with_many_duplicates(
    spark, either_size, group_suffixes
):
    rows = [*make_edge_case_rows(), *((1000 + n, make_text(7, 9)) for n in range(300))]
    actual = find_repeats(make_documents(spark, rows), 5, group_suffixes).collect()
    assert sort_rows(actual) == sort_rows(reference_duplicate_sources(rows, 5))


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(make_documents(spark, [])).collect() == []


def test_reports_maximal_spans_and_preserves_whitespace(spark):
    deduped_df = remove_repeats(
        make_documents(
            spark, [(1, "a b c d e"), (2, " new\n\na b\tc d e old\n b c d")]
        ),
        3,
    )
    row = deduped_df.filter("doc_id = 2").first()
    assert (row.text, list(map(tuple, row.removed))) == (
        " new\n\nold\n ",
        [(1, 6), (7, 10)],
    )
    assert_extra_columns_unchanged(deduped_df)
    assert remove_repeats(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("most_crowded", [1000, 1])
def test_prefix_groups_are_balanced_on_skewed_text(spark, most_crowded):
    texts = [make_text(n, 150).replace(" ", " of the ") for n in range(100)]
    partitioner = partition_by_prefix(
        select_with_key(make_documents(spark, enumerate(texts))), 20, 2000, most_crowded
    )
    words = split_words(pa.array(texts))
    groups, _ = partitioner.assign(
        RollingHasher(hash_words(words.values)),
        sliding_windows(get_row_bounds(words), 20)[1],
    )
    assert (
        len(partitioner.crowded) <= most_crowded
        and np.bincount(groups).max() < 1.3 * 2000
    )


def test_query_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        queries.removed_repeats(spark, sample_data),
        query_documents(sample_data, REMOVED_REPEATS_SQL),
    )
