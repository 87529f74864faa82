"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lateflow.llm import queries
from lateflow.llm.components import connected_components
from lateflow.llm.simhash import (
    build_chain_filter,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_segment_masks,
    find_spanning_edges,
)
from tests.builders import make_dataframe, session_settings
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    make_text,
    read_table_rows,
)

ALL_BITS = (1 << 64) - 1
LONG_TEXT = make_text(1, 20_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            "One",
            "one",
            "É b",
            "é b",
            "a b\tc",
            "A  B C",
            "a b c d",
            LONG_TEXT + " end",
            LONG_TEXT,
        ]
    ),
    (12, make_text(2, 99)),
    *[(20, make_text(3, 50))] * 3,
    (20, make_text(4, 50)),
    (None, make_text(2, 99)),
    (None, make_text(5, 50)),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(nodes, edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in groups[left]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return set(groups.values())


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fp for _, fp in doc_fingerprints]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in group and other_id is not None
                ),
                default=None,
            ),
        )
        for group in components(fingerprints, find_close_pairs(fingerprints, 3))
        for doc_id, fp in doc_fingerprints
        if fp in group
    ]


def test_chain_filter_accepts_all_close_pairs_and_rejects_random_pairs():
    def passes_filter(diff_bits: np.ndarray, start: int) -> np.ndarray:
        within_budget = (
            np.bitwise_count(diff_bits & masks[start]) <= budget
            for masks, budget in build_chain_filter(3)
        )
        return np.all(
            [
                diff_bits & np.uint64(build_segment_masks(4)[start] & ALL_BITS) == 0,
                *within_budget,
            ],
            axis=0,
        )

    close_diffs = np.array(
        [
            sum(1 << b for b in bits)
            for n in range(4)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    assert np.any(
        [passes_filter(close_diffs, start) for start in range(4)], axis=0
    ).all()
    assert not passes_filter(
        np.random.default_rng(0).integers(0, 1 << 48, 10_000).astype(np.uint64)
        << np.uint64(16),
        0,
    ).any()


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2048), (3, 60), (5, 2048), (0, 2048)]
)
def test_spanning_edges_match_all_pairs_connectivity_even_with_split_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(700)
    ]
    perturbed = (
        rng.choice([centres[0], rng.choice(centres)]) ^ mask for mask in flip_masks
    )
    fingerprints = {value - (1 << 63) for value in perturbed}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        fingerprints_df = make_dataframe(
            spark,
            ({"fingerprint": value} for value in fingerprints),
            "fingerprint long",
        )
        edges = find_spanning_edges(fingerprints_df, distance, bucket_size).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("final_links", [100_000, 20])
def test_connected_components_on_path_star_and_random_graphs(spark, final_links):
    rng = random.Random(1)
    edges = [
        *zip(range(300), range(1, 301)),
        *((-1, -n) for n in range(2, 200)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges_df = make_dataframe(
        spark,
        (dict(zip(("left", "right"), edge)) for edge in edges),
        "left long, right long",
    )
    labels = connected_components(edges_df, final_links).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({row.label for row in labels}) == len(
        components(nodes, edges)
    )
    assert components(nodes, labels) == components(nodes, edges)


def test_fingerprints_and_groups_match_brute_force_on_edge_case_rows(
    spark, as_if_large
):
    actual = find_near_duplicate_groups(make_documents(spark, ROWS)).collect()
    assert sort_rows(
        (doc_id, fp & ALL_BITS, min_id) for doc_id, fp, min_id in actual
    ) == sort_rows(reference_groups(ROWS))


def test_keeps_one_row_per_near_duplicate_group(spark):
    deduped_df = drop_near_duplicates(make_documents(spark, ROWS))
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip([0, 3, 5, 6, 7, 9, 10, 12, 20, 20, None])
    )
    assert_extra_columns_unchanged(deduped_df)
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_data, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_groups(rows)
    ]
    assert sort_rows(
        queries.near_duplicates(spark, sample_data).collect()
    ) == sort_rows(expected)
