"""Test the text helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lateflow.llm.arrays import RollingHasher, sliding_windows
from lateflow.llm.words import (
    BLOCK_ROWS,
    iter_block_slices,
    hash_terms,
    split_words,
    utf8_bytes,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aB.é\0🏙", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_and_utf8_bytes_handle_sliced_batch(texts):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    assert split_words(batch).to_pylist() == list(map(words_of, texts))
    data, bounds = utf8_bytes(batch)
    assert [
        data[start:end].tobytes().decode() for start, end in zip(bounds, bounds[1:])
    ] == [t or "" for t in texts]


def test_hash_terms_ignores_case_and_punctuation():
    first, second, punctuation_only = hash_terms(
        pa.array(["“Élan” isn't—2 words.", "élan ISN T 2 words", "?!"])
    ).to_pylist()
    assert first == second and len(set(first)) == 5 and punctuation_only == []


def test_blocks_cover_all_rows_within_byte_and_row_limits():
    texts = pa.array(["x" * 50_000, None, *["y" * 900] * 100, *[""] * 10_000])
    blocks = [texts[block_slice] for block_slice in iter_block_slices(texts, 8192)]
    assert pa.concat_arrays(blocks).equals(texts)
    assert all(
        len(block) <= BLOCK_ROWS
        and len("".join(filter(None, block.to_pylist()[:-1]))) < 8192
        for block in blocks
    )


def test_rolling_hashes_match_iff_windows_are_equal():
    symbols = np.random.default_rng(0).integers(1, 4, 300).astype(np.uint64)
    rows, starts = sliding_windows(np.array([0, 100, 102, 102, 300]), 5)
    assert rows.tolist() == [0] * 96 + [3] * 194 and starts.tolist() == [
        *range(96),
        *range(102, 296),
    ]
    windows = [tuple(symbols[start : start + 5]) for start in starts]
    hashes = RollingHasher(symbols).hash(starts, 5).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
