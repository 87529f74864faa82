"""Document fingerprints based on locally consistent parsing.

A text is split into short phrases, each phrase is hashed, and the sequence of hashes is split again until
a single root hash remains. Deterministic coin tossing (Cole and Vishkin, 1986; Sahinalp and Vishkin, 1994)
chooses each boundary from a few neighbouring symbols only. Apart from its edges, a passage therefore parses
into the same phrases at any position, and texts share phrase hashes to the extent that they share passages.

A fingerprint is a hex string: the 64-bit root hash followed by a one-permutation MinHash of the phrase
hashes. Rows are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.arrays import (
    RollingHasher,
    get_row_indices,
    mark_run_starts,
    prefix_sums,
)
from lateflow.llm.documents import temp_column_name
from lateflow.llm.words import iter_block_slices, map_blocks, utf8_bytes

# Four rounds reduce 64-bit symbols to six distinct labels.
_COIN_TOSS_ROUNDS = 4
_ROOT_DIGITS = 16
_EMPTY_SLOT = "ffff"
_PARSE_CHUNK_SIZE = 128 << 10


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], slots: int = 64, min_level: int = 2
) -> DataFrame:
    """Add fingerprint columns to ``df``. ``columns`` maps each output column to its input text column.

    The MinHash uses phrases at ``min_level`` and above. Phrases are about three bytes long at level 1 and
    triple with each level. Equal texts have equal fingerprints, and null is treated as the empty string.
    All rows are preserved, including duplicates, and existing columns with an output name are overwritten.
    """
    sketch_fn = partial(_compute_sketches, slots=slots, min_level=min_level)

    @F.arrow_udf("array<string>")
    def fingerprint_udf(*texts: pa.Array) -> pa.Array:
        def fingerprint_block(block: slice) -> pa.Array:
            encoded = (
                pa.concat_arrays([column[block] for column in texts])
                .fill_null("")
                .dictionary_encode()
            )
            row_major_indices = (
                encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
            )
            fingerprints = map_blocks(
                sketch_fn, encoded.dictionary, _PARSE_CHUNK_SIZE
            ).take(row_major_indices)
            return pa.FixedSizeListArray.from_arrays(fingerprints, len(texts)).cast(
                pa.list_(pa.string())
            )

        return pa.concat_arrays(
            [fingerprint_block(block) for block in iter_block_slices(texts[0])]
        )

    temp_col = temp_column_name()
    fingerprinted_df = df.withColumn(
        temp_col,
        fingerprint_udf(*(F.col(name).cast("string") for name in columns.values())),
    )
    return fingerprinted_df.withColumns(
        {name: F.col(temp_col)[i] for i, name in enumerate(columns)}
    ).drop(temp_col)


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets. Two empty texts score 1."""

    def extract_slots(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(
            F.substr(fingerprint, F.lit(_ROOT_DIGITS + 1)),
            F.lit("." * len(_EMPTY_SLOT)),
            0,
        )

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return F.when(left_slot != right_slot, False).when(
            left_slot != _EMPTY_SLOT, True
        )

    def update_counts(counts: Column, is_match: Column) -> Column:
        return F.array(counts[0] + is_match.cast("int"), counts[1] + 1)

    def to_ratio(counts: Column) -> Column:
        return F.when(counts[1] > 0, counts[0] / counts[1]).otherwise(1.0)

    return F.aggregate(
        F.array_compact(
            F.zip_with(extract_slots(left), extract_slots(right), compare_slots)
        ),
        F.lit([0, 0]),
        update_counts,
        to_ratio,
    )


def parse_phrases(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, phrase hashes and row bounds of the texts that reach each level, starting at 1."""
    data, bounds = utf8_bytes(texts)
    symbols = data + np.uint8(1)
    rows = np.flatnonzero(np.diff(bounds))
    lengths = np.diff(bounds)
    bounds = prefix_sums(lengths[rows])
    while len(rows):
        phrase_starts = _find_phrase_starts(symbols, bounds[:-1])
        symbols = RollingHasher(symbols).hash(
            phrase_starts, np.diff(phrase_starts, append=len(symbols))
        )
        bounds = np.searchsorted(phrase_starts, bounds)
        yield rows, symbols, bounds
        lengths = np.diff(bounds)
        if not (is_active := lengths > 1).all():
            rows = rows[is_active]
            symbols = symbols[np.repeat(is_active, lengths)]
            bounds = prefix_sums(lengths[is_active])


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase offsets: text starts and local maxima of the labels. Runs of one symbol are never split."""
    is_run_start = mark_run_starts(symbols)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    first_runs = np.searchsorted(run_starts, text_starts)
    labels = symbols[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _relabel_by_coin_tossing(labels, first_runs)
    is_phrase_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Never split at a text's second or last run: this avoids singleton phrases and keeps texts independent.
    is_phrase_start[(first_runs + 1) % len(run_starts)] = is_phrase_start[
        first_runs - 1
    ] = False
    is_phrase_start[first_runs] = True
    return run_starts[np.flatnonzero(is_phrase_start)]


def _relabel_by_coin_tossing(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the left neighbour. Neighbours stay distinct."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _compute_sketches(texts: pa.Array, slots: int, min_level: int) -> pa.Array:
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * slots, np.iinfo(np.uint64).max)

    def update_min_hashes(rows: np.ndarray, hashes: np.ndarray) -> None:
        slot_indices = ((hashes >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
        np.minimum.at(min_hashes, rows * slots + slot_indices.view(np.int64), hashes)

    for level, (rows, hashes, bounds) in enumerate(parse_phrases(texts), start=1):
        root_hashes[rows] = hashes[bounds[:-1]]
        if level >= min_level:
            update_min_hashes(rows[get_row_indices(bounds)], hashes)
    update_min_hashes(np.flatnonzero(root_hashes), root_hashes[root_hashes != 0])
    parts = root_hashes.astype(">u8")[:, None], min_hashes.astype(">u2").reshape(
        -1, slots
    )
    sketch_bytes = np.hstack([part.view(np.uint8) for part in parts])
    return pa.array([row.tobytes().hex() for row in sketch_bytes], pa.string())
