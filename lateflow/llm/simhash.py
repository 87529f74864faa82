"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, VLDB 2018).

The 64 bits of a fingerprint form a ring of m = d + 1 segments. If two fingerprints differ in at most d
bits, there is a segment from which every chain of l consecutive segments differs in at most l * d / m bits.
The chain of length 1 must match exactly, so it serves as the bucket key. Longer chains then prune
the candidate pairs in a bucket before their full Hamming distance is computed, with no false negatives.

Fingerprints are deduplicated first, oversized buckets are split, and each task emits only a spanning
forest of the edges it finds. This bounds the work per fingerprint regardless of group size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.arrays import get_row_bounds, mark_run_starts, sliding_windows
from lateflow.llm.components import connected_components, union_sets
from lateflow.llm.documents import (
    KEY,
    select_with_key,
    filter_by_keys,
    original_id,
    temp_column_name,
    text_or_empty,
)
from lateflow.llm.words import map_blocks, split_words
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize

SEED = 42

_BITS = 64
_BUCKET_KEY = ("start", "mask", "bits")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_HASH_CHUNK_SIZE = 1 << 20


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Shingles are ``shingle_words`` consecutive words joined by spaces, with A-Z lowercased and duplicates kept;
    a shorter text is a single shingle. A bit is set if it is set in the XXH64 of more than half of the shingles.
    Null text or text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return map_blocks(
            partial(_compute_fingerprints, shingle_words), texts, _HASH_CHUNK_SIZE
        )

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their :func:`simhash` differs in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the connected component, and is null only if all of its ids are null. Null and
    empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, extra columns
    are ignored, and empty input produces empty output. ``bucket_size`` does not affect the result.
    """
    members = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    return members.select(
        original_id().alias("doc_id"),
        "fingerprint",
        original_id("first.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last. If several rows share that id and the same text, only one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    duplicate_keys = materialize(
        members.filter("has_company")
        .groupBy(*KEY, (F.struct(*KEY) == F.col("first")).alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    hash_col = temp_column_name()
    exact_duplicates = filter_by_keys(
        docs, duplicate_keys.filter("is_first"), "left_semi"
    ).withColumn(hash_col, F.xxhash64(text_or_empty()))
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    return unique_docs.union(
        exact_duplicates.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return edges ``(left, right)`` spanning the components formed by distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    bucketed = _assign_buckets(
        fingerprints, max_distance + 1, max(bucket_size, 1 << max_distance)
    )
    sorted_buckets = bucketed.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY
    )
    return sorted_buckets.mapInArrow(
        partial(_link_buckets, max_distance), "left long, right long"
    )


def build_segment_masks(num_segments: int, excluded_mask: int = 0) -> list[int]:
    """Build signed masks that split the bits outside ``excluded_mask`` into consecutive segments of near-equal width."""
    free_bits = np.array(
        [1 << bit for bit in range(_BITS) if not excluded_mask >> bit & 1], np.uint64
    ).view(np.int64)
    return [int(segment.sum()) for segment in np.array_split(free_bits, num_segments)]


def build_chain_filter(max_distance: int) -> list[tuple[np.ndarray, int]]:
    """Return the masks, indexed by start segment, and Hamming threshold for each chain length from 2 to ``max_distance``."""
    ring = build_segment_masks(max_distance + 1)
    chains = np.array(
        [list(accumulate(ring[i:] + ring[:i])) for i in range(len(ring))], np.int64
    ).view(np.uint64)
    return [
        (chains[:, length - 1].copy(), length * max_distance // len(ring))
        for length in range(2, len(ring))
    ]


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, its group's smallest key (``first``), and whether the group has other rows."""
    fingerprinted = materialize(
        select_with_key(docs).select(
            *KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = materialize(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
        )
    )
    labels = connected_components(edges).toDF("fingerprint", "label")
    duplicates = materialize(
        distinct_fingerprints.join(labels, "fingerprint", "left")
        .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    min_keys = duplicates.groupBy("label").agg(F.min("first").alias("first"))
    groups = materialize(
        lookup_join(duplicates.drop("first"), min_keys, ["label"], "inner").drop(
            "label"
        )
    )
    return lookup_join(fingerprinted, groups, ["fingerprint"]).withColumns(
        {
            "has_company": F.col("first").isNotNull(),
            "first": F.coalesce("first", F.struct(*KEY)),
        }
    )


def _assign_buckets(
    fingerprints: DataFrame, num_segments: int, bucket_size: int
) -> DataFrame:
    """Return one row per fingerprint and bucket, keyed by chain ``start``, ``mask`` and the masked ``bits``.

    The members of an oversized bucket differ only outside its mask. Those bits form a smaller ring in which
    near duplicates again match on a segment, so the bucket is split into one bucket per segment and value.
    """

    def to_mask_array(values: list[int]) -> Column:
        return F.array(*(F.lit(value).cast("long") for value in values))

    rows = fingerprints.select(
        "fingerprint",
        F.posexplode(to_mask_array(build_segment_masks(num_segments))).alias(
            "start", "mask"
        ),
    )
    final_buckets = []
    while True:
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized_buckets = materialize(
            rows.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > bucket_size)
        )
        child_masks = {
            row.mask: [
                row.mask | segment
                for segment in build_segment_masks(num_segments, row.mask)
            ]
            for row in oversized_buckets.select("mask").distinct().collect()
        }
        if not child_masks:
            return reduce(DataFrame.unionByName, final_buckets, rows)
        with_counts = materialize(lookup_join(rows, oversized_buckets, _BUCKET_KEY))
        final_buckets.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        child_masks_col = F.map_from_arrays(
            to_mask_array(list(child_masks)),
            F.array(*map(to_mask_array, child_masks.values())),
        )[F.col("mask")]
        rows_to_split = with_counts.filter(F.col("count").isNotNull())
        rows = rows_to_split.select(
            "fingerprint", "start", F.explode(child_masks_col).alias("mask")
        )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chains = build_chain_filter(max_distance)
    for rows, is_bucket_start in _rebatch_by_bucket(batches):
        signed_fingerprints = rows["fingerprint"].to_numpy()
        starts = rows["start"].to_numpy()
        fingerprints = signed_fingerprints.view(np.uint64)
        is_boundary = np.append(is_bucket_start, True)
        roots = np.arange(len(rows))
        left = np.arange(len(rows))
        offset = 1
        while len(left := left[~is_boundary[left + offset]]):
            candidates = left
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            for chain_masks, threshold in chains:
                within_threshold = np.flatnonzero(
                    np.bitwise_count(diff_bits & chain_masks[starts[candidates]])
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
            union_sets(roots, matches, matches + offset)
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        yield pa.record_batch(
            {
                "left": signed_fingerprints[roots[non_roots]],
                "right": signed_fingerprints[non_roots],
            }
        )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to bucket boundaries and flag the first row of each bucket."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        is_bucket_start = np.any(
            [mark_run_starts(rows[name].to_numpy()) for name in _BUCKET_KEY], axis=0
        )
        last_start = np.flatnonzero(is_bucket_start)[-1]
        pending = [rows[last_start:]]
        yield rows[:last_start], is_bucket_start[:last_start]
    for rows in pending:
        yield rows, np.arange(len(rows)) == 0


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    bounds = get_row_bounds(words)
    rows, starts = sliding_windows(bounds, shingle_words)
    num_windows = max(0, len(words.values) - shingle_words + 1)
    shingles = pc.binary_join_element_wise(
        *(words.values[i : i + num_windows] for i in range(shingle_words)), " "
    )
    short_rows = np.flatnonzero(
        (np.diff(bounds) > 0) & (np.diff(bounds) < shingle_words)
    )
    hashes = np.append(
        _xxh64(shingles)[starts], _xxh64(pc.binary_join(words.take(short_rows), " "))
    )
    rows = np.append(rows, short_rows)

    # Building a histogram of each hash byte per text is much cheaper than counting 64 individual bits.
    bin_offsets = rows * 256
    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    is_set = 2 * bit_counts > np.bincount(rows, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _xxh64(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), np.uint64, len(encoded)
    )
