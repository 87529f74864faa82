"""Language identification with a string kernel.

Uses the blended-spectrum presence kernel (Ionescu et al., EMNLP 2014): the number of byte n-grams of
length up to four that two texts share, divided by the geometric mean of their distinct n-gram counts.
A one-versus-rest kernel ridge regression is fitted per language. With the Nyström approximation, each
regression is a weighted sum of kernel values against a small set of landmark texts.

A batch is scored as presence x landmarks' x coefficients. The product of the last two factors is
precomputed at fit time, so inference needs one sparse matrix product per batch and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.arrays import to_list_array, mark_run_starts
from lateflow.llm.documents import text_or_empty, with_struct_fields
from lateflow.llm.words import BLOCK_ROWS, iter_block_slices, map_blocks, utf8_bytes
from lateflow.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# The row index within a block and the n-gram bucket are packed into one 32-bit sort key.
_MAX_HASH_BITS = 32 - (BLOCK_ROWS - 1).bit_length()
_SCORED_AT_ONCE = 64 << 10
_LONGEST_STRETCH = 256 << 10
_TRAINING_TASKS = 16
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per n-gram bucket and one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    hash_bits: int


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.01,
    hash_bits: int = 18,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_size`` rows, roughly balanced across languages.

    ``doc_id`` is used only for sampling. Rows with a null language or no letters are ignored; if none
    remain, the model has no languages. Texts are not truncated. N-grams are hashed into 2 ^ ``hash_bits``
    buckets, which together with ``landmarks`` bounds the amount of data collected or broadcast.
    """
    if not 1 <= hash_bits <= _MAX_HASH_BITS:
        raise ValueError(f"hash_bits must be from 1 to {_MAX_HASH_BITS}")
    sample_df = materialize(
        _draw_balanced_sample(labelled_df, sample_size).repartition(_TRAINING_TASKS)
    )
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((1 << hash_bits, 0), np.float32), hash_bits)

    @F.arrow_udf("array<int>")
    def hash_ngrams_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: to_list_array(*build_presence_matrix(block, hash_bits)),
            texts,
            _SCORED_AT_ONCE,
        )

    landmark_buckets = (
        sample_df.orderBy("priority")
        .limit(landmarks)
        .select(hash_ngrams_udf("text"))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    landmark_bitmap = np.zeros(
        (1 << hash_bits, -(-len(landmark_buckets) // 8)), np.uint8
    )
    for i, buckets in enumerate(landmark_buckets):
        landmark_bitmap[buckets, i // 8] |= 0x80 >> i % 8
    norms = np.sqrt([len(buckets) for buckets in landmark_buckets])

    landmarks_bc = labelled_df.sparkSession.sparkContext.broadcast(
        (landmark_bitmap, norms)
    )
    partial_sums_df = sample_df.coalesce(_TRAINING_TASKS).mapInArrow(
        partial(_accumulate_normal_equations, landmarks_bc, languages, hash_bits),
        "sums binary",
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmark_buckets), -1)
        for row in partial_sums_df.collect()
    )
    landmarks_bc.unpersist()
    gram_matrix, rhs = np.hsplit(sums, [len(landmark_buckets)])
    landmark_kernel = np.array(
        [
            _compute_kernel_row(landmark_bitmap, norms, buckets)
            for buckets in landmark_buckets
        ]
    )
    # Landmarks may contain duplicates, so the system can be singular.
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * landmark_kernel, rhs, rcond=1e-12
    )[0]
    weights = np.zeros((1 << hash_bits, len(languages)), np.float32)
    for buckets, norm, row in zip(landmark_buckets, norms, coefficients):
        weights[buckets] += row / norm
    return LanguageModel(languages, weights, hash_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the highest regression output clipped to [0, 1], to ``docs``.

    Only ``text`` is read, without truncation. Null texts and texts with no letters get ``und`` and a score
    of 0, as do all texts if the model has no languages. Ties go to the language that sorts first. All rows
    are preserved, including duplicates, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    labels = [*model.languages, UNDETERMINED]
    hash_bits = model.hash_bits

    def predict_block(texts: pa.Array) -> pa.Array:
        buckets, bounds = build_presence_matrix(texts, hash_bits)
        raw_scores = (
            np.add.reduceat(weights_bc.value.take(buckets, axis=0), bounds[:-1])
            / np.sqrt(np.diff(bounds))[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.column_stack(
            [raw_scores, np.where(has_letter, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = np.minimum(raw_scores.max(axis=1, initial=0), 1) * has_letter
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_indices), scores], ["lang_pred", "score"]
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(predict_block, texts, _SCORED_AT_ONCE)

    return with_struct_fields(docs, predict_udf(text_or_empty()))


def build_presence_matrix(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a block's sparse presence matrix, returned as each text's distinct n-gram buckets and the row bounds.

    Texts are lowercased and padded with spaces, so the first and last words are treated like any other.
    """
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    row_keys = np.arange(len(texts), dtype=np.uint32) << hash_bits
    keys = np.empty(0, np.uint32)
    # Process very long texts in overlapping chunks to avoid holding all their n-grams in memory.
    for start in range(0, len(data), _LONGEST_STRETCH):
        chunk = data[start : start + _LONGEST_STRETCH + _MAX_NGRAM_LENGTH - 1]
        lengths = np.diff(np.clip(bounds - start, 0, len(chunk)))
        keys = np.append(
            keys,
            np.repeat(row_keys, lengths)
            | _hash_ngrams_to_buckets(chunk, lengths[lengths > 0], hash_bits),
        )
        keys.sort()
        keys = keys[np.flatnonzero(mark_run_starts(keys))]
    return (keys & ((1 << hash_bits) - 1)).view(np.int32), np.append(
        np.searchsorted(keys, row_keys), len(keys)
    )


def _hash_ngrams_to_buckets(
    data: np.ndarray, text_lengths: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Return the bucket of the n-gram starting at each byte, with one row per n-gram length."""
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.uint32)
    ngrams = np.zeros(len(data), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | np.roll(data, -offset)
        buckets[offset] = (ngrams * np.uint32(0x9E3779B1)) >> (32 - hash_bits)
        # Replace n-grams that run past the end of a text with a unigram the text already contains.
        for distance_from_end in range(1, offset + 1):
            overrun_indices = np.cumsum(text_lengths) - np.minimum(
                distance_from_end, text_lengths
            )
            buckets[offset, overrun_indices] = buckets[0, overrun_indices]
    return buckets


def _draw_balanced_sample(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample by lowest ``priority``, a pseudo-random fraction of the language's row count. Only ids are ranked."""
    candidates_df = labelled_df.select(
        F.xxhash64("doc_id").alias("draw"),
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    ).filter(F.col("lang").isNotNull())
    counts_df = materialize(candidates_df.groupBy("lang").count())
    if counts_df.count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    priority = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    priorities_df = candidates_df.join(F.broadcast(counts_df), "lang").select(
        "draw", "lang", priority.alias("priority")
    )
    sampled_keys_df = priorities_df.orderBy("priority").limit(size).distinct()
    sample_df = candidates_df.join(
        F.broadcast(sampled_keys_df), ["draw", "lang"]
    ).filter(F.col("text").rlike(r"\p{L}"))
    return sample_df.dropDuplicates(["draw", "lang"])


def _compute_kernel_row(
    landmark_bitmap: np.ndarray, norms: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Compute the kernel between a text and each landmark. ``landmark_bitmap`` has one bit per bucket and landmark."""
    overlap_counts = np.unpackbits(
        landmark_bitmap.take(buckets, axis=0), axis=1, count=len(norms)
    ).sum(axis=0, dtype=np.int32)
    return overlap_counts / (norms * np.sqrt(len(buckets)))


def _accumulate_normal_equations(
    landmarks: Broadcast,
    languages: tuple[str, ...],
    hash_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums [K'K | K'Y], for kernel matrix K and one-versus-rest targets Y."""
    landmark_bitmap, norms = landmarks.value
    sums = np.zeros((len(norms), len(norms) + len(languages)))
    for batch in filter(len, batches):
        for block in iter_block_slices(batch["text"], _SCORED_AT_ONCE):
            buckets, bounds = build_presence_matrix(batch["text"][block], hash_bits)
            kernels = np.array(
                [
                    _compute_kernel_row(landmark_bitmap, norms, row)
                    for row in np.split(buckets, bounds[1:-1])
                ]
            )
            targets = np.array(batch["lang"][block].to_pylist(), object)[
                :, None
            ] == np.array(languages, object)
            sums += kernels.T @ np.hstack([kernels, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})
