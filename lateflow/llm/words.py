"""Split and hash batches of text inside a task. Null text is treated as empty throughout.

A *word* is a maximal run of characters without ASCII whitespace, unchanged. A *term* is a lower-cased
run of letters and digits, so terms ignore case and punctuation.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lateflow.llm.arrays import to_list_array, get_row_bounds, prefix_sums

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 4096

_EXPANSION_CHUNK_SIZE = 1 << 20


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``block_bytes`` to bound a task's working memory."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes // BLOCK_ROWS
    )
    split_points = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // block_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in non-empty blocks, sized by :func:`iter_block_slices` on the ``text`` column."""
    yield from (
        batch[block]
        for batch in batches
        if len(batch)
        for block in iter_block_slices(batch["text"])
    )
    _release_arrow_memory()


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    block_bytes: int = BLOCK_BYTES,
) -> pa.Array:
    """Apply ``func`` to ``texts`` one block at a time and concatenate the results."""
    result = pa.concat_arrays(
        [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
    )
    _release_arrow_memory()
    return result


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = encoded.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(encoded) + 1, 8 * encoded.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    if is_word.all():
        return tokens
    return to_list_array(
        tokens.values.filter(is_word), prefix_sums(is_word)[get_row_bounds(tokens)]
    )


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(words: pa.Array) -> np.ndarray:
    """Like :func:`hash_strings`, but hash each distinct value once. Suits input with many duplicates."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def expand_words(
    texts: pa.Array, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map the words of each text through ``expand``, which is called with each block's distinct words."""

    def expand_block(block: pa.Array) -> pa.ListArray:
        words = split_words(block)
        encoded = words.values.dictionary_encode()
        expanded = expand(encoded.dictionary).take(encoded.indices)
        return to_list_array(
            expanded.flatten(), get_row_bounds(expanded)[get_row_bounds(words)]
        )

    return pa.concat_arrays(
        [
            expand_block(texts[block])
            for block in iter_block_slices(texts, _EXPANSION_CHUNK_SIZE)
        ]
    )


def hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return the hashes of each text's terms, in order, as signed integers."""

    def hash_word_terms(words: pa.Array) -> pa.ListArray:
        terms = split_terms(words)
        return to_list_array(
            hash_strings(terms.values).view(np.int64), get_row_bounds(terms)
        )

    return expand_words(texts, hash_word_terms)


def _release_arrow_memory() -> None:
    """Return unused Arrow memory to the OS.

    Arrow pools freed memory and Spark keeps idle workers alive, so their peak usage would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
