"""Deduplicate long passages within and across documents, keeping only the first occurrence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lateflow.llm.documents import (
    KEY,
    WHITE_SPACE,
    annotate,
    select_with_key,
    original_id,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from lateflow.llm.suffix_trees import find_repeated_suffixes
from lateflow.llm.words import iter_block_slices
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
    ]
)
_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    suffixes_per_group: int = 1_500_000,
    passes: int = 2,
) -> DataFrame:
    """Remove repeated passages from ``text`` and add the ``n_words``, ``n_removed`` and ``removed`` columns.

    A word is removed if it is in a window of ``min_words`` consecutive words that also occurs earlier, either in
    a document with a smaller id or in the same document. All repeats are detected on the original input.
    ``removed`` lists the maximal repeated spans as zero-based word offsets, end exclusive. Each span is removed
    along with its trailing whitespace, and the rest of the text is unchanged.

    No rows are dropped. Null text becomes an empty string, and text shorter than ``min_words`` is unchanged.
    See :mod:`lateflow.llm.documents` for how duplicate rows, null ids and extra columns are handled.
    Empty input produces empty output.

    Each task builds the subtrees of about ``suffixes_per_group`` suffixes, using roughly 100 bytes of memory per
    suffix. A suffix takes 20 bytes of shuffle space, and up to twice that as the number of groups approaches the
    number of words in a block. The shuffle space needed is divided by ``passes``, at the cost of one scan per pass.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate_texts(texts: pa.Array, starts: pa.Array) -> pa.Array:
        def deduplicate_block(block: slice) -> pa.Array:
            rows = zip(
                texts[block].cast(pa.large_binary()).to_pylist(),
                starts[block].to_numpy(zero_copy_only=False),
            )
            return pa.array(
                [
                    _remove_spans(text, doc_starts, min_words)
                    for text, doc_starts in rows
                ],
                _RESULT_TYPE,
            )

        return pa.concat_arrays(
            [deduplicate_block(block) for block in iter_block_slices(texts)]
        )

    repeated_suffixes = find_repeated_suffixes(
        select_with_key(docs), min_words, suffixes_per_group, passes
    )
    findings = materialize(
        repeated_suffixes.groupBy(*KEY).agg(F.collect_list("start").alias("starts"))
    )
    starts_col = temp_column_name()
    annotated = annotate(docs, findings, lambda finding: {starts_col: finding.starts})
    return with_struct_fields(
        annotated, deduplicate_texts(text_or_empty(), starts_col)
    ).drop(starts_col)


def find_repeats(
    docs: DataFrame,
    min_words: int = 20,
    suffixes_per_group: int = 1_500_000,
    passes: int = 2,
) -> DataFrame:
    """Return the spans that :func:`remove_repeats` would remove, with the location of their first occurrence.

    In each row, the words of ``doc_id`` from ``start`` to ``end`` (exclusive) match those of ``source_id``
    from ``source_start``. A span is a maximal run of ``min_words``-word windows whose first occurrences are also
    consecutive, so a passage assembled from two sources produces two rows, which may overlap. Duplicate
    rows count once, extra columns are ignored, and null texts or empty input produce no rows.
    """
    position_cols = [*KEY, "start"]
    repeated_suffixes = find_repeated_suffixes(
        select_with_key(docs), min_words, suffixes_per_group, passes, sources=True
    )
    source = F.struct(
        *(F.col(f"source_{name}").alias(name) for name in ("doc", "start", "variant"))
    )
    links = materialize(
        repeated_suffixes.groupBy(*position_cols).agg(F.min(source).alias("source"))
    )

    # Copies of a frequent passage are salted across several groups, so a source may itself have an earlier source.
    intermediate_links = links.join(
        links.select("source.*").distinct(), position_cols, "left_semi"
    )
    source_lookup = intermediate_links.select(
        F.struct("doc", "start", "variant").alias("source"),
        F.col("source").alias("first"),
    )
    resolved = lookup_join(links, materialize(source_lookup), ["source"]).withColumn(
        "first", F.coalesce("first", "source")
    )

    alignment_cols = [
        *KEY,
        "first.doc",
        "first.variant",
        F.col("first.start") - F.col("start"),
    ]
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy(*alignment_cols).orderBy("start")
    )
    return (
        resolved.withColumn("run", run_id)
        .groupBy(*alignment_cols, "run")
        .agg(
            F.min(original_id()).alias("doc_id"),
            F.min("start").cast("long").alias("start"),
            (F.max("start").cast("long") + min_words).alias("end"),
            F.min(original_id("first.doc")).alias("source_id"),
            F.min("first.start").cast("long").alias("source_start"),
        )
        .select("doc_id", "start", "end", "source_id", "source_start")
    )


def _remove_spans(text: bytes, starts: np.ndarray | None, min_words: int) -> tuple:
    """Remove the repeats from one document, merging overlapping or adjacent ones into maximal spans."""
    in_word = np.frombuffer((b" " + text).translate(_IS_WORD_BYTE), bool)
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    if starts is None:
        return text, len(word_starts), 0, []
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > min_words)
    spans = np.column_stack(
        [starts[np.append(0, breaks + 1)], starts[np.append(breaks, -1)] + min_words]
    )
    byte_offsets = [
        0,
        *np.append(word_starts, len(text))[spans.ravel()].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        remaining_text,
        len(word_starts),
        int(np.diff(spans).sum()),
        list(map(tuple, spans.tolist())),
    )
