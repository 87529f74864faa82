"""Remove boilerplate by deduplicating lines that appear in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.documents import (
    KEY,
    WHITE_SPACE,
    annotate,
    select_with_key,
    temp_column_name,
    text_or_empty,
)
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    count_columns: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from ``text``, and add original and dropped line counts.

    The remaining lines keep their content and order. No rows are dropped: a text with all its lines removed
    becomes empty, and a null or empty text counts as one empty line. See :mod:`lateflow.llm.documents` for
    how duplicate rows, null ids and extra columns are handled. Empty input produces empty output.
    """
    grouped_lines = find_repeated_lines(docs, min_documents, min_length).groupBy(*KEY)
    positions_df = materialize(
        grouped_lines.agg(F.collect_set("position").alias("positions"))
    )

    lines_col = temp_column_name()
    dropped_col = temp_column_name()
    annotated_df = annotate(
        docs,
        positions_df,
        lambda match: {dropped_col: F.coalesce(match.positions, F.array())},
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_columns = {
        name: F.size(array_col).cast("long")
        for name, array_col in zip(count_columns, (lines_col, dropped_col))
    }
    output_columns["text"] = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_col, position)),
        "\n",
    )
    return (
        annotated_df.withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(lines_col, dropped_col)
    )


def find_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Return the document key and zero-based ``position`` of each line to drop.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length`` code
    points that appears in at least ``min_documents`` documents is kept only in the one with the largest id.
    Lines are shuffled only as 128-bit hashes, and counts are partially aggregated before the shuffle.
    """
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    lines_df = materialize(
        select_with_key(docs)
        .select(*KEY, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .filter(F.length(trimmed_line) >= min_length)
        .select(
            *KEY, "position", F.unhex(F.md5(_ascii_lower(trimmed_line))).alias("digest")
        )
    )
    frequent_lines_df = materialize(
        lines_df.select("digest", *KEY)
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    duplicates_df = lookup_join(lines_df, frequent_lines_df, ["digest"], "inner")
    return duplicates_df.filter(F.col("doc") != F.col("keeper")).select(
        *KEY, "position"
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
