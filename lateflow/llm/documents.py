"""Document keys and joins for the corpus-wide operators, which take rows with an integer ``doc_id`` and a ``text``.

A document is identified by its id and its text. Duplicate rows are therefore one document and get the same
result, while rows that share only the id are separate documents. Null text is treated as empty, and null ids
sort last. Extra columns pass through unless a result column of the same name replaces them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.sources.sizes import fits_broadcast

KEY = ("doc", "variant")
WHITE_SPACE = " \t\n\x0b\x0c\r"
VARIANT_BITS = 31

_NULL_ID_SENTINEL = (1 << 63) - 1


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_with_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the two non-null :data:`KEY` columns, followed by ``text`` and ``extra_columns``."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"), *extra_columns)


def original_id(key_column: str = "doc") -> Column:
    """Convert a key column back to the original ``doc_id``, restoring nulls."""
    return F.nullif(F.col(key_column), F.lit(_NULL_ID_SENTINEL))


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each document's row in ``annotations``.

    ``annotations`` must have at most one row per key. ``build_columns`` receives that row as a struct, or null
    if there is none. The size of ``annotations`` is checked before the join, so it should be materialized.
    """
    struct_name = temp_column_name()
    joined = _join_on_key(
        docs,
        annotations.select(*KEY, F.struct(*annotations.columns).alias(struct_name)),
        "left",
    )
    return joined.withColumns(build_columns(F.col(struct_name))).drop(struct_name)


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the rows of ``docs`` whose key is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    return _join_on_key(docs, keys.select(*KEY), how)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` to ``df`` as a top-level column."""
    name = temp_column_name()
    with_struct = df.withColumn(name, struct_column)
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def _join_on_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the document key, computed before the join so that text unused downstream is not shuffled.

    The join strategy is set explicitly: results for duplicates compress so well that Spark's file-based
    size estimate would make it broadcast far too many rows.
    """
    join_keys = [temp_column_name() for _ in KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, _key_columns())))
    strategy = "broadcast" if fits_broadcast(other) else "merge"
    return keyed_docs.join(
        other.withColumnsRenamed(dict(zip(KEY, join_keys))).hint(strategy),
        join_keys,
        how,
    ).drop(*join_keys)


def _key_columns() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    variant = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - VARIANT_BITS)
    return [column.alias(name) for name, column in zip(KEY, (doc, variant))]
