"""Helpers for small test corpora. All text here is generated from random syllables."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra ré rü ño".split()
)
# Names that the operators use for their internal columns, and one that needs quoting.
CONFLICTING_COLUMNS = "doc variant digest start position count first label fingerprint item seed priority draw a.b".split()

Rows = list[tuple[int | None, str | None]]


def make_text(seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    docs = make_dataframe(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id long, text string",
    )
    return docs.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    } == {tuple(CONFLICTING_COLUMNS)}


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(sql).to_arrow_table()
