"""Tests that run the corpus pipeline stages in sequence on the sample corpus and edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lateflow.sources.scratch import materialize
from tests.llm.corpus import make_text, read_table_rows


def test_each_stage_removes_its_injected_content_and_preserves_schema(
    spark, sample_data
):
    # Synthetic text built from words that the sample's labels mark as toxic.
    toxic_text = "The idiot and the moron, a stupid clown of worthless trash."
    duplicate_line = make_text(0, 12)
    benchmark_text = read_table_rows(sample_data, "benchmark")[0]["text"]
    injected_rows = [
        (-1, toxic_text),
        *((-10 - n, f"{make_text(10 + n, 80)}\n{duplicate_line}") for n in range(5)),
        (-21, make_text(2, 9000)),
        (-20, make_text(2, 9000) + " more"),
        (-30, f"{make_text(3, 50)} {benchmark_text}"),
        *[(-40, make_text(4, 50))] * 2,
        (-51, None),
        (-50, ""),
        (None, make_text(5, 50)),
    ]
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    docs = docs.unionByName(
        spark.createDataFrame(injected_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("toxicity", "n_lines", "fingerprint", "score", "ids")
        }
    )
    expected_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_data))
        assert docs.dtypes == expected_dtypes
        remaining_ids.append(
            [
                row.doc_id
                for row in docs.filter("doc_id < 0 OR doc_id IS NULL").collect()
            ]
        )

    removed_ids = [
        set(before) - set(after)
        for before, after in zip([dict(injected_rows), *remaining_ids], remaining_ids)
    ]
    assert (
        removed_ids == [{-1}, set(), {-20, -50}, {-30}]
        and remaining_ids[-1].count(-40) == 1
    )
    assert [
        row.doc_id
        for row in docs.filter(F.col("text").contains(duplicate_line)).collect()
    ] == [-10]
    assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, sample_data)
    assert {row.doc_id for row in packed.collect()} == {
        row.doc_id for row in docs.collect()
    }


@pytest.mark.parametrize("rows", [200, 0])
def test_run_packs_most_documents_without_truncation(spark, small_data, tmp_path, rows):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_data}/{name}.parquet").limit(rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length"))
        .collect()
    )
    assert 0.7 * rows <= len(packed) <= 0.95 * rows and all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed
    )
