"""Test the string kernel against n-gram sets, the model against exact kernel ridge regression, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lateflow.llm import language_id, queries
from lateflow.llm.language_id import (
    fit_language_model,
    identify_languages,
    build_presence_matrix,
)
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    make_text,
    read_table_rows,
)

# Three synthetic languages.
SYLLABLES = {
    "aa": "ta to tu na no".split(),
    "bb": "sch ein ung tä ge".split(),
    "cc": "да не ко ли".split(),
}


def get_ngram_sets(texts: list[str], bits: int = 18) -> list[set]:
    buckets, bounds = build_presence_matrix(pa.array(texts), bits)
    return [
        set(row_buckets.tolist()) for row_buckets in np.split(buckets, bounds[1:-1])
    ]


def make_labelled_docs(spark, rows: list[tuple]):
    languages = F.lit([language for language, _ in rows]).cast("array<string>")
    docs_df = make_documents(spark, enumerate(text for _, text in rows))
    return docs_df.withColumn("lang", F.get(languages, F.col("doc_id").cast("int")))


@pytest.mark.parametrize("stretch", [5, 100_000])
def test_presence_matrix_holds_distinct_byte_ngrams_per_text(monkeypatch, stretch):
    monkeypatch.setattr(language_id, "_LONGEST_STRETCH", stretch)
    texts = ["", "A", "abab", "Été 🏙", "ab" * 400, make_text(1, 12)]
    padded = [f" {text.lower()} ".encode() for text in texts]
    ngrams = [
        {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in padded
    ]
    hashed = get_ngram_sets(texts, 20)
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in ngrams] for b in ngrams
    ]


def test_model_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    train = [
        (language, make_text(n, 8, syllables))
        for language, syllables in SYLLABLES.items()
        for n in range(8)
    ]
    test = [
        make_text(50, 3, syllables) + " " + make_text(51, 1, SYLLABLES["aa"])
        for syllables in SYLLABLES.values()
    ]
    train_ngrams = get_ngram_sets([text for _, text in train])

    def kernel(ngram_sets: list[set]) -> np.ndarray:
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in ngram_sets
            ]
        )

    targets = np.array(
        [[language == label for label in SYLLABLES] for language, _ in train], float
    )
    exact_scores = kernel(get_ngram_sets(test)) @ np.linalg.solve(
        kernel(train_ngrams) + 0.1 * np.eye(len(train)), targets
    )
    model = fit_language_model(make_labelled_docs(spark, train), ridge=0.1)
    predictions = (
        identify_languages(make_documents(spark, enumerate(test)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert [row.score for row in predictions] == pytest.approx(
        exact_scores.max(axis=1), abs=1e-4
    )


def test_handles_edge_case_rows_and_learns_rare_language(spark):
    train = [("aa", make_text(n, 20, SYLLABLES["aa"])) for n in range(300)]
    train += [
        *[("cc", make_text(1, 20, SYLLABLES["cc"]))] * 3,
        (None, "unlabelled"),
        ("bb", None),
        ("bb", "12 ..."),
    ]
    model = fit_language_model(
        make_labelled_docs(spark, train), sample_size=30, landmarks=12
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 🏙"),
        *[(4, "коли дане")] * 2,
        (None, make_text(9, 60_000, SYLLABLES["aa"])),
    ]
    result_df = identify_languages(
        make_documents(spark, rows).withColumn("score", F.lit("replaced")), model
    )
    assert model.languages == ("aa", "cc")
    assert sort_rows(
        (row.doc_id, row.lang_pred, 0 < row.score <= 1) for row in result_df.collect()
    ) == sort_rows(
        [
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            *[(4, "cc", True)] * 2,
            (None, "aa", True),
        ]
    )
    assert_extra_columns_unchanged(result_df)
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_rows(spark):
    row = identify_languages(
        make_documents(spark, [(1, "words")]),
        fit_language_model(make_labelled_docs(spark, [])),
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_data, "documents")
    }
    predictions = queries.predicted_languages(spark, sample_data).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
