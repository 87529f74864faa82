"""Test the classifier chain on synthetic texts that use harmless placeholder words for abusive terms."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lateflow.llm import queries
from lateflow.llm.logistic import fit_logistic, sigmoid
from lateflow.llm.toxicity import (
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents,
    sort_rows,
    make_text,
    read_table_rows,
)

CATEGORIES = ["insult", "threat", "severe"]
LABEL_SCHEMA = "doc_id long, insult boolean, threat int, severe boolean, text string"


def make_synthetic_cases(count: int, seed: int) -> list[dict]:
    rng, cases = random.Random(seed), []
    for doc_id in range(count):
        is_insult = rng.random() < 0.3
        is_threat = rng.random() < 0.3
        toxic_terms = [rng.choice(["Zounderkite,", "zounderish"])] * is_insult + [
            "thwackum!"
        ] * is_threat
        text = " ".join([make_text(rng.random(), rng.randrange(5, 80)), *toxic_terms])
        cases.append(
            dict(
                doc_id=doc_id,
                text=text,
                insult=is_insult,
                threat=int(is_threat),
                severe=is_insult and is_threat,
            )
        )
    return cases


def cases_to_documents(spark, cases: list[dict]):
    return make_documents(spark, [(case["doc_id"], case["text"]) for case in cases])


@pytest.fixture(scope="module")
def chain(spark):
    cases = make_synthetic_cases(500, 1)
    edge_case_labels = [
        {"insult": True},
        {"doc_id": -1, "insult": True},
        {"doc_id": 1},
        {"doc_id": 900, "threat": 0},
    ]
    docs_df = cases_to_documents(
        spark, [*cases, cases[0], {"doc_id": 900, "text": None}]
    )
    return fit_chain(
        docs_df,
        make_dataframe(spark, [*cases, cases[2], *edge_case_labels], LABEL_SCHEMA),
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_texts_and_last_classifier_uses_earlier_predictions(
    spark, chain
):
    cases = make_synthetic_cases(200, 2)
    scores = {
        row.doc_id: row.toxicity
        for row in score_toxicity(cases_to_documents(spark, cases), chain).collect()
    }
    assert all(
        (scores[case["doc_id"]][name] > 0.5) == case[name]
        for case in cases
        for name in CATEGORIES
    )
    assert [len(weights) - len(chain.vocabulary) for weights in chain.weights] == [
        2,
        3,
        4,
    ]
    assert (chain.weights[-1][-2:] > 1).all()


def test_drops_only_rejected_categories_and_scores_full_text(spark, chain):
    allowed_rows = [
        (1, None),
        (2, ""),
        (None, "?"),
        *[(3, "a zounderkite")] * 2,
        (4, make_text(4, 50_000)),
    ]
    filtered_df = drop_toxic(
        make_documents(
            spark, [*allowed_rows, (5, make_text(5, 3000) + " thwackum" * 9)]
        ),
        chain,
        ["threat", "severe"],
    )
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        allowed_rows
    )
    assert_extra_columns_unchanged(filtered_df)
    assert score_toxicity(make_documents(spark, []), chain).collect() == []


def test_drops_nothing_without_training_labels(spark):
    docs_df = make_documents(spark, [(1, "thwackum")])
    untrained_model = fit_chain(
        docs_df, make_dataframe(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert tuple(score_toxicity(docs_df, untrained_model).first().toxicity) == (
        0.5,
        0.5,
        0.5,
    )
    assert drop_toxic(docs_df, untrained_model, CATEGORIES).count() == 1


def test_out_of_fold_prediction_has_no_label_leakage():
    row_ids = np.arange(60)
    features = np.hstack([np.eye(30)[row_ids // 2], np.ones((60, 2))])
    labels = row_ids // 2 % 2
    before, after = (
        predict_out_of_fold(
            features, 30, np.append(first_label, labels[1:]), row_ids % 3
        )
        for first_label in (0, 1)
    )
    assert before[0] == after[0] and before[1] < after[1]


def test_fitted_weights_match_newtons_method():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5)) * (rng.random((300, 5)) < 0.5)
    labels = rng.random(300) < sigmoid(features @ np.arange(5.0))
    expected = np.zeros(5)
    for _ in range(20):
        p = sigmoid(features @ expected)
        expected -= np.linalg.solve(
            features.T * (p * (1 - p)) @ features + np.eye(5) / 4,
            features.T @ (p - labels) + expected / 4,
        )
    assert fit_logistic(
        features, labels, np.ones(300, bool), np.full(5, 2.0)
    ) == pytest.approx(expected, abs=0.05)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    docs_df, labels_df = (
        queries.read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = fit_chain(docs_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"])
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic")
        .agg(F.avg((F.col("toxicity.toxic") > 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_query_scores_every_document(spark, sample_data):
    predictions = {
        row.doc_id: row.is_toxic
        for row in queries.toxicity_scores(spark, sample_data).collect()
    }
    assert predictions.keys() == {
        row["doc_id"] for row in read_table_rows(sample_data, "documents")
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["toxic"]
                for row in read_table_rows(sample_data, "labels")
            ]
        )
        > 0.97
    )
