"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2009).

Categories are predicted in sequence, each by a logistic regression on the text's terms and the
probabilities of all earlier categories. Later models are trained on out-of-fold probabilities: each comes
from a model that was not trained on that row, so they are only as accurate as they will be on unseen text.

Spark draws a bounded sample, counts its terms and selects the most discriminative ones per category. The
models are fitted to the resulting small matrix. Scoring reads each full text once and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.arrays import (
    to_list_array,
    get_row_bounds,
    get_row_indices,
    mark_run_starts,
    prefix_sums,
)
from lateflow.llm.documents import temp_column_name, text_or_empty
from lateflow.llm.logistic import fit_logistic, sigmoid
from lateflow.llm.words import (
    map_blocks,
    expand_words,
    hash_strings,
    split_terms,
    iter_text_blocks,
)
from lateflow.sources.scratch import materialize

_STEM_LENGTH = 5
# Chi-squared critical value at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_DOCUMENT_FREQUENCY = 3
_TYPICAL_TERM_COUNT = 250
_DENSE_FEATURES = 2
_CELLS_PER_CHUNK = 1 << 18
# Scales of the zero-mean weight priors for the intercept, the text length and each earlier category.
_INTERCEPT_SPREAD = 10.0
_LENGTH_SPREAD = 1.0
_CATEGORY_SPREAD = 3.0


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain. Each category's weights are ordered: ``vocabulary``, intercept, length, earlier categories."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probabilities for a block of texts, with one column per category."""
        sparse_features = _vectorize_texts(texts, self.vocabulary)
        features = sparse_features.matrix(
            np.ones(len(self.vocabulary), bool),
            np.zeros((len(texts), len(self.weights))),
        )
        for weights in self.weights:
            features[:, len(weights)] = sigmoid(features[:, : len(weights)] @ weights)
        return features[:, -len(self.weights) :].astype(float)


class _SparseFeatures(NamedTuple):
    """Non-zero feature values in coordinate (COO) format, plus the log length of each text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def matrix(self, is_selected: np.ndarray, previous_probs: np.ndarray) -> np.ndarray:
        """Build a dense matrix with one row per text: selected features, intercept, length and ``previous_probs``."""
        num_selected = is_selected.sum()
        dense_indices = np.cumsum(is_selected) - 1
        features = np.zeros(
            (
                len(self.lengths),
                num_selected + _DENSE_FEATURES + previous_probs.shape[1],
            ),
            np.float32,
        )
        for start in range(0, len(self.rows), _CELLS_PER_CHUNK):
            selected = start + np.flatnonzero(
                is_selected[self.columns[start : start + _CELLS_PER_CHUNK]]
            )
            features[self.rows[selected], dense_indices[self.columns[selected]]] = (
                self.values[selected]
            )
        features[:, num_selected:] = np.column_stack(
            [np.ones(len(features)), self.lengths, previous_probs]
        )
        return features


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_size: int = 20_000,
    features_per_category: int = 1000,
    folds: int = 3,
) -> ToxicityChain:
    """Fit a classifier for each of ``categories``, in order, on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and one column per category: true or 1, false or 0, or null if unlabelled.
    Identical texts are deduplicated, and conflicting labels resolve to true. Labels without a matching
    document are ignored. A category with no labels gets probability 0.5 for every text. The driver
    collects at most ``sample_size`` rows of ``features_per_category`` values per category.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, categories, sample_size))
    selected_features = _select_features(sample, len(categories), features_per_category)
    vocabulary = np.unique(np.concatenate(selected_features))
    sparse_features, targets, text_hashes = _collect_sample(
        sample, vocabulary, len(categories), sample_size
    )
    previous_probs = np.zeros((len(text_hashes), 0))
    weights = []
    for feature_ids, target in zip(selected_features, targets.T):
        is_selected = np.isin(vocabulary, feature_ids)
        features = sparse_features.matrix(is_selected, previous_probs)
        has_weight = np.append(is_selected, [True] * (_DENSE_FEATURES + len(weights)))
        weights.append(np.zeros(len(has_weight), np.float32))
        weights[-1][has_weight] = _fit_classifier(
            features, len(feature_ids), target, target >= 0
        )
        if len(weights) < len(categories):
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        features, len(feature_ids), target, text_hashes % folds
                    ),
                ]
            )
        del features
    return ToxicityChain(tuple(categories), vocabulary, tuple(weights))


def predict_out_of_fold(
    features: np.ndarray, num_terms: int, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted to the other folds.

    The first ``num_terms`` columns are vocabulary features. A ``target`` of -1 means unlabelled.
    """
    margins = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        margins[held_out] = (
            features
            @ _fit_classifier(features, num_terms, target, (target >= 0) & ~held_out)
        )[held_out]
    return sigmoid(margins)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, column: str = "toxicity"
) -> DataFrame:
    """Add a struct ``column`` with each category's probability, computed from the full ``text``.

    Null text is treated as empty. All rows are kept, including duplicates, and an existing ``column`` is replaced.
    """

    def predict_block(texts: pa.Array) -> pa.Array:
        return to_list_array(
            chain.predict(texts).ravel(),
            np.arange(len(texts) + 1) * len(chain.categories),
        )

    @F.arrow_udf("array<double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(predict_block, texts)

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and score the texts twice.
    scored_df = docs.withColumn(
        column, predict_udf.asNondeterministic()(text_or_empty())
    )
    scores_struct = F.struct(
        *(F.col(column)[i].alias(name) for i, name in enumerate(chain.categories))
    )
    return scored_df.withColumn(column, scores_struct)


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    rejected: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows where any ``rejected`` category has a probability above ``threshold``. Other rows are unchanged."""
    scores_col = temp_column_name()
    max_score = F.array_max(F.array(*(F.col(scores_col)[name] for name in rejected)))
    return (
        score_toxicity(docs, chain, scores_col)
        .filter(max_score <= threshold)
        .drop(scores_col)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample distinct texts with their hash (``draw``) and labels (``truths``: 1, 0 or -1). Sorts ids, not texts."""
    label_cols = [f"truth_{i}" for i in range(len(categories))]
    binary_labels = labels.select(
        "doc_id", *(F.col(name).cast("boolean").cast("int") for name in categories)
    )
    sampled_labels = (
        binary_labels.toDF("doc_id", *label_cols)
        .dropna(how="all", subset=label_cols)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), *label_cols)
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("draw"), "text")
        .agg(
            F.array(*(F.coalesce(F.max(name), F.lit(-1)) for name in label_cols)).alias(
                "truths"
            )
        )
    )


def _select_features(
    sample: DataFrame, num_categories: int, max_features: int
) -> list[np.ndarray]:
    """Select the top features for each category by a chi-squared test on feature presence."""
    classes = [(i, label) for i in range(num_categories) for label in (1, 0)]
    freq_cols = [f"holders_{i}_{label}" for i, label in classes]
    class_sizes = sample.agg(
        *(F.count_if(F.col("truths")[i] == label) for i, label in classes)
    ).first()
    schema = ", ".join(f"{name} long" for name in ["feature", *freq_cols])
    doc_freqs = materialize(
        sample.mapInArrow(
            partial(_count_document_frequencies, dict(zip(freq_cols, classes))), schema
        )
        .groupBy("feature")
        .agg(*(F.sum(name).cast("double").alias(name) for name in freq_cols))
        .filter(F.greatest(*freq_cols) >= _MIN_DOCUMENT_FREQUENCY)
    )
    selected_features = []
    for i in range(0, len(freq_cols), 2):
        (positives, negatives), (pos_freq, neg_freq) = class_sizes[i : i + 2], map(
            F.col, freq_cols[i : i + 2]
        )
        total = float(positives + negatives)
        variance = (
            (pos_freq + neg_freq)
            * (total - pos_freq - neg_freq)
            * positives
            * negatives
        )
        chi_squared = F.try_divide(
            total * (pos_freq * negatives - neg_freq * positives) ** 2, variance
        )
        top_rows = (
            doc_freqs.filter(chi_squared >= _CHI_SQUARED_THRESHOLD)
            .orderBy(chi_squared.desc(), "feature")
            .take(max_features)
        )
        selected_features.append(np.array([row.feature for row in top_rows], np.int64))
    return selected_features


def _collect_sample(
    sample: DataFrame, vocabulary: np.ndarray, num_categories: int, sample_size: int
) -> tuple[_SparseFeatures, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and text hashes. The limit is reapplied as texts may share an id."""
    schema = "draw long, truths array<int>, length double, columns array<int>, values array<float>"
    table = (
        sample.mapInArrow(partial(_build_training_rows, vocabulary), schema)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    columns, values, targets = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("columns", "values", "truths")
    )
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["columns"]).to_numpy(),
    )
    sparse_features = _SparseFeatures(rows, columns, values, table["length"].to_numpy())
    return (
        sparse_features,
        targets.reshape(-1, num_categories),
        table["draw"].to_numpy(),
    )


def _fit_classifier(
    features: np.ndarray, num_terms: int, target: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, scaling each term's prior by its log-count ratio (Wang and Manning, ACL 2012).

    This lets a single highly discriminative term, such as a slur, determine the prediction.
    """
    is_present = features[:, :num_terms] > 0

    def log_doc_frequency(label: int) -> np.ndarray:
        class_mask = train_mask & (target == label)
        doc_freqs = is_present.sum(axis=0, where=class_mask[:, None])
        return np.log(doc_freqs / max(1, class_mask.sum()) + 1 / (1 + train_mask.sum()))

    category_scales = [_CATEGORY_SPREAD] * (
        features.shape[1] - num_terms - _DENSE_FEATURES
    )
    prior_scales = np.append(
        np.abs(log_doc_frequency(1) - log_doc_frequency(0)),
        [_INTERCEPT_SPREAD, _LENGTH_SPREAD, *category_scales],
    )
    return fit_logistic(features, target, train_mask, prior_scales).astype(np.float32)


def _hash_features(texts: pa.Array) -> pa.ListArray:
    """Hash two features per term of each text: the term itself and a prefix stem shared by its inflections."""

    def hash_terms_and_stems(words: pa.Array) -> pa.ListArray:
        terms = split_terms(words)
        stem_hashes = ~hash_strings(
            pc.utf8_slice_codeunits(terms.values, 0, _STEM_LENGTH)
        )
        pairs = np.column_stack([hash_strings(terms.values), stem_hashes]).view(
            np.int64
        )
        return to_list_array(pairs.ravel(), 2 * get_row_bounds(terms))

    return expand_words(texts, hash_terms_and_stems)


def _vectorize_texts(texts: pa.Array, vocabulary: np.ndarray) -> _SparseFeatures:
    """Convert texts to sparse features with log-scaled term frequencies."""
    hashes = _hash_features(texts)
    offsets = get_row_bounds(hashes)
    num_columns = max(1, len(vocabulary))
    columns = pc.index_in(hashes.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocabulary = np.flatnonzero(columns >= 0)
    rows = np.searchsorted(offsets, in_vocabulary, "right") - 1
    flat_indices, counts = np.unique(
        rows * num_columns + columns[in_vocabulary], return_counts=True
    )
    return _SparseFeatures(
        *np.divmod(flat_indices, num_columns),
        np.log2(1 + counts),
        np.log1p(np.diff(offsets) / (2 * _TYPICAL_TERM_COUNT)),
    )


def _count_document_frequencies(
    sides: dict[str, tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's per-block document frequency in the positive and negative class of each category."""
    for block in iter_text_blocks(batches):
        hashes = _hash_features(block["text"])
        encoded = hashes.values.dictionary_encode()
        flat_indices = np.sort(
            encoded.indices.to_numpy() * np.int64(len(block))
            + get_row_indices(get_row_bounds(hashes))
        )
        flat_indices = flat_indices[mark_run_starts(flat_indices)]
        features, rows = np.divmod(flat_indices, len(block))
        targets = block["truths"].flatten().to_numpy().reshape(len(block), -1)
        doc_freqs = {
            name: np.bincount(
                features[targets[rows, i] == label], minlength=len(encoded.dictionary)
            )
            for name, (i, label) in sides.items()
        }
        yield pa.record_batch({"feature": encoded.dictionary, **doc_freqs})


def _build_training_rows(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sparse_features = _vectorize_texts(block["text"], vocabulary)
        offsets = prefix_sums(np.bincount(sparse_features.rows, minlength=len(block)))
        yield pa.record_batch(
            {
                "draw": block["draw"],
                "truths": block["truths"],
                "length": sparse_features.lengths,
                "columns": to_list_array(
                    sparse_features.columns.astype(np.int32), offsets
                ),
                "values": to_list_array(
                    sparse_features.values.astype(np.float32), offsets
                ),
            }
        )
