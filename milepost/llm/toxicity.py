"""Toxicity severity grading using cumulative-link ordinal regression (McCullagh, 1980).

A text's terms are its words and their stems. Each term has two sparse binary features: occurrence,
and recurrence within a few sentences, which separates sustained abuse from isolated use. Feature
weights sum to a single margin, and P(grade >= g) is ``sigmoid(margin - thresholds[g - 1])``.
All grades share the weights and the thresholds increase, so these probabilities are monotonic.
Weights are non-negative, so surrounding an insult with non-toxic text cannot lower its score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    SMALL_CHUNK_BYTES,
    build_list_array,
    chunk_by_bytes,
    with_memory_release,
    make_text_udf,
    text_or_empty,
)
from milepost.llm.resemblance import (
    N_HASHES,
    is_cluster_representative,
    compute_minhash_signatures,
)
from milepost.llm.training import Adam, sample_labelled_documents, sigmoid
from milepost.llm.words import TokenizedTexts, extract_letter_words
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize

# Word prefixes of these lengths serve as stems, grouping a word's inflected forms.
STEM_LENGTHS = (5, 7)
# A term recurs if it appears again within this many words.
RECURRENCE_WORDS = 100
TRAINING_STEPS = 400
# Select a feature if its texts' toxicity rate exceeds the base rate by this many standard errors.
# This is roughly the largest z-score expected by chance among a few hundred thousand terms.
MIN_EVIDENCE = 5.0
# L1 penalty on a weight, scaled by the square root of the number of examples with its term,
# because gradient noise grows in proportion to that square root.
REGULARIZATION_STRENGTH = 0.02

_FEATURE_FIELDS = ["term", "recurs"]
_EXAMPLE_SCHEMA = (
    "doc_id long, label int, features array<struct<term: string, recurs: tinyint>>, "
    "sketch array<int>"
)


class ToxicityModel(NamedTuple):
    """Selected terms, their occurrence and recurrence weights, and the grade thresholds."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g above 0."""
        words, _ = extract_letter_words(texts)
        term_lookup = pc.index_in(
            _expand_with_stems(words.vocabulary), pa.array(self.terms, pa.string())
        )
        text_indices, term_ids, recurs = _find_present_features(
            words, term_lookup.fill_null(-1).to_numpy()
        )
        margins = np.bincount(text_indices, self.weights[term_ids, recurs], len(texts))
        return sigmoid(margins[:, None] - self.thresholds)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, grades_of_flags: int = 1, max_rows: int = 20_000
) -> ToxicityModel:
    """Fit a model to ``doc_id, label`` rows, where ``label`` is a grade from 0 (non-toxic) up.

    Binary labels carry no severity information. In that case, positive examples are bucketed into
    ``grades_of_flags`` grades by the quantiles of their margins from an initial fit.

    Training uses at most ``max_rows`` labelled documents and all features that are significant in
    them. Exact duplicates count once, as do near duplicates with the same label. Features that
    occur in the same documents are collected and fitted as one group, and split its weight evenly.
    Null and negative labels are ignored. With no label above 0, the model always predicts grade 0.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels.filter("label >= 0"), max_rows
    )
    examples = materialize(
        sample.groupBy(text_or_empty().alias("text"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
        .mapInArrow(with_memory_release(_build_examples), _EXAMPLE_SCHEMA)
    )
    deduplicated = _drop_near_duplicates(examples)
    grades = deduplicated["label"].to_numpy()
    if not grades.any():
        return ToxicityModel([], np.zeros((0, 2)), np.array([np.inf]))

    training_ids = docs.sparkSession.createDataFrame(deduplicated.select(["doc_id"]))
    is_toxic = grades > 0
    posting_lists, feature_groups = _select_features(
        examples.join(F.broadcast(training_ids), "doc_id", "semi"), is_toxic
    )
    example_indices = np.searchsorted(
        deduplicated["doc_id"].to_numpy(), posting_lists.flatten().to_numpy()
    )
    feature_indices = posting_lists.value_parent_indices().to_numpy()
    weights, thresholds = fit_ordinal_regression(
        example_indices, feature_indices, grades
    )
    if grades.max() == 1 < grades_of_flags:
        margins = np.bincount(example_indices, weights[feature_indices], len(grades))
        quantiles = np.quantile(
            margins[is_toxic], np.arange(1, grades_of_flags) / grades_of_flags
        )
        grades = grades * (1 + np.searchsorted(quantiles, margins))
        weights, thresholds = fit_ordinal_regression(
            example_indices, feature_indices, grades
        )
    return ToxicityModel(*_distribute_weights(weights, feature_groups), thresholds)


def predict_toxicity(model: ToxicityModel) -> Column:
    """Return a struct of ``severity``, ``grade`` and ``score`` for each row's ``text``.

    ``severity`` is the expected grade, ``grade`` is the median grade, and ``score`` is the
    probability of a grade above 0. Texts are never truncated. Null or empty text is scored like any
    text with no selected terms. No other column is read, so identical texts get the same result.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.chances(texts)
        fields = [
            probs.sum(axis=1),
            (probs >= 0.5).sum(axis=1, dtype=np.int32),
            probs[:, 0],
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "score"])

    predict_udf = make_text_udf(
        predict_batch, "struct<severity: double, grade: int, score: double>"
    )
    return predict_udf(text_or_empty())


def fit_ordinal_regression(
    example_indices: np.ndarray, feature_indices: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to maximise penalised likelihood by projected gradient descent.

    Example ``example_indices[i]`` has feature ``feature_indices[i]``. Thresholds are parameterised
    as the first threshold plus successive gaps, which are kept positive to preserve their order.
    """
    penalty = REGULARIZATION_STRENGTH * np.sqrt(np.bincount(feature_indices))
    weights = np.zeros(len(penalty))
    gaps = np.ones(grades.max())
    weight_optimizer = Adam(weights, 0.2)
    gap_optimizer = Adam(gaps, 0.2)
    for _ in range(TRAINING_STEPS):
        margins = np.bincount(example_indices, weights[feature_indices], len(grades))
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        low, high = bounds[grades], bounds[grades + 1]
        # Gradients of -log(sigmoid(margin - low) - sigmoid(margin - high)).
        gap_term = 1 / np.expm1(high - low)
        grad_low = sigmoid(low - margins) + gap_term
        grad_high = -sigmoid(margins - high) - gap_term
        grad_bounds = np.bincount(grades, grad_low, len(bounds)) + np.bincount(
            grades + 1, grad_high
        )

        weight_optimizer.step(
            penalty
            - np.bincount(feature_indices, (grad_low + grad_high)[example_indices])
        )
        gap_optimizer.step(np.cumsum(grad_bounds[-2:0:-1])[::-1])
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 0.01, out=gaps[1:])
    return weights, np.cumsum(gaps)


def _drop_near_duplicates(examples: DataFrame) -> pa.Table:
    """Return ``doc_id, label`` for one example per near-duplicate group, sorted by id."""
    table = examples.select("doc_id", "label", "sketch").toArrow().sort_by("doc_id")
    signatures = pc.list_flatten(table["sketch"]).to_numpy().reshape(-1, N_HASHES)
    return table.drop_columns("sketch").filter(
        is_cluster_representative(signatures, table["label"].to_numpy())
    )


def _select_features(
    examples: DataFrame, is_toxic: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Group significant features by document id list, returning the lists and their groups."""
    occurrences = examples.select("doc_id", "label", F.inline("features"))
    excess_toxicity = F.sum(F.signum("label") - float(is_toxic.mean())) / F.sqrt(
        F.count("*")
    )
    selected_features = materialize(
        occurrences.groupBy(_FEATURE_FIELDS)
        .agg(F.round(excess_toxicity, 6).alias("excess"))
        .filter(F.col("excess") > MIN_EVIDENCE * float(is_toxic.std()))
        .select(_FEATURE_FIELDS)
    )
    feature_groups = (
        lookup_join(occurrences, selected_features, _FEATURE_FIELDS)
        .groupBy(_FEATURE_FIELDS)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("having"))
        .groupBy("having")
        .agg(F.sort_array(F.collect_list(F.struct(*_FEATURE_FIELDS))).alias("alike"))
        .select(
            "having",
            "alike",
            *(F.col("alike")[0][name].alias(name) for name in _FEATURE_FIELDS),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in _FEATURE_FIELDS])
    )
    return (
        feature_groups["having"].combine_chunks(),
        feature_groups["alike"].combine_chunks(),
    )


def _distribute_weights(
    group_weights: np.ndarray, feature_groups: pa.ListArray
) -> tuple[list[str], np.ndarray]:
    """Split each group's weight evenly and return the nonzero terms with their two weights."""
    group_sizes = feature_groups.value_lengths().to_numpy()
    feature_weights = np.repeat(group_weights / group_sizes, group_sizes)
    active_features = feature_groups.flatten().filter(feature_weights > 0)
    terms = active_features.field("term").dictionary_encode()
    term_weights = np.zeros((len(terms.dictionary), 2))
    term_weights[
        terms.indices.to_numpy(), active_features.field("recurs").to_numpy()
    ] = feature_weights[feature_weights > 0]
    return terms.dictionary.to_pylist(), term_weights


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return all words, space-terminated, followed by their stems for each stem length."""
    terminated = pc.binary_join_element_wise(vocabulary, " ", "")
    return pa.concat_arrays(
        [terminated, *(pc.utf8_slice_codeunits(terminated, 0, n) for n in STEM_LENGTHS)]
    )


def _find_present_features(
    words: TokenizedTexts, term_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features as ``text_indices, term_ids, recurs``, sorted by text.

    ``term_lookup`` maps each entry of ``_expand_with_stems(words.vocabulary)`` to a term id, or to
    -1 if the term should be ignored.
    """
    term_lookup = term_lookup.astype(np.int64).reshape(len(STEM_LENGTHS) + 1, -1)
    text_indices = words.owners()
    positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
    term_ids = term_lookup[:, words.codes[positions]]
    # A short word equals its own stem, so deduplicate to avoid counting it as a recurrence.
    occurrences = _deduplicate_keys((term_ids << 32 | positions)[term_ids >= 0])
    feature_keys = text_indices[occurrences & 0xFFFFFFFF] << 32 | occurrences >> 32 << 1
    is_recurrence = (np.diff(feature_keys) == 0) & (
        np.diff(occurrences) <= RECURRENCE_WORDS
    )
    distinct_keys = _deduplicate_keys(
        np.append(feature_keys, feature_keys[1:][is_recurrence] | 1)
    )
    return (
        distinct_keys >> 32,
        (distinct_keys & 0xFFFFFFFF) >> 1,
        (distinct_keys & 1).astype(np.int8),
    )


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) > 0]


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield examples chunk by chunk, since features use several times the memory of their text."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], SMALL_CHUNK_BYTES):
            rows = batch[chunk]
            words, _ = extract_letter_words(rows["text"])
            signatures = pa.array(
                list(compute_minhash_signatures(words)), pa.list_(pa.int32())
            )
            rows = rows.drop_columns("text").append_column(
                "features", _extract_features(words)
            )
            yield rows.append_column("sketch", signatures)


def _extract_features(words: TokenizedTexts) -> pa.ListArray:
    encoded_terms = _expand_with_stems(words.vocabulary).dictionary_encode()
    text_indices, term_ids, recurs = _find_present_features(
        words, encoded_terms.indices.to_numpy()
    )
    features = pa.StructArray.from_arrays(
        [encoded_terms.dictionary.take(term_ids), recurs], _FEATURE_FIELDS
    )
    return build_list_array(features, text_indices, len(words.offsets) - 1)
