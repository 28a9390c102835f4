"""Score document quality with a factorisation machine (Rendle, 2010).

Features consist of structural text statistics, hashed words and hashed metadata. Each feature has
a weight and a small vector of latent factors, and each feature pair contributes the inner product
of their factors. This lets the model learn interactions, e.g. that repetition is bad only in short
texts. The sum over all pairs equals half the square of the sum minus half the sum of the squares,
so scoring is linear in the number of features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import build_list_array, make_text_udf, text_or_empty
from milepost.llm.training import Adam, sample_labelled_documents, sigmoid
from milepost.llm.words import WordCounts, TokenizedTexts, dictionary_encode_words

N_STATISTICS = 13
WORD_BUCKETS = 2**14
METADATA_BUCKETS = 2**10
N_FEATURES = N_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS

TRAINING_STEPS = 400
BATCH_ROWS = 64
# Weight decay. Hashed features appear in few examples, so they need stronger regularisation.
STATISTIC_DECAY, HASHED_DECAY = 1e-4, 1e-2

_FEATURES_SCHEMA = "array<struct<index: int, value: float>>"


class FactorisationMachine(NamedTuple):
    """Model parameters: a bias, one weight per feature and one factor row per latent dimension."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: pa.ListArray) -> np.ndarray:
        """Return the log-odds of label 1 for sparse ``(index, value)`` rows with unique indices."""
        return self._forward(len(rows), *_to_sparse_entries(rows))[0]

    def gradients(
        self, rows: pa.ListArray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients for the bias, weights and factors, in that order."""
        row_indices, indices, values = _to_sparse_entries(rows)
        margins, terms, sums = self._forward(len(rows), row_indices, indices, values)
        errors = (sigmoid(margins) - labels) / len(rows)
        entry_grads = errors[row_indices] * values
        n_features = len(self.weights)
        factor_grads = [
            np.bincount(indices, entry_grads * other_terms, n_features)
            for other_terms in sums[:, row_indices] - terms
        ]
        return (
            errors.sum(keepdims=True),
            np.bincount(indices, entry_grads, n_features),
            np.stack(factor_grads),
        )

    def _forward(
        self,
        n_rows: int,
        row_indices: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        terms = self.factors.take(indices, axis=1) * values
        sums = np.stack([np.bincount(row_indices, row, n_rows) for row in terms])
        unary_terms = self.weights[indices] * values - 0.5 * (terms**2).sum(axis=0)
        margins = (
            self.bias
            + np.bincount(row_indices, unary_terms, n_rows)
            + 0.5 * (sums**2).sum(axis=0)
        )
        return margins, terms, sums


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the metadata columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_rows: int = 10_000,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    Features for at most ``max_rows`` labelled documents are collected to the driver. Null labels
    are ignored. With no labels, the model accepts every non-blank text.
    """
    features = make_text_udf(_extract_features, _FEATURES_SCHEMA)(
        text_or_empty(), _metadata_hashes(metadata)
    )
    examples = (
        sample_labelled_documents(
            docs.select("doc_id", "text", *metadata), labels, max_rows
        )
        .select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = examples["features"].combine_chunks()
    targets = examples["label"].to_numpy()
    return QualityModel(fit_factorisation_machine(rows, targets, rank), tuple(metadata))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row's ``text`` is high quality.

    Texts are never truncated. Null or blank text scores 0, and null metadata is treated as a
    regular value. No other columns are read, so identical rows get identical scores.
    """

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        is_blank = pc.equal(pc.utf8_ltrim_whitespace(texts), "")
        return pc.if_else(
            is_blank,
            0.0,
            sigmoid(model.machine.margins(_extract_features(texts, metadata))),
        )

    return make_text_udf(score, "double")(
        text_or_empty(), _metadata_hashes(model.metadata)
    )


def fit_factorisation_machine(
    rows: pa.ListArray, labels: np.ndarray, rank: int
) -> FactorisationMachine:
    """Fit a model to sparse ``(index, value)`` rows using mini-batch Adam with a fixed seed."""
    if not len(rows):
        zeros = np.zeros((rank, N_FEATURES))
        return FactorisationMachine(np.array([np.inf]), zeros[0], zeros)
    rng = np.random.default_rng(0)
    factors = rng.normal(scale=0.05, size=(rank, N_FEATURES))
    model = FactorisationMachine(np.zeros(1), np.zeros(N_FEATURES), factors)
    is_statistic = np.arange(N_FEATURES) < N_STATISTICS
    decay = np.where(is_statistic, STATISTIC_DECAY, HASHED_DECAY)
    learning_rate = np.where(is_statistic, 0.1, 0.01)
    bias_optimiser = Adam(model.bias, 0.1)
    weight_optimiser = Adam(model.weights, learning_rate)
    factor_optimiser = Adam(model.factors, learning_rate / 5)
    for _ in range(TRAINING_STEPS):
        batch = rng.integers(len(rows), size=BATCH_ROWS)
        bias_grad, weight_grads, factor_grads = model.gradients(
            rows.take(batch), labels[batch]
        )
        bias_optimiser.step(bias_grad)
        weight_optimiser.step(weight_grads + decay * model.weights)
        factor_optimiser.step(factor_grads + decay * model.factors)
    return model


def _to_sparse_entries(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = rows.flatten().flatten()
    row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
    return row_indices, indices.to_numpy().astype(np.intp), values.to_numpy()


def _metadata_hashes(columns: Sequence[str]) -> Column:
    """Hash each column's name and value, bucketing numeric values by order of magnitude."""
    hashes = []
    for name in columns:
        value = F.col(name).cast("string")
        magnitude = F.rint(F.asinh(value.try_cast("double"))).cast("string")
        hashes.append(F.xxhash64(F.lit(name), F.coalesce(magnitude, value)))
    return F.array(*hashes).cast("array<long>")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> pa.ListArray:
    """Build sparse feature vectors, L2-normalising the word and metadata features separately."""
    n_texts = len(texts)
    words = dictionary_encode_words(pc.utf8_split_whitespace(texts))
    word_counts = words.tally()
    n_words = np.diff(words.offsets)[word_counts.owners]
    word_buckets = N_STATISTICS + words.hashes() % WORD_BUCKETS
    meta_buckets = metadata.flatten().to_numpy().reshape(n_texts, -1) % METADATA_BUCKETS
    row_offsets = np.arange(n_texts)[:, None] * N_FEATURES

    flat_indices = [
        word_counts.owners * N_FEATURES + word_buckets[word_counts.codes],
        row_offsets + N_FEATURES - 1 - meta_buckets,
    ]
    frequencies = [
        word_counts.counts / n_words,
        np.ones(meta_buckets.shape) / max(meta_buckets.shape[1], 1),
    ]
    hashed_indices, inverse = np.unique(
        np.concatenate(flat_indices, axis=None), return_inverse=True
    )
    hashed_values = np.sqrt(
        np.bincount(inverse, np.concatenate(frequencies, axis=None))
    )

    stat_indices = (row_offsets + np.arange(N_STATISTICS)).ravel()
    insert_at = np.searchsorted(hashed_indices, stat_indices)
    row_indices, indices = np.divmod(
        np.insert(hashed_indices, insert_at, stat_indices), N_FEATURES
    )
    values = np.insert(
        hashed_values,
        insert_at,
        _compute_text_statistics(texts, words, word_counts).ravel(),
    )
    fields = [indices.astype(np.int32), values.astype(np.float32)]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["index", "value"]), row_indices, n_texts
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, word_counts: WordCounts
) -> np.ndarray:
    """Return one row of ``N_STATISTICS`` statistics per text, each scaled to roughly [0, 1]."""
    n_texts, vocabulary = len(texts), words.vocabulary
    n_words = np.maximum(np.diff(words.offsets), 1)
    lines = dictionary_encode_words(pc.split_pattern(texts, "\n"))
    n_lines = np.maximum(np.diff(lines.offsets), 1)

    def mean_per_word(vocab_values: pa.Array) -> np.ndarray:
        weighted_values = (
            vocab_values.to_numpy(zero_copy_only=False)[word_counts.codes]
            * word_counts.counts
        )
        return np.bincount(word_counts.owners, weighted_values, n_texts) / n_words

    row_indices = words.owners()
    adjacent_repeat_rows = row_indices[1:][
        (np.diff(words.codes) == 0) & (np.diff(row_indices) == 0)
    ]
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_counts.owners, word_counts.counts - 1)
    trimmed_words = pc.utf8_trim(vocabulary, ".,;:\"'()")
    stats = {
        "length": np.log(n_words) / 10,
        "words per line": np.log(n_words / n_lines) / 10,
        "word length": np.log1p(mean_per_word(pc.utf8_length(vocabulary))) / 4,
        "short words": mean_per_word(pc.less_equal(pc.utf8_length(trimmed_words), 3)),
        "capitals": mean_per_word(pc.utf8_is_upper(vocabulary)),
        "numbers": mean_per_word(pc.utf8_is_digit(trimmed_words)),
        "words with symbols": mean_per_word(pc.invert(pc.utf8_is_alnum(trimmed_words))),
        "symbols alone": mean_per_word(
            pc.invert(pc.match_substring_regex(vocabulary, r"[\pL\pN]"))
        ),
        "runs of symbols": mean_per_word(
            pc.match_substring_regex(trimmed_words, r"[^\pL\pM\pN]{2}$")
        ),
        "repeated words": 1
        - np.bincount(word_counts.owners, minlength=n_texts) / n_words,
        "echoed words": np.bincount(adjacent_repeat_rows, minlength=n_texts) / n_words,
        "commonest word": max_repeats / n_words,
        "repeated lines": 1
        - np.bincount(lines.tally().owners, minlength=n_texts) / n_lines,
    }
    return np.column_stack(list(stats.values()))
