"""Shared training utilities for learned filters: holdout split, sampling and optimization."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out() -> Column:
    """Return a predicate matching the quarter of documents excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash and attach their ``label``.

    Sampling runs on the ``(doc_id, label)`` table, so only the sampled texts are shuffled.
    Null labels are ignored. Rows are deduplicated by ID, keeping the maximum label.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.drop("label")
        .join(F.broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray, learning_rate: float | np.ndarray):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply a single gradient update."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-8)
        )
