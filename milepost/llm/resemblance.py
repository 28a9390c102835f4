"""Near-duplicate detection within a training sample using MinHash signatures (Broder, 1997).

SimHash fingerprints diverge when just one word in a hundred differs, while the texts are still
redundant for training. Texts are therefore compared by the Jaccard similarity of their shingles.
"""

import numpy as np

from milepost.llm.words import TokenizedTexts
from milepost.operators.graphs import local_connected_components

SHINGLE_WORDS = 3
N_HASHES, N_BANDS = 128, 32
# Texts are near duplicates if the estimated Jaccard similarity of their shingles is at least this.
MIN_JACCARD_SIMILARITY = 0.7

_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=N_HASHES, dtype=np.uint32) | 1
)


def compute_minhash_signatures(words: TokenizedTexts) -> np.ndarray:
    """Return each text's MinHash signature: its minimum shingle hash under each hash function."""
    hashes = words.hashes().astype(np.uint32)[words.codes]
    text_indices = words.owners()
    shingles = hashes.copy()
    for shift in range(1, SHINGLE_WORDS):
        shingles[:-shift] += (
            hashes[shift:]
            * _HASH_MULTIPLIERS[shift]
            * (text_indices[shift:] == text_indices[:-shift])
        )
    has_words = np.diff(words.offsets) > 0
    starts = words.offsets[:-1][has_words]
    signatures = np.zeros((len(has_words), N_HASHES), np.uint32)
    for i, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, i] = np.minimum.reduceat(shingles * multiplier, starts)
    return signatures.view(np.int32)


def is_cluster_representative(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the first text in each connected component of near duplicates.

    Texts with different labels are never linked, since their differences are a training signal.
    """
    text_indices, edges = np.arange(len(labels)), []
    for band in np.hsplit(signatures, N_BANDS):
        keys = np.column_stack([labels, band])
        _, first_indices, buckets = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        pairs = np.stack([text_indices, first_indices[buckets.ravel()]])
        pairs = pairs[:, pairs[0] != pairs[1]]
        similarity = (signatures[pairs[0]] == signatures[pairs[1]]).mean(axis=1)
        edges.append(pairs[:, similarity >= MIN_JACCARD_SIMILARITY])
    return (
        local_connected_components(np.hstack(edges), len(text_indices)) == text_indices
    )
