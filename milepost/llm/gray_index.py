"""A tree index for Hamming-distance search over 64-bit patterns in Gray code order.

Adjacent patterns in Gray order share most leading bits. Bits common to a whole subtree are stored
only at its root, so a search compares each bit once per path and prunes a subtree as soon as the
accumulated distance exceeds the threshold. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Maximum number of (probe, node) pairs that a search expands per batch.
FRONTIER = 2**15


class Nodes(NamedTuple):
    """One tree level: each node's fixed ``bits``, selected by ``mask``, and its range of ranks."""

    mask: np.ndarray
    bits: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Probes(NamedTuple):
    """Query bit patterns, each restricted to the Gray ranks from ``first`` to ``last``."""

    bits: np.ndarray
    first: np.ndarray
    last: np.ndarray


class GrayIndex:
    """A tree built from rank-ordered ``leaves``, which are single patterns or whole blocks."""

    def __init__(self, leaves: Nodes):
        self.levels = [leaves]
        while len((children := self.levels[0]).mask) > 1:
            starts = np.arange(0, len(children.mask), FANOUT)
            and_bits = np.bitwise_and.reduceat(children.bits, starts)
            or_bits = np.bitwise_or.reduceat(children.bits, starts)
            shared_mask = np.bitwise_and.reduceat(children.mask, starts) & ~(
                and_bits ^ or_bits
            )
            last_ranks = np.maximum.reduceat(children.last, starts)
            residual_mask = (
                children.mask & ~np.repeat(shared_mask, FANOUT)[: len(children.mask)]
            )
            parents = Nodes(shared_mask, and_bits, children.first[starts], last_ranks)
            self.levels[:1] = [parents, children._replace(mask=residual_mask)]

    def search(
        self, probes: Probes, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all ``(probe, leaf)`` pairs within Hamming distance ``max_distance``."""

        def descend(
            depth: int, probe: np.ndarray, node: np.ndarray, distance: np.ndarray
        ):
            level = self.levels[depth]
            diff_bits = (probes.bits[probe] ^ level.bits[node]) & level.mask[node]
            distance = distance + np.bitwise_count(diff_bits.view(np.uint64))
            candidates = np.flatnonzero(
                (distance <= max_distance)
                & (level.last[node] >= probes.first[probe])
                & (level.first[node] <= probes.last[probe])
            )
            if depth + 1 == len(self.levels):
                yield probe[candidates], node[candidates]
                return
            for start in range(0, len(candidates), FRONTIER):
                pair = np.repeat(candidates[start : start + FRONTIER], FANOUT)
                child = node[pair] * FANOUT + np.arange(len(pair)) % FANOUT
                exists = child < len(self.levels[depth + 1].mask)
                pair = pair[exists]
                yield from descend(
                    depth + 1, probe[pair], child[exists], distance[pair]
                )

        n = len(probes.bits)
        return descend(0, np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.uint8))
