"""Task-local steps of the Chosen Path similarity join: MinHash, branching and verification.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", ICDE 2018. Each
set is represented by a MinHash signature. A tree node samples ``1 / threshold`` signature positions
on average and partitions its sets by their token at each position. Two sets at the threshold
therefore share one child on average, while less similar sets are quickly separated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.texts import Words, mix64

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ChosenPath:
    """Parameters for joining sets with a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, using trees of depth
    ``2 * levels`` whose leaves are compared exhaustively. Recall is higher for more similar pairs.
    A node counts as small if it has at most ``block_sets`` sets and ``block_shingles`` shingles.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    n_tokens: int = 128
    levels: int = 3
    block_sets: int = 1024
    block_shingles: int = 1 << 21

    def __post_init__(self) -> None:
        if not (0.25 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.25 to 1, and the recall below 1."
            )

    @cached_property
    def n_trees(self) -> int:
        """The minimum number of independent trees needed to reach the target recall."""
        match_fraction = np.arange(self.n_tokens + 1) / self.n_tokens
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(match_fraction)
        # Work up from the leaves. All pairs share the same roots, so assume no extra child there.
        for prob in [extra_child_prob] * (2 * self.levels - 1) + [0]:
            child_miss_prob = 1 - match_fraction + match_fraction * miss_prob
            miss_prob = child_miss_prob**min_children * (
                1 - prob + prob * child_miss_prob
            )
        return next(
            n
            for n in count(1)
            if self._agreement @ miss_prob**n <= 0.99 * (1 - self.recall)
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum matching tokens for a candidate pair. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement), 0.01 * (1 - self.recall))
        )

    @cached_property
    def _agreement(self) -> np.ndarray:
        """The binomial distribution of the matching token count for a pair at the threshold."""
        n, p = self.n_tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        for word_hashes in words.by_text(words.hashes()):
            width = min(self.shingle_words, len(word_hashes))
            shingles = word_hashes[: len(word_hashes) - width + 1]
            for shift in range(1, width):
                shingles = (
                    shingles * _GOLDEN_GAMMA
                    + word_hashes[shift : shift + len(shingles)]
                )
            ordered = np.sort(mix64(shingles))
            yield np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])

    def minwise_tokens(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature: the low 16 bits of each of ``n_tokens`` minimum hashes."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(self.n_tokens, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.astype("<u2")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (_generate_hash_seeds(self.n_tokens).astype(np.uint32) | 1)[:, None]

    @cached_property
    def roots(self) -> list[int]:
        return mix64(_generate_hash_seeds(self.n_trees)).view(np.int64).tolist()

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the set with ``signatures[rows[i]]`` from ``nodes[i]`` down ``levels`` levels.

        Sampling is seeded only by the node ID, so it is deterministic across tasks.
        """
        for _ in range(self.levels):
            n_children = (mix64(nodes) / 2.0**64 + 1 / self.threshold).astype(int)
            parent, child = np.nonzero(
                np.arange(n_children.max(initial=0)) < n_children[:, None]
            )
            seeds = mix64(nodes[parent] + (child.astype(np.uint64) + 1) * _GOLDEN_GAMMA)
            rows = rows[parent]
            nodes = mix64(seeds + signatures[rows, seeds % self.n_tokens])
        return nodes, rows

    def plausible_groups(
        self, signatures: np.ndarray, labels: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield groups of rows such that every candidate for a new edge is within one group."""
        min_matches = self.least_agreement

        def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
            return (signatures[others] == signatures[row]).sum(
                axis=1, dtype=np.int16
            ) >= min_matches

        for tree in _spanning_trees(labels, is_candidate):
            yield [tree[0][0], *(child for _, child in tree)]

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over pairs that meet the Jaccard threshold."""
        threshold = Fraction(self.threshold).limit_denominator()
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.cumsum(sizes) - sizes
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            row_mask = np.zeros(len(distinct), bool)
            row_mask[codes[offsets[row] : offsets[row] + sizes[row]]] = True
            intersection = np.add.reduceat(row_mask[codes], offsets, dtype=np.int64)[
                others
            ]
            union = sizes[row] + sizes[others] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        for tree in _spanning_trees(labels, is_similar):
            yield from tree


def _generate_hash_seeds(n: int) -> np.ndarray:
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


def _spanning_trees(
    labels: np.ndarray, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[tuple[int, int]]]:
    """Yield a spanning tree per connected component, linking only rows with different labels.

    The search is exhaustive, but each row is compared only with unvisited rows, so n near
    duplicates take about n comparisons.
    """
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        tree = []
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            row = frontier.pop()
            mask = labels[unvisited] != labels[row]
            if mask.any():
                mask[mask] = is_adjacent(row, unvisited[mask])
            neighbours, unvisited = unvisited[mask].tolist(), unvisited[~mask]
            tree += [(row, neighbour) for neighbour in neighbours]
            frontier += neighbours
        if tree:
            yield tree
