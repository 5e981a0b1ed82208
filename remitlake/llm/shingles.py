"""Build sets of hashed word shingles and compare blocks of them within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from remitlake.llm.batches import split_words

_MAX_INCIDENCE_CELLS = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingles is at least ``threshold``. A
    bottom-k sketch keeps the ``sketch_size`` smallest hashes. Its false negative rate is at most
    ``miss_chance`` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum shared hashes in a matching pair's union sketch, subject to ``miss_chance``."""
        size, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return max(
            sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf)), 1
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of the 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        ngram_hashes.append(
            _splitmix64_finalize(ngram_hashes[-1][:-1]) + word_hashes[length:]
        )
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        length = max(min(stop - start, width), 1)
        shingle_sets.append(
            _distinct(
                ngram_hashes[length - 1][start : stop - length + 1].view(np.int64)
            )
        )
    return shingle_sets


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    shared = np.intersect1d(*map(_distinct, flat), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)

    def build_incidence_matrix(
        sets: list[np.ndarray], values: np.ndarray, column_values: np.ndarray
    ) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        columns = np.searchsorted(column_values, values)
        found = column_values.take(columns, mode="clip") == values
        matrix = np.zeros((len(sets), len(column_values)), np.float32)
        matrix[rows[found], columns[found]] = 1
        return matrix

    chunk_size = max(_MAX_INCIDENCE_CELLS // (len(left) + len(right)), 1)
    for start in range(0, len(shared), chunk_size):
        chunk = shared[start : start + chunk_size]
        counts += (
            build_incidence_matrix(left, flat[0], chunk)
            @ build_incidence_matrix(right, flat[1], chunk).T
        ).astype(int)
    return counts


def estimate_jaccard(
    left: list[np.ndarray], right: list[np.ndarray], size: int
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of bottom-``size`` sketches.

    Only hashes up to the smaller of the two sketch maxima are compared, since both sketches contain
    every element of their sets in that range.
    """

    def count_within_limits(
        sketches: list[np.ndarray], others: list[np.ndarray]
    ) -> np.ndarray:
        limits = np.array(
            [s[-1] if len(s) == size else np.iinfo(np.int64).max for s in others]
        )
        return np.stack(
            [np.searchsorted(sketch, limits, "right") for sketch in sketches]
        )

    intersection = count_intersections(left, right)
    return intersection / (
        count_within_limits(left, right)
        + count_within_limits(right, left).T
        - intersection
    )


def find_similar_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    pair_mask: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of pairs in ``pair_mask`` that pass the sketch and exact Jaccard checks."""
    size = config.sketch_size
    estimates = estimate_jaccard(
        [s[:size] for s in left], [s[:size] for s in right], size
    )
    is_candidate = pair_mask & (
        estimates >= min(config.least_shared / size, config.threshold)
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return rows, columns
    left, right = [left[row] for row in rows], [right[column] for column in columns]
    intersection = count_intersections(left, right)
    union = np.add.outer([len(s) for s in left], [len(s) for s in right]) - intersection
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    left_indices, right_indices = np.nonzero(
        is_similar & is_candidate[np.ix_(rows, columns)]
    )
    return rows[left_indices], columns[right_indices]


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given an edge list."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
