"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard verification."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import lengths_to_offsets, parent_indices, run_bounds, mix64
from wakeline.llm.words import Words, hash_ngrams

NUM_PERMUTATIONS = 128

_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 1 << 15
_SHINGLES_PER_BATCH = 1 << 12
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `length`-word shingles.

    A text with at least one word but fewer than `length` produces a single shingle.
    """
    words = Words(texts)
    hashes = words.hashes()
    ngram_hashes = hash_ngrams(hashes, length)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= length:
            sorted_hashes = np.sort(ngram_hashes[start : stop - length + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            sets.append(hash_ngrams(hashes[start:stop], length)[:1])
    return sets


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of 16-bit MinHash values per set. All sets must be non-empty."""
    min_hashes = np.empty((len(sets), NUM_PERMUTATIONS), np.uint64)
    if sets:
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(list(map(len, sets)))[:-1]
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(_MULTIPLIERS):
            min_hashes[:, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
    return mix64(
        min_hashes << 32 | np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    ).astype(np.uint16)


class BayesianPruning:
    """BayesLSH-Lite pruning, based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012).

    Signatures are compared incrementally. A pair is pruned as soon as the posterior probability that its similarity
    reaches `threshold`, under a uniform prior, falls below `tolerance`. This rule is precomputed in `least_matches`,
    which maps the number of values compared to the minimum number of matches required.
    """

    def __init__(self, threshold: float, tolerance: float):
        bin_edges = np.linspace(0, 1, 4001)
        similarity = (bin_edges[:-1] + bin_edges[1:]) / 2
        meets_threshold = bin_edges[1:] >= threshold
        self.least_matches = {}
        for num_compared in range(
            _VALUES_PER_STEP, NUM_PERMUTATIONS + 1, _VALUES_PER_STEP
        ):
            matches = np.arange(num_compared + 1)[:, None]
            likelihood = similarity**matches * (1 - similarity) ** (
                num_compared - matches
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            self.least_matches[num_compared] = min(
                num_compared, int((posterior < tolerance).sum())
            )

    def survivors(
        self, left: np.ndarray, right: np.ndarray, wanted: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (left, right) signature pairs in the `wanted` mask that pass pruning."""
        pair_mask = wanted.copy()
        left = np.ascontiguousarray(left.T)
        right = np.ascontiguousarray(right.T)
        batch_size = max(1, _PAIRS_PER_BATCH // max(1, pair_mask.shape[1]))
        for start in range(0, len(pair_mask), batch_size):
            self._prune(
                left[:, start : start + batch_size],
                right,
                pair_mask[start : start + batch_size],
            )
        return pair_mask

    def _prune(
        self, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> None:
        """Clear pruned pairs from `pair_mask` in place, skipping right signatures with no remaining candidates."""
        columns = np.flatnonzero(pair_mask.any(axis=0))
        active = pair_mask.take(columns, axis=1)
        matches = np.zeros(active.shape, np.uint8)
        for num_compared, min_matches in self.least_matches.items():
            step = slice(num_compared - _VALUES_PER_STEP, num_compared)
            is_match = (
                left[step, :, None] == right[step].take(columns, axis=1)[:, None, :]
            )
            matches += is_match.view(np.uint8).sum(axis=0, dtype=np.uint8)
            active &= matches >= min_matches
            keep = active.any(axis=0)
            columns = columns[keep]
            active = active.compress(keep, axis=1)
            matches = matches.compress(keep, axis=1)
        pair_mask[:] = False
        pair_mask[:, columns] = active


def jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of sets indexed by `left` and `right`."""
    sizes = np.array(list(map(len, sets)))
    if len(left) <= len(sets):
        pairs = zip(left.tolist(), right.tolist())
        intersections = np.array(
            [
                len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                for i, j in pairs
            ]
        )
    else:
        intersections = _intersection_sizes(sets, sizes)[left, right]
    return intersections / (sizes[left] + sizes[right] - intersections)


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only shingles that occur in at least two sets are counted, so only off-diagonal entries are valid.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    counts = np.diff(run_bounds(values[order]))
    rows = parent_indices(sizes)[order][np.repeat(counts > 1, counts)]
    columns = parent_indices(counts[counts > 1])
    intersections = np.zeros((len(sets), len(sets)))
    for start, stop in pairwise(run_bounds(columns // _SHINGLES_PER_BATCH)):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += incidence @ incidence.T
    return intersections
