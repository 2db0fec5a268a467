"""SimHash fingerprints of weighted windows (Charikar, 2002), and an index for Hamming radius search."""

import math
from functools import cache

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets, concat_ranges, mix64

BITS = 128
_BLOCK_BITS = 16
_MAX_CELLS_PER_BATCH = 1 << 18
_WEIGHT_STEPS = 16
_SALTS = mix64(np.arange(BITS // 8, dtype=np.uint64))


def hamming_radius_for_cosine(cosine: float, tolerance: float) -> int:
    """Return the smallest Hamming radius exceeded with probability at most `tolerance` at this cosine similarity.

    Each bit differs with the probability that a random hyperplane separates the two vectors: their angle divided by pi.
    """
    p_flip = math.acos(cosine) / math.pi
    distance_pmf = [
        math.comb(BITS, bits) * p_flip**bits * (1 - p_flip) ** (BITS - bits)
        for bits in range(BITS + 1)
    ]
    return next(
        radius
        for radius in range(BITS + 1)
        if math.fsum(distance_pmf[radius + 1 :]) <= tolerance
    )


def project_features(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Project each weighted, hashed feature onto each hyperplane normal. Uses integers so that sums are exact."""
    normals = mix64(features[:, None] ^ _SALTS).view(np.int8).astype(np.int32) * 2 + 1
    return normals * np.rint(weights * _WEIGHT_STEPS).astype(np.int32)[:, None]


class WindowFingerprints:
    """Fingerprints of the windows [`starts`, `stops`) over a sequence of weighted features.

    Prefix sums over the positions covered by any window make the cost of a window independent of its size. The sums
    may overflow, but the overflow cancels out in the difference across a window.
    """

    def __init__(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        order = np.argsort(starts)
        max_stops = np.maximum.accumulate(stops[order])
        disjoint_starts = np.maximum(starts[order], np.append(0, max_stops)[:-1])
        self._places = concat_ranges(disjoint_starts, max_stops - disjoint_starts)
        self._running = np.zeros((len(self._places) + 1, BITS), np.int32)
        np.cumsum(
            project_features(features[self._places], weights[self._places]),
            axis=0,
            out=self._running[1:],
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each given window as a row of 64-bit words."""
        start_sums, stop_sums = (
            self._running[np.searchsorted(self._places, bounds)]
            for bounds in (starts, stops)
        )
        return np.packbits(stop_sums - start_sums > 0, axis=1).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over fingerprints stored as rows of 64-bit words.

    Each fingerprint is indexed in one bucket per 16-bit block. The radius is split across the blocks so that any pair
    within it is also within the per-block radius for at least one block, which rules out false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._words = fingerprints.T.copy()
        self._radius = radius
        blocks = fingerprints.view(np.uint16)
        self._shares, self._probe_blocks, self._flips = _build_probes(
            radius, blocks.shape[1]
        )
        keys = (np.arange(blocks.shape[1]) << _BLOCK_BITS | blocks).ravel()
        self._keys, self._sizes = np.unique(keys, return_counts=True)
        self._offsets = lengths_to_offsets(self._sizes)
        self._entries = np.argsort(keys) // blocks.shape[1]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all distinct (query, fingerprint) pairs within the radius."""
        batch_size = max(
            1, _MAX_CELLS_PER_BATCH // min(len(self._flips), len(self._keys))
        )
        n_entries = self._words.shape[1]
        pairs = [np.zeros(0, np.int64)]
        for start in range(0, len(queries), batch_size):
            q_idx, buckets = self._near_buckets(
                queries[start : start + batch_size].view(np.uint16)
            )
            sizes = self._sizes[buckets]
            q_idx, fp_idx = (
                np.repeat(start + q_idx, sizes),
                self._entries[concat_ranges(self._offsets[buckets], sizes)],
            )
            diff_bits = (
                q_words.take(q_idx) ^ fp_words.take(fp_idx)
                for q_words, fp_words in zip(queries.T, self._words)
            )
            in_radius = sum(map(np.bitwise_count, diff_bits)) <= self._radius
            pairs.append(q_idx[in_radius] * n_entries + fp_idx[in_radius])
        return np.divmod(np.unique(np.concatenate(pairs)), n_entries)

    def _near_buckets(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate buckets by probing neighbouring values or scanning non-empty buckets, whichever are fewer."""
        if len(self._flips) < len(self._keys):
            probe_keys = (
                self._probe_blocks << _BLOCK_BITS
                | blocks[:, self._probe_blocks] ^ self._flips
            )
            buckets = np.searchsorted(self._keys, probe_keys).clip(
                max=len(self._keys) - 1
            )
            is_hit = self._keys[buckets] == probe_keys
            return np.nonzero(is_hit)[0], buckets[is_hit]
        block_idx = self._keys >> _BLOCK_BITS
        distances = np.bitwise_count(
            blocks.take(block_idx, axis=1) ^ self._keys.astype(np.uint16)
        ).view(np.int8)
        return np.divmod(
            np.flatnonzero(distances <= self._shares[block_idx]), len(self._keys)
        )


@cache
def _build_probes(radius: int, block_count: int) -> tuple[np.ndarray, ...]:
    """Return each block's search radius (-1 if not searched) and all (block, XOR mask) pairs within those radii."""
    block_radii = ((radius - np.arange(block_count)) // block_count).astype(np.int8)
    return block_radii, *np.nonzero(
        np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= block_radii[:, None]
    )
