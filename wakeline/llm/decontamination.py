"""Detect benchmark contamination in documents.

An item-length window slides over each document one word at a time. The SimHash of its weighted shingles is looked up
in an index of item fingerprints, within a Hamming radius derived from the threshold. Each candidate window is then
verified by computing its exact similarity to the item.

A document may contain only part of an item, for example after line deduplication. Short passages of each item are
therefore searched the same way with a threshold of 1, and their candidates are verified against the passage alone.

Windows with too little weight in benchmark shingles cannot reach the threshold and are pruned before the lookup. This
keeps a large radius cheap: the cost of scanning clean text does not depend on the number of items.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import lengths_to_offsets, concat_ranges
from wakeline.llm.batches import rows_to_columns, map_slices
from wakeline.llm.rows import KEY_TYPE, join_row_results, select_keyed_texts
from wakeline.llm.simhash import (
    HammingIndex,
    WindowFingerprints,
    hamming_radius_for_cosine,
)
from wakeline.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import stage

_SHINGLES_PER_BATCH = 1 << 12
_PREFILTER_BITS = 23
_EPSILON = 1e-6
# No-break space, guillemets and the Unicode General Punctuation block.
_TYPOGRAPHY_PATTERN = r"[\xA0\xAB\xBB\x{2000}-\x{206F}]"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item."""

    threshold: float = 0.8
    """Minimum cosine similarity between the weighted shingle sets of the window and the item."""
    shingle_words: int = 5
    tolerance: float = 1e-3
    """Approximate false negative rate of the Hamming search at the threshold. Exact copies are never missed."""
    passage_words: int = 8
    """This many consecutive verbatim words (at least one shingle) match regardless of similarity to the full item."""


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add `contaminated` and `leaks` columns by matching each document against `benchmark` (`item_id`, `text`).

    A leak is a near-duplicate of an item or a verbatim passage from it. Each leak holds the `item_id`, the `similarity`
    of the best window to the full item (low for a short passage), and that window's `start` as a word offset (the
    earliest on a tie). Windows are clipped to the text boundaries. Case and punctuation are ignored. Boilerplate
    instructions do not count as leaks: shingles are weighted by inverse document frequency across items, and are
    excluded from passages if they occur in more than sqrt(n) of the n items.
    Items that are null or shorter than a shingle never match; duplicate items count once.
    The benchmark is broadcast in blocks of about `block_bytes` of text, each of which takes one pass over `docs`.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    items = stage(_with_common_shingles(items, config.shingle_words))
    text_count, total_bytes = items.agg(
        F.count_distinct("text"), F.sum(F.octet_length("text"))
    ).first()
    block_count = max(1, math.ceil((total_bytes or 0) / block_bytes))
    schema = f"key {KEY_TYPE}, item_id bigint, similarity double, start int"
    match_dfs = []
    for block_id in range(block_count):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block_id
        )
        block = docs.sparkSession.sparkContext.broadcast(block_items.toArrow())
        match_dfs.append(
            stage(
                map_slices(
                    select_keyed_texts(docs),
                    _LeakScanner(block, text_count, config),
                    schema,
                )
            )
        )
        block.destroy()
    leak = F.struct("item_id", "similarity", "start")
    leaks = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    return join_row_results(docs, leaks, _contamination_result)


def _contamination_result(found: Column) -> Column:
    return F.struct(
        found.isNotNull().alias("contaminated"),
        F.coalesce(found["leaks"], F.array()).alias("leaks"),
    )


def _with_common_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Add a `common` column: the item's shingles that occur in multiple distinct texts, with their text counts."""
    hashed_items = items.withColumn("text_hash", F.xxhash64("text"))
    shingle_fn = partial(_distinct_shingles, shingle_words=shingle_words)
    shingles = map_slices(
        hashed_items.select("text_hash", "text").distinct(),
        shingle_fn,
        "text_hash bigint, shingle bigint",
    )
    shared = lookup(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    common_by_text = shared.groupBy("text_hash").agg(
        F.collect_list(F.struct("shingle", "count")).alias("common")
    )
    return hashed_items.join(common_by_text, "text_hash", "left").drop("text_hash")


def _distinct_shingles(items: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    words = _normalise_words(items["text"])
    shingles = hash_ngrams(words.hashes(), shingle_words).view(np.int64)
    pairs = np.stack((items["text_hash"].to_numpy()[words.owners()], shingles))
    return np.unique(pairs[:, words.remaining() >= shingle_words], axis=1)


def _normalise_words(texts: pa.Array) -> Words:
    folded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    return Words(
        pc.replace_substring_regex(folded, _TYPOGRAPHY_PATTERN, " "), NOT_ALPHANUMERIC
    )


class _Shingles:
    """Shingle hashes at each word position in a batch of texts. Text `i` spans `hashes[starts[i]:stops[i]]`."""

    def __init__(self, texts: pa.Array, length: int):
        words = _normalise_words(texts)
        self.hashes = hash_ngrams(words.hashes(), length)
        self.starts = words.offsets[:-1].astype(np.int64)
        self.stops = np.maximum(self.starts, words.offsets[1:] - length + 1)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def window(self, text_idx: int, start: int, size: int) -> set[int]:
        return set(
            self.hashes[
                max(start, self.starts[text_idx]) : min(
                    start + size, self.stops[text_idx]
                )
            ].tolist()
        )


class _Segments(NamedTuple):
    """Indexed items or passages of `size` shingles each. A window needs at least `least_weight` to match one."""

    size: int
    least_weight: float
    items: np.ndarray
    starts: np.ndarray
    index: HammingIndex


class _Candidate(NamedTuple):
    """A document window and a segment it may match. `known_weight` is the window's weight in benchmark shingles."""

    known_weight: float
    text: int
    start: int
    item: int
    part_start: int


class _LeakScanner:
    """Finds each document's best window for each item in a block. Each task builds the block's index lazily."""

    def __init__(self, block: Broadcast, text_count: int, config: MatchConfig):
        self.block = block
        self.text_count = text_count
        self.matching = config
        self.items = None

    def __call__(self, docs: pa.RecordBatch) -> list:
        self.items = index = self.items or _BenchmarkIndex(
            self.block.value, self.text_count, self.matching
        )
        shingles = _Shingles(docs["text"], self.matching.shingle_words)
        search = _Search(shingles, *index.known_places(shingles), index.rare_weight)
        full_matches = index.copies(search)
        matches = full_matches | index.passages(search, full_matches)
        rows = [
            (doc, index.ids[item], -neg_similarity, start)
            for (doc, item), (neg_similarity, start) in matches.items()
        ]
        doc_indices, *columns = rows_to_columns(rows, 4)
        return [docs["key"].take(np.array(doc_indices, np.int64)), *columns]


class _Search:
    """Sliding-window search over documents. `known_positions` locates their shingles that occur in the benchmark."""

    def __init__(
        self,
        shingles: _Shingles,
        known_positions: np.ndarray,
        known_weights: np.ndarray,
        rare_weight: float,
    ):
        self.shingles = shingles
        self._known = known_positions
        self._texts = shingles.texts_at(known_positions)
        self._weight_before = np.append(0, np.cumsum(known_weights))
        self._components = np.full(len(shingles.hashes), math.sqrt(rare_weight))
        self._components[known_positions] = np.sqrt(known_weights)
        same_doc_as_previous = np.diff(self._texts, prepend=-1) == 0
        self._gaps = np.where(
            same_doc_as_previous,
            np.diff(known_positions, prepend=0),
            np.iinfo(np.int64).max,
        )

    def candidates(self, segment_groups: list[_Segments]) -> Iterator[_Candidate]:
        """Yield every window whose fingerprint is within the Hamming radius of a segment of the same size."""
        for batch_start in range(
            0, len(self._known) if segment_groups else 0, _SHINGLES_PER_BATCH
        ):
            anchors = np.arange(
                batch_start, min(batch_start + _SHINGLES_PER_BATCH, len(self._known))
            )
            windows = [self._heavy_windows(anchors, group) for group in segment_groups]
            bounds = [
                self._bounds(texts, starts, group.size)
                for group, (_, texts, starts) in zip(segment_groups, windows)
            ]
            fingerprints = WindowFingerprints(
                self.shingles.hashes, self._components, *np.hstack(bounds)
            )
            for group, columns, (window_starts, window_stops) in zip(
                segment_groups, windows, bounds
            ):
                window_idx, segment_idx = group.index.near(
                    fingerprints.between(window_starts, window_stops)
                )
                hits = (
                    *(column[window_idx] for column in columns),
                    group.items[segment_idx],
                    group.starts[segment_idx],
                )
                yield from map(_Candidate, *(column.tolist() for column in hits))

    def _heavy_windows(
        self, anchors: np.ndarray, segments: _Segments
    ) -> tuple[np.ndarray, ...]:
        """Return the known weight, text index and start of windows that meet the minimum weight, by descending weight.

        A window's anchor is its first benchmark shingle. Among windows with the same anchor, the one that starts at the
        anchor has the highest weight.
        """
        anchors = anchors[
            self._known_weights(anchors, self._known[anchors], segments.size)
            >= segments.least_weight
        ]
        counts = np.minimum(self._gaps[anchors], segments.size)
        starts = concat_ranges(self._known[anchors] - counts + 1, counts)
        anchors = np.repeat(anchors, counts)
        weights = self._known_weights(anchors, starts, segments.size)
        eligible = np.argsort(-weights)[
            : np.count_nonzero(weights >= segments.least_weight)
        ]
        return weights[eligible], self._texts[anchors[eligible]], starts[eligible]

    def _known_weights(
        self, anchors: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        _, stops = self._bounds(self._texts[anchors], starts, size)
        return (
            self._weight_before[np.searchsorted(self._known, stops)]
            - self._weight_before[anchors]
        )

    def _bounds(
        self, texts: np.ndarray, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(starts, self.shingles.starts[texts]), np.minimum(
            starts + size, self.shingles.stops[texts]
        )


class _BenchmarkIndex:
    """Fingerprint indexes for a benchmark block: one per item length and one for passages.

    Searches return a dict that maps `(document index, item index)` to the best window's `(-similarity, start)`.
    """

    def __init__(self, block: pa.Table, text_count: int, config: MatchConfig):
        self.ids = block["item_id"].to_pylist()
        self.matching = config
        self.shingles = shingles = _Shingles(
            block["text"].combine_chunks(), config.shingle_words
        )
        self.sizes = shingles.stops - shingles.starts
        positions = concat_ranges(shingles.starts, self.sizes)
        common_shingles = block["common"].combine_chunks().flatten().to_pylist()
        doc_freqs = {row["shingle"] % 2**64: row["count"] for row in common_shingles}
        counts = np.full(len(shingles.hashes), np.inf)
        counts[positions] = [
            doc_freqs.get(shingle, 1) for shingle in shingles.hashes[positions].tolist()
        ]

        # Weights are squared, smoothed IDFs. Shingles absent from the benchmark get a document frequency of 1.
        self.rare_weight = math.log1p(text_count) ** 2
        self.weights = {
            shingle: math.log1p(text_count / count) ** 2
            for shingle, count in doc_freqs.items()
        }
        position_weights = np.log1p(text_count / counts) ** 2
        self.components = np.sqrt(position_weights)
        self.known, first_indices = np.unique(
            shingles.hashes[positions], return_index=True
        )
        self.known_weights = position_weights[positions[first_indices]]
        self.may_be_known = np.zeros(1 << _PREFILTER_BITS, bool)
        self.may_be_known[self.known >> (64 - _PREFILTER_BITS)] = True

        self.item_weights = np.array(
            [self._weight(self._whole(item)) for item in range(len(self.ids))]
        )
        self.by_size = [
            self._items_of_size(size)
            for size in np.unique(self.sizes[self.sizes > 0]).tolist()
        ]
        self.passage_size = max(config.passage_words - config.shingle_words + 1, 1)
        starts = self._passage_starts(counts**2 <= text_count)
        self.by_passage = (
            [self._indexed(starts, self.passage_size, 1, 0)] if len(starts) else []
        )

    def known_places(self, docs: _Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of the document shingles that also occur in an item."""
        positions = np.flatnonzero(
            self.may_be_known[docs.hashes >> (64 - _PREFILTER_BITS)]
        )
        known_idx = np.searchsorted(self.known, docs.hashes[positions]).clip(
            max=len(self.known) - 1
        )
        is_known = (self.known[known_idx] == docs.hashes[positions]) & (
            positions < docs.stops[docs.texts_at(positions)]
        )
        return positions[is_known], self.known_weights[known_idx[is_known]]

    def copies(self, search: _Search) -> dict:
        """Find the best item-length windows that reach the threshold.

        Candidates whose weight is too low to equal the current best are skipped.
        """
        matches = {}
        cutoff = (-self.matching.threshold, math.inf)
        for known_weight, doc, start, item, _ in search.candidates(self.by_size):
            current_best = matches.get((doc, item), cutoff)
            if known_weight >= _min_shared_weight(
                self.item_weights[item], -current_best[0]
            ):
                if (
                    score := self._fit(item, search.shingles, doc, start)
                ) < current_best:
                    matches[doc, item] = score
        return matches

    def passages(self, search: _Search, full_matches: dict) -> dict:
        """Find verbatim passages for pairs not in `full_matches`, scoring the full item aligned at each passage."""
        matches = {}
        seen_alignments = set()
        size = self.passage_size
        for _, doc, start, item, passage_start in search.candidates(self.by_passage):
            item_start = start - passage_start + self.shingles.starts[item]
            if (doc, item) in full_matches or (
                doc,
                item,
                item_start,
            ) in seen_alignments:
                continue
            passage = self.shingles.window(item, passage_start, size)
            window = search.shingles.window(doc, start, size)
            is_in_bounds = (
                search.shingles.starts[doc]
                <= start
                <= search.shingles.stops[doc] - size
            )
            if is_in_bounds and self._cosine(passage, window) == 1:
                seen_alignments.add((doc, item, item_start))
                score = self._fit(item, search.shingles, doc, item_start)
                matches[doc, item] = min(score, matches.get((doc, item), score))
        return matches

    def _items_of_size(self, size: int) -> _Segments:
        items = np.flatnonzero(self.sizes == size)
        threshold = self.matching.threshold
        min_weight = _min_shared_weight(self.item_weights[items].min(), threshold)
        return self._indexed(self.shingles.starts[items], size, threshold, min_weight)

    def _passage_starts(self, is_distinctive: np.ndarray) -> np.ndarray:
        """Return the starts of passages made up of distinctive shingles, deduplicated within each item."""
        prefix_sums = lengths_to_offsets(is_distinctive)
        starts = np.flatnonzero(
            prefix_sums[self.passage_size :] - prefix_sums[: -self.passage_size]
            == self.passage_size
        )
        hashes = hash_ngrams(self.shingles.hashes, self.passage_size)[starts]
        return starts[
            np.unique(
                hashes + self.shingles.texts_at(starts).astype(np.uint64),
                return_index=True,
            )[1]
        ]

    def _indexed(
        self, starts: np.ndarray, size: int, threshold: float, min_weight: float
    ) -> _Segments:
        fingerprints = [
            WindowFingerprints(
                self.shingles.hashes, self.components, batch, batch + size
            ).between(batch, batch + size)
            for batch in np.array_split(
                starts, math.ceil(len(starts) * size / _SHINGLES_PER_BATCH)
            )
        ]
        index = HammingIndex(
            np.concatenate(fingerprints),
            hamming_radius_for_cosine(threshold, self.matching.tolerance),
        )
        return _Segments(
            size, min_weight, self.shingles.texts_at(starts), starts, index
        )

    def _fit(
        self, item: int, docs: _Shingles, doc: int, start: int
    ) -> tuple[float, int]:
        similarity = self._cosine(
            self._whole(item), docs.window(doc, start, self.sizes[item])
        )
        return -similarity, max(int(start - docs.starts[doc]), 0)

    def _whole(self, item: int) -> set[int]:
        return self.shingles.window(item, self.shingles.starts[item], self.sizes[item])

    def _cosine(self, left: set[int], right: set[int]) -> float:
        return round(
            self._weight(left & right)
            / math.sqrt(self._weight(left) * self._weight(right)),
            12,
        )

    def _weight(self, shingles: set[int]) -> float:
        common_weights = [
            self.weights[shingle] for shingle in self.weights.keys() & shingles
        ]
        return (
            math.fsum(common_weights)
            + (len(shingles) - len(common_weights)) * self.rare_weight
        )


def _min_shared_weight(item_weight: float, cosine: float) -> float:
    """Return the minimum shared weight needed to reach a cosine similarity of t: t^2 times the item's weight."""
    return (cosine**2 - _EPSILON) * item_weight
