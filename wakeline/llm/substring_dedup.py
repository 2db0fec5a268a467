"""Substring deduplication: remove passages that also occur in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns each window of words an anchor: its n-gram with the lowest
hash. Identical windows have the same anchor, and most adjacent windows share one. Documents are joined on their
anchors, but only to the anchor's `source`, the first document that contains it. This keeps the join linear: a passage
in a billion documents yields only a billion seeds. Each seed is extended in both directions against a source excerpt.

A window that is missing from the source may still be duplicated among other documents with the same anchor. These few
unresolved windows are matched in a second pass, using the whole window as the anchor. The result is therefore exact,
barring 64-bit hash collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    list_lengths,
    parent_indices,
    find_indices,
    run_bounds,
    mix64,
)
from wakeline.llm.batches import rows_to_columns, map_slices, make_sliced_udf
from wakeline.llm.repeats import distinct_texts
from wakeline.llm.rows import KEY_TYPE, join_row_results
from wakeline.llm.words import Words, hash_ngrams
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import stage

_TILE_WORDS = 128
"""Tile size in words. Sources are joined to their duplicates as excerpts: a tile plus a window margin on each side."""

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove from each `text` every `min_words`-word sequence that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected in the original
    input, not in the text left after removal. Adds `n_words` (before removal), `n_removed` and `repeats`, the maximal
    removed spans as zero-based word indices with an exclusive `stop`. The remaining text keeps its whitespace, and null
    text stays null. Passages repeated only within one id are retained. `anchor_words` only affects performance: shorter
    anchors are fewer, but produce more chance matches.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be positive")
    search = _Search(min_words, min(anchor_words, min_words))
    texts = distinct_texts(docs)
    anchors = stage(
        map_slices(
            texts, search.anchors, f"key {KEY_TYPE}, anchor bigint, at int, times int"
        )
    )
    candidates = texts.join(
        _collect_source_excerpts(stage(_find_seed_matches(anchors)), texts, search),
        "key",
    )
    spans = map_slices(
        candidates,
        search.extend,
        f"key {KEY_TYPE}, start int, stop int, unsettled bigint",
    )
    remove_udf = make_sliced_udf(_remove_spans, _RESULT_SCHEMA)
    return join_row_results(
        docs,
        _collect_duplicate_spans(spans),
        lambda result: remove_udf("text", result["stretches"]),
    )


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """Match documents to the source of each shared anchor. An anchor is `contested` if it occurs more than twice."""
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.struct("key", "at")).alias("source"),
            F.max("key.id").alias("last_id"),
            (F.sum("times") > 2).alias("contested"),
        )
        .filter("source.key.id < last_id")
    )
    seeds = lookup(anchors.drop("at"), shared_anchors, ["anchor"], "inner").filter(
        "key != source.key OR times > 1"
    )
    return seeds.selectExpr(
        "key",
        "anchor",
        "contested",
        "source.key AS source",
        "source.at",
        f"source.at DIV {_TILE_WORDS} AS tile",
    )


def _collect_source_excerpts(
    seeds: DataFrame, texts: DataFrame, search: "_Search"
) -> DataFrame:
    """Collect the source excerpts containing each document's seeds. The document's length bounds their number."""
    required_tiles = seeds.groupBy(F.col("source").alias("key")).agg(
        F.collect_set("tile").alias("tiles")
    )
    schema = f"source {KEY_TYPE}, tile bigint, first int, excerpt string"
    excerpts = map_slices(texts.join(required_tiles, "key"), search.excerpts, schema)
    seed = F.struct("anchor", "at", "contested")
    by_tile = seeds.groupBy("key", "source", "tile").agg(
        F.collect_set(seed).alias("seeds")
    )
    source = F.struct(
        "excerpt", "first", "seeds", F.expr("source.id < key.id").alias("earlier")
    )
    return (
        by_tile.join(excerpts, ["source", "tile"])
        .groupBy("key")
        .agg(F.collect_list(source).alias("sources"))
    )


def _collect_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans that match a source, plus unresolved windows found in an earlier document."""
    duplicate_windows = (
        spans.filter("unsettled IS NOT NULL")
        .groupBy("unsettled")
        .agg(F.min("key.id").alias("first_id"), F.max("key.id").alias("last_id"))
        .filter("first_id < last_id")
    )
    duplicate_spans = lookup(spans, duplicate_windows, ["unsettled"]).filter(
        "unsettled IS NULL OR first_id < key.id"
    )
    return duplicate_spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("stretches")
    )


class _WinnowedTexts:
    """The sliding windows of a batch of texts, identified by start index, and the anchors selected by winnowing."""

    def __init__(self, texts: pa.Array, window_words: int, anchor_words: int):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        ngram_hashes = hash_ngrams(self.hashes, anchor_words)
        # Pack the position into the low bits so that the minimum identifies the leftmost n-gram with the lowest hash.
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        ngrams_per_window = window_words - anchor_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        self.windows = np.flatnonzero(self.words.remaining() >= window_words)
        anchor_positions = (rolling_min[self.windows] & 0xFFFFFFFF).view(np.int64)
        bounds = run_bounds(anchor_positions)
        self.windows_per_anchor = np.diff(bounds)
        self.anchor_at = anchor_positions[bounds[:-1]]
        self.anchor_hash = ngram_hashes[self.anchor_at].view(np.int64)
        self.anchor_text = (
            np.searchsorted(self.words.offsets, self.anchor_at, "right") - 1
        )


@dataclass(frozen=True)
class _Search:
    window_words: int
    anchor_words: int

    def anchors(self, docs: pa.RecordBatch) -> list:
        """Return each text's distinct anchors with their first position and occurrence count."""
        winnowed = _WinnowedTexts(docs["text"], self.window_words, self.anchor_words)
        _, first_idx, counts = np.unique(
            _encode_text_anchor_pairs(winnowed.anchor_text, winnowed.anchor_hash),
            return_index=True,
            return_counts=True,
        )
        first_idx, counts = np.sort(first_idx), counts[np.argsort(first_idx)]
        text_idx = winnowed.anchor_text[first_idx]
        positions = winnowed.anchor_at[first_idx] - winnowed.words.offsets[text_idx]
        return [
            docs["key"].take(text_idx),
            winnowed.anchor_hash[first_idx],
            positions,
            counts,
        ]

    def excerpts(self, docs: pa.RecordBatch) -> list:
        """Extract each text's requested `tiles`, with margins covering every window whose anchor starts in the tile."""
        words = Words(docs["text"])
        text_idx = parent_indices(list_lengths(docs["tiles"]))
        tiles = docs["tiles"].flatten().to_numpy()
        starts = np.maximum(
            tiles * _TILE_WORDS - (self.window_words - self.anchor_words), 0
        )
        stops = np.minimum(
            (tiles + 1) * _TILE_WORDS + self.window_words, words.counts[text_idx]
        )
        passages = map(
            words.passage,
            words.offsets[text_idx] + starts,
            words.offsets[text_idx] + stops,
        )
        return [docs["key"].take(text_idx), tiles, starts, list(passages)]

    def extend(self, docs: pa.RecordBatch) -> list:
        """Return the spans that each text shares with earlier `sources`, and the windows that remain unresolved."""
        winnowed = _WinnowedTexts(docs["text"], self.window_words, self.anchor_words)
        match_start, match_stop, is_earlier, is_contested = (
            np.repeat(values, winnowed.windows_per_anchor)
            for values in self._matches(winnowed, docs["sources"])
        )
        in_source = (match_start <= winnowed.windows) & (
            winnowed.windows + self.window_words <= match_stop
        )
        duplicates = winnowed.windows[in_source & is_earlier]
        unresolved = winnowed.windows[~in_source & is_contested]
        starts, stops = _merge_intervals(
            duplicates, duplicates + self.window_words, touching=False
        )
        window_hashes = hash_ngrams(winnowed.hashes, self.window_words)[
            unresolved
        ].view(np.int64)
        hashes = pa.concat_arrays(
            [pa.nulls(len(starts), pa.int64()), pa.array(window_hashes)]
        )
        starts = np.concatenate((starts, unresolved))
        stops = np.concatenate((stops, unresolved + self.window_words))
        text_idx = np.searchsorted(winnowed.words.offsets, starts, "right") - 1
        return [
            docs["key"].take(text_idx),
            starts - winnowed.words.offsets[text_idx],
            stops - winnowed.words.offsets[text_idx],
            hashes,
        ]

    def _matches(
        self, winnowed: _WinnowedTexts, source_lists: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's extended match bounds, whether its source is earlier, and its `contested` flag."""
        sources = source_lists.flatten()
        excerpts = Words(sources.field("excerpt"))
        seeds = sources.field("seeds").flatten()
        seed_source = parent_indices(list_lengths(sources.field("seeds")))
        seed_keys = _encode_text_anchor_pairs(
            parent_indices(list_lengths(source_lists))[seed_source],
            seeds.field("anchor").to_numpy(),
        )
        seed_idx = find_indices(
            seed_keys,
            _encode_text_anchor_pairs(winnowed.anchor_text, winnowed.anchor_hash),
        )
        has_seed = seed_idx >= 0
        seed_idx = seed_idx[has_seed]
        text_idx = winnowed.anchor_text[has_seed]
        text_pos = winnowed.anchor_at[has_seed]
        source_idx = seed_source[seed_idx]
        excerpt_offset = (
            seeds.field("at").to_numpy()[seed_idx]
            - sources.field("first").to_numpy()[source_idx]
        )
        source_pos = excerpts.offsets[source_idx] + excerpt_offset
        source_hashes = excerpts.hashes()
        max_before = np.minimum(
            text_pos - winnowed.words.offsets[text_idx], excerpt_offset
        )
        max_after = np.minimum(
            winnowed.words.offsets[text_idx + 1] - text_pos,
            excerpts.counts[source_idx] - excerpt_offset,
        )

        start = winnowed.anchor_at.copy()
        stop = winnowed.anchor_at.copy()
        lookback = self.window_words - self.anchor_words
        start[has_seed] -= _match_lengths(
            winnowed.hashes,
            text_pos - 1,
            source_hashes,
            source_pos - 1,
            -1,
            max_before.clip(max=lookback),
        )
        stop[has_seed] += _match_lengths(
            winnowed.hashes,
            text_pos,
            source_hashes,
            source_pos,
            1,
            max_after.clip(max=self.window_words),
        )
        is_earlier, is_contested = np.zeros((2, len(has_seed)), bool)
        is_earlier[has_seed] = np.asarray(sources.field("earlier"))[source_idx]
        is_contested[has_seed] = np.asarray(seeds.field("contested"))[seed_idx]
        return start, stop, is_earlier, is_contested


def _encode_text_anchor_pairs(texts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Encode each (text index, anchor hash) pair as a single 64-bit key."""
    return mix64(texts.astype(np.uint64)).view(np.int64) ^ anchors


def _match_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in the given direction, up to the pair's limit."""
    lengths = np.zeros(len(left_pos), np.int64)
    active, step = np.flatnonzero(limits > 0), 0
    while len(active):
        active = active[
            left[left_pos[active] + direction * step]
            == right[right_pos[active] + direction * step]
        ]
        step += 1
        lengths[active] = step
        active = active[limits[active] > step]
    return lengths


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray, touching: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals. If `touching` is true, also merge adjacent ones."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1] + touching
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _remove_spans(texts: pa.Array, stretch_lists: pa.Array) -> list:
    words = Words(texts)
    results = [
        (text, count, 0, [])
        for text, count in zip(
            texts.cast(pa.binary()).to_pylist(), words.counts.tolist()
        )
    ]
    for i in np.flatnonzero(list_lengths(stretch_lists)):
        starts, stops = (
            field.to_numpy() for field in stretch_lists[i].values.flatten()
        )
        starts, stops = _merge_intervals(starts, stops, touching=True)
        retained_starts = [
            words.text_starts[i],
            *words.ends[words.offsets[i] + stops - 1],
        ]
        retained_stops = [
            *words.starts[words.offsets[i] + starts],
            words.text_starts[i + 1] - 1,
        ]
        head, *tail = (
            words.data[start:stop]
            for start, stop in zip(retained_starts, retained_stops)
        )
        deduped = b"".join([head, *map(bytes.lstrip, tail)])
        results[i] = (
            deduped,
            words.counts[i],
            (stops - starts).sum(),
            list(zip(starts.tolist(), stops.tolist())),
        )
    return rows_to_columns(results, 4)
