"""Finding personal data by bootstrapping, after Riloff and Jones (1999) and Agichtein and Gravano (2000).

Identifiers of a known form are the seeds. The one or two words before or after a mention are its patterns. Patterns
and the distinct identifiers they occur with form a graph, over which trust spreads in turns: a pattern is as good as
its identifiers, and an identifier as good as its patterns. So "call me on" learns from international numbers to find
a local one, which may in turn vouch for another phrase.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, lengths_to_offsets
from wakeline.llm.batches import rows_to_columns, map_slices, iter_slices
from wakeline.llm.identifiers import (
    IDENTIFIER_KINDS,
    may_contain_identifiers,
    find_known_identifiers,
    find_candidate_identifiers,
)
from wakeline.llm.rows import KEY_TYPE, join_row_results, select_keyed_texts
from wakeline.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import stage

LEARNED_KIND = "identifier"

_PHRASE_LENGTHS = (1, 2)
_MAX_FILTER_WORDS = 1 << 21
_COMBINED_BYTES = 16 << 20
"""Phrase counts over this much text are added up before they leave Python."""
_MENTIONS_SCHEMA = f"key {KEY_TYPE}, start int, end int, kind string, identifier bigint, patterns array<bigint>"


@dataclass(frozen=True)
class Bootstrap:
    """How cautiously new identifiers are learned."""

    min_support: int = 3
    """A pattern needs this many distinct trusted identifiers, so the copies of one text teach nothing."""
    min_selectivity: float = 0.25
    """This share of a phrase's uses in the whole corpus must be next to something like an identifier."""
    min_confidence: float = 0.5
    """A pattern is trusted from this mean confidence of its identifiers on, with one more counted as a miss."""
    max_turns: int = 4
    """How many steps trust may spread from the seeds. More turns find more, and drift further."""


def find_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `confidence` of the personal data in each `text`.

    Positions count code points from 0, `end` excluded. Spans come by start, then by kind in the order email, ip, card,
    phone, and those of different kinds may overlap. These four have confidence 1. Every mention of a learned
    identifier has the kind `identifier` and overlaps nothing. A text without any gets an empty list.
    """
    mentions = stage(
        map_slices(select_keyed_texts(docs), _extract_mentions, _MENTIONS_SCHEMA)
    )
    trusted = _propagate_confidence(
        stage(_build_pattern_graph(mentions, docs, bootstrap)), bootstrap
    )
    known = mentions.filter("kind IS NOT NULL").withColumn("confidence", F.lit(1.0))
    learned = (
        mentions.filter("kind IS NULL")
        .join(trusted, "identifier")
        .withColumn("kind", F.lit(LEARNED_KIND))
    )
    rank = F.array_position(F.lit([*IDENTIFIER_KINDS, LEARNED_KIND]), F.col("kind"))
    span = F.struct(
        "start",
        rank.alias("rank"),
        F.struct("kind", "start", "end", "confidence").alias("span"),
    )
    found = (
        known.unionByName(learned)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span))["span"].alias("spans"))
    )
    return join_row_results(
        docs,
        found,
        lambda facts: F.struct(F.coalesce(facts["spans"], F.array()).alias("spans")),
    )


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, bootstrap: Bootstrap
) -> DataFrame:
    """The distinct pairs of a selective `pattern` and an `identifier`, and whether that `is_seed`."""
    uses = mentions.select(F.explode("patterns").alias("pattern"), "identifier")
    pairs = stage(uses.groupBy("pattern", "identifier").count())
    patterns = pairs.groupBy("pattern").agg(
        F.count("*").alias("identifiers"), F.sum("count").alias("mentions")
    )
    supported = stage(
        patterns.filter(F.col("identifiers") >= bootstrap.min_support).withColumn(
            "phrase", _phrase_hash()
        )
    )
    count_uses = partial(
        _count_phrase_occurrences, wanted=_build_phrase_filter(supported)
    )
    phrases = map_slices(
        docs.select("text"),
        count_uses,
        "phrase bigint, uses bigint",
        slice_size=_COMBINED_BYTES,
    )
    selective = supported.join(
        phrases.groupBy("phrase").agg(F.sum("uses").alias("uses")), "phrase"
    ).filter(F.col("mentions") >= bootstrap.min_selectivity * F.col("uses"))
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .selectExpr("identifier", "true AS is_seed")
        .distinct()
    )
    edges = lookup(
        pairs.join(selective.select("pattern"), "pattern"), seeds, ["identifier"]
    )
    return edges.selectExpr("pattern", "identifier", "is_seed IS NOT NULL AS is_seed")


def _propagate_confidence(graph: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """The `confidence` of each trusted `identifier`: 1 for a seed, else the chance that not all its patterns err."""
    trusted = seeds = stage(
        graph.filter("is_seed").selectExpr("identifier", "1D AS confidence").distinct()
    )
    size, size_before = trusted.count(), 0
    for _ in range(bootstrap.max_turns):
        if size == size_before:
            break
        scored = (
            graph.join(trusted, "identifier", "left")
            .groupBy("pattern")
            .agg(
                F.expr("count(confidence) AS support"),
                F.expr("sum(confidence) / (count(*) + 1) AS reliability"),
            )
            .filter(
                (F.col("support") >= bootstrap.min_support)
                & (F.col("reliability") >= bootstrap.min_confidence)
            )
        )
        vouched = lookup(
            graph.filter("NOT is_seed"), scored, ["pattern"], "inner"
        ).groupBy("identifier")
        trusted = stage(
            seeds.union(
                vouched.agg(F.expr("round(1 - exp(sum(log1p(-reliability))), 6)"))
            )
        )
        size, size_before = trusted.count(), size
    return trusted


def _phrase_hash() -> Column:
    """A pattern is the hash of a phrase, with the side of the mention that it stands on in the lowest bit."""
    return F.shiftrightunsigned("pattern", 1)


def _build_phrase_filter(patterns: DataFrame) -> Broadcast:
    """A bit array of at most 16 MiB that lets all the patterns' phrases pass. Others that pass only cost time."""
    size = min(16 << patterns.count().bit_length(), _MAX_FILTER_WORDS)
    words = patterns.groupBy(F.expr(f"shiftright(phrase, 6) & {size - 1} AS word"))
    filled = words.agg(
        F.expr("bit_or(shiftleft(1L, int(phrase & 63))) AS bits")
    ).toArrow()
    bits = np.zeros(size, np.int64)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return patterns.sparkSession.sparkContext.broadcast(bits)


def _count_phrase_occurrences(docs: pa.RecordBatch, wanted: Broadcast) -> list:
    phrases, uses = np.hstack(
        [
            _count_filtered_phrases(docs["text"][part], wanted.value)
            for part in iter_slices(docs["text"])
        ]
    )
    distinct, numbers = np.unique(phrases, return_inverse=True)
    return [distinct, np.bincount(numbers, uses).astype(np.int64)]


def _count_filtered_phrases(
    texts: pa.Array, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words, passed = _tokenize_context(texts), []
    hashes = words.hashes()
    remaining = words.remaining()
    for length in _PHRASE_LENGTHS:
        phrases = (hash_ngrams(hashes, length) >> 1).view(np.int64)
        passes = (bits[(phrases >> 6) & (len(bits) - 1)] >> (phrases & 63)) & 1 == 1
        passed.append(phrases[passes & (remaining >= length)])
    return np.unique(np.concatenate(passed), return_counts=True)


def _tokenize_context(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _extract_mentions(docs: pa.RecordBatch) -> list:
    """Every known or possible identifier with its patterns. A possible one has no `kind`."""
    rows, holders = [], []
    for number, text in enumerate(
        docs["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ):
        if may_contain_identifiers(text):
            known = list(find_known_identifiers(text))
            for start, end, kind in [
                *known,
                *((*span, None) for span in find_candidate_identifiers(text, known)),
            ]:
                rows.append(
                    (
                        len(holders),
                        start,
                        end,
                        kind,
                        xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1,
                    )
                )
            holders.append(number)
    *places, kinds, identifiers = rows_to_columns(rows, 5)
    texts, starts, ends = np.array(places, np.int64)
    docs = docs.take(np.array(holders, np.int64))
    words = _tokenize_context(docs["text"])
    origins = words.text_starts[texts]
    patterns = _extract_context_patterns(words, texts, origins + starts, origins + ends)
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 0b10)
    starts, ends = (
        at
        - np.searchsorted(continuations, origins + at)
        + np.searchsorted(continuations, origins)
        for at in (starts, ends)
    )
    return [docs["key"].take(texts), starts, ends, kinds, identifiers, patterns]


def _extract_context_patterns(
    words: Words, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """For each mention, the phrases of its text that end just before it or start just after it."""
    hashes = np.append(words.hashes(), np.uint64(0))
    before = np.searchsorted(words.ends, starts, "right")
    after = np.searchsorted(words.starts, ends)
    patterns, fits = [], []
    for length in _PHRASE_LENGTHS:
        phrases = hash_ngrams(hashes, length).view(np.int64)
        for side, first in enumerate((before - length, after)):
            patterns.append(phrases.take(first, mode="clip") & ~1 | side)
            fits.append(
                (words.offsets[texts] <= first)
                & (first + length <= words.offsets[texts + 1])
            )
    fits = np.column_stack(fits)
    return to_list_array(
        lengths_to_offsets(fits.sum(axis=1)), np.column_stack(patterns)[fits]
    )
