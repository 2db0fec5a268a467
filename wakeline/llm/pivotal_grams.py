"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are sorted by ascending frequency, and a word's three rarest form its prefix. An edit changes at most one of two
non-overlapping bigrams, so two such bigrams are selected from the prefix as pivots. For two words one edit apart, the
one whose prefix ends earlier in the sort order then has a pivot in the other's prefix, at the same position or, if
their lengths differ, an adjacent one.

There are few distinct bigrams, so in a large vocabulary even rare ones produce skewed buckets. These are split by edit
position: words one edit apart match on all characters outside some two-character segment.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import map_rows
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.sources.scratch import stage

MIN_WORD_LENGTH = 4

_PREFIX_GRAMS = 3
_MAX_PREFIX_GRAMS_WITH_TIES = 7
"""A pivot is preceded by at most two identical bigrams, and an edit can add two more. A prefix therefore also includes
ties with its last bigram, up to the fifth occurrence."""
_MAX_RANKED_GRAMS = 1 << 16
_SEGMENT_LENGTH = 2
_LONG_WORD_BYTES = 256
"""Longer words are verified separately, because Spark's `levenshtein` takes quadratic time even with a threshold."""
_GRAMS_TYPE = "array<struct<gram: string, place: int>>"
_SIGNATURE_SCHEMA = f"word string, letters bigint, last_rank int, prefix {_GRAMS_TYPE}, pivots {_GRAMS_TYPE}"
# Possible length differences of the other word (`growth`) and the resulting changes in bigram position (`shift`).
_EDIT_OFFSETS_SQL = "stack(5, 0, 0, 1, 0, 1, 1, -1, 0, -1, -1) AS (growth, shift)"


def find_one_edit_pairs(words: DataFrame, max_bucket_pairs: int = 1 << 18) -> DataFrame:
    """Return all pairs, with `word` < `other`, that differ by one inserted, deleted or substituted code point.

    `words` must be a materialized table of distinct words, none shorter than `MIN_WORD_LENGTH`. Buckets with more than
    `max_bucket_pairs` candidate pairs are split, which does not affect the result.
    """
    signatures = stage(
        map_rows(
            words.select("word"),
            partial(_compute_signatures, _broadcast_gram_ranks(words)),
            _SIGNATURE_SCHEMA,
        )
    )
    word_cols = ("word", "letters", "last_rank")
    prefixes = signatures.selectExpr(*word_cols, "inline(prefix)").selectExpr(
        "*", "0 AS growth", "0 AS shift"
    )
    pivots = signatures.selectExpr(*word_cols, "inline(pivots)").selectExpr(
        "*", _EDIT_OFFSETS_SQL
    )
    prefixes, pivots = _assign_buckets(prefixes), _assign_buckets(pivots)
    skewed_buckets = materialize_and_broadcast_if_small(
        _find_skewed_buckets(prefixes, pivots, max_bucket_pairs)
    )

    left, right = (
        _split_skewed_buckets(side, skewed_buckets).select("key", *word_cols)
        for side in (pivots, prefixes)
    )
    candidates = (
        left.alias("a")
        .join(right.hint("merge").alias("b"), "key")
        .filter("a.last_rank <= b.last_rank")
    )
    # An edit removes at most one character and adds at most one. This check is much cheaper than the edit distance.
    filtered = candidates.filter(
        "bit_count(a.letters ^ b.letters) <= 2 AND a.word != b.word"
    )
    verified = filtered.filter(
        f"octet_length(a.word) > {_LONG_WORD_BYTES} OR levenshtein(a.word, b.word, 1) = 1"
    )
    pairs = verified.selectExpr(
        "least(a.word, b.word) AS word", "greatest(a.word, b.word) AS other"
    ).distinct()
    is_short = (
        F.greatest(F.octet_length("word"), F.octet_length("other")) <= _LONG_WORD_BYTES
    )
    return stage(pairs).filter(
        is_short | _is_one_edit_apart(F.col("word"), F.col("other"))
    )


def select_min_weight_disjoint_grams(
    positions: Sequence[int], weights: Sequence[int], wanted: int = 2
) -> tuple[int, ...]:
    """Return the positions of `wanted` non-overlapping bigrams with minimum total weight, using dynamic programming.

    `positions` must be in ascending order. `best[n]` is the minimum-weight selection from the first `n` bigrams, and
    each pass increases the selection size by one.
    """
    best = [(0, ())] * (len(positions) + 1)
    for _ in range(wanted):
        previous_best, best = best, [(float("inf"), ())]
        for i, (position, weight) in enumerate(zip(positions, weights)):
            overlaps = i > 0 and positions[i - 1] == position - 1
            total, selected = previous_best[i - overlaps]
            best.append(min(best[-1], (total + weight, (*selected, position))))
    return best[-1][1]


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check for edit distance 1 by binary searching for the common prefix and comparing the suffixes after the edit.

    The words must be distinct and differ in length by at most one.
    """

    def extend_prefix(length: Column, step: Column) -> Column:
        return F.when(
            F.left(word, length + step) == F.left(other, length + step), length + step
        ).otherwise(length)

    prefix_length = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), extend_prefix
    )
    suffix_length = F.greatest(F.length(word), F.length(other)) - prefix_length - 1
    return F.right(word, suffix_length) == F.right(other, suffix_length)


def _broadcast_gram_ranks(words: DataFrame) -> Broadcast:
    """Broadcast the rank and count of the `_MAX_RANKED_GRAMS` most frequent bigrams.

    Ranks start at 1 and increase with frequency. All other bigrams sort before these.
    """
    grams = words.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)(?=(..))"))).alias("gram")
    )
    top_grams = (
        grams.groupBy("gram")
        .count()
        .orderBy(F.desc("count"), "gram")
        .limit(_MAX_RANKED_GRAMS)
        .collect()
    )
    ranks = {
        gram: (rank, count)
        for rank, (gram, count) in enumerate(reversed(top_grams), start=1)
    }
    return words.sparkSession.sparkContext.broadcast(ranks)


def _compute_signatures(ranks: Broadcast, words: Iterator[tuple]) -> Iterator[tuple]:
    get_rank_and_count = ranks.value.get
    for (word,) in words:
        grams = list(map("".join, pairwise(word)))
        ranked = (
            (get_rank_and_count(gram, (0, 0)), gram, position)
            for position, gram in enumerate(grams)
        )
        rarest = heapq.nsmallest(_MAX_PREFIX_GRAMS_WITH_TIES, ranked)
        cutoff = rarest[_PREFIX_GRAMS - 1]
        prefix = [entry[1:] for entry in rarest if entry[:2] <= cutoff[:2]]
        by_position = sorted(
            (position, count) for (_, count), _, position in rarest[:_PREFIX_GRAMS]
        )
        pivots = [
            (grams[position], position)
            for position in select_min_weight_disjoint_grams(*zip(*by_position))
        ]
        yield word, sum({1 << ord(letter) % 63 for letter in word}), cutoff[0][
            0
        ], prefix, pivots


def _assign_buckets(grams: DataFrame) -> DataFrame:
    """Bucket rows by bigram, position and word length. Pivots use the position and length expected in a match."""
    shifted = grams.withColumns(
        {"place": F.expr("place + shift"), "length": F.expr("length(word) + growth")}
    )
    return shifted.filter("place BETWEEN 0 AND length - 2").selectExpr(
        "*", "xxhash64(gram, place, length) AS bucket"
    )


def _find_skewed_buckets(
    prefixes: DataFrame, pivots: DataFrame, max_pairs: int
) -> DataFrame:
    """Return the buckets with more than `max_pairs` candidate pairs that are worth splitting.

    Splitting replicates each word once per segment, so it only helps when the row count exceeds the word length.
    """
    grams = prefixes.withColumn("is_pivot", F.lit(False)).unionByName(
        pivots.withColumn("is_pivot", F.lit(True))
    )
    is_skewed = f"double(count_if(is_pivot)) * count_if(NOT is_pivot) > {max_pairs} AND count(*) > max(length)"
    return (
        grams.groupBy("bucket")
        .agg(F.expr(is_skewed).alias("is_crowded"))
        .filter("is_crowded")
    )


def _split_skewed_buckets(grams: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Add the join `key`. Words in skewed buckets get one key per segment that could contain the edit.

    A shifted bigram must follow the edit. If the word lengths differ, an unshifted bigram must precede it.
    """
    start = f"if(growth != 0 AND shift = 0, place - place % {_SEGMENT_LENGTH}, 0)"
    segments = f"if(is_crowded, sequence({start}, if(shift != 0, place, length - 1), {_SEGMENT_LENGTH}), NULL)"
    outside_segment = (
        f"left(word, stretch), right(word, length - stretch - {_SEGMENT_LENGTH})"
    )
    exploded = lookup(grams, skewed_buckets, ["bucket"]).selectExpr(
        "*", f"explode_outer({segments}) AS stretch"
    )
    return exploded.withColumn(
        "key",
        F.expr(f"if(is_crowded, xxhash64(bucket, stretch, {outside_segment}), bucket)"),
    )
