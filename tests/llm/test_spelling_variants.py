"""Tests for word pairs at edit distance 1 and spelling variant groups against brute force. All data is synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents
from tests.support import make_df
from wakeline.llm.pivotal_grams import (
    select_min_weight_disjoint_grams,
    find_one_edit_pairs,
)
from wakeline.llm.spelling_variants import group_spelling_variants, extract_words


def brute_force_neighbours(words):
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        edits = {
            word[:pos] + letter + word[pos + 1 :]
            for pos in range(len(word))
            for letter in ("", *alphabet)
        }
        for other in filter(neighbours.__contains__, edits - {word}):
            neighbours[word].add(other)
            neighbours[other].add(word)
    return neighbours


def brute_force_variants(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbours = brute_force_neighbours(counts)
    most_frequent_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in most_frequent_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return Counter(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 9), min_size=5),
    st.integers(1, 3),
)
@settings(deadline=None, database=None)
def test_pivots_are_disjoint_with_minimum_total_weight(weights, num_pivots):
    positions = sorted(weights)
    disjoint_subsets = [
        subset
        for subset in combinations(positions, num_pivots)
        if all(b - a > 1 for a, b in pairwise(subset))
    ]
    pivots = select_min_weight_disjoint_grams(
        positions, [weights[pos] for pos in positions], num_pivots
    )
    assert pivots in disjoint_subsets and sum(map(weights.get, pivots)) == min(
        sum(map(weights.get, subset)) for subset in disjoint_subsets
    )


@pytest.mark.parametrize("max_bucket_pairs", [0, 2000, 10**12])
def test_finds_all_pairs_with_repeated_bigrams_and_bucket_splitting(
    spark, max_bucket_pairs
):
    rng, words = random.Random(2), set()
    for alphabet in [
        "ab",
        "aaaaaaab",
        "abc",
        "aéß😀",
        "abcdefghijklmnopqrstuvwxyz",
    ] * 500:
        word = "".join(rng.choices(alphabet, k=rng.randint(4, 13)))
        pos = rng.randint(0, len(word))
        words |= {
            word,
            word[:pos] + rng.choice(alphabet) + word[pos + rng.randint(0, 1) :],
        }
    neighbours = brute_force_neighbours(words)
    expected = {
        (word, other): 1 for word in words for other in neighbours[word] if word < other
    }
    words_df = make_df(spark, [(word,) for word in words], "word string").coalesce(3)
    assert (
        count_rows(find_one_edit_pairs(words_df, max_bucket_pairs), "word", "other")
        == expected
    )


def test_resolves_preferred_forms_with_ties_and_chains(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colon": 12,
        "coloz": 6,
        "cocoz": 3,
        "cocoa": 3,
        "colo": 9,
        "colourÿ": 2,
    }
    counts |= {
        "x" * 900: 6,
        "x" * 899: 3,
        "x" * 400 + "yy" + "x" * 498: 3,
        "x" * 400 + "y" + "x" * 499: 3,
    }
    occurrences = [word for word, n in counts.items() for _ in range(n)]
    words_df = make_df(
        spark,
        [(word, 0, 0) for word in occurrences + [None] * 3],
        "word string, n int, form int",
    )
    actual = count_rows(group_spelling_variants(words_df.coalesce(2)), "*")
    assert (
        actual == brute_force_variants(occurrences)
        and ("cocoz", "coloz", "colon", 3, 2, 6) in actual
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    docs = documents(
        spark, [(1, "ÉCOLE×Straße, naïve_WORDS9abcĀde"), *EDGE_CASE_ROWS] * 3
    )
    words = ["École×straße", "naïve", "words", "x" * 300_000]
    assert count_rows(extract_words(docs), "word") == {
        (word,): 3 for word in (*words, "abc", "de", "é")
    }
    assert count_rows(
        group_spelling_variants(extract_words(docs)), "root", "n_near"
    ) == {(word, 0): 1 for word in words}
    assert group_spelling_variants(extract_words(docs.limit(0))).collect() == []
