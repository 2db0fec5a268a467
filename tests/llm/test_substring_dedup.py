"""Tests for seed-and-extend substring deduplication against a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    split_words,
    run_documents_sql,
)
from tests.support import assert_tables_equal
from wakeline.llm import queries
from wakeline.llm.substring_dedup import remove_repeated_passages


def brute_force(records: list[tuple], window_size: int) -> Counter:
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in records
    ]
    min_rank_by_window = {}
    for _, rank, words in sorted(ranked, key=lambda row: -row[1]):
        min_rank_by_window |= {
            tuple(words[pos : pos + window_size]): rank
            for pos in range(len(words) - window_size + 1)
        }
    results = Counter()
    for doc_id, rank, words in ranked:
        starts = [
            pos
            for pos in range(len(words) - window_size + 1)
            if min_rank_by_window[tuple(words[pos : pos + window_size])] < rank
        ]
        removed_positions = {
            pos + offset for pos in starts for offset in range(window_size)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def assert_matches_brute_force(
    spark, records: list[tuple], window_size: int = 50, anchor_size: int = 20
) -> None:
    result = remove_repeated_passages(
        documents(spark, records), window_size, anchor_size
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result
    )
    assert actual == brute_force(records, window_size)


def test_substring_dedup_query_matches_reference_sql(spark, tiny_dir):
    expected = run_documents_sql(queries.SUBSTRING_DEDUP_SQL, tiny_dir)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_tables_equal(queries.substring_dedup(spark, tiny_dir), expected)


@pytest.mark.parametrize(("size", "anchor"), [(13, 3), (12, 12)])
def test_handles_frequent_anchor_matches_in_two_word_vocabulary(spark, size, anchor):
    rng = random.Random(size)
    records = [
        (rng.randrange(30), " ".join(rng.choices("ab", k=rng.randrange(400))))
        for _ in range(40)
    ]
    assert_matches_brute_force(spark, records, size, anchor)


def test_handles_near_duplicates_common_passages_long_texts_and_edge_cases(spark):
    original = random_text(600, "original")
    passage = random_text(70, "passage")
    long_text = random_text(30_000, "long")
    records = [
        (doc_id, replace_random_words(original, 6, doc_id)) for doc_id in range(20)
    ]
    records += [
        (
            20,
            f"{random_text(30, 'a')} {' '.join(passage.split()[10:55])} {random_text(30, 'b')}",
        )
    ]
    records += [
        (
            doc_id,
            f"{random_text(doc_id % 9, doc_id)}\n{passage}\t{random_text(5, -doc_id)}",
        )
        for doc_id in range(21, 200)
    ]
    records += [
        (200, long_text),
        (201, replace_random_words(long_text, 100, "long")),
        (202, "la " * 900),
        (203, "la " * 50),
        (204, "la " * 49),
    ]
    records += [
        (-5, passage[::-1]),
        (-5, passage[::-1]),
        (-5, f"{passage[::-1]} more"),
        (None, passage[::-1]),
    ]
    assert_matches_brute_force(spark, [*records, records[3], *EDGE_CASE_ROWS])


def test_duplicate_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    passage = random_text(300, "passage")
    result = remove_repeated_passages(
        documents(spark, [(1, passage), (2, f"A  b\n\n{passage} c\td\n"), (3, None)])
    )
    assert collect_by_id(result, "text") == {1: passage, 2: "A  b\n\nc\td\n", 3: None}
    assert collect_by_id(result, "repeats") == {1: [], 2: [(2, 302)], 3: []}
