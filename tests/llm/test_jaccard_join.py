"""Tests for the Jaccard similarity join against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    replace_random_words,
    brute_force_components,
    random_text,
    split_words,
    run_documents_sql,
    words,
)
from tests.support import assert_tables_equal, make_df, settings
from wakeline.config import MAX_BROADCAST_ROWS
from wakeline.llm import queries
from wakeline.llm.jaccard_join import drop_near_copies, near_duplicate_classes
from wakeline.llm.links import local_connected_components
from wakeline.llm.minhash import BayesianPruning, minhash_signatures


def brute_force(records: list[tuple], threshold: float) -> Counter:
    token_lists = [split_words(text) for _, text in records]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = len(shingles[i] & shingles[j])
        return (
            overlap > 0
            and overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold
        )

    return brute_force_components([doc_id for doc_id, _ in records], is_near_duplicate)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_documents_sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir)
    assert_tables_equal(queries.near_duplicate_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("threshold", "parts"), [(0.8, (512, 256)), (0.8, (16, 5)), (0.5, (40, 20))]
)
def test_matches_brute_force_across_thresholds_and_tile_sizes(spark, threshold, parts):
    original = random_text(200, "crowd")
    chain_words = words(500, "chain")
    passage = random_text(60, "passage")
    long_text = random_text(20_000, "long")
    records = [(i, replace_random_words(original, i % 6, i)) for i in range(120)]
    records += [
        (400 - step, " ".join(chain_words[8 * step : 8 * step + 100]))
        for step in range(45)
    ]
    records += [(i, f"{passage} {random_text(i % 40, i)}") for i in range(500, 560)]
    records += [
        (600, random_text(8, "tie")),
        (601, random_text(9, "tie")),
        (602, long_text),
        (603, replace_random_words(long_text, 300, "long")),
    ]
    records += [
        (700, "two words"),
        (701, " two\nwords"),
        (702, "two"),
        (703, "Two words"),
        (700, "same id"),
    ]
    records += [
        (None, original),
        (None, "no id"),
        (None, "no id"),
        records[0],
        records[1],
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
    ]
    result = near_duplicate_classes(
        documents(spark, records), threshold, bucket_part=parts[0], block_part=parts[1]
    )
    assert count_rows(result, "doc_id", "n_links", "class_id") == brute_force(
        records, threshold
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_text(100, "text")
    records = [
        (2, text, "c"),
        (2, text, "b"),
        (2, text, "b"),
        (3, replace_random_words(text, 1, 0), "a"),
        (4, "", "d"),
        (5, "", "e"),
    ]
    result = near_duplicate_classes(
        make_df(spark, records, "doc_id bigint, text string, source string")
    )
    assert count_rows(result.filter("kept"), "doc_id", "source") == Counter(
        [(2, "b"), (4, "d"), (5, "e")]
    )


def test_deduplicates_on_current_or_original_text_with_broadcast_disabled(spark):
    article, other, story = (
        "\n".join(random_text(15, (name, line)) for line in range(30)) for name in "abc"
    )
    originals = [
        (1, article),
        (2, f"{article}\nmore"),
        (3, other),
        (4, f"{other}\nfour"),
        (5, f"{other}\nfive"),
    ]
    originals += [
        (6, article),
        (7, f"{random_text(400, 7)}\n{story}"),
        (None, article),
        *EDGE_CASE_ROWS,
    ]
    retained_rows = [
        (1, article),
        (4, "four"),
        (6, "not from its original"),
        (7, story),
        (None, "no id"),
        *EDGE_CASE_ROWS,
    ]
    duplicate_rows = [
        (2, "more"),
        (5, "five"),
        (8, replace_random_words(story, 1, 8)),
        (None, story),
        (1, article),
        (None, "no id"),
    ]
    blank_rows = [row for row in EDGE_CASE_ROWS if not split_words(row[1])]
    docs = documents(spark, retained_rows + duplicate_rows + EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS owner", "2 AS key", "3 AS _work_0"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_ROWS.name: 0}
    ):
        deduped = drop_near_copies(docs, documents(spark, originals))
        assert count_rows(deduped, "doc_id", "text") == Counter(
            retained_rows + blank_rows
        )
    assert deduped.dtypes == docs.dtypes


@pytest.mark.parametrize(("shared", "survivors"), [(800, 300), (400, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    unions = np.random.default_rng(shared).integers(0, 2**64, (300, 1000), np.uint64)
    n_exclusive = (1000 - shared) // 2
    left = minhash_signatures(list(unions[:, n_exclusive:]))
    right = minhash_signatures(list(unions[:, :-n_exclusive]))
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(shared / 1000, abs=0.01)
    assert jaccard_estimates.var() == pytest.approx(
        shared / 1000 * (1 - shared / 1000) / 128, rel=0.25
    )
    assert (
        BayesianPruning(0.8, 1e-6).survivors(left, right, np.eye(300, dtype=bool)).sum()
        == survivors
    )


def test_local_connected_components_on_permuted_path_graph():
    path = np.random.default_rng(0).permutation(np.arange(1, 1000))
    assert local_connected_components(1001, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 999,
        1000,
    ]
