"""Tests for CRF forward-backward against enumeration, and for quality classification of unseen documents."""

import zlib
from itertools import product
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tests.support import make_df
from wakeline.llm import quality, queries
from wakeline.llm.crf import ChainBatch, make_chain_loss
from wakeline.llm.quality import score_quality, train_quality_model


def good_line(seed: object, length: int = 20) -> str:
    return random_text(length, seed).capitalize() + "."


def junk_line(seed: object, length: int = 20) -> str:
    """Return a line of synthetic, deliberately corrupted text."""
    return random_text(length, seed).upper().replace(" ", "### ")


def make_labelled_docs(spark):
    line_factories = (junk_line, good_line)
    texts = [
        "\n".join(
            line_factories[doc_id % 2]((doc_id, i), 5 + doc_id % 30)
            for i in range(1 + doc_id % 5)
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, [*enumerate(texts), (3, None)]), make_df(
        spark, labels, "doc_id bigint, quality int"
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    chains = ChainBatch(np.array([3, 1, 6, 2]))
    scores = np.random.default_rng(0).normal(0, 2, 12)
    expected_marginals, expected_agreements = [], 0.0
    for chain_scores in np.split(scores, chains.offsets[1:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain_scores))))
        agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(labellings @ chain_scores + coupling * agreements)
        expected_marginals += list(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    actual_marginals, actual_agreements = chains.marginals(scores, coupling)
    assert [*actual_marginals, actual_agreements] == pytest.approx(
        [*expected_marginals, expected_agreements]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    chains = ChainBatch(np.array([4, 1, 5]))
    line_weights = chains.shares(rng.integers(1, 50, 10))
    loss = make_chain_loss(
        rng.normal(size=(10, 3)), line_weights, chains, np.array([1, 0, 1]), 0.1
    )
    params = rng.normal(size=4)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    model = train_quality_model(*make_labelled_docs(spark))
    lines = [good_line(i) for i in range(3000)] + [junk_line(i) for i in range(1000)]
    scored = score_quality(
        documents(
            spark, [(1, "\n".join(lines)), (None, good_line(0)), *EDGE_CASE_ROWS]
        ),
        model,
    )
    scores = collect_by_id(scored, "score")
    line_scores = collect_by_id(scored, "line_scores")[1]
    assert (
        min(line_scores[:2999]) > 0.9
        and max(line_scores[3001:]) < 0.1
        and scores[None] > 0.9
    )
    line_sizes = [len(line.replace(" ", "").encode()) for line in lines]
    assert scores[1] == pytest.approx(np.average(line_scores, weights=line_sizes))
    assert all(
        0 <= scores[doc_id] <= bool((text or "").strip())
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, labels = make_labelled_docs(spark)
    model, repartitioned_model = (
        train_quality_model(df, labels, 40, max_lines=80)
        for df in (docs, docs.repartition(7))
    )
    assert (
        model.weights.tolist()
        == repartitioned_model.weights.tolist()
        != train_quality_model(docs, labels).weights.tolist()
    )


def test_training_does_not_truncate_documents(spark):
    docs = documents(
        spark,
        [
            (num_lines, "\n".join(map(good_line, range(num_lines))))
            for num_lines in (3, 500, 700, 2000)
        ],
    )
    with mock.patch.object(quality, "fit") as mock_fit:
        train_quality_model(
            docs, docs.selectExpr("doc_id", "1 AS quality"), max_lines=1500
        )
    assert sorted(np.diff(mock_fit.call_args.args[2].offsets)) == [3, 500, 700]


def test_scores_are_one_half_without_training_labels(spark):
    docs, labels = make_labelled_docs(spark)
    scores = collect_by_id(
        score_quality(docs.dropna(), train_quality_model(docs, labels.limit(0))),
        "score",
    )
    assert list(scores.values()) == pytest.approx([0.5] * 200)


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, large_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    held_out = [
        label
        for label in table(large_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )
