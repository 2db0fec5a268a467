"""Tests for NN-descent embedding deduplication against an all-pairs comparison, using random vectors."""

import math
from collections import Counter
from unittest import mock

import numpy as np

from tests.llm.corpus import count_rows, brute_force_components, table
from tests.support import make_df
from wakeline.llm import embedding_dedup, queries
from wakeline.llm.embedding_dedup import NNDescentConfig, near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(records: list[tuple]) -> Counter:
    def normalise(vector: list | None) -> np.ndarray | None:
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [normalise(vector) for _, vector, _ in records]
    blocking_keys = [
        None if v is None or label is None else (label, len(v))
        for v, (*_, label) in zip(unit_vectors, records)
    ]
    return brute_force_components(
        [vec_id for vec_id, *_ in records],
        lambda i, j: blocking_keys[i]
        and blocking_keys[i] == blocking_keys[j]
        and unit_vectors[i] @ unit_vectors[j] >= 0.98,
    )


def make_clusters(sizes: list[int], noise: float, seed: int = 0) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return np.vstack(
        [rng.normal(size=32) + noise * rng.normal(size=(size, 32)) for size in sizes]
    ).tolist()


def test_matches_brute_force_on_pairs_clusters_chains_and_edge_cases(spark):
    vectors = make_clusters([300, 20, *[2] * 60, *[1] * 200], noise=0.12)
    vectors += [[math.cos(step / 7), math.sin(step / 7)] for step in range(20)]
    records = [(i, vector, 1) for i, vector in enumerate(vectors)]
    records += [
        (1000 + i, vectors[0], label) for i, label in enumerate([1, 1, 2, None, None])
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    records += [(2000 + i, vector, 3) for i, vector in enumerate(edge_cases * 2)]
    records += [
        (None, vectors[1], 1),
        (None, [5.0], 1),
        records[-40],
        (0, [1.0, 2.0, 3.0], 1),
    ]
    result = near_duplicate_vectors(make_df(spark, records, SCHEMA))
    assert count_rows(result, "vec_id", "n_links", "component_id") == brute_force(
        records
    )
    assert result.filter(
        "kept != (vec_id <=> component_id) OR audited_recall < 1"
    ).isEmpty()


def test_nn_descent_finds_all_cluster_links_from_short_neighbour_lists(spark):
    records = [
        (i, vector, 0) for i, vector in enumerate(make_clusters([90], noise=0.05))
    ]
    undersized_config = NNDescentConfig(
        list_size=2, orderings=2, tile_size=2, min_recall=0
    )
    result = near_duplicate_vectors(
        make_df(spark, records, SCHEMA), descent=undersized_config
    )
    assert count_rows(result, "n_links", "component_id") == {(89, 0): 90}


def test_audit_measures_recall_and_extends_search_below_min_recall(spark):
    records = [
        (i, vector, 0) for i, vector in enumerate(make_clusters([2] * 400, noise=0.08))
    ]
    vectors = make_df(spark, records, SCHEMA)

    def measure_recall(
        max_attempts: int, min_recall: float = 0.9
    ) -> tuple[float, float]:
        config = NNDescentConfig(
            orderings=1, tile_size=1, min_recall=min_recall, max_attempts=max_attempts
        )
        result = near_duplicate_vectors(vectors, descent=config)
        return result.selectExpr("avg(n_links)", "max(audited_recall)").first()

    true_recall, audited_recall = measure_recall(max_attempts=1, min_recall=0)
    assert abs(true_recall - audited_recall) < 0.01 and audited_recall < 0.9
    assert min(measure_recall(max_attempts=4)) >= 0.9
    assert measure_recall(max_attempts=1) == (
        np.mean([n_links for _, n_links, _ in brute_force(records)]),
        1.0,
    )


def test_recall_is_null_when_audited_vectors_have_no_links(spark):
    records = [
        (i, vector, 0) for i, vector in enumerate(make_clusters([1] * 20, noise=0))
    ]
    assert count_rows(
        near_duplicate_vectors(make_df(spark, records, SCHEMA)), "audited_recall"
    ) == {(None,): 20}


def test_neighbour_lists_stay_bounded_for_nested_clusters(spark):
    centres = np.array(make_clusters([4], noise=0.1))
    rng = np.random.default_rng(5)
    vectors = np.repeat(centres, 150, axis=0) + 0.01 * rng.normal(size=(600, 32))
    records = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    with mock.patch.object(
        embedding_dedup, "_tallies", wraps=embedding_dedup._tallies
    ) as tallies_spy:
        result = near_duplicate_vectors(
            make_df(spark, records, SCHEMA), descent=NNDescentConfig(min_recall=0)
        )
    assert count_rows(result, "vec_id", "n_links", "component_id") == brute_force(
        records
    )
    assert tallies_spy.call_args.args[0].filter("size(neighbours) > 64").isEmpty()


def test_high_dimensional_anisotropic_vectors_match_brute_force_near_threshold(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9801, 0.9799] * 150:
        base, orthogonal = np.linalg.qr(
            np.column_stack((2 + rng.normal(size=768), rng.normal(size=768)))
        )[0].T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    records = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    result = near_duplicate_vectors(make_df(spark, records, SCHEMA))
    assert count_rows(result, "vec_id", "n_links", "component_id") == brute_force(
        records
    )


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    records = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in table(data_dir, "embeddings")
    ]
    records += [
        (-1 - vec_id, [0.0, *vector[1:]], label)
        for vec_id, vector, label in records[:50]
    ]
    make_df(spark, records, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert result.filter("n_links > 0").count() > 50
    assert count_rows(result, "vec_id", "n_links", "component_id") == brute_force(
        records
    )
