"""Tests for min-cost flow optimality, per-source target allocation, and sampling to those targets."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import count_rows
from tests.support import make_df, collect_rows, settings
from wakeline.llm import queries
from wakeline.llm.flow import STEPS_PER_PASS, min_cost_flow
from wakeline.llm.mixing import cycling_weights, mix_sources

SCHEMA = "doc_id bigint, text string, source string"


def allocation_cost(sizes: list[int], allocated: list[int]) -> int:
    return sum(
        -(-word * STEPS_PER_PASS // size)
        for size, total in zip(sizes, allocated)
        for word in range(1, total + 1)
    )


@pytest.mark.parametrize("seed", range(25))
def test_flow_has_minimum_cost_among_maximum_flows(seed):
    rng = random.Random(seed)
    pool_sources = [rng.sample("abc", count) for count in (2, 2, 1)]
    sizes = [rng.randint(0, 3) for _ in pool_sources]
    quotas = {name: rng.randint(0, 4) for name in "abc"}
    arcs = [(pool, name) for pool, names in enumerate(pool_sources) for name in names]

    def score_allocation(amounts: tuple[int, ...]) -> tuple[int, int]:
        pool_totals = [0] * len(sizes)
        source_totals = Counter()
        for (pool, name), amount in zip(arcs, amounts):
            pool_totals[pool] += amount
            source_totals[name] += amount
        is_feasible = source_totals <= Counter(quotas) and all(
            total <= 2 * size for total, size in zip(pool_totals, sizes)
        )
        return (
            (sum(pool_totals), -allocation_cost(sizes, pool_totals))
            if is_feasible
            else (-1, 0)
        )

    flows = min_cost_flow(sizes, pool_sources, quotas, max_passes=2)
    assert score_allocation([flows[pool][name] for pool, name in arcs]) == max(
        map(score_allocation, product(range(5), repeat=len(arcs)))
    )


def test_targets_are_capped_at_three_times_source_size_and_excess_is_redistributed(
    spark,
):
    counts = {"Z": 700, "a": 10, "b": 100, "é": 0, None: 190}
    records = [
        (doc_id, "word " * 10, source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    docs = make_df(spark, [*records, (1, None, "é"), (None, " ", "b")], SCHEMA)
    weights = cycling_weights(docs)
    assert dict(weights.collect()) == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    mix = mix_sources(docs, weights)
    targets = {"Z": 6700 / 3, "a": 300, "b": 3000, "é": 0, None: 13400 / 3}
    assert dict(mix.targets.select("source", "target").collect()) == pytest.approx(
        targets
    )
    assert dict(
        mix.documents.groupBy("source").sum("taken").collect()
    ) == pytest.approx(targets, abs=5)
    copies = count_rows(
        mix.corpus().where("source = 'a'"), "doc_id", "copy_no", "taken_for"
    )
    assert copies == Counter(product(range(10), range(3), "a"))


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 100
        + [["web", "science"]] * 60
        + [["science", "science"]] * 20
        + [[], None] * 10
    )
    records = [(doc_id, "word " * 10, tags) for doc_id, tags in enumerate(memberships)]
    docs = make_df(spark, records, "doc_id bigint, text string, tags array<string>")
    weights = make_df(
        spark, [("web", 1), ("science", 1), ("absent", 5)], "source string, weight int"
    )
    corpus = mix_sources(docs, weights, F.col("tags"), share=0.8).corpus()
    assert count_rows(corpus, "taken_for", "copy_no") == {
        ("web", 0): 80,
        ("science", 0): 80,
    }
    assert corpus.where("NOT array_contains(tags, taken_for)").isEmpty()


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_df(
        spark,
        [(i // 2, "word " * (1 + i // 2 % 7), "only") for i in range(400)],
        SCHEMA,
    )
    weights = make_df(spark, [("only", 1.0)], "source string, weight double")

    def collect_sample(df, seed):
        return collect_rows(
            mix_sources(df, weights, share=0.5, seed=seed).documents, "doc_id", "taken"
        )

    baseline = collect_sample(docs, seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_sample(docs.repartition(5), seed=1)
            == baseline
            != collect_sample(docs, seed=2)
        )


def test_source_mix_query_meets_targets_within_tolerance(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir).toPandas()
    assert (
        mixed["doc_id"].is_unique
        and (mixed["taken"] / mixed["size"]).isin([0, 1, 2, 3]).all()
    )
    by_source = mixed.groupby("source")
    assert (by_source["size"].sum() == by_source["source_size"].first()).all()
    assert by_source["target"].first().sum() == pytest.approx(mixed["size"].sum())
    assert (
        (by_source["taken"].sum() - by_source["target"].first()).abs()
        <= by_source["size"].max() / 2 + 1
    ).all()
    assert (
        (by_source["taken"].sum() / by_source["target"].first() - 1).abs() <= 0.02
    ).all()
