"""Tests for the minimal perfect hash and for line deduplication with broadcast and distributed indexes."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    random_text,
    run_documents_sql,
)
from tests.support import assert_tables_equal, settings
from wakeline.llm import queries
from wakeline.llm.line_dedup import MAX_BROADCAST_INDEX_BYTES, drop_repeated_lines
from wakeline.llm.perfect_hash import PerfectHash


@pytest.fixture(
    params=[MAX_BROADCAST_INDEX_BYTES.default, -1], ids=["broadcast", "spread"]
)
def either_index(spark, request):
    with settings(spark, {MAX_BROADCAST_INDEX_BYTES.name: request.param}):
        yield


def brute_force(records: list[tuple], min_documents: int) -> Counter:
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, text)
        for doc_id, text in records
    ]
    ranks_by_line = defaultdict(set)
    for _, rank, text in ranked:
        for line in (text or "").split("\n"):
            ranks_by_line[line.encode().strip().lower()].add(rank)

    def should_keep(line: str, rank: float) -> bool:
        key = line.encode().strip().lower()
        return (
            len(key.decode()) < 10
            or len(ranks_by_line[key]) < min_documents
            or rank == min(ranks_by_line[key])
        )

    results = Counter()
    for doc_id, rank, text in ranked:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, rank)]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high, low = np.random.default_rng(size).integers(0, 2**64, (2, size), np.uint64)
    high[: size // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(
        PerfectHash(perfect_hash.level_sizes, perfect_hash.bits).slots(high, low)
    ) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(*np.ones((2, 2), np.uint64))


def test_query_matches_reference_sql(spark, data_dir, either_index):
    assert_tables_equal(
        queries.line_dedup(spark, data_dir),
        run_documents_sql(queries.LINE_DEDUP_SQL, data_dir),
    )


@pytest.mark.parametrize("min_documents", [2, 4])
def test_matches_brute_force_with_many_shards_skew_and_edge_cases(
    spark, either_index, min_documents
):
    rng = random.Random(1)
    lines = [random_text(4, i) for i in range(300)] + [
        "Accept all cookies",
        " ACCEPT ALL COOKIES\r",
    ] * 80
    lines += [
        "",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "  nine char  ",
        "\N{NO-BREAK SPACE}Accept all cookies",
    ] * 3
    records = [
        (rng.randrange(150), "\n".join(rng.choices(lines, k=rng.randrange(9))))
        for _ in range(200)
    ]
    records += [
        records[0],
        (None, "\n".join(lines)),
        (500, "\n".join(lines * 100)),
        *EDGE_CASE_ROWS,
    ]
    result = drop_repeated_lines(
        documents(spark, records), min_documents=min_documents, shard_lines=7
    )
    assert count_rows(result, "doc_id", "text", "n_lines", "n_dropped") == brute_force(
        records, min_documents
    )


def test_corpus_without_cross_document_duplicates_is_unchanged(spark, either_index):
    records = [(1, "a line of its own\na line of its own"), (2, "and a different one")]
    assert count_rows(
        drop_repeated_lines(documents(spark, records)), "doc_id", "text"
    ) == Counter(records)
