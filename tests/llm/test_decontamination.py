"""Tests for SimHash fingerprints, the Hamming index and benchmark leak detection, including brute-force comparisons."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    table,
    words,
)
from tests.support import make_df
from wakeline.llm import queries
from wakeline.llm.decontamination import MatchConfig, find_benchmark_leaks
from wakeline.llm.line_dedup import drop_repeated_lines
from wakeline.llm.simhash import (
    HammingIndex,
    WindowFingerprints,
    project_features,
    hamming_radius_for_cosine,
)


def make_benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


def cosine_similarity(*texts):
    left, right = (
        {slice_words(text, pos, pos + 5) for pos in range(len(text.split()) - 4)}
        for text in texts
    )
    return len(left & right) / (len(left) * len(right)) ** 0.5


def runs(text, length):
    tokens = re.findall(r"[^\W_]+", text.casefold())
    return [
        tuple(tokens[pos : pos + length]) for pos in range(len(tokens) - length + 1)
    ]


def brute_force_leaks(text, items, threshold):
    """Compare each item with the text at every word offset, including partial overlaps at either end."""
    item_freq = Counter(shingle for _, item in items for shingle in set(runs(item, 5)))

    def squared_norm(shingles):
        return math.fsum(
            math.log1p(len(items) / max(item_freq[shingle], 1)) ** 2
            for shingle in shingles
        )

    doc_shingles, leaks = runs(text, 5), []
    for item_id, item in items:
        item_shingles, similarity_matches, passage_matches = runs(item, 5), [], []
        for start in range(1 - len(item_shingles), len(doc_shingles)):
            window = set(doc_shingles[max(start, 0) : start + len(item_shingles)])
            if shared := window.intersection(item_shingles):
                candidate = -round(
                    squared_norm(shared)
                    / math.sqrt(
                        squared_norm(window) * squared_norm(set(item_shingles))
                    ),
                    12,
                ), max(start, 0)
                rare_shingles = (
                    (pos, s)
                    for pos, s in enumerate(item_shingles, start)
                    if item_freq[s] ** 2 <= len(items)
                )
                matched = {
                    pos
                    for pos, s in rare_shingles
                    if 0 <= pos < len(doc_shingles) and doc_shingles[pos] == s
                }
                similarity_matches += [candidate] * (-candidate[0] >= threshold)
                passage_matches += [candidate] * any(
                    matched.issuperset(range(pos, pos + 4)) for pos in matched
                )
        for neg_similarity, start in sorted(similarity_matches or passage_matches)[:1]:
            leaks.append((item_id, pytest.approx(-neg_similarity), start))
    return leaks


@pytest.mark.parametrize("size", [1, 14, 255, 300, 2000])
def test_fingerprints_match_signs_of_summed_projections(size):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 1500, np.uint64)
    weights = rng.uniform(0.5, 10, 1500)
    starts = rng.permutation(max(len(hashes) - size + 1, 0))[:200]
    expected = [
        (
            project_features(hashes[i:][:size], weights[i:][:size]).sum(axis=0) > 0
        ).tolist()
        for i in starts
    ]
    actual = WindowFingerprints(hashes, weights, starts, starts + size).between(
        starts, starts + size
    )
    assert np.unpackbits(actual.view(np.uint8), axis=1).tolist() == expected


@pytest.mark.parametrize(("size", "shift"), [(5, 1), (50, 10), (50, 5), (50, 0)])
def test_hamming_radius_bounds_false_negative_rate_at_threshold(size, shift):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, 2000 * (size + shift), np.uint64
    )
    starts = np.arange(0, len(hashes), size + shift)
    windows = WindowFingerprints(
        hashes, np.ones(len(hashes)), starts, starts + size + shift
    )
    original, shifted = (
        windows.between(offsets, offsets + size) for offsets in (starts, starts + shift)
    )
    distances = np.bitwise_count(original ^ shifted).sum(axis=1)
    radius = hamming_radius_for_cosine(1 - shift / size, 0.01)
    assert np.mean(distances > radius) <= 0.02 < np.mean(distances > radius - 4)


@pytest.mark.parametrize("radius", [0, 3, 7, 9, 41])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, (200, 2), np.uint64)
    bit_flips = [rng.permutation(128) < i % (radius + 4) for i in range(4000)]
    probes = rng.choice(indexed, 4000) ^ np.packbits(bit_flips, axis=1).view(np.uint64)
    expected = np.nonzero(
        np.bitwise_count(probes[:, None] ^ indexed).sum(axis=2) <= radius
    )
    assert list(zip(*HammingIndex(indexed, radius).near(probes))) == list(
        zip(*expected)
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_leaks_match_brute_force(spark, threshold):
    rng = random.Random(0)
    instruction = random_text(12, "instruction")
    items = [(i, random_text(5 + 3 * i, i)) for i in range(16)]
    items += [(i, f"{instruction} {random_text(i - 13, i)}") for i in range(16, 24)]
    items += [
        (i, f"{random_text(15, 'story')} {random_text(10, i)}") for i in range(24, 27)
    ]
    records = []
    for doc_id in range(150):
        doc_words = words(rng.choice((0, 2, 20)), ("before", doc_id))
        for _, item in rng.sample(items, rng.randint(1, 2)):
            leaked_words = item.split()[rng.choice((0, 0, 1, 9)) :]
            for edit in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(leaked_words))
                leaked_words[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), (doc_id, edit)
                )
            doc_words += leaked_words + words(rng.choice((0, 20)), ("after", doc_id))
        records.append((doc_id, " ".join(doc_words)))
    result = find_benchmark_leaks(
        documents(spark, records), make_benchmark(spark, items), MatchConfig(threshold)
    )
    assert collect_by_id(result, "leaks") == {
        doc_id: brute_force_leaks(text, items, threshold) for doc_id, text in records
    }


def test_detects_copies_at_threshold_with_passage_matching_disabled(spark):
    items = [(i, random_text(54, i)) for i in range(100)]
    excerpts = [(i, slice_words(text, 0, 44 - i % 2)) for i, text in items]
    docs = documents(
        spark,
        [
            (i, f"{random_text(30, 'a')} {excerpt} {random_text(30, 'b')}")
            for i, excerpt in excerpts
        ],
    )
    result = find_benchmark_leaks(
        docs, make_benchmark(spark, items), MatchConfig(passage_words=100)
    )
    assert collect_by_id(result, "leaks.similarity") == {
        i: [] if i % 2 else [0.8] for i, _ in items
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_detects_copies_of_any_length_at_any_offset(spark, block_bytes):
    items = [
        (length, random_text(length, length)) for length in (5, 14, 15, 33, 59, 400)
    ]
    records = [
        (
            length,
            f"{random_text(length % 7, 'before')} {text} {random_text(length % 3, 'after')}",
        )
        for length, text in items
    ]
    records += [
        (1000, f"{random_text(50_000, 'long')} {items[3][1]}"),
        (1001, f"{random_text(8180, 'edge')} {items[3][1]} more"),
    ]
    records += [
        (1002, "“" + items[1][1].upper().replace(" ", ",\n") + "”"),
        (None, items[0][1]),
        records[0],
    ]
    partial_copies = [(2000, items[4][1][:150]), (2001, items[4][1][150:300])]
    records += partial_copies
    clean = [
        (2002, "too short"),
        (2003, slice_words(items[4][1], 0, 7)),
        (2004, slice_words(items[4][1], 7, 14)),
        *EDGE_CASE_ROWS,
    ]
    edge_case_items = [
        items[0],
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, random_text(20, "unused")),
    ]
    docs = documents(spark, records + clean)
    result = find_benchmark_leaks(
        docs, make_benchmark(spark, items + edge_case_items), block_bytes=block_bytes
    )
    expected = {length: [(length, 1.0, length % 7)] for length, _ in items} | {
        doc_id: [] for doc_id, _ in clean
    }
    expected |= {
        1000: [(33, 1.0, 50_000)],
        1001: [(33, 1.0, 8180)],
        1002: [(14, 1.0, 0)],
        None: [(5, 1.0, 0)],
    }
    expected |= {
        doc_id: [(59, pytest.approx(cosine_similarity(items[4][1], text)), 0)]
        for doc_id, text in partial_copies
    }
    assert collect_by_id(result, "leaks") == expected
    assert result.filter("contaminated").count() == len(records)


def test_reports_exact_similarity_for_edited_copies(spark):
    items = [(i, random_text(35 + i % 40, i)) for i in range(200)]
    records = [
        (
            i,
            f"{random_text(30, 'a')} {replace_random_words(text, 1, i)} {random_text(30, 'b')}",
        )
        for i, text in items
    ]
    leaks = collect_by_id(
        find_benchmark_leaks(documents(spark, records), make_benchmark(spark, items)),
        "leaks",
    )
    assert sum(map(len, leaks.values())) >= 0.95 * len(items)
    for i, text in items:
        shingles = [
            " ".join(text.split()[pos : pos + 5])
            for pos in range(len(text.split()) - 4)
        ]
        overlap_ratio = np.mean(
            [f" {shingle} " in records[i][1] for shingle in shingles]
        )
        assert [leak.similarity for leak in leaks[i]] in (
            [],
            [pytest.approx(overlap_ratio)],
        )


def test_flags_passages_of_at_least_eight_words(spark):
    item = random_text(54, "item")
    excerpts = {
        100 * size + pos: slice_words(item, pos, pos + size)
        for size in (7, 8, 13, 33)
        for pos in range(55 - size)
    }
    records = [
        (doc_id, f"{random_text(60, 'a')} {excerpt} {random_text(60, 'b')}")
        for doc_id, excerpt in excerpts.items()
    ]
    records.append((0, " ".join(reversed(item.split()))))
    leaks = collect_by_id(
        find_benchmark_leaks(
            documents(spark, records), make_benchmark(spark, [(1, item)])
        ),
        "leaks",
    )
    for doc_id, _ in records:
        size, pos = divmod(doc_id, 100)
        assert leaks[doc_id] == (
            [(1, pytest.approx((size - 4) / 50), 60 - pos)] if size >= 8 else []
        )


def test_detects_item_after_line_dedup_removes_inner_lines(spark):
    item = "\n".join(
        (random_text(24, "head"), random_text(25, "inner"), random_text(3, "tail"))
    )
    docs = documents(
        spark,
        [(i, f"{random_text(20, i)} {item} {random_text(20, -i)}") for i in (1, 2, 3)],
    )
    deduped = drop_repeated_lines(docs).select("doc_id", "text")
    result = find_benchmark_leaks(deduped, make_benchmark(spark, [(1, item)])).collect()
    assert [row.doc_id for row in result if item in row.text] == [1]
    assert sorted(row.doc_id for row in result if row.contaminated) == [1, 2, 3]


def test_detects_short_items_with_one_word_replaced(spark):
    items = [(i, random_text(16 + i % 13, i)) for i in range(130)]
    records = [
        (
            i,
            f"{random_text(30, 'a')} {replace_random_words(text, 1, i)} {random_text(30, 'b')}",
        )
        for i, text in items
    ]
    result = find_benchmark_leaks(
        documents(spark, records), make_benchmark(spark, items)
    )
    assert collect_by_id(result, "leaks.item_id") == {i: [i] for i, _ in items}


def test_passage_shared_by_few_items_matches_each_item(spark):
    items = [
        (i, f"{random_text(30, ('story', i // 3))} {random_text(20, i)}")
        for i in range(30)
    ]
    result = find_benchmark_leaks(
        documents(spark, [(1, slice_words(items[0][1], 5, 20))]),
        make_benchmark(spark, items),
    )
    assert collect_by_id(result, "leaks.item_id") == {1: [0, 1, 2]}


def test_detects_all_truncated_copies_at_threshold(spark):
    items = [(i, random_text(54, i)) for i in range(100)]
    records = [
        (i, f"{random_text(30, 'a')} {slice_words(text, 0, 44)} {random_text(30, 'b')}")
        for i, text in items
    ]
    leaks = collect_by_id(
        find_benchmark_leaks(documents(spark, records), make_benchmark(spark, items)),
        "leaks",
    )
    tied_starts = range(20, 31)
    for i, _ in items:
        assert leaks[i] in [[(i, 0.8, start)] for start in tied_starts]


def test_detects_copies_above_threshold_without_passage_match(spark):
    instruction = random_text(20, "instruction")
    items = [(i, f"{instruction} {random_text(3, i)}") for i in range(50)]
    items += [(i, random_text(8, i)) for i in range(50, 60)]
    records = [(i, " ".join(text.split()[-7:])) for i, text in items]
    leaks = collect_by_id(
        find_benchmark_leaks(documents(spark, records), make_benchmark(spark, items)),
        "leaks",
    )
    for i, _ in items:
        assert [(leak.item_id, leak.similarity >= 0.8) for leak in leaks[i]] == [
            (i, True)
        ]


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = random_text(60, "instruction")
    benchmark = make_benchmark(
        spark, [(i, f"{instruction} {random_text(6, i)}") for i in range(50)]
    )
    docs = documents(
        spark,
        [
            (1, f"{instruction} {random_text(6, 'other')}"),
            (2, f"{instruction} {random_text(6, 7)}"),
        ],
    )
    assert collect_by_id(find_benchmark_leaks(docs, benchmark), "leaks") == {
        1: [],
        2: [(7, 1.0, 0)],
    }
    assert collect_by_id(
        find_benchmark_leaks(docs, benchmark.limit(0)), "contaminated"
    ) == {1: False, 2: False}


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [item["text"].casefold() for item in table(data_dir, "benchmark")]
    casefolded_texts = {
        doc["doc_id"]: doc["text"].casefold() for doc in table(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in casefolded_texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )


def test_flags_documents_containing_passages_after_line_dedup(spark, large_dir):
    passages = {
        passage
        for item in table(large_dir, "benchmark")
        for passage in runs(item["text"], 8)
    }
    deduped = drop_repeated_lines(
        queries.read_table(spark, large_dir, "documents")
    ).select("doc_id", "text")
    result = find_benchmark_leaks(
        deduped, queries.read_table(spark, large_dir, "benchmark")
    ).collect()
    expected = {
        row.doc_id for row in result if not passages.isdisjoint(runs(row.text or "", 8))
    }
    assert expected and {row.doc_id for row in result if row.contaminated} == expected
