"""Tests for the prefix trie against a pure-Python reference built from full sequences. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from unittest import mock

from tests.llm.corpus import EDGE_CASE_TEXTS, count_rows
from tests.support import make_df
from wakeline.llm import prefix_trie as module
from wakeline.llm.id_digests import sha256_of_ids
from wakeline.llm.prefix_trie import build_prefix_trie
from wakeline.llm.queries import summarize_trie
from wakeline.llm.sequence_hash import SequenceHash

TURN_SCHEMA = "conv_id int, turn int, role string, text string"
FORK_SCHEMA = "conv_id int, base_id int, head_turns int"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(turns, forks):
    turns_by_conv = defaultdict(list)
    conv_ids_by_node = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    sorted_turns = sorted(
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in turns
    )
    for *_, role, text, conv_id in sorted_turns:
        turns_by_conv[conv_id].append((role, text))
    for conv_id, conv_turns in turns_by_conv.items():
        base_id, head_turns = forks.get(conv_id, (None, 0))
        sequence = (
            *turns_by_conv.get(base_id, [])[:head_turns],
            *conv_turns[head_turns:],
        )
        terminal_conv_ids[sequence].append(conv_id)
        for depth in range(len(sequence) + 1):
            conv_ids_by_node[sequence[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    parents = {
        node: min(conv_ids_by_node[node[:-1]]) for node in conv_ids_by_node if node
    }
    return Counter(
        (
            min(conv_ids),
            len(node),
            parents.get(node),
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
        )
        + (hash_ids(terminal_conv_ids[node]),)
        for node, conv_ids in conv_ids_by_node.items()
    )


def test_handles_forks_ties_nulls_and_long_conversations(spark, whole_or_sliced):
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("user", "hi"),
        ("use", "rhi"),
        ("bot", "é😀"),
        (None, None),
        ("", ""),
    ]
    turns = [
        (conv_id, rng.choice([None, 0, 1, 2, 5, 9]), *rng.choice(messages))
        for conv_id in range(-3, 120)
        for _ in range(rng.randint(1, 5))
    ]
    turns += [(200, turn // 2, "user", f"line {turn % 7}") for turn in range(300)] + [
        (201, 1, "user", "hi")
    ] * 80
    turns += [
        (conv_id, turn, "bot", text)
        for conv_id in (202, 203)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    forks = {
        conv_id: (rng.choice([0, 1, 2, 200, 999, conv_id]), rng.randrange(7))
        for conv_id in range(0, 120, 2)
    }
    forks |= {200: (1, 40), 201: (200, 70)}
    turns_df = make_df(
        spark, [*turns, (None, 0, "user", "lost")], TURN_SCHEMA
    ).selectExpr("*", "1 AS depth", "2 AS count")
    trie = build_prefix_trie(
        turns_df.coalesce(3),
        make_df(
            spark,
            [(conv_id, *fork) for conv_id, fork in forks.items()] * 2,
            FORK_SCHEMA,
        ),
    )
    assert count_rows(summarize_trie(trie), "*") == brute_force_trie(turns, forks)


def test_detects_hash_collisions_and_retries(spark):
    class InitiallyCollidingHash(SequenceHash):
        def term(self, lane, item, position):
            return super().term(lane, item if self.seed else "''", position)

    turns = [
        (conv_id, turn, "user", f"{conv_id % 4} {turn}")
        for conv_id in range(6)
        for turn in range(2)
    ]
    with mock.patch.object(module, "_groups", wraps=module._groups) as mock_groups:
        trie = build_prefix_trie(
            make_df(spark, turns, TURN_SCHEMA).coalesce(1),
            hashing=InitiallyCollidingHash(),
        )
    assert mock_groups.call_count == 2
    assert count_rows(summarize_trie(trie), "*") == brute_force_trie(turns, {})


def test_empty_input_returns_no_nodes(spark):
    assert (
        summarize_trie(build_prefix_trie(make_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )


def test_large_group_digest_matches_hash_of_full_id_list(spark):
    ids = spark.range(-50, 30_000).selectExpr("int(id % 1000 = 0) AS key", "id")
    expected = {
        (key, hash_ids(n for n in range(-50, 30_000) if (n % 1000 == 0) == key)): 1
        for key in (0, 1)
    }
    assert count_rows(sha256_of_ids(ids, ["key"], "id"), "*") == expected
