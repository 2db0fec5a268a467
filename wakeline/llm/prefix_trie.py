"""Prefix trie over conversations, used to estimate the savings from prefix caching or tree packing.

Texts are read once, and each turn is stored as a content hash. Forked conversations are never concatenated: their
prefix fingerprints are derived from those of the base conversation's head and their own turns. Prefixes with equal
fingerprints form a node, which is checked for collisions by verifying that its members share the same parent and last
turn. No step iterates over the trie level by level, regardless of its depth.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.sequence_hash import SequenceHash
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.sequences import Sequences
from wakeline.sources.published import create_empty_df
from wakeline.sources.scratch import stage

_FORKS_SCHEMA = "conv_id bigint, base_id bigint, head_turns bigint"
_NODE_KEY = ["depth", "fingerprint"]


@dataclass(frozen=True)
class Trie:
    """Result of `build_prefix_trie`. A node is identified by its `depth` and `conv_id`, its smallest member id."""

    nodes: DataFrame
    """One row per node with `parent_conv_id`, member count (`n_convs`), child count (`n_children`) and the subtree
    totals `n_leaves` and `saved_tokens`. Each node saves its last turn's length in code points times `n_convs - 1`."""
    ends: DataFrame
    """Maps each conversation (`member_id`) to its terminal node."""


def build_prefix_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    hashing: SequenceHash = SequenceHash(),
) -> Trie:
    """Build the prefix trie of conversations (`conv_id`, `turn`, `role`, `text`), with an empty root at depth 0.

    A row of `forks` (`conv_id`, `base_id`, `head_turns`) replaces a conversation's first `head_turns` turns with the
    base conversation's first `head_turns` original turns, or all of them if it has fewer. A conversation left without
    turns ends at the root. If it has several fork rows, the smallest is used. Null or negative `head_turns` means 0.

    Turns are ordered by `turn` (nulls first), then by role and text (nulls treated as empty). Duplicate rows count as
    separate turns. Rows with a null `conv_id` and extra columns are ignored. Empty input yields no nodes. Texts and
    conversations may have any length. On a fingerprint collision, the grouping is retried with the next seed.
    """
    stored = _materialize_turns(turns)
    fork_specs = _resolve_forks(
        stored,
        create_empty_df(turns.sparkSession, _FORKS_SCHEMA) if forks is None else forks,
    )
    while True:
        prefixes = stage(
            _rebuild_forked_prefixes(
                _hash_original_prefixes(stored, hashing), fork_specs, hashing
            )
        )
        groups = stage(_groups(prefixes))
        if groups.filter("NOT is_verified").isEmpty():
            break
        hashing = replace(hashing, seed=hashing.seed + 1)
    members = prefixes.filter("is_end").select(
        F.col("conv_id").alias("member_id"), *_NODE_KEY
    )
    ends = lookup(members, groups.select(*_NODE_KEY, "conv_id"), _NODE_KEY).select(
        "member_id", "conv_id", "depth"
    )
    return Trie(
        _with_subtree_totals(stage(_with_parent_and_child_count(groups)), prefixes),
        ends,
    )


def _materialize_turns(turns: DataFrame) -> DataFrame:
    """Materialize each turn's 1-based position (`place`), text `length` and SHA-256 of role and text (`reference`).

    The text is only needed as a tiebreaker between turns with the same number, so it is dropped from all other rows.
    """
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *text_cols
    )
    ties = materialize_and_broadcast_if_small(
        turns.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    hashed_turns = stage(
        lookup(turns, ties, ["conv_id", "turn"]).selectExpr(
            "conv_id",
            "turn",
            "if(count > 1, role, NULL) AS tied_role",
            "if(count > 1, text, NULL) AS tied_text",
            "if(count > 1, monotonically_increasing_id(), NULL) AS copy",
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS reference",
            "bigint(length(text)) AS length",
        )
    )
    sequences = Sequences.plan(
        hashed_turns, "conv_id", ["turn", "tied_role", "tied_text", "copy"]
    )
    return stage(
        sequences.with_row_number(hashed_turns, "place").select(
            "conv_id", "place", "reference", "length"
        )
    )


def _resolve_forks(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """Count each conversation's turns inherited from its base (`borrowed`), replaced (`skipped`) and in `total`."""
    sizes = stored.groupBy("conv_id").agg(F.count("*").alias("size"))
    fork = F.expr(
        "min(struct(bigint(base_id) AS base_id, bigint(head_turns) AS head_turns)) AS fork"
    )
    forked = sizes.join(forks.groupBy("conv_id").agg(fork), "conv_id", "left").select(
        "conv_id", "size", "fork.*"
    )
    base_sizes = sizes.selectExpr("conv_id AS base_id", "size AS base_size")
    return lookup(forked, base_sizes, ["base_id"]).selectExpr(
        "conv_id",
        "base_id",
        "least(greatest(head_turns, 0), coalesce(base_size, 0)) AS borrowed",
        "least(greatest(head_turns, 0), size) AS skipped",
        "borrowed + size - skipped AS total",
    )


def _hash_original_prefixes(stored: DataFrame, hashing: SequenceHash) -> DataFrame:
    """Add the `fingerprint` of the prefix ending at each turn, and that of its `parent`, which is one turn shorter."""
    sequences = Sequences.plan(stored, "conv_id", ["place"])
    lanes = hashing.lane_names
    sums = stored.withColumns(
        {lane: hashing.term(lane, "reference", "place") for lane in lanes}
    )
    for lane in lanes:
        sums = sequences.with_running_total(
            sequences.settle(sums), f"{lane}_sum", F.col(lane)
        )
    fingerprint = hashing.of_sums([F.col(f"{lane}_sum") for lane in lanes])
    parent = hashing.of_sums([F.col(f"{lane}_sum") - F.col(lane) for lane in lanes])
    return stage(
        sums.select(
            *stored.columns, fingerprint.alias("fingerprint"), parent.alias("parent")
        )
    )


def _rebuild_forked_prefixes(
    original_prefixes: DataFrame, fork_specs: DataFrame, hashing: SequenceHash
) -> DataFrame:
    """Return one row per conversation and `depth`: the root, the inherited turns, then its own remaining turns."""
    for id_col, count_col, head_col in (
        ("base_id", "borrowed", "new_head"),
        ("conv_id", "skipped", "old_head"),
    ):
        heads = original_prefixes.select("conv_id", "place", "fingerprint").toDF(
            id_col, count_col, head_col
        )
        fork_specs = lookup(fork_specs, heads, [id_col, count_col])
    fork_specs = stage(fork_specs)

    roots = fork_specs.withColumns(
        {
            "depth": F.lit(0),
            "fingerprint": hashing.of_sums([F.expr("0L")] * hashing.lanes),
        }
    )
    inherited_depths = fork_specs.filter("borrowed > 0").selectExpr(
        "*", "explode(sequence(1L, borrowed)) AS depth"
    )
    base_prefixes = original_prefixes.withColumnsRenamed(
        {"conv_id": "base_id", "place": "depth"}
    )
    length_delta = "borrowed - skipped"
    spliced = {
        name: hashing.spliced(name, "old_head", "new_head", length_delta)
        for name in ("fingerprint", "parent")
    }
    own_prefixes = lookup(original_prefixes, fork_specs, ["conv_id"], "inner").filter(
        "place > skipped"
    )
    parts = (
        roots,
        lookup(inherited_depths, base_prefixes, ["base_id", "depth"], "inner"),
        own_prefixes.withColumns(
            {"depth": F.expr(f"place + {length_delta}"), **spliced}
        ),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    return combined.selectExpr(
        "conv_id",
        *_NODE_KEY,
        "parent",
        "reference",
        "length",
        "depth = total AS is_end",
    )


def _groups(prefixes: DataFrame) -> DataFrame:
    """Group prefixes into nodes. If every node `is_verified`, its members are identical by induction from the root."""
    edge = F.struct("parent", "reference")
    return prefixes.groupBy(*_NODE_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.zeroifnull(F.max("length"))).alias("saved"),
        F.min(edge)["parent"].alias("parent"),
        (F.min(edge) == F.max(edge)).alias("is_verified"),
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    child_counts = (
        nodes.selectExpr("depth - 1 AS depth", "parent AS fingerprint")
        .groupBy(*_NODE_KEY)
        .count()
    )
    parents = nodes.selectExpr(
        "depth + 1 AS depth", "fingerprint AS parent", "conv_id AS parent_conv_id"
    )
    return lookup(
        nodes.join(child_counts, _NODE_KEY, "left"), parents, ["depth", "parent"]
    ).selectExpr(
        "conv_id",
        *_NODE_KEY,
        "parent_conv_id",
        "n_convs",
        "coalesce(count, 0) AS n_children",
        "saved",
    )


def _with_subtree_totals(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compute subtree totals by attributing each node to its smallest member.

    The nodes attributed to a conversation form a suffix of its path from the root. A subtree therefore consists of all
    nodes attributed to its members, except for its ancestors that are attributed to its smallest member.
    """
    by_conv = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.expr("count_if(n_children = 0) AS leaves")
    )
    by_node = lookup(
        prefixes.select("conv_id", *_NODE_KEY), by_conv, ["conv_id"], "inner"
    ).groupBy(*_NODE_KEY)
    totals = by_node.agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_by_members")
    )
    cumulative = Sequences.plan(nodes, "conv_id", ["depth"]).with_running_total(
        nodes, "saved_so_far", F.col("saved")
    )
    return cumulative.join(totals, _NODE_KEY).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_by_members - (saved_so_far - saved) AS saved_tokens",
    )
