"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

1. Documents with identical shingle sets are deduplicated to one representative with a `copies` count.
2. Documents that match on a MinHash band share an LSH bucket. Pairs in a bucket are pruned using signatures only.
3. Only documents with a remaining candidate pair are verified. Each is assigned a `block`, usually the same as its
   near-duplicates, and is replicated to one tile per block it has candidates in, so each pair is verified exactly once.

Large buckets and blocks are split into chunks, and each pair of chunks (a tile) is compared in its own task. Document
pairs exist only as matrix cells within those tasks and are never materialized as rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, run_bounds
from wakeline.llm.batches import map_groups, map_slices
from wakeline.llm.links import (
    aggregate_link_components,
    local_connected_components,
    replicate_to_tiles,
)
from wakeline.llm.minhash import (
    NUM_PERMUTATIONS,
    BayesianPruning,
    jaccard_similarities,
    shingle_sets,
    minhash_signatures,
)
from wakeline.llm.repeats import distinct_texts, with_duplicate_salt
from wakeline.llm.rows import (
    KEY_TYPE,
    MAX_ID,
    join_row_results,
    select_keyed_texts,
    sortable_doc_id,
    row_key,
    unused_column_names,
)
from wakeline.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_and_broadcast_if_small,
)
from wakeline.sources.scratch import stage

_TOLERANCE = 1e-6
_BUCKET_CHUNK_SIZE = 256
_BLOCK_CHUNK_SIZE = 256
_VALUE_BITS = 16
_SIGNATURE_LONGS = NUM_PERMUTATIONS * _VALUE_BITS // 64
_TYPICAL_SHINGLES = 2048
"""Documents with more shingles than this are assigned to smaller blocks, to keep memory per tile constant."""


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = _TOLERANCE,
    bucket_part: int = _BUCKET_CHUNK_SIZE,
    block_part: int = _BLOCK_CHUNK_SIZE,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Adds `n_links`, the number of other rows linked directly, including exact duplicates; `class_id`, the smallest
    `doc_id` in the cluster; and `kept`, which is true for one deterministically chosen row per cluster with that id.

    Words are split on ASCII whitespace and are not normalized. A text shorter than one shingle is linked only to texts
    with the same words, and a text without words is never linked. Every link is verified exactly; `tolerance` is the
    approximate false negative rate for a pair right at the threshold. `bucket_part` and `block_part` bound the number
    of signatures and texts, respectively, on each side of a task's comparison.
    """
    [salt_column] = unused_column_names(docs, 1)
    salted = with_duplicate_salt(docs, salt_column)
    texts = select_keyed_texts(docs)
    unique_texts = select_keyed_texts(salted.filter(F.isnull(salt_column)))
    clusters = _cluster_texts(
        texts,
        unique_texts,
        threshold,
        shingle_words,
        tolerance,
        bucket_part,
        block_part,
    )
    memberships = materialize_and_broadcast_if_small(
        clusters.withColumn("leads", F.expr("key = first"))
    )
    return join_row_results(
        salted,
        memberships,
        partial(_class_membership, is_first_repeat=F.isnull(salt_column)),
    ).drop(salt_column)


def drop_near_copies(
    docs: DataFrame,
    originals: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop near-duplicates after line deduplication, keeping the smallest id of each `near_duplicate_classes` cluster.

    Line deduplication removes the shared lines that identify a near-duplicate. A single join therefore compares both
    the current texts and the `originals`, and a row is dropped if either version is clustered with a smaller row's.
    A row is matched to the original with its id, provided that original contains the row's first line; unmatched rows
    are compared on their current text only. Duplicate rows are reduced to one, rows without words are always kept, and
    the schema is unchanged.
    """
    [salt_column] = unused_column_names(docs, 1)
    salted = with_duplicate_salt(docs, salt_column)
    current_texts = _with_version_key(
        select_keyed_texts(salted.filter(F.isnull(salt_column))), is_original=False
    )
    original_texts = _with_version_key(distinct_texts(originals), is_original=True)
    versions = current_texts.union(original_texts)
    # Most texts are similar to their own original, so skip buckets that contain only that trivial match.
    nontrivial_filter = "min(key.id) != max(key.id) OR count_if(key.text_hash & 1 = 0 OR copies > 1) > 1"
    clusters = _cluster_texts(
        versions, versions, threshold, shingle_words, bucket_filter=nontrivial_filter
    )

    members = stage(
        clusters.join(
            _map_versions_to_owners(current_texts, original_texts), "key"
        ).select("first", "owner")
    )
    representatives = members.groupBy("first").agg(F.min("owner").alias("leader"))
    duplicate_keys = materialize_and_broadcast_if_small(
        lookup(members, representatives, ["first"])
        .filter("owner != leader")
        .select("owner")
        .distinct()
    )
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    deduplicated = salted.filter(F.isnull(salt_column) | ~has_words).drop(salt_column)
    return deduplicated.join(
        duplicate_keys.toDF(salt_column), row_key() == F.col(salt_column), "left_anti"
    )


def _cluster_texts(
    texts: DataFrame,
    unique_texts: DataFrame,
    threshold: float,
    shingle_words: int,
    tolerance: float = _TOLERANCE,
    bucket_part: int = _BUCKET_CHUNK_SIZE,
    block_part: int = _BLOCK_CHUNK_SIZE,
    bucket_filter: str = "true",
) -> DataFrame:
    """Return each linked `key` with its link count (`n_links`) and the smallest key in its cluster (`first`).

    `unique_texts` is `texts` deduplicated by key. `bucket_filter` is a SQL aggregate predicate over the `key` and
    `copies` of a bucket's members that determines whether they are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    pruning = BayesianPruning(threshold, tolerance)
    schema = f"key {KEY_TYPE}, content binary, shingles int, signature array<bigint>"
    sketches = stage(
        map_slices(
            texts.select("text", "key"),
            partial(_compute_sketches, shingle_words=shingle_words),
            schema,
        )
    )
    unique_sketches = stage(
        sketches.groupBy("content").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("shingles", "signature")),
        )
    )
    buckets = stage(
        _find_shared_buckets(
            unique_sketches, _choose_band_width(threshold, tolerance), bucket_filter
        )
    )
    candidates = stage(
        _find_candidates(unique_sketches, buckets, pruning, bucket_part, block_part)
    )
    verify = partial(
        _verify_pairs, pruning=pruning, threshold=threshold, shingle_words=shingle_words
    )
    tiles = replicate_to_tiles(
        _join_texts(candidates, unique_texts), "block", F.col("partner_blocks")
    ).drop("partner_blocks")
    components = aggregate_link_components(
        map_groups(
            tiles,
            ["low", "high"],
            verify,
            f"node {KEY_TYPE}, links long, root {KEY_TYPE}",
        )
    )

    clusters = unique_sketches.join(
        components.withColumnRenamed("node", "key"), "key", "left"
    ).selectExpr(
        "content",
        "coalesce(component, key) AS first",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    members = (
        sketches.select("key", "content")
        .distinct()
        .join(clusters.filter("n_links > 0"), "content")
    )
    return members.select("key", "first", "n_links")


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts. With few candidates, a broadcast semi-join avoids shuffling the other texts."""
    candidate_keys = broadcast_if_small(candidates.select("key"), candidates.count())
    return candidates.hint("merge").join(
        texts.select("key", "text").join(candidate_keys, "key", "left_semi"), "key"
    )


def _with_version_key(texts: DataFrame, is_original: bool) -> DataFrame:
    """Copy `key` to `owner`, then encode `is_original` in the lowest bit of `key.text_hash`."""
    versioned_hash = F.expr(f"key.text_hash & -2 | {int(is_original)}")
    return texts.withColumn("owner", F.col("key")).withColumn(
        "key", F.col("key").withField("text_hash", versioned_hash)
    )


def _map_versions_to_owners(
    current_texts: DataFrame, original_texts: DataFrame
) -> DataFrame:
    """Map the `key` of each text version to the key of the current row it belongs to (`owner`)."""
    line_hashes = F.array_distinct(
        F.transform(F.split("text", "\n"), lambda line: F.xxhash64("doc_id", line))
    )
    first_line_hash = F.xxhash64("doc_id", F.substring_index("text", "\n", 1))
    original_lines = original_texts.filter("doc_id IS NOT NULL").select(
        "key", F.explode(line_hashes).alias("line")
    )
    matched_originals = original_lines.join(
        current_texts.select("owner", first_line_hash.alias("line")), "line"
    )
    return current_texts.select("key", "owner").union(
        matched_originals.select("key", "owner")
    )


def _class_membership(member: Column, is_first_repeat: Column) -> Column:
    cluster_key = member["first"]
    return F.struct(
        F.nullif(F.coalesce(cluster_key["id"], sortable_doc_id()), F.lit(MAX_ID)).alias(
            "class_id"
        ),
        F.coalesce(member["n_links"], F.lit(0)).alias("n_links"),
        (cluster_key.isNull() | (member["leads"] & is_first_repeat)).alias("kept"),
    )


def _choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the largest band width whose false negative rate at `threshold` is within `tolerance`, or else 1."""
    return next(
        (
            width
            for width in (4, 2)
            if (1 - threshold**width) ** (NUM_PERMUTATIONS // width) <= tolerance
        ),
        1,
    )


def _find_shared_buckets(
    sketches: DataFrame, band_width: int, bucket_filter: str
) -> DataFrame:
    """Return the LSH `buckets` that each document shares with other documents.

    A bucket's id is a hash of its members, so near-duplicates that match on many bands are still compared only once.
    """
    band_bits = _VALUE_BITS * band_width
    band_exprs = (
        f"xxhash64(pos, {shift}, shiftleft(shiftright(col, {shift}), {64 - band_bits}))"
        for shift in range(0, 64, band_bits)
    )
    signature_longs = sketches.select("key", "copies", F.posexplode("signature"))
    bands = signature_longs.selectExpr(
        "key", "copies", f"explode(array({', '.join(band_exprs)})) AS band"
    )
    agg_exprs = (
        "count(*) AS members",
        "bit_xor(xxhash64(key)) AS bucket",
        f"{bucket_filter} AS is_wanted",
    )
    buckets = bands.groupBy("band").agg(*map(F.expr, agg_exprs))
    shared_bands = lookup(
        bands, buckets.filter("members > 1 AND is_wanted"), ["band"], "inner"
    )
    return shared_bands.groupBy("key").agg(
        F.collect_set(F.struct("members", "bucket")).alias("buckets")
    )


def _assign_block(block_part: int) -> Column:
    """Return the document's block id: a chunk of its largest bucket. Longer documents use more, smaller chunks."""
    largest_bucket = F.array_max("buckets")
    length_factor = F.pow(
        2, F.ceil(F.log2(F.greatest(F.col("shingles") / _TYPICAL_SHINGLES, F.lit(1))))
    )
    num_chunks = F.ceil(largest_bucket["members"] * length_factor / block_part)
    return F.xxhash64(
        largest_bucket["bucket"], num_chunks, F.pmod(F.xxhash64("key"), num_chunks)
    )


def _split_buckets(buckets: DataFrame, bucket_part: int) -> DataFrame:
    """Assign each (`key`, `bucket`) a chunk index (`part`) and the number of leading chunks to compare with (`meets`).

    A large group of near-duplicates dominates a bucket in every band. Members that share a larger bucket are already
    compared there, so they go in the trailing chunks and are compared only with the other members in the leading ones.
    """
    members = buckets.select(
        "key", F.array_max("buckets").alias("largest"), F.inline("buckets")
    )
    overlap_counts = (
        members.filter("largest.bucket != bucket").groupBy("bucket", "largest").count()
    )
    dominant_groups = overlap_counts.groupBy("bucket").agg(
        F.max(F.struct("largest", "count")).alias("crowd")
    )
    in_dominant_group = F.expr("largest <=> crowd.largest")
    dominant_size = F.zeroifnull("crowd.count")
    num_leading, num_trailing = (
        F.ceil(size / bucket_part)
        for size in (F.col("members") - dominant_size, dominant_size)
    )
    key_hash = F.xxhash64("key")
    chunk_index = F.when(
        in_dominant_group, num_leading + F.pmod(key_hash, num_trailing)
    ).otherwise(F.pmod(key_hash, num_leading))
    num_to_compare = num_leading + F.when(in_dominant_group, 0).otherwise(num_trailing)
    members_to_compare = lookup(members, dominant_groups, ["bucket"]).filter(
        num_leading > 0
    )
    return members_to_compare.select(
        "key", "bucket", chunk_index.alias("part"), num_to_compare.alias("meets")
    )


def _find_candidates(
    sketches: DataFrame,
    buckets: DataFrame,
    pruning: BayesianPruning,
    bucket_part: int,
    block_part: int,
) -> DataFrame:
    """Return documents that still have candidate matches after pruning, with those matches' `partner_blocks`."""
    passthrough_columns = ("copies", "block", "signature")
    block_assignments = (
        sketches.join(buckets, "key")
        .withColumn("block", _assign_block(block_part))
        .select("key", *passthrough_columns)
    )
    members = block_assignments.join(_split_buckets(buckets, bucket_part), "key")
    tiles = replicate_to_tiles(
        members, "part", F.sequence(F.lit(0), F.col("meets") - 1)
    ).drop("part", "meets")
    schema = f"key {KEY_TYPE}, copies bigint, block bigint, signature array<bigint>, partner_blocks array<bigint>"
    candidates = map_groups(
        tiles, ["bucket", "low", "high"], partial(_prune, pruning=pruning), schema
    )
    partner_blocks = F.array_distinct(
        F.flatten(F.collect_list("partner_blocks"))
    ).alias("partner_blocks")
    return candidates.groupBy("key").agg(
        *(F.first(name).alias(name) for name in passthrough_columns), partner_blocks
    )


def _compute_sketches(docs: pa.RecordBatch, shingle_words: int) -> list:
    doc_shingles = shingle_sets(docs["text"], shingle_words)
    sizes = np.array(list(map(len, doc_shingles)))
    doc_shingles = [shingles for shingles in doc_shingles if len(shingles)]
    signatures = to_list_array(
        np.arange(len(doc_shingles) + 1) * _SIGNATURE_LONGS,
        minhash_signatures(doc_shingles).view(np.int64).ravel(),
    )
    return [
        docs["key"].filter(sizes > 0),
        list(map(xxhash.xxh3_128_digest, doc_shingles)),
        sizes[sizes > 0],
        signatures,
    ]


def _prune_pairs(
    tile: pa.RecordBatch, pruning: BayesianPruning
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of the pairs that pass pruning.

    When a chunk is compared with itself, each pair is considered only once.
    """
    signatures = (
        tile["signature"]
        .flatten()
        .to_numpy()
        .view(np.uint16)
        .reshape(-1, NUM_PERMUTATIONS)
    )
    if tile["low"][0] == tile["high"][0]:
        left = right = np.arange(len(tile))
        pair_mask = left[:, None] < right
    else:
        is_low = np.asarray(tile["is_low"])
        left = np.flatnonzero(is_low)
        right = np.flatnonzero(~is_low)
        pair_mask = np.ones((len(left), len(right)), bool)
    return (
        left,
        right,
        pruning.survivors(signatures[left], signatures[right], pair_mask),
    )


def _prune(tile: pa.RecordBatch, pruning: BayesianPruning) -> list:
    left, right, candidate_mask = _prune_pairs(tile, pruning)
    if not candidate_mask.any():
        return [()]
    blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
    partner_mask = np.zeros((len(tile), len(blocks)), bool)
    for rows in np.array_split(
        np.arange(len(left)), math.ceil(candidate_mask.size / 2**18)
    ):
        pair_left, pair_right = np.nonzero(candidate_mask[rows])
        pair_left = left[rows][pair_left]
        pair_right = right[pair_right]
        partner_mask[pair_left, block_indices[pair_right]] = partner_mask[
            pair_right, block_indices[pair_left]
        ] = True
    row_indices, partner_indices = np.nonzero(partner_mask)
    bounds = run_bounds(row_indices)
    candidates = tile.select(["key", "copies", "block", "signature"]).take(
        row_indices[bounds[:-1]]
    )
    return [*candidates.columns, to_list_array(bounds, blocks[partner_indices])]


def _verify_pairs(
    tile: pa.RecordBatch, pruning: BayesianPruning, threshold: float, shingle_words: int
) -> list:
    left, right, candidate_mask = _prune_pairs(tile, pruning)
    pair_left, pair_right = np.nonzero(candidate_mask)
    pair_left = left[pair_left]
    pair_right = right[pair_right]
    is_match = (
        jaccard_similarities(
            shingle_sets(tile["text"], shingle_words), pair_left, pair_right
        )
        >= threshold
    )
    pair_left = pair_left[is_match]
    pair_right = pair_right[is_match]
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(pair_left, copies[pair_right], len(tile)) + np.bincount(
        pair_right, copies[pair_left], len(tile)
    )
    linked_rows = np.flatnonzero(link_counts)
    # Rank nodes by id so that a cluster's tiles usually pick the same root, which saves passes over the full graph.
    id_order = np.argsort(tile["key"].field("id").to_numpy())
    ranks = np.argsort(id_order)
    roots = id_order[
        local_connected_components(len(tile), ranks[pair_left], ranks[pair_right])[
            ranks[linked_rows]
        ]
    ]
    return [
        tile["key"].take(linked_rows),
        link_counts[linked_rows].astype(np.int64),
        tile["key"].take(roots),
    ]
