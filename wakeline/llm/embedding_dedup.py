"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node in an approximate k-nearest-neighbour graph. The graph is initialized by sorting on
random-hyperplane LSH codes, which tends to place similar vectors close together, and is then refined iteratively with
two-hop neighbours as candidates. A neighbour list doubles in size when it fills up with links (pairs at or above the
cosine threshold). If it is still full at the maximum size, the node belongs to a dense cluster, whose links are counted
exactly per tile and never materialized. Finally, recall is estimated against a brute-force search. If it is too low, the
search continues with new orderings, and eventually falls back to exact all-pairs counting within each label.

Only short LSH codes are sorted, so the sort cost is independent of the embedding dimension. Vectors with similar codes
are then compared in tiles of bounded size. Identical vectors are deduplicated into a single node.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from wakeline.llm.batches import map_groups, map_slices, make_sliced_udf
from wakeline.llm.links import (
    aggregate_link_components,
    local_connected_components,
    replicate_to_tiles,
)
from wakeline.llm.rows import join_row_results
from wakeline.operators.graphs import symmetrize_edges, connected_components
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import stage

log = logging.getLogger(__name__)

_ADJACENCY_SCHEMA = "node long, neighbours array<long>, cosines array<double>, links long, is_crowded boolean, roots array<long>"
"""`roots` holds the root of the node's local connected component for each tile in which the node was compared."""
_LINK_COUNT_SCHEMA = "node bigint, links bigint, root bigint"
_TILE_ASSIGNMENT_SCHEMA = "node bigint, runs array<bigint>"
"""`runs` lists the blocks of `tile_size` consecutive node ids that contain the node's candidate neighbours."""
_SLICE_VALUES = 1 << 18
_DENSE_CLUSTER_CHUNK_SIZE = 256
_CODE_BITS = 256
_CODE_TYPE = pa.binary(_CODE_BITS // 8)


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search."""

    list_size: int = 16
    max_list_size: int = 64
    """The initial and maximum size of a neighbour list, which doubles whenever it fills up with links."""
    horizon: float = 3.0
    """Candidates beyond this multiple of the threshold angle are pruned, as they rarely lead to a link."""
    orderings: int = 10
    tile_size: int = 128
    """In each of the `orderings`, a vector's LSH code is compared with about this many codes on either side."""
    pivots: int = 8
    """The number of neighbours expanded per node in each iteration. The selection rotates between iterations."""
    settled: float = 1e-4
    """Convergence tolerance: stop once an iteration adds no more than this fraction of the links."""
    audit_queries: int = 2_000
    min_recall: float = 0.99
    max_attempts: int = 4
    """Attempts allowed to reach `min_recall` on `audit_queries` sampled vectors before falling back to exact search."""
    seed: int = 0


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) that share a label and have cosine similarity of at least `threshold`.

    Adds `n_links`, the number of other rows linked directly; `component_id`, the smallest `vec_id` in the connected
    component; `kept`, whether that is the row's own id; and the run's `audited_recall`, the mean fraction of true links
    found for the sampled vectors, which is null if none of them has any. Similarities are computed in double precision,
    and no link is below the threshold.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null, infinite or NaN element.
    Vectors of different dimensions are not compared. Identical vectors are always linked, including duplicate rows.
    A null `vec_id` sorts last.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = vectors.filter(
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    key = F.struct(
        "label",
        *(
            F.xxhash64(F.lit(salt), F.size("embedding"), "embedding")
            for salt in range(2)
        ),
    )
    distinct = valid.groupBy(key.alias("key")).agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    search = _Search(threshold, descent)
    nodes = _assign_node_ids(
        distinct.withColumn("space", F.xxhash64("key.label", F.size("embedding"))),
        descent.seed,
    )
    link_counts, recall = _find_links(
        nodes.select("node", "space", "embedding", "copies"), search
    )
    components = nodes.drop("embedding").join(
        aggregate_link_components(link_counts), "node", "left"
    )
    components = stage(
        components.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = lookup(components, component_ids, ["component"]).selectExpr(
        "key", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    return join_row_results(
        vectors, results, partial(_component_membership, recall=recall), key
    )


def _component_membership(found: Column, recall: float | None) -> Column:
    component_id = F.coalesce(found["component_id"], "vec_id").cast("long")
    return F.struct(
        F.coalesce(found["n_links"], F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _assign_node_ids(distinct: DataFrame, seed: int) -> DataFrame:
    """Assign node ids in LSH code order, so that near-duplicates fall into few tiles of consecutive nodes."""
    ordered = distinct.withColumn("code", _lsh_codes(seed, range(1))[0]).orderBy(
        "space", "code", F.xxhash64("embedding")
    )
    return stage(
        ordered.drop("code").withColumn("node", F.monotonically_increasing_id())
    )


def _find_links(nodes: DataFrame, search: "_Search") -> tuple[DataFrame, float | None]:
    """Run NN-descent and return the link counts and estimated recall. Neighbour lists are sorted nearest first."""
    descent, iterations = search.descent, count()
    graph = nodes.sparkSession.createDataFrame([], _ADJACENCY_SCHEMA).filter("false")
    for attempt in range(descent.max_attempts):
        start = 1 + attempt * descent.orderings
        assignments = stage(
            _assign_tiles_by_sort_order(
                nodes, search, range(start, start + descent.orderings)
            )
        )
        active_nodes = stage(
            nodes.join(
                assignments.select("node").union(graph.select("node")),
                "node",
                "left_semi",
            )
        )
        graph, n_links = _merge_candidates(
            graph, _score_candidates(assignments, active_nodes, search), search
        )
        n_added = math.inf
        while n_added > descent.settled * n_links:
            assignments = stage(_assign_two_hop_tiles(graph, descent, next(iterations)))
            if assignments.isEmpty():
                break
            graph, total = _merge_candidates(
                graph, _score_candidates(assignments, active_nodes, search), search
            )
            n_added, n_links = total - n_links, total
        link_counts = stage(_tallies(graph, active_nodes, search))
        recall = _estimate_recall(link_counts, nodes, search, attempt)
        if recall is None or recall >= descent.min_recall:
            return link_counts, recall
        log.warning(
            "Recall is %.3f after %d of %d attempts",
            recall,
            attempt + 1,
            descent.max_attempts,
        )
    return _count_exact_links(nodes.withColumn("crowd", F.col("space")), search), 1.0


def _tallies(graph: DataFrame, nodes: DataFrame, search: "_Search") -> DataFrame:
    """Count links by all-pairs comparison within dense clusters, and from the neighbour lists elsewhere."""
    lists = graph.filter("links > 0 AND NOT is_crowded").selectExpr(
        "node", "slice(neighbours, 1, links) AS neighbours"
    )
    if graph.filter("is_crowded").isEmpty():
        return _count_graph_links(lists, nodes)
    links = lists.selectExpr("node", "explode(neighbours) AS neighbour")
    clusters = stage(_find_dense_clusters(graph.filter("is_crowded"), links))
    cluster_links = links.join(clusters, "node").join(
        clusters.withColumnRenamed("node", "neighbour"), ["neighbour", "crowd"]
    )
    with_counted = lists.join(
        cluster_links.groupBy("node").agg(F.collect_list("neighbour").alias("counted")),
        "node",
        "left",
    )
    remaining = with_counted.selectExpr(
        "node", "coalesce(array_except(neighbours, counted), neighbours) AS neighbours"
    )
    return _count_graph_links(remaining, nodes).union(
        _count_exact_links(nodes.join(clusters, "node"), search)
    )


def _find_dense_clusters(dense_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a cluster id (`crowd`) to each dense node and to each node linked to one."""
    border_edges = links.join(
        dense_nodes.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    edges = stage(
        dense_nodes.selectExpr("node", "explode(roots) AS neighbour").unionByName(
            border_edges
        )
    )
    members = symmetrize_edges(edges).select("node").distinct()
    return connected_components(members, edges).withColumnRenamed("component", "crowd")


def _count_graph_links(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    weighted = lists.filter("size(neighbours) > 0").join(
        nodes.select("node", "copies"), "node"
    )
    return map_slices(
        weighted, _count_links, _LINK_COUNT_SCHEMA, "neighbours", _SLICE_VALUES
    )


def _count_exact_links(members: DataFrame, search: "_Search") -> DataFrame:
    """Count links exactly by splitting each cluster (`crowd`) into chunks and comparing each chunk pair in a tile."""
    chunk_counts = members.groupBy("crowd").agg(
        F.ceil(F.count("*") / _DENSE_CLUSTER_CHUNK_SIZE).alias("parts")
    )
    chunked = lookup(members, chunk_counts, ["crowd"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    tiles = replicate_to_tiles(
        chunked, "part", F.sequence(F.lit(0), F.col("parts") - 1)
    )
    return map_groups(
        tiles, ["crowd", "low", "high"], search.tally_all, _LINK_COUNT_SCHEMA
    )


def _merge_candidates(
    graph: DataFrame, candidates: DataFrame, search: "_Search"
) -> tuple[DataFrame, int]:
    """Merge the best candidates into the graph, and return the staged graph and its link count."""
    adjacency = F.struct("neighbours", "cosines", "is_crowded", "roots")
    lists = (
        graph.union(candidates)
        .groupBy("node")
        .agg(F.collect_list(adjacency).alias("lists"))
    )
    flattened = lists.selectExpr(
        "node",
        "flatten(lists.neighbours) AS neighbours",
        "flatten(lists.cosines) AS cosines",
        "array_max(lists.is_crowded) AS is_crowded",
        "array_distinct(flatten(lists.roots)) AS roots",
    )
    merged = stage(
        map_slices(
            flattened, search.merge, _ADJACENCY_SCHEMA, "neighbours", _SLICE_VALUES
        )
    )
    n_links = F.when(F.col("is_crowded"), search.descent.max_list_size).otherwise(
        F.col("links")
    )
    return merged, merged.agg(F.sum(n_links)).first()[0] or 0


def _score_candidates(
    assignments: DataFrame, nodes: DataFrame, search: "_Search"
) -> DataFrame:
    """Build candidate neighbour lists by comparing vectors per tile. A tile pairs the node blocks `low` and `high`."""
    block_expr = f"node DIV {search.descent.tile_size}"
    exploded = assignments.join(nodes, "node").withColumn("run", F.explode("runs"))
    tiles = exploded.selectExpr(
        f"least({block_expr}, run) AS low",
        f"greatest({block_expr}, run) AS high",
        *nodes.columns,
    )
    return map_groups(
        tiles, ["low", "high", "space"], search.compare_all, _ADJACENCY_SCHEMA
    )


def _assign_tiles_by_sort_order(
    nodes: DataFrame, search: "_Search", orderings: range
) -> DataFrame:
    """Assign nodes to tiles by their proximity in LSH code order.

    Sorting adapts to any density, and spreads even a single label or dense cluster evenly across tasks.
    """
    with_codes = nodes.withColumn("codes", _lsh_codes(search.descent.seed, orderings))
    exploded = with_codes.select(
        "node", "space", F.posexplode("codes").alias("ordering", "code")
    )
    ordered = exploded.orderBy(
        "ordering", "space", "code", F.xxhash64("ordering", "node")
    )
    assignments = map_slices(
        ordered, search.meetings_along, _TILE_ASSIGNMENT_SCHEMA, "code"
    )
    return assignments.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")
    )


def _assign_two_hop_tiles(
    graph: DataFrame, descent: NNDescentConfig, iteration: int
) -> DataFrame:
    """Assign tiles that pair each node with two-hop neighbours not yet in its neighbour list.

    A neighbour with the same closed neighbourhood yields no new candidates, so an isolated clique exchanges no lists.
    Dense nodes do not need to expand their neighbours at all.
    """
    hashed = graph.selectExpr(
        "*", "xxhash64(sort_array(array_append(neighbours, node))) AS circle"
    )
    stride = F.ceil(F.size("neighbours") / descent.pivots)
    pivots = F.filter(
        "neighbours", lambda _, index: index % stride == F.lit(iteration) % stride
    )
    pivot_edges = hashed.filter("NOT is_crowded").select(
        "node", "circle", F.explode(pivots).alias("pivot")
    )
    pivot_lists = hashed.selectExpr(
        "node AS pivot", "neighbours AS heard", "circle AS pivot_circle"
    )
    two_hop = pivot_edges.join(pivot_lists, "pivot").filter("circle != pivot_circle")
    candidates = (
        two_hop.groupBy("node")
        .agg(F.flatten(F.collect_list("heard")).alias("heard"))
        .join(graph, "node")
    )
    new_edges = candidates.selectExpr(
        "node",
        "explode(array_except(heard, array_append(neighbours, node))) AS neighbour",
    )
    blocks = F.collect_set(F.expr(f"neighbour DIV {descent.tile_size}"))
    return symmetrize_edges(new_edges).groupBy("node").agg(blocks.alias("runs"))


def _estimate_recall(
    link_counts: DataFrame, nodes: DataFrame, search: "_Search", attempt: int
) -> float | None:
    """Return the mean recall of a bounded node sample against brute force, or None if no sampled node has a link."""
    sample_key = F.xxhash64(
        F.lit(search.descent.seed), F.lit(attempt), "space", "embedding"
    )
    sample = nodes.orderBy(sample_key).limit(search.descent.audit_queries).toArrow()
    queries = nodes.sparkSession.sparkContext.broadcast(sample)
    partial_counts = map_slices(
        nodes,
        partial(search.count_links, queries=queries),
        "node bigint, due bigint",
        "embedding",
    )
    expected = partial_counts.groupBy("node").agg(F.sum("due").alias("due"))
    actual = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        expected.join(actual, "node", "left")
        .selectExpr("avg(least(coalesce(links, 0) / due, 1))")
        .first()[0]
    )


def _lsh_codes(seed: int, orderings: range) -> Column:
    """Compute one LSH code per ordering. Each bit records which side of a random hyperplane the vector lies on."""

    def compute_codes(vectors: pa.Array) -> list:
        dims = list_lengths(vectors)
        bits = np.empty((len(vectors), len(orderings), _CODE_TYPE.byte_width), np.uint8)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            normalized = _units(vectors.take(rows)).astype(np.float32)
            for column, ordering in enumerate(orderings):
                planes = np.random.default_rng([seed, ordering]).standard_normal(
                    (dim, _CODE_BITS), np.float32
                )
                bits[rows, column] = np.packbits(normalized @ planes > 0, axis=1)
        packed = pa.Array.from_buffers(
            _CODE_TYPE, len(vectors) * len(orderings), [None, pa.py_buffer(bits)]
        )
        return [
            to_list_array(
                np.arange(len(vectors) + 1) * len(orderings), packed.cast(pa.binary())
            )
        ]

    return make_sliced_udf(compute_codes, "codes array<binary>")("embedding")["codes"]


def _codes_to_uint64(codes: pa.Array) -> np.ndarray:
    """Convert LSH codes to a matrix of 64-bit words with one column per code."""
    packed = codes.cast(_CODE_TYPE)
    words = np.frombuffer(
        packed.buffers()[1], np.uint64, (packed.offset + len(packed)) * _CODE_BITS // 64
    )
    return np.ascontiguousarray(words.reshape(-1, _CODE_BITS // 64)[packed.offset :].T)


def _distinct_pairs(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated pairs as a two-row matrix."""
    pairs = np.stack((firsts, seconds))[:, np.lexsort((seconds, firsts))]
    return pairs[:, run_bounds(*pairs)[:-1]]


def _units(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into the rows of a matrix, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Search:
    threshold: float
    descent: NNDescentConfig

    def meetings_along(self, batch: pa.RecordBatch) -> list:
        """Return tile assignments for node pairs that are close in both sort order and Hamming distance."""
        nodes = batch["node"].to_numpy()
        words = _codes_to_uint64(batch["code"])
        # A hyperplane separates two vectors with probability proportional to their angle. Allow three standard deviations.
        flip_prob = math.acos(self.threshold) / math.pi
        max_hamming = int(
            _CODE_BITS * flip_prob
            + 3 * math.sqrt(_CODE_BITS * flip_prob * (1 - flip_prob))
        )
        assignments = [np.empty((2, 0), np.int64)]
        for chunk, window in self._stretches(batch):
            hamming = np.bitwise_count(
                words[:, chunk, None] ^ words[:, None, window]
            ).sum(axis=0, dtype=np.uint16)
            rows, columns = np.nonzero(
                (hamming <= max_hamming) & (nodes[chunk, None] != nodes[window])
            )
            if len(rows):
                src = nodes[chunk][rows]
                dst = nodes[window][columns]
                selected, *_ = self._nearest(
                    src, np.cos(hamming[rows, columns] * (math.pi / _CODE_BITS))
                )
                edges = np.stack((src[selected], dst[selected]))
                assignments.append(
                    _distinct_pairs(
                        edges.ravel(), edges[::-1].ravel() // self.descent.tile_size
                    )
                )
        assigned_nodes, blocks = _distinct_pairs(*np.hstack(assignments))
        bounds = run_bounds(assigned_nodes)
        return [assigned_nodes[bounds[:-1]], to_list_array(bounds, blocks)]

    def compare_all(self, tile: pa.RecordBatch) -> list:
        """Build neighbour lists from the pairwise cosine similarities within a tile."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        normalized = _units(tile["embedding"])
        cosines = normalized @ normalized.T
        min_cosine = min(
            self.threshold,
            math.cos(min(math.pi, self.descent.horizon * math.acos(self.threshold))),
        )
        rows, columns = np.nonzero((cosines >= min_cosine) & (nodes[:, None] != nodes))
        is_link = cosines[rows, columns] >= self.threshold
        roots = nodes[
            local_connected_components(len(nodes), rows[is_link], columns[is_link])[
                np.unique(rows)
            ]
        ]
        lists = self._lists(nodes[rows], nodes[columns], cosines[rows, columns])
        return [*lists, to_list_array(np.arange(len(roots) + 1), roots)]

    def tally_all(self, tile: pa.RecordBatch) -> list:
        """Count the links between a tile's two chunks, or within the single chunk of a diagonal tile."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        normalized = _units(tile["embedding"])
        is_low = np.asarray(tile["is_low"])
        is_link = np.triu(normalized @ normalized.T >= self.threshold, 1)
        if tile["low"][0] != tile["high"][0]:
            is_link &= is_low[:, None] != is_low
        link_counts = (is_link | is_link.T) @ tile["copies"].to_numpy()
        roots = nodes[local_connected_components(len(nodes), *np.nonzero(is_link))]
        return [
            nodes[link_counts > 0],
            link_counts[link_counts > 0],
            roots[link_counts > 0],
        ]

    def merge(self, batch: pa.RecordBatch) -> list:
        """Deduplicate each node's candidates and keep the nearest as its neighbour list."""
        batch = batch.sort_by("node")
        nodes = np.repeat(batch["node"].to_numpy(), list_lengths(batch["neighbours"]))
        neighbours, cosines = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "cosines")
        )
        order = np.lexsort((neighbours, nodes))
        starts = run_bounds(nodes[order], neighbours[order])[:-1]
        distinct = (
            nodes[order[starts]],
            neighbours[order[starts]],
            np.maximum.reduceat(cosines[order], starts),
        )
        *lists, is_dense = self._lists(*distinct)
        return [*lists, is_dense | np.asarray(batch["is_crowded"]), batch["roots"]]

    def count_links(self, nodes: pa.RecordBatch, queries: Broadcast) -> list:
        """Count each query's links to `nodes` by brute force, weighting each node by its `copies`."""
        query_table = queries.value
        spaces = nodes["space"].to_numpy()
        query_nodes = query_table["node"].to_numpy()
        query_spaces = query_table["space"].to_numpy()
        link_counts = np.zeros(len(query_table), np.int64)
        for space in np.intersect1d(spaces, query_spaces):
            query_indices = np.flatnonzero(query_spaces == space)
            candidates = nodes.filter(spaces == space)
            normalized = _units(
                query_table["embedding"].take(query_indices).combine_chunks()
            )
            for start in range(0, len(candidates), self.descent.tile_size):
                tile = candidates[start : start + self.descent.tile_size]
                rows, columns = np.nonzero(
                    normalized @ _units(tile["embedding"]).T >= self.threshold
                )
                is_not_self = (
                    query_nodes[query_indices[rows]] != tile["node"].to_numpy()[columns]
                )
                np.add.at(
                    link_counts,
                    query_indices[rows],
                    is_not_self * tile["copies"].to_numpy()[columns],
                )
        return [query_nodes[link_counts > 0], link_counts[link_counts > 0]]

    def _stretches(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
        """Yield (chunk, window) slices per ordering and space. The window spans the chunk and its adjacent chunks."""
        size = self.descent.tile_size
        for start, stop in pairwise(
            run_bounds(batch["ordering"].to_numpy(), batch["space"].to_numpy()).tolist()
        ):
            for offset in range(start, stop, size):
                yield slice(offset, min(stop, offset + size)), slice(
                    max(start, offset - size), min(stop, offset + 2 * size)
                )

    def _lists(
        self, nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
    ) -> list:
        """Build neighbour lists sorted by node. Dense nodes keep only a few neighbours, for other nodes to expand."""
        selected, offsets, link_counts = self._nearest(nodes, cosines)
        node_ids = nodes[selected[offsets[:-1]]]
        is_dense = link_counts >= self.descent.max_list_size
        lengths = np.where(
            is_dense, link_counts.clip(max=self.descent.pivots), np.diff(offsets)
        )
        selected = selected[concat_ranges(offsets[:-1], lengths)]
        offsets = lengths_to_offsets(lengths)
        lists = to_list_array(offsets, neighbours[selected]), to_list_array(
            offsets, cosines[selected]
        )
        return [node_ids, *lists, np.minimum(link_counts, lengths), is_dense]

    def _nearest(
        self, nodes: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of each node's nearest neighbours, per-node offsets into them, and per-node link counts.

        A list's capacity is doubled until it exceeds the node's link count.
        """
        order = np.lexsort((-cosines, nodes))
        bounds = run_bounds(nodes[order])
        link_counts = np.diff(
            lengths_to_offsets(cosines[order] >= self.threshold)[bounds]
        )
        doublings = np.ceil(np.log2(link_counts // self.descent.list_size + 1)).astype(
            np.int64
        )
        lengths = np.minimum(np.diff(bounds), self.descent.list_size << doublings)
        return (
            order[concat_ranges(bounds[:-1], lengths)],
            lengths_to_offsets(lengths),
            link_counts,
        )


def _count_links(linked: pa.RecordBatch) -> list:
    """Count links per node. Links are symmetric, so each node can add its own `copies` to its neighbours' counts."""
    lengths = list_lengths(linked["neighbours"])
    edges = (
        np.repeat(linked["node"].to_numpy(), lengths),
        linked["neighbours"].flatten().to_numpy(),
    )
    nodes, local_ids = np.unique(np.concatenate(edges), return_inverse=True)
    src, dst = local_ids.reshape(2, -1)
    link_counts = np.bincount(
        dst, np.repeat(linked["copies"].to_numpy(), lengths), len(nodes)
    )
    return [
        nodes,
        link_counts.astype(np.int64),
        nodes[local_connected_components(len(nodes), src, dst)],
    ]
