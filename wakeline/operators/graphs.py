"""Connected components and shortest paths over edge tables. Each iteration is materialized to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import broadcast_if_small, lookup
from wakeline.sources.scratch import create_scratch_dir, stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the minimum node ID that each `node` is connected to through `edges` (`node`, `neighbour`).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic rather than linear in the length of a chain.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    oriented_edges = stage(oriented_edges.filter("node != neighbour").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage(_small_star(stage(_large_star(oriented_edges))))
    labelled_nodes = nodes.join(
        oriented_edges.withColumnRenamed("neighbour", "component"), "node", "left"
    )
    return labelled_nodes.withColumn("component", F.coalesce("component", "node"))


def find_chain_heads(edges: DataFrame) -> DataFrame:
    """Find the chain `head` of each `node` with a `previous` node. Pointer jumping triples the reach per iteration."""
    heads = edges.selectExpr("node", "previous AS head", "true AS moved")
    while True:
        ancestors = heads.selectExpr("node AS head", "head AS further")
        for _ in range(2):
            heads = heads.join(ancestors, "head", "left").selectExpr(
                "node",
                "coalesce(further, head) AS head",
                "further IS NOT NULL AS moved",
            )
        heads = stage(heads)
        if heads.filter("moved").isEmpty():
            return heads.drop("moved")


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source BFS, returning each reachable node's minimum `hops` and the lowest `source` at that distance.

    `edges` must be materialized and symmetric (see `symmetrize_edges`). Neighbours are then at most one level apart, so
    each iteration needs only the last two levels. These are broadcast while small, to avoid shuffling the edges.
    """
    spark = sources.sparkSession
    levels_dir = create_scratch_dir(spark, "levels")
    next_frontier = sources.selectExpr("node", "node AS source")
    previous_frontier = next_frontier.filter("false")
    previous_size = 0
    for hops in count():
        next_frontier.write.parquet(f"{levels_dir}/hops={hops}")
        frontier = spark.read.schema(next_frontier.schema).parquet(
            f"{levels_dir}/hops={hops}"
        )
        frontier_size, min_node, max_node = frontier.selectExpr(
            "count(*)", "min(node)", "max(node)"
        ).first()
        if not frontier_size:
            break
        outgoing_edges = edges.filter(F.col("node").between(min_node, max_node)).join(
            broadcast_if_small(frontier, frontier_size), "node"
        )
        candidates = outgoing_edges.groupBy(F.col("neighbour").alias("node")).agg(
            F.min("source").alias("source")
        )
        next_frontier = candidates.join(
            broadcast_if_small(
                frontier.union(previous_frontier), frontier_size + previous_size
            ),
            "node",
            "left_anti",
        )
        previous_frontier = frontier
        previous_size = frontier_size
    return spark.read.parquet(levels_dir)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (`node`, `neighbour`) together with its reverse."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("lowest"))
        .withColumnRenamed("node", "neighbour")
    )
    return lookup(edges, min_neighbours, ["neighbour"]).selectExpr(
        "node", "coalesce(lowest, neighbour) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    edges_with_min = lookup(edges, min_neighbours, ["node"], "inner")
    return edges_with_min.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()
