"""Group near-duplicates into connected components without materializing a row per link.

Each task emits only one summary row per node: its local `links` count and a `root` node it is connected to. A clique
of a thousand nodes therefore produces a thousand rows instead of half a million.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.graphs import connected_components
from wakeline.sources.scratch import stage


def replicate_to_tiles(
    df: DataFrame, chunk_column: str, partner_chunks: Column
) -> DataFrame:
    """Replicate each row to every tile (`low`, `high`) that pairs its own chunk with one of its `partner_chunks`."""
    exploded = df.withColumn("other", F.explode(partner_chunks))
    tile_columns = {
        "low": F.least(chunk_column, "other"),
        "high": F.greatest(chunk_column, "other"),
        "is_low": F.col(chunk_column) <= F.col("other"),
    }
    return exploded.withColumns(tile_columns).drop("other")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its component, given edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def aggregate_link_components(node_summaries: DataFrame) -> DataFrame:
    """Return each `node` with its total `links` and its `component`, the smallest node it is connected to."""
    node_summaries = stage(node_summaries)
    link_totals = node_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    return connected_components(
        link_totals, node_summaries.selectExpr("node", "root AS neighbour")
    )
