"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. A minimum-cost flow determines how many words each pool allocates
to each of its sources while minimising repetition. Each pool's documents are then ordered by a seeded hash, the
sequence is repeated as needed, and each source is assigned a contiguous range of it. In a single-source pool, a
document that would exceed the budget is skipped in favour of later ones that fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import get_shuffle_partitions
from wakeline.llm.batches import map_rows
from wakeline.llm.flow import min_cost_flow
from wakeline.llm.repeats import with_duplicate_salt
from wakeline.llm.rows import add_struct_fields, row_key, unused_column_names
from wakeline.llm.words import word_count
from wakeline.operators.graphs import connected_components
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import stage

MAX_NETWORK_ARCS = 1_000_000
"""Maximum (pool, source) pairs per flow network. Sources that share documents are solved together in one task."""

_LOOK_AHEAD = 256
"""Number of candidate documents considered when filling the remaining word budget at the end of a range."""
_ROUTE_SCHEMA = "pool array<string>, pool_size bigint, stretches array<struct<source: string, until: bigint>>"


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`."""

    documents: DataFrame
    """Every input row with its word count (`size`), each copy's source (`taken_for`) and words sampled (`taken`)."""
    targets: DataFrame
    """Each `source` with its `source_size` and its `target`, in words."""

    def corpus(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy, with its zero-based `copy_no` and source (`taken_for`)."""
        [copy_col] = unused_column_names(self.documents, 1)
        copies = F.transform(
            "taken_for",
            lambda source, i: F.struct(i.alias("copy_no"), source.alias("taken_for")),
        )
        return add_struct_fields(
            self.documents.withColumn(copy_col, F.explode(copies)), F.col(copy_col)
        ).drop(copy_col, "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    sources: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample documents so that a budget of `share` times the total word count is split across sources by weight.

    `sources` is an array of each document's sources and defaults to just the `source` column. Null is treated as a
    regular source. `weights` has the columns `source` and `weight`; weights are summed per source, and a missing or
    negative weight counts as 0. Each target is capped at `max_repeats` times the source's size, and the excess is
    redistributed to the other sources by weight.

    Documents are sampled whole and at most `max_repeats` times, and each copy counts towards one source. A source that
    shares no documents misses its target by at most half its longest document. Overlapping sources may fall short if
    their combined targets exceed the available words. Documents without words or sources are never sampled. Duplicate
    rows are sampled independently. The result is deterministic for a given seed.
    """
    sources = F.array("source") if sources is None else sources
    sampling_col, salt_col = unused_column_names(docs, 2)
    sort_key = F.xxhash64(F.lit(seed), row_key(), salt_col)
    keyed_docs = with_duplicate_salt(docs, salt_col).withColumn(
        sampling_col,
        _build_sampling_struct(
            sources, sort_key, get_shuffle_partitions(docs.sparkSession)
        ),
    )
    sampling_rows = stage(keyed_docs.select(f"{sampling_col}.*"))
    buckets = stage(sampling_rows.groupBy("bucket").agg(F.sum("size").alias("size")))
    pools = stage(buckets.groupBy("bucket.pool").agg(F.sum("size").alias("pool_size")))
    budget = share * (pools.agg(F.sum("pool_size")).first()[0] or 0)
    arcs = pools.withColumn("source", F.explode("pool"))
    targets = _compute_source_targets(arcs, weights, budget, max_repeats)
    start_offset = F.sum("size").over(
        Window.partitionBy("pool").orderBy("bucket.number")
    ) - F.col("size")
    bucket_offsets = (
        buckets.withColumn("pool", F.col("bucket.pool"))
        .withColumn("before", start_offset)
        .drop("size")
    )
    bucket_plans = stage(
        bucket_offsets.join(_allocate_pools(arcs, targets, max_repeats), "pool")
    )
    bucket_plans = stage(
        bucket_plans.join(
            _compute_pool_cutoffs(sampling_rows, bucket_plans), "pool", "left"
        )
    )
    return MixResult(
        _select_documents(
            keyed_docs, F.col(sampling_col), bucket_plans, max_repeats
        ).drop(sampling_col, salt_col),
        targets,
    )


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the distinct sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = stage(
        docs.select("source")
        .distinct()
        .orderBy(sort_order)
        .withColumn("part", F.spark_partition_id())
    )
    counts = sources.groupBy("part").count()
    offsets = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"),
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def _build_sampling_struct(
    sources: Column, sort_key: Column, num_partitions: int
) -> Column:
    """Build a struct of a document's word count (`size`), seeded sort key (`place`) and key range (`bucket`).

    Buckets distribute a pool's running total across tasks. The number of buckets does not affect the order.
    """
    pool = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    bucket = F.struct(
        pool.alias("pool"),
        F.shiftright(sort_key, 64 - num_partitions.bit_length()).alias("number"),
    )
    return F.struct(
        bucket.alias("bucket"),
        sort_key.alias("place"),
        word_count("text").alias("size"),
    )


def _compute_source_targets(
    arcs: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    sizes = arcs.groupBy("source").agg(F.sum("pool_size").alias("source_size"))
    weight_sums = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stage(
        lookup(sizes, weight_sums, ["source"]).withColumn(
            "weight", F.expr("greatest(double(weight), 0D)")
        )
    )
    weight = F.col("weight")
    limit = F.col("source_size").cast("double") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale > limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source", "source_size", F.least(weight * scale, limit).alias("target")
            )
        scale = next_scale


def _allocate_pools(arcs: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Allocate each pool's word ranges (`stretches`) to its sources, solving each connected component separately."""
    quotas = lookup(
        arcs, targets.selectExpr("source", "bigint(round(target)) AS quota"), ["source"]
    )
    overlap_edges = arcs.selectExpr(
        "xxhash64(source) AS node", "xxhash64(pool[0]) AS neighbour"
    )
    networks = stage(
        connected_components(
            quotas.withColumn("node", F.xxhash64("source")), overlap_edges
        )
    )
    if (
        not networks.groupBy("component")
        .count()
        .filter(F.col("count") > MAX_NETWORK_ARCS)
        .isEmpty()
    ):
        raise ValueError(
            f"Sources overlap in more than {MAX_NETWORK_ARCS} ways; mix by coarser sources"
        )
    return networks.groupBy("component").applyInArrow(
        lambda network: _solve_flow_network(network, max_repeats), _ROUTE_SCHEMA
    )


def _solve_flow_network(arcs: pa.Table, max_repeats: int) -> pa.Table:
    sizes = dict(
        zip(map(tuple, arcs["pool"].to_pylist()), arcs["pool_size"].to_pylist())
    )
    quotas = dict(zip(arcs["source"].to_pylist(), arcs["quota"].to_pylist()))
    pools = sorted(sizes, key=repr)
    flows = min_cost_flow([sizes[pool] for pool in pools], pools, quotas, max_repeats)
    range_type = pa.struct([("source", pa.string()), ("until", pa.int64())])
    return pa.table(
        {
            "pool": pa.array(pools, pa.list_(pa.string())),
            "pool_size": [sizes[pool] for pool in pools],
            "stretches": pa.array(
                [list(zip(flow, accumulate(flow.values()))) for flow in flows],
                pa.list_(range_type),
            ),
        }
    )


def _compute_pool_cutoffs(
    sampling_rows: DataFrame, bucket_plans: DataFrame
) -> DataFrame:
    """Find where the final pass (`last_pass`) over each single-source pool ends.

    `cut` is the cutoff sort key, and `fillers` holds the sort keys of the documents that fill the remaining budget.
    """
    single_source_plans = bucket_plans.filter(
        "size(pool) = 1 AND pool_size > 0"
    ).selectExpr(
        "*",
        "stretches[0].until DIV pool_size AS last_pass",
        "stretches[0].until % pool_size - before AS wanted",
    )
    remaining = (
        F.col("wanted")
        - F.sum("size").over(Window.partitionBy("bucket").orderBy("place"))
        + F.col("size")
    )
    over_budget = (
        sampling_rows.filter("size > 0")
        .join(single_source_plans, "bucket")
        .withColumn("words_left", remaining)
        .filter("size > words_left")
    )
    candidates = (
        over_budget.withColumn(
            "turn", F.row_number().over(Window.partitionBy("pool").orderBy("place"))
        )
        .filter(F.col("turn") <= _LOOK_AHEAD)
        .groupBy("pool", "last_pass")
        .agg(
            F.max("words_left").alias("words_left"),
            F.expr("sort_array(collect_list(array(place, size))) AS lots"),
        )
    )
    return map_rows(
        candidates,
        _fill_remaining_budget,
        "pool array<string>, last_pass bigint, cut bigint, fillers array<bigint>",
    )


def _fill_remaining_budget(pools: Iterator[tuple]) -> Iterator[tuple]:
    """Greedily select documents that fit, then add the shortest skipped one if that gets closer to the target."""
    for pool, last_pass, words_left, candidates in pools:
        selected, skipped = [], []
        for sort_key, size in candidates:
            if size <= words_left:
                words_left -= size
                selected.append(sort_key)
            else:
                skipped.append((size, sort_key))
        size, sort_key = min(skipped)
        yield pool, last_pass, candidates[0][0], (
            [*selected, sort_key] if size < 2 * words_left else selected
        )


def _select_documents(
    keyed_docs: DataFrame, sampling: Column, bucket_plans: DataFrame, max_repeats: int
) -> DataFrame:
    """On each pass over a pool, assign each document to the source whose range contains its midpoint.

    On the final pass, documents at or after the pool's `cut`, if any, are selected only if listed in `fillers`.
    """
    bucket_col, plan_col, midpoint_col = unused_column_names(keyed_docs, 3)
    plans = bucket_plans.select(
        F.col("bucket").alias(bucket_col),
        F.struct(*bucket_plans.drop("bucket", "pool").columns).alias(plan_col),
    )
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy(sampling["place"])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window reuses the join's shuffle, provided the join keys have the same type and the join is not broadcast.
    with_midpoints = (
        keyed_docs.withColumn(
            bucket_col, sampling["bucket"].cast(plans.schema[bucket_col].dataType)
        )
        .join(plans.hint("shuffle_hash"), bucket_col, "left")
        .withColumn(
            midpoint_col,
            F.col(plan_col)["before"]
            + F.sum(sampling["size"]).over(running_window)
            - sampling["size"] / 2,
        )
    )

    def find_source_range(pass_index: Column) -> Column:
        position = pass_index * F.col(plan_col)["pool_size"] + F.col(midpoint_col)
        ranges = F.col(plan_col)["stretches"]
        containing_range = F.get(
            F.filter(ranges, lambda source_range: position < source_range["until"]), 0
        )
        is_past_cutoff = (pass_index == F.col(plan_col)["last_pass"]) & (
            sampling["place"] >= F.col(plan_col)["cut"]
        )
        filler_range = F.when(
            F.array_contains(F.col(plan_col)["fillers"], sampling["place"]),
            F.get(ranges, 0),
        )
        return F.when(is_past_cutoff, filler_range).otherwise(containing_range)

    assigned_ranges = F.array_compact(
        F.transform(F.lit(list(range(max_repeats))), find_source_range)
    )
    assigned_sources = F.when(
        sampling["size"] > 0, assigned_ranges["source"]
    ).otherwise(F.array())
    result = F.struct(
        sampling["size"].alias("size"), assigned_sources.alias("taken_for")
    )
    assigned_docs = add_struct_fields(with_midpoints, result).drop(
        bucket_col, plan_col, midpoint_col
    )
    return assigned_docs.withColumn("taken", F.col("size") * F.size("taken_for"))
