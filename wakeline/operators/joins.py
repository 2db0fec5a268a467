"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import MAX_BROADCAST_ROWS, PAIR_BLOCK_ROWS, get_shuffle_partitions
from wakeline.sources.scratch import stage


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count`, a guaranteed upper bound on the table's size, is within the limit."""
    return (
        F.broadcast(table)
        if row_count <= MAX_BROADCAST_ROWS.get(table.sparkSession)
        else table
    )


def materialize_and_broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize and count a summary of a large table, and add a broadcast hint if it is small.

    Otherwise Spark estimates its size from the source table and shuffles the other side of the join before runtime
    statistics are available.
    """
    materialized = stage(summary)
    return broadcast_if_small(materialized, materialized.count())


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the lookup `table` to `rows` on potentially skewed keys, using null-safe equality.

    Adaptive query execution splits a skewed join partition only when both sides come directly from a shuffle. A table
    already grouped by the join keys would skip its shuffle and disable that optimization. Null-safe equality makes
    Spark derive new join keys, which forces the table to be shuffled.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_block_join(
    salted_side: DataFrame, replicated_side: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Join on `block_keys`, salting oversized blocks.

    Spark detects skew from input size, so it would miss blocks whose join output is large.
    """
    spark = salted_side.sparkSession
    oversized_blocks = (
        salted_side.groupBy(*block_keys)
        .agg(F.ceil(F.count("*") / PAIR_BLOCK_ROWS.get(spark)).alias("parts"))
        .filter("parts > 1")
    )
    num_salts = F.coalesce("parts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*salted_side.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_side = lookup(salted_side, oversized_blocks, block_keys).select(
        *salted_side.columns, row_salt.alias("part")
    )
    replicated_side = lookup(replicated_side, oversized_blocks, block_keys).select(
        *replicated_side.columns, all_salts.alias("part")
    )
    return salted_side.repartition(
        get_shuffle_partitions(spark), *block_keys, "part"
    ).join(replicated_side.hint("merge"), [*block_keys, "part"])
