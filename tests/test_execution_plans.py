"""Test the physical plan properties that queries rely on to scale."""

import pytest

from tests.support import get_executed_plan, settings
from wakeline.config import MAX_BROADCAST_ROWS
from wakeline.operators.joins import lookup
from wakeline.operators.sequences import SLICE_COL
from wakeline.queries.catalog import get_all_queries

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "port_proximity_flat",
        "label_port_context",
        "ship_to_ship",
        "meetings_under_way",
        "port_zone_crossings",
        "feed_health_by_day",
        "nearest_port_to_flags",
        "weather_hourly",
        "column_types",
        "voyages",
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition(
    spark, tiny_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, tiny_dir))
    for forbidden in (
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
        "InArrow",
        "InPandas",
        "SinglePartition",
    ):
        assert forbidden not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["loitering"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<mmsi:bigint,ts:timestamp,lat:double,lon:double,sog:double>"
        in plan
    )
    assert "GreaterThanOrEqual(lat,-90.0)" in plan
    assert "facility_01" not in plan


def test_cleaning_windows_and_grouping_share_one_shuffle_and_one_sort(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["loitering"](spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(mmsi") == 1
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "name",
    ["track_segments", "position_spikes", "loitering", "port_approach_no_arrival"],
)
def test_pings_are_scanned_once_for_sliced_tracks(spark, tiny_dir, sliced, name):
    with settings(spark, {"spark.sql.shuffle.partitions": 40}):
        plan = get_executed_plan(QUERIES[name](spark, tiny_dir))
    assert SLICE_COL in plan
    assert plan.count("ais_pings.parquet") == 1


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["dedup_pings"](spark, tiny_dir))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_ports_are_broadcast_only_within_row_limit(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_executed_plan(
            QUERIES["label_port_context"](spark, tiny_dir)
        )
        with settings(spark, {MAX_BROADCAST_ROWS.name: 100}):
            assert "Broadcast" not in get_executed_plan(
                QUERIES["label_port_context"](spark, tiny_dir)
            )


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"]).where(
            "payload + coalesce(count, 0) = 0"
        )
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)
