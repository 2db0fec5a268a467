"""Test that the track and map stores match a full scan while reading and shuffling far less data."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    collect_rows,
    count_scanned_rows,
    run_sql,
    settings,
)
from wakeline.config import MIN_SLICE_ROWS
from wakeline.operators import port_calls, rules
from wakeline.operators.tracks import SEGMENT_COLUMNS
from wakeline.plans.map_store import MapStore, MapWindow
from wakeline.plans.track_store import TrackStore
from wakeline.queries.definitions import get_definition_sql
from wakeline.sources import inputs


@pytest.fixture(scope="module")
def track_store(spark, tiny_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tracks"))
    with settings(spark, {MIN_SLICE_ROWS.name: 1}):
        TrackStore.build(inputs.pings(spark, tiny_dir), path, buckets=16)
    return TrackStore(spark, path)


def test_track_store_contains_each_clean_ping_once_with_sequence_number(
    spark, tiny_dir, track_store
):
    port_columns = ["near_port", "port_id", "port_name", "port_km"]
    expected = run_sql(get_definition_sql("labelled_pings"), tiny_dir).drop_columns(
        port_columns
    )
    assert_tables_equal(
        spark.read.parquet(track_store.path).select(*expected.column_names), expected
    )


def test_stored_tracks_are_segmented_without_shuffle_across_slice_boundaries(
    tiny_dir, track_store
):
    tracks = track_store.tracks()
    segments_df = tracks.segments().select(*SEGMENT_COLUMNS)
    assert len(
        tracks.sequences.cuts
    ) > 3 and "Exchange hashpartitioning" not in get_executed_plan(segments_df)
    assert_tables_equal(
        segments_df, run_sql(get_definition_sql("track_segments"), tiny_dir)
    )


@pytest.mark.parametrize("operator", [rules.loitering, port_calls.port_visits])
def test_operators_on_stored_tracks_match_reference_sql(
    spark, tiny_dir, track_store, operator
):
    tracks = track_store.tracks("sog").with_ports(inputs.ports(spark, tiny_dir))
    assert_tables_equal(
        operator(tracks), run_sql(get_definition_sql(operator.__name__), tiny_dir)
    )


def test_bucketed_join_shuffles_only_incidents(spark, track_store):
    incidents_df = spark.range(9).selectExpr(
        "id AS mmsi", "timestamp_seconds(id) AS ts", "ts AS end_ts"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(track_store.around(incidents_df))
    assert (
        plan.count("Exchange hashpartitioning(slice_id") == 1
        and "Bucketed: true" in plan
    )


def test_vessel_lookup_prunes_to_one_bucket_unless_sliced(track_store):
    ping_counts = collect_rows(track_store.pings.groupBy("is_sliced", "mmsi").count())
    for is_sliced, (_, mmsi, count) in (
        (False, ping_counts[0]),
        (True, ping_counts[-1]),
    ):
        track_df = track_store.vessel(mmsi)
        assert collect_rows(track_df, "ping_no") == [(i + 1,) for i in range(count)]
        assert (
            "SelectedBucketsCount: 1 out of 16"
            in get_executed_plan(track_df.groupBy("slice_id").count())
        ) != is_sliced
    assert (
        count_scanned_rows(track_store.vessel(ping_counts[0][1]))
        < track_store.pings.count() / 4
    )


def test_rebuild_reuses_files_unless_bucket_count_changes(spark, tiny_dir, tmp_path):
    raw_df = inputs.pings(spark, tiny_dir)
    files_by_run = []
    for num_buckets in (3, 3, 2):
        store = TrackStore.build(raw_df, str(tmp_path), num_buckets)
        files_by_run.append(sorted(tmp_path.glob("part-*")))
    assert files_by_run[0] == files_by_run[1] and list(map(len, files_by_run)) == [
        3,
        3,
        2,
    ]
    assert_tables_equal(
        store.tracks().segments().select(*SEGMENT_COLUMNS),
        run_sql(get_definition_sql("track_segments"), tiny_dir),
    )


@pytest.fixture(scope="module")
def points(spark):
    """Generate points split evenly between one hotspot, one region and whole-degree coordinates worldwide."""
    lat_expr = "CASE id % 3 WHEN 0 THEN 30.5 WHEN 1 THEN 25 + 15 * rand(1) ELSE pmod(hash(id), 181) - 90 END AS lat"
    lon_expr = "CASE id % 3 WHEN 0 THEN -40.5 WHEN 1 THEN -44 + 30 * rand(2) ELSE pmod(xxhash64(id), 361) - 180 END AS lon"
    extra_exprs = (
        "timestamp_seconds(id) AS ts",
        "70 AS vessel_type",
        "false AS near_port",
    )
    return spark.range(0, 300_000, 1, 4).selectExpr(
        "'ping' AS layer", "id AS mmsi", lat_expr, lon_expr, *extra_exprs
    )


@pytest.fixture(scope="module")
def map_store(spark, points, tmp_path_factory):
    store = MapStore(
        spark, str(tmp_path_factory.mktemp("map")), row_group_bytes=32 << 10
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):
            store.publish(points)
    return store


@pytest.mark.parametrize(
    "window",
    [
        (31, 32, -42, -41),
        (-22, -21, 179, -179),
        (89, 90, -180, 180),
        (-90, -90, 180, 180),
        (0, 0, -45, 45),
    ],
)
def test_small_viewport_returns_all_matching_points_and_skips_most_rows(
    points, map_store, window
):
    south, north, west, east = window
    lon_filter = f"lon >= {west} {'OR' if west > east else 'AND'} lon <= {east}"
    viewport_df = map_store.window(MapWindow(*window))
    assert collect_rows(viewport_df, "mmsi") == collect_rows(
        points.filter(F.col("lat").between(south, north)).filter(lon_filter), "mmsi"
    )
    assert count_scanned_rows(viewport_df) < 300_000 / 25


def test_publish_is_idempotent_and_splits_hotspot_across_files(spark, map_store):
    stored_df = spark.read.parquet(map_store.points.path)
    assert (
        stored_df.count()
        == map_store.window(MapWindow(-90, 90, -180, 180)).count()
        == 300_000
    )
    assert (
        stored_df.filter("lat = 30.5").select("_metadata.file_name").distinct().count()
        >= 3
    )
