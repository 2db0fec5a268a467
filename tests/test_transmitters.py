"""Tests that splitting a shared MMSI recovers each transmitter's track with no implausible position jumps."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DEGREES_PER_KM,
    assert_tables_equal,
    haversine_km,
    make_ping,
    pings,
    ports,
    collect_rows,
    run_sql,
)
from wakeline.operators import transmitters
from wakeline.operators.cleaning import clean_columns
from wakeline.operators.transmitters import (
    VESSEL_ATTRIBUTE_COLUMNS,
    find_events_by_track,
    find_shared_mmsis,
    split_tracks,
)
from wakeline.queries.anomalies import flagged_events_by_track
from wakeline.queries.definitions import get_definition_sql
from wakeline.queries.shared import load_clean_tracks
from wakeline.queries.tracks import shared_mmsi_track_split
from wakeline.schemas import PING_KEY
from wakeline.sources import inputs
from wakeline.sources.scratch import stage


def assert_tracks_plausible(tracks_df):
    for _, group in groupby(
        collect_rows(tracks_df, "mmsi", "track_no", "ts", "lat", "lon", "track_pings"),
        lambda row: row[:2],
    ):
        track = list(group)
        assert track[0][5] == len(track)
        for previous, current in zip(track, track[1:]):
            km = haversine_km(*previous[3:5], *current[3:5])
            assert (
                km < 1
                or km / 1.852 * 3600 <= 60 * (current[2] - previous[2]).total_seconds()
            )


def test_assigns_each_clean_ping_to_one_plausible_track(spark, data_dir):
    tracks_df = shared_mmsi_track_split(spark, data_dir)
    assert collect_rows(tracks_df, *PING_KEY) == collect_rows(
        clean_columns(inputs.pings(spark, data_dir))
    )
    assert_tracks_plausible(tracks_df)


@pytest.mark.parametrize(
    "particulars_known, least_agreement", [(True, 0.97), (False, 0.8)]
)
def test_recovers_real_vessels_merged_under_one_mmsi(
    spark, data_dir, particulars_known, least_agreement
):
    clean_df = clean_columns(inputs.pings(spark, data_dir), *VESSEL_ATTRIBUTE_COLUMNS)
    candidate_mmsis = [
        mmsi
        for mmsi, count in collect_rows(clean_df.groupBy("mmsi").count())
        if 50 < count < 500
    ]
    merged_df = clean_df.filter(
        F.col("mmsi").isin(random.Random(4).sample(candidate_mmsis, 25))
    ).withColumns({"vessel": F.col("mmsi"), "mmsi": F.lit(0)})
    if not particulars_known:
        merged_df = merged_df.withColumns(
            dict.fromkeys(VESSEL_ATTRIBUTE_COLUMNS, F.lit("same"))
        )
    merged_df = stage(merged_df)
    tracks_df = stage(split_tracks(merged_df))
    assert_tracks_plausible(tracks_df)
    pair_counts = Counter(
        collect_rows(tracks_df.join(merged_df, list(PING_KEY)), "vessel", "track_no")
    )
    for key_index in (0, 1):
        best_match_counts = {
            pair[key_index]: count
            for pair, count in reversed(pair_counts.most_common())
        }
        assert sum(best_match_counts.values()) / pair_counts.total() > least_agreement


def test_position_outlier_or_name_change_keeps_main_track_intact(
    spark, whole_or_sliced
):
    records = [
        make_ping(
            600 * step,
            10 + step * DEGREES_PER_KM,
            vessel_name="OLD" if step < 20 else "NEW",
        )
        for step in range(40)
    ]
    records[10]["lat"] = 12.0
    tracks_df = split_tracks(
        clean_columns(
            pings(spark, [*records, make_ping(0, mmsi=2)]), *VESSEL_ATTRIBUTE_COLUMNS
        )
    )
    assert collect_rows(
        tracks_df.select("mmsi", "track_no", "track_pings").distinct()
    ) == [(1, 1, 39), (1, 2, 1), (2, 1, 1)]


def test_separates_transmitters_in_same_port_despite_null_attribute(spark):
    records = [
        make_ping(
            60 * step + index,
            10.5 + 3 * index * DEGREES_PER_KM,
            20.5,
            call_sign=f"C{index}",
            length=None if step == 5 else 20.0,
        )
        for index in range(3)
        for step in range(12)
    ]
    tracks_df = split_tracks(
        clean_columns(pings(spark, records), *VESSEL_ATTRIBUTE_COLUMNS)
    )
    assert collect_rows(tracks_df.select("track_no", "track_pings").distinct()) == [
        (1, 12),
        (2, 12),
        (3, 12),
    ]


def make_raw_feed(spark):
    """Build duplicated pings for two transmitters on MMSI 1 and one on MMSI 2, plus one invalid position."""
    shared = [
        make_ping(60 * step, 10.0 + 30 * (step % 2), call_sign=f"C{step % 2}", sog=1.0)
        for step in range(12)
    ]
    unshared = [
        make_ping(60 * step, mmsi=2, call_sign="OWN", sog=2.0) for step in range(5)
    ]
    return pings(
        spark,
        [
            *shared,
            *unshared,
            *({**record, "sog": 9.0} for record in shared + unshared),
            make_ping(0, 91.0),
        ],
    )


def test_splits_raw_pings_and_stages_attributes_only_for_shared_mmsis(
    spark, whole_or_sliced
):
    with mock.patch.object(transmitters, "stage", wraps=stage) as stage_spy:
        tracks_df = split_tracks(make_raw_feed(spark))
    assert Counter(collect_rows(tracks_df, "mmsi", "track_no", "track_pings")) == {
        (1, 1, 6): 6,
        (1, 2, 6): 6,
        (2, 1, 5): 5,
    }
    attribute_dfs = [
        call.args[0]
        for call in stage_spy.call_args_list
        if "call_sign" in call.args[0].columns
    ]
    assert [collect_rows(df.select("mmsi").distinct()) for df in attribute_dfs] == [
        [(1,)]
    ]


def test_build_transmitter_tracks_cleans_raw_pings_and_preserves_columns(
    spark, whole_or_sliced
):
    raw_df = make_raw_feed(spark).withColumns(
        {"vessel_name": F.lit(" mixed Case"), "own": F.lit(7)}
    )
    tracks = transmitters.build_transmitter_tracks(
        raw_df, ["sog", "vessel_name", "own"]
    )
    assert Counter(collect_rows(tracks.pings, "mmsi", "sog", "vessel_name", "own")) == {
        ("1/1", 1.0, " mixed Case", 7): 6,
        ("1/2", 1.0, " mixed Case", 7): 6,
        ("2/1", 2.0, " mixed Case", 7): 5,
    }


def test_detects_events_masked_by_shared_mmsi(spark):
    loitering_pings = [
        make_ping(600 * step, 10.0, sog=0.0, call_sign="A") for step in range(30)
    ]
    pings_with_gap = [
        make_ping(600 * step + 1, 40.0, sog=5.0, call_sign="B")
        for step in (*range(5), *range(25, 30))
    ]
    clean_df = clean_columns(
        pings(spark, loitering_pings + pings_with_gap), "sog", *VESSEL_ATTRIBUTE_COLUMNS
    )
    events_df = find_events_by_track(clean_df, ports(spark))
    assert collect_rows(events_df, "mmsi", "track_no", "anomaly_type") == [
        (1, 1, "loitering"),
        (1, 2, "going_dark"),
    ]


def test_events_are_unchanged_for_unshared_mmsis(spark, data_dir):
    shared_mmsis = [
        mmsi
        for (mmsi,) in collect_rows(
            find_shared_mmsis(load_clean_tracks(spark, data_dir)), "mmsi"
        )
    ]
    expected = run_sql(get_definition_sql("rule_events"), data_dir).filter(
        ~pc.field("mmsi").isin(shared_mmsis)
    )
    assert (
        shared_mmsis and "speed_inconsistency" in expected["anomaly_type"].to_pylist()
    )
    events_df = flagged_events_by_track(spark, data_dir)
    assert_tables_equal(
        events_df.filter(~F.col("mmsi").isin(shared_mmsis)).select(
            expected.column_names
        ),
        expected,
    )
    assert (
        events_df.filter(F.col("mmsi").isin(shared_mmsis))
        .filter("anomaly_type = 'speed_inconsistency'")
        .isEmpty()
    )
