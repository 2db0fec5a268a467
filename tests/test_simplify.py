"""Tests that simplified tracks meet the error bound with about as few pings as Douglas-Peucker."""

import math
import random
from itertools import groupby

import pytest

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    haversine_km,
    make_ping,
    pings,
    collect_rows,
    settings,
)
from wakeline.config import MIN_SLICE_ROWS
from wakeline.operators.cleaning import clean_columns
from wakeline.operators.simplify import simplify_tracks
from wakeline.operators.tracks import Tracks
from wakeline.queries.tracks import track_simplify
from wakeline.sources import inputs


def error_km(start_ping, dropped_ping, end_ping):
    duration_s = (end_ping[1] - start_ping[1]).total_seconds()
    fraction = (
        (dropped_ping[1] - start_ping[1]).total_seconds() / duration_s
        if duration_s
        else 0
    )
    lat = start_ping[2] + fraction * (end_ping[2] - start_ping[2])
    lon = start_ping[3] + fraction * ((end_ping[3] - start_ping[3] + 180) % 360 - 180)
    return haversine_km(lat, lon, *dropped_ping[2:])


def find_max_error(track, start, end):
    return max(
        (
            (error_km(track[start], track[index], track[end]), index)
            for index in range(start + 1, end)
        ),
        default=(0, None),
    )


def check_error_bound(clean_rows, simplified_rows):
    """Assert the error bound and return the ratio of retained pings to the Douglas-Peucker baseline count."""
    retained_pings = set(simplified_rows)
    assert len(retained_pings) == len(simplified_rows)
    assert retained_pings <= set(clean_rows)
    baseline_count = 0
    for _, group in groupby(clean_rows, lambda ping: ping[0]):
        track = list(group)
        gap_indices = [
            index
            for index in range(1, len(track))
            if (track[index][1] - track[index - 1][1]).total_seconds() > 2 * HOUR
        ]
        required_indices = sorted(
            {0, len(track) - 1, *gap_indices, *(index - 1 for index in gap_indices)}
        )
        retained_indices = [
            index for index, ping in enumerate(track) if ping in retained_pings
        ]
        assert set(required_indices) <= set(retained_indices)
        assert all(
            find_max_error(track, start, end)[0] <= 0.2
            for start, end in zip(retained_indices, retained_indices[1:])
        )

        baseline_count += len(required_indices)
        pending_segments = list(zip(required_indices, required_indices[1:]))
        while pending_segments:
            start, end = pending_segments.pop()
            error, index = find_max_error(track, start, end)
            if error > 0.2:
                baseline_count += 1
                pending_segments += [(start, index), (index, end)]
    return len(retained_pings) / baseline_count


def test_simplifies_dataset_tracks_within_error_bound(spark, data_dir, whole_or_sliced):
    assert (
        check_error_bound(
            collect_rows(clean_columns(inputs.pings(spark, data_dir))),
            collect_rows(track_simplify(spark, data_dir)),
        )
        < 1.05
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_simplifies_edge_case_tracks_across_arrow_batches(spark, batch_rows):
    rng = random.Random(2)
    ping_rows = [
        make_ping(0, mmsi=1),
        *(
            make_ping(60 * step, 0.0, (179.9 + step / 1000 + 180) % 360 - 180, mmsi=2)
            for step in range(200)
        ),
        *(make_ping(5, step * 0.09 * DEGREES_PER_KM, mmsi=3) for step in range(20)),
        *(
            make_ping(60 * step, 89.999, rng.uniform(-180, 180), mmsi=4)
            for step in range(50)
        ),
        *(make_ping(step * HOUR + (step > 5) * 2 * HOUR, mmsi=5) for step in range(12)),
        *(
            make_ping(
                10 * step,
                (1 + step / 3000) * DEGREES_PER_KM * math.sin(step / 3),
                mmsi=6,
            )
            for step in range(1500)
        ),
    ]
    pings_df = pings(spark, ping_rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        simplified_rows = collect_rows(simplify_tracks(Tracks.from_raw(pings_df)))
    assert (
        check_error_bound(collect_rows(clean_columns(pings_df)), simplified_rows) < 1.25
    )
    assert [sum(ping[0] == mmsi for ping in simplified_rows) for mmsi in (1, 2, 5)] == [
        1,
        2,
        4,
    ]


def test_long_stationary_and_straight_tracks_reduce_to_endpoints(spark):
    pings_df = spark.range(1_200_000).selectExpr(
        "id % 2 AS mmsi",
        "timestamp_seconds(id DIV 2) AS ts",
        "(id % 2) * (id DIV 2) / 1e5 AS lat",
        "20D AS lon",
    )
    tracks = Tracks.from_raw(pings_df)
    assert tracks.sequences.cut_keys
    assert collect_rows(simplify_tracks(tracks).groupBy("mmsi").count()) == [
        (0, 2),
        (1, 2),
    ]


def test_result_is_independent_of_slicing_and_task_size(spark):
    rng = random.Random(3)
    north_km = 0.0
    east_km = 0.0
    ping_rows = []
    for step in range(1200):
        north_km = north_km + rng.gauss(0, 0.08)
        east_km = east_km + rng.gauss(0, 0.08)
        ping_rows.append(
            make_ping(
                60 * step + (step > 700) * 3 * HOUR,
                north_km * DEGREES_PER_KM,
                east_km * DEGREES_PER_KM,
                mmsi=int(step > 1100),
            )
        )
    pings_df = pings(spark, ping_rows)
    expected = collect_rows(simplify_tracks(Tracks.from_raw(pings_df)))
    with settings(spark, {MIN_SLICE_ROWS.name: 1}):
        assert (
            collect_rows(simplify_tracks(Tracks.from_raw(pings_df), task_pings=150))
            == expected
        )


def test_widening_zigzag_ping_count_is_close_to_baseline(spark):
    ping_rows = [
        make_ping(
            10 * step, (5 + step / 5000) * DEGREES_PER_KM * abs(step % 100 / 50 - 1)
        )
        for step in range(15_000)
    ]
    pings_df = pings(spark, ping_rows)
    assert (
        check_error_bound(
            collect_rows(clean_columns(pings_df)),
            collect_rows(simplify_tracks(Tracks.from_raw(pings_df))),
        )
        < 1.1
    )
