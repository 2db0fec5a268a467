"""Tests for events interpolated between pings: meetings of moving vessels and port zone crossings."""

import math
import random

import pytest

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    assert_tables_equal,
    at,
    make_ping,
    pings,
    ports,
    collect_rows,
    run_sql,
    settings,
)
from wakeline.config import PAIR_BLOCK_ROWS
from wakeline.operators.meetings import meetings_under_way
from wakeline.operators.tracks import Tracks
from wakeline.operators.zone_crossings import port_zone_crossings
from wakeline.queries.definitions import get_definition_sql

AREAS = [(0.0, 0.0), (-21.0, 180.0), (90.0, 0.0)]


def offset_position(origin, north_km, east_km):
    """Return the (lat, lon) at the given north and east offsets from `origin`."""
    lat, lon = origin
    if lat == 90:
        return 90 - math.hypot(north_km, east_km) * DEGREES_PER_KM, math.degrees(
            math.atan2(east_km, north_km)
        )
    return (
        lat + north_km * DEGREES_PER_KM,
        (lon + east_km * DEGREES_PER_KM + 180) % 360 - 180,
    )


def make_northbound_track(
    mmsi, lon, offsets_s, east_km=0.0, km_per_hour=10.0, start_km=0.0
):
    return [
        make_ping(
            offset_s,
            (start_km + km_per_hour * offset_s / HOUR) * DEGREES_PER_KM,
            lon + east_km * DEGREES_PER_KM,
            mmsi,
        )
        for offset_s in offsets_s
    ]


def test_detects_meetings_only_for_vessels_moving_side_by_side(spark):
    regular_times = range(0, 2 * HOUR + 1, 600)
    staggered_times = range(250, 2 * HOUR, 700)
    records = [
        *make_northbound_track(1, 0, regular_times),
        *make_northbound_track(2, 0, staggered_times, east_km=0.3),
        # Overtaking: the vessels are within 0.5 km for 30 minutes, with no pings in that interval.
        *make_northbound_track(3, 10, [0, 2 * HOUR]),
        *make_northbound_track(4, 10, [0, 2 * HOUR], km_per_hour=12, start_km=-2),
        # Negative cases: too far apart, too brief, stationary, during a reporting gap, and in port.
        *make_northbound_track(5, 0, staggered_times, east_km=-0.55),
        *make_northbound_track(6, 10, [0, 899], east_km=0.1),
        *(
            record
            for mmsi in (7, 8)
            for record in make_northbound_track(
                mmsi, 20, regular_times, km_per_hour=0.5
            )
        ),
        *(
            record
            for mmsi in (9, 10)
            for record in make_northbound_track(mmsi, 30, [0, 2 * HOUR + 1])
        ),
        *(
            record
            for mmsi in (11, 12)
            for record in make_northbound_track(mmsi, 40, [0, 1800])
        ),
        # Boundary case: identical tracks for exactly the minimum duration.
        *(
            record
            for mmsi in (13, 14)
            for record in make_northbound_track(mmsi, 50, [7, 907])
        ),
    ]
    meetings_df = meetings_under_way(
        Tracks.from_raw(pings(spark, records)).with_ports(
            ports(spark, (0.0, 40.0, "Large"))
        )
    )
    assert collect_rows(
        meetings_df, "mmsi_a", "mmsi_b", "ts", "duration_s", "closest_km", "lat"
    ) == [
        (1, 2, at(250), 6300, pytest.approx(0.3, abs=1e-3), 0.0),
        (3, 4, at(2700), 1800, pytest.approx(0, abs=0.01), 0.0),
        (13, 14, at(7), 900, 0.0, pytest.approx(70 / HOUR * DEGREES_PER_KM)),
    ]


def test_convoy_meetings_match_brute_force_sql(spark, tiny_dir, whole_or_sliced):
    rng, records = random.Random(5), []
    for mmsi in range(24):
        offset_s = 21 * HOUR
        while (offset_s := offset_s + rng.choice([0, 60, 300, 900, 2000])) < 27 * HOUR:
            north_km = (offset_s - 24 * HOUR) / 400 + rng.gauss(0, 0.25)
            east_km = rng.gauss(0, 0.25)
            records.append(
                make_ping(
                    offset_s, *offset_position(AREAS[mmsi % 3], north_km, east_km), mmsi
                )
            )
    raw_df = pings(spark, records)
    empty_ports_df = ports(spark)
    expected = run_sql(
        get_definition_sql("meetings_under_way"),
        tiny_dir,
        ais_pings=raw_df.toArrow(),
        ports=empty_ports_df.toArrow(),
    )
    with settings(spark, {PAIR_BLOCK_ROWS.name: 3}):
        assert_tables_equal(
            meetings_under_way(Tracks.from_raw(raw_df).with_ports(empty_ports_df)),
            expected,
        )
    assert len(expected) > 100


def test_zone_crossing_requires_valid_segment_with_both_endpoints_outside(spark):
    records = [
        *make_northbound_track(
            1, 0, [0, HOUR], east_km=0.6, km_per_hour=100, start_km=-45
        ),
        *make_northbound_track(2, 0, [0, HOUR], east_km=1.1, start_km=-5),
        *make_northbound_track(3, 0, [0, HOUR], start_km=-10.5),
        *make_northbound_track(4, 0, [0, HOUR], start_km=-12),
        *make_northbound_track(5, 0, [0, 2 * HOUR + 1], start_km=-5),
        *make_northbound_track(6, 0, [0, 60], km_per_hour=600, start_km=-5),
        *make_northbound_track(7, 0, [0, HOUR], km_per_hour=0, start_km=-2),
    ]
    ports_df = ports(
        spark,
        (0.0, 0.0, "Very Small"),
        (35 * DEGREES_PER_KM, 0.0, "Small"),
        (None, 0.0, "Large"),
    )
    crossings_df = port_zone_crossings(Tracks.from_raw(pings(spark, records)), ports_df)
    assert collect_rows(crossings_df, "mmsi", "port_id", "closest_km") == [
        (1, port_id, pytest.approx(0.6, abs=1e-4)) for port_id in (1, 2)
    ]


def test_zone_crossings_match_brute_force_sql(spark, tiny_dir):
    rng = random.Random(7)

    def sample_position(index):
        return offset_position(
            AREAS[index % 3], rng.uniform(-80, 80), rng.uniform(-80, 80)
        )

    raw_df = pings(
        spark,
        [
            make_ping(step * 7000, *sample_position(mmsi), mmsi)
            for mmsi in range(30)
            for step in range(20)
        ],
    )
    ports_df = ports(
        spark,
        *(
            (*sample_position(i), rng.choice(["Large", "Small", " "]))
            for i in range(90)
        ),
    )
    expected = run_sql(
        get_definition_sql("port_zone_crossings"),
        tiny_dir,
        ais_pings=raw_df.toArrow(),
        ports=ports_df.toArrow(),
    )
    assert_tables_equal(
        port_zone_crossings(Tracks.from_raw(raw_df), ports_df), expected
    )
    assert len(expected) > 300
