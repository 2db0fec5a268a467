"""Test grid-based port joins against brute force worldwide, along with port calls and the port registry."""

import random
from datetime import date, timedelta

import pytest

from tests.support import (
    DAY,
    HOUR,
    DEGREES_PER_KM,
    at,
    make_df,
    haversine_km,
    make_ping,
    pings,
    ports,
    collect_rows,
)
from wakeline.operators import port_calls
from wakeline.operators.ports import (
    label_port_context,
    with_nearest_port,
    port_proximity,
    with_port_radius,
)
from wakeline.operators.tracks import Tracks
from wakeline.plans.registries import PortRegistry
from wakeline.schemas import HARBOR_RADIUS_KM

EDGE_CASE_POSITIONS = [
    (0, 180),
    (0, 0),
    (80, 0),
    (89.95, 10),
    (-90, 0),
    (-45, -179.99),
    (89.99, -170),
]


def random_positions(rng, count, spread_km):
    """Yield random positions within about `spread_km` of the edge-case positions."""
    for _ in range(count):
        lat, lon = rng.choice(EDGE_CASE_POSITIONS)
        lon_offset = rng.uniform(-1, 1) * (
            180
            if abs(lat) > 89
            else spread_km * DEGREES_PER_KM * (6 if lat == 80 else 1)
        )
        yield max(
            -90.0, min(90.0, lat + rng.uniform(-spread_km, spread_km) * DEGREES_PER_KM)
        ), (lon + lon_offset + 180) % 360 - 180


@pytest.fixture(scope="module")
def world():
    rng = random.Random(3)
    port_rows = [
        (*point, rng.choice([*HARBOR_RADIUS_KM, " ", None]))
        for point in random_positions(rng, 90, 12)
    ]
    points = [
        *random_positions(rng, 1500, 20),
        (90.0, 0.0),
        (-90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    distances = [
        sorted(
            (haversine_km(*point, lat, lon), port_id, HARBOR_RADIUS_KM.get(size, 1))
            for port_id, (lat, lon, size) in enumerate(port_rows, 1)
        )
        for point in points
    ]
    invalid_port_rows = [
        (None, 0.0, "Large"),
        (95.0, 0.0, "Large"),
        (0.0, 180.01, "Large"),
    ]
    return (
        [*port_rows, *invalid_port_rows],
        [(position_id, *point) for position_id, point in enumerate(points)],
        distances,
    )


def positions(spark, position_rows):
    return make_df(spark, position_rows, "id int, lat double, lon double")


@pytest.mark.parametrize("radius_km", [None, 5.0, 3000.0])
def test_proximity_matches_brute_force(spark, world, radius_km):
    port_rows, position_rows, distances = world
    expected = [
        (position_id, port_id)
        for position_id, candidates in enumerate(distances)
        for km, port_id, port_radius_km in candidates
        if km <= (radius_km or port_radius_km)
    ]
    assert collect_rows(
        port_proximity(
            positions(spark, position_rows),
            ports(spark, *port_rows),
            radius_km or HARBOR_RADIUS_KM,
        ),
        "id",
        "port_id",
    ) == sorted(expected)


def test_labels_match_brute_force(spark, world):
    port_rows, position_rows, distances = world
    expected = [
        next((round(km, 6) for km, _, radius in candidates if km <= radius), None)
        for candidates in distances
    ]
    labelled_df = label_port_context(
        positions(spark, position_rows), ports(spark, *port_rows)
    )
    assert collect_rows(labelled_df.selectExpr("id", "round(port_km, 6)")) == list(
        enumerate(expected)
    )


def test_nearest_port_matches_brute_force_at_any_distance(spark, world):
    port_rows, position_rows, distances = world
    actual = collect_rows(
        with_nearest_port(positions(spark, position_rows), ports(spark, *port_rows)),
        "id",
        "port_km",
    )
    assert [km for _, km in actual] == pytest.approx(
        [candidates[0][0] for candidates in distances], abs=1e-6
    )


def test_nearest_port_is_null_when_no_port_has_coordinates(spark):
    assert collect_rows(
        with_nearest_port(
            positions(spark, [(1, 0.0, 0.0)]), ports(spark, (None, None, "Large"))
        )
    ) == [(1, 0.0, 0.0, None, None, None)]


def test_labelling_ignores_closer_out_of_range_port_and_breaks_ties_by_lowest_id(spark):
    ports_df = ports(
        spark,
        (1.5 * DEGREES_PER_KM, 0.0, "Very Small"),
        (8 * DEGREES_PER_KM, 0.0, "Large"),
        (-8 * DEGREES_PER_KM, 0.0, "Large"),
    )
    assert collect_rows(
        label_port_context(positions(spark, [(1, 0.0, 0.0)]), ports_df),
        "near_port",
        "port_id",
    ) == [(True, 2)]


def test_unknown_harbor_sizes_default_to_smallest_radius(spark):
    ports_df = ports(
        spark,
        *(
            (0.0, 0.0, size)
            for size in ("\t", "\N{NO-BREAK SPACE}", "", "large", "Small ", "Medium")
        )
    )
    assert [
        row[1:]
        for row in collect_rows(
            with_port_radius(ports_df), "port_id", "harbor_size", "radius_km"
        )
    ] == [
        *[(None, 1.0)] * 3,
        ("large", 1.0),
        ("Small ", 1.0),
        ("Medium", 5.0),
    ]


def test_voyage_links_consecutive_arrivals_and_skips_transited_ports(
    spark, whole_or_sliced
):
    route = [
        (-9, 9.0),
        (0, 0.0),
        (0.5, 3.0),
        (5, 9.0),
        (10, 9.0),
        (10.5, None),
        (20, 0.1),
        (20.5, 0.0),
        (29, 9.0),
    ]
    pings_df = pings(
        spark,
        [
            make_ping(hour * HOUR, km * DEGREES_PER_KM, sog=sog)
            for hour, (km, sog) in enumerate(route)
        ],
    )
    tracks = Tracks.from_raw(pings_df, "sog").with_ports(
        ports(spark, *((km * DEGREES_PER_KM, 20.0, "Very Small") for km in (0, 10, 20)))
    )
    assert collect_rows(
        port_calls.port_visits(tracks), "visit_no", "port_id", "arrived"
    ) == [
        (1, 1, True),
        (2, 2, False),
        (3, 3, True),
    ]
    assert collect_rows(port_calls.voyages(tracks)) == [
        (1, 1, 1, 3, at(2 * HOUR), at(6 * HOUR), pytest.approx(19.5), 0, 0)
    ]


def test_daily_traffic_counts_adjacent_visits_and_days_without_pings(spark):
    day_s = 24 * HOUR
    intervals = [
        (1, 0, 10),
        (1, 10, 10),
        (1, 10, 20),
        (2, 20, 30),
        (3, 25, 2 * day_s),
        (4, 2 * day_s, 2 * day_s),
    ]
    visits = [(1, mmsi, at(start), at(end), True) for mmsi, start, end in intervals]
    traffic_df = port_calls.port_daily_traffic(
        make_df(
            spark,
            visits,
            "port_id int, mmsi int, ts timestamp, end_ts timestamp, arrived boolean",
        )
    )
    assert collect_rows(traffic_df) == [
        (1, DAY, 5, 3, 30 + day_s - 25, 2),
        (1, DAY + timedelta(days=1), 0, 1, day_s, 1),
        (1, DAY + timedelta(days=2), 1, 2, 0, 2),
    ]


def test_port_registry_tracks_delisted_and_relisted_ports(spark, tmp_path):
    registry = PortRegistry(spark, str(tmp_path))
    first_port = (1.0, None, "Large")
    second_port = (2.0, 2.0, " ")
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    registry.apply(ports(spark, first_port, second_port), january)
    registry.apply(ports(spark, first_port), february)
    assert collect_rows(
        registry.read(), "port_id", "last_listed", "active", "changes"
    ) == [
        (1, february, True, 0),
        (2, january, False, 0),
    ]
    for _ in range(2):
        registry.apply(ports(spark, (1.0, 1.0, "Large"), second_port), march)
    assert collect_rows(
        registry.read(), "port_id", "first_listed", "active", "changes"
    ) == [
        (1, january, True, 1),
        (2, january, True, 0),
    ]
    registry.apply(ports(spark, first_port), february)
    assert collect_rows(
        spark.read.parquet(str(tmp_path)), "port_id", "last_listed"
    ) == [(1, march), (2, march)]
