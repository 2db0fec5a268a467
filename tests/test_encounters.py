"""Test encounter detection against brute-force results, and the related graph algorithms."""

import random
from itertools import combinations

import pytest

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    at,
    make_df,
    haversine_km,
    make_ping,
    pings,
    collect_rows,
    settings,
)
from wakeline.config import PAIR_BLOCK_ROWS
from wakeline.operators import encounters, graphs
from wakeline.operators.identity import cluster_identities
from wakeline.operators.traffic import find_anchorages

EPISODE_SCHEMA = "mmsi bigint, ts timestamp, end_ts timestamp, lat double, lon double, end_lat double, end_lon double"
EDGE_SCHEMA = "node bigint, neighbour bigint"


def make_episodes(spread_km):
    """Generate episodes clustered around the antimeridian, the equator and a pole, many with tied start times."""
    rng = random.Random(5)

    def jitter_position(lat, lon):
        lon_offset = rng.uniform(-1, 1) * (
            180 if lat == 90 else spread_km * DEGREES_PER_KM
        )
        return (
            min(90.0, lat + rng.uniform(-1, 1) * spread_km * DEGREES_PER_KM),
            (lon + lon_offset + 180) % 360 - 180,
        )

    episodes = {}
    for _ in range(400):
        centre = rng.choice([(0, 180), (0, 0), (90, 0)])
        mmsi = rng.randrange(120)
        start = rng.randrange(96) * HOUR / 2
        episodes[mmsi, start] = (
            mmsi,
            at(start),
            at(start + rng.choice([0.5, 1, 2, 5, 30]) * HOUR),
            *jitter_position(*centre),
            *jitter_position(*centre),
        )
    return sorted(episodes.values())


@pytest.mark.parametrize("block_rows", [2, 1000], ids=["salted", "plain"])
@pytest.mark.parametrize(
    "find, radius_km, ends",
    [(encounters.ship_to_ship, 0.5, [3]), (encounters.dark_rendezvous, 10, [3, 5])],
)
def test_encounter_pairs_match_brute_force(spark, find, radius_km, ends, block_rows):
    episodes = make_episodes(1.5 * radius_km)
    expected = [
        (*a[:2], *b[:2])
        for a, b in combinations(episodes, 2)
        if a[0] != b[0]
        and (min(a[2], b[2]) - max(a[1], b[1])).total_seconds() >= HOUR
        and all(
            haversine_km(*a[lat_idx : lat_idx + 2], *b[lat_idx : lat_idx + 2])
            <= radius_km
            for lat_idx in ends
        )
    ]
    with settings(spark, {PAIR_BLOCK_ROWS.name: block_rows}):
        assert (
            collect_rows(
                find(make_df(spark, episodes, EPISODE_SCHEMA)),
                "mmsi_a",
                "ts_a",
                "mmsi_b",
                "ts_b",
            )
            == expected
        )
    assert len(expected) > 500


def test_connected_components_handles_long_chains_stars_and_isolated_nodes(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 2500)),
        (7, 7),
        (1, 0),
    ]
    nodes = [*range(300), *range(1000, 1300), *range(2000, 2501), 3000]
    components_df = graphs.connected_components(
        make_df(spark, [(node,) for node in nodes], "node bigint"),
        make_df(spark, edges, EDGE_SCHEMA),
    )
    assert collect_rows(components_df) == [
        (node, node // 1000 * 1000) for node in nodes
    ]


def test_chain_heads(spark):
    edges_df = make_df(
        spark,
        [(node, node - 1) for node in range(200) if node % 100],
        "node int, previous int",
    )
    assert collect_rows(graphs.find_chain_heads(edges_df), "node", "head") == [
        (node, node // 100 * 100) for node in range(200) if node % 100
    ]


def test_reachability_prefers_fewest_hops_then_lowest_source_mmsi(spark):
    meetings_df = make_df(
        spark,
        [(1, 2), (1, 2), (2, 3), (3, 4), (4, 5), (3, 6), (7, 8)],
        "mmsi_a bigint, mmsi_b bigint",
    )
    reachable_df = encounters.find_reachable_vessels(
        meetings_df, make_df(spark, [(5,), (1,), (9,)], "mmsi bigint")
    )
    assert collect_rows(reachable_df) == [
        (1, 0, 1, 1),
        (2, 1, 1, 2),
        (3, 2, 1, 3),
        (4, 1, 5, 2),
        (5, 0, 5, 1),
        (6, 3, 1, 1),
        (9, 0, 9, 0),
    ]


def test_identity_clustering_is_transitive_and_ignores_placeholders(spark):
    ping_rows = [
        make_ping(0, mmsi=1, imo="imo1 "),
        make_ping(0, mmsi=2, imo="IMO1", call_sign="X"),
        make_ping(0, mmsi=3, imo="IMO0000000", call_sign="x"),
        make_ping(0, mmsi=4, imo="imo0000000", call_sign="IMO1"),
        *(make_ping(0, mmsi=mmsi, call_sign="NONE") for mmsi in range(10, 21)),
        *(make_ping(0, mmsi=mmsi, call_sign="FLEET") for mmsi in range(30, 40)),
    ]
    clusters = collect_rows(cluster_identities(pings(spark, ping_rows)))
    assert clusters[:4] == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    assert clusters[4:] == [
        *((mmsi, mmsi, 1) for mmsi in range(10, 21)),
        *((mmsi, 30, 10) for mmsi in range(30, 40)),
    ]


def test_anchorage_spans_antimeridian(spark):
    mmsis_by_position = {
        (0.01, 179.99): (1, 2),
        (0.07, 180.0): (2, 3),
        (0.13, -179.9): (3, 4),
        (0.2, -179.9): (5, 5),
        (5.0, 5.0): (1, 2),
    }
    idle_df = pings(
        spark,
        [
            make_ping(0, *position, mmsi=mmsi, sog=0.0)
            for position, mmsis in mmsis_by_position.items()
            for mmsi in mmsis
        ],
    )
    assert collect_rows(
        find_anchorages(idle_df.selectExpr("*", "false AS near_port"))
    ) == [
        (0, 2879, 2, 0, 2879, 3, 4),
        (1, -2880, 2, 0, 2879, 3, 4),
        (2, -2879, 2, 0, 2879, 3, 4),
        (80, 80, 2, 80, 80, 1, 2),
    ]
