"""Test MMSI handover detection against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    assert_tables_equal,
    at,
    make_df,
    make_ping,
    pings,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
)
from wakeline.config import PAIR_BLOCK_ROWS
from wakeline.functions.vectors import Vector
from wakeline.operators.handovers import mmsi_handovers, build_mmsi_lineages
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.queries.definitions import get_definition_sql


def test_handover_thresholds_tie_breaking_and_unmatched_candidates(spark):
    def make_case_pings(case_id, *ping_specs):
        return [
            make_ping(
                seconds,
                10 + km * DEGREES_PER_KM,
                10.0 * case_id,
                10 * case_id + vessel_id,
                **overrides,
            )
            for vessel_id, seconds, km, overrides in ping_specs
        ]

    ping_rows = [
        *make_case_pings(1, (1, 0, 0, {}), (2, 2 * HOUR, 9.9, {})),
        *make_case_pings(
            2,
            (1, 0, 0, {}),
            (2, 2 * HOUR + 1, 0, {}),
            (3, 0, 0, {}),
            (4, HOUR, 10.1, {}),
            (4, 9 * HOUR, 50, {}),
        ),
        *make_case_pings(3, (1, 0, 0, {}), (2, 10, 2, {})),
        *make_case_pings(
            4,
            (1, 0, 0, {"length": 50.0}),
            (2, 60, 0.1, {"length": 51.0}),
            (3, 60, 0.2, {"length": 0.0}),
        ),
        *make_case_pings(
            5, (2, 0, 0, {}), (1, 0, 0, {}), (4, 60, 0.1, {}), (3, 60, 0.1, {})
        ),
        *make_case_pings(
            6, (1, 0, 0, {}), (2, 0, 0.3, {}), (3, 60, 0.2, {}), (4, 60, -0.5, {})
        ),
        *make_case_pings(
            7,
            (1, 0, 0, {"length": 9.0}),
            (1, 0, 0, {"sog": 1.0, "length": 50.0}),
            (2, 60, 0, {"length": 50.0}),
        ),
        make_ping(24 * HOUR - 1, lon=179.999, mmsi=81),
        make_ping(24 * HOUR + 1, lon=-179.999, mmsi=82),
    ]
    actual = collect_rows(
        mmsi_handovers(pings(spark, ping_rows)), "old_mmsi", "new_mmsi"
    )
    assert actual == [(11, 12), (41, 43), (51, 53), (62, 63), (71, 72), (81, 82)]


@pytest.mark.parametrize("crowd", [150, 10_000])
def test_handovers_match_reference_sql_in_dense_areas_at_pole_and_antimeridian(
    spark, tiny_dir, crowd
):
    rng, ping_rows = random.Random(3), []
    for mmsi in range(900):
        lat, lon = rng.choice(
            [(10.0, 20.0), (10.0, 20.0), (-21.0, 180.0), (89.97, 0.0)]
        )
        spread = rng.choice([0, 0.002, 0.03])
        for _ in range(rng.randint(1, 3)):
            lon_offset = rng.uniform(-spread, spread) * (6000 if lat > 89 else 3)
            position = (
                lat + rng.uniform(-spread, spread),
                (lon + lon_offset + 180) % 360 - 180,
            )
            length = rng.choice([None, 0.0, 30.0, 40.0])
            ping_rows.append(
                make_ping(
                    20 * HOUR + 300 * rng.randrange(100), *position, mmsi, length=length
                )
            )
    raw_df = pings(spark, ping_rows)
    expected = run_sql(
        get_definition_sql("mmsi_handovers"), tiny_dir, ais_pings=raw_df.toArrow()
    ).drop_columns("near_port")
    with settings(spark, {PAIR_BLOCK_ROWS.name: crowd}):
        assert_tables_equal(mmsi_handovers(raw_df), expected)
    assert len(expected) > 200


@pytest.mark.parametrize(
    "chains", [[[7, 3], [5, 9, 1], random.Random(0).sample(range(100, 1000), 200)], []]
)
def test_lineages_resolve_short_and_sliced_chains(spark, sliced, chains):
    handover_rows, expected = [], []
    for chain in chains:
        handover_indices = range(len(chain) - 1)
        end_times, start_times = (
            [at(100 * i + delay) for i in handover_indices] for delay in (0, 10)
        )
        handover_rows += zip(chain, chain[1:], end_times, start_times)
        usage_periods = enumerate(
            zip(chain, [None, *start_times], [*end_times, None]), start=1
        )
        expected += [
            (mmsi, chain[0], chain[-1], seq_no, len(chain), *times)
            for seq_no, (mmsi, *times) in usage_periods
        ]
    handovers_df = make_df(
        spark,
        handover_rows,
        "old_mmsi bigint, new_mmsi bigint, ts timestamp, end_ts timestamp",
    )
    assert collect_rows(build_mmsi_lineages(handovers_df)) == sorted(expected)


def test_nearby_points_are_paired_once_by_an_equi_join(spark):
    points_df = spark.range(100).withColumns(
        {
            "period": F.lit(0),
            "place": Vector.at(f"id * {DEGREES_PER_KM}D", "0").struct(),
        }
    )
    pairs_df = find_nearby_pairs(points_df, points_df, 2.5).selectExpr(
        "seeker.id AS one", "other.id AS other"
    )
    assert collect_rows(pairs_df) == [
        (i, j) for i in range(100) for j in range(100) if abs(i - j) <= 2
    ]
    assert "NestedLoopJoin" not in get_executed_plan(
        pairs_df
    ) and "Cartesian" not in get_executed_plan(pairs_df)
