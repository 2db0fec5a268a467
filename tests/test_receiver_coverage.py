"""Test that receiver coverage pre-aggregated over time spans matches hourly counts for gaps of any length."""

import random
from collections import defaultdict
from itertools import combinations

from tests.support import HOUR, at, make_df, make_ping, pings, collect_rows
from wakeline.operators.gaps import receiver_coverage


def test_coverage_matches_hourly_counts_for_any_gap_length(spark):
    rng = random.Random(0)
    year_s = 8760 * HOUR
    epoch_offset_s = -int(at(0).timestamp())
    offsets = {
        rng.randrange(-bound, bound)
        for bound in (9 * HOUR, 200 * HOUR, year_s, 2000 * year_s)
        for _ in range(6)
    }
    offsets |= {
        epoch_offset_s + hours * HOUR + shift
        for hours in (-64, 0, 64, 64**2, 2 * 64**3)
        for shift in (-1, 0, 1)
    }
    ping_specs = [
        (seconds, mmsi)
        for seconds in sorted(offsets)
        for mmsi in range(rng.randint(1, 5))
    ]
    mmsis_by_hour = defaultdict(set)
    for seconds, mmsi in ping_specs:
        mmsis_by_hour[seconds // HOUR].add(mmsi)

    gaps, expected = [], []
    for mmsi, (start, end) in enumerate(combinations(sorted(offsets), 2), start=100):
        gap_hours = range(start // HOUR + 1, end // HOUR)
        vessel_counts = [
            len(mmsis) for hour, mmsis in mmsis_by_hour.items() if hour in gap_hours
        ]
        gaps.append((mmsi, at(start), at(end), 10.5, 20.5))
        expected.append(
            (mmsi, len(gap_hours), len(vessel_counts), max(vessel_counts, default=0))
        )

    coverage_df = receiver_coverage(
        make_df(
            spark,
            gaps,
            "mmsi bigint, ts timestamp, end_ts timestamp, lat double, lon double",
        ),
        pings(spark, [make_ping(seconds, mmsi=mmsi) for seconds, mmsi in ping_specs]),
    )
    assert (
        collect_rows(coverage_df, "mmsi", "hours_inside", "hours_heard", "peak_vessels")
        == expected
    )
