"""Tests that runs detected per slice and then merged match a brute-force scan of each track."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_ping, pings, collect_rows
from wakeline.operators.runs import Measure, Run, Runs
from wakeline.operators.tracks import Tracks

MAX_STEP_S = 60


def make_tracks(seed):
    """Generate tracks with skewed sizes. With even seeds, a single status (possibly null) spans entire slices."""
    rng = random.Random(seed)
    change_prob = (0.04, 0.6)[seed % 2]
    ping_rows = []
    for mmsi, size in enumerate((1, 2, 7, 40, 400)):
        second, status = 0, 1
        for _ in range(size):
            second += MAX_STEP_S + 1 if rng.random() < change_prob / 2 else MAX_STEP_S
            status = (
                rng.choice([None, 0, 1, 2]) if rng.random() < change_prob else status
            )
            ping_rows.append(
                make_ping(
                    second,
                    rng.uniform(-9, 9),
                    mmsi=mmsi,
                    status=status,
                    sog=rng.uniform(0, 9),
                )
            )
    return ping_rows


def brute_force_runs(track, max_step_s):
    """Yield the expected runs for a track. Status 0 belongs to no run, and pings with a null status are skipped."""
    status_pings = [ping for ping in track if ping["status"] is not None]
    runs = []
    for prev_ping, ping in zip([None, *status_pings], status_pings):
        same_status = prev_ping and prev_ping["status"] == ping["status"]
        if same_status and (ping["ts"] - prev_ping["ts"]).total_seconds() <= max_step_s:
            runs[-1].append(ping)
        else:
            runs.append([ping])
    for run in runs:
        first = run[0]
        last = run[-1]
        top_speed = max(ping["sog"] for ping in run)
        if first["status"]:
            yield first["ts"], first["lat"], str(first["status"]), last["ts"], len(
                run
            ), top_speed, last is status_pings[-1]


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_brute_force(spark, whole_or_sliced, seed):
    ping_rows = make_tracks(seed)
    status = F.col("status")
    runs = Runs(
        Tracks.from_clean(pings(spark, ping_rows)),
        {"top_speed": Measure(F.col("sog"), F.max)},
    )
    runs_df = runs.find(Run(status > 0, status), Run(status > 0, status, MAX_STEP_S))

    expected = [
        (kind_no, mmsi, *run)
        for kind_no, max_step_s in enumerate((float("inf"), MAX_STEP_S))
        for mmsi in range(5)
        for run in brute_force_runs(
            [ping for ping in ping_rows if ping["mmsi"] == mmsi], max_step_s
        )
    ]
    assert (
        collect_rows(
            runs_df,
            "kind_no",
            "mmsi",
            "ts",
            "lat",
            "label",
            "end_ts",
            "pings",
            "top_speed",
            "is_last",
        )
        == expected
    )


def test_run_filter_is_applied_after_merging_slices(spark, sliced):
    tracks = Tracks.from_clean(
        pings(spark, [make_ping(second, sog=0.0) for second in range(300)])
    )
    assert len(tracks.sequences.cuts) > 20
    runs_df = Runs(tracks).find(Run(F.col("sog") == 0), wanted=F.col("pings") > 200)
    assert collect_rows(runs_df, "pings", "duration_s") == [(300, 299)]
