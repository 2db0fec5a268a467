"""Boundary tests for the five anomaly rules, individually and combined, and tests for the event store."""

import pyarrow.compute as pc
import pytest

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    assert_tables_equal,
    at,
    make_ping,
    pings,
    ports,
    make_response,
    make_responses_df,
    collect_rows,
    run_sql,
    stopped_while_publishing,
    make_weather_body,
)
from wakeline.config import Thresholds
from wakeline.operators import rules
from wakeline.operators.events import (
    ANOMALY_TYPES,
    EVENT_KEY,
    detect_events,
    prepare_rule_tracks,
)
from wakeline.plans.flagging import EventStore, flag_events
from wakeline.queries import anomalies
from wakeline.queries.definitions import get_definition_sql

IN_PORT = 0.0
OUTSIDE = -3 * DEGREES_PER_KM
BEYOND = 3 * DEGREES_PER_KM


def make_stationary_pings(*hours, **overrides):
    return [make_ping(hour * HOUR, **{"sog": 0.5, **overrides}) for hour in hours]


def make_track(*points):
    """Build pings from (hour, latitude, speed) tuples."""
    return [make_ping(hour * HOUR, lat, sog=sog) for hour, lat, sog in points]


def named(*names):
    return [make_ping(second, vessel_name=name) for second, name in enumerate(names)]


# Each case holds one vessel's pings and the expected events as (anomaly type, start in seconds, metric).
CASES = {
    "a lone ping": ([make_ping(0)], []),
    "silent for exactly the limit": ([make_ping(0), make_ping(7200)], []),
    "silent for a second longer": (
        [make_ping(1), make_ping(7202)],
        [("going_dark", 1, 7201)],
    ),
    "silent over midnight": (
        [make_ping(23 * HOUR), make_ping(26 * HOUR)],
        [("going_dark", 23 * HOUR, 3 * HOUR)],
    ),
    "an invalid ping is no signal": (
        [make_ping(0), make_ping(5000, 91.0), make_ping(10_000)],
        [("going_dark", 0, 10_000)],
    ),
    "still at sea": (make_stationary_pings(0, 1, 2), [("loitering", 0, 7200)]),
    "still in port": (make_stationary_pings(0, 1, 2, 3, lat=IN_PORT), []),
    "still with too few pings": (make_stationary_pings(0, 2), []),
    "a fast ping ends the run": (
        make_stationary_pings(0, 1, 2.1, 3) + make_stationary_pings(2, sog=0.6),
        [],
    ),
    "a ping without speed does not": (
        make_stationary_pings(0, 1, 2) + make_stationary_pings(1.5, sog=102.3),
        [("loitering", 0, 7200)],
    ),
    "nor does it bridge a silence": (
        make_stationary_pings(0, 1, 3.5, 4) + make_stationary_pings(2, sog=None),
        [],
    ),
    "two places in one second": (
        [make_ping(0, 10.0), make_ping(0, 10.5)],
        [("speed_inconsistency", 0, None)],
    ),
    "jitter": ([make_ping(0, 10.0), make_ping(1, 10 + 0.9 * DEGREES_PER_KM)], []),
    "just under the top speed": (
        [make_ping(0, 10.0), make_ping(HOUR, 10 + 111 * DEGREES_PER_KM)],
        [],
    ),
    "just over it": (
        [make_ping(0, 10.0), make_ping(HOUR, 10 + 112 * DEGREES_PER_KM)],
        [("speed_inconsistency", 0, 112 / 1.852)],
    ),
    "one name in other spellings": (named("ALPHA", " alpha", None, "", "Alpha  "), []),
    "three names": (
        named(None, "A", "A", "é", "É", "A"),
        [("identity_inconsistency", 3, 3)],
    ),
    "passing a port": (
        make_track((0, OUTSIDE, 9.0), (1, IN_PORT, 9.0), (2, BEYOND, 9.0)),
        [("port_approach_no_arrival", HOUR, 0)],
    ),
    "stopping in it": (
        make_track(
            (0, OUTSIDE, 9.0), (1, IN_PORT, 9.0), (1.5, IN_PORT, 0.5), (2, BEYOND, 9.0)
        ),
        [],
    ),
    "no speed known in it": (
        make_track((0, OUTSIDE, 9.0), (1, IN_PORT, None), (2, BEYOND, 9.0)),
        [],
    ),
    "the track starts in it": (make_track((1, IN_PORT, 9.0), (2, BEYOND, 9.0)), []),
    "the track ends in it": (make_track((0, OUTSIDE, 9.0), (1, IN_PORT, 9.0)), []),
    "dark on the way out": (
        make_track((0, OUTSIDE, 9.0), (1, IN_PORT, 9.0), (4, BEYOND, 9.0)),
        [("going_dark", HOUR, 3 * HOUR)],
    ),
}


@pytest.fixture
def tracks(spark, whole_or_sliced):
    ping_rows = [
        {**ping, "mmsi": mmsi}
        for mmsi, (track, _) in enumerate(CASES.values())
        for ping in track
    ]
    return prepare_rule_tracks(
        pings(spark, ping_rows), ports(spark, (IN_PORT, 20.0, "Small"))
    )


def test_combined_rules_detect_expected_events(tracks):
    events_by_case = {case: [] for case in CASES}
    for mmsi, *event in collect_rows(
        detect_events(tracks), "mmsi", "anomaly_type", "ts", "metric"
    ):
        events_by_case[list(CASES)[mmsi]].append(tuple(event))
    assert events_by_case == {
        case: [
            (anomaly_type, at(start), pytest.approx(metric))
            for anomaly_type, start, metric in events
        ]
        for case, (_, events) in CASES.items()
    }


@pytest.mark.parametrize("name", ANOMALY_TYPES)
def test_each_rule_detects_expected_events(tracks, name):
    events_df = getattr(rules, name)(
        tracks.pings if name in ("going_dark", "identity_inconsistency") else tracks
    )
    expected = [
        (mmsi, at(start))
        for mmsi, (_, events) in enumerate(CASES.values())
        for anomaly_type, start, _ in events
        if anomaly_type == name
    ]
    assert collect_rows(events_df, "mmsi", "ts") == expected


def test_thresholds_are_configurable(spark):
    assert collect_rows(
        rules.going_dark(
            pings(spark, [make_ping(0), make_ping(60), make_ping(121)]),
            Thresholds(gap_s=60),
        ),
        "gap_s",
    ) == [(61,)]


def test_names_are_sorted_by_code_point(spark):
    conflicts_df = rules.identity_inconsistency(
        pings(spark, named("b", "é", "a\t", "B "))
    )
    assert collect_rows(conflicts_df, "first_name", "second_name", "all_names") == [
        ("B", "é", "A\t|B|é")
    ]


def test_weather_sets_suspicion_without_dropping_gaps(spark):
    wind = [49.9, 50.0, None, 10.0, None]
    visibility = [1000.0, None, 999.0, None, None]
    responses_df = make_responses_df(
        spark,
        [
            make_response(1, make_weather_body(windspeed_10m=wind)),
            make_response(2, make_weather_body(visibility=visibility), "visibility"),
        ],
    )
    pings_df = pings(
        spark,
        [make_ping(hour * HOUR, mmsi=mmsi) for mmsi in range(5) for hour in (mmsi, 20)],
    )
    suspicion_levels = collect_rows(
        flag_events(pings_df, ports(spark), responses_df), "mmsi", "suspicion"
    )
    assert suspicion_levels == list(
        enumerate(["high", "low", "low", "unknown", "unknown"])
    )


@pytest.mark.parametrize("query", [anomalies.flagged_events, anomalies.event_sink])
def test_stored_events_match_sql_definition(spark, data_dir, query):
    events_df = query(spark, data_dir)
    assert_tables_equal(
        events_df.drop("context"),
        run_sql(get_definition_sql("graded_events"), data_dir),
    )
    assert events_df.filter("context IS NULL").isEmpty()


def test_upsert_reports_changes_between_runs(spark, data_dir, tmp_path):
    def index_by_key(events):
        return {
            tuple(event[name] for name in EVENT_KEY): (event["end_ts"], event["metric"])
            for event in events.to_pylist()
        }

    final_events = run_sql(get_definition_sql("graded_events"), data_dir)
    before = index_by_key(
        run_sql(
            get_definition_sql("graded_events"), data_dir, "file_date <= '2024-01-15'"
        )
    )
    after = index_by_key(final_events)
    changes = anomalies.flagged_events_upsert(
        spark, data_dir, output=str(tmp_path)
    ).toArrow()
    assert {
        count["values"]: count["counts"]
        for count in pc.value_counts(changes["change_kind"]).to_pylist()
    } == {
        "inserted": len(after.keys() - before.keys()),
        "deleted": len(before.keys() - after.keys()),
        "updated": sum(
            before[key] != after[key] for key in before.keys() & after.keys()
        ),
        "unchanged": len(before.items() & after.items()),
    }
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)).select(final_events.column_names),
        final_events,
    )


def test_merge_deletes_invalidated_events_and_is_idempotent(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "events"))
    lookup_dfs = (ports(spark), make_responses_df(spark, []))
    initial_pings = [
        make_ping(-4 * HOUR, mmsi=2),
        make_ping(-HOUR, mmsi=2),
        *make_stationary_pings(0, 1, 2),
    ]
    store.merge(flag_events(pings(spark, initial_pings), *lookup_dfs))
    updated_df = flag_events(
        pings(
            spark,
            [*initial_pings, make_ping(-2.5 * HOUR, mmsi=2), *make_stationary_pings(3)],
        ),
        *lookup_dfs,
    )
    with stopped_while_publishing():
        store.merge(updated_df)
    assert collect_rows(store.merge(updated_df), "anomaly_type", "change_kind") == [
        ("going_dark", "deleted"),
        ("loitering", "updated"),
    ]
    assert collect_rows(store.merge(updated_df), "change_kind") == [("unchanged",)]
    assert collect_rows(store.read(), "anomaly_type", "metric") == [
        ("loitering", 3 * HOUR)
    ]
