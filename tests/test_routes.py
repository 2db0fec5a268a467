"""Tests for shipping lane discovery and route estimation across signal gaps."""

from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    HOUR,
    DEGREES_PER_KM,
    at,
    haversine_km,
    make_ping,
    pings,
    get_executed_plan,
    ports,
    collect_rows,
    run_sql,
)
from wakeline.operators.gap_routes import estimate_gap_routes
from wakeline.operators.joins import lookup
from wakeline.operators.lanes import Lanes
from wakeline.operators.tracks import Tracks
from wakeline.operators.transmitters import find_shared_mmsis
from wakeline.queries import tracks, traffic
from wakeline.queries.definitions import get_definition_sql
from wakeline.queries.shared import load_clean_tracks
from wakeline.sources import inputs


def passage(mmsi, waypoints, steps=12, lon=20.0, **overrides):
    """Build pings along straight two-hour legs between waypoints given as (north, east) offsets in kilometres."""
    hours = np.linspace(0, 2 * (len(waypoints) - 1), steps * (len(waypoints) - 1) + 1)
    north_km, east_km = (
        np.interp(hours, 2 * np.arange(len(waypoints)), axis)
        for axis in zip(*waypoints)
    )
    return [
        make_ping(
            round(hour * HOUR),
            y * DEGREES_PER_KM,
            (lon + x * DEGREES_PER_KM + 180) % 360 - 180,
            mmsi,
            **{"sog": 8.0 * (0 < hour < hours[-1]), **overrides},
        )
        for hour, y, x in zip(hours, north_km, east_km)
    ]


def test_flags_only_voyages_that_deviate_from_lane(spark, whole_or_sliced):
    lane_waypoints = [(0, 0), (25, 20), (50, 0)]
    ping_rows = [
        *passage(1, lane_waypoints),
        *passage(2, lane_waypoints, steps=1),
        *passage(3, lane_waypoints[::-1]),
        *passage(4, [(0, 0), (25, 21), (50, 0)]),
        *passage(5, [(0, 0), (25, -20), (50, 0)]),
        *passage(6, [(0, 0), (-25, 0), (-50, 0)]),
        *passage(7, [(0, 0), (25, 20), (0, 0)]),
    ]
    for ping in ping_rows:
        if ping["mmsi"] == 4 and ping["ts"] > at(HOUR):
            ping["ts"] -= timedelta(seconds=599)
    ports_df = ports(
        spark, *((km * DEGREES_PER_KM, 20.0, "Very Small") for km in (0, 50, -50))
    )
    lanes = Lanes.learn(
        Tracks.from_raw(pings(spark, ping_rows), "sog").with_ports(ports_df)
    )
    assert collect_rows(lanes.judged_voyages(), "mmsi", "lane_voyages", "strays") == [
        *((mmsi, 4, False) for mmsi in (1, 2, 3, 4)),
        (5, 4, True),
        (6, 0, None),
        (7, None, None),
    ]
    assert collect_rows(
        lanes.voyages.where("impossible_moves > 0"), "mmsi", "impossible_moves"
    ) == [(4, 1)]
    assert collect_rows(lanes.judged_voyages().where("tracked_km IS NULL"), "mmsi") == [
        (7,)
    ]
    cells_pdf = lanes.cells().toPandas()
    assert set(zip(cells_pdf["port_a"], cells_pdf["port_b"])) == {(1, 2)}
    assert cells_pdf["lon"].min() > 20 - 8 * DEGREES_PER_KM
    assert cells_pdf["lon"].max() > 20 + 17 * DEGREES_PER_KM


def test_moored_segments_are_filtered_before_voyage_join(spark):
    moored_pings = [
        make_ping(-600 * step, 0.01 * (step % 2) * DEGREES_PER_KM, sog=0.0)
        for step in range(1, 9)
    ]
    pings_df = pings(spark, passage(1, [(0, 0), (50, 0)]) + moored_pings)
    ports_df = ports(
        spark, (0.0, 20.0, "Very Small"), (50 * DEGREES_PER_KM, 20.0, "Very Small")
    )
    with mock.patch("wakeline.operators.lanes.lookup", wraps=lookup) as lookup_spy:
        lanes = Lanes.learn(Tracks.from_raw(pings_df, "sog").with_ports(ports_df))
    assert lookup_spy.call_args.args[0].count() == 12
    assert collect_rows(lanes.judged_voyages().selectExpr("round(tracked_km, 3)")) == [
        (50.0,)
    ]


def test_lane_support_plan_has_no_interpreted_lambda(spark):
    pings_df = pings(
        spark, [ping for mmsi in (1, 2, 3) for ping in passage(mmsi, [(0, 0), (50, 0)])]
    )
    ports_df = ports(
        spark, (0.0, 20.0, "Very Small"), (50 * DEGREES_PER_KM, 20.0, "Very Small")
    )
    lanes = Lanes.learn(Tracks.from_raw(pings_df, "sog").with_ports(ports_df))
    assert collect_rows(lanes.cells().select("support").distinct()) == [(1.0,)]
    assert "lambda" not in get_executed_plan(lanes.cells())


def test_lane_discovery_covers_all_voyages_with_low_deviation_rate(spark, data_dir):
    result_pdf = traffic.shipping_lane_discovery(spark, data_dir).toPandas()
    voyages_pdf = run_sql(get_definition_sql("voyages"), data_dir).to_pandas()
    shared_mmsis = [
        mmsi
        for (mmsi,) in collect_rows(
            find_shared_mmsis(load_clean_tracks(spark, data_dir)), "mmsi"
        )
    ]
    actual, expected = (
        pdf[~pdf["mmsi"].isin(shared_mmsis)] for pdf in (result_pdf, voyages_pdf)
    )
    assert sorted(zip(actual["mmsi"], actual["voyage_no"])) == sorted(
        zip(expected["mmsi"], expected["voyage_no"])
    )
    assert (
        not result_pdf.duplicated(["mmsi", "track_no", "voyage_no"]).any()
        and not (result_pdf["tracked_km"] == 0).any()
    )
    assert 0 < result_pdf["strays"].dropna().mean() < 0.2
    lanes_df = traffic.shipping_lanes(spark, data_dir)
    assert collect_rows(
        lanes_df.selectExpr("min(support) >= 0.25 AND max(support) <= 1")
    ) == [(True,)]


@pytest.mark.parametrize(
    "lon", [20.0, 179.95], ids=["plain", "across the antimeridian"]
)
def test_gap_route_follows_detour_of_other_vessels(spark, lon):
    detour = [(1, 1), (21, 21), (41, 1)]
    traffic_pings = [
        ping
        for mmsi in range(2, 30)
        for ping in passage(mmsi, [*detour, (42, 1)], lon=lon)
    ]
    dark_pings = passage(1, detour, lon=lon, sog=None)
    waypoints = collect_rows(
        estimate_gap_routes(
            Tracks.from_raw(
                pings(spark, [dark_pings[0], dark_pings[-1], *traffic_pings]),
                "sog",
                "cog",
            )
        ),
        "waypoint_no",
        "lat",
        "lon",
    )
    assert [row[0] for row in waypoints] == list(range(1, 8))
    assert all(
        haversine_km(
            lat,
            lon,
            dark_pings[3 * waypoint_no]["lat"],
            dark_pings[3 * waypoint_no]["lon"],
        )
        < 2.5
        for waypoint_no, lat, lon in waypoints
    )


def test_thirty_hour_gap_route_follows_detour(spark):
    detour = [(1 + 20 * leg, 1 + 10 * min(leg, 16 - leg)) for leg in range(17)]
    traffic_pings = [
        ping
        for mmsi in range(2, 30)
        for ping in passage(mmsi, [*detour, (322, 1)], steps=2)
    ]
    dark_pings = [
        make_ping(0, DEGREES_PER_KM, 20 + DEGREES_PER_KM),
        make_ping(30 * HOUR, 321 * DEGREES_PER_KM, 20 + DEGREES_PER_KM),
    ]
    routes_df = estimate_gap_routes(
        Tracks.from_raw(pings(spark, dark_pings + traffic_pings), "sog", "cog")
    )
    [(lat, lon, vessel_count)] = collect_rows(
        routes_df.where("waypoint_no = 30"), "lat", "lon", "traffic_vessels"
    )
    assert (
        vessel_count == 28
        and haversine_km(lat, lon, 161 * DEGREES_PER_KM, 20 + 81 * DEGREES_PER_KM) < 2.5
    )


def test_gap_route_initially_follows_last_course_without_traffic(spark):
    ping_rows = [
        make_ping(0, 0.0, 0.0, sog=10.0, cog=90.0),
        make_ping(4 * HOUR, 40 * DEGREES_PER_KM, 0.0),
        make_ping(0, 90.0, mmsi=2),
        make_ping(3 * HOUR, 90.0, mmsi=2),
    ]
    routes_df = estimate_gap_routes(
        Tracks.from_raw(pings(spark, ping_rows), "sog", "cog")
    )
    assert all(
        0 < lon < 18 * DEGREES_PER_KM
        for (lon,) in collect_rows(routes_df.where("mmsi = 1"), "lon")
    )
    assert set(
        collect_rows(routes_df.where("mmsi = 2"), "lat", "lon", "traffic_vessels")
    ) == {(90.0, 20.0, 0)}


def test_gap_routes_outperform_linear_interpolation_on_holdout(spark, large_dir):
    raw_df = inputs.pings(spark, large_dir)
    is_holdout = F.expr("pmod(xxhash64(mmsi, floor(unix_seconds(ts) / 14400)), 9) = 0")
    routes_df = estimate_gap_routes(
        Tracks.from_raw(raw_df.where(~is_holdout), "sog", "cog")
    )
    select_exprs = [
        "mmsi",
        *(
            f"unix_seconds({name}) AS {name}"
            for name in ("ts", "end_ts", "estimate_ts")
        ),
        "lat",
        "lon",
    ]
    ground_truth = (
        run_sql(get_definition_sql("clean_pings"), large_dir)
        .to_pandas()
        .sort_values("ts")
        .groupby("mmsi")
    )
    anomalous_mmsis = {
        mmsi
        for name in ("going_dark", "speed_inconsistency")
        for mmsi in run_sql(get_definition_sql(name), large_dir)["mmsi"].to_pylist()
    }

    errors = []
    for mmsi, waypoints in (
        routes_df.selectExpr(*select_exprs).toPandas().groupby("mmsi")
    ):
        track = ground_truth.get_group(mmsi)
        if mmsi in anomalous_mmsis:
            continue
        seconds = track["ts"].astype("int64") / 1e6
        axes = (track["lat"], np.unwrap(track["lon"], period=360))
        start, end, true_positions = (
            np.column_stack(
                [np.interp(waypoints[name], seconds, axis) for axis in axes]
            )
            for name in ("ts", "end_ts", "estimate_ts")
        )
        elapsed_fraction = waypoints.eval(
            "(estimate_ts - ts) / (end_ts - ts)"
        ).to_numpy()[:, None]
        for actual, estimate, baseline in zip(
            true_positions,
            waypoints[["lat", "lon"]].to_numpy(),
            start + elapsed_fraction * (end - start),
        ):
            errors.append(
                (haversine_km(*actual, *estimate), haversine_km(*actual, *baseline))
            )
    estimate_error_km, baseline_error_km = np.mean(errors, axis=0)
    assert len(errors) > 2000
    assert estimate_error_km < 0.85 * baseline_error_km


def test_every_gap_gets_a_route(spark, data_dir):
    routes_df = tracks.gap_route_estimate(spark, data_dir)
    assert routes_df.select("mmsi", "ts").distinct().count() == len(
        run_sql(get_definition_sql("going_dark"), data_dir)
    )
    valid_predicate = "estimate_ts > ts AND estimate_ts < end_ts AND abs(lat) <= 90 AND abs(lon) <= 180"
    assert routes_df.where(f"NOT ({valid_predicate}) <=> true").isEmpty()
