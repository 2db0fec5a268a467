"""Tests for parsing, validating and fetching weather responses. The malformed bodies are synthetic."""

import json
from datetime import timedelta
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import (
    DAY,
    HOUR,
    at,
    make_ping,
    pings,
    make_response,
    make_responses_df,
    collect_rows,
    stopped_at,
    make_weather_body,
)
from wakeline.operators import weather
from wakeline.plans.weather_store import WeatherStore
from wakeline.sources.weather_service import live_service, make_replay_service

NEXT_DAY = DAY + timedelta(days=1)


def make_response_body(times, readings):
    return json.dumps({"hourly": {"time": times, "windspeed_10m": readings}})


def test_weather_keys_floor_cells_and_round_hours_half_up(spark):
    pings_df = pings(
        spark,
        [make_ping(23.5 * HOUR - 1, -0.1, 180.0), make_ping(23.5 * HOUR, -0.1, 180.0)],
    )
    assert collect_rows(weather.get_weather_keys(pings_df)) == [
        (-1, 720, at(23 * HOUR), DAY, -0.125, 180.125, 1),
        (-1, 720, at(24 * HOUR), NEXT_DAY, -0.125, 180.125, 1),
    ]


def test_flatten_keeps_all_time_entries_and_nulls_non_numeric_readings(spark):
    times = [
        f"{DAY}T00:00",
        f"{DAY}T00:30",
        f"{DAY}T25:00",
        None,
        f"{DAY}T04:00:00",
        f"{DAY}T05:00",
    ]
    responses_df = make_responses_df(
        spark,
        [
            make_response(
                1,
                make_response_body(times, [1, "2", True, None, 2.5e3]),
                "windspeed_10m,visibility,visibility",
            )
        ],
    )
    flattened_df = weather.flatten_responses(responses_df)
    assert collect_rows(
        flattened_df.filter("variable_name = 'windspeed_10m'"),
        "entry_no",
        "hour_ts",
        "reading",
    ) == [
        (0, at(0), 1.0),
        (1, at(1800), None),
        (2, None, None),
        (3, None, None),
        (4, None, 2500.0),
        (5, at(5 * HOUR), None),
    ]
    assert (
        collect_rows(flattened_df.filter("variable_name = 'visibility'"), "reading")
        == [(None,)] * 6
    )


@pytest.mark.parametrize("entry", ["NaN", "Infinity", "", [1.0], {"value": 1.0}])
def test_non_numeric_entry_does_not_affect_other_hours(spark, entry):
    responses_df = make_responses_df(
        spark, [make_response(1, make_weather_body(windspeed_10m=[1.5, entry, 3]))]
    )
    assert collect_rows(
        weather.flatten_responses(responses_df), "entry_no", "reading"
    ) == [(0, 1.5), (1, None), (2, 3.0)]


def test_malformed_bodies_yield_no_rows_and_audit_as_not_returned(spark):
    valid_body = make_weather_body(windspeed_10m=[1.0])
    malformed_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        f"[{valid_body}]",
        f"{valid_body} and more",
        "{}",
        '{"hourly": 5}',
        '{"hourly": {"time": 3}}',
    ]
    responses_df = make_responses_df(
        spark,
        [make_response(index, body) for index, body in enumerate(malformed_bodies)],
    )
    assert weather.flatten_responses(responses_df).isEmpty()
    assert {row[4:] for row in collect_rows(weather.audit_responses(responses_df))} == {
        ("not returned", 0, 0, False, "", "", False)
    }


def test_complete_response_for_wrong_day_counts_as_false_success(spark):
    responses_df = make_responses_df(
        spark,
        [
            make_response(
                1, make_weather_body(windspeed_10m=[1, None, 2.26, 1.2e7, 5, 6, 7])
            ),
            make_response(2, make_weather_body(NEXT_DAY, windspeed_10m=[1.0] * 24)),
            make_response(3, make_response_body([f"{DAY}T00:00", None], [1.0, 2.0])),
        ],
    )
    audit_rows = collect_rows(
        weather.audit_responses(responses_df),
        "response_id",
        "on_requested_day",
        "first_values",
    )
    assert [row[1] for row in audit_rows] == [True, False, False]
    assert audit_rows[0][2] == "1.0,null,2.3,12000000.0,5.0,6.0"
    assert collect_rows(weather.verify_sources(responses_df)) == [
        ("archive", "windspeed_10m", 3, 3, 3, 1, 2, 6, 7, True)
    ]


def test_hourly_weather_keeps_latest_non_null_value_and_ignores_failures(spark):
    later_fetch = {"fetched_at": at(40 * HOUR)}
    responses = [
        make_response(
            9, make_weather_body(windspeed_10m=[1.0, 1.0, 1.0, 1.0, *[None] * 20])
        ),
        make_response(
            1, make_weather_body(windspeed_10m=[None, 2.0, 2.0]), **later_fetch
        ),
        make_response(
            2, make_response_body([f"{DAY}T02:00"] * 3, [9.0, 3.0, None]), **later_fetch
        ),
        make_response(
            3,
            make_weather_body(windspeed_10m=[4.0] * 3),
            http_status=500,
            **later_fetch,
        ),
        make_response(
            4,
            make_weather_body(windspeed_10m=[5.0] * 3),
            endpoint="historical_forecast",
            **later_fetch,
        ),
        make_response(5, make_weather_body(visibility=[600.0]), "visibility"),
        make_response(
            6,
            make_weather_body(windspeed_10m=[None, None, None, 6.0, *[None] * 20]),
            **later_fetch,
        ),
    ]
    assert collect_rows(
        weather.weather_hourly(make_responses_df(spark, responses))
    ) == [
        (40, 80, at(0), 1.0, 600.0),
        (40, 80, at(HOUR), 2.0, None),
        (40, 80, at(2 * HOUR), 3.0, None),
        (40, 80, at(3 * HOUR), 6.0, None),
    ]


def test_forward_fills_up_to_three_hours_across_midnight(spark):
    hourly_df = weather.weather_hourly(
        make_responses_df(
            spark,
            [make_response(1, make_weather_body(windspeed_10m=[None] * 22 + [7.0]))],
        )
    )
    keys_df = weather.with_weather_key(
        pings(spark, [make_ping(hour * HOUR) for hour in (21, 22, 25, 26)])
    )
    filled_rows = collect_rows(
        weather.forward_fill_weather(keys_df, hourly_df),
        "hour_ts",
        "wind_kmh",
        "wind_age_h",
    )
    assert [row[1:] for row in filled_rows] == [
        (None, None),
        (7.0, 0),
        (7.0, 3),
        (None, None),
    ]


def test_half_hour_reading_fills_only_later_hours(spark):
    hourly_df = weather.weather_hourly(
        make_responses_df(
            spark, [make_response(1, make_response_body([f"{DAY}T05:30"], [7.0]))]
        )
    )
    keys_df = weather.with_weather_key(
        pings(spark, [make_ping(hour * HOUR) for hour in (5, 6, 8, 9)])
    )
    filled_rows = collect_rows(
        weather.forward_fill_weather(keys_df, hourly_df), "hour_ts", "wind_age_h"
    )
    assert [age for _, age in filled_rows] == [None, 0, 2, None]


def test_gather_retries_only_unsuccessful_requests(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    pings_df = pings(spark, [make_ping(second) for second in range(5)])
    wind_response = make_response(1, make_weather_body(windspeed_10m=[1.0]))
    wrong_day_response = make_response(
        2, make_weather_body(NEXT_DAY, visibility=[1.0]), "visibility"
    )
    outcome_columns = ("variable_name", "attempts", "outcome", "response_id")
    initial_service = make_replay_service(
        make_responses_df(spark, [wind_response, wrong_day_response])
    )
    with stopped_at("requests"):
        store.gather(pings_df, initial_service)
    assert collect_rows(store.gather(pings_df, initial_service), *outcome_columns) == [
        ("visibility", 1, "failed", None),
        ("windspeed_10m", 1, "ok", 1),
    ]

    requested_variables = []

    def retry_service(requests_df):
        requested_variables.extend(collect_rows(requests_df, "variable_name"))
        correct_day_response = make_response(
            3, make_weather_body(visibility=[1.0]), "visibility"
        )
        return make_replay_service(
            make_responses_df(spark, [wind_response, correct_day_response])
        )(requests_df)

    assert collect_rows(store.gather(pings_df, retry_service), *outcome_columns) == [
        ("visibility", 2, "ok", 3),
        ("windspeed_10m", 1, "ok", 1),
    ]
    assert requested_variables == [("visibility",)]
    assert collect_rows(store.answers.read(), "response_id", "http_status") == [
        (1, 200),
        (3, 200),
    ]


def test_live_service_routes_each_variable_to_its_endpoint(spark, tmp_path):
    wind_body = make_weather_body(windspeed_10m=[55.0]).encode()

    def fake_fetch(url):
        base_params = {
            "latitude": ["10.125"],
            "longitude": ["20.125"],
            "start_date": ["2024-01-15"],
            "end_date": ["2024-01-15"],
        }
        is_wind_request = url.startswith("https://archive-api.") and parse_qs(
            urlsplit(url).query
        ) == {
            **base_params,
            "hourly": ["windspeed_10m"],
        }
        return (200, wind_body) if is_wind_request else (None, None)

    store = WeatherStore(spark, str(tmp_path))
    requests_df = store.gather(
        pings(spark, [make_ping(0)]), live_service(fake_fetch, connections=1)
    )
    assert collect_rows(requests_df, "variable_name", "outcome") == [
        ("visibility", "failed"),
        ("windspeed_10m", "ok"),
    ]
    assert collect_rows(weather.weather_hourly(store.answers.read())) == [
        (40, 80, at(0), 55.0, None)
    ]
