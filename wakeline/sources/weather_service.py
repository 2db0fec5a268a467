"""Weather data sources: the live APIs, or a replay of recorded responses."""

from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame

from wakeline.operators.joins import lookup
from wakeline.operators.weather import (
    CELL_KEY,
    CELL_DAY_KEY,
    explode_variables,
    with_response_cell,
)
from wakeline.sources.scratch import stage
from wakeline.sources.web import Fetch, fetch_url

WeatherService = Callable[[DataFrame], DataFrame]
"""Takes the output of `build_weather_requests` and returns the responses, each for a single variable."""

# Public API endpoints. The standard forecast host has no historical data and returns today's data instead.
ENDPOINT_URLS = {
    "archive": "https://archive-api.open-meteo.com/v1/archive",
    "historical_forecast": "https://historical-forecast-api.open-meteo.com/v1/forecast",
}

_REQUEST_SCHEMA = "endpoint string, latitude double, longitude double, request_date date, variable_list string"


def live_service(
    fetch: Fetch = fetch_url,
    urls: Mapping[str, str] = ENDPOINT_URLS,
    connections: int = 8,
) -> WeatherService:
    """Return a service that calls the weather APIs over HTTP from `connections` parallel tasks."""

    def send_request(request) -> tuple:
        day = request.request_date.isoformat()
        coordinates = {"latitude": request.latitude, "longitude": request.longitude}
        query = urlencode(
            {
                **coordinates,
                "start_date": day,
                "end_date": day,
                "hourly": request.variable_list,
            }
        )
        status, body = fetch(f"{urls[request.endpoint]}?{query}")
        return (
            *request,
            datetime.now(UTC),
            status,
            None if body is None else body.decode(errors="replace"),
        )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                send_request(request) for request in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                responses, columns=[*batch.columns, "fetched_at", "http_status", "body"]
            )

    def fetch_responses(requests_df: DataFrame) -> DataFrame:
        params_df = requests_df.selectExpr(
            "endpoint",
            "latitude",
            "longitude",
            "request_date",
            "variable_name AS variable_list",
        )
        responses_df = params_df.repartition(connections).mapInPandas(
            fetch_partition,
            f"{_REQUEST_SCHEMA}, fetched_at timestamp, http_status int, body string",
        )
        # Materialise immediately so that a later executor loss does not repeat the API calls.
        return stage(
            responses_df.selectExpr(
                f"xxhash64({', '.join(params_df.columns)}, fetched_at) AS response_id",
                "*",
            )
        )

    return fetch_responses


def make_replay_service(responses_df: DataFrame) -> WeatherService:
    """Return a service that replays recorded responses, including every recorded attempt for each request."""

    def replay_responses(requests_df: DataFrame) -> DataFrame:
        exploded_df = with_response_cell(responses_df).withColumn(
            "variable_name", explode_variables()
        )
        join_keys = [*CELL_DAY_KEY, "variable_name", "endpoint"]
        matched_df = lookup(
            exploded_df, requests_df.select(*join_keys), join_keys, "left_semi"
        )
        return (
            matched_df.drop(*CELL_KEY, "variable_list")
            .withColumnRenamed("variable_name", "variable_list")
            .select(*responses_df.columns)
        )

    return replay_responses
