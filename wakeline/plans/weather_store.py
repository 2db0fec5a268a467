"""Fetch and store weather for every grid cell and day with vessel traffic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import weather
from wakeline.schemas import WEATHER_RESPONSE_SCHEMA
from wakeline.sources.days import collect_distinct_days, is_in_days
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import scratch_scope, stage
from wakeline.sources.weather_service import WeatherService

REQUEST_KEY = [*weather.CELL_DAY_KEY, "variable_name"]

_REQUEST_SCHEMA = """cell_y int, cell_x int, request_date date, variable_name string, endpoint string,
    latitude double, longitude double, attempts bigint, outcome string, response_id bigint"""


class WeatherStore:
    """Stores accepted responses with their status and body (`answers`) and every request's outcome (`requests`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.answers = OverwriteTable(
            spark, f"{folder}/answers", "request_date", schema=WEATHER_RESPONSE_SCHEMA
        )
        self.requests = OverwriteTable(
            spark, f"{folder}/requests", "request_date", schema=_REQUEST_SCHEMA
        )

    def gather(self, pings: DataFrame, service: WeatherService) -> DataFrame:
        """Fetch any weather not yet stored for the valid pings and return the full request log.

        A response is accepted if it succeeded, contains values and has timestamps on the requested day. A request is
        `ok` if it has an accepted response, `failed` if all its responses were rejected, and `missing` if it has none.
        """
        required = weather.build_weather_requests(pings)
        initial_requests = required.selectExpr(
            "*", "0L AS attempts", "bigint(NULL) AS response_id"
        )
        with scratch_scope():
            requests = stage(
                initial_requests.unionByName(
                    self.requests.read_for_update().drop("outcome")
                )
                .groupBy(*required.columns)
                .agg(
                    F.sum("attempts").alias("attempts"),
                    F.max("response_id").alias("response_id"),
                )
            )
            pending_requests = requests.filter("response_id IS NULL").select(
                *required.columns
            )
            if days := collect_distinct_days(pending_requests, "request_date"):
                best_responses = stage(
                    _select_best_responses(service(pending_requests))
                )
                self._store(
                    requests.filter(is_in_days("request_date", days)),
                    best_responses,
                    days,
                )
        return self.requests.read()

    def _store(
        self, requests: DataFrame, best_responses: DataFrame, days: list[date]
    ) -> None:
        """Write the responses first and the request log last. Drops orphaned responses left by an interrupted run."""
        existing_responses = self.answers.read_for_update(days).join(
            requests, "response_id", "left_semi"
        )
        self.answers.replace(
            existing_responses.unionByName(
                best_responses.filter("answer IS NOT NULL").select("answer.*")
            ),
            days,
        )
        updated_requests = requests.join(
            best_responses, REQUEST_KEY, "left"
        ).withColumns(
            {
                "attempts": F.expr("attempts + coalesce(answers, 0)"),
                "response_id": F.coalesce("response_id", "answer.response_id"),
            }
        )
        outcome_expr = "if(response_id IS NOT NULL, 'ok', if(attempts > 0, 'failed', 'missing')) AS outcome"
        self.requests.replace(
            updated_requests.selectExpr(*requests.columns, outcome_expr), days
        )


def _select_best_responses(responses: DataFrame) -> DataFrame:
    """Return the response count (`answers`) and the latest valid response (`answer`) for each request."""
    checked_responses = weather.with_date_check(
        weather.with_coverage(
            weather.parse_responses(weather.with_response_cell(responses))
        )
    )
    recency_key = F.expr(
        "if(http_status = 200 AND populated AND on_requested_day, struct(fetched_at, response_id), NULL)"
    )
    return checked_responses.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("answers"),
        F.max_by(F.struct(*responses.columns), recency_key).alias("answer"),
    )
