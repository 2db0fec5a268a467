"""Queries that fetch weather data, validate the responses and join the results to pings."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import weather
from wakeline.operators.cleaning import clean_columns, valid_pings, with_ping_date
from wakeline.operators.events import RULE_INPUT_COLUMNS
from wakeline.plans import fusion
from wakeline.plans.weather_store import WeatherStore
from wakeline.sources import inputs
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import create_scratch_dir
from wakeline.sources.weather_service import make_replay_service


def weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weather join keys (grid cell and hour) for the pings."""
    return weather.get_weather_keys(clean_columns(inputs.pings(spark, data_dir)))


def weather_fetch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch wind and visibility for every cell and day with traffic, and return the outcome of each request."""
    store = WeatherStore(spark, output or create_scratch_dir(spark, "weather"))
    return store.gather(
        valid_pings(inputs.pings(spark, data_dir)),
        make_replay_service(inputs.weather_responses(spark, data_dir)),
    )


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hourly arrays of the stored responses into one row per variable and hour."""
    return weather.flatten_responses(inputs.weather_responses(spark, data_dir))


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, unit and first values of each stored response."""
    return weather.summarize_responses(inputs.weather_responses(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with a non-null value in each stored response."""
    return weather.compute_response_coverage(inputs.weather_responses(spark, data_dir))


def weather_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored response matches the requested date."""
    return weather.check_response_dates(inputs.weather_responses(spark, data_dir))


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the status, unit, coverage and date of each stored response."""
    return weather.audit_responses(inputs.weather_responses(spark, data_dir))


def verify_weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which weather services are reliable for each variable."""
    return weather.verify_sources(inputs.weather_responses(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated wind and visibility by grid cell and hour."""
    return weather.weather_hourly(inputs.weather_responses(spark, data_dir))


def weather_asof_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather for each cell and hour with traffic, forward-filling missing values for up to three hours."""
    keys = weather.with_weather_key(valid_pings(inputs.pings(spark, data_dir)))
    return weather.forward_fill_weather(keys, weather_hourly(spark, data_dir))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wind and visibility to each clean ping by grid cell and hour."""
    return weather.join_weather(
        clean_columns(inputs.pings(spark, data_dir)), weather_hourly(spark, data_dir)
    )


def fuse_pings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the clean pings with port context and weather, and persist the result for the detection rules.

    The output is partitioned by `ping_date` so that date filters benefit from partition pruning.
    """
    clean_df = clean_columns(inputs.pings(spark, data_dir), *RULE_INPUT_COLUMNS)
    enriched_df = fusion.fuse_pings(
        clean_df, inputs.ports(spark, data_dir), weather_hourly(spark, data_dir)
    )
    table = OverwriteTable(
        spark, output or create_scratch_dir(spark, "fused"), "ping_date"
    )
    return table.replace(with_ping_date(enriched_df)).drop("ping_date")
