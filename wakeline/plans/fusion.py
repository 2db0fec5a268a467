"""Enrich pings with port and weather data."""

from pyspark.sql import DataFrame

from wakeline.operators.events import RULE_INPUT_COLUMNS
from wakeline.operators.ports import label_port_context
from wakeline.operators.weather import join_weather
from wakeline.schemas import PING_KEY


def fuse_pings(
    clean_pings: DataFrame, ports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Select the key and rule input columns from clean pings, then add port context and hourly weather."""
    return join_weather(
        label_port_context(clean_pings.select(*PING_KEY, *RULE_INPUT_COLUMNS), ports),
        weather,
    )
