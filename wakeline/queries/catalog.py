"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    anomalies,
    ingestion,
    ports,
    profiles,
    reports,
    streams,
    tracks,
    traffic,
    validation,
    vessels,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    profiles,
    validation,
    weather,
    ports,
    anomalies,
    tracks,
    vessels,
    traffic,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
