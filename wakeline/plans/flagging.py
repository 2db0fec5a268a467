"""Main anomaly detection job: read raw pings and write the flagged events table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.events import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    detect_events,
    event_changes,
    gap_events,
    grade_events,
    prepare_rule_tracks,
)
from wakeline.operators.reports import with_flag_date
from wakeline.operators.weather import filter_responses_for_positions, weather_hourly
from wakeline.sources.days import collect_distinct_days, is_in_days
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import stage


def find_events(
    raw_pings: DataFrame, ports: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean and label raw pings, then apply the anomaly rules without weather grading."""
    return detect_events(prepare_rule_tracks(raw_pings, ports), thresholds)


def flag_events(
    raw_pings: DataFrame,
    ports: DataFrame,
    responses: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run `find_events` and grade signal gaps by weather. Only the weather responses for those gaps are parsed."""
    events = find_events(raw_pings, ports, thresholds)
    return grade_events(
        events,
        weather_hourly(filter_responses_for_positions(responses, gap_events(events))),
        thresholds,
    )


class EventStore:
    """Flagged events partitioned by start date. Supports any file format and file system Spark can write to."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.folder = OverwriteTable(
            spark, path, "flag_date", file_format, EVENT_SCHEMA
        )

    def read(self) -> DataFrame:
        """Read the stored events."""
        return self.folder.read()

    def replace(self, events: DataFrame) -> DataFrame:
        """Overwrite the table with `events` and return the stored rows."""
        return self.folder.replace(
            with_flag_date(events.select(*EVENT_COLUMNS))
        ).select(*EVENT_COLUMNS)

    def merge(self, events: DataFrame) -> DataFrame:
        """Merge the events from a new run into the table and return the `event_changes`.

        Inserts new events, extends ongoing ones and deletes those no longer detected. Unchanged partitions are not
        rewritten.
        """
        changes = stage(
            with_flag_date(event_changes(self.folder.read_for_update(), events))
        )
        changed_days = collect_distinct_days(changes.filter("differs"), "flag_date")
        current_events = changes.filter("change_kind != 'deleted'").filter(
            is_in_days("flag_date", changed_days)
        )
        self.folder.replace(
            current_events.select(*EVENT_COLUMNS, "flag_date"), changed_days
        )
        return changes
