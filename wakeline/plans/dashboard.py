"""Publish the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.reports import dashboard_counts, flag_positions
from wakeline.sources.published import OverwriteTable


class Dashboard:
    """Stores flag `counts` for every filter combination, and flagged `positions` for the map."""

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = OverwriteTable(spark, f"{folder}/counts")
        self.positions = OverwriteTable(spark, f"{folder}/positions")

    def publish(self, events: DataFrame) -> DataFrame:
        """Overwrite both tables from stored events and return the counts."""
        self.positions.replace(flag_positions(events))
        return self.counts.replace(dashboard_counts(events))
