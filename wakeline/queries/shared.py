"""Inputs shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.tracks import Tracks
from wakeline.plans.flagging import find_events
from wakeline.sources import inputs

HOLDOUT_START_DATE = date(2024, 1, 17)
"""Default train/test cutoff. Models train on earlier days and score the days from this date onward."""


def load_clean_tracks(spark: SparkSession, data_dir: str, *columns: str) -> Tracks:
    """Load the clean pings as tracks, including the given columns."""
    return Tracks.from_raw(inputs.pings(spark, data_dir), *columns)


def load_labelled_tracks(spark: SparkSession, data_dir: str, *columns: str) -> Tracks:
    """Load the clean tracks and label them with port context."""
    return load_clean_tracks(spark, data_dir, *columns).with_ports(
        inputs.ports(spark, data_dir)
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events detected by all five rules, without the weather grade."""
    return find_events(inputs.pings(spark, data_dir), inputs.ports(spark, data_dir))
