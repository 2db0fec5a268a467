"""Reports on the flagged events, for the dashboard and for analysts."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import port_effect, reports
from wakeline.operators.cleaning import clean_columns, valid_pings
from wakeline.operators.events import EVENT_KEY
from wakeline.operators.ports import with_nearest_port
from wakeline.plans.dashboard import Dashboard
from wakeline.queries.shared import load_clean_tracks, events
from wakeline.sources import inputs
from wakeline.sources.scratch import create_scratch_dir


def flag_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each flagged event."""
    return reports.flag_positions(events(spark, data_dir))


def filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged map positions, unfiltered and filtered by vessel type, anomaly type and port proximity."""
    return reports.map_views(events(spark, data_dir))


def flags_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags per day and type to highlight periods of high and low activity."""
    return reports.flags_by_day(
        events(spark, data_dir), clean_columns(inputs.pings(spark, data_dir))
    )


def flags_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of flags for each anomaly type."""
    return reports.flags_by_type(events(spark, data_dir))


def dashboard_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard's tables, and return the flag counts for every combination of its filters."""
    return Dashboard(spark, output or create_scratch_dir(spark, "dashboard")).publish(
        events(spark, data_dir)
    )


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rule's flags and their distribution across vessels and ports."""
    return reports.hypothesis_report(
        events(spark, data_dir), valid_pings(inputs.pings(spark, data_dir))
    )


def port_context_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loitering flags with no ports, a fixed radius and tiered radii to measure false positive reduction."""
    return port_effect.port_context_effect(
        load_clean_tracks(spark, data_dir, "sog"), inputs.ports(spark, data_dir)
    )


def rule_false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's false positive rate against analyst verdicts, near ports and in open water."""
    return reports.false_positive_rates(
        events(spark, data_dir), inputs.read_reviews(spark, data_dir)
    )


def flag_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of flags for analyst review, with sampling weights."""
    return reports.sample_events_for_review(events(spark, data_dir))


def flag_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each vessel's flags into incidents when they overlap or are close in time."""
    return reports.merge_into_incidents(events(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked watchlist of vessels flagged on multiple days."""
    return reports.repeat_offenders(events(spark, data_dir))


def nearest_port_to_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the nearest port and its distance to each open-water flag, with no distance limit."""
    open_water_events = (
        events(spark, data_dir).filter("NOT near_port").select(*EVENT_KEY)
    )
    return with_nearest_port(open_water_events, inputs.ports(spark, data_dir))
