"""Detailed track and signal gap analysis beyond the detection rules."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import gaps, movement, reports, rules, sketches, transmitters
from wakeline.operators.cleaning import valid_pings
from wakeline.operators.events import RULE_INPUT_COLUMNS, detect_events
from wakeline.operators.gap_routes import estimate_gap_routes
from wakeline.operators.ports import label_port_context
from wakeline.operators.simplify import simplify_tracks
from wakeline.operators.tracks import SEGMENT_COLUMNS
from wakeline.operators.weather import weather_hourly
from wakeline.plans.track_store import TrackStore
from wakeline.queries.shared import load_clean_tracks, load_labelled_tracks
from wakeline.sources import inputs
from wakeline.sources.scratch import create_scratch_dir, stage


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, distance and implied speed between each vessel's consecutive pings."""
    return load_clean_tracks(spark, data_dir).segments().select(*SEGMENT_COLUMNS)


def vessel_track_store(
    spark: SparkSession, data_dir: str, margin_s: int = 7200, output: str | None = None
) -> DataFrame:
    """Write the clean pings to the track store and return the track around each incident as evidence."""
    store = TrackStore.build(
        inputs.pings(spark, data_dir), output or create_scratch_dir(spark, "tracks")
    )
    events = detect_events(
        store.tracks(*RULE_INPUT_COLUMNS).with_ports(inputs.ports(spark, data_dir))
    )
    evidence = store.around(stage(reports.merge_into_incidents(events)), margin_s)
    return evidence.select(
        "mmsi",
        "incident_ts",
        "ping_no",
        "phase",
        "ts",
        "lat",
        "lon",
        "sog",
        "cog",
        "vessel_name",
    )


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-ping position outliers, as opposed to sustained jumps."""
    return movement.position_spikes(load_clean_tracks(spark, data_dir))


def reported_speed_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between reported and implied speed for each vessel."""
    return movement.reported_speed_mismatch(load_clean_tracks(spark, data_dir, "sog"))


def track_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned ten-minute intervals for playback."""
    return movement.playback_frames(load_clean_tracks(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks with a 200-metre tolerance for maps and long-term storage."""
    return simplify_tracks(load_clean_tracks(spark, data_dir))


def shared_mmsi_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean ping to a numbered, physically feasible track to separate vessels sharing an MMSI."""
    return transmitters.split_tracks(inputs.pings(spark, data_dir))


def approx_track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and reporting interval quantiles per vessel type, for tuning rule thresholds."""
    return sketches.compute_track_quantiles(
        load_clean_tracks(spark, data_dir, "sog", "vessel_type")
    )


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gaps and vessels each candidate threshold would flag, in port and in open water."""
    return gaps.threshold_sweep(load_labelled_tracks(spark, data_dir).segments())


def going_dark_by_vessel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signal gaps that are unusual for the vessel's type."""
    return gaps.find_unusual_gaps_by_type(
        load_clean_tracks(spark, data_dir, "vessel_type").segments()
    )


def gap_receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether nearby vessels reported during each gap. If none did, the receiver may have been down."""
    pings = valid_pings(inputs.pings(spark, data_dir))
    return gaps.receiver_coverage(rules.going_dark(pings), pings)


def gap_route_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's position every 30 minutes during a signal gap and label those in a port zone."""
    waypoints = estimate_gap_routes(load_clean_tracks(spark, data_dir, "sog", "cog"))
    return label_port_context(waypoints, inputs.ports(spark, data_dir)).drop("port_km")


def gap_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether gaps start more often in high wind or low visibility."""
    weather = weather_hourly(inputs.weather_responses(spark, data_dir))
    return gaps.gap_rate_by_weather(
        load_clean_tracks(spark, data_dir).segments(), weather
    )
