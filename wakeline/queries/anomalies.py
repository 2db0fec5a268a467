"""Queries for the five anomaly rules, the flagged events table and vessel encounters at sea."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import (
    encounters,
    handovers,
    meetings,
    rules,
    transmitters,
    weather,
)
from wakeline.operators.cleaning import clean_columns, valid_pings
from wakeline.operators.events import EVENT_KEY
from wakeline.operators.ports import label_port_context
from wakeline.plans.flagging import EventStore, flag_events
from wakeline.queries.shared import load_clean_tracks, load_labelled_tracks
from wakeline.schemas import PING_KEY
from wakeline.sources import inputs
from wakeline.sources.scratch import create_scratch_dir, stage


def going_dark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and location of AIS signal gaps longer than two hours."""
    return rules.going_dark(valid_pings(inputs.pings(spark, data_dir)))


def going_dark_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each signal gap by the weather at its start."""
    gaps = stage(going_dark(spark, data_dir).select(*PING_KEY, "end_ts", "gap_s"))
    hourly_weather = weather.weather_hourly(
        weather.filter_responses_for_positions(
            inputs.weather_responses(spark, data_dir), gaps
        )
    )
    return weather.with_suspicion(gaps, hourly_weather).drop(*weather.CELL_HOUR_KEY)


def loitering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that were nearly stationary in open water for at least two hours."""
    return rules.loitering(load_labelled_tracks(spark, data_dir, "sog"))


def speed_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive pings that imply a physically impossible speed."""
    return rules.speed_inconsistency(load_clean_tracks(spark, data_dir))


def identity_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs that broadcast more than one vessel name."""
    return rules.identity_inconsistency(
        clean_columns(inputs.pings(spark, data_dir), "vessel_name")
    )


def mmsi_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible MMSI switches, where one track ends permanently and another starts nearby soon after."""
    handovers_df = handovers.mmsi_handovers(inputs.pings(spark, data_dir))
    labelled_df = label_port_context(handovers_df, inputs.ports(spark, data_dir))
    return labelled_df.select(
        "old_mmsi",
        "new_mmsi",
        "ts",
        "lat",
        "lon",
        "near_port",
        "end_ts",
        "elapsed_s",
        "km",
    )


def mmsi_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the successive MMSIs a vessel may have used, so a watch list can resolve its latest MMSI."""
    return handovers.build_mmsi_lineages(
        handovers.mmsi_handovers(inputs.pings(spark, data_dir))
    )


def port_approach_no_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that entered and left a port zone without stopping."""
    return rules.port_approach_no_arrival(load_labelled_tracks(spark, data_dir, "sog"))


def flagged_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: clean the pings, apply all five rules, grade the gaps and write the events table."""
    return event_sink(spark, data_dir, output, "parquet")


def event_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Write the flagged events in the given file format and return the stored rows."""
    events = flag_events(
        inputs.pings(spark, data_dir),
        inputs.ports(spark, data_dir),
        inputs.weather_responses(spark, data_dir),
    )
    return EventStore(
        spark, output or create_scratch_dir(spark, "events"), file_format
    ).replace(events)


def flagged_events_upsert(
    spark: SparkSession,
    data_dir: str,
    first_run_through: date = date(2024, 1, 15),
    output: str | None = None,
) -> DataFrame:
    """Write events from files up to a cutoff date, merge in the events from all files and return the changes."""
    raw_pings = inputs.pings(spark, data_dir)
    reference_dfs = (
        inputs.ports(spark, data_dir),
        inputs.weather_responses(spark, data_dir),
    )
    store = EventStore(spark, output or create_scratch_dir(spark, "events"))
    store.replace(
        flag_events(
            raw_pings.filter(F.col("file_date") <= first_run_through), *reference_dfs
        )
    )
    return store.merge(flag_events(raw_pings, *reference_dfs)).select(
        *EVENT_KEY, "change_kind", "end_ts", "metric", "suspicion"
    )


def flagged_events_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events after splitting transmitters that share an MMSI into separate tracks."""
    return transmitters.find_events_by_track(
        inputs.pings(spark, data_dir), inputs.ports(spark, data_dir)
    )


def ship_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible ship-to-ship transfers: two vessels loitering at the same location and time."""
    return encounters.ship_to_ship(loitering(spark, data_dir))


def meetings_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible transfers under way: two vessels sailing side by side in open water for 15 minutes."""
    return meetings.meetings_under_way(load_labelled_tracks(spark, data_dir))


def dark_rendezvous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible covert transfers: two vessels whose signal gaps at sea start and end near each other."""
    gaps = label_port_context(
        going_dark(spark, data_dir), inputs.ports(spark, data_dir)
    )
    return encounters.dark_rendezvous(gaps.filter("NOT near_port"))


def encounter_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels reachable in the encounter graph from a vessel with conflicting identities."""
    encounters_df = ship_to_ship(spark, data_dir).unionByName(
        dark_rendezvous(spark, data_dir), allowMissingColumns=True
    )
    return encounters.find_reachable_vessels(
        encounters_df, identity_inconsistency(spark, data_dir)
    )
