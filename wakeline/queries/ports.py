"""Queries for port zones, port proximity, port calls and voyages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import port_calls, ports, zone_crossings
from wakeline.operators.cleaning import clean_columns
from wakeline.plans.registries import PortRegistry
from wakeline.queries.shared import (
    HOLDOUT_START_DATE,
    load_clean_tracks,
    load_labelled_tracks,
)
from wakeline.sources import inputs
from wakeline.sources.days import collect_distinct_days
from wakeline.sources.scratch import create_scratch_dir, stage


def project_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the port list columns used by the pipeline."""
    return ports.project_ports(inputs.read_full_port_list(spark, data_dir))


def normalize_harbor_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank harbor sizes in the port list with null."""
    return ports.normalize_harbor_size(inputs.ports(spark, data_dir))


def port_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port with its zone radius."""
    return ports.with_port_radius(inputs.ports(spark, data_dir))


def port_index_refresh(
    spark: SparkSession,
    data_dir: str,
    first_edition: date = date(2024, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Upsert the port list and its monthly editions into the current port table in date order."""
    registry = PortRegistry(spark, output or create_scratch_dir(spark, "ports"))
    registry.apply(inputs.ports(spark, data_dir), first_edition)
    editions = inputs.port_editions(spark, data_dir)
    for edition_date in collect_distinct_days(editions, "edition_date"):
        registry.apply(
            editions.filter(F.col("edition_date") == edition_date), edition_date
        )
    return registry.read()


def port_proximity_flat(
    spark: SparkSession, data_dir: str, radius_km: float = ports.FLAT_RADIUS_KM
) -> DataFrame:
    """Join each clean ping to all ports within a fixed radius."""
    pings = clean_columns(inputs.pings(spark, data_dir))
    return ports.port_proximity(pings, inputs.ports(spark, data_dir), radius_km).drop(
        "radius_km"
    )


def port_proximity_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean ping to all ports whose zone contains it, with the zone radius based on harbor size."""
    return ports.port_proximity(
        clean_columns(inputs.pings(spark, data_dir)), inputs.ports(spark, data_dir)
    )


def label_port_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean ping as near a port or in open water."""
    return ports.label_port_context(
        clean_columns(inputs.pings(spark, data_dir)), inputs.ports(spark, data_dir)
    )


def port_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit to a port zone and whether the vessel arrived at the port."""
    return port_calls.port_visits(load_labelled_tracks(spark, data_dir, "sog"))


def port_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that cross a port zone between two pings that are both outside it."""
    return zone_crossings.port_zone_crossings(
        load_clean_tracks(spark, data_dir), inputs.ports(spark, data_dir)
    )


def port_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrivals, vessel counts, dwell time and peak occupancy by port and day."""
    return port_calls.port_daily_traffic(port_visits(spark, data_dir))


def voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port-to-port voyages with their distance sailed, signal gaps and speed anomalies."""
    return port_calls.voyages(load_labelled_tracks(spark, data_dir, "sog"))


def unusual_routes(
    spark: SparkSession, data_dir: str, judge_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return holdout voyages, flagging destinations that are unlikely given earlier voyages from the same port."""
    return port_calls.find_unusual_routes(stage(voyages(spark, data_dir)), judge_from)
