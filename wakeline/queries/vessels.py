"""Queries on reported vessel identity and daily behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import behaviour, suspicion, vessel_kind
from wakeline.operators import identity, movement
from wakeline.operators.cleaning import clean_columns
from wakeline.plans.registries import VesselRegistry
from wakeline.queries.shared import (
    HOLDOUT_START_DATE,
    load_clean_tracks,
    load_labelled_tracks,
)
from wakeline.sources import inputs
from wakeline.sources.days import iter_daily_batches
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import create_scratch_dir, stage


def vessel_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily files into a registry of each MMSI's latest known name, identifiers and dimensions."""
    registry = VesselRegistry(spark, output or create_scratch_dir(spark, "vessels"))
    for batch_df in iter_daily_batches(inputs.pings(spark, data_dir)):
        registry.merge(batch_df)
    return registry.read()


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each MMSI's name history, with the start and end time of each name."""
    return identity.build_name_history(
        load_clean_tracks(spark, data_dir, "vessel_name")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MMSIs by shared IMO numbers and call signs to track vessels across identity changes."""
    return identity.cluster_identities(
        clean_columns(inputs.pings(spark, data_dir), "imo", "call_sign")
    )


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vessel-day: ping count, speed, distance, longest gap, and in-port and idle-at-sea shares."""
    return movement.vessel_daily_summary(load_labelled_tracks(spark, data_dir, "sog"))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vessel-day to one of five behaviour clusters and report its distance from that cluster."""
    return behaviour.cluster_vessel_days(vessel_daily_summary(spark, data_dir))


def suspicion_classifier(
    spark: SparkSession,
    data_dir: str,
    test_from: date = HOLDOUT_START_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train a suspicious activity classifier on analyst verdicts, persist the model and score every vessel-day."""
    features = suspicion.vessel_day_features(
        load_labelled_tracks(spark, data_dir, "sog", "vessel_name")
    )
    vessel_days = stage(
        suspicion.with_labels(features, inputs.read_reviews(spark, data_dir), test_from)
    )
    model = OverwriteTable(spark, output or create_scratch_dir(spark, "model")).replace(
        suspicion.train(vessel_days)
    )
    return suspicion.with_score(vessel_days, model).select(
        *suspicion.VESSEL_DAY_KEY, "label", "data_split", "score"
    )


def vessel_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's type from its movement and return it alongside the declared type."""
    tracks = load_labelled_tracks(spark, data_dir, "sog", "cog", "vessel_type")
    return vessel_kind.classify_vessels(vessel_kind.vessel_features(tracks))
