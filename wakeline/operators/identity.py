"""Vessel identity: name history, latest attributes and clusters of MMSIs that belong to the same hull."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import normalise_identifier
from wakeline.operators.graphs import connected_components
from wakeline.operators.joins import lookup
from wakeline.operators.runs import Run, Runs
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import Tracks
from wakeline.schemas import IMO_PLACEHOLDER, PING_KEY
from wakeline.sources.scratch import stage

# Maps each vessel attribute to the SQL predicate that a valid value must satisfy.
_ATTRIBUTE_VALIDITY_SQL = {
    "vessel_name": "trim(vessel_name) != ''",
    "imo": f"trim(imo) != '' AND imo != '{IMO_PLACEHOLDER}'",
    "call_sign": "trim(call_sign) != ''",
    "vessel_type": "vessel_type IS NOT NULL",
    "length": "length IS NOT NULL",
    "width": "width IS NOT NULL",
}


def build_name_history(tracks: Tracks) -> DataFrame:
    """Build an SCD Type 2 history of each MMSI's vessel name. `valid_to` is null for the current version."""
    vessel_name = F.col("vessel_name")
    normalised_tracks = tracks.with_column(
        "vessel_name", normalise_identifier("vessel_name")
    )
    name_runs = Runs(normalised_tracks).find(
        Run(F.when(vessel_name.isNotNull(), True), label=vessel_name)
    )
    sequences = tracks.sequences
    versions = sequences.settle(name_runs.select(*PING_KEY, "label", "pings"))
    return sequences.with_row_number(
        sequences.with_neighbours(versions, ["ts"]), "version_no"
    ).selectExpr(
        "mmsi",
        "version_no",
        "label AS vessel_name",
        "ts AS valid_from",
        "next_ts AS valid_to",
        "pings",
    )


def get_first_name_uses(pings: DataFrame) -> DataFrame:
    """Return the earliest timestamp for each MMSI and vessel name. Supports batch and streaming input."""
    named_pings = pings.withColumn(
        "vessel_name", normalise_identifier("vessel_name")
    ).filter("vessel_name IS NOT NULL")
    return named_pings.groupBy("mmsi", "vessel_name").agg(F.min("ts").alias("first_ts"))


def find_name_changes(first_name_uses: DataFrame) -> DataFrame:
    """Return each name after an MMSI's first, with its sequence number and the previous name.

    Expects the materialized output of `get_first_name_uses`.
    """
    sequences = Sequences.plan(first_name_uses, "mmsi", ("first_ts", "vessel_name"))
    numbered = sequences.with_row_number(
        sequences.with_neighbours(first_name_uses, ["vessel_name"]), "name_no"
    )
    return numbered.filter("name_no > 1").selectExpr(
        "mmsi",
        "vessel_name",
        "name_no",
        "first_ts",
        "prev_vessel_name AS previous_name",
    )


def to_registry_entries(pings: DataFrame) -> DataFrame:
    """Convert each ping to a registry entry holding its valid attributes, each with its report time as `<name>_ts`."""
    values = (
        F.when(F.expr(predicate), F.col(name)).alias(name)
        for name, predicate in _ATTRIBUTE_VALIDITY_SQL.items()
    )
    timestamps = (
        F.when(F.expr(predicate), F.col("ts")).alias(f"{name}_ts")
        for name, predicate in _ATTRIBUTE_VALIDITY_SQL.items()
    )
    return pings.select(
        "mmsi",
        *values,
        *timestamps,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )


def get_latest_attributes(entries: DataFrame) -> DataFrame:
    """Merge registry entries into one per MMSI, keeping the latest value of each attribute.

    The merge is idempotent and order-independent, so its output can be merged again with new entries.
    """
    latest = entries.groupBy("mmsi").agg(
        *(
            F.max(F.struct(f"{name}_ts", name)).alias(f"latest_{name}")
            for name in _ATTRIBUTE_VALIDITY_SQL
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return latest.select(
        "mmsi",
        *(f"latest_{name}.*" for name in _ATTRIBUTE_VALIDITY_SQL),
        "first_ts",
        "last_ts",
    )


def drop_attribute_timestamps(entries: DataFrame) -> DataFrame:
    """Drop the per-attribute timestamp columns from registry entries."""
    return entries.select("mmsi", *_ATTRIBUTE_VALIDITY_SQL, "first_ts", "last_ts")


def cluster_identities(
    pings: DataFrame, max_mmsis_per_identifier: int = 10
) -> DataFrame:
    """Cluster MMSIs that share an IMO number or call sign, directly or transitively.

    Identifiers used by more than `max_mmsis_per_identifier` MMSIs are treated as placeholders and ignored. For other
    identifiers, each MMSI is linked to the lowest one in its group, which connects them without generating all pairs.
    """
    reported = pings.select("mmsi", "imo", "call_sign").distinct()
    identifiers = stage(
        reported.withColumns(
            {
                "imo": F.nullif(normalise_identifier("imo"), F.lit(IMO_PLACEHOLDER)),
                "call_sign": normalise_identifier("call_sign"),
            }
        )
        .unpivot("mmsi", ["imo", "call_sign"], "kind", "value")
        .distinct()
    )
    non_null_identifiers = identifiers.filter("value IS NOT NULL")
    shared_identifiers = (
        non_null_identifiers.groupBy("kind", "value")
        .agg(F.min("mmsi").alias("neighbour"), F.count("*").alias("users"))
        .filter(f"users BETWEEN 2 AND {max_mmsis_per_identifier}")
    )
    edges = lookup(
        non_null_identifiers, shared_identifiers, ["kind", "value"], "inner"
    ).selectExpr("mmsi AS node", "neighbour")
    members = connected_components(
        identifiers.selectExpr("mmsi AS node").distinct(), edges
    )
    cluster_sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return lookup(members, cluster_sizes, ["component"]).selectExpr(
        "node AS mmsi", "component AS cluster_id", "cluster_size"
    )
