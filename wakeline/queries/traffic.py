"""Traffic density and baseline traffic patterns by sea area."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import sketches, traffic
from wakeline.operators.cleaning import clean_columns, valid_pings
from wakeline.operators.events import prepare_rule_tracks
from wakeline.operators.lanes import Lanes
from wakeline.operators.ports import label_port_context
from wakeline.operators.transmitters import build_transmitter_tracks, with_track_no
from wakeline.plans.map_store import MapStore, MapWindow
from wakeline.queries.shared import HOLDOUT_START_DATE, events
from wakeline.sources import inputs
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import create_scratch_dir

MAP_VIEWPORTS = {
    "world": MapWindow(-90, 90, -180, 180),
    "busy_coast": MapWindow(31, 32, -42, -41),
    "antimeridian": MapWindow(-22, -21, 179.5, -179.5),
    "equator": MapWindow(-0.5, 0.5, -18.5, -17),
    "far_north": MapWindow(79, 90, -180, 180),
}


def map_window_store(
    spark: SparkSession,
    data_dir: str,
    windows: Mapping[str, MapWindow] = MAP_VIEWPORTS,
    output: str | None = None,
) -> DataFrame:
    """Store all clean pings and flags by location, then query the store for each map viewport."""
    store = MapStore(spark, output or create_scratch_dir(spark, "map"))
    store.rebuild(
        prepare_rule_tracks(
            inputs.pings(spark, data_dir), inputs.ports(spark, data_dir)
        )
    )
    return store.windows(windows)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap layers at four zoom levels, comparing flags to traffic volume in each cell."""
    return traffic.build_density_grid(
        clean_columns(inputs.pings(spark, data_dir)), events(spark, data_dir)
    )


def approx_vessel_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct vessels per one-degree cell, by day and overall, from persisted mergeable daily sketches."""
    daily_sketches = sketches.build_daily_vessel_sketches(
        valid_pings(inputs.pings(spark, data_dir))
    )
    stored_sketches = OverwriteTable(
        spark, output or create_scratch_dir(spark, "sketches"), "activity_date"
    ).replace(daily_sketches)
    return sketches.estimate_vessel_counts(stored_sketches)


def anchorage_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchorages and rendezvous areas not in the port list, where several vessels are stationary in open water."""
    pings = clean_columns(inputs.pings(spark, data_dir), "sog")
    return traffic.find_anchorages(
        label_port_context(pings, inputs.ports(spark, data_dir))
    )


def traffic_normalcy_score(
    spark: SparkSession, data_dir: str, judge_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Score vessel-days from `judge_from` onward by how anomalous their speeds are for the areas visited."""
    return traffic.score_speed_anomalies(
        clean_columns(inputs.pings(spark, data_dir), "sog"), judge_from
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common shipping lanes between ports as map points."""
    return _learn_lanes(spark, data_dir).cells()


def shipping_lane_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transmitter's voyages with their deviation from the lane others use between the same ports."""
    return with_track_no(_learn_lanes(spark, data_dir).judged_voyages())


def _learn_lanes(spark: SparkSession, data_dir: str) -> Lanes:
    tracks = build_transmitter_tracks(inputs.pings(spark, data_dir), ["sog"])
    return Lanes.learn(tracks.with_ports(inputs.ports(spark, data_dir)))
