"""Detection of vessel encounters at sea, and reachability in the resulting encounter graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import HOUR_S, seconds_between
from wakeline.functions.geo import cartesian_sql, distance_km
from wakeline.operators.graphs import symmetrize_edges, find_nearest_sources
from wakeline.operators.joins import salted_block_join
from wakeline.sources.scratch import stage

_PAIR_KEY = ("a.mmsi AS mmsi_a", "a.ts AS ts_a", "b.mmsi AS mmsi_b", "b.ts AS ts_b")
_BLOCK_SIZE_S = 4 * HOUR_S
_BLOCK_SIZE_RADII = 4


def ship_to_ship(
    loitering: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find possible transfers: pairs of loitering runs that start near each other and overlap in time."""
    pairs = _find_overlapping_pairs(
        loitering, [("lat", "lon")], limits.meeting_km, limits.meeting_s
    )
    return (
        pairs.withColumn("km", distance_km("a.lat", "a.lon", "b.lat", "b.lon"))
        .filter(F.col("km") <= limits.meeting_km)
        .selectExpr(
            *_PAIR_KEY,
            "overlap_start",
            "overlap_end",
            "overlap_s",
            "km",
            "a.lat",
            "a.lon",
        )
    )


def dark_rendezvous(
    open_water_gaps: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find possible hidden transfers: pairs of gaps that overlap in time and both start and end near each other."""
    endpoint_columns = [("lat", "lon"), ("end_lat", "end_lon")]
    pairs = _find_overlapping_pairs(
        open_water_gaps, endpoint_columns, limits.dark_meeting_km, limits.meeting_s
    )
    return (
        pairs.withColumn("start_km", distance_km("a.lat", "a.lon", "b.lat", "b.lon"))
        .withColumn(
            "end_km", distance_km("a.end_lat", "a.end_lon", "b.end_lat", "b.end_lon")
        )
        .filter(F.greatest("start_km", "end_km") <= limits.dark_meeting_km)
        .selectExpr(*_PAIR_KEY, "overlap_s", "start_km", "end_km")
    )


def find_reachable_vessels(encounters: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every vessel reachable from `sources` (`mmsi`) through `encounters` (`mmsi_a`, `mmsi_b`)."""
    edges = stage(
        symmetrize_edges(
            encounters.selectExpr("mmsi_a AS node", "mmsi_b AS neighbour")
        ).distinct()
    )
    reachable = find_nearest_sources(sources.selectExpr("mmsi AS node"), edges)
    return reachable.join(edges.groupBy("node").count(), "node", "left").selectExpr(
        "node AS mmsi",
        "hops",
        "source AS source_mmsi",
        "coalesce(count, 0) AS partners",
    )


def _find_overlapping_pairs(
    episodes: DataFrame,
    coordinate_columns: Sequence[tuple[str, str]],
    radius_km: float,
    min_overlap_s: int,
) -> DataFrame:
    """Return candidate episode pairs that overlap in time and may be within `radius_km` at all `coordinate_columns`.

    In each pair, `a` has a lower MMSI than `b`. The join is blocked on time and space, using Cartesian cubes to avoid
    special cases at the poles and the antimeridian. The later episode is assigned only to the block where it starts,
    while the earlier one is replicated to every block where a match could start. Each pair is therefore produced
    once, and only nearby episodes are compared.
    """
    columns = [
        "mmsi",
        "ts",
        "end_ts",
        *(name for lat_lon in coordinate_columns for name in lat_lon),
    ]
    episodes = stage(
        episodes.select(*columns).filter(
            seconds_between("ts", "end_ts") >= min_overlap_s
        )
    )

    axes = [
        (
            "unix_seconds(ts)",
            "unix_seconds(ts)",
            f"unix_seconds(end_ts) - {min_overlap_s}",
            _BLOCK_SIZE_S,
        )
    ]
    for lat_lon in coordinate_columns:
        axes += [
            (
                km,
                f"{km} - {radius_km}D",
                f"{km} + {radius_km}D",
                _BLOCK_SIZE_RADII * radius_km,
            )
            for km in cartesian_sql(*lat_lon)
        ]
    block_keys = [f"axis_{index}" for index in range(len(axes))]
    later = episodes.withColumn("later", F.struct(*columns))
    earlier = episodes.withColumn("earlier", F.struct(*columns))
    for name, (coordinate, lower_bound, upper_bound, block_size) in zip(
        block_keys, axes
    ):
        later = later.selectExpr(
            "*", f"floor(({coordinate}) / {block_size}D) AS {name}"
        )
        earlier = earlier.selectExpr(
            "*",
            f"explode(sequence(floor(({lower_bound}) / {block_size}D), floor(({upper_bound}) / {block_size}D))) AS {name}",
        )

    return (
        salted_block_join(
            later.select(*block_keys, "later"),
            earlier.select(*block_keys, "earlier"),
            block_keys,
        )
        .filter(
            "earlier.mmsi != later.mmsi AND (earlier.ts, earlier.mmsi) < (later.ts, later.mmsi)"
        )
        .selectExpr(
            "least(earlier, later) AS a",
            "greatest(earlier, later) AS b",
            "later.ts AS overlap_start",
            "least(earlier.end_ts, later.end_ts) AS overlap_end",
        )
        .withColumn("overlap_s", seconds_between("overlap_start", "overlap_end"))
        .filter(f"overlap_s >= {min_overlap_s}")
    )
