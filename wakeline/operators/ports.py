"""Port reference data and spatial joins between positions and ports.

Joining on distance alone would make Spark cross join pings and ports. Instead, each port is exploded to the grid
cells its zone overlaps and each position is assigned to one cell, so an equi-join finds every pair exactly once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    KM_PER_DEGREE,
    cell_id,
    covering_cell_count,
    covering_cells,
    distance_km,
    distance_sql,
    is_valid_position,
)
from wakeline.functions.text import is_blank
from wakeline.operators.joins import broadcast_if_small, lookup
from wakeline.operators.profiling import out_of_domain_rows
from wakeline.schemas import HARBOR_RADIUS_KM, HARBOR_SIZES

Radius = float | Mapping[str, float]
"""Port zone radius in kilometres: a single value for all ports, or a mapping from harbor size to radius."""

FLAT_RADIUS_KM = 5.0
PORT_COLUMNS = ("port_id", "port_name", "port_lat", "port_lon", "harbor_size")

_ZONE_CELL_DEG = (1 / 16, 1 / 4, 1, 4)
_USUAL_PORTS_PER_CELL = 3
_SEARCH_CELL_DEG = (32, 8, 2)
_NEAREST_COLUMNS = ("_nearest.port_id", "_nearest.port_name", "_nearest.port_km")


def project_ports(ports: DataFrame) -> DataFrame:
    """Select the port ID and the four source columns that the rules use."""
    return ports.selectExpr(
        "port_id",
        "port_name",
        "try_cast(port_lat AS double) AS port_lat",
        "try_cast(port_lon AS double) AS port_lon",
        "harbor_size",
    )


def normalize_harbor_size(ports: DataFrame) -> DataFrame:
    """Replace blank harbor sizes with null. The source encodes an unknown size as a space, which null checks miss."""
    return ports.withColumn(
        "harbor_size", F.when(~is_blank("harbor_size"), F.col("harbor_size"))
    )


def zone_radius_km(radius: Radius = HARBOR_RADIUS_KM) -> Column:
    """Return the zone radius for `harbor_size`. Unknown sizes default to the smallest, so no port is dropped."""
    if not isinstance(radius, Mapping):
        return F.lit(float(radius))
    radius_cases = (
        F.when(F.col("harbor_size") == size, float(km)) for size, km in radius.items()
    )
    return F.coalesce(*radius_cases, F.lit(float(min(radius.values()))))


def with_port_radius(ports: DataFrame, radius: Radius = HARBOR_RADIUS_KM) -> DataFrame:
    """Return all ports with their zone's `radius_km` and a `locatable` flag for valid coordinates."""
    return normalize_harbor_size(project_ports(ports)).withColumns(
        {
            "radius_km": zone_radius_km(radius),
            "locatable": is_valid_position("port_lat", "port_lon"),
        }
    )


def port_proximity(
    positions: DataFrame, ports: DataFrame, radius: Radius = HARBOR_RADIUS_KM
) -> DataFrame:
    """Return one row per (position, port) pair where the position is inside the port's zone."""
    return join_nearby_ports(positions, ports, radius).drop("port_lat", "port_lon")


def join_nearby_ports(
    positions: DataFrame, ports: DataFrame, radius: Radius, margin_km: float = 0.0
) -> DataFrame:
    """Join each position to every port whose zone is within `margin_km`, including the port's coordinates."""
    indexed_positions, zones, zone_row_count = _assign_grid_cells(
        positions, ports, radius, margin_km
    )
    return (
        lookup(
            indexed_positions,
            broadcast_if_small(zones, zone_row_count),
            ["_cell"],
            "inner",
        )
        .withColumn("port_km", distance_km("lat", "lon", "port_lat", "port_lon"))
        .filter(f"port_km <= radius_km + {margin_km}D")
        .select(
            *positions.columns,
            "port_id",
            "port_name",
            "radius_km",
            "port_km",
            "port_lat",
            "port_lon",
        )
    )


def label_port_context(
    positions: DataFrame, ports: DataFrame, radius: Radius = HARBOR_RADIUS_KM
) -> DataFrame:
    """Add `near_port` and the ID, name and distance of the nearest port whose zone contains the position.

    Ties are broken by lowest ID. Ports are collected into one array per cell to avoid join fan-out and re-aggregation.
    """
    indexed_positions, zones, zone_row_count = _assign_grid_cells(
        positions, ports, radius
    )
    ports_by_cell = zones.groupBy("_cell").agg(
        F.expr(
            "collect_list(struct(port_id, port_name, port_lat, port_lon, radius_km)) AS _ports"
        )
    )
    joined = lookup(
        indexed_positions, broadcast_if_small(ports_by_cell, zone_row_count), ["_cell"]
    )
    return _with_nearest(joined).selectExpr(
        *positions.columns, "_nearest IS NOT NULL AS near_port", *_NEAREST_COLUMNS
    )


def with_nearest_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add `port_id`, `port_name` and `port_km` of the nearest port, with no distance limit.

    Uses a coarse-to-fine grid search. Each cell keeps only the ports that could be nearest to some point in it,
    leaving few candidates per position. Only occupied cells are refined, and the global grid bounds their number.
    `positions` is read twice.
    """
    coarsest = _SEARCH_CELL_DEG[0]
    finest = _SEARCH_CELL_DEG[-1]
    indexed_positions = positions.selectExpr(
        "*",
        f"floor((lat + 90) / {finest}) AS _y",
        f"floor((lon + 180) / {finest}) AS _x",
    )
    occupied = indexed_positions.select("_y", "_x").distinct()
    candidates = (
        project_ports(ports)
        .filter(is_valid_position("port_lat", "port_lon"))
        .selectExpr("*", f"explode(sequence(0L, {180 // coarsest})) AS _outer_y")
        .selectExpr("*", f"explode(sequence(0L, {360 // coarsest})) AS _outer_x")
        .groupBy("_outer_y", "_outer_x")
        .agg(
            F.expr(
                "collect_list(struct(port_id, port_name, port_lat, port_lon)) AS _ports"
            )
        )
    )
    for parent_deg, cell_deg in zip((coarsest, *_SEARCH_CELL_DEG), _SEARCH_CELL_DEG):
        cells = occupied.selectExpr(
            *(f"{axis} DIV {cell_deg // finest} AS {axis}" for axis in ("_y", "_x"))
        ).distinct()
        cells = cells.selectExpr(
            "*",
            *(
                f"{axis} DIV {parent_deg // cell_deg} AS _outer{axis}"
                for axis in ("_y", "_x")
            ),
        )
        candidates = _prune_port_candidates(
            cells.join(candidates, ["_outer_y", "_outer_x"]), cell_deg
        )
    joined = lookup(
        indexed_positions,
        candidates.withColumnsRenamed({"_outer_y": "_y", "_outer_x": "_x"}),
        ["_y", "_x"],
    )
    return _with_nearest(joined, within_zone=False).selectExpr(
        *positions.columns, *_NEAREST_COLUMNS
    )


def unknown_harbor_sizes(ports: DataFrame) -> DataFrame:
    """Return ports with an unrecognised harbor size, classifying each value and counting the ports that share it."""
    unknown = out_of_domain_rows(
        ports.select("port_id", "port_name", "harbor_size"), "harbor_size", HARBOR_SIZES
    )
    size_counts = unknown.groupBy("harbor_size").agg(
        F.count("*").alias("same_value_ports")
    )
    size = F.col("harbor_size")
    size_kind = (
        F.when(size.isNull(), "null")
        .when(size == "", "empty")
        .when(is_blank("harbor_size"), "white_space")
    )
    classified = unknown.withColumn(
        "size_kind", size_kind.otherwise("other")
    ).selectExpr(
        "*",
        "size_kind IN ('null', 'empty') AS null_or_empty",
        "hex(harbor_size) AS size_hex",
    )
    return lookup(classified, size_counts, ["harbor_size"])


def harbor_size_check(editions: DataFrame) -> DataFrame:
    """Count each edition's ports by harbor size and flag whether all sizes are recognised."""
    size = F.col("harbor_size")
    counts = editions.groupBy("edition_date").agg(
        F.count("*").alias("port_count"),
        *(
            F.count_if(size == known_size).alias(known_size.lower().replace(" ", "_"))
            for known_size in HARBOR_SIZES
        ),
        F.count_if(size.isNull()).alias("null_sizes"),
        F.count_if(is_blank("harbor_size")).alias("blank_sizes"),
        F.count_if(~size.isin(*HARBOR_SIZES) & ~is_blank("harbor_size")).alias(
            "other_sizes"
        ),
    )
    return counts.selectExpr(
        "*", "null_sizes + blank_sizes + other_sizes = 0 AS all_recognised"
    )


def _assign_grid_cells(
    positions: DataFrame, ports: DataFrame, radius: Radius, margin_km: float = 0.0
) -> tuple[DataFrame, DataFrame, int]:
    """Return positions with a `_cell` join key, port zones exploded by `_cell`, and the exploded row count.

    Zones are buffered by `margin_km`, and the cell size scales with the largest zone.
    """
    max_radius_km = margin_km + (
        max(radius.values()) if isinstance(radius, Mapping) else radius
    )
    cell_deg = max(
        deg
        for deg in _ZONE_CELL_DEG
        if deg * KM_PER_DEGREE <= max_radius_km or deg == _ZONE_CELL_DEG[0]
    )
    valid_ports = project_ports(ports).filter(is_valid_position("port_lat", "port_lon"))
    ports_with_radius = valid_ports.withColumn("radius_km", zone_radius_km(radius))
    circle_args = ("port_lat", "port_lon", f"(radius_km + {margin_km}D)")
    zones = ports_with_radius.withColumn(
        "_cell", F.explode(covering_cells(*circle_args, cell_deg))
    )
    [zone_row_count] = ports_with_radius.agg(
        F.sum(covering_cell_count(*circle_args, cell_deg))
    ).first()
    return (
        positions.withColumn("_cell", cell_id("lat", "lon", cell_deg)),
        zones,
        zone_row_count or 0,
    )


def _with_nearest(df: DataFrame, within_zone: bool = True) -> DataFrame:
    """Add `_nearest`, the minimum (distance, ID, name) struct over the `_ports` array.

    Spark interprets higher-order functions, which is several times slower than codegen. The first few ports are
    therefore unrolled, and only cells with unusually many ports fall back to `transform`.
    """

    def build_candidate_sql(port: str) -> str:
        km_sql = distance_sql("lat", "lon", f"{port}.port_lat", f"{port}.port_lon")
        condition = (
            f"{km_sql} <= {port}.radius_km" if within_zone else f"{port} IS NOT NULL"
        )
        candidate = f"struct({km_sql} AS port_km, {port}.port_id AS port_id, {port}.port_name AS port_name)"
        return f"if({condition}, {candidate}, NULL)"

    unrolled_sql = ", ".join(
        build_candidate_sql(f"get(_ports, {index})")
        for index in range(_USUAL_PORTS_PER_CELL)
    )
    fallback_sql = (
        f"array_min(transform(_ports, port -> {build_candidate_sql('port')}))"
    )
    return df.selectExpr(
        "*",
        f"least({unrolled_sql}, if(size(_ports) > {_USUAL_PORTS_PER_CELL}, {fallback_sql}, NULL)) AS _nearest",
    )


def _prune_port_candidates(cells: DataFrame, cell_deg: int) -> DataFrame:
    """Drop ports whose distance from the cell centre exceeds the minimum distance plus the cell diameter."""
    diameter_km = 2**0.5 * cell_deg * KM_PER_DEGREE
    centre = (
        f"least((_y + 0.5D) * {cell_deg} - 90, 90)",
        f"(_x + 0.5D) * {cell_deg} - 180",
    )
    distances_sql = f"transform(_ports, port -> {distance_sql(*centre, 'port.port_lat', 'port.port_lon')}) AS _km"
    with_distances = cells.selectExpr("*", distances_sql).selectExpr(
        "*", "explode(array(array_min(_km))) AS _least"
    )
    pruned_ports_sql = f"filter(_ports, (port, place) -> _km[place] <= _least + {diameter_km}D) AS _ports"
    return with_distances.selectExpr(
        "_y AS _outer_y", "_x AS _outer_x", pruned_ports_sql
    )
