"""Detect vessels that cross a port zone between two pings that are both outside it.

Each move is sampled at fixed steps along its great circle, and each sample is joined to nearby ports through the zone
grid. A port matches only the step containing the closest point of approach, which prevents duplicate move-port pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.geo import EARTH_RADIUS_KM, distance_km
from wakeline.functions.vectors import Vector, with_intermediate_columns
from wakeline.operators.ports import Radius, join_nearby_ports
from wakeline.operators.tracks import Tracks, is_valid_move
from wakeline.schemas import HARBOR_RADIUS_KM, PING_KEY

_SAMPLE_STEP_KM = 20.0


def port_zone_crossings(
    tracks: Tracks,
    ports: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    radius: Radius = HARBOR_RADIUS_KM,
) -> DataFrame:
    """Return one row per valid move and port zone crossed, with the closest distance. Needs no extra shuffle."""
    moves = tracks.segments().filter(is_valid_move(limits) & (F.col("km") > 0))
    output_columns = (*PING_KEY, "end_ts", "implied_kn")
    move_structs = moves.select(
        F.struct(*output_columns, "end_lat", "end_lon", "km").alias("move")
    )
    return (
        _with_closest_point(
            join_nearby_ports(
                _sample_move_points(move_structs), ports, radius, _SAMPLE_STEP_KM
            )
        )
        .filter(
            f"closest_km <= radius_km AND along_km <= move.km AND floor(along_km / {_SAMPLE_STEP_KM}D) = stride"
        )
        .filter(
            distance_km("move.lat", "move.lon", "port_lat", "port_lon")
            > F.col("radius_km")
        )
        .filter(
            distance_km("move.end_lat", "move.end_lon", "port_lat", "port_lon")
            > F.col("radius_km")
        )
        .select(
            *(f"move.{name}" for name in output_columns),
            "port_id",
            "port_name",
            "radius_km",
            "closest_km",
        )
    )


def _sample_move_points(moves: DataFrame) -> DataFrame:
    """Sample each move, returning the `lat` and `lon` at the start of each step (`stride`).

    `up` and `ahead` are the radial and tangent unit vectors at the start of the move.
    """
    radial, chord, horizontal, tangent = map(
        Vector.named, ("up", "chord", "level", "ahead")
    )
    with_vectors = with_intermediate_columns(
        moves,
        up=Vector.at("move.lat", "move.lon") * (1 / EARTH_RADIUS_KM),
        chord=Vector.at("move.end_lat", "move.end_lon") * (1 / EARTH_RADIUS_KM)
        - radial,
        level=chord - radial * chord.dot(radial),
        ahead=horizontal * F.try_divide(F.lit(1.0), horizontal.length()),
    )
    samples = with_vectors.selectExpr(
        "move",
        "up",
        "ahead",
        f"explode(sequence(0, floor(move.km / {_SAMPLE_STEP_KM}D))) stride",
    )
    angle = F.col("stride") * (_SAMPLE_STEP_KM / EARTH_RADIUS_KM)
    is_first = F.col("stride") == 0
    point = radial * F.cos(angle) + tangent * F.sin(angle)
    return samples.withColumns(
        {
            "lat": F.when(is_first, F.col("move.lat")).otherwise(point.lat()),
            "lon": F.when(is_first, F.col("move.lon")).otherwise(point.lon()),
        }
    )


def _with_closest_point(move_port_pairs: DataFrame) -> DataFrame:
    """Add the port's along-track (`along_km`) and cross-track (`closest_km`) distances for the move's great circle."""
    radial, tangent, port = map(Vector.named, ("up", "ahead", "port"))
    return with_intermediate_columns(
        move_port_pairs,
        port=Vector.at("port_lat", "port_lon") * (1 / EARTH_RADIUS_KM),
        along_km=EARTH_RADIUS_KM * F.atan2(port.dot(tangent), port.dot(radial)),
        closest_km=EARTH_RADIUS_KM
        * F.asin(F.abs((port - radial).dot(radial.cross(tangent)))),
    )
