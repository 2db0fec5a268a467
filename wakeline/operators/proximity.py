"""Spatial proximity join, implemented as an equi-join on the cubes of a 3D grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.vectors import AXES, Vector
from wakeline.operators.joins import salted_block_join

_CUBE_SIZE_RADII = 4
_ROUNDING_TOLERANCE_KM = 1e-6
_BLOCK_KEY = ["period", *AXES]


def find_nearby_pairs(
    query_points: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row of `seeker` and `other` structs per pair of points in the same `period` and within `radius_km`.

    Uses the Euclidean distance between `place` vectors, which never exceeds the surface distance, with a 1 mm
    tolerance. Each query point is assigned to one cube, and each candidate is exploded to every cube within range.
    """
    search_radius_km = radius_km + _ROUNDING_TOLERANCE_KM
    position = Vector.named("place")
    exploded = candidates.withColumn("other", F.struct(*candidates.columns))
    for axis, km in zip(AXES, position):
        cubes = F.sequence(
            _cube_index(km - search_radius_km, radius_km),
            _cube_index(km + search_radius_km, radius_km),
        )
        exploded = exploded.withColumn(axis, F.explode(cubes))
    indexed = _assign_cubes(
        query_points.withColumn("seeker", F.struct(*query_points.columns)), radius_km
    )
    pairs = salted_block_join(
        indexed.select(*_BLOCK_KEY, "seeker"),
        exploded.select(*_BLOCK_KEY, "other"),
        _BLOCK_KEY,
    )
    displacement = Vector.named("seeker.place") - Vector.named("other.place")
    return pairs.filter(displacement.length() <= search_radius_km).select(
        "seeker", "other"
    )


def max_block_size(points: DataFrame, radius_km: float) -> int:
    """Return the maximum number of points in any (period, cube) block used by `find_nearby_pairs`."""
    return (
        _assign_cubes(points, radius_km)
        .groupBy(*_BLOCK_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _assign_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    return points.withColumns(
        {
            axis: _cube_index(km, radius_km)
            for axis, km in zip(AXES, Vector.named("place"))
        }
    )


def _cube_index(coordinate_km: Column, radius_km: float) -> Column:
    return F.floor(coordinate_km / (_CUBE_SIZE_RADII * radius_km))
