"""Distance and spatial grid functions for a spherical Earth model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_NAUTICAL_MILE = 1.852

_MARGIN_DEG = 1e-7


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    return F.expr(distance_sql(lat1, lon1, lat2, lon2))


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return `distance_km` as a SQL string for use in a larger expression."""
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    # Floating-point error can push the haversine of antipodal points just above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def cartesian_sql(lat: str, lon: str) -> list[str]:
    """Return SQL for Earth-centred x, y and z in km. Per-axis differences never exceed the great-circle distance."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return [
        f"{xy_radius} * cos(radians({lon}))",
        f"{xy_radius} * sin(radians({lon}))",
        f"{EARTH_RADIUS_KM}D * sin(radians({lat}))",
    ]


def speed_knots(km: str, seconds: str) -> Column:
    """Return the speed in knots for a distance and duration, or null if the duration is zero."""
    return F.expr(f"try_divide({km} / {KM_PER_NAUTICAL_MILE}D * 3600, {seconds})")


def is_valid_position(lat: str, lon: str) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return F.expr(f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)")


def wrap_lon(lon: Column) -> Column:
    """Wrap a longitude or longitude difference to [-180, 180). Its magnitude must be below 540 degrees."""
    return F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)


def lon_delta(start: str, end: str) -> Column:
    """Return the shortest signed longitude difference from `start` to `end` in degrees, positive eastward."""
    return wrap_lon(F.expr(f"{end} - {start}"))


def cell_index(degrees: str, cell_deg: float) -> Column:
    """Return the grid row index of a latitude or column index of a longitude, without wrapping."""
    return F.expr(f"try_cast(floor({degrees} / {cell_deg}D) AS int)")


def cell_id(lat: str, lon: str, cell_deg: float) -> Column:
    """Return the grid cell ID of a position. Longitudes 180 and -180 share a cell. `cell_deg` must divide 360."""
    num_columns = round(360 / cell_deg)
    return F.expr(
        f"floor({lat} / {cell_deg}D) * {num_columns} + pmod(floor({lon} / {cell_deg}D), {num_columns})"
    )


def covering_cells(
    lat: str, lon: str, radius_km: str | float, cell_deg: float
) -> Column:
    """Return the distinct `cell_id`s of all cells that may contain a point within `radius_km` of a position.

    The covering widens with latitude, wraps at the antimeridian and spans all longitudes when it reaches a pole.
    """
    num_columns = round(360 / cell_deg)
    south, north, west, east = _cover_bounds(lat, lon, radius_km, cell_deg)
    row_cells = f"transform(sequence({west}, {east}), grid_x -> grid_y * {num_columns} + pmod(grid_x, {num_columns}))"
    return F.expr(
        f"array_distinct(flatten(transform(sequence({south}, {north}), grid_y -> {row_cells})))"
    )


def explode_covering_cells(
    df: DataFrame, lat: str, lon: str, radius_km: str | float, cell_deg: float
) -> DataFrame:
    """Explode to one row per `cell` in `covering_cells`. Avoids interpreted SQL lambdas for speed on large tables."""
    num_columns = round(360 / cell_deg)
    south, north, west, east = _cover_bounds(lat, lon, radius_km, cell_deg)
    return (
        df.selectExpr(
            "*",
            f"{south} AS _south",
            f"{north} AS _north",
            f"{west} AS _west",
            f"{east} AS _east",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_west, least(_east, _west + {num_columns - 1}))) AS _x",
        )
        .selectExpr("*", "explode(sequence(_south, _north)) AS _y")
        .select(
            *df.columns, F.expr(f"_y * {num_columns} + pmod(_x, {num_columns}) AS cell")
        )
    )


def covering_cell_count(
    lat: str, lon: str, radius_km: str | float, cell_deg: float
) -> Column:
    """Return the number of `covering_cells` without materialising the array."""
    south, north, west, east = _cover_bounds(lat, lon, radius_km, cell_deg)
    return F.expr(
        f"(abs({north} - {south}) + 1) * least(abs({east} - {west}) + 1, {round(360 / cell_deg)})"
    )


def _cover_bounds(
    lat: str, lon: str, radius_km: str | float, cell_deg: float
) -> tuple[str, str, str, str]:
    """Return SQL for the bounding box of a radius as grid indices. Column indices are not wrapped."""
    radius_deg = f"({radius_km} / {KM_PER_DEGREE}D + {_MARGIN_DEG}D)"
    half_width_deg = f"if(abs({lat}) + {radius_deg} >= 90, 180, degrees(asin(least(1, sin(radians({radius_deg})) / cos(radians({lat}))))))"
    south = f"floor(greatest({lat} - {radius_deg}, -90) / {cell_deg}D)"
    north = f"floor(least({lat} + {radius_deg}, 90) / {cell_deg}D)"
    west = f"floor(({lon} - {half_width_deg}) / {cell_deg}D)"
    east = f"floor(({lon} + {half_width_deg}) / {cell_deg}D)"
    return south, north, west, east
