"""Storage for pings and flagged events, optimized for spatial queries."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.events import detect_events
from wakeline.operators.tracks import Tracks
from wakeline.schemas import PING_KEY, PING_KEY_SCHEMA
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import cached, scratch_scope

_POINT_COLUMNS = (*PING_KEY, "vessel_type", "near_port")
_SCHEMA = (
    f"layer string, {PING_KEY_SCHEMA}, vessel_type int, near_port boolean, tile int"
)
_TILES_PER_AXIS = 8
_Z_ORDER_BITS = 24


class MapWindow(NamedTuple):
    """A map bounding box with inclusive bounds. It spans the antimeridian if `west` exceeds `east`."""

    south: float
    north: float
    west: float
    east: float

    def holds(self) -> Column:
        """Build a bounding box predicate that supports tile partition pruning and row group and page skipping."""
        south, north, west, east = (f"{float(bound)}D" for bound in self)
        size = _TILES_PER_AXIS
        lon_op = "OR" if self.west > self.east else "AND"
        return F.expr(f"""
            tile DIV {size} BETWEEN {_grid_row_sql(south, size)} AND {_grid_row_sql(north, size)}
            AND (tile % {size} >= {_grid_column_sql(west, size)} {lon_op} tile % {size} <= {_grid_column_sql(east, size)})
            AND lat >= {south} AND lat <= {north} AND (lon >= {west} {lon_op} lon <= {east})
        """)


class MapStore:
    """Map points partitioned by coarse `tile` and Z-ordered within each partition.

    Z-ordering preserves spatial locality, which keeps the Parquet min/max statistics for `lat` and `lon` tight in each
    row group. Range partitioning on the Z-order value balances file sizes, so a busy port is spread across many files.
    """

    def __init__(self, spark: SparkSession, path: str, row_group_bytes: int = 8 << 20):
        options = {"parquet.block.size": row_group_bytes}
        self.points = OverwriteTable(
            spark, path, "tile", schema=_SCHEMA, rebalance=False, options=options
        )

    def rebuild(
        self, tracks: Tracks, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        """Write the output of `prepare_rule_tracks` as the `ping` layer, plus one event layer per anomaly type."""
        with scratch_scope(), cached(tracks.overlapping) as cached_pings:
            tracks = replace(tracks, overlapping=cached_pings)
            event_points = detect_events(tracks, thresholds).selectExpr(
                "anomaly_type AS layer", *_POINT_COLUMNS
            )
            self.publish(
                tracks.pings.selectExpr("'ping' AS layer", *_POINT_COLUMNS).unionByName(
                    event_points
                )
            )

    def publish(self, points: DataFrame) -> None:
        """Overwrite the table with `points`. Unchanged tile partitions keep their existing files."""
        size = _TILES_PER_AXIS
        tile_expr = f"int({_grid_row_sql('lat', size)} * {size} + {_grid_column_sql('lon', size)}) AS tile"
        cell_exprs = (
            f"{_grid_row_sql('lat', 2**_Z_ORDER_BITS)} AS y",
            f"{_grid_column_sql('lon', 2**_Z_ORDER_BITS)} AS x",
        )
        indexed = (
            points.selectExpr("*", tile_expr, *cell_exprs)
            .withColumn("z", _interleave_bits("y", "x"))
            .drop("y", "x")
        )
        z_ordered = indexed.repartitionByRange(
            "tile", "z", "mmsi", "ts"
        ).sortWithinPartitions("tile", "z")
        self.points.replace(z_ordered.drop("z"))

    def window(self, viewport: MapWindow) -> DataFrame:
        """Return all points inside the viewport."""
        return self.points.read().filter(viewport.holds()).drop("tile")

    def windows(self, viewports: Mapping[str, MapWindow]) -> DataFrame:
        """Return the points inside each viewport, labelled with its name in `window_name`."""
        dfs = (
            self.window(viewport).select(F.lit(name).alias("window_name"), "*")
            for name, viewport in viewports.items()
        )
        return reduce(DataFrame.union, dfs)


def _grid_row_sql(lat: str, num_rows: int) -> str:
    return f"least(floor(({lat} + 90) / 180 * {num_rows}), {num_rows - 1})"


def _grid_column_sql(lon: str, num_columns: int) -> str:
    return f"least(floor(({lon} + 180) / 360 * {num_columns}), {num_columns - 1})"


def _interleave_bits(high_col: str, low_col: str) -> Column:
    """Interleave the bits of two integer columns into a Z-order value (Morton code)."""
    bit_exprs = (
        f"shiftleft(({high_col} & {1 << bit}) * 2 + ({low_col} & {1 << bit}), {bit})"
        for bit in range(_Z_ORDER_BITS)
    )
    return F.expr(" | ".join(bit_exprs))
