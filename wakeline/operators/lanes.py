"""Learn shipping lanes between ports and detect voyages that deviate from them.

A route is an unordered pair of ports. Its lane is the set of grid cells that a minimum share of its voyages pass
near. Voyages are aggregated by route and cell, never compared pairwise.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.geo import cell_id, explode_covering_cells
from wakeline.operators import port_calls
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.movement import interpolate_position
from wakeline.operators.tracks import Tracks, is_gap, is_impossible_move
from wakeline.sources.scratch import stage

ROUTE_KEY = ["port_a", "port_b"]
VOYAGE_KEY = ["mmsi", "voyage_no"]

_CELL_DEG = 1 / 32
_POINT_SPACING_KM = 1.5


@dataclass(frozen=True)
class LaneLimits:
    """Thresholds for learning lanes and flagging deviations."""

    min_voyages: int = 3
    """Minimum number of voyages required to learn a lane."""
    half_width_km: float = 2.0
    min_support: float = 0.25
    """Minimum share of voyages that must pass within `half_width_km` of a cell to include it in the lane."""
    stray_km: float = 5.0
    stray_share: float = 0.25
    """A voyage is flagged if its off-lane distance reaches both `stray_km` and this share of its tracked distance."""


@dataclass(frozen=True)
class Lanes:
    """Lane model: all `voyages`, the `paths` of those used for learning (km per cell) and each cell's `support`."""

    voyages: DataFrame
    paths: DataFrame
    support: DataFrame
    limits: LaneLimits

    @classmethod
    def learn(
        cls,
        tracks: Tracks,
        limits: LaneLimits = LaneLimits(),
        rule_limits: Thresholds = DEFAULT_THRESHOLDS,
    ) -> "Lanes":
        """Learn lanes from tracks. Requires `sog` and the port context."""
        steps = port_calls.build_leg_steps(tracks)
        legs = stage(port_calls.aggregate_legs(steps, tracks.sequences, rule_limits))
        voyages = stage(port_calls.aggregate_voyages(legs))
        paths = stage(
            _interpolate_paths(steps, legs, _assign_routes(voyages), rule_limits)
        )
        nearby_cells = explode_covering_cells(
            paths.drop("cell"), "lat", "lon", limits.half_width_km, _CELL_DEG
        )
        support = nearby_cells.groupBy(*ROUTE_KEY, "cell").agg(
            F.count_distinct(*VOYAGE_KEY).alias("passing")
        )
        return cls(voyages, paths, support, limits)

    def cells(self) -> DataFrame:
        """Return each route's lane cells, with their mean position and the share of voyages that pass nearby."""
        centroids = self.paths.groupBy(*ROUTE_KEY, "cell").agg(
            F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
        )
        return (
            self._with_support(centroids)
            .selectExpr(
                *ROUTE_KEY,
                "lat",
                "lon",
                "route_voyages",
                "passing / route_voyages AS support",
            )
            .filter(
                f"route_voyages >= {self.limits.min_voyages} AND support >= {self.limits.min_support}D"
            )
        )

    def judged_voyages(self) -> DataFrame:
        """Score each voyage against the lane formed by the other voyages on its route (leave-one-out).

        Deviation metrics are null if there are too few other voyages. Gaps and impossible moves are excluded, and all
        metrics are null for a voyage with no remaining steps or no route.
        """
        is_off_lane = f"passing - 1 < {self.limits.min_support}D * (route_voyages - 1)"
        scores = (
            self._with_support(self.paths)
            .groupBy(*VOYAGE_KEY)
            .agg(
                F.expr("max(route_voyages) - 1 AS lane_voyages"),
                F.expr("sum(km) AS tracked_km"),
                F.expr(f"sum(if({is_off_lane}, km, 0)) AS off_lane_km"),
            )
            .withColumn(
                "off_lane_km",
                F.when(
                    F.col("lane_voyages") >= self.limits.min_voyages,
                    F.col("off_lane_km"),
                ),
            )
            .selectExpr("*", "try_divide(off_lane_km, tracked_km) AS off_lane_share")
            .selectExpr(
                "*",
                f"off_lane_km >= {self.limits.stray_km}D AND off_lane_share >= {self.limits.stray_share}D AS strays",
            )
        )
        voyage_details = self.voyages.select(
            *VOYAGE_KEY, "from_port_id", "to_port_id", "depart_ts", "arrive_ts"
        )
        return voyage_details.join(scores, VOYAGE_KEY, "left")

    def _with_support(self, cells: DataFrame) -> DataFrame:
        route_counts = self.paths.groupBy(*ROUTE_KEY).agg(
            F.count_distinct(*VOYAGE_KEY).alias("route_voyages")
        )
        return lookup(
            lookup(cells, self.support, [*ROUTE_KEY, "cell"]), route_counts, ROUTE_KEY
        )


def _assign_routes(voyages: DataFrame) -> DataFrame:
    """Assign a route key to each voyage, excluding voyages that return to their departure port."""
    return voyages.filter("from_port_id != to_port_id").selectExpr(
        *VOYAGE_KEY,
        "least(from_port_id, to_port_id) AS port_a",
        "greatest(from_port_id, to_port_id) AS port_b",
    )


def _interpolate_paths(
    steps: DataFrame, legs: DataFrame, voyage_routes: DataFrame, limits: Thresholds
) -> DataFrame:
    """Interpolate evenly spaced points along each step so that sparse pings still produce a continuous path."""
    routed_legs = legs.select(*VOYAGE_KEY, "leg_no", "arrived").join(
        voyage_routes, VOYAGE_KEY
    )
    valid_steps = steps.filter(
        (F.col("km") > 0) & ~is_gap(limits=limits) & ~is_impossible_move(limits=limits)
    )
    # A stationary step within a visit implies an arrival, so it belongs to no voyage. These make up most in-port
    # steps, so filter them out before the join.
    is_moored = F.expr(f"NOT onward AND sog <= {limits.still_kn}D").eqNullSafe(True)
    exploded_steps = (
        lookup(
            valid_steps.filter(~is_moored),
            materialize_and_broadcast_if_small(routed_legs),
            ["mmsi", "leg_no"],
            "inner",
        )
        .filter("onward OR NOT arrived")
        .selectExpr("*", f"ceil(km / {_POINT_SPACING_KM}D) AS points")
        .selectExpr("*", "explode(sequence(1, points)) AS point_no")
    )
    points = exploded_steps.select(
        *ROUTE_KEY,
        *VOYAGE_KEY,
        *interpolate_position(F.expr("(point_no - 0.5D) / points")),
        F.expr("km / points AS km"),
    )
    return points.groupBy(
        *ROUTE_KEY, *VOYAGE_KEY, cell_id("lat", "lon", _CELL_DEG).alias("cell")
    ).agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.sum("km").alias("km"))
