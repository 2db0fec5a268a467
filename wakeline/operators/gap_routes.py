"""Estimation of vessel routes during signal gaps.

The estimate is a linear interpolation between the gap's endpoints with two corrections: one from the vessel's course
and speed at each endpoint, and one from the routes that other vessels took between the same two grid cells in a
similar time. The weight of the second correction grows with the number of such vessels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import HOUR_S, period_index
from wakeline.functions.geo import (
    KM_PER_DEGREE,
    KM_PER_NAUTICAL_MILE,
    cell_id,
    lon_delta,
    wrap_lon,
)
from wakeline.operators.joins import lookup
from wakeline.operators.movement import playback_frames
from wakeline.operators.tracks import Tracks, is_gap
from wakeline.sources.scratch import stage

WAYPOINT_INTERVAL_S = 1800

# Passages are aggregated on a coarse and a fine grid, for durations of 2, 4, 8 ... hours as needed by the gaps.
_PASSAGE_CELL_DEG = (1 / 8, 1 / 32)
_WAYPOINTS_PER_CHUNK = 1024
_QUARTERS = (1, 2, 3)
_COURSE_DECAY_S = HOUR_S
_EQUAL_WEIGHT_VESSELS = 3
_DEGREES_PER_KNOT_SECOND = KM_PER_NAUTICAL_MILE / HOUR_S / KM_PER_DEGREE


def estimate_gap_routes(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate a position for every half hour of each gap. Requires the `sog` and `cog` columns.

    `traffic_vessels` is the number of vessels that the estimate is based on. `leeway_km` is the maximum cross-track
    distance the vessel could have reached at that time without exceeding the speeds it reported around the gap.
    """
    gaps = tracks.segments("sog", "cog").filter(is_gap(limits=limits))
    gaps = stage(
        gaps.selectExpr(
            "*",
            f"int(pow(2, greatest(round(log2(elapsed_s / {WAYPOINT_INTERVAL_S})), 2))) AS frames",
        )
    )
    typical_deviations = _compute_typical_deviations(tracks, gaps, limits)
    for grid_level in range(len(_PASSAGE_CELL_DEG)):
        level_deviations = typical_deviations.withColumnRenamed(
            "usual", f"usual_{grid_level}"
        )
        gaps = lookup(
            gaps.withColumn("passage", _passage_key(grid_level)),
            level_deviations,
            ["passage"],
        )
    waypoints = (
        gaps.selectExpr(
            "*", f"int((elapsed_s - 1) DIV {WAYPOINT_INTERVAL_S}) AS last_no"
        )
        .filter("last_no > 0")
        .selectExpr(
            "*", f"explode(sequence(1, last_no, {_WAYPOINTS_PER_CHUNK})) AS from_no"
        )
        .selectExpr(
            "*",
            f"explode(sequence(from_no, least(from_no + {_WAYPOINTS_PER_CHUNK - 1}, last_no))) waypoint_no",
        )
        .selectExpr("*", f"waypoint_no * {WAYPOINT_INTERVAL_S}L / elapsed_s AS gone")
    )
    lat, lon = (
        F.col(axis)
        + F.col("gone") * delta
        + _blend_with_traffic(_velocity_deviation(axis, delta, limits), axis)
        for axis, delta in _position_deltas("end_").items()
    )
    max_distance_km = (
        f"greatest(sog, next_sog) * {KM_PER_NAUTICAL_MILE}D * elapsed_s / {HOUR_S}"
    )
    return waypoints.select(
        "mmsi",
        "ts",
        "end_ts",
        "waypoint_no",
        F.expr(
            f"timestamp_seconds(unix_seconds(ts) + bigint(waypoint_no) * {WAYPOINT_INTERVAL_S}) AS estimate_ts"
        ),
        F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0)).alias("lat"),
        wrap_lon(lon % 360).alias("lon"),
        F.expr("coalesce(usual_0.vessels, 0) AS traffic_vessels"),
        F.expr(
            f"sqrt(gone * (1 - gone) * greatest(pow({max_distance_km}, 2) - km * km, 0)) AS leeway_km"
        ),
    )


def _compute_typical_deviations(
    tracks: Tracks, gaps: DataFrame, limits: Thresholds
) -> DataFrame:
    """Compute the mean deviation from the straight line at each quarter point, for each `passage` key of the gaps.

    Tracks are first resampled to half-hour intervals, which bounds a vessel's window size regardless of its ping rate.
    """
    frames = stage(playback_frames(tracks, WAYPOINT_INTERVAL_S, limits))
    [max_track_frames] = frames.groupBy("mmsi").count().agg(F.max("count")).first()
    eligible_frame_counts = (
        gaps.select("frames")
        .filter(F.col("frames") < (max_track_frames or 0))
        .distinct()
    )
    frame_counts = sorted(
        frame_count for (frame_count,) in eligible_frame_counts.collect()
    ) or [4]
    vessel_window = Window.partitionBy("mmsi").orderBy("frame_no")

    def build_lookahead(frame_count: int) -> Column:
        quarter_points = (
            F.lead("frame", frame_count * n // 4).over(vessel_window).alias(f"at_{n}")
            for n in (*_QUARTERS, 4)
        )
        return F.struct(F.lit(frame_count).alias("frames"), *quarter_points)

    passages = (
        frames.withColumn("frame_no", period_index("frame_ts", WAYPOINT_INTERVAL_S))
        .withColumn("frame", F.struct("frame_no", "lat", "lon"))
        .withColumn("ahead", F.array(*map(build_lookahead, frame_counts)))
        .select("*", F.inline("ahead"))
        .filter("at_4.frame_no = frame_no + frames")
        .selectExpr("*", "at_4.lat AS end_lat", "at_4.lon AS end_lon")
        .select("*", _explode_passage_keys())
    )
    deviations = {
        f"{axis}_bend_{quarter}": _position_deltas(f"at_{quarter}.")[axis]
        - quarter / 4 * delta
        for axis, delta in _position_deltas("end_").items()
        for quarter in _QUARTERS
    }
    return (
        lookup(passages, gaps.select(_explode_passage_keys()), ["passage"], "left_semi")
        .groupBy("mmsi", "passage")
        .agg(*(F.avg(deviation).alias(name) for name, deviation in deviations.items()))
        .groupBy("passage")
        .agg(
            F.struct(
                F.count("*").alias("vessels"),
                *(F.avg(name).alias(name) for name in deviations),
            ).alias("usual")
        )
    )


def _passage_key(size: int) -> Column:
    """Hash the start cell, end cell and approximate duration into a join key. `size` indexes `_PASSAGE_CELL_DEG`."""
    endpoint_cells = (
        cell_id(f"{prefix}lat", f"{prefix}lon", _PASSAGE_CELL_DEG[size])
        for prefix in ("", "end_")
    )
    return F.xxhash64(F.lit(size), *endpoint_cells, "frames")


def _explode_passage_keys() -> Column:
    return F.explode(F.array(*map(_passage_key, range(len(_PASSAGE_CELL_DEG))))).alias(
        "passage"
    )


def _position_deltas(target_prefix: str) -> dict[str, Column]:
    """Return the degrees north and east from a row's position to the one whose columns start with `target_prefix`."""
    return {
        "lat": F.expr(f"{target_prefix}lat - lat"),
        "lon": lon_delta("lon", f"{target_prefix}lon"),
    }


def _blend_with_traffic(deviation: Column, axis: str) -> Column:
    """Blend `deviation` with the typical traffic deviation, first on the coarse grid and then on the fine grid."""
    for traffic_column in (
        f"usual_{grid_level}" for grid_level in range(len(_PASSAGE_CELL_DEG))
    ):
        traffic_deviation = " + ".join(
            f"greatest(1 - abs(4 * gone - {n}), 0) * {traffic_column}.{axis}_bend_{n}"
            for n in _QUARTERS
        )
        weight = f"{traffic_column}.vessels / ({traffic_column}.vessels + {_EQUAL_WEIGHT_VESSELS})"
        deviation = F.expr(f"coalesce(1 - {weight}, 1)") * deviation + F.expr(
            f"coalesce({weight} * ({traffic_deviation}), 0)"
        )
    return deviation


def _velocity_deviation(axis: str, delta: Column, limits: Thresholds) -> Column:
    """Return the deviation from the straight line due to each endpoint's velocity, decaying with time from that end."""

    def compute_endpoint_deviation(prefix: str, time_fraction: str) -> Column:
        course = f"radians({prefix}cog)"
        axis_component = (
            f"cos({course})"
            if axis == "lat"
            else f"sin({course}) / greatest(cos(radians(lat)), 0.01D)"
        )
        velocity = F.expr(
            f"if({prefix}sog <= {limits.still_kn}D, 0, {prefix}sog * {axis_component}) * {_DEGREES_PER_KNOT_SECOND}D"
        )
        effective_s = F.expr(
            f"-{_COURSE_DECAY_S} * expm1(-{time_fraction} * elapsed_s / {_COURSE_DECAY_S}) * pow(1 - {time_fraction}, 2)"
        )
        return F.zeroifnull(velocity - delta / F.col("elapsed_s")) * effective_s

    return compute_endpoint_deviation("", "gone") - compute_endpoint_deviation(
        "next_", "(1 - gone)"
    )
