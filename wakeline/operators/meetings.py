"""Detect vessels sailing close together, even when their pings are not synchronized.

Positions between pings are linearly interpolated in Cartesian space. They are sampled at an interval just below the
minimum meeting duration, so every meeting contains at least one sampling tick. Candidate pairs are generated from the
sampled positions only, and their legs are compared exactly only around ticks at which the vessels are close.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.vectors import Vector, with_intermediate_columns
from wakeline.operators.joins import materialize_and_broadcast_if_small
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.operators.tracks import Tracks, is_valid_move
from wakeline.sources.scratch import stage

_PAIR_KEY = ["mmsi_a", "mmsi_b"]
_ADJACENCY_TOLERANCE_S = 1e-6


def meetings_under_way(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS, min_duration_s: int = 900
) -> DataFrame:
    """Find intervals of at least `min_duration_s` in which two moving vessels in open water stay within `meeting_km`.

    `ts` and `end_ts` are rounded to seconds and may fall between pings. `closest_km` is the closest approach. `lat`
    and `lon` are the last reported position, as of `ts`, of the vessel with the lower MMSI. Requires the port context.
    """
    if min_duration_s < 2:
        raise ValueError("min_duration_s must be at least 2")
    # Rounding both ends can add up to a second to a meeting.
    tick_s = min_duration_s - 1
    periods = F.sequence(
        F.floor(F.col("start_s") / tick_s), F.floor(F.col("end_s") / tick_s)
    )
    legs = stage(_build_moving_legs(tracks, limits)).withColumn(
        "period", F.explode(periods)
    )

    candidate_pairs = stage(_find_pairs_close_at_ticks(legs, tick_s, limits.meeting_km))
    candidate_keys = materialize_and_broadcast_if_small(
        candidate_pairs.select(
            F.explode(F.array(*_PAIR_KEY)).alias("mmsi"), "period"
        ).distinct()
    )
    legs = stage(legs.join(candidate_keys, ["mmsi", "period"], "left_semi"))
    meetings = _joined_up(
        _compute_proximity_intervals(
            _join_overlapping_legs(candidate_pairs, legs), limits.meeting_km
        )
    )

    qualifying_meetings = meetings.filter(f"last_s - first_s >= {min_duration_s}")
    with_start_period = qualifying_meetings.withColumn(
        "period", F.floor(F.col("first_s") / tick_s)
    )
    return (
        with_start_period.join(
            legs.withColumnRenamed("mmsi", "mmsi_a"), ["mmsi_a", "period"]
        )
        .filter("start_s <= first_s AND first_s < end_s")
        .selectExpr(
            *_PAIR_KEY,
            "timestamp_seconds(first_s) AS ts",
            "timestamp_seconds(last_s) AS end_ts",
            "last_s - first_s AS duration_s",
            "closest_km",
            "lat",
            "lon",
        )
    )


def _build_moving_legs(tracks: Tracks, limits: Thresholds) -> DataFrame:
    """Return the valid track segments (legs) on which a vessel is moving in open water.

    A vessel's legs last at least one second and never overlap, which bounds the rows per period even for a default MMSI.
    """
    is_under_way = F.expr(
        f"implied_kn > {limits.still_kn}D AND NOT near_port AND NOT next_near_port"
    )
    legs = tracks.segments("near_port").filter(is_valid_move(limits) & is_under_way)
    time_exprs = ("unix_seconds(ts) AS start_s", "unix_seconds(end_ts) AS end_s")
    return legs.selectExpr("mmsi", *time_exprs, "lat", "lon", "end_lat", "end_lon")


def _place(epoch_s: Column, prefix: str = "") -> Vector:
    """Interpolate the vessel's position at `epoch_s` along the leg whose columns start with `prefix`."""
    fraction = (epoch_s - F.col(f"{prefix}start_s")) / (
        F.col(f"{prefix}end_s") - F.col(f"{prefix}start_s")
    )
    return (
        Vector.at(f"{prefix}lat", f"{prefix}lon") * (1 - fraction)
        + Vector.at(f"{prefix}end_lat", f"{prefix}end_lon") * fraction
    )


def _find_pairs_close_at_ticks(
    legs: DataFrame, tick_s: int, radius_km: float
) -> DataFrame:
    """Return one row per vessel pair and `period` in which the pair is within `radius_km` at the start or end."""
    tick = F.col("period") * tick_s
    points = with_intermediate_columns(
        legs.filter(tick >= F.col("start_s")), place=_place(tick)
    ).select("mmsi", "period", "place")
    pairs = find_nearby_pairs(points, points, radius_km).filter(
        "seeker.mmsi < other.mmsi"
    )
    adjacent_periods = "explode(array(seeker.period - 1, seeker.period)) AS period"
    return pairs.selectExpr(
        "seeker.mmsi AS mmsi_a", "other.mmsi AS mmsi_b", adjacent_periods
    ).distinct()


def _join_overlapping_legs(pairs: DataFrame, legs: DataFrame) -> DataFrame:
    """Join candidate pairs to their legs `a` and `b`, keeping those that overlap in time (`from_s` to `until_s`)."""
    for side in "ab":
        side_legs = legs.select(
            F.col("mmsi").alias(f"mmsi_{side}"), "period", F.struct("*").alias(side)
        )
        pairs = pairs.join(side_legs, [f"mmsi_{side}", "period"])
    overlap_bounds = {
        "from_s": F.greatest("a.start_s", "b.start_s"),
        "until_s": F.least("a.end_s", "b.end_s"),
    }
    return pairs.withColumns(overlap_bounds).filter("from_s <= until_s")


def _compute_proximity_intervals(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Compute the interval (`near_from`, `near_until`) in which two legs are within `radius_km`, and `closest_km`.

    The relative motion is linear, so the interval is symmetric about the closest point of approach before clamping.
    Intermediate times are expressed as fractions of the legs' time overlap.
    """
    start, end = F.col("from_s"), F.col("until_s")
    offset = Vector.named("offset")
    drift = Vector.named("drift")
    closest_fraction = F.col("nearest")
    half_interval = F.col("half_spell")

    def clamp(fraction: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), fraction))

    miss_distance_km = (offset + drift * closest_fraction).length()
    half_chord_km = F.sqrt(
        F.greatest(F.lit(0.0), radius_km**2 - miss_distance_km * miss_distance_km)
    )
    approaches = with_intermediate_columns(
        pairs,
        offset=_place(start, "b.") - _place(start, "a."),
        drift=_place(end, "b.") - _place(end, "a.") - offset,
        nearest=F.zeroifnull(F.try_divide(-offset.dot(drift), drift.dot(drift))),
        closest_km=(offset + drift * clamp(closest_fraction)).length(),
        half_spell=F.coalesce(F.try_divide(half_chord_km, drift.length()), F.lit(1.0)),
    )
    return approaches.filter(F.col("closest_km") <= radius_km).select(
        *_PAIR_KEY,
        "closest_km",
        (start + (end - start) * clamp(closest_fraction - half_interval)).alias(
            "near_from"
        ),
        (start + (end - start) * clamp(closest_fraction + half_interval)).alias(
            "near_until"
        ),
    )


def _joined_up(intervals: DataFrame) -> DataFrame:
    """Merge each pair's adjacent or overlapping intervals, returning the rounded bounds as `first_s` and `last_s`."""
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("near_from", "near_until")
    gap_s = F.col("near_from") - F.max("near_until").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "meeting_no", F.count_if(gap_s > _ADJACENCY_TOLERANCE_S).over(pair_window)
        )
        .groupBy(*_PAIR_KEY, "meeting_no")
        .agg(
            F.floor(F.min("near_from") + 0.5).alias("first_s"),
            F.floor(F.max("near_until") + 0.5).alias("last_s"),
            F.min("closest_km").alias("closest_km"),
        )
    )
