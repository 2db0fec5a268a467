"""Vessel movement analytics: position spikes, reported versus implied speed, daily summaries and playback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between, utc_date
from wakeline.functions.geo import distance_km, lon_delta, wrap_lon
from wakeline.operators.tracks import (
    Tracks,
    is_impossible_between,
    is_idle,
    is_impossible_move,
)
from wakeline.schemas import PING_KEY, TRACK_ORDER


def position_spikes(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find single-ping outliers: the moves to and from the ping are impossible, but the move that skips it is not."""
    neighbour_columns = {
        f"{side}_{name}": window_fn(name).over(tracks.window())
        for side, window_fn in (("prev", F.lag), ("next", F.lead))
        for name in TRACK_ORDER
    }
    move_prefixes = {
        "km_in": ("prev_", ""),
        "km_out": ("", "next_"),
        "km_direct": ("prev_", "next_"),
    }
    impossible_in, impossible_out, impossible_direct = (
        is_impossible_between(*prefixes, limits) for prefixes in move_prefixes.values()
    )
    is_spike = impossible_in & impossible_out & ~impossible_direct
    distances = (
        distance_km(f"{a}lat", f"{a}lon", f"{b}lat", f"{b}lon").alias(name)
        for name, (a, b) in move_prefixes.items()
    )
    # A ping on a slice boundary has one neighbour in each slice, so keep both copies and re-evaluate after merging.
    return (
        tracks.overlapping.withColumns(neighbour_columns)
        .filter(F.coalesce(is_spike, F.lit(True)))
        .groupBy(*PING_KEY)
        .agg(*(F.max(name).alias(name) for name in neighbour_columns))
        .filter(is_spike)
        .select(*PING_KEY, *distances)
    )


def reported_speed_mismatch(
    tracks: Tracks,
    min_step_s: int = 60,
    max_step_s: int = 1800,
    tolerance_kn: float = 5.0,
) -> DataFrame:
    """Compare each vessel's reported speed with the speed implied by its positions. Requires `sog`.

    Very short steps are dominated by position noise and long ones by turns, so both are excluded.
    """
    speed_errors = (
        tracks.segments("sog")
        .filter(
            f"elapsed_s BETWEEN {min_step_s} AND {max_step_s} AND sog IS NOT NULL AND next_sog IS NOT NULL"
        )
        .selectExpr("mmsi", "abs(implied_kn - (sog + next_sog) / 2) AS error_kn")
    )
    mismatch_count = F.count_if(F.col("error_kn") > tolerance_kn)
    return speed_errors.groupBy("mmsi").agg(
        F.count("*").alias("segments"),
        mismatch_count.alias("mismatches"),
        (mismatch_count / F.count("*")).alias("mismatch_share"),
        F.avg("error_kn").alias("mean_error_kn"),
        F.max("error_kn").alias("max_error_kn"),
    )


def vessel_daily_summary(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate activity by vessel and UTC day.

    Each step is attributed to the day it starts. Requires `sog` and the port context.
    """
    return (
        tracks.steps()
        .groupBy("mmsi", utc_date("ts").alias("activity_date"))
        .agg(
            F.count("*").alias("pings"),
            F.avg("sog").alias("mean_sog"),
            F.max("sog").alias("max_sog"),
            (F.count_if("near_port") / F.count("*")).alias("port_share"),
            (F.count_if(is_idle(limits)) / F.count("*")).alias("idle_share"),
            F.sum(
                F.when(~is_impossible_move(limits=limits), F.col("km")).otherwise(0.0)
            ).alias("sailed_km"),
            F.max("elapsed_s").alias("longest_step_s"),
        )
    )


def playback_frames(
    tracks: Tracks, frame_s: int = 600, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Resample vessel positions onto a shared time grid by interpolation, skipping gaps and impossible moves."""
    start_frame, end_frame = (
        f"ceil(unix_seconds({ts}) / {frame_s})" for ts in ("ts", "end_ts")
    )
    frames = (
        tracks.segments()
        .filter(f"elapsed_s <= {limits.gap_s} AND {start_frame} < {end_frame}")
        .filter(~is_impossible_move(limits=limits))
        .selectExpr(
            "*", f"explode(sequence({start_frame}, {end_frame} - 1)) AS frame_no"
        )
        .selectExpr("*", f"timestamp_seconds(frame_no * {frame_s}) AS frame_ts")
        .withColumn("age_s", seconds_between("ts", "frame_ts"))
    )
    return frames.select(
        "mmsi", "frame_ts", *interpolate_position(F.expr("age_s / elapsed_s")), "age_s"
    )


def interpolate_position(fraction: Column) -> list[Column]:
    """Linearly interpolate `lat` and `lon` at `fraction` of a segment, taking the short way across the antimeridian."""
    return [
        (F.col("lat") + fraction * F.expr("end_lat - lat")).alias("lat"),
        wrap_lon(F.col("lon") + fraction * lon_delta("lon", "end_lon")).alias("lon"),
    ]
