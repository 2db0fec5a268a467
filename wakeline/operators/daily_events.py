"""Incremental event detection, in which each new day needs only a small digest of the previous days.

A boundary ping is one where the vessel is moving in open water or stationary in a port. No loitering run or port
passage can contain such a ping, so events before it are independent of those that start at or after it. Events between
a vessel's first and last boundary ping of a day therefore depend only on that day. All others are derived from the
digest: the pings outside those intervals, the interval endpoints, and each day's first occurrence of every vessel name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.text import normalise_identifier
from wakeline.operators.cleaning import with_ping_date
from wakeline.operators.events import (
    EVENT_COLUMNS,
    IDENTITY,
    detect_events,
    gap_events,
    grade_events,
)
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.tracks import Tracks
from wakeline.operators.weather import CELL_HOUR_KEY, WEATHER_COLUMNS
from wakeline.schemas import PING_KEY, TRACK_ORDER

_VESSEL_DAY_KEY = ["mmsi", "ping_date"]


def detect_intraday_events(
    fused_pings: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> tuple[DataFrame, DataFrame]:
    """Return the events that depend on a single day, and the digest. `fused_pings` must cover complete days."""
    sort_key = F.struct(*TRACK_ORDER)
    boundary_pings = fused_pings.filter(f"near_port = (sog <= {limits.still_kn}D)")
    daily_bounds = materialize_and_broadcast_if_small(
        boundary_pings.groupBy(*_VESSEL_DAY_KEY).agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
    )

    events = lookup(
        with_ping_date(_detect_and_grade_events(fused_pings, limits)),
        daily_bounds,
        _VESSEL_DAY_KEY,
        "inner",
    )
    intraday_events = events.filter(
        _is_interior() & (F.col("anomaly_type") != IDENTITY)
    ).select(*EVENT_COLUMNS, "ping_date")

    pings_with_bounds = lookup(fused_pings, daily_bounds, _VESSEL_DAY_KEY).withColumn(
        "inner", _is_interior()
    )
    exterior_pings = pings_with_bounds.filter(
        ~F.col("inner") | (sort_key == F.col("first"))
    ).drop("first", "last")
    first_name_uses = pings_with_bounds.groupBy(
        *_VESSEL_DAY_KEY, normalise_identifier("vessel_name")
    ).agg(F.min_by(F.struct(*exterior_pings.columns), sort_key).alias("ping"))
    return (
        intraday_events,
        exterior_pings.union(first_name_uses.select("ping.*")).distinct(),
    )


def detect_cross_day_events(
    digest: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect the events that `detect_intraday_events` cannot resolve, using the digest of all days."""
    events = _detect_and_grade_events(digest, limits).join(
        digest.select(*PING_KEY, "inner"), list(PING_KEY)
    )
    return events.filter(~F.col("inner") | (F.col("anomaly_type") == IDENTITY)).select(
        *EVENT_COLUMNS
    )


def _is_interior() -> Column:
    sort_key = F.struct(*TRACK_ORDER)
    return ((F.col("first") <= sort_key) & (sort_key < F.col("last"))).eqNullSafe(True)


def _detect_and_grade_events(fused_pings: DataFrame, limits: Thresholds) -> DataFrame:
    events = detect_events(Tracks.from_clean(fused_pings), limits)
    gap_start_pings = fused_pings.join(gap_events(events), list(PING_KEY), "left_semi")
    return grade_events(
        events,
        gap_start_pings.select(*CELL_HOUR_KEY, *WEATHER_COLUMNS).distinct(),
        limits,
    )
