"""Vessel tracks built from cleaned pings, and the moves between consecutive pings."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between
from wakeline.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    distance_km,
    distance_sql,
    speed_knots,
)
from wakeline.operators import cleaning
from wakeline.operators.ports import label_port_context
from wakeline.operators.sequences import IS_OVERLAP_COL, Sequences
from wakeline.schemas import PING_KEY, TRACK_ORDER

SEGMENT_COLUMNS = (
    *PING_KEY,
    "end_ts",
    "end_lat",
    "end_lon",
    "elapsed_s",
    "km",
    "implied_kn",
)


@dataclass(frozen=True)
class Tracks:
    """Cleaned pings, partitioned into slices for skew-safe, ordered processing per vessel."""

    overlapping: DataFrame
    """The sliced pings. Every slice except a vessel's last ends with an overlap copy of the next ping."""
    sequences: Sequences

    @classmethod
    def from_raw(cls, raw_df: DataFrame, *columns: str) -> "Tracks":
        """Clean raw pings, keeping the key and `columns`. Later windows reuse the deduplication shuffle and sort."""
        valid_df = cleaning.valid_pings(
            cleaning.prune_columns_for_dedup(raw_df, columns)
        )
        sequences = Sequences.plan(valid_df, "mmsi", TRACK_ORDER, raw_df.count())
        if sequences.has_large_tie:
            valid_df = cleaning.dedup_pings(valid_df)
        unused_cols = [
            name
            for name in cleaning.tie_breaker_columns(valid_df)
            if name not in columns
        ]
        deduped_df = sequences.first_of_ties(
            sequences.overlapping(valid_df), cleaning.dedup_sort_order(valid_df)
        ).drop(*unused_cols)
        return cls(cleaning.exclude_sentinels(deduped_df), sequences)

    @classmethod
    def from_clean(cls, pings: DataFrame) -> "Tracks":
        """Build tracks from stored pings that are already validated and deduplicated."""
        sequences = Sequences.plan(pings, "mmsi", TRACK_ORDER)
        return cls(sequences.overlapping(pings), sequences)

    @property
    def pings(self) -> DataFrame:
        """All pings, excluding overlap copies."""
        return self.overlapping.filter(f"NOT {IS_OVERLAP_COL}").drop(IS_OVERLAP_COL)

    def window(self) -> WindowSpec:
        """Return a window partitioned by slice and sorted in track order."""
        return self.sequences.window()

    def with_ports(self, ports: DataFrame) -> "Tracks":
        """Label every ping as near a port or in open water."""
        return replace(self, overlapping=label_port_context(self.overlapping, ports))

    def with_column(self, name: str, value: Column) -> "Tracks":
        """Add or replace a column of the pings."""
        return replace(self, overlapping=self.overlapping.withColumn(name, value))

    def with_steps(self, *lead_cols: str) -> "Tracks":
        """Add the move to the next ping (`SEGMENT_COLUMNS`) and `next_<name>` for each of `lead_cols`.

        The added columns are null for a track's last ping.
        """
        window = self.window()
        source_cols = {f"end_{name}": name for name in TRACK_ORDER} | {
            f"next_{name}": name for name in lead_cols
        }
        move_metrics = {
            "elapsed_s": seconds_between("ts", "end_ts"),
            "km": distance_km("lat", "lon", "end_lat", "end_lon"),
        }
        steps = (
            self.overlapping.withColumns(
                {
                    name: F.lead(source).over(window)
                    for name, source in source_cols.items()
                }
            )
            .withColumns(move_metrics)
            .withColumn("implied_kn", speed_knots("km", "elapsed_s"))
        )
        return replace(self, overlapping=steps)

    def steps(self, *lead_cols: str) -> DataFrame:
        """Return one row per ping, with the columns added by `with_steps`."""
        return self.with_steps(*lead_cols).pings

    def segments(self, *lead_cols: str) -> DataFrame:
        """Return one row per pair of consecutive pings."""
        return self.steps(*lead_cols).filter("end_ts IS NOT NULL")


def is_gap(
    seconds: str = "elapsed_s", limits: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return whether the time between pings exceeds the signal gap threshold."""
    return F.expr(f"{seconds} > {limits.gap_s}")


def is_impossible_move(
    km: str = "km", seconds: str = "elapsed_s", limits: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return whether a move exceeds the maximum vessel speed and is too long to be position jitter.

    Avoids dividing by elapsed time, so that a jump within the same second is also detected.
    """
    exceeds_max_speed = (
        f"{km} / {KM_PER_NAUTICAL_MILE}D * 3600 > {limits.max_speed_kn}D * ({seconds})"
    )
    return F.expr(f"{km} >= {limits.jitter_km}D AND {exceeds_max_speed}")


def is_valid_move(limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether a move can be interpolated: it has a positive duration and is neither a gap nor impossible."""
    return (
        (F.col("elapsed_s") >= 1)
        & ~is_gap(limits=limits)
        & ~is_impossible_move(limits=limits)
    )


def is_impossible_between(
    start_prefix: str, end_prefix: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Apply `is_impossible_move` to two pings whose `ts`, `lat` and `lon` columns have the given prefixes."""
    km = distance_sql(
        f"{start_prefix}lat",
        f"{start_prefix}lon",
        f"{end_prefix}lat",
        f"{end_prefix}lon",
    )
    return is_impossible_move(
        km, f"unix_seconds({end_prefix}ts) - unix_seconds({start_prefix}ts)", limits
    )


def is_idle(
    limits: Thresholds = DEFAULT_THRESHOLDS, near_port_col: str = "near_port"
) -> Column:
    """Return whether a ping with port context is stationary in open water; never true if its speed is null."""
    return F.expr(f"sog <= {limits.still_kn}D AND NOT {near_port_col}")


def get_latest_positions(pings: DataFrame) -> DataFrame:
    """Return the timestamp and position of each vessel's latest ping, for batch or streaming input."""
    return (
        pings.groupBy("mmsi")
        .agg(F.max(F.struct(*TRACK_ORDER)).alias("last"))
        .select("mmsi", "last.*")
    )
