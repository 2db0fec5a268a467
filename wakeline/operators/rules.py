"""The five anomaly detection rules as standalone functions. Each anomaly is reported at the ping where it starts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import period_index, seconds_between
from wakeline.functions.geo import distance_km
from wakeline.functions.text import normalise_identifier
from wakeline.operators.runs import Measure, Runs, idle_run_spec, port_visit_spec
from wakeline.operators.tracks import (
    SEGMENT_COLUMNS,
    Tracks,
    is_gap,
    is_impossible_move,
)
from wakeline.schemas import PING_KEY, TRACK_ORDER

PASSAGE_COLUMNS = (*PING_KEY, "end_ts", "port_id", "port_name", "pings", "closest_km")


def going_dark(pings: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Detect gaps longer than the threshold between a vessel's consecutive valid pings."""
    next_ping = F.lead("first").over(Window.partitionBy("mmsi").orderBy("period"))
    return (
        get_period_endpoints(pings, limits)
        .withColumn("resumed", next_ping)
        .selectExpr(
            "mmsi", "last.*", *(f"resumed.{name} AS end_{name}" for name in TRACK_ORDER)
        )
        .withColumns(
            {
                "gap_s": seconds_between("ts", "end_ts"),
                "km": distance_km("lat", "lon", "end_lat", "end_lon"),
            }
        )
        .filter(is_gap("gap_s", limits))
    )


def get_period_endpoints(
    pings: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each vessel's `first` and `last` ping per `period`, a time bucket as long as the gap threshold.

    A gap cannot fit inside one period, so only these pings can start or end one. The aggregation reduces the data
    before the shuffle, is unaffected by duplicates, and leaves only a few rows per day even for the busiest MMSI.
    """
    position = F.struct(*TRACK_ORDER)
    by_period = pings.groupBy("mmsi", period_index("ts", limits.gap_s).alias("period"))
    return by_period.agg(F.min(position).alias("first"), F.max(position).alias("last"))


def loitering(tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Detect extended idle runs in open water. Requires `sog` and the port context columns."""
    runs = Runs(tracks).find(idle_run_spec(limits), wanted=is_loitering(limits))
    return runs.select(*PING_KEY, "end_ts", "duration_s", "pings")


def is_loitering(limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether an idle run meets the ping count and duration thresholds for loitering."""
    return F.expr(f"pings >= {limits.loiter_pings} AND duration_s >= {limits.loiter_s}")


def speed_inconsistency(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect physically impossible moves between consecutive pings, regardless of reported speed."""
    return (
        tracks.segments()
        .filter(is_impossible_move(limits=limits))
        .select(*SEGMENT_COLUMNS)
    )


def identity_inconsistency(
    pings: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Detect MMSIs that broadcast more than one vessel name.

    Returns the first clean ping with a second name, including its `passthrough_columns`. Pings are pre-aggregated to
    one row per MMSI and name. Only `all_names` collects an MMSI's names, and Spark prunes it when it is not selected.
    """
    names = (
        pings.filter("trim(vessel_name) != ''")
        .groupBy("mmsi", normalise_identifier("vessel_name").alias("name"))
        .agg(F.min(F.struct(*TRACK_ORDER, *passthrough_columns)).alias("first"))
    )
    summary = names.groupBy("mmsi").agg(
        F.expr("min_by(name, first) AS first_name"),
        F.expr("count(*) AS name_count"),
        F.expr("array_join(sort_array(collect_list(name)), '|') AS all_names"),
    )
    name_no = F.row_number().over(Window.partitionBy("mmsi").orderBy("first"))
    second_names = names.withColumn("name_no", name_no).filter("name_no = 2")
    return second_names.join(summary, "mmsi").selectExpr(
        "mmsi",
        "first.*",
        "first_name",
        "name AS second_name",
        "name_count",
        "all_names",
    )


def port_approach_no_arrival(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect passages through a port zone without a stop. Requires `sog` and the port context columns."""
    visits = Runs(
        tracks, passage_measures(tracks, limits), constant=["port_id", "port_name"]
    )
    return visits.find(port_visit_spec(), wanted=is_passage(limits)).select(
        *PASSAGE_COLUMNS
    )


def visit_measures() -> dict[str, Measure]:
    """Return measures for a visit's minimum distance to the port and minimum speed."""
    return {
        "closest_km": Measure(F.col("port_km"), F.min),
        "min_sog": Measure(F.col("sog"), F.min),
    }


def passage_measures(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, Measure]:
    """Return `visit_measures` plus `heard_sides`, which counts each ping's adjacent pings within the gap threshold."""
    epoch_s = F.unix_seconds("ts")
    has_previous, has_next = (
        F.when(
            F.abs(epoch_s - offset_fn(epoch_s).over(tracks.window())) <= limits.gap_s, 1
        ).otherwise(0)
        for offset_fn in (F.lag, F.lead)
    )
    return {**visit_measures(), "heard_sides": Measure(has_previous + has_next, F.sum)}


def is_passage(limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether `passage_measures` show no stops and no gaps, since a gap could hide a stop."""
    return F.expr(f"heard_sides = 2 * pings AND min_sog > {limits.still_kn}D")
